"""Plan properties that keep the jobs fast on large tables."""

from __future__ import annotations

import pytest

from recordlens.plans import descriptive, quality, splits


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [
    descriptive.gender_counts, descriptive.age_band_counts, descriptive.top_name_characters,
    descriptive.top_last_names_in_top_cities, descriptive.city_profile, quality.person_record_quality_report,
    splits.hashed_name_features, splits.frequency_index,
])
def test_no_python_in_descriptive_plans(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(descriptive.gender_counts(spark, sf001))
    assert "ReadSchema: struct<record_id:bigint,gender:string>" in text


def test_filter_reaches_the_scan(spark, sf001):
    text = plan(descriptive.earliest_born_male(spark, sf001))
    assert "PushedFilters: [IsNotNull(gender), EqualTo(gender,E)]" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(descriptive.top_last_names_in_top_cities(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2
    assert "BroadcastExchange" in text


def test_top_k_does_not_sort_everything(spark, sf001):
    text = plan(descriptive.top_last_names_overall(spark, sf001))
    assert "TakeOrderedAndProject" in text
