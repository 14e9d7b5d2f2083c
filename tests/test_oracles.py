"""Every job with reference SQL returns exactly what the SQL returns.

Runs on the sf0.01 tables and on the small ``odd`` copy that carries NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from recordlens.plans import descriptive, ingest, quality, registry, selection, splits, streams
from recordlens.plans.oracles import ORACLES
from tests.compare import assert_same, duck

MODULES = (descriptive, quality, registry, selection, splits, ingest, streams)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    assert_same(job(name)(spark, folder), duck(folder), ORACLES[name])
