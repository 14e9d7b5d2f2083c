"""Reference SQL for the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the tables registered as views
under their own names (``person_records``, ``split_people``, ``record_lines``).
The tests run every job against its file; the classifiers, whose results come
from fitted models, are checked against brute-force implementations instead.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_oracles() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {path.stem: path.read_text() for path in sorted(SQL_FOLDER.glob("*.sql"))}


ORACLES: dict[str, str] = load_oracles()
