"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state.

Each ``NAME.sql`` holds the final SELECT of one job over the views defined by
``trip_mart_views.sql`` (warehouse rows, zone dimension, classified trips, fact, star frame),
which it is appended to. The input tables are expected as views named after them
(``trip_records``, ``taxi_zones``, ...). Tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PRELUDE = "trip_mart_views"


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PRELUDE)


def reference_sql(name: str) -> str:
    """The full reference SQL of one job."""
    prelude = (_HERE / f"{_PRELUDE}.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return prelude.rstrip() + "\n" + body
