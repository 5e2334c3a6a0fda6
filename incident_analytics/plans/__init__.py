"""The analyses.

Each module holds functions of DataFrames that build one lazy plan, and a
``run_<name>(spark, root, ...)`` function that reads the source tables of a
data root and calls it.  DuckDB statements beside the code (``sql/`` here and
in ``streaming``, one ``<name>.duckdb.sql`` each) state independently what
most analyses return; the test suite compares both.
"""

from __future__ import annotations

from importlib import resources


# Packages whose ``sql`` folder holds ``<name>.duckdb.sql`` statements, each
# beside the code of its analysis.
_SQL_PACKAGES = ("incident_analytics.plans", "incident_analytics.streaming")


def _statements() -> dict[str, object]:
    found = {}
    for package in _SQL_PACKAGES:
        for path in (resources.files(package) / "sql").iterdir():
            if path.name.endswith(".duckdb.sql"):
                found[path.name[: -len(".duckdb.sql")]] = path
    return found


def expected_sql(name: str) -> str:
    """The DuckDB statement giving the rows analysis ``name`` returns."""
    return _statements()[name].read_text()


def expected_sql_names() -> list[str]:
    return sorted(_statements())
