"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, over the input tables registered as views under
their own names, the rows its query returns. The test suite runs every file in DuckDB
and compares the rows with the Spark job's output.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return (_HERE / f"{name}.sql").read_text()
