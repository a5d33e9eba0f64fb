"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file beside this module is a query over the daily tables
registered as views under their own names. The tests run the Spark query and
its SQL and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def sql_for(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
