"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each ``<query>.sql`` file beside the plan modules reads the tables as views
named after them and returns the query's rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
