"""Reference SQL for the named queries, written in the direct form for DuckDB.

Each file in ``sql/`` states what one query returns over the input tables registered as views
under their own names. They are independent second implementations used to test the Spark
plans, which compute the same results with different (scalable) strategies.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
