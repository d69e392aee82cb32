"""Reference SQL (DuckDB dialect) stating what several analyses return.

Each ``sql/<analysis>.sql`` file is an independent statement of one
analysis over tables registered under their own names; tests run it in
DuckDB and compare the rows with the Spark result. ``_macros.sql`` holds the
shared definitions (genre lists, release year, rating validity).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    """Names of the analyses that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def reference_sql(name: str, with_macros: bool = True) -> str:
    """The statement for ``name``, preceded by the shared macros unless asked otherwise."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if not with_macros:
        return body
    return (SQL_DIR / "_macros.sql").read_text() + "\n" + body
