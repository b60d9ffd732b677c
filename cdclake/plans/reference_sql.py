"""Reference SQL for some jobs, in DuckDB's dialect, over tables registered
under their names. Each statement states what its job returns and serves as
an independent check of the Spark plan."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
