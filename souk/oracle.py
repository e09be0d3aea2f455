"""Reference SQL for DuckDB that states what several queries return.

Each query's SQL lives in ``souk/plans/sql/<query>.sql`` and is appended to
the shared cleaning prelude ``clean_tables.sql``; together they run in DuckDB
over the raw tables registered as views under their table names. The test
suite compares every such query with its Spark result.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "plans" / "sql"
_PRELUDE = "clean_tables"


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    prelude = (_SQL_DIR / f"{_PRELUDE}.sql").read_text(encoding="utf-8")
    body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return prelude.rstrip() + "\n" + body


def reference_sql_names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != _PRELUDE)
