"""Reference SQL for the queries, in DuckDB's dialect, over the feed tables as views.

Each file in ``sql/`` states what one query returns, written independently of
the Spark plan, so tests can compare the two on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
