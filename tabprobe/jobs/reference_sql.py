"""DuckDB SQL that states what some jobs return, used to test them (files in ``sql/``)."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text over views named after the tables."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
