"""Helpers for the SQL statements kept beside the jobs as independent statements of their results."""

from __future__ import annotations


def named_columns(sql: str, *names: str) -> str:
    """The statement with its output columns renamed, in order, to ``names``."""
    cols = ", ".join(f'"{n}"' for n in names)
    return f"SELECT * FROM (\n{sql.strip()}\n) AS result({cols})"
