"""Column-name helpers."""

from __future__ import annotations


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and backticks in names are taken literally."""
    return "`" + name.replace("`", "``") + "`"
