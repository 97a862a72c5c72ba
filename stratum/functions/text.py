"""Fixed-width and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(content: Column | str, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based) of a line."""
    c = F.col(content) if isinstance(content, str) else content
    return F.substring(c, start, length)


def digits(text: Column, n: int | None = None) -> Column:
    """True when ``text`` is only ASCII digits (exactly ``n`` when given)."""
    pattern = "^[0-9]+$" if n is None else f"^[0-9]{{{n}}}$"
    return text.rlike(pattern)
