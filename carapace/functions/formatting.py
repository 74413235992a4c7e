"""Rounding and display formatting of headline numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_stat(value: Column | str, places: int = 4) -> Column:
    """Round half away from zero to ``places`` decimals."""
    v = F.col(value) if isinstance(value, str) else value
    return F.round(v, places)


def format_count(value: Column | str) -> Column:
    """Whole number with a comma every three digits (``1,234,567``)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.format_number(v.cast("bigint"), 0)


def format_mean(value: Column | str, places: int = 1) -> Column:
    """Number rounded to ``places`` decimals, without thousands separators.

    ``format_number`` rounds the exact binary value of the double, which is the
    correct rounding of it; the grouping commas are then removed.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(F.format_number(v, places), ",", "")
