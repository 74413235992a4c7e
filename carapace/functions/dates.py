"""Event-date parsing.

Raw event dates arrive in many spellings.  Only a full ``year-month-day`` date
counts; timestamps, ranges, partial dates, two-digit years and impossible
dates give NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year other than 0000, one- or two-digit month and day, nothing else.
DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def safe_date(raw: Column | str) -> Column:
    """Parse ``yyyy-M-d`` after trimming spaces; anything else is NULL.

    Once the shape is checked, month and day are zero-padded and the text is
    cast to a date, which rejects impossible days (``2021-02-29``) and avoids
    the slower pattern-based parser.
    """
    text = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    parts = F.split(text, "-")
    padded = F.concat(
        parts[0], F.lit("-"), F.lpad(parts[1], 2, "0"), F.lit("-"), F.lpad(parts[2], 2, "0")
    )
    return F.when(text.rlike(DATE_SHAPE), padded.try_cast("date"))


def date_parts(date: Column | str) -> tuple[Column, Column]:
    """Calendar year and month of a date as bigint (NULL for a NULL date)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d).cast("bigint"), F.month(d).cast("bigint")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the given calendar month."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return F.make_date(y.cast("int"), m.cast("int"), F.lit(1))
