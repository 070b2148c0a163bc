"""Date predicates written so Parquet can skip data.

``year(d) = 2024`` hides the column inside a function, so only an IS NOT NULL
reaches the scan.  The half-open range form below pushes both bounds into the
Parquet reader (row-group statistics) and into partition pruning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_date_range(c: Column | str, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= c < end``; NULL dates never match."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(_date(start))) & (c < F.lit(_date(end)))


def in_year(c: Column | str, year: int) -> Column:
    """Dates within a calendar year, as a pushable half-open range."""
    return in_date_range(c, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))


def between_dates(c: Column | str, first: str | dt.date, last: str | dt.date) -> Column:
    """``first <= c <= last``, both ends included."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(F.lit(_date(first)), F.lit(_date(last)))


def on_or_after(c: Column | str, day: str | dt.date) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c >= F.lit(_date(day))


def parse_iso_date(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; NULL stays NULL, bad text is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, "yyyy-MM-dd")
