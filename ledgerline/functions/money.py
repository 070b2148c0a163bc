"""Money arithmetic that gives the same answer on any partitioning.

A sum of doubles depends on the order rows meet in, and therefore on how
Spark split the data.  Sales figures are summed here as exact decimals and
turned into doubles once, at the end, so totals, ranks and ties are stable
whatever the cluster size.  Rounding is half away from zero on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact accumulator for double money columns: 9 decimal places keeps every
# sales figure of a few decimals exactly, 29 integer digits never overflow.
EXACT = T.DecimalType(38, 9)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """The value of a double money column as an exact decimal."""
    return _col(c).cast(EXACT)


def exact_sum(c: Column | str) -> Column:
    """Exact sum of a double money column (NULLs skipped, NULL if none)."""
    return F.sum(exact(c))


def as_double(c: Column | str) -> Column:
    return _col(c).cast(T.DoubleType())


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals, returned as double.

    Works on an exact decimal, or on a double through its decimal value, so a
    total of 1.005 rounds to 1.01 on every engine.
    """
    c = _col(c)
    return F.round(c.cast(EXACT), places).cast(T.DoubleType())


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Mean as a double: the exact total turned into a double, over the count."""
    return as_double(total) / _col(count).cast(T.DoubleType())


def rounded_mean_column(total: str, count: str, places: int = 2) -> Column:
    """Exact mean of a fixed-point column, rounded half away from zero.

    ``total`` names an exact decimal sum whose scale is at most ``places`` and
    ``count`` the number of summed values.  Integer division on the scaled sum
    avoids the double rounding a decimal quotient of limited scale can
    introduce.  NULL when ``count`` is 0.
    """
    scale = 10**places
    units = f"CAST({total} * {scale} AS DECIMAL(38,0))"
    n = f"CAST(NULLIF({count}, 0) AS DECIMAL(38,0))"
    magnitude = f"((2 * ABS({units}) + {n}) DIV (2 * {n}))"
    rounded = f"CASE WHEN {units} < 0 THEN -{magnitude} ELSE {magnitude} END"
    return F.expr(f"CAST(CAST({rounded} AS DECIMAL(38,0)) / {scale} AS DECIMAL(38,{places}))")
