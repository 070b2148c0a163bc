"""Cleaning operators: NaN to NULL, filling defaults, dropping columns,
de-duplicating whole rows and deriving an amount column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATS = (T.DoubleType, T.FloatType)
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in float columns, so NaN and NULL compare equal
    and NaN stops passing comparisons such as ``> 4``."""
    targets = set(columns) if columns is not None else None
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, FLOATS) and (targets is None or f.name in targets):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill NULL (and NaN in float columns) of the named columns with defaults.

    Present values, including empty strings and text such as 'N/A', are kept.
    Columns not named are untouched.
    """
    missing = set(defaults) - set(df.columns)
    if missing:
        raise ValueError(f"cannot fill unknown columns: {sorted(missing)}")
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in defaults:
            if isinstance(f.dataType, FLOATS):
                c = F.nanvl(c, F.lit(None).cast(f.dataType))
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns by name; naming a column that does not exist is an error."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*columns)


def deduplicate(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """Keep one copy of rows equal in every column (NULL equals NULL, NaN
    equals NaN).  Copies are combined map-side before the shuffle, so a
    heavily repeated row costs one row per task on the wire.

    With ``order_col`` (a position such as a row number), rows are compared
    on the other columns and the copy with the smallest position is kept,
    with its position.
    """
    if order_col is None:
        return df.distinct()
    data = [c for c in df.columns if c != order_col]
    return df.groupBy(*data).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def with_total_amount(df: DataFrame, price: str, quantity: str | None = None, out: str = "total_amount") -> DataFrame:
    """Add ``price * quantity``; quantity is 1 when the table has none.

    The price must be numeric: multiplying text would silently copy it in
    some tools, so it is refused here.
    """
    ptype = df.schema[price].dataType
    if not isinstance(ptype, NUMERIC):
        raise TypeError(f"{price} must be numeric to derive {out}, found {ptype.simpleString()}")
    qty = F.col(quantity) if quantity else F.lit(1)
    return df.withColumn(out, F.col(price) * qty)
