"""Table profiles: schema, shape and missing-value counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATS = (T.DoubleType, T.FloatType)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for float columns: what a pandas user calls missing."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, FLOATS):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name and simple type string.

    Built from the schema alone (one row per column), so it costs no scan.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string"
    return df.sparkSession.createDataFrame(rows, schema)


def shape(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Row count and column count (one row), optionally labelled with a stage."""
    cols = [F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count")]
    out = df.agg(*cols)
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "row_count", "column_count")
    return out


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column, as rows (column_name, null_count).

    One aggregate computes every count in a single scan; the wide result is
    then unpivoted into rows.  Columns never missing get a count of 0.
    """
    cols = list(columns or df.columns)
    wide = df.agg(*[F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = wide.unpivot([], [f"c{i}" for i in range(len(cols))], "_slot", "null_count")
    mapping = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"c{i}"), F.lit(c))])
    return stacked.select(mapping[F.col("_slot")].alias("column_name"), F.col("null_count").cast("long"))


def staged_null_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Missing-value counts of several versions of a table, one row per
    (stage, column).  Each stage is a lazy plan over the same source."""
    out = None
    for stage, frame in stages.items():
        part = null_counts(frame).select(F.lit(stage).alias("stage"), "column_name", "null_count")
        out = part if out is None else out.unionByName(part)
    return out
