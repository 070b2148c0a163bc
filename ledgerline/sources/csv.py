"""Headed CSV that round-trips tricky text.

Spark's CSV defaults trim spaces on write, escape quotes with a backslash and
split records at embedded newlines.  These helpers write RFC-4180 style
(doubled quotes, no trimming) and read back with multi-line records.

``read_csv`` follows the common data-analysis convention for missing values:
empty text and the tokens in ``MISSING_TOKENS`` read as NULL.  Types are then
inferred with one aggregate over the text columns: a column becomes bigint if
every present value is an integer, double if every present value is a number,
and string otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text read as a missing value (the usual defaults of data-frame CSV readers).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as one headed CSV data set (a folder of part files).

    NULL is written as an empty field and an empty string as ``""``; no index
    column is added.  By default an existing ``path`` is an error, so a rerun
    never appends to (or silently replaces) an earlier export.
    """
    df.write.mode(mode).options(**_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)
    return path


def _text_reader(spark: SparkSession, multi_line: bool):
    return spark.read.options(**_OPTIONS).option("multiLine", str(multi_line).lower())


def read_csv_as_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """All columns as text, with missing-value tokens turned into NULL.

    ``multi_line`` allows newlines inside quoted fields; it stops Spark from
    splitting one file across tasks, so turn it off for large files known to
    hold single-line records.
    """
    raw = _text_reader(spark, multi_line).option("inferSchema", "false").csv(path)
    tokens = F.array(*[F.lit(t) for t in MISSING_TOKENS])
    return raw.select(
        *[
            F.when(F.col(c).isNull() | F.array_contains(tokens, F.col(c)), F.lit(None).cast("string"))
            .otherwise(F.col(c))
            .alias(c)
            for c in raw.columns
        ]
    )


def infer_types(text: DataFrame, written: T.StructType | None = None) -> dict[str, T.DataType]:
    """Pick bigint, double or string for each text column in one aggregate.

    A column without values tells nothing: it gets its type in ``written``, or string.
    """
    known = {f.name: f.dataType for f in written.fields} if written is not None else {}
    aggs = []
    for i, c in enumerate(text.columns):
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.count(col.try_cast("long")).alias(f"l{i}"),
            F.count(col.try_cast("double")).alias(f"d{i}"),
        ]
    stats = text.agg(*aggs).first()
    types: dict[str, T.DataType] = {}
    for i, c in enumerate(text.columns):
        n, longs, doubles = stats[f"n{i}"], stats[f"l{i}"], stats[f"d{i}"]
        if n == 0:
            types[c] = known.get(c, T.StringType())
        elif longs == n:
            types[c] = T.LongType()
        elif doubles == n:
            types[c] = T.DoubleType()
        else:
            types[c] = T.StringType()
    return types


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
    written: T.StructType | None = None,
) -> DataFrame:
    """Read a headed CSV; missing tokens become NULL; types are declared or inferred.

    ``written`` gives the types of columns without values when types are inferred.
    """
    text = read_csv_as_text(spark, path, multi_line)
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else infer_types(text, written)
    return text.select(*[F.col(c).cast(types[c]).alias(c) for c in text.columns])


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV written by ``write_csv`` back to the exact values written:
    an empty field is NULL, ``""`` is the empty string, no token is special."""
    # An unquoted empty field is NULL; with the NULL marker set to a character
    # that cannot occur in a field, a quoted empty field stays an empty string.
    return (
        _text_reader(spark, multi_line)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )
