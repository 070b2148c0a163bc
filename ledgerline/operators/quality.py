"""Set-based data-quality checks over a declared table spec.

A row-store database enforces keys and CHECK constraints one row at a time as
rows arrive.  On Spark the same rules run as a few aggregates and anti-joins
over whole tables, and every check returns its findings as rows of

    (table_name, rule, row_key, row_count)

where ``row_key`` is the offending row's primary key (NULL keys form one group)
and ``row_count`` the number of offending rows with that key.  Repeated rows
each count.  Checks are lazy and union into one report plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import fold_case_and_accents
from ledgerline.sources.schemas import TableSpec

VIOLATION_SCHEMA = "table_name string, rule string, row_key bigint, row_count bigint"


def _violations(df: DataFrame, table: str, rule: Column | str, key: str) -> DataFrame:
    """Count offending rows per (rule, key)."""
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return (
        df.select(rule_col.alias("rule"), F.col(key).cast("long").alias("row_key"))
        .groupBy("rule", "row_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "rule", "row_key", "row_count")
    )


def _flagged(df: DataFrame, table: str, key: str, flags: Mapping[str, Column]) -> DataFrame:
    """One pass: tag each row with the names of the rules it fails, explode
    the tags, and count per (rule, key)."""
    if not flags:
        return empty_violations(df.sparkSession)
    tags = F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()])
    failing = F.filter(tags, lambda x: x.isNotNull())
    exploded = df.select(F.col(key), F.explode(failing).alias("_rule"))
    return _violations(exploded, table, F.col("_rule"), key)


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys held by two or more rows ('duplicate_key') and rows whose key is
    NULL ('null_key', one row per table)."""
    key = spec.key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(
        F.lit(spec.name).alias("table_name"),
        F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("rule"),
        F.col(key).cast("long").alias("row_key"),
        "row_count",
    )


def comparable(c: Column) -> Column:
    """The value compared for case- and accent-insensitive uniqueness."""
    return fold_case_and_accents(c)


def check_unique(df: DataFrame, spec: TableSpec, column: str, rule: str | None = None) -> DataFrame:
    """Rows whose ``column`` equals (ignoring case and accents) the value of a
    row with a different non-NULL key.  NULL values never clash.

    Per value, the smallest and largest non-NULL key tell whether two
    different keys share it, so no group of keys is ever collected.
    """
    key = spec.key
    rule = rule or f"unique_{column}"
    vals = df.where(F.col(column).isNotNull()).select(F.col(key), comparable(F.col(column)).alias("_v"))
    per_value = vals.groupBy("_v").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    joined = vals.join(per_value, "_v")
    k = F.col(key)
    clash = (k.isNotNull() & (F.col("_lo") != F.col("_hi"))) | (k.isNull() & F.col("_hi").isNotNull())
    return _violations(joined.where(clash), spec.name, rule, key)


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """NULLs in required columns: rule 'not_null:<column>'."""
    flags = {f"not_null:{c}": F.col(c).isNull() for c in spec.required}
    return _flagged(df, spec.name, spec.key, flags)


def check_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Value rules: a row fails only when a rule is FALSE (NULL passes)."""
    flags = {name: ~F.coalesce(F.expr(expr), F.lit(True)) for name, expr in spec.rules.items()}
    return _flagged(df, spec.name, spec.key, flags)


def check_lengths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text longer than its declared length in characters: 'too_long:<column>'."""
    flags = {f"too_long:{c}": F.length(F.col(c)) > n for c, n in spec.lengths.items()}
    return _flagged(df, spec.name, spec.key, flags)


def check_foreign_key(child: DataFrame, spec: TableSpec, column: str, parent: DataFrame) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key (anti-join).

    Any parent row counts as a match, valid or not.
    """
    _, parent_key, rule = spec.references[column]
    keys = parent.select(F.col(parent_key).alias("_pk"))
    orphans = child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")
    return _violations(orphans, spec.name, rule, spec.key)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_fits_types(df: DataFrame, spec: TableSpec, types: Mapping[str, str]) -> DataFrame:
    """Present values that do not convert to their declared type:
    'bad_type:<column>' (for example text loaded for a date or number column)."""
    flags = {
        f"bad_type:{c}": F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in types.items()
    }
    return _flagged(df, spec.name, spec.key, flags)


def check_row_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Not-null, value and length rules of one table in a single scan: every
    row is tagged with all the per-row rules it fails, then counted."""
    flags = {f"not_null:{c}": F.col(c).isNull() for c in spec.required}
    flags.update({name: ~F.coalesce(F.expr(expr), F.lit(True)) for name, expr in spec.rules.items()})
    flags.update({f"too_long:{c}": F.length(F.col(c)) > n for c, n in spec.lengths.items()})
    return _flagged(df, spec.name, spec.key, flags)
