"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import default_buckets


def join_distinct(
    fact: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str], how: str = "inner", spread: str | None = None
) -> DataFrame:
    """Join ``fact`` to the distinct ``(key, *attrs)`` rows of ``dim``.

    A dimension with one row per address (or other repeated detail) would
    multiply every fact row; joining to its distinct projection pairs each fact
    row with each distinct attribute combination exactly once.  NULL keys never
    match.  Join strategy is left to adaptive execution, which broadcasts the
    dimension only when its measured size is under the broadcast threshold.

    ``spread`` names a column of ``fact``, never NULL, that splits the rows of
    hot keys. The dimension's rows are then repeated for each of its values that
    their key has, and both columns are joined on, so that a hot key's fact rows
    go to many tasks. They keep one task per shuffle partition: combined into
    fewer, tasks would sort many times more rows at once.
    """
    rows = dim.select(key, *attrs).distinct()
    if spread is None:
        return fact.join(rows, key, how)
    rows = rows.join(fact.select(key, spread).distinct(), key)
    return fact.repartition(default_buckets(fact), key, spread).join(rows, [key, spread], how)


def unmatched(rows: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` matches no ``other_key`` of ``other``
    (NULL keys never match).

    Only the distinct keys of ``other`` are needed, and they are combined
    map-side, so a key held by a large share of ``other`` is one row here.
    """
    keys = other.select(F.col(other_key).alias("_other_key")).distinct()
    return rows.join(keys, F.col(key) == F.col("_other_key"), "left_anti")


def outer_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, keep_right: bool = False
) -> DataFrame:
    """Left outer (or, with ``keep_right``, full outer) equi-join whose ``right``
    side may hold a hot key.

    Adaptive execution splits a hot key of an inner join on either side, of an
    outer join only on its preserved side, and of a full outer join not at all.
    So ``right`` is joined once, as either side of an inner join or as the
    preserved side, and the unmatched rows of ``left`` are added; for those,
    only the distinct keys of ``right`` are looked at. The two key columns
    must have different names.
    """
    matched = right.join(left, F.col(left_key) == F.col(right_key), "left" if keep_right else "inner")
    columns = [*left.columns, *right.columns]
    return matched.select(*columns).unionByName(unmatched(left, left_key, right, right_key), allowMissingColumns=True)
