"""Ranking and numbering that stay parallel when the data does not fit one task.

``rank() OVER (ORDER BY v)`` without a PARTITION BY makes Spark move every row
to a single partition.  The operators here split the value range into buckets
using quantile cut points (a small, bounded list), rank inside each bucket in
parallel, and add the number of rows in all earlier buckets, which comes from
a per-bucket count table of at most ``buckets + 1`` rows.

Buckets are assigned with a binary search over the cut points, in generated
code for a few hundred cut points and on the JVM beyond that.

The same idea numbers rows within a key when one key is hot: rows of that key are
spread over value buckets, numbered per (key, bucket), and shifted by the sizes
of the key's earlier buckets.

Cut points only affect balance, never the result: every row is ranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition of the session (at least 1)."""
    try:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        n = 200
    return max(1, n)


def cut_points(df: DataFrame, value: str, buckets: int) -> list[float]:
    """Sorted, distinct approximate quantiles splitting ``value`` into buckets."""
    return cut_points_and_hot_values(df, value, buckets)[0]


def cut_points_and_hot_values(df: DataFrame, value: str, buckets: int) -> tuple[list[float], list[float]]:
    """Distinct quantile cut points, and the values that fill a whole bucket
    or more (they come out as two or more of the quantiles)."""
    if buckets <= 1:
        return [], []
    src = df.select(F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    probs = [i / buckets for i in range(1, buckets)]
    cuts = [c for c in src.approxQuantile("_v", probs, 1.0 / (4 * buckets)) if c is not None and not math.isnan(c)]
    hot = sorted({c for c in cuts if cuts.count(c) > 1})
    return sorted(set(cuts)), hot


# Largest number of cut points searched with a CASE tree; measured on 5M rows,
# 256 cut points cost about as much as 16, while 2,048 cost five times more.
CASE_TREE_LIMIT = 256


def _count_at_or_below(x: Column, cuts: Sequence[float]) -> Column:
    def build(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x >= F.lit(cuts[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(cuts))


def add_bucket(df: DataFrame, x: Column, cuts: Sequence[float], out: str, null_bucket: int = -1) -> DataFrame:
    """Append ``out``: the number of cut points at or below ``x`` (so a value
    equal to a cut point is the lowest value of its bucket); NULL goes to
    ``null_bucket``, NaN above every number.

    Up to ``CASE_TREE_LIMIT`` cut points the bucket is a balanced tree of
    CASE expressions (a binary search inside generated code); beyond that,
    where the generated code grows too large, Spark's ``Bucketizer`` does
    the binary search on the JVM.  Both count the cut points at or below
    ``x``.
    """
    raw, bucket = f"_{out}_x", f"_{out}_n"
    # Adding 0.0 turns -0.0 into 0.0, which the two searches would place differently.
    d = df.withColumn(raw, x.cast("double") + F.lit(0.0))
    if len(cuts) > CASE_TREE_LIMIT:
        splits = [float("-inf"), *cuts, float("inf")]
        d = Bucketizer(splits=splits, inputCol=raw, outputCol=bucket, handleInvalid="keep").transform(d)
    else:
        d = d.withColumn(bucket, _count_at_or_below(F.col(raw), cuts))
    d = d.withColumn(out, F.when(F.col(raw).isNull(), F.lit(null_bucket)).otherwise(F.col(bucket).cast("int")))
    return d.drop(raw, bucket)


def global_rank(
    df: DataFrame,
    value: str,
    out: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the competition rank of ``value``, highest first.

    Equal values share a rank and the next rank skips (1, 2, 2, 4); NULL
    values rank after all others.  Runs in parallel: the input is checkpointed
    once, the distinct values are counted, ranked per value bucket, shifted by
    the sizes of the higher buckets, and joined back on the value.  A value
    shared by many rows is one row of the count table, so heavy ties never
    crowd a single task.
    """
    nb = buckets or default_buckets(df)
    base = reliable_checkpoint(df)
    counts = base.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    cuts = cut_points(counts, value, nb)
    counts = add_bucket(counts, F.col(value), cuts, "_b")

    higher_in_bucket = (
        Window.partitionBy("_b")
        .orderBy(F.col(value).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(higher_in_bucket), F.lit(0)))

    # At most len(cuts) + 2 rows: safe to order on one partition and broadcast.
    sizes = counts.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    higher_buckets = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_bn").over(higher_buckets), F.lit(0)).alias("_off"))

    ranked = counts.join(F.broadcast(offsets), "_b").select(
        F.col(value).alias("_rv"),
        (F.col("_off") + F.col("_before") + F.lit(1)).cast("int").alias(out),
    )
    return base.join(ranked, base[value].eqNullSafe(ranked["_rv"])).drop("_rv")


def order_buckets(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    buckets: int | None = None,
    sample_from: DataFrame | None = None,
    tie_id: str | None = None,
    tie_sample_from: DataFrame | None = None,
) -> DataFrame:
    """Append ``out``, a bucket number that splits the rows of busy ``keys``.

    A key with more than one bucket's share of all rows is busy. Its rows are
    numbered by value, so that a lower bucket comes earlier in the order of
    ``number_within``; all rows of other keys get 0. With a numeric ``tie_id``,
    rows of a hot value (one filling a bucket or more, NULL included) are split
    further by id. The other arguments are those of ``number_within``.
    """
    nb = buckets or default_buckets(df)
    sample = sample_from if sample_from is not None else df
    # Fewer than ``nb`` keys can be busy, so they can be broadcast.
    counts = sample.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(F.count(F.lit(1)).alias("_kn"))
    busy = counts.where(F.col("_kn") * nb > sample.agg(F.count(F.lit(1))).scalar())
    same_key = reduce(and_, [df[k].eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    d = df.join(F.broadcast(busy), same_key, "left")

    # NULL comes last, as the lowest number does; adding 0.0 turns -0.0 into 0.0.
    lowest = float("-inf")
    x = F.coalesce(F.col(value).cast("double") + F.lit(0.0), F.lit(lowest))
    cuts, hot = cut_points_and_hot_values(sample.select(x.alias("_x")), "_x", nb)
    cuts = [c for c in cuts if c > lowest]
    d = add_bucket(d, F.col(value), cuts, "_vb")
    place = F.lit(len(cuts) + 2).cast("long") - F.col("_vb")
    if tie_id is not None and hot:
        # A hot value is the lowest of its bucket, so its rows come last there.
        id_cuts = cut_points(tie_sample_from if tie_sample_from is not None else df, tie_id, nb)
        d = add_bucket(d, F.col(tie_id), id_cuts, "_i", len(id_cuts) + 1)
        place = place * F.lit(len(id_cuts) + 3) + F.when(x.isin(*hot), F.col("_i") + 1).otherwise(0)
    d = d.withColumn(out, F.when(F.col("_kn").isNull(), F.lit(0)).otherwise(place))
    return d.select(*df.columns, out)


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tiebreak: Sequence[Column] = (),
    out: str = "row_number",
    buckets: int | None = None,
    sample_from: DataFrame | None = None,
    tie_id: str | None = None,
    tie_sample_from: DataFrame | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, 3... within each ``keys`` group by ``value`` descending
    (NULL last), then by ``tie_id`` ascending (NULL last) when given, then by
    ``tiebreak``.

    Rows of a key holding a large share of the rows are spread over value
    buckets (``order_buckets``) and numbered by many tasks.  With a numeric
    ``tie_id`` (a line id), even a key whose rows all tie on one value is split.
    Busy keys and cut points come from ``sample_from`` / ``tie_sample_from``
    (default ``df``); pass a cheap source of the same keys and values, such as
    a pruned scan, to avoid recomputing an expensive input.
    Where ``df`` already has its column of ``order_buckets``, name it in
    ``bucket``; those rows are then numbered where a join on it has put them.
    """
    keys = list(keys)
    d = df
    if bucket is None:
        d = order_buckets(df, keys, value, "_b", buckets, sample_from, tie_id, tie_sample_from)
        # Rows that a join has already placed by key would otherwise stay together, buckets or not.
        d = d.repartition(*keys, "_b")
    by = bucket or "_b"
    order = [F.col(value).desc_nulls_last()]
    if tie_id is not None:
        order.append(F.col(tie_id).asc_nulls_last())
    numbered = d.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, by).orderBy(*order, *tiebreak)))

    # Only busy keys have buckets above 0, and so rows in earlier buckets.
    sizes = d.where(F.col(by) > 0).groupBy(*keys, by).agg(F.count(F.lit(1)).alias("_bn"))
    earlier = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col(by).alias("_ob"),
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off"),
    )
    same_key = [numbered[k].eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    joined = numbered.join(offsets, reduce(and_, same_key, F.col(by) == F.col("_ob")), "left")
    place = (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("int")
    return joined.select(*df.columns, place.alias(out))


def rank_at_most(df: DataFrame, value: str, k: int, out: str = "rank") -> DataFrame:
    """Rows whose competition rank by ``value`` (highest first, NULL last) is
    at most ``k``; ties at the cut are all kept.

    A value qualifies if it is among the ``k`` highest rows, and its rank is its
    first place there. Those rows are found by a partial top-k, and all rows
    are then filtered where they are. However many tie, they never meet in
    one task.
    """
    highest = df.select(F.col(value).alias("_top")).orderBy(F.col("_top").desc_nulls_last()).limit(k)
    place = F.rank().over(Window.orderBy(F.col("_top").desc_nulls_last()))
    ranks = highest.withColumn(out, place).distinct()
    return df.join(F.broadcast(ranks), F.col(value).eqNullSafe(F.col("_top"))).drop("_top")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str, out: str = "group_max") -> DataFrame:
    """Rows whose ``value`` equals the largest non-NULL value of their
    ``keys`` group, ties kept; rows with a NULL key or value never qualify.

    The per-group maximum is combined map-side; rows are matched back on
    (keys, value), which hashes a hot group's rows by value across tasks
    instead of sending the whole group to one.
    """
    keys = list(keys)
    valid = df.where(F.col(value).isNotNull())
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    highest = valid.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(F.max(value).alias(out))
    on = F.col(value) == F.col(out)
    for k in keys:
        on = on & (F.col(k) == F.col(f"_g_{k}"))
    return valid.join(highest, on).drop(*[f"_g_{k}" for k in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (ties at the cut are cut).

    Planned as a partial top-k per task followed by one small merge, never
    a full sort of the input.
    """
    return df.orderBy(*order).limit(k)


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    amounts: dict[str, Column],
    cuts: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add, for each name in ``amounts``, the sum of that amount over the rows
    of the same ``keys`` group that come strictly earlier in ``order``
    (ascending, or descending with ``descending``; NULL comes last).

    ``order`` must be numeric and unique within a group.  Rows of a group are
    spread over ``order`` buckets at ``cuts``: each (group, bucket) sums its
    own earlier rows, and a per-(group, bucket) total table (at most
    ``len(cuts) + 2`` rows per group) supplies the sums of earlier buckets.
    A group holding a large share of the rows is therefore summed by many
    tasks, never one.
    """
    keys = list(keys)
    null_bucket = -1 if descending else len(cuts) + 2
    d = add_bucket(df, F.col(order), cuts, "_b", null_bucket)
    for name, amount in amounts.items():
        d = d.withColumn(f"_a_{name}", amount)
    within = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    local = Window.partitionBy(*keys, "_b").orderBy(within).rowsBetween(Window.unboundedPreceding, -1)
    for name in amounts:
        d = d.withColumn(f"_l_{name}", F.coalesce(F.sum(f"_a_{name}").over(local), F.lit(0)))
    sizes = d.groupBy(*keys, "_b").agg(*[F.sum(f"_a_{n}").alias(f"_s_{n}") for n in amounts])
    bucket_order = F.col("_b").desc() if descending else F.col("_b").asc()
    earlier = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        F.col("_b").alias("_ob"),
        *[F.coalesce(F.sum(f"_s_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in amounts],
    )
    cond = F.col("_b") == F.col("_ob")
    for k in keys:
        cond = cond & d[k].eqNullSafe(F.col(f"_k_{k}"))
    out = d.join(offsets, cond)
    for name in amounts:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    helpers = ["_b", "_ob", *[f"_k_{k}" for k in keys]]
    helpers += [f"_{p}_{n}" for n in amounts for p in ("a", "l", "o")]
    return out.drop(*helpers)
