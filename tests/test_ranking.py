"""Parallel ranking operators against brute force on tied, skewed and NULL-holding input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import global_rank, number_within, order_buckets, rank_at_most


def _values(n, seed):
    rng = random.Random(seed)
    # Made-up values: a third of rows share one value, a few NULLs, the rest spread out.
    out = []
    for i in range(n):
        r = rng.random()
        if r < 0.33:
            v = 50.0
        elif r < 0.36:
            v = None
        else:
            v = float(rng.randint(0, 400)) / 4
        out.append((i, "hot" if r < 0.5 else f"k{rng.randint(0, 30)}", v))
    return out


def _brute_rank(rows):
    present = [v for _, _, v in rows if v is not None]
    ranks = {}
    for i, _, v in rows:
        ranks[i] = len(present) + 1 if v is None else 1 + sum(1 for p in present if p > v)
    return ranks


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_rank_matches_brute_force(spark, buckets):
    rows = _values(3000, buckets)
    df = spark.createDataFrame(rows, "id long, k string, v double")
    got = {r.id: r.rk for r in global_rank(df, "v", out="rk", buckets=buckets).collect()}
    assert got == _brute_rank(rows)


def test_global_rank_matches_spark_rank(spark):
    rows = _values(2000, 7)
    df = spark.createDataFrame(rows, "id long, k string, v double")
    plain = df.withColumn("rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    ours = global_rank(df, "v", out="rk", buckets=5)
    assert plain.exceptAll(ours.select(*plain.columns)).count() == 0


@pytest.mark.parametrize("buckets", [1, 4, 32])
def test_number_within_matches_brute_force(spark, buckets):
    rows = _values(3000, 11)
    df = spark.createDataFrame(rows, "id long, k string, v double")
    got = {r.id: r.n for r in number_within(df, ["k"], "v", tiebreak=[F.col("id").asc()], out="n", buckets=buckets).collect()}
    want = {}
    by_key = {}
    for i, k, v in rows:
        by_key.setdefault(k, []).append((i, v))
    for k, items in by_key.items():
        items.sort(key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
        for pos, (i, _) in enumerate(items, start=1):
            want[i] = pos
    assert got == want


def test_rank_at_most_keeps_ties(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 9.0), (3, 9.0), (4, 8.0), (5, None)], "id long, v double")
    assert sorted(r.id for r in rank_at_most(df, "v", 2).collect()) == [1, 2, 3]
    plan = rank_at_most(df, "v", 2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject(limit=2" in plan  # only the highest distinct values are ranked


def test_tied_totals_share_ranks(spark):
    # Made-up customer totals with a tie at third place.
    df = spark.createDataFrame([("A", 200.0), ("B", 120.0), ("C", 70.0), ("D", 70.0), ("E", 10.0)], "c string, t double")
    assert [r.rk for r in global_rank(df, "t", out="rk").orderBy("c").collect()] == [1, 2, 3, 3, 5]


@pytest.mark.parametrize("nbuckets", [1, 5])
def test_running_sums_match_brute_force(spark, nbuckets):
    from ledgerline.operators.ranking import cut_points, running_sums

    rng = random.Random(3)
    # Made-up usage: one resource holds most rows.
    rows = [(b, "hot" if rng.random() < 0.6 else f"r{rng.randint(0, 5)}", rng.randint(1, 9)) for b in range(1, 400)]
    df = spark.createDataFrame(rows, "batch_id long, resource string, amount long")
    cuts = cut_points(df, "batch_id", nbuckets)
    got = {(r.resource, r.batch_id): r.before for r in running_sums(df, ["resource"], "batch_id", {"before": F.col("amount")}, cuts).collect()}
    want = {}
    for b, res, _ in rows:
        want[(res, b)] = sum(a for bb, rr, a in rows if rr == res and bb < b)
    assert got == want


@pytest.mark.parametrize("buckets", [1, 4, 32])
def test_number_within_splits_heavy_ties_exactly(spark, buckets):
    rng = random.Random(buckets)
    # Made-up lines: one key holds most rows and most of those tie on one value;
    # some ids repeat under two names, some values are NULL.
    rows = []
    for i in range(2500):
        k = "hot" if rng.random() < 0.7 else f"k{rng.randint(0, 20)}"
        v = 5.0 if rng.random() < 0.6 else (None if rng.random() < 0.05 else float(rng.randint(0, 50)))
        rows.append((i, k, v, "a"))
        if rng.random() < 0.05:
            rows.append((i, k, v, "b"))
    df = spark.createDataFrame(rows, "id long, k string, v double, name string")
    got = number_within(df, ["k"], "v", tiebreak=[F.col("name").asc()], out="n", buckets=buckets, tie_id="id")
    got = {(r.id, r.name): r.n for r in got.collect()}
    want = {}
    by_key = {}
    for i, k, v, name in rows:
        by_key.setdefault(k, []).append((i, v, name))
    for items in by_key.values():
        items.sort(key=lambda t: (t[1] is None, -(t[1] or 0), t[0], t[2]))
        for pos, (i, _, name) in enumerate(items, start=1):
            want[(i, name)] = pos
    assert got == want


def test_ranking_on_empty_and_all_null_input(spark):
    empty = spark.createDataFrame([], "id long, k string, v double")
    assert global_rank(empty, "v", out="rk").count() == 0
    assert number_within(empty, ["k"], "v", out="n", tie_id="id").count() == 0
    nulls = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", None)], "id long, k string, v double")
    assert sorted(r.rk for r in global_rank(nulls, "v", out="rk").collect()) == [1, 1, 1]
    got = {r.id: r.n for r in number_within(nulls, ["k"], "v", out="n", tie_id="id").collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_both_bucket_searches_agree(spark):
    from ledgerline.operators import ranking

    # Made-up values, including cut points themselves, NULL and NaN.
    vals = [None, float("nan"), -5.0, 0.0, 0.5, 1.0, 2.5, 3.0, 300.0, 1e9]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    cuts = [float(c) for c in range(0, ranking.CASE_TREE_LIMIT + 10)]
    small = [0.0, 1.0, 3.0]
    by_tree = {repr(r.x): r.b for r in ranking.add_bucket(df, F.col("x"), small, "b").collect()}
    assert by_tree == {"None": -1, "nan": 3, "-5.0": 0, "0.0": 1, "0.5": 1, "1.0": 2, "2.5": 2, "3.0": 3, "300.0": 3, "1000000000.0": 3}
    by_search = {repr(r.x): r.b for r in ranking.add_bucket(df, F.col("x"), cuts, "b").collect()}
    expected = {repr(v): (-1 if v is None else sum(1 for c in cuts if c <= v)) for v in vals if v is None or v == v}
    assert {k: v for k, v in by_search.items() if k != "nan"} == expected
    assert by_search["nan"] > len(cuts) - 1


def test_negative_zero_falls_into_the_bucket_of_zero(spark):
    from ledgerline.operators.ranking import CASE_TREE_LIMIT, add_bucket

    df = spark.createDataFrame([(-0.0,), (0.0,)], "x double")
    for cuts in ([0.0, 1.0], [float(c) for c in range(CASE_TREE_LIMIT + 1)]):
        assert [r.b for r in add_bucket(df, F.col("x"), cuts, "b").collect()] == [1, 1]


def test_ties_at_the_last_rank_never_meet_in_one_task(spark):
    df = spark.range(0, 20_000, 1, 8).selectExpr("id", "if(id < 2, 9 - id, 5) as v", "if(id % 2 = 0, null, 1) as `_n`")
    top = rank_at_most(df, "v", 3)
    assert {(r["rank"], r["count"]) for r in top.groupBy("rank").count().collect()} == {(1, 1), (2, 1), (3, 19_998)}
    assert len({r[0] for r in top.select(F.spark_partition_id()).distinct().collect()}) == 8
    assert rank_at_most(df.selectExpr("id", "cast(null as int) as v"), "v", 1).count() == 20_000
    assert rank_at_most(df, "v", 2).count() == 2


def test_rows_of_a_busy_key_are_split_even_without_values(spark):
    # Made-up rows: the NULL key holds most of them, and none of those has a value.
    df = spark.range(1000).selectExpr("id", "if(id % 10 = 0, 'k' || id, null) as k", "if(id % 10 = 0, 1.0D, null) as v")
    split = order_buckets(df, ["k"], "v", "b", buckets=8, tie_id="id")
    sizes = {(r.k, r.b): r["count"] for r in split.groupBy("k", "b").count().collect()}
    assert max(sizes.values()) <= 250 and {b for k, b in sizes if k is not None} == {0}
    got = number_within(df, ["k"], "v", out="n", buckets=8, tie_id="id").where("k is null").orderBy("id").collect()
    assert [r.n for r in got] == list(range(1, 901))
