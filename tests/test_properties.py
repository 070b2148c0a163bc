"""Results do not depend on how Spark splits the work; filter spellings agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import in_year
from ledgerline.plans import sales, shop


@pytest.mark.parametrize(
    "query",
    [sales.sales_leaderboard, sales.customer_line_numbers, sales.customers_above_average, sales.sales_customer_summary],
    ids=lambda q: q.__name__,
)
def test_same_rows_whatever_the_partition_count(spark, odd_dir, query):
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted((tuple(r) for r in query(spark, odd_dir).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


@pytest.mark.parametrize("year", [2018, 2021, 2024])
def test_year_and_range_filters_agree(spark, odd_dir, year):
    customers = shop.customers_scan(spark, odd_dir)
    by_range = customers.where(in_year("join_date", year))
    by_year = customers.where(F.year("join_date") == year)
    assert by_range.exceptAll(by_year).count() == 0 and by_year.exceptAll(by_range).count() == 0


@pytest.mark.parametrize("keep_right", [False, True])
def test_split_outer_join_equals_spark_outer_join(spark, keep_right):
    import random

    from ledgerline.operators.joins import outer_join

    rng = random.Random(5)
    # Made-up rows: key 1 holds most right-side rows; both sides have NULL and unmatched keys.
    left = spark.createDataFrame([(k, f"l{k}") for k in [None, 1, 2, 3, 3, 7]], "lk long, lv string")
    right = spark.createDataFrame(
        [(1 if rng.random() < 0.7 else rng.choice([None, 2, 3, 9]), i) for i in range(300)], "rk long, rv long"
    )
    ours = outer_join(left, right, "lk", "rk", keep_right=keep_right).select("lk", "lv", "rk", "rv")
    plain = left.join(right, F.col("lk") == F.col("rk"), "full" if keep_right else "left").select("lk", "lv", "rk", "rv")
    assert ours.count() == plain.count()
    assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0
