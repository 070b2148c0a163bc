"""The star schema of the sales extract: against SQL, its laws and a hand-worked case."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same

from ledgerline.plans import sales, star


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_schema_matches_sql(spark, data_root, folder, tmp_path):
    data_dir, out = os.path.join(data_root, folder), str(tmp_path / "star")
    n = assert_same(star.sales_star_schema(spark, data_dir, out), data_dir, star.SALES_STAR_SCHEMA_SQL)
    assert n == sales.normalize_orders(spark, data_dir).count()
    for table, key in (("customers", "customer_id"), ("products", "product_id"), ("lines", "row_id")):
        written = spark.read.parquet(os.path.join(out, table))
        assert written.count() == written.select(key).distinct().count() > 0


def test_each_attribute_takes_its_own_latest_value(spark):
    rows = [(1, "a", "old", "x", "2024-01-01"), (2, "a", None, "y", "2024-03-01"), (3, "a", " New ", None, "2024-02-01"),
            (9, "b", "first", None, "2024-02-01"), (10, "b", "second", None, "2024-02-01"), (4, None, "gone", "z", "2024-02-01")]
    df = spark.createDataFrame(rows, "row_id long, id string, name string, kind string, day string")
    got = star.latest_values(df, "id", ["name", "kind"], ["day", "row_id"]).collect()
    assert sorted(map(tuple, got)) == [("a", " New ", "y"), ("b", "second", None)]
