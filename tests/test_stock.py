"""Stock after adjustments and orders, and numbering of a customer that fills one join partition."""

from __future__ import annotations

import os
import re

import pytest
from oracle import assert_same

from ledgerline.plans import changes, sales


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stock_after_orders(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    verdicts = str(tmp_path / "verdicts")
    changes.place_order_batches(spark, data_dir).write.parquet(verdicts)
    sql = f"""
    SELECT product_id, product_name, stock_qty, a AS adjusted_out, o AS ordered_out, stock_qty - a - o AS stock_after,
           COALESCE(stock_qty - a - o < 0, FALSE) AS below_zero
    FROM (
      SELECT p.*,
        COALESCE((SELECT CAST(SUM(quantity) AS BIGINT) FROM (SELECT DISTINCT * FROM stock_adjustments) s
                  WHERE s.product_id = p.product_id), 0) AS a,
        COALESCE((SELECT CAST(SUM(quantity) AS BIGINT) FROM request_items i WHERE i.product_id = p.product_id
                  AND batch_id IN (SELECT batch_id FROM '{verdicts}/*.parquet' WHERE accepted)), 0) AS o
      FROM shop_products p)
    """
    assert assert_same(changes.stock_after_orders(spark, data_dir), data_dir, sql) > 0


def test_lines_of_one_customer_are_numbered_in_several_partitions(spark, data_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        numbered = sales.customer_line_numbers(spark, os.path.join(data_root, "sf0.001"))
        plan = numbered._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert re.search(r"hashpartitioning\(customer_id#\d+, _b#\d+", plan)
