"""Shop queries against DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest
from oracle import assert_same

from ledgerline.plans import shop

NAMES = [
    "customers_scan", "customer_names_cities", "distinct_categories", "delivered_orders",
    "category_price_filter", "state_year_customers", "customers_joined_in_year",
    "orders_date_between", "orders_since", "price_tiers", "order_count", "delivered_revenue",
    "category_avg_price", "category_avg_having", "category_price_range", "status_summary",
    "delivery_counts", "orders_with_customers", "customers_with_orders", "orders_right_join",
    "customers_orders_full_join", "order_lines", "customer_order_history",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shop_matches_sql(spark, data_root, folder, name):
    import os

    data_dir = os.path.join(data_root, folder)
    query = getattr(shop, name)
    sql = getattr(shop, name.upper() + "_SQL")
    assert_same(query(spark, data_dir), data_dir, sql)


def test_year_filter_is_pushed_to_the_scan(spark, sf001):
    plan = shop.customers_joined_in_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(join_date,2024-01-01)" in plan
    assert "LessThan(join_date,2025-01-01)" in plan


def test_status_summary_sorted_by_revenue(spark, sf001):
    rows = shop.status_summary(spark, sf001).collect()
    revenues = [r.total_revenue for r in rows if r.total_revenue is not None]
    assert revenues == sorted(revenues, reverse=True)
    assert all(r.total_revenue is not None for r in rows[: len(revenues)])
