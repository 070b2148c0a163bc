"""Sales analyses against DuckDB SQL over the same extract."""

from __future__ import annotations

import pytest
from oracle import assert_same

from ledgerline.plans import sales

CASES = [
    (sales.normalize_customers, sales.NORMALIZE_CUSTOMERS_SQL),
    (sales.normalize_orders, sales.NORMALIZE_ORDERS_SQL),
    (sales.normalize_products, sales.NORMALIZE_PRODUCTS_SQL),
    (sales.lines_above_average, sales.LINES_ABOVE_AVERAGE_SQL),
    (sales.customer_max_lines, sales.CUSTOMER_MAX_LINES_SQL),
    (sales.customer_totals, sales.CUSTOMER_TOTALS_SQL),
    (sales.customers_above_line_average, sales.CUSTOMERS_ABOVE_LINE_AVERAGE_SQL),
    (sales.customers_above_average, sales.CUSTOMERS_ABOVE_AVERAGE_SQL),
    (sales.customer_max_value, sales.CUSTOMER_MAX_VALUE_SQL),
    (sales.single_order_customers, sales.SINGLE_ORDER_CUSTOMERS_SQL),
    (sales.customer_rank, sales.CUSTOMER_RANK_SQL),
    (sales.customer_line_numbers, sales.CUSTOMER_LINE_NUMBERS_SQL),
    (sales.top_ranked_customers, sales.TOP_RANKED_CUSTOMERS_SQL),
    (sales.sales_leaderboard, sales.SALES_LEADERBOARD_SQL),
    (sales.top_customers, sales.TOP_CUSTOMERS_SQL),
    (sales.bottom_customers, sales.BOTTOM_CUSTOMERS_SQL),
    (sales.sales_customer_summary, sales.SALES_CUSTOMER_SUMMARY_SQL),
    (sales.sales_normalize, sales.SALES_NORMALIZE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_sales_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_sales_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


MORE = [
    (sales.region_segment_sales, sales.REGION_SEGMENT_SALES_SQL),
    (sales.monthly_sales, sales.MONTHLY_SALES_SQL),
    (sales.product_sales_rank, sales.PRODUCT_SALES_RANK_SQL),
    (sales.repeat_customers, sales.REPEAT_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("query,sql", MORE, ids=[q.__name__ for q, _ in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_sales_analyses_match_sql(spark, data_root, folder, query, sql):
    import os

    data_dir = os.path.join(data_root, folder)
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_preview_follows_stored_order(spark, data_root, folder):
    import os

    data_dir = os.path.join(data_root, folder)
    assert_same(sales.sales_preview(spark, data_dir), data_dir, sales.SALES_PREVIEW_SQL, ordered=True)
