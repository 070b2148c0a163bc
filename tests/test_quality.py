"""Shop quality checks against DuckDB SQL, plus one injected violation per rule."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same

from ledgerline.plans import quality

CASES = [
    (quality.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    (quality.check_unique_email, quality.CHECK_UNIQUE_EMAIL_SQL),
    (quality.check_not_null_columns, quality.CHECK_NOT_NULL_SQL),
    (quality.check_value_rules, quality.CHECK_RULES_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_types, quality.CHECK_TYPES_SQL),
    (quality.shop_quality_report, quality.SHOP_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_matches_sql(spark, data_root, folder, query, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_report_has_no_repeated_keys(spark, odd_dir):
    report = quality.shop_quality_report(spark, odd_dir)
    assert report.count() == report.select("table_name", "rule", "row_key").distinct().count()


def _shop(spark, customers=(), products=(), orders=(), items=()):
    from ledgerline.sources import schemas as s

    return {
        "shop_customers": spark.createDataFrame(list(customers), s.SHOP_CUSTOMERS),
        "shop_products": spark.createDataFrame(list(products), s.SHOP_PRODUCTS),
        "shop_orders": spark.createDataFrame(list(orders), s.SHOP_ORDERS),
        "shop_order_items": spark.createDataFrame(list(items), s.SHOP_ORDER_ITEMS),
    }


def test_each_injected_violation_is_reported_once(spark):
    import datetime as dt
    from decimal import Decimal as D

    d = dt.date(2024, 8, 1)
    # Made-up shop rows, each breaking one rule.
    customers = [
        (1, "Ana", "Lee", "ana@example.test", "Pune", "MH", d, None),
        (2, "Bo", "Kim", "ANA@example.test", "Pune", "MH", d, True),  # e-mail clash, other case
        (3, "C" * 51, "Ng", "c@example.test", "Goa", "GA", d, False),  # first_name too long
        (3, "Cy", "Ng", "c3@example.test", "Goa", "GA", d, False),  # repeated key
        (None, "Di", "Ox", "d@example.test", None, "KA", d, False),  # NULL key and city
    ]
    products = [
        (10, "Lamp", "Home", "Lux", D("-5.00"), 3),  # price rule
        (11, "Desk", "Home", "Lux", D("99.00"), -1),  # stock rule
    ]
    orders = [
        (100, 1, d, "Lost", D("10.00")),  # status rule
        (101, 999, d, "Shipped", D("-1.00")),  # unknown customer, negative total
    ]
    items = [
        (1000, 100, 10, 0, D("5.00"), D("125.00")),  # quantity and discount rules
        (1001, 555, 77, 1, D("5.00"), None),  # unknown order and product
    ]
    report = quality.quality_report(_shop(spark, customers, products, orders, items))
    got = {(r.table_name, r.rule, r.row_key): r.row_count for r in report.collect()}
    assert got == {
        ("shop_customers", "duplicate_key", 3): 2,
        ("shop_customers", "null_key", None): 1,
        ("shop_customers", "unique_email", 1): 1,
        ("shop_customers", "unique_email", 2): 1,
        ("shop_customers", "not_null:customer_id", None): 1,
        ("shop_customers", "not_null:city", None): 1,
        ("shop_customers", "too_long:first_name", 3): 1,
        ("shop_products", "unit_price_positive", 10): 1,
        ("shop_products", "stock_non_negative", 11): 1,
        ("shop_orders", "status_allowed", 100): 1,
        ("shop_orders", "total_non_negative", 101): 1,
        ("shop_orders", "fk_customer", 101): 1,
        ("shop_order_items", "quantity_positive", 1000): 1,
        ("shop_order_items", "discount_range", 1000): 1,
        ("shop_order_items", "fk_order", 1001): 1,
        ("shop_order_items", "fk_product", 1001): 1,
    }


def test_values_that_do_not_fit_their_type(spark):
    from ledgerline.operators.quality import check_fits_types
    from ledgerline.sources.schemas import CUSTOMERS_SPEC

    # Made-up rows loaded as text: one date and one flag do not parse.
    rows = [(1, "2024-01-05", "true"), (2, "05/01/2024", "maybe"), (3, None, None)]
    df = spark.createDataFrame(rows, "customer_id long, join_date string, is_premium string")
    got = {(r.rule, r.row_key) for r in check_fits_types(df, CUSTOMERS_SPEC, {"join_date": "date", "is_premium": "boolean"}).collect()}
    assert got == {("bad_type:join_date", 2), ("bad_type:is_premium", 2)}
