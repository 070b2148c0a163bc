"""The shop jobs on a small seed shop written to Parquet; answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from ledgerline.plans import changes, shop
from ledgerline.sources import schemas as s


# A made-up shop: all of its people, goods and orders are invented.
CUSTOMERS = [
    (11, "Lena", "Holm", "lena@example.test", "Umber", "North", dt.date(2024, 2, 11), True),
    (12, "Otto", "Falk", "otto@example.test", "Umber", "North", dt.date(2023, 5, 2), False),
    (13, "Mira", "Quist", "mira@example.test", "Sienna", "South", dt.date(2024, 7, 19), None),
    (14, "Axel", "Brandt", "axel@example.test", "Ochre", "North", dt.date(2024, 11, 30), True),
    (15, "Runa", "Voss", "runa@example.test", "Sienna", "South", dt.date(2022, 9, 8), False),
]
PRODUCTS = [
    (31, "Drone", "Electronics", "Kite", D("5200.00"), 12),
    (32, "Cable", "Electronics", "Knot", D("450.00"), 90),
    (33, "Coat", "Clothing", "Felt", D("3600.00"), 25),
    (34, "Socks", "Clothing", "Felt", D("200.00"), 640),
    (35, "Desk", "Home", "Plank", D("1800.00"), 8),
]
ORDERS = [
    (71, 11, dt.date(2024, 7, 30), "Delivered", D("5650.00")),
    (72, 12, dt.date(2024, 8, 10), "Shipped", D("3600.00")),
    (73, 11, dt.date(2024, 8, 14), "Cancelled", D("450.00")),
    (74, 13, dt.date(2024, 8, 25), "Pending", D("1800.00")),
    (75, 14, dt.date(2024, 8, 26), "Delivered", D("400.00")),
    (76, 12, dt.date(2024, 9, 2), "Delivered", D("1800.00")),
]
ITEMS = [
    (901, 71, 31, 1, D("5200.00"), None), (902, 71, 32, 1, D("450.00"), None),
    (903, 72, 33, 1, D("3600.00"), D("12.50")), (904, 73, 32, 1, D("450.00"), None),
    (905, 74, 35, 1, D("1800.00"), None), (906, 75, 34, 2, D("200.00"), None),
    (907, 76, 35, 1, D("1800.00"), D("0.00")),
]
# Batch 1 is fine. The others each have one fault: an unknown customer, more desks than there are,
# an item of an unknown order, and an order id that batch 1 has taken.
REQUESTS = [
    (1, 77, 13, None, None, D("650.00")), (2, 78, 99, None, "Pending", D("200.00")),
    (3, 79, 12, None, None, D("1.00")), (4, 80, 12, None, None, D("1.00")), (5, 77, 14, None, None, D("1.00")),
]
REQUEST_ITEMS = [
    (1, 908, 77, 32, 1, D("450.00"), None), (1, 909, 77, 34, 1, D("200.00"), None),
    (2, 910, 78, 34, 1, D("200.00"), None), (3, 911, 79, 35, 9, D("1800.00"), None),
    (4, 912, 500, 34, 1, D("200.00"), None),
]
# Batch 1 repeats customer 11's e-mail in another letter case; batch 3 takes the id that batch 2 took.
SIGNUPS = [
    (1, 17, "Tova", "Lind", "LENA@example.test", "Ochre", "North", dt.date(2024, 12, 1), None),
    (2, 16, "Ivar", "Dahl", "ivar@example.test", "Ochre", "North", dt.date(2024, 12, 2), None),
    (3, 16, "Siri", "Berg", "siri@example.test", "Ochre", "North", dt.date(2024, 12, 3), None),
]
# Batch 1 has a price below zero; batch 2 leaves stock unsupplied.
SUBMISSIONS = [
    (1, 36, "Lamp", "Home", "Plank", D("-3.00"), 10),
    (2, 37, "Shelf", "Home", "Plank", D("700.00"), None),
]


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("seed-shop"))
    tables = {
        "shop_customers": (CUSTOMERS, s.SHOP_CUSTOMERS),
        "shop_products": (PRODUCTS, s.SHOP_PRODUCTS),
        "shop_orders": (ORDERS, s.SHOP_ORDERS),
        "shop_order_items": (ITEMS, s.SHOP_ORDER_ITEMS),
        "order_requests": (REQUESTS, s.ORDER_REQUESTS),
        "request_items": (REQUEST_ITEMS, s.REQUEST_ITEMS),
        "customer_signups": (SIGNUPS, s.CUSTOMER_SIGNUPS),
        "product_submissions": (SUBMISSIONS, s.PRODUCT_SUBMISSIONS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _ids(df, col):
    return sorted(r[col] for r in df.collect())


def _reasons(spark, folder):
    return {(r.batch_id, r.rule, r.row_key) for r in spark.read.parquet(str(folder / "violations")).collect()}


def test_filters(spark, seed_dir):
    assert sorted(r.category for r in shop.distinct_categories(spark, seed_dir).collect()) == ["Clothing", "Electronics", "Home"]
    assert _ids(shop.delivered_orders(spark, seed_dir), "order_id") == [71, 75, 76]
    assert _ids(shop.category_price_filter(spark, seed_dir), "product_id") == [31]
    assert _ids(shop.state_year_customers(spark, seed_dir, state="North", year=2024), "customer_id") == [11, 14]
    assert _ids(shop.orders_date_between(spark, seed_dir), "order_id") == [72, 74]
    assert _ids(shop.orders_since(spark, seed_dir), "order_id") == [72, 73, 74, 75, 76]
    assert _ids(shop.customers_joined_in_year(spark, seed_dir), "customer_id") == [11, 13, 14]


def test_aggregates(spark, seed_dir):
    assert shop.order_count(spark, seed_dir).first().total_orders == 6
    assert shop.delivered_revenue(spark, seed_dir).first().total_revenue == D("7850.00")
    avg = {r.category: r.average_price for r in shop.category_avg_price(spark, seed_dir).collect()}
    assert avg == {"Electronics": D("2825.00"), "Clothing": D("1900.00"), "Home": D("1800.00")}
    summary = [(r.status, r.total_orders, r.total_revenue) for r in shop.status_summary(spark, seed_dir).collect()]
    assert summary == [("Delivered", 3, D("7850.00")), ("Shipped", 1, D("3600.00")),
                       ("Pending", 1, D("1800.00")), ("Cancelled", 1, D("450.00"))]
    ranges = {r.category: (r.most_expensive, r.cheapest) for r in shop.category_price_range(spark, seed_dir).collect()}
    assert ranges == {"Electronics": (D("5200.00"), D("450.00")), "Clothing": (D("3600.00"), D("200.00")),
                      "Home": (D("1800.00"), D("1800.00"))}
    assert [r.category for r in shop.category_avg_having(spark, seed_dir).collect()] == ["Electronics"]
    counts = shop.delivery_counts(spark, seed_dir).first()
    assert (counts.delivered_orders, counts.not_delivered_orders) == (3, 3)


def test_joins_and_tiers(spark, seed_dir):
    assert shop.orders_with_customers(spark, seed_dir).count() == 6
    assert shop.customers_with_orders(spark, seed_dir).count() == 7
    assert shop.order_lines(spark, seed_dir).count() == 7
    tiers = {r.product_name: r.price_tier for r in shop.price_tiers(spark, seed_dir).collect()}
    assert tiers == {"Cable": "Budget", "Socks": "Budget", "Desk": "Mid-Range", "Coat": "Premium", "Drone": "Premium"}


def test_seed_shop_is_clean(spark, seed_dir):
    from ledgerline.plans import quality

    assert quality.shop_quality_report(spark, seed_dir).count() == 0


def test_placing_the_first_batch(spark, seed_dir, tmp_path):
    report = changes.place_orders(spark, seed_dir, str(tmp_path)).first()
    assert (report.accepted, report.orders_added, report.items_added) == (True, 1, 2)
    assert spark.read.parquet(str(tmp_path / "orders")).count() == 7
    assert spark.read.parquet(str(tmp_path / "items")).count() == 9
    stock = {r.product_id: r.stock_qty for r in spark.read.parquet(str(tmp_path / "products")).collect()}
    assert (stock[32], stock[34]) == (89, 639)
    placed = spark.read.parquet(str(tmp_path / "orders")).where("order_id = 77").first()
    assert placed.status == "Pending" and placed.order_date == dt.date(2025, 1, 2)


def test_rejected_orders_are_reported_with_rule_and_key(spark, seed_dir, tmp_path):
    report = {r.batch_id: r.accepted for r in changes.place_order_batches(spark, seed_dir, str(tmp_path)).collect()}
    assert report == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert _reasons(spark, tmp_path) == {
        (2, "fk_customer", 78), (3, "stock_below_zero", 35), (4, "fk_order", 912), (5, "order_exists", 77),
    }


def test_resumed_run_also_places_batches_that_came_later(spark, seed_dir, tmp_path):
    t = {n: spark.read.parquet(os.path.join(seed_dir, f"{n}.parquet")) for n in (
        "shop_customers", "shop_products", "shop_orders", "shop_order_items", "order_requests", "request_items")}
    *shop_tables, requests, items = t.values()
    first = changes.place_order_batches_of(
        *shop_tables, requests.where("batch_id = 3"), items.where("batch_id = 3"), str(tmp_path / "a"), progress_dir=str(tmp_path / "p"))
    assert first.count() == 1
    later = changes.place_order_batches_of(*shop_tables, requests, items, str(tmp_path / "b"), progress_dir=str(tmp_path / "p"))
    assert {r.batch_id: r.accepted for r in later.collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_negative_price_product_is_rejected(spark, seed_dir, tmp_path):
    report = {r.batch_id: r.accepted for r in changes.checked_append_products(spark, seed_dir, str(tmp_path)).collect()}
    assert report == {1: False, 2: True}
    products = {r.product_id: r.stock_qty for r in spark.read.parquet(str(tmp_path / "products")).collect()}
    assert 36 not in products and products[37] == 0 and len(products) == 6


def test_clashing_signups_are_rejected(spark, seed_dir, tmp_path):
    report = {r.batch_id: r.accepted for r in changes.checked_append_customers(spark, seed_dir, str(tmp_path)).collect()}
    assert report == {1: False, 2: True, 3: False}
    assert {(1, "email_exists", 17), (3, "key_exists", 16)} <= _reasons(spark, tmp_path)
    added = spark.read.parquet(str(tmp_path / "customers")).where("customer_id = 16").first()
    assert added.is_premium is False


def test_each_append_of_signups_adds_them_once_more(spark, seed_dir, tmp_path):
    assert changes.append_signups(spark, seed_dir, str(tmp_path / "c")).count() == 8
    assert changes.append_signups(spark, seed_dir, str(tmp_path / "c")).count() == 11


def test_only_case_and_accents_make_emails_equal(spark):
    from ledgerline.operators.quality import comparable

    pairs = [("\u00c9va@x.test", "eva@x.test", True), ("stra\u00dfe@x.test", "strasse@x.test", False),
             ("a\u200bb@x.test", "ab@x.test", False), ("\uff41b@x.test", "ab@x.test", False), (" ab@x.test", "ab@x.test", False)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert all(r.x == r.same for r in df.select("same", (comparable(df.a) == comparable(df.b)).alias("x")).collect())


def test_catalog_types_come_from_the_stored_table(spark, tmp_path):
    from ledgerline.plans import catalog
    from ledgerline.sources.csv import read_csv, write_csv

    odd = spark.createDataFrame([], "product_id int, note string")
    odd.write.parquet(str(tmp_path / "catalog_raw.parquet"))
    assert [tuple(r) for r in catalog.catalog_schema_profile(spark, str(tmp_path)).collect()] == [(1, "product_id", "int"), (2, "note", "string")]
    empty = spark.createDataFrame([(1, None)], "id long, rating double")
    write_csv(empty, str(tmp_path / "csv"))
    assert read_csv(spark, str(tmp_path / "csv"), written=empty.schema).dtypes == [("id", "bigint"), ("rating", "double")]
