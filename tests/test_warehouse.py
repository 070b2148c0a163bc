"""Typed tables: create, insert by position with casts, overwrite on rerun."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import sales
from ledgerline.sources import warehouse
from ledgerline.sources.schemas import SHOP_CUSTOMERS


def test_insert_rows_by_position(spark, tmp_path):
    db = warehouse.create_database(spark, "shop_test_db", str(tmp_path / "db"))
    table = warehouse.create_table(spark, db, "customers", SHOP_CUSTOMERS, str(tmp_path / "db" / "customers"))
    # Made-up customers, inserted as literal rows with dates given as text.
    warehouse.insert_rows(spark, table, [(101, "Ana", "Lee", "ana@example.test", "Pune", "MH", "2024-01-05", None)])
    warehouse.insert_rows(spark, table, [(102, "Bo", "Kim", "bo@example.test", "Goa", "GA", dt.date(2024, 2, 1), True)])
    rows = sorted(spark.table(table).collect())
    assert [r.customer_id for r in rows] == [101, 102]
    assert rows[0].join_date == dt.date(2024, 1, 5) and rows[0].is_premium is None
    assert spark.table(table).schema == SHOP_CUSTOMERS


def test_insert_select_rejects_wrong_width(spark, tmp_path):
    db = warehouse.create_database(spark, "narrow_db", str(tmp_path / "db"))
    table = warehouse.create_table(spark, db, "customers", SHOP_CUSTOMERS, str(tmp_path / "db" / "customers"))
    with pytest.raises(ValueError):
        warehouse.insert_select(spark.createDataFrame([(1,)], "x long"), table)


def test_sales_normalize_rerun_does_not_double(spark, odd_dir, tmp_path):
    first = {r.table_name: r.row_count for r in sales.sales_normalize(spark, odd_dir, str(tmp_path / "n")).collect()}
    again = {r.table_name: r.row_count for r in sales.sales_normalize(spark, odd_dir, str(tmp_path / "n")).collect()}
    assert first == again
    assert first["orders"] == sales.normalize_orders(spark, odd_dir).count()
