"""Streaming loads survive restarts; the orders layout prunes and keeps every row."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle import assert_same

from ledgerline.plans import layout, sales
from ledgerline.streaming import sales_stream


def _split_extract(spark, data_dir, folder, parts=4):
    """Write the extract as several files; the last file repeats rows of the first."""
    raw = spark.read.parquet(os.path.join(data_dir, "sales_raw.parquet"))
    chunks = raw.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        p = os.path.join(folder, f"part{i}")
        chunk.coalesce(1).write.parquet(p)
        paths.append(p)
    repeat = os.path.join(folder, "repeat")
    chunks[0].limit(50).coalesce(1).write.parquet(repeat)
    return paths + [repeat]


def _stage(paths, landing, upto):
    import glob
    import shutil

    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            dest = os.path.join(landing, f"f{i}.parquet")
            if not os.path.exists(dest):
                shutil.copy(f, dest)


def test_stream_load_restarts_without_loss_or_doubles(spark, odd_dir, tmp_path):
    paths = _split_extract(spark, odd_dir, str(tmp_path / "parts"))
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "orders"), str(tmp_path / "ckpt")
    _stage(paths, landing, 2)
    sales_stream.load_orders(spark, landing, target, ckpt, files_per_trigger=1)
    _stage(paths, landing, len(paths))
    sales_stream.load_orders(spark, landing, target, ckpt, files_per_trigger=1)
    sales_stream.load_orders(spark, landing, target, ckpt, files_per_trigger=1)
    got = sales_stream.read_orders_table(spark, target)
    want = sales.normalize_orders(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_totals_restart(spark, odd_dir, tmp_path):
    paths = _split_extract(spark, odd_dir, str(tmp_path / "parts"))
    landing, target, ckpt = str(tmp_path / "landing"), str(tmp_path / "totals"), str(tmp_path / "ckpt")
    _stage(paths, landing, 3)
    sales_stream.update_totals(spark, landing, target, ckpt, files_per_trigger=2)
    sales_stream.compact_totals(spark, target)
    _stage(paths, landing, len(paths))
    sales_stream.update_totals(spark, landing, target, ckpt, files_per_trigger=2)
    got = sales_stream.read_totals(spark, target)
    assert_same(got, odd_dir, sales_stream.CUSTOMER_TOTALS_STREAM_SQL)
    sales_stream.compact_totals(spark, target)
    assert_same(sales_stream.read_totals(spark, target), odd_dir, sales_stream.CUSTOMER_TOTALS_STREAM_SQL)


def test_stream_queries_match_sql(spark, sf001):
    assert_same(sales_stream.sales_stream_load(spark, sf001), sf001, sales.NORMALIZE_ORDERS_SQL)
    assert_same(sales_stream.customer_totals_stream(spark, sf001), sf001, sales_stream.CUSTOMER_TOTALS_STREAM_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_orders_layout_keeps_rows_and_either_filter_opens_fewer_files(spark, data_root, folder, tmp_path):
    data_dir, out = os.path.join(data_root, folder), str(tmp_path / "orders")
    assert_same(layout.orders_layout(spark, data_dir, out), data_dir, layout.ORDERS_LAYOUT_SQL)
    layout.write_clustered(spark.read.parquet(os.path.join(data_dir, "shop_orders.parquet")), str(tmp_path / "fine"), num_files=40)
    total = len(layout.read_clustered(spark, str(tmp_path / "fine")).inputFiles())
    assert total <= 41
    month = (dt.date(2024, 8, 1), dt.date(2024, 8, 31))
    cases = {
        "order_date BETWEEN '2024-08-01' AND '2024-08-31'": ({"order_date": month}, 0.5),
        "status = 'Cancelled'": ({"status": ("Cancelled", "Cancelled")}, 0.3),
        "status IS NULL": ({"status": None}, 0.1),
        "status = 'Delivered' AND order_date BETWEEN '2024-08-01' AND '2024-08-31'":
            ({"status": ("Delivered", "Delivered"), "order_date": month}, 0.1),
        "status = 'zzz'": ({"status": ("zzz", "zzz")}, 0),
    }
    for where, (wanted, share) in cases.items():
        found = layout.read_clustered(spark, str(tmp_path / "fine"), **wanted)
        assert_same(found, data_dir, f"SELECT * FROM shop_orders WHERE {where}")
        assert len(found.inputFiles()) <= share * total + 1


def test_streams_read_a_table_stored_as_part_files(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "sales_raw.parquet"))
    raw.repartition(3).write.parquet(str(tmp_path / "sales_raw.parquet"))
    assert_same(sales_stream.sales_stream_load(spark, str(tmp_path)), sf001, sales.NORMALIZE_ORDERS_SQL)
    assert_same(sales_stream.customer_totals_stream(spark, str(tmp_path)), sf001, sales_stream.CUSTOMER_TOTALS_STREAM_SQL)
    with pytest.raises(FileNotFoundError):
        sales_stream.sales_stream_load(spark, str(tmp_path / "none"))
