"""Change jobs: SQL where it can state the result, and a plain sequential
replay of the batches (one batch at a time, in Python) for the in-order jobs."""

from __future__ import annotations

import os
import random
import unicodedata

import pandas as pd
import pytest
from oracle import assert_same

from ledgerline.plans import changes

SQL_CASES = [
    ("apply_defaults", changes.APPLY_DEFAULTS_SQL),
    ("append_signups", changes.APPEND_SIGNUPS_SQL),
    ("update_stock", changes.UPDATE_STOCK_SQL),
    ("place_orders", changes.PLACE_ORDERS_SQL),
    ("shop_validated_load", changes.SHOP_VALIDATED_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[n for n, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(changes, name)(spark, data_dir), data_dir, sql)


def _pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _fold(text):
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn").lower()


def _missing(v):
    return v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA or v is pd.NaT


def _too_long(v, n):
    return not _missing(v) and len(v) > n


def replay_customer_batches(customers, signups):
    ids = {int(x) for x in customers.customer_id.dropna()}
    emails = {_fold(e) for e in customers.email.dropna()}
    out = {}
    for b in sorted(signups.batch_id.unique()):
        rows = signups[signups.batch_id == b]
        bad = False
        seen_ids, seen_emails = set(), {}
        for r in rows.itertuples():
            req = [r.customer_id, r.first_name, r.last_name, r.email, r.city, r.state, r.join_date]
            if any(_missing(v) for v in req):
                bad = True
                continue
            if any(_too_long(v, 50) for v in (r.first_name, r.last_name, r.city, r.state)) or _too_long(r.email, 100):
                bad = True
            cid, em = int(r.customer_id), _fold(r.email)
            if cid in ids or cid in seen_ids or em in emails:
                bad = True
            if em in seen_emails and seen_emails[em] != cid:
                bad = True
            seen_ids.add(cid)
            seen_emails.setdefault(em, cid)
        if not bad:
            ids |= seen_ids
            emails |= set(seen_emails)
        out[int(b)] = (not bad, len(rows))
    return out


def replay_product_batches(products, subs):
    ids = {int(x) for x in products.product_id.dropna()}
    out = {}
    for b in sorted(subs.batch_id.unique()):
        rows = subs[subs.batch_id == b]
        bad, seen = False, set()
        for r in rows.itertuples():
            stock = 0 if _missing(r.stock_qty) else r.stock_qty
            if any(_missing(v) for v in (r.product_id, r.product_name, r.category, r.brand, r.unit_price)):
                bad = True
                continue
            if r.unit_price <= 0 or stock < 0:
                bad = True
            if _too_long(r.product_name, 100) or _too_long(r.category, 50) or _too_long(r.brand, 50):
                bad = True
            pid = int(r.product_id)
            if pid in ids or pid in seen:
                bad = True
            seen.add(pid)
        if not bad:
            ids |= seen
        out[int(b)] = (not bad, len(rows))
    return out


def replay_order_batches(customers, products, orders, items, requests, req_items):
    order_ids = {int(x) for x in orders.order_id.dropna()}
    item_ids = {int(x) for x in items.item_id.dropna()}
    cust_ids = {int(x) for x in customers.customer_id.dropna()}
    stock = {}
    for r in products.itertuples():
        if _missing(r.product_id):
            continue
        pid = int(r.product_id)
        cur = stock.get(pid, "absent")
        val = None if _missing(r.stock_qty) else int(r.stock_qty)
        if cur == "absent":
            stock[pid] = val
        elif val is not None:
            stock[pid] = val if cur is None else min(cur, val)
    out = {}
    for b in sorted(requests.batch_id.unique()):
        o = requests[requests.batch_id == b]
        it = req_items[req_items.batch_id == b]
        bad = False
        own = [int(x) for x in o.order_id.dropna()]
        if len(own) != len(set(own)) or len(own) != len(o):
            bad = True
        for r in o.itertuples():
            status = "Pending" if _missing(r.status) else r.status
            if _missing(r.order_id) or int(r.order_id) in order_ids:
                bad = True
            if _missing(r.customer_id) or int(r.customer_id) not in cust_ids:
                bad = True
            if status not in ("Pending", "Shipped", "Delivered", "Cancelled") or r.total_amount < 0:
                bad = True
        iids = [int(x) for x in it.item_id]
        if len(iids) != len(set(iids)):
            bad = True
        use = {}
        for r in it.itertuples():
            disc = 0 if _missing(r.discount_pct) else r.discount_pct
            if int(r.item_id) in item_ids:
                bad = True
            if int(r.order_id) not in order_ids and int(r.order_id) not in own:
                bad = True
            if int(r.product_id) not in stock:
                bad = True
            if r.quantity <= 0 or r.unit_price <= 0 or disc < 0 or disc > 100:
                bad = True
            use[int(r.product_id)] = use.get(int(r.product_id), 0) + int(r.quantity)
        for pid, q in use.items():
            if stock.get(pid) is not None and stock[pid] - q < 0:
                bad = True
        if not bad:
            order_ids |= set(own)
            item_ids |= set(iids)
            for pid, q in use.items():
                if stock.get(pid) is not None:
                    stock[pid] -= q
        out[int(b)] = (not bad, 0 if bad else len(o), 0 if bad else len(it))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checked_append_customers_matches_replay(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    got = {r.batch_id: (r.accepted, r.row_count) for r in changes.checked_append_customers(spark, data_dir, str(tmp_path)).collect()}
    want = replay_customer_batches(_pdf(data_dir, "shop_customers"), _pdf(data_dir, "customer_signups"))
    assert got == want
    table = spark.read.parquet(str(tmp_path / "customers"))
    added = sum(n for ok, n in want.values() if ok)
    assert table.count() == len(_pdf(data_dir, "shop_customers")) + added


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_checked_append_products_matches_replay(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    got = {r.batch_id: (r.accepted, r.row_count) for r in changes.checked_append_products(spark, data_dir, str(tmp_path)).collect()}
    assert got == replay_product_batches(_pdf(data_dir, "shop_products"), _pdf(data_dir, "product_submissions"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_place_order_batches_matches_replay(spark, data_root, folder, tmp_path):
    data_dir = os.path.join(data_root, folder)
    got = {
        r.batch_id: (r.accepted, r.orders_added, r.items_added)
        for r in changes.place_order_batches(spark, data_dir, str(tmp_path)).collect()
    }
    names = ["shop_customers", "shop_products", "shop_orders", "shop_order_items", "order_requests", "request_items"]
    want = replay_order_batches(*[_pdf(data_dir, n) for n in names])
    assert got == want
    orders = spark.read.parquet(str(tmp_path / "orders"))
    assert orders.count() == len(_pdf(data_dir, "shop_orders")) + sum(v[1] for v in want.values())


def test_rejected_batch_changes_nothing(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal as D

    from ledgerline.sources import schemas as s

    d = dt.date(2024, 8, 1)
    # Made-up shop: batch 1 is fine; batch 2 asks for more stock than is left; batch 3 reuses batch 1's order id.
    customers = spark.createDataFrame([(1, "A", "B", "a@example.test", "X", "Y", d, False)], s.SHOP_CUSTOMERS)
    products = spark.createDataFrame([(10, "Lamp", "Home", "Lux", D("5.00"), 3)], s.SHOP_PRODUCTS)
    orders = spark.createDataFrame([], s.SHOP_ORDERS)
    items = spark.createDataFrame([], s.SHOP_ORDER_ITEMS)
    requests = spark.createDataFrame(
        [(1, 100, 1, None, None, D("9.00")), (2, 101, 1, d, "Shipped", D("9.00")), (3, 100, 1, d, "Pending", D("1.00"))],
        s.ORDER_REQUESTS,
    )
    req_items = spark.createDataFrame(
        [(1, 1000, 100, 10, 2, D("5.00"), None), (2, 1001, 101, 10, 2, D("5.00"), None), (3, 1002, 100, 10, 1, D("5.00"), None)],
        s.REQUEST_ITEMS,
    )
    report = changes.place_order_batches_of(customers, products, orders, items, requests, req_items, str(tmp_path))
    assert {r.batch_id: r.accepted for r in report.collect()} == {1: True, 2: False, 3: False}
    stock = spark.read.parquet(str(tmp_path / "products")).first().stock_qty
    assert stock == 1
    placed = spark.read.parquet(str(tmp_path / "orders")).first()
    assert placed.status == "Pending" and placed.order_date == dt.date(2025, 1, 2)


def test_order_batches_resume_from_saved_progress(spark, odd_dir, tmp_path):
    names = ["shop_customers", "shop_products", "shop_orders", "shop_order_items", "order_requests", "request_items"]
    frames = [spark.read.parquet(os.path.join(odd_dir, f"{n}.parquet")) for n in names]
    progress = str(tmp_path / "progress")
    first = changes.place_order_batches_of(*frames, str(tmp_path / "run1"), progress_dir=progress)
    again = changes.place_order_batches_of(*frames, str(tmp_path / "run2"), progress_dir=progress)
    assert sorted(first.collect()) == sorted(again.collect())
    a = spark.read.parquet(str(tmp_path / "run1" / "orders"))
    b = spark.read.parquet(str(tmp_path / "run2" / "orders"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_export_writes_missing_counts(spark, odd_dir, tmp_path):
    from ledgerline.plans import catalog
    from ledgerline.sources.csv import read_csv

    catalog.catalog_clean_export(spark, odd_dir, str(tmp_path / "export")).count()
    counts = read_csv(spark, str(tmp_path / "export" / "missing_counts"))
    assert counts.where("stage = 'before'").count() == 13 and counts.where("stage = 'after'").count() == 12


def test_defaults_stamp_today_without_a_placing_date(spark):
    import datetime as dt
    from decimal import Decimal as D

    from ledgerline.sources import schemas as s

    # Made-up request with neither status nor date supplied.
    req = spark.createDataFrame([(1, 9001, 1, None, None, D("1.00"))], s.ORDER_REQUESTS)
    row = changes.apply_order_defaults(req, as_of=None).first()
    assert row.status == "Pending" and abs((row.order_date - dt.date.today()).days) <= 1


def test_a_stopped_first_append_loses_no_customers(spark, odd_dir, tmp_path):
    target = str(tmp_path / "customers")
    expected = changes.append_signups(spark, odd_dir, str(tmp_path / "whole")).count()
    # What a stopped write leaves: some files, but no mark that they are all there.
    stopped = os.path.join(target, "version=0")
    spark.read.parquet(os.path.join(odd_dir, "shop_customers.parquet")).limit(5).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert changes.append_signups(spark, odd_dir, target).count() == expected


def _tiny_shop(spark, orders, items):
    """A made-up shop with one customer and three lamps, and batches of (batch, order) and (batch, item, order, units)."""
    import datetime as dt
    from decimal import Decimal as D

    from ledgerline.sources import schemas as s

    day = dt.date(2024, 8, 1)
    return (
        spark.createDataFrame([(1, "A", "B", "a@example.test", "X", "Y", day, False)], s.SHOP_CUSTOMERS),
        spark.createDataFrame([(10, "Lamp", "Home", "Lux", D("5.00"), 3)], s.SHOP_PRODUCTS),
        spark.createDataFrame([], s.SHOP_ORDERS),
        spark.createDataFrame([], s.SHOP_ORDER_ITEMS),
        spark.createDataFrame([(b, o, 1, None, None, D("9.00")) for b, o in orders], s.ORDER_REQUESTS),
        spark.createDataFrame([(b, i, o, 10, n, D("5.00"), None) for b, i, o, n in items], s.REQUEST_ITEMS),
    )


def test_batches_that_come_later_are_judged_after_those_decided(spark, tmp_path):
    progress = str(tmp_path / "progress")
    late = _tiny_shop(spark, [(2, 100)], [(2, 1, 100, 3)])
    assert changes.place_order_batches_of(*late, str(tmp_path / "a"), progress_dir=progress).first().accepted
    # Batch 1 takes the order id of batch 2, batch 0 its last lamps; both arrive after it was placed.
    everything = _tiny_shop(spark, [(2, 100), (1, 100), (0, 101), (3, 102)], [(2, 1, 100, 3), (0, 2, 101, 1)])
    report = changes.place_order_batches_of(*everything, str(tmp_path / "b"), progress_dir=progress)
    assert {r.batch_id: r.accepted for r in report.collect()} == {0: False, 1: False, 2: True, 3: True}
    assert spark.read.parquet(str(tmp_path / "b" / "products")).first().stock_qty == 0
    reasons = spark.read.parquet(str(tmp_path / "b" / "violations")).collect()
    assert sorted(map(tuple, reasons)) == [(0, "stock_below_zero", 10), (1, "order_exists", 100)]


@pytest.mark.parametrize("replayed_rows", [7, 60, 50_000])
def test_chains_of_conflicts_settle_many_steps_at_a_time(spark, tmp_path, replayed_rows):
    from ledgerline.operators.batches import BatchRules, resolve_in_order

    rng = random.Random(replayed_rows)
    claims = [(b, k) for b in range(120) for k in (b, b + 1)]  # each batch clashes with the next
    claims += [(b, 1000 + rng.randrange(40)) for b in range(200, 260)] + [(300, 2000 + i) for i in range(90)]
    needs = [(b, 1000 + rng.randrange(60)) for b in range(230, 260, 3)] + [(301, 2005), (302, 5)]
    usage = [(b, r, rng.randrange(1, 5)) for b in range(100, 260) for r in rng.sample("xyz", 2)]
    capacity = {"x": 90, "y": 40, "z": None}
    batches = {b: b % 17 != 3 for b in {*range(260), 300, 301, 302, 400}}
    claimed, left, want = set(), dict(capacity), {}
    for b, ok in sorted(batches.items()):
        own = {k for x, k in claims if x == b}
        ok = ok and not own & claimed and {k for x, k in needs if x == b} <= claimed
        ok = ok and all(left[r] is None or left[r] >= n for x, r, n in usage if x == b)
        if ok:
            claimed |= own
            left |= {r: left[r] - n for x, r, n in usage if x == b and left[r] is not None}
        want[b] = ok
    rules = BatchRules(
        {"id": spark.createDataFrame(claims, "batch_id long, key long")}, {"id": spark.createDataFrame(needs, "batch_id long, key long")},
        spark.createDataFrame(usage, "batch_id long, resource string, amount long"),
        spark.createDataFrame(list(capacity.items()), "resource string, cap int"),
    )
    progress = str(tmp_path / "p")
    found = resolve_in_order(spark.createDataFrame(list(batches.items()), "batch_id long, static_ok boolean"), rules, progress, replayed_rows)
    assert {r.batch_id: r.accepted for r in found.collect()} == want
    steps = len([d for d in os.listdir(progress) if d.startswith("round=")])
    assert steps == 1 if replayed_rows > 1000 else steps < len(batches) / (1 if replayed_rows < 10 else 5)
