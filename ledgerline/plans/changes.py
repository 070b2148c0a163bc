"""Changes to the shop tables: appends, sign-up and product batches, stock
updates, order placement and a validated load.

Spark's Parquet tables have no transactions, UPDATE or MERGE, and do not
enforce keys.  Every change here therefore builds the complete new version
of each affected table as a DataFrame, checks the rules set-wise, and writes
the new versions to fresh folders; writing into an existing folder is an
error, so nothing already stored is ever replaced or deleted.  A rejected
batch contributes nothing, and a rerun builds the same tables in a new folder
instead of applying anything twice.

Batch order dependencies (a key added by an earlier accepted batch, stock used
up by one) are resolved by ``ledgerline.operators.batches.resolve_in_order``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.batches import BatchRules, resolve_in_order, row_failures
from ledgerline.operators.quality import comparable
from ledgerline.operators.ranking import cut_points, default_buckets, running_sums
from ledgerline.session import complete_folders, new_version_path, reliable_checkpoint, work_dir
from ledgerline.sources.schemas import (
    CUSTOMERS_SPEC,
    ORDER_ITEMS_SPEC,
    ORDER_STATUSES,
    ORDERS_SPEC,
    PRODUCTS_SPEC,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
    TableSpec,
)
from ledgerline.sources.tables import read_table

AS_OF = dt.date(2025, 1, 2)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a new table at ``path``; an existing path is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------------------
# Defaults and plain appends
# ---------------------------------------------------------------------------


def apply_order_defaults(requests: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    """Status 'Pending' and order date ``as_of`` where they were not supplied.

    ``as_of=None`` stamps the date the job runs (``current_date()``).
    """
    placed_on = F.current_date() if as_of is None else F.lit(as_of)
    return requests.withColumns(
        {
            "status": F.coalesce(F.col("status"), F.lit(ORDERS_SPEC.defaults["status"])),
            "order_date": F.coalesce(F.col("order_date"), placed_on),
        }
    )


def apply_defaults(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Order requests with the declared defaults filled where status or date was not supplied."""
    return apply_order_defaults(_t(spark, data_dir, "order_requests"), as_of)


def append_rows(target: str, rows: DataFrame, columns: list[str]) -> None:
    """Append ``rows`` to the table at ``target``, matching columns by position.

    Each append is a folder of its own, which counts once it is complete; a
    stopped one leaves the table as it was.
    """
    named = rows.select(*[F.col(src).alias(dst) for src, dst in zip(rows.columns, columns)])
    named.write.mode("errorifexists").parquet(new_version_path(target))


def append_signups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every sign-up row unchecked to the customers table at ``out_dir`` and return it.

    A table that isn't there yet starts as a copy of the shop's customers; an
    existing one only gets the new rows, so each run appends them once more.
    After a stop, the next run goes on from the last complete append.
    """
    target = out_dir or work_dir(spark, "customers-appended")
    columns = SHOP_CUSTOMERS.fieldNames()
    if not complete_folders(spark, target, "version="):
        append_rows(target, _t(spark, data_dir, "shop_customers"), columns)
    append_rows(target, _t(spark, data_dir, "customer_signups").drop("batch_id"), columns)
    return spark.read.schema(SHOP_CUSTOMERS).parquet(*complete_folders(spark, target, "version="))


# ---------------------------------------------------------------------------
# Stock update
# ---------------------------------------------------------------------------


def apply_deltas(df: DataFrame, deltas: DataFrame, key: str, column: str) -> DataFrame:
    """``column - delta`` per key; rows without a delta are unchanged.

    ``deltas`` is (key, delta), at most one row per key.  The result keeps
    every row of ``df`` and its column order.
    """
    joined = df.join(deltas.withColumnRenamed(key, "_dk"), F.col(key) == F.col("_dk"), "left")
    new = (F.col(column) - F.coalesce(F.col("delta"), F.lit(0))).cast(df.schema[column].dataType)
    return joined.select(*[new.alias(c) if c == column else F.col(c) for c in df.columns])


def stock_deltas(adjustments: DataFrame) -> DataFrame:
    """Units taken per product; a re-sent adjustment (same id) counts once."""
    once = adjustments.dropDuplicates(["adjustment_id"])
    return (
        once.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("delta"))
    )


def update_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower product stock by the recorded adjustments; write and return the table."""
    products = _t(spark, data_dir, "shop_products")
    updated = apply_deltas(products, stock_deltas(_t(spark, data_dir, "stock_adjustments")), "product_id", "stock_qty")
    return _write(updated, out_dir or work_dir(spark, "products-stock-updated"))


# ---------------------------------------------------------------------------
# Checked batch appends
# ---------------------------------------------------------------------------


def _spec_checks(spec: TableSpec, columns: list[str] | None = None) -> dict[str, Column]:
    cols = columns if columns is not None else spec.required
    checks = {f"not_null:{c}": F.col(c).isNull() for c in cols}
    checks.update({name: ~F.coalesce(F.expr(expr), F.lit(True)) for name, expr in spec.rules.items()})
    checks.update({f"too_long:{c}": F.length(F.col(c)) > n for c, n in spec.lengths.items()})
    return checks


def _repeated_in_batch(rows: DataFrame, key: str, rule: str) -> DataFrame:
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy("batch_id", key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("batch_id", F.lit(rule).alias("rule"), F.col(key).cast("long").alias("row_key"))
    )


def present_keys(rows: DataFrame, column: Column | str, table: DataFrame, table_column: Column | str) -> DataFrame:
    """The distinct values of ``rows.column`` that occur in ``table.table_column``
    (one column, ``_found``).

    The large table is probed with the batch's distinct candidate values as
    the build side of a semi join, so when the candidates are small adaptive
    execution broadcasts them and the table is scanned without a shuffle.
    """
    col = F.col(column) if isinstance(column, str) else column
    tcol = F.col(table_column) if isinstance(table_column, str) else table_column
    candidates = rows.select(col.alias("_found")).where(F.col("_found").isNotNull()).distinct()
    return table.select(tcol.alias("_found")).join(candidates, "_found", "left_semi").distinct()


def _existing(rows: DataFrame, column: str, table: DataFrame, table_column: str, rule: str, key: str) -> DataFrame:
    found = present_keys(rows, column, table, table_column)
    hits = rows.join(found, F.col(column) == F.col("_found"), "left_semi")
    return hits.select("batch_id", F.lit(rule).alias("rule"), F.col(key).cast("long").alias("row_key"))


def _unknown(rows: DataFrame, column: str, table: DataFrame, table_column: str, rule: str, key: str) -> DataFrame:
    """Rows whose ``column`` is NULL-free and matches no ``table_column``."""
    found = present_keys(rows, column, table, table_column)
    misses = rows.where(F.col(column).isNotNull()).join(found, F.col(column) == F.col("_found"), "left_anti")
    return misses.select("batch_id", F.lit(rule).alias("rule"), F.col(key).cast("long").alias("row_key"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _batch_table(rows: DataFrame, violations: DataFrame) -> DataFrame:
    bad = violations.select("batch_id").distinct().withColumn("_bad", F.lit(True))
    return (
        rows.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .join(bad, "batch_id", "left")
        .select("batch_id", "row_count", F.col("_bad").isNull().alias("static_ok"))
    )


def _report(batches: DataFrame, verdict: DataFrame) -> DataFrame:
    return batches.join(verdict, "batch_id").select("batch_id", "accepted", "row_count")


def _first_accepted(claims: DataFrame, verdict: DataFrame) -> DataFrame:
    """The turn of the earliest accepted batch that claimed each key: (key, first)."""
    return claims.join(verdict.where("accepted"), "batch_id").groupBy("key").agg(F.min("turn").alias("first"))


def _taken(claims: DataFrame, verdict: DataFrame, rule: str) -> DataFrame:
    """Rows of rejected batches whose key an earlier accepted batch already added;
    ``claims`` is (batch_id, key, row_key)."""
    return (
        claims.join(verdict.where("not accepted"), "batch_id")
        .join(_first_accepted(claims, verdict), "key")
        .where(F.col("first") < F.col("turn"))
        .select("batch_id", F.lit(rule).alias("rule"), F.col("row_key").cast("long").alias("row_key"))
    )


def _orders_missing(items: DataFrame, own_orders: DataFrame, verdict: DataFrame) -> DataFrame:
    """Items whose order neither the shop, their own batch nor an earlier accepted batch holds."""
    added = _first_accepted(own_orders.select("batch_id", F.col("_oo").alias("key")), verdict)
    return (
        items.join(verdict.where("not accepted"), "batch_id")
        .join(added, F.col("order_id") == F.col("key"), "left")
        .where(F.col("first").isNull() | (F.col("first") >= F.col("turn")))
        .select("batch_id", F.lit("fk_order").alias("rule"), F.col("item_id").cast("long").alias("row_key"))
    )


def _stock_short(items: DataFrame, capacity: DataFrame, verdict: DataFrame) -> DataFrame:
    """Products of which a batch needs more than earlier accepted batches left."""
    wanted = items.groupBy("batch_id", F.col("product_id").alias("resource")).agg(F.sum("quantity").alias("amount"))
    taken = F.when(F.col("accepted"), F.col("amount")).otherwise(F.lit(0))
    cuts = cut_points(verdict, "turn", default_buckets(verdict))
    return (
        running_sums(wanted.join(verdict, "batch_id"), ["resource"], "turn", {"used": taken}, cuts)
        .where("not accepted")
        .join(capacity, "resource")
        .where(F.col("used") + F.col("amount") > F.col("cap"))
        .select("batch_id", F.lit("stock_below_zero").alias("rule"), F.col("resource").cast("long").alias("row_key"))
    )


def checked_append_customers_of(customers: DataFrame, signups: DataFrame, out_dir: str) -> DataFrame:
    """Append sign-up batches all or nothing, in batch order.

    Writes ``<out_dir>/customers`` (the resulting table) and
    ``<out_dir>/violations`` (why rejected batches were rejected); returns the
    per-batch report.
    """
    required = [c for c in SHOP_CUSTOMERS.fieldNames() if c not in CUSTOMERS_SPEC.nullable]
    signups = signups.withColumn("_email", comparable(F.col("email")))
    existing_email = present_keys(signups, "_email", customers, comparable(F.col("email")))
    email_in_table = (
        signups.join(existing_email, F.col("_email") == F.col("_found"), "left_semi")
        .select("batch_id", F.lit("email_exists").alias("rule"), F.col("customer_id").cast("long").alias("row_key"))
    )
    email_stats = (
        signups.where(F.col("_email").isNotNull())
        .groupBy("batch_id", "_email")
        .agg(F.min("customer_id").alias("_lo"), F.max("customer_id").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    )
    email_in_batch = (
        signups.join(email_stats, ["batch_id", "_email"])
        .where((F.col("_lo") != F.col("_hi")) | (F.col("customer_id").isNull() & F.col("_hi").isNotNull() & (F.col("_n") > 1)))
        .select("batch_id", F.lit("email_repeated").alias("rule"), F.col("customer_id").cast("long").alias("row_key"))
    )
    violations = reliable_checkpoint(_union(
        [
            row_failures(signups, _spec_checks(CUSTOMERS_SPEC, required), "customer_id"),
            _existing(signups, "customer_id", customers, "customer_id", "key_exists", "customer_id"),
            _repeated_in_batch(signups, "customer_id", "key_repeated"),
            email_in_table,
            email_in_batch,
        ]
    ))
    batches = reliable_checkpoint(_batch_table(signups, violations))
    rules = BatchRules(
        claims={
            "customer_id": signups.where(F.col("customer_id").isNotNull()).select("batch_id", F.col("customer_id").alias("key")),
            "email": signups.where(F.col("_email").isNotNull()).select("batch_id", F.col("_email").alias("key")),
        }
    )
    verdict = resolve_in_order(batches, rules)
    accepted = signups.join(verdict.where("accepted"), "batch_id", "left_semi").select(
        *[
            F.coalesce(F.col(c), F.lit(CUSTOMERS_SPEC.defaults[c])).alias(c) if c in CUSTOMERS_SPEC.defaults else F.col(c)
            for c in SHOP_CUSTOMERS.fieldNames()
        ]
    )
    customers.unionByName(accepted).write.mode("errorifexists").parquet(os.path.join(out_dir, "customers"))
    ids = signups.where(F.col("customer_id").isNotNull()).select("batch_id", F.col("customer_id").alias("key"), F.col("customer_id").alias("row_key"))
    emails = signups.where(F.col("_email").isNotNull()).select("batch_id", F.col("_email").alias("key"), F.col("customer_id").alias("row_key"))
    _union([violations, _taken(ids, verdict, "key_exists"), _taken(emails, verdict, "email_exists")]).join(
        verdict.where(~F.col("accepted")), "batch_id", "left_semi"
    ).write.mode("errorifexists").parquet(os.path.join(out_dir, "violations"))
    return _report(batches, verdict)


def checked_append_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply sign-up batches to the customers table in batch order, all or nothing."""
    return checked_append_customers_of(
        _t(spark, data_dir, "shop_customers"),
        _t(spark, data_dir, "customer_signups"),
        out_dir or work_dir(spark, "customers-checked-append"),
    )


def checked_append_products_of(products: DataFrame, submissions: DataFrame, out_dir: str) -> DataFrame:
    """Append product submission batches all or nothing, in batch order.

    A NULL stock (not supplied) becomes 0 before the checks.  Writes
    ``<out_dir>/products`` and ``<out_dir>/violations``; returns the report.
    """
    subs = submissions.withColumn("stock_qty", F.coalesce(F.col("stock_qty"), F.lit(PRODUCTS_SPEC.defaults["stock_qty"])))
    violations = reliable_checkpoint(_union(
        [
            row_failures(subs, _spec_checks(PRODUCTS_SPEC, ["product_id", "product_name", "category", "brand", "unit_price"]), "product_id"),
            _existing(subs, "product_id", products, "product_id", "key_exists", "product_id"),
            _repeated_in_batch(subs, "product_id", "key_repeated"),
        ]
    ))
    batches = reliable_checkpoint(_batch_table(subs, violations))
    rules = BatchRules(
        claims={"product_id": subs.where(F.col("product_id").isNotNull()).select("batch_id", F.col("product_id").alias("key"))}
    )
    verdict = resolve_in_order(batches, rules)
    accepted = subs.join(verdict.where("accepted"), "batch_id", "left_semi").select(*SHOP_PRODUCTS.fieldNames())
    products.unionByName(accepted).write.mode("errorifexists").parquet(os.path.join(out_dir, "products"))
    ids = subs.where(F.col("product_id").isNotNull()).select("batch_id", F.col("product_id").alias("key"), F.col("product_id").alias("row_key"))
    _union([violations, _taken(ids, verdict, "key_exists")]).join(
        verdict.where(~F.col("accepted")), "batch_id", "left_semi"
    ).write.mode("errorifexists").parquet(os.path.join(out_dir, "violations"))
    return _report(batches, verdict)


def checked_append_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply product submission batches in batch order, all or nothing."""
    return checked_append_products_of(
        _t(spark, data_dir, "shop_products"),
        _t(spark, data_dir, "product_submissions"),
        out_dir or work_dir(spark, "products-checked-append"),
    )


# ---------------------------------------------------------------------------
# Placing orders
# ---------------------------------------------------------------------------


class OrderDecision(NamedTuple):
    """Which order batches are accepted, and what that was decided from."""

    verdict: DataFrame
    batches: DataFrame
    orders: DataFrame
    items: DataFrame
    reasons: Callable[[], DataFrame]


def decide_order_batches(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    requests: DataFrame,
    request_items: DataFrame,
    as_of: dt.date | None = AS_OF,
    progress_dir: str | None = None,
) -> OrderDecision:
    """Judge requested order batches in order, each against the shop tables plus
    everything added or used by earlier accepted batches. Writes no table."""
    new_orders = apply_order_defaults(requests, as_of)
    new_items = request_items.withColumn(
        "discount_pct", F.coalesce(F.col("discount_pct"), F.lit(ORDER_ITEMS_SPEC.defaults["discount_pct"]).cast("decimal(5,2)"))
    )

    status_ok = F.col("status").isin(*ORDER_STATUSES)
    order_checks = {
        "not_null:order_id": F.col("order_id").isNull(),
        "not_null:customer_id": F.col("customer_id").isNull(),
        "status_allowed": ~F.coalesce(status_ok, F.lit(True)),
        "total_non_negative": F.col("total_amount") < 0,
    }
    item_checks = _spec_checks(ORDER_ITEMS_SPEC)

    # An item's order must be an existing order, an order of its own batch,
    # or an order added by an earlier accepted batch.
    own_orders = new_orders.where(F.col("order_id").isNotNull()).select("batch_id", F.col("order_id").alias("_oo"))
    item_order_known = new_items.join(
        present_keys(new_items, "order_id", orders, "order_id"), F.col("order_id") == F.col("_found"), "left_semi"
    ).select("batch_id", "item_id")
    item_order_own = new_items.join(
        own_orders, (new_items["batch_id"] == own_orders["batch_id"]) & (F.col("order_id") == F.col("_oo")), "left_semi"
    ).select("batch_id", "item_id")
    resolved_items = item_order_known.unionByName(item_order_own).distinct()
    foreign_order_items = new_items.join(resolved_items, ["batch_id", "item_id"], "left_anti")

    violations = reliable_checkpoint(_union(
        [
            row_failures(new_orders, order_checks, "order_id"),
            _existing(new_orders, "order_id", orders, "order_id", "order_exists", "order_id"),
            _repeated_in_batch(new_orders, "order_id", "order_repeated"),
            _unknown(new_orders, "customer_id", customers, "customer_id", "fk_customer", "order_id"),
            row_failures(new_items, item_checks, "item_id"),
            _existing(new_items, "item_id", items, "item_id", "item_exists", "item_id"),
            _repeated_in_batch(new_items, "item_id", "item_repeated"),
            _unknown(new_items, "product_id", products, "product_id", "fk_product", "item_id"),
        ]
    ))

    batch_ids = requests.select("batch_id").distinct()
    counts = (
        batch_ids.join(new_orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("orders_added")), "batch_id", "left")
        .join(new_items.groupBy("batch_id").agg(F.count(F.lit(1)).alias("items_added")), "batch_id", "left")
        .select("batch_id", F.coalesce("orders_added", F.lit(0)).alias("orders_added"),
                F.coalesce("items_added", F.lit(0)).alias("items_added"))
    )
    bad = violations.select("batch_id").distinct().withColumn("_bad", F.lit(True))
    batches = reliable_checkpoint(
        counts.join(bad, "batch_id", "left").select(
            "batch_id", "orders_added", "items_added", F.col("_bad").isNull().alias("static_ok")
        )
    )

    capacity = products.groupBy(F.col("product_id").alias("resource")).agg(F.min("stock_qty").alias("cap"))
    rules = BatchRules(
        claims={
            "order_id": own_orders.select("batch_id", F.col("_oo").alias("key")),
            "item_id": new_items.select("batch_id", F.col("item_id").alias("key")),
        },
        needs={"order_id": foreign_order_items.select("batch_id", F.col("order_id").alias("key"))},
        usage=new_items.select("batch_id", F.col("product_id").alias("resource"), F.col("quantity").cast("long").alias("amount")),
        capacity=capacity,
    )
    verdict = resolve_in_order(batches, rules, progress_dir)

    def reasons() -> DataFrame:
        claimed = own_orders.select("batch_id", F.col("_oo").alias("key"), F.col("_oo").alias("row_key"))
        item_ids = new_items.select("batch_id", F.col("item_id").alias("key"), F.col("item_id").alias("row_key"))
        return _union(
            [
                violations,
                _taken(claimed, verdict, "order_exists"),
                _taken(item_ids, verdict, "item_exists"),
                _orders_missing(foreign_order_items, own_orders, verdict),
                _stock_short(new_items, capacity, verdict),
            ]
        ).distinct()

    return OrderDecision(verdict, batches, new_orders, new_items, reasons)


def place_order_batches_of(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    requests: DataFrame,
    request_items: DataFrame,
    out_dir: str,
    as_of: dt.date | None = AS_OF,
    progress_dir: str | None = None,
) -> DataFrame:
    """Place requested order batches in batch order, each all or nothing.

    A batch adds its orders and items and lowers stock by its summed item
    quantities, judged against the original tables plus everything added or
    used by earlier accepted batches.  Writes ``orders``, ``items``,
    ``products`` and ``violations`` under ``out_dir``; returns one row per
    batch: (batch_id, accepted, orders_added, items_added).

    The decision progress is kept under ``progress_dir`` (default
    ``<out_dir>/_progress``).  A run stopped part-way is resumed by calling
    again with the same ``progress_dir`` and a new ``out_dir``: batches
    already decided keep their decision and are not judged again, batches that
    came since are judged after them, and the tables are written afresh, so no
    batch is applied twice.
    """
    verdict, batches, new_orders, new_items, reasons = decide_order_batches(
        customers, products, orders, items, requests, request_items, as_of, progress_dir or os.path.join(out_dir, "_progress")
    )
    accepted = verdict.where("accepted").select("batch_id")
    added_orders = new_orders.join(accepted, "batch_id", "left_semi").select(*SHOP_ORDERS.fieldNames())
    added_items = new_items.join(accepted, "batch_id", "left_semi").select(*SHOP_ORDER_ITEMS.fieldNames())
    used = added_items.groupBy("product_id").agg(F.sum("quantity").alias("delta"))
    written = {
        "orders": orders.unionByName(added_orders),
        "items": items.unionByName(added_items),
        "products": apply_deltas(products, used, "product_id", "stock_qty"),
        "violations": reasons().join(verdict.where("not accepted"), "batch_id", "left_semi"),
    }
    for name, frame in written.items():
        frame.write.mode("errorifexists").parquet(os.path.join(out_dir, name))

    return batches.join(verdict, "batch_id").select(
        "batch_id",
        "accepted",
        F.when(F.col("accepted"), F.col("orders_added")).otherwise(F.lit(0)).cast("long").alias("orders_added"),
        F.when(F.col("accepted"), F.col("items_added")).otherwise(F.lit(0)).cast("long").alias("items_added"),
    )


def _shop_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        _t(spark, data_dir, n)
        for n in ("shop_customers", "shop_products", "shop_orders", "shop_order_items", "order_requests", "request_items")
    ]


def place_order_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Place every requested batch in batch order."""
    c, p, o, i, r, ri = _shop_inputs(spark, data_dir)
    return place_order_batches_of(c, p, o, i, r, ri, out_dir or work_dir(spark, "orders-placed"))


def stock_after_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock of every product row after adjustments and accepted order batches together.

    Batches are judged against the stock without adjustments, so the two together can take more
    than there is; such rows have ``below_zero`` set. A NULL stock stays NULL.
    """
    accepted = decide_order_batches(*_shop_inputs(spark, data_dir)).verdict.where("accepted")
    ordered = (
        _t(spark, data_dir, "request_items")
        .join(accepted, "batch_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_ordered"))
    )
    taken = stock_deltas(_t(spark, data_dir, "stock_adjustments"))
    products = _t(spark, data_dir, "shop_products").select("product_id", "product_name", "stock_qty")
    return (
        products.join(taken, "product_id", "left")
        .join(ordered, "product_id", "left")
        .select(
            *products.columns,
            F.coalesce("delta", F.lit(0)).alias("adjusted_out"),
            F.coalesce("_ordered", F.lit(0)).alias("ordered_out"),
        )
        .withColumn("stock_after", F.expr("stock_qty - adjusted_out - ordered_out"))
        .withColumn("below_zero", F.expr("coalesce(stock_after < 0, false)"))
    )


def place_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Place the first requested batch (smallest batch_id) all or nothing."""
    c, p, o, i, r, ri = _shop_inputs(spark, data_dir)
    first = r.agg(F.min("batch_id").alias("batch_id"))
    r1 = r.join(first, "batch_id", "left_semi")
    ri1 = ri.join(first, "batch_id", "left_semi")
    return place_order_batches_of(c, p, o, i, r1, ri1, out_dir or work_dir(spark, "order-placed"))


# ---------------------------------------------------------------------------
# Validated load
# ---------------------------------------------------------------------------


def validated_load(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Load the four shop tables keeping valid rows and quarantining the rest.

    Per table: exact repeated rows collapse to one; a remaining row is
    quarantined for a not-null, value or length failure, a NULL key or a key
    held by another remaining row, an e-mail clash (customers), or a NULL or
    dangling reference to a loaded parent row.  Parents load before children.
    Writes ``<out_dir>/<table>`` and ``<out_dir>/quarantine``; returns
    (table_name, rows_in, rows_repeated, rows_loaded, rows_quarantined).
    """
    spark = next(iter(tables.values())).sparkSession
    loaded: dict[str, DataFrame] = {}
    reports = []
    quarantines = []
    for spec in (CUSTOMERS_SPEC, PRODUCTS_SPEC, ORDERS_SPEC, ORDER_ITEMS_SPEC):
        raw = tables[spec.name]
        distinct = raw.distinct()
        key = spec.key
        key_counts = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_kn"))
        rows = distinct.join(key_counts, distinct[key].eqNullSafe(key_counts[key]), "left").drop(key_counts[key])
        checks = _spec_checks(spec)
        checks["key_null_or_repeated"] = F.col(key).isNull() | (F.col("_kn") > 1)
        if spec.unique_ci:
            col = spec.unique_ci[0]
            vals = rows.select(comparable(F.col(col)).alias("_v"), F.col(key).alias("_k")).where(F.col("_v").isNotNull())
            stats = vals.groupBy("_v").agg(F.min("_k").alias("_lo"), F.max("_k").alias("_hi"))
            rows = rows.withColumn("_v", comparable(F.col(col))).join(stats, "_v", "left")
            clash = (F.col(key).isNotNull() & (F.col("_lo") != F.col("_hi"))) | (F.col(key).isNull() & F.col("_hi").isNotNull())
            checks[f"unique_{col}"] = F.col("_v").isNotNull() & clash
        for column, (parent, parent_key, rule) in spec.references.items():
            parent_keys = loaded[parent].select(F.col(parent_key).alias(f"_pk_{column}")).distinct()
            rows = rows.join(parent_keys, F.col(column) == F.col(f"_pk_{column}"), "left")
            checks[rule] = F.col(column).isNull() | F.col(f"_pk_{column}").isNull()
        tags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks.items()])
        tagged = rows.withColumn("_failed", F.filter(tags, lambda x: x.isNotNull()))
        tagged = reliable_checkpoint(tagged)
        good = tagged.where(F.size("_failed") == 0).select(*spec.schema.fieldNames())
        bad = tagged.where(F.size("_failed") > 0)
        good.write.mode("errorifexists").parquet(os.path.join(out_dir, spec.name))
        loaded[spec.name] = spark.read.schema(spec.schema).parquet(os.path.join(out_dir, spec.name))
        quarantines.append(
            bad.select(
                F.lit(spec.name).alias("table_name"),
                F.col(key).cast("long").alias("row_key"),
                F.concat_ws(",", "_failed").alias("failed_rules"),
                F.to_json(F.struct(*spec.schema.fieldNames())).alias("row"),
            )
        )
        rows_in = raw.select(F.count(F.lit(1))).scalar()
        reports.append(
            tagged.agg(
                F.count(F.lit(1)).alias("_distinct"),
                F.count_if(F.size("_failed") == 0).alias("rows_loaded"),
            ).select(
                F.lit(spec.name).alias("table_name"),
                rows_in.alias("rows_in"),
                (rows_in - F.col("_distinct")).alias("rows_repeated"),
                "rows_loaded",
                (F.col("_distinct") - F.col("rows_loaded")).alias("rows_quarantined"),
            )
        )
    _union(quarantines).write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return _union(reports)


def shop_validated_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the four shop tables with a quarantine for rows that break a rule."""
    tables = {n: _t(spark, data_dir, n) for n in ("shop_customers", "shop_products", "shop_orders", "shop_order_items")}
    return validated_load(tables, out_dir or work_dir(spark, "shop-validated-load"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, used by the tests.
# ---------------------------------------------------------------------------

APPLY_DEFAULTS_SQL = """
SELECT batch_id, order_id, customer_id, COALESCE(order_date, DATE '2025-01-02') AS order_date,
       COALESCE(status, 'Pending') AS status, total_amount
FROM order_requests
"""

APPEND_SIGNUPS_SQL = """
SELECT * FROM shop_customers
UNION ALL
SELECT customer_id, first_name, last_name, email, city, state, join_date, is_premium FROM customer_signups
"""

UPDATE_STOCK_SQL = """
WITH a AS (
  SELECT adjustment_id, ANY_VALUE(product_id) AS product_id, ANY_VALUE(quantity) AS quantity
  FROM stock_adjustments GROUP BY adjustment_id
),
d AS (SELECT product_id, SUM(quantity) AS delta FROM a WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.brand, p.unit_price,
       CAST(p.stock_qty - COALESCE(d.delta, 0) AS INTEGER) AS stock_qty
FROM shop_products p LEFT JOIN d ON d.product_id = p.product_id
"""

PLACE_ORDERS_SQL = """
WITH b AS (SELECT MIN(batch_id) AS batch_id FROM order_requests),
o AS (
  SELECT r.order_id, r.customer_id, COALESCE(r.status, 'Pending') AS status, r.total_amount
  FROM order_requests r JOIN b ON r.batch_id = b.batch_id
),
i AS (
  SELECT ri.item_id, ri.order_id, ri.product_id, ri.quantity, ri.unit_price,
         COALESCE(ri.discount_pct, 0) AS d
  FROM request_items ri JOIN b ON ri.batch_id = b.batch_id
),
bad AS (
  SELECT 1 AS x FROM o
  WHERE order_id IS NULL OR customer_id IS NULL
     OR status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') OR total_amount < 0
     OR order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
     OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
  UNION ALL
  SELECT 1 FROM (SELECT order_id FROM o WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 1 FROM i
  WHERE item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
     OR quantity <= 0 OR unit_price <= 0 OR d < 0 OR d > 100
     OR item_id IN (SELECT item_id FROM shop_order_items WHERE item_id IS NOT NULL)
     OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
     OR (order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
         AND order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL))
  UNION ALL
  SELECT 1 FROM (SELECT item_id FROM i WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 1 FROM (SELECT product_id, SUM(quantity) AS q FROM i GROUP BY product_id) u
  JOIN (SELECT product_id, MIN(stock_qty) AS cap FROM shop_products GROUP BY product_id) p
    ON p.product_id = u.product_id
  WHERE p.cap - u.q < 0
)
SELECT b.batch_id, NOT EXISTS (SELECT 1 FROM bad) AS accepted,
       CASE WHEN EXISTS (SELECT 1 FROM bad) THEN 0 ELSE (SELECT COUNT(*) FROM o) END AS orders_added,
       CASE WHEN EXISTS (SELECT 1 FROM bad) THEN 0 ELSE (SELECT COUNT(*) FROM i) END AS items_added
FROM b
"""

SHOP_VALIDATED_LOAD_SQL = """
WITH
c0 AS (SELECT DISTINCT * FROM shop_customers),
c1 AS (
  SELECT c0.*, COUNT(*) OVER (PARTITION BY customer_id) AS kn, lower(strip_accents(email)) AS v FROM c0
),
cv AS (SELECT v, MIN(customer_id) AS lo, MAX(customer_id) AS hi FROM c1 WHERE v IS NOT NULL GROUP BY v),
cg AS (
  SELECT c1.* FROM c1 LEFT JOIN cv ON cv.v = c1.v
  WHERE customer_id IS NOT NULL AND kn = 1 AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND email IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND join_date IS NOT NULL
    AND length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
    AND length(city) <= 50 AND length(state) <= 50
    AND NOT (c1.v IS NOT NULL AND cv.lo <> cv.hi)
),
p0 AS (SELECT DISTINCT * FROM shop_products),
p1 AS (SELECT p0.*, COUNT(*) OVER (PARTITION BY product_id) AS kn FROM p0),
pg AS (
  SELECT * FROM p1
  WHERE product_id IS NOT NULL AND kn = 1 AND product_name IS NOT NULL AND category IS NOT NULL
    AND brand IS NOT NULL AND unit_price IS NOT NULL AND stock_qty IS NOT NULL
    AND unit_price > 0 AND stock_qty >= 0
    AND length(product_name) <= 100 AND length(category) <= 50 AND length(brand) <= 50
),
o0 AS (SELECT DISTINCT * FROM shop_orders),
o1 AS (SELECT o0.*, COUNT(*) OVER (PARTITION BY order_id) AS kn FROM o0),
og AS (
  SELECT * FROM o1
  WHERE order_id IS NOT NULL AND kn = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL
    AND status IS NOT NULL AND total_amount IS NOT NULL
    AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') AND total_amount >= 0
    AND length(status) <= 20
    AND customer_id IN (SELECT customer_id FROM cg)
),
i0 AS (SELECT DISTINCT * FROM shop_order_items),
i1 AS (SELECT i0.*, COUNT(*) OVER (PARTITION BY item_id) AS kn FROM i0),
ig AS (
  SELECT * FROM i1
  WHERE item_id IS NOT NULL AND kn = 1 AND order_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND quantity > 0 AND unit_price > 0 AND COALESCE(discount_pct BETWEEN 0 AND 100, TRUE)
    AND order_id IN (SELECT order_id FROM og) AND product_id IN (SELECT product_id FROM pg)
)
SELECT 'shop_customers' AS table_name, (SELECT COUNT(*) FROM shop_customers) AS rows_in,
       (SELECT COUNT(*) FROM shop_customers) - (SELECT COUNT(*) FROM c0) AS rows_repeated,
       (SELECT COUNT(*) FROM cg) AS rows_loaded,
       (SELECT COUNT(*) FROM c0) - (SELECT COUNT(*) FROM cg) AS rows_quarantined
UNION ALL
SELECT 'shop_products', (SELECT COUNT(*) FROM shop_products),
       (SELECT COUNT(*) FROM shop_products) - (SELECT COUNT(*) FROM p0),
       (SELECT COUNT(*) FROM pg), (SELECT COUNT(*) FROM p0) - (SELECT COUNT(*) FROM pg)
UNION ALL
SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders),
       (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM o0),
       (SELECT COUNT(*) FROM og), (SELECT COUNT(*) FROM o0) - (SELECT COUNT(*) FROM og)
UNION ALL
SELECT 'shop_order_items', (SELECT COUNT(*) FROM shop_order_items),
       (SELECT COUNT(*) FROM shop_order_items) - (SELECT COUNT(*) FROM i0),
       (SELECT COUNT(*) FROM ig), (SELECT COUNT(*) FROM i0) - (SELECT COUNT(*) FROM ig)
"""
