"""Shop database queries: scans, filters, aggregates, joins and price tiers.

The shop holds customers, products, orders and order items.  Every query here
is a lazy DataFrame plan: filters and projections reach the Parquet scan,
aggregates combine map-side before their shuffle, and join strategies are
chosen by adaptive execution from measured sizes.

Values compare exactly: ``'delivered'`` is not ``'Delivered'``, and a NULL
category or status is a group of its own.  Money stays decimal end to end.

Each ``*_SQL`` constant states the same result in DuckDB SQL and is used by
the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import between_dates, in_year, on_or_after
from ledgerline.functions.money import rounded_mean_column
from ledgerline.functions.tiers import price_tier
from ledgerline.operators.joins import outer_join
from ledgerline.sources.tables import read_table

REVENUE = T.DecimalType(22, 2)
AVERAGE_PRICE = T.DecimalType(14, 2)

# Parameters of the example shop queries.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
PREMIUM_CATEGORY = "Electronics"
PREMIUM_PRICE = 2000
AVERAGE_PRICE_FLOOR = 2000
EXAMPLE_STATE = "Aldora"
EXAMPLE_YEAR = 2024
RANGE_FIRST, RANGE_LAST = "2024-08-10", "2024-08-25"
SINCE_DAY = "2024-08-10"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------------------
# Scans and filters
# ---------------------------------------------------------------------------


def customers_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row, all columns."""
    return _t(spark, data_dir, "shop_customers")


def customer_names_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """First name, last name and city of every customer row."""
    return _t(spark, data_dir, "shop_customers").select("first_name", "last_name", "city")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product categories; NULL is one value."""
    return _t(spark, data_dir, "shop_products").select("category").distinct()


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status is exactly 'Delivered'."""
    return _t(spark, data_dir, "shop_orders").where(F.col("status") == DELIVERED)


def category_price_filter(
    spark: SparkSession, data_dir: str, category: str = PREMIUM_CATEGORY, above: float = PREMIUM_PRICE
) -> DataFrame:
    """Products of one category priced strictly above a threshold."""
    return _t(spark, data_dir, "shop_products").where(
        (F.col("category") == category) & (F.col("unit_price") > F.lit(above))
    )


def state_year_customers(
    spark: SparkSession, data_dir: str, state: str = EXAMPLE_STATE, year: int = EXAMPLE_YEAR
) -> DataFrame:
    """Customers of one state who joined in one calendar year."""
    return _t(spark, data_dir, "shop_customers").where(
        (F.col("state") == state) & in_year("join_date", year)
    )


def customers_joined_in_year(spark: SparkSession, data_dir: str, year: int = EXAMPLE_YEAR) -> DataFrame:
    """Customers who joined in a calendar year (a pushable date range)."""
    return _t(spark, data_dir, "shop_customers").where(in_year("join_date", year))


def orders_date_between(
    spark: SparkSession, data_dir: str, first: str = RANGE_FIRST, last: str = RANGE_LAST
) -> DataFrame:
    """Orders in an inclusive date range whose status is present and not 'Cancelled'."""
    return _t(spark, data_dir, "shop_orders").where(
        between_dates("order_date", first, last) & (F.col("status") != CANCELLED)
    )


def orders_since(spark: SparkSession, data_dir: str, day: str = SINCE_DAY) -> DataFrame:
    """Orders placed on or after a day, whatever their status."""
    return _t(spark, data_dir, "shop_orders").where(on_or_after("order_date", day))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product row with its Budget / Mid-Range / Premium tier."""
    return _t(spark, data_dir, "shop_products").select(
        "product_name", "unit_price", price_tier("unit_price").alias("price_tier")
    )


# ---------------------------------------------------------------------------
# Aggregates
# ---------------------------------------------------------------------------


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order rows, repeats and NULLs included."""
    return _t(spark, data_dir, "shop_orders").agg(F.count(F.lit(1)).alias("total_orders"))


def delivered_revenue(spark: SparkSession, data_dir: str, status: str = DELIVERED) -> DataFrame:
    """Exact sum of the totals of orders with one status (NULL if none)."""
    return (
        _t(spark, data_dir, "shop_orders")
        .where(F.col("status") == status)
        .agg(F.sum("total_amount").cast(REVENUE).alias("total_revenue"))
    )


def _category_price_stats(products: DataFrame) -> DataFrame:
    return products.groupBy("category").agg(
        F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n")
    )


def category_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price per category, exact, rounded half away from zero."""
    stats = _category_price_stats(_t(spark, data_dir, "shop_products"))
    return stats.select("category", rounded_mean_column("_sum", "_n").cast(AVERAGE_PRICE).alias("average_price"))


def category_avg_having(spark: SparkSession, data_dir: str, above: float = AVERAGE_PRICE_FLOOR) -> DataFrame:
    """Categories whose exact, unrounded mean price is above a floor.

    ``mean > floor`` is tested as ``sum > floor * count`` so no rounded value
    decides membership.
    """
    stats = _category_price_stats(_t(spark, data_dir, "shop_products"))
    return stats.where((F.col("_n") > 0) & (F.col("_sum") > F.col("_n") * F.lit(above))).select(
        "category", rounded_mean_column("_sum", "_n").cast(AVERAGE_PRICE).alias("average_price")
    )


def category_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest unit price per category."""
    return _t(spark, data_dir, "shop_products").groupBy("category").agg(
        F.max("unit_price").alias("most_expensive"), F.min("unit_price").alias("cheapest")
    )


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact revenue per status, highest revenue first."""
    return (
        _t(spark, data_dir, "shop_orders")
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("total_amount").cast(REVENUE).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last())
    )


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and not-delivered order counts; a NULL status counts in neither."""
    status = F.col("status")
    return _t(spark, data_dir, "shop_orders").agg(
        F.sum(F.when(status == DELIVERED, 1).otherwise(0)).cast("long").alias("delivered_orders"),
        F.sum(F.when(status.isNotNull() & (status != DELIVERED), 1).otherwise(0))
        .cast("long")
        .alias("not_delivered_orders"),
    )


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its customer's names (inner join)."""
    orders = _t(spark, data_dir, "shop_orders")
    customers = _t(spark, data_dir, "shop_customers").select("customer_id", "first_name", "last_name")
    return orders.join(customers, "customer_id").select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer with each of their orders; customers without orders kept.

    Written as matched pairs plus customers without orders, so the orders of
    a customer holding a large share of them can be split across tasks.
    """
    customers = _t(spark, data_dir, "shop_customers").select("customer_id", "first_name", "last_name")
    orders = _t(spark, data_dir, "shop_orders").select(F.col("customer_id").alias("_oid"), "order_id", "order_date")
    return outer_join(customers, orders, "customer_id", "_oid").select(
        "customer_id", "first_name", "last_name", "order_id", "order_date"
    )


def orders_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's names; unknown customers give NULL names."""
    c = _t(spark, data_dir, "shop_customers").select(
        F.col("customer_id").alias("_cid"), "first_name", "last_name"
    )
    o = _t(spark, data_dir, "shop_orders").select("order_id", "order_date", "customer_id")
    return c.join(o, c["_cid"] == o["customer_id"], "right").select(
        "order_id", "order_date", "customer_id", "first_name", "last_name"
    )


def customers_orders_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and orders matched, unmatched rows of both sides kept.

    Written as matched pairs plus the unmatched rows of each side, so a hot
    customer's orders can be split across tasks (a plain full outer join
    cannot be split).
    """
    c = _t(spark, data_dir, "shop_customers").select(
        F.col("customer_id").alias("_cid"), "first_name", "last_name"
    )
    o = _t(spark, data_dir, "shop_orders").select(F.col("customer_id").alias("_oid"), "order_id", "order_date")
    return outer_join(c, o, "_cid", "_oid", keep_right=True).select(
        F.coalesce("_cid", "_oid").alias("customer_id"), "first_name", "last_name", "order_id", "order_date"
    )


def stock_cover(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at the pace of the latest ``days`` days of orders.

    Items count if their order was placed in that time and not cancelled; repeated order and item
    rows count once. ``days_left`` is NULL without stock figures or sales.
    """
    orders, items = _t(spark, data_dir, "shop_orders"), _t(spark, data_dir, "shop_order_items")
    since = F.date_sub(orders.select(F.max("order_date")).scalar(), days - 1)
    recent = orders.where((F.col("order_date") >= since) & (F.col("status") != "Cancelled")).select("order_id").distinct()
    sold = (
        items.select("item_id", "order_id", "product_id", "quantity").distinct()
        .join(recent, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    units = F.coalesce("units", F.lit(0))
    return _t(spark, data_dir, "shop_products").join(sold, "product_id", "left").select(
        "product_id", "product_name", "stock_qty", units.alias("units_sold"),
        F.when(units > 0, F.col("stock_qty").cast("double") * days / F.col("units")).alias("days_left"),
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items with product names, the item's own price and discount."""
    items = _t(spark, data_dir, "shop_order_items")
    orders = _t(spark, data_dir, "shop_orders").select("order_id")
    products = _t(spark, data_dir, "shop_products").select("product_id", "product_name")
    return (
        items.join(orders, "order_id")
        .join(products, "product_id")
        .select("order_id", "product_name", "quantity", "unit_price", "discount_pct")
    )


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer row: orders placed, delivered revenue and first and last
    order dates; customers without orders are kept with a count of 0.

    Orders are summarised per customer before the join, so a customer with
    a large share of the orders is combined map-side, not fanned out.
    """
    orders = _t(spark, data_dir, "shop_orders")
    per = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("_cid"))
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.sum(F.when(F.col("status") == DELIVERED, F.col("total_amount"))).cast(REVENUE).alias("delivered_revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    customers = _t(spark, data_dir, "shop_customers").select("customer_id", "first_name", "last_name")
    return customers.join(per, F.col("customer_id") == F.col("_cid"), "left").select(
        "customer_id", "first_name", "last_name",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("long").alias("order_count"),
        "delivered_revenue", "first_order_date", "last_order_date",
    )


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, used by the tests.
# ---------------------------------------------------------------------------

CUSTOMERS_SCAN_SQL = "SELECT * FROM shop_customers"
CUSTOMER_NAMES_CITIES_SQL = "SELECT first_name, last_name, city FROM shop_customers"
DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"
DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"
CATEGORY_PRICE_FILTER_SQL = (
    "SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)
STATE_YEAR_CUSTOMERS_SQL = (
    "SELECT * FROM shop_customers WHERE state = 'Aldora' AND year(join_date) = 2024"
)
CUSTOMERS_JOINED_IN_YEAR_SQL = "SELECT * FROM shop_customers WHERE year(join_date) = 2024"
ORDERS_DATE_BETWEEN_SQL = """
SELECT * FROM shop_orders
WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25' AND status <> 'Cancelled'
"""
ORDERS_SINCE_SQL = "SELECT * FROM shop_orders WHERE order_date >= DATE '2024-08-10'"
PRICE_TIERS_SQL = """
SELECT product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget'
            WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range'
            ELSE 'Premium' END AS price_tier
FROM shop_products
"""
ORDER_COUNT_SQL = "SELECT COUNT(*) AS total_orders FROM shop_orders"
DELIVERED_REVENUE_SQL = """
SELECT CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders WHERE status = 'Delivered'
"""
_CATEGORY_MEAN_CTE = """
WITH s AS (
  SELECT category, CAST(SUM(unit_price) * 100 AS HUGEINT) AS cents, COUNT(unit_price) AS n
  FROM shop_products GROUP BY category
),
r AS (
  SELECT category, cents, n,
         CASE WHEN n = 0 THEN NULL
              WHEN cents < 0 THEN -((2 * -cents + n) // (2 * n))
              ELSE (2 * cents + n) // (2 * n) END AS rc
  FROM s
)
"""
CATEGORY_AVG_PRICE_SQL = _CATEGORY_MEAN_CTE + """
SELECT category, CAST(CAST(rc AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS average_price FROM r
"""
CATEGORY_AVG_HAVING_SQL = _CATEGORY_MEAN_CTE + """
SELECT category, CAST(CAST(rc AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS average_price
FROM r WHERE n > 0 AND cents > 200000 * n
"""
CATEGORY_PRICE_RANGE_SQL = """
SELECT category, MAX(unit_price) AS most_expensive, MIN(unit_price) AS cheapest
FROM shop_products GROUP BY category
"""
STATUS_SUMMARY_SQL = """
SELECT status, COUNT(*) AS total_orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_revenue
FROM shop_orders GROUP BY status ORDER BY total_revenue DESC NULLS LAST
"""
DELIVERY_COUNTS_SQL = """
SELECT CAST(SUM(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) AS delivered_orders,
       CAST(SUM(CASE WHEN status IS NOT NULL AND status <> 'Delivered' THEN 1 ELSE 0 END) AS BIGINT)
         AS not_delivered_orders
FROM shop_orders
"""
ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
"""
CUSTOMERS_WITH_ORDERS_SQL = """
SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
"""
ORDERS_RIGHT_JOIN_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, c.first_name, c.last_name
FROM shop_customers c RIGHT JOIN shop_orders o ON o.customer_id = c.customer_id
"""
CUSTOMERS_ORDERS_FULL_JOIN_SQL = """
SELECT COALESCE(c.customer_id, o.customer_id) AS customer_id, c.first_name, c.last_name,
       o.order_id, o.order_date
FROM shop_customers c FULL JOIN shop_orders o ON o.customer_id = c.customer_id
"""
ORDER_LINES_SQL = """
SELECT i.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_products p ON p.product_id = i.product_id
"""
CUSTOMER_ORDER_HISTORY_SQL = """
WITH per AS (
  SELECT customer_id, COUNT(*) AS n,
         CAST(SUM(CASE WHEN status = 'Delivered' THEN total_amount END) AS DECIMAL(22,2)) AS delivered_revenue,
         MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
  FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.first_name, c.last_name, COALESCE(p.n, 0) AS order_count,
       p.delivered_revenue, p.first_order_date, p.last_order_date
FROM shop_customers c LEFT JOIN per p ON p.customer_id = c.customer_id
"""

STOCK_COVER_SQL = """
WITH recent AS (
  SELECT DISTINCT order_id FROM shop_orders
  WHERE order_date > (SELECT MAX(order_date) FROM shop_orders) - 90 AND status <> 'Cancelled'
),
sold AS (
  SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM shop_order_items) WHERE order_id IN (SELECT order_id FROM recent) GROUP BY product_id
)
SELECT product_id, product_name, stock_qty, COALESCE(units, 0) AS units_sold,
       CASE WHEN units > 0 THEN stock_qty * 90 / units END AS days_left
FROM shop_products LEFT JOIN sold USING (product_id)
"""
