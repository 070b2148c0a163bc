"""Sales extract jobs: split the flat extract into three tables, then analyse
customers by sales.

The extract has one row per order line and repeats customer and product
details on every line.  ``normalize_*`` project it into distinct, typed
customers (one row per customer address), orders (one row per order line) and
products.  The analyses sum, rank and compare customers by sales.

Conventions shared by the analyses:

* a *line* is a row of the normalized orders table, not an order;
* *names* are the distinct ``(customer_id, customer_name)`` pairs of the
  normalized customers table.  Joining to the distinct pairs, never to the
  address rows, keeps several addresses from inflating totals, while a
  customer filed under two spellings gets one output row per spelling;
* sums are exact (see ``ledgerline.functions.money``) and rounded half away
  from zero only where a result is shown rounded;
* per-customer aggregates are computed before the name join, so the hot
  customer is combined map-side instead of fanning out through a join.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
table and is used by the tests as an independent check.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_iso_date
from ledgerline.functions.money import as_double, exact_sum, mean_of, round_money
from ledgerline.operators.joins import join_distinct
from ledgerline.operators.order import head
from ledgerline.operators.ranking import (
    global_rank,
    number_within,
    order_buckets,
    rank_at_most,
    rows_at_group_max,
    top_k,
)
from ledgerline.session import new_version_path, reliable_checkpoint, work_dir
from ledgerline.sources.schemas import SALES_CUSTOMERS, SALES_ORDERS, SALES_PRODUCTS
from ledgerline.sources.tables import read_table
from ledgerline.sources.warehouse import create_database, create_table, publish_version

ORDER_COLUMNS = [
    "id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "sales", "quantity", "discount", "profit",
]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]


# ---------------------------------------------------------------------------
# Normalization
# ---------------------------------------------------------------------------


def conform_customers(raw: DataFrame) -> DataFrame:
    """Typed customer address columns of the extract (not yet distinct)."""
    return raw.select(
        "customer_id", "customer_name", "segment", "country", "city", "state",
        F.col("postal_code").try_cast("int").alias("postal_code"),
        "region",
    )


def conform_orders(raw: DataFrame) -> DataFrame:
    """Typed order-line columns of the extract (not yet distinct)."""
    return raw.select(
        F.col("row_id").alias("id"),
        "order_id",
        parse_iso_date("order_date").alias("order_date"),
        parse_iso_date("ship_date").alias("ship_date"),
        "ship_mode", "customer_id", "product_id",
        F.col("sales").cast("double").alias("sales"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("discount").cast("double").alias("discount"),
        F.col("profit").cast("double").alias("profit"),
    )


def normalize_customers_of(raw: DataFrame) -> DataFrame:
    """Distinct customer address rows; postal code as an integer."""
    return conform_customers(raw).distinct()


def normalize_orders_of(raw: DataFrame) -> DataFrame:
    """Distinct order lines, renamed and typed; a line loaded twice appears once."""
    return conform_orders(raw).distinct()


def normalize_products_of(raw: DataFrame) -> DataFrame:
    """Distinct product rows; an id under two names gives two rows."""
    return raw.select(*PRODUCT_COLUMNS).distinct()


def customer_names_of(raw: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name) pairs of the customers table."""
    return raw.select("customer_id", "customer_name").distinct()


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")


def normalize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed customer address rows of the sales extract."""
    return normalize_customers_of(_raw(spark, data_dir))


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed order lines of the sales extract."""
    return normalize_orders_of(_raw(spark, data_dir))


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product rows of the sales extract."""
    return normalize_products_of(_raw(spark, data_dir))


def write_normalized(raw: DataFrame, database: str, location: str) -> dict[str, str]:
    """Create the customers, orders and products tables of ``database`` (stored
    under ``location``) with declared types, and fill them from the extract.

    Each table's rows are published as a new version folder and the table is
    pointed at it, so a rerun (or a rerun after a stop part-way) gives the
    same tables instead of doubled ones, and no earlier file is deleted.
    Returns the qualified name of each table.
    """
    spark = raw.sparkSession
    create_database(spark, database, location)
    names = {}
    for name, schema, frame in (
        ("customers", SALES_CUSTOMERS, normalize_customers_of(raw)),
        ("orders", SALES_ORDERS, normalize_orders_of(raw)),
        ("products", SALES_PRODUCTS, normalize_products_of(raw)),
    ):
        full = f"{database}.{name}"
        table_dir = f"{location.rstrip('/')}/{name}"
        if not spark.catalog.tableExists(full):
            create_table(spark, database, name, schema, new_version_path(table_dir))
        publish_version(frame, full, table_dir)
        names[name] = full
    return names


def sales_normalize(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the three normalized tables and report their row counts."""
    target = location or work_dir(spark, "sales-normalized")
    database = "sales_" + re.sub(r"[^0-9A-Za-z_]", "_", os.path.basename(target.rstrip("/")))
    tables = write_normalized(_raw(spark, data_dir), database, target)
    counts = None
    for name, full in tables.items():
        c = spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# ---------------------------------------------------------------------------
# Analyses
# ---------------------------------------------------------------------------


def order_lines_of(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct order lines, narrowed to ``columns`` (the line id is always kept).

    The extract promises that rows sharing a ``row_id`` are copies, so a
    projection that keeps the id still has exactly one row per distinct line.
    De-duplicating the narrow projection shuffles only the columns a query
    reads instead of all eleven.
    """
    if columns is None:
        return normalize_orders_of(raw)
    return conform_orders(raw).select("id", *[c for c in columns if c != "id"]).distinct()


def _lines_and_names(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    raw = _raw(spark, data_dir)
    return order_lines_of(raw, columns), customer_names_of(raw)


SALES = ["customer_id", "sales"]
LINE_DETAIL = ["customer_id", "order_id", "sales"]


def _totals_by_customer(lines: DataFrame, keep_null_id: bool = False) -> DataFrame:
    """Exact sum of sales per customer_id (``_total``), map-side combined."""
    src = lines if keep_null_id else lines.where(F.col("customer_id").isNotNull())
    return src.groupBy("customer_id").agg(exact_sum("sales").alias("_total"))


def _line_mean(lines: DataFrame):
    """Scalar subquery: mean sales over all lines, NULL sales skipped."""
    return lines.select(mean_of(exact_sum("sales"), F.count("sales"))).scalar()


def lines_above_average_of(lines: DataFrame, line_sales: DataFrame | None = None) -> DataFrame:
    """``line_sales`` (default ``lines``) supplies the mean; pass a narrow
    (id, sales) projection so the mean's de-duplication shuffles two columns."""
    mean = _line_mean(line_sales if line_sales is not None else lines)
    return lines.where(F.col("sales") > mean).withColumn("avg_sales", round_money(mean))


def lines_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose sales exceed the mean line, with the rounded mean."""
    raw = _raw(spark, data_dir)
    return lines_above_average_of(order_lines_of(raw), order_lines_of(raw, ["sales"]))


def customer_max_lines_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Each customer's largest line(s), ties kept.

    The per-customer maximum is a map-side-combined aggregate; matching lines
    back on (customer_id, sales) hashes the hot customer's lines by value, so
    no task receives all of one customer's lines.
    """
    top = rows_at_group_max(lines, ["customer_id"], "sales", out="highest_sale")
    return (
        join_distinct(top, names, "customer_id", ["customer_name"])
        .select("customer_id", "customer_name", "order_id", "highest_sale")
        .orderBy("customer_id")
    )


def customer_max_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's largest line or lines, with every name spelling."""
    lines, names = _lines_and_names(spark, data_dir, LINE_DETAIL)
    return customer_max_lines_of(lines, names)


def customer_totals_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    totals = _totals_by_customer(lines)
    return join_distinct(totals, names, "customer_id", ["customer_name"]).select(
        "customer_id", "customer_name", round_money("_total").alias("total_sales")
    )


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded total sales per customer name row."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return customer_totals_of(lines, names)


def customers_above_line_average_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Customers whose rounded total exceeds the mean line.

    One per-customer aggregate (NULL id included) yields both the customer
    totals and the line mean (all sales over all sales counted), so the lines
    are de-duplicated and shuffled once; the small aggregate is checkpointed
    because it is read twice.
    """
    per = reliable_checkpoint(
        lines.groupBy("customer_id").agg(exact_sum("sales").alias("_total"), F.count("sales").alias("_n"))
    )
    mean = per.select(mean_of(F.sum("_total"), F.sum("_n"))).scalar()
    totals = join_distinct(per.where(F.col("customer_id").isNotNull()), names, "customer_id", ["customer_name"])
    return (
        totals.select("customer_id", "customer_name", round_money("_total").alias("total_sales"))
        .where(F.col("total_sales") > mean)
        .withColumn("avg_sales", round_money(mean))
        .orderBy("customer_id")
    )


def customers_above_line_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose rounded total exceeds the mean sales of one line."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return customers_above_line_average_of(lines, names)


def customers_above_average_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Customers whose unrounded total exceeds the mean customer total.

    The NULL customer_id forms one group and takes part in the mean, but
    never matches a name.  The per-customer totals are read twice (mean and
    filter), so they are checkpointed once instead of recomputing the lines.
    """
    totals = reliable_checkpoint(_totals_by_customer(lines, keep_null_id=True))
    mean = totals.select(mean_of(F.sum("_total"), F.count("_total"))).scalar()
    above = totals.where(as_double("_total") > mean)
    return join_distinct(above, names, "customer_id", ["customer_name"]).select(
        "customer_id", "customer_name", round_money("_total").alias("total_sales")
    )


def customers_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose unrounded total exceeds the mean customer total."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return customers_above_average_of(lines, names)


def customer_max_value_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    highest = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("sales").alias("highest_order_value"))
    )
    return join_distinct(highest, names, "customer_id", ["customer_name"]).select(
        "customer_id", "customer_name", "highest_order_value"
    )


def customer_max_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single line value per customer name row."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return customer_max_value_of(lines, names)


def single_order_customers_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    counted = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("order_id").alias("order_count"))
        .where(F.col("order_count") == 1)
    )
    return (
        join_distinct(counted, names, "customer_id", ["customer_name"])
        .select("customer_id", "customer_name", "order_count")
        .orderBy(F.col("customer_name").asc_nulls_last())
    )


def single_order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with exactly one line (an order of two lines is two)."""
    lines, names = _lines_and_names(spark, data_dir, ["customer_id", "order_id"])
    return single_order_customers_of(lines, names)


def customer_rank_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Every customer name row ranked by its unrounded total.

    Summing per (id, name) after the join equals summing per id before it,
    because every line of an id pairs with each of the id's names; summing
    first keeps the hot customer out of the join.
    """
    joined = join_distinct(_totals_by_customer(lines), names, "customer_id", ["customer_name"])
    ranked = global_rank(joined, "_total", out="sales_rank")
    return ranked.select(
        "customer_id", "customer_name", round_money("_total").alias("total_sales"), "sales_rank"
    )


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer name row ranked by unrounded total sales."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return customer_rank_of(lines, names)


def customer_line_numbers_of(lines: DataFrame, names: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Number each customer's lines by sales, highest first.

    Ties break on line id, then name.  A hot customer's lines are spread over
    sales-value and line-id buckets before names are joined, so they are joined
    and numbered by many tasks even when many of them share one sales value.
    ``sample_from`` (default ``lines``) is a cheap source of the same columns.
    """
    known = lines.where(F.col("customer_id").isNotNull()).select("customer_id", "id", "order_id", "sales")
    spread = order_buckets(
        known, ["customer_id"], "sales", "_b", sample_from=sample_from, tie_id="id", tie_sample_from=sample_from
    )
    joined = join_distinct(spread, names, "customer_id", ["customer_name"], spread="_b")
    numbered = number_within(
        joined, ["customer_id"], "sales",
        tiebreak=[F.col("customer_name").asc_nulls_last()],
        out="order_rank", tie_id="id", bucket="_b",
    )
    return numbered.select("customer_id", "customer_name", "order_id", "sales", "order_rank")


def customer_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's lines numbered from highest to lowest sales."""
    raw = _raw(spark, data_dir)
    return customer_line_numbers_of(
        order_lines_of(raw, LINE_DETAIL), customer_names_of(raw),
        sample_from=raw.select("customer_id", "sales", F.col("row_id").alias("id")),
    )


def top_ranked_customers_of(lines: DataFrame, names: DataFrame, k: int = 3) -> DataFrame:
    """Customers in the top ``k`` ranks by total, ranked before the name join.

    The NULL customer_id is one group and competes for a rank, then drops
    out at the join.  Ties at rank ``k`` are all kept.
    """
    totals = _totals_by_customer(lines, keep_null_id=True)
    top = rank_at_most(totals, "_total", k, out="sales_rank")
    return join_distinct(top, names, "customer_id", ["customer_name"]).select(
        "customer_id", "customer_name", round_money("_total").alias("total_sales"), "sales_rank"
    )


def top_ranked_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Customers ranked in the top ``k`` by total (ranked before the name join, ties kept)."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return top_ranked_customers_of(lines, names, k)


def sales_leaderboard_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Customer names by unrounded total sales, ranked after the name join.

    Two spellings of one id are two entries with the same total and rank.
    """
    joined = join_distinct(_totals_by_customer(lines), names, "customer_id", ["customer_name"])
    ranked = global_rank(joined, "_total", out="sales_rank")
    return ranked.select(
        "customer_name", as_double("_total").alias("total_sales"), "sales_rank"
    ).orderBy("sales_rank", F.col("customer_name").asc_nulls_last())


def sales_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from the raw extract: normalize, sum, join names, rank."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return sales_leaderboard_of(lines, names)


def _named_totals_sorted(lines: DataFrame, names: DataFrame, ascending: bool, k: int) -> DataFrame:
    totals = customer_totals_of(lines, names)
    first = F.col("total_sales").asc_nulls_first() if ascending else F.col("total_sales").desc_nulls_last()
    return top_k(totals, [first, F.col("customer_id").asc_nulls_last(), F.col("customer_name").asc_nulls_last()], k)


def top_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` name rows with the highest rounded totals (ties cut)."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return _named_totals_sorted(lines, names, ascending=False, k=k)


def bottom_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` name rows with the lowest rounded totals (ties cut)."""
    lines, names = _lines_and_names(spark, data_dir, SALES)
    return _named_totals_sorted(lines, names, ascending=True, k=k)


def sales_customer_summary_of(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Line count, rounded total, largest line and rank per customer name row."""
    per_id = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("line_count"),
            exact_sum("sales").alias("_total"),
            F.max("sales").alias("highest_sale"),
        )
    )
    joined = join_distinct(per_id, names, "customer_id", ["customer_name"])
    ranked = global_rank(joined, "_total", out="sales_rank")
    return ranked.select(
        "customer_id", "customer_name", "line_count",
        round_money("_total").alias("total_sales"), "highest_sale", "sales_rank",
    )


def sales_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, rounded total, largest line and sales rank per customer name row."""
    lines, names = _lines_and_names(spark, data_dir, LINE_DETAIL)
    return sales_customer_summary_of(lines, names)


def sales_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the raw extract in stored order (file, then
    position in file), every column as stored: a quick look at the feed."""
    return head(_raw(spark, data_dir), n)


# ---------------------------------------------------------------------------
# Further analyses of the extract
# ---------------------------------------------------------------------------


def _line_attributes(raw: DataFrame, *columns: str) -> DataFrame:
    """Distinct lines with extract columns that are fixed per line (region,
    segment, ...).  Copies of a line share its row id, so one row per line."""
    return raw.select(F.col("row_id").alias("id"), *columns).distinct()


def region_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, profit, lines and customers per region and segment, with each
    segment's rank by sales inside its region.

    Region and segment are taken from each line's own address, so a customer
    who moved counts in both places for the lines placed there.
    """
    lines = _line_attributes(_raw(spark, data_dir), "customer_id", "region", "segment", "sales", "profit")
    per = lines.groupBy("region", "segment").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        exact_sum("sales").alias("_sales"),
        exact_sum("profit").alias("_profit"),
    )
    within_region = Window.partitionBy("region").orderBy(F.col("_sales").desc_nulls_last())
    return per.select(
        "region", "segment", "line_count", "customer_count",
        round_money("_sales").alias("total_sales"), round_money("_profit").alias("total_profit"),
        F.rank().over(within_region).alias("sales_rank"),
    )


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, sales and profit per order month, with the change in
    sales from the previous month that has lines.

    The month-over-month step orders one row per calendar month, a table
    whose size is bounded by the calendar, not by the data.
    """
    lines = conform_orders(_raw(spark, data_dir)).select("id", "order_id", "order_date", "sales", "profit").distinct()
    per = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            exact_sum("sales").alias("_sales"),
            exact_sum("profit").alias("_profit"),
        )
    )
    by_month = Window.orderBy("order_month")
    return per.select(
        "order_month", "line_count", "order_count",
        round_money("_sales").alias("total_sales"), round_money("_profit").alias("total_profit"),
        round_money(F.col("_sales") - F.lag("_sales").over(by_month)).alias("sales_change"),
    )


def product_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product name row ranked by the product's total sales.

    Totals are per product id over distinct lines, summed before the join to
    the distinct (product_id, product_name) pairs, so an id with two names
    gives two rows with the same total and rank.
    """
    raw = _raw(spark, data_dir)
    lines = conform_orders(raw).select("id", "product_id", "quantity", "sales").distinct()
    per = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("units"),
            exact_sum("sales").alias("_total"),
        )
    )
    named = join_distinct(per, raw, "product_id", ["product_name"])
    ranked = global_rank(named, "_total", out="sales_rank")
    return ranked.select(
        "product_id", "product_name", "line_count", "units",
        round_money("_total").alias("total_sales"), "sales_rank",
    )


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with lines in two or more distinct order months, with the
    number of months and their first and latest month, per name spelling.

    Distinct (customer, month) pairs are combined map-side before they are
    counted, so a customer with many lines adds one row per month and task.
    """
    raw = _raw(spark, data_dir)
    lines = conform_orders(raw).select("id", "customer_id", "order_date").distinct()
    month = F.trunc("order_date", "month")
    per = (
        lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct(month).alias("month_count"),
            F.min(month).alias("first_month"),
            F.max(month).alias("latest_month"),
        )
        .where(F.col("month_count") >= 2)
    )
    return join_distinct(per, customer_names_of(raw), "customer_id", ["customer_name"]).select(
        "customer_id", "customer_name", "month_count", "first_month", "latest_month"
    )


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the raw extract, used by the tests.
# ---------------------------------------------------------------------------

SALES_LINES_AND_NAMES_CTE = """
lines AS (
  SELECT DISTINCT row_id AS id, order_id,
         TRY_CAST(order_date AS DATE) AS order_date, TRY_CAST(ship_date AS DATE) AS ship_date,
         ship_mode, customer_id, product_id, sales,
         CAST(quantity AS INTEGER) AS quantity, discount, profit
  FROM sales_raw
),
names AS (SELECT DISTINCT customer_id, customer_name FROM sales_raw),
totals AS (
  SELECT customer_id, SUM(CAST(sales AS DECIMAL(38,9))) AS t
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
),
line_mean AS (
  SELECT CAST(SUM(CAST(sales AS DECIMAL(38,9))) AS DOUBLE) / COUNT(sales) AS mean FROM lines
)
"""

NORMALIZE_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, customer_name, segment, country, city, state,
       TRY_CAST(postal_code AS INTEGER) AS postal_code, region
FROM sales_raw
"""

NORMALIZE_ORDERS_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + "SELECT * FROM lines"

NORMALIZE_PRODUCTS_SQL = """
SELECT DISTINCT product_id, product_name, category, sub_category FROM sales_raw
"""

SALES_NORMALIZE_SQL = (
    "WITH" + SALES_LINES_AND_NAMES_CTE + """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM (""" + NORMALIZE_CUSTOMERS_SQL + """)
UNION ALL SELECT 'orders', COUNT(*) FROM lines
UNION ALL SELECT 'products', COUNT(*) FROM (""" + NORMALIZE_PRODUCTS_SQL + ")"
)

LINES_ABOVE_AVERAGE_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """
SELECT lines.*, CAST(ROUND(CAST(m.mean AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_sales
FROM lines, line_mean m WHERE lines.sales > m.mean
"""

CUSTOMER_MAX_LINES_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """,
highest AS (
  SELECT customer_id, MAX(sales) AS highest_sale FROM lines
  WHERE customer_id IS NOT NULL AND sales IS NOT NULL GROUP BY customer_id
)
SELECT l.customer_id, n.customer_name, l.order_id, h.highest_sale
FROM lines l JOIN highest h ON l.customer_id = h.customer_id AND l.sales = h.highest_sale
JOIN names n ON n.customer_id = l.customer_id
ORDER BY l.customer_id
"""

CUSTOMER_TOTALS_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """
SELECT t.customer_id, n.customer_name, CAST(ROUND(t.t, 2) AS DOUBLE) AS total_sales
FROM totals t JOIN names n ON n.customer_id = t.customer_id
"""

CUSTOMERS_ABOVE_LINE_AVERAGE_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """,
ct AS (
  SELECT t.customer_id, n.customer_name, CAST(ROUND(t.t, 2) AS DOUBLE) AS total_sales
  FROM totals t JOIN names n ON n.customer_id = t.customer_id
)
SELECT ct.*, CAST(ROUND(CAST(m.mean AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_sales
FROM ct, line_mean m WHERE ct.total_sales > m.mean
ORDER BY ct.customer_id
"""

CUSTOMERS_ABOVE_AVERAGE_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """,
all_totals AS (SELECT customer_id, SUM(CAST(sales AS DECIMAL(38,9))) AS t FROM lines GROUP BY customer_id),
cmean AS (SELECT CAST(SUM(t) AS DOUBLE) / COUNT(t) AS mean FROM all_totals)
SELECT a.customer_id, n.customer_name, CAST(ROUND(a.t, 2) AS DOUBLE) AS total_sales
FROM all_totals a, cmean c, names n
WHERE n.customer_id = a.customer_id AND CAST(a.t AS DOUBLE) > c.mean
"""

CUSTOMER_MAX_VALUE_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """
SELECT l.customer_id, n.customer_name, MAX(l.sales) AS highest_order_value
FROM lines l JOIN names n ON n.customer_id = l.customer_id
GROUP BY l.customer_id, n.customer_name
"""

SINGLE_ORDER_CUSTOMERS_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """
SELECT l.customer_id, n.customer_name, COUNT(l.order_id) AS order_count
FROM lines l JOIN names n ON n.customer_id = l.customer_id
GROUP BY l.customer_id, n.customer_name
HAVING COUNT(l.order_id) = 1
ORDER BY n.customer_name NULLS LAST
"""

CUSTOMER_RANK_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """,
g AS (
  SELECT l.customer_id, n.customer_name, SUM(CAST(l.sales AS DECIMAL(38,9))) AS t
  FROM lines l JOIN names n ON n.customer_id = l.customer_id
  GROUP BY l.customer_id, n.customer_name
)
SELECT customer_id, customer_name, CAST(ROUND(t, 2) AS DOUBLE) AS total_sales,
       CAST(RANK() OVER (ORDER BY t DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM g
"""

CUSTOMER_LINE_NUMBERS_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """
SELECT l.customer_id, n.customer_name, l.order_id, l.sales,
       CAST(ROW_NUMBER() OVER (PARTITION BY l.customer_id
            ORDER BY l.sales DESC NULLS LAST, l.id ASC NULLS LAST, n.customer_name ASC NULLS LAST) AS INTEGER) AS order_rank
FROM lines l JOIN names n ON n.customer_id = l.customer_id
"""

TOP_RANKED_CUSTOMERS_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """,
all_totals AS (SELECT customer_id, SUM(CAST(sales AS DECIMAL(38,9))) AS t FROM lines GROUP BY customer_id),
ranked AS (SELECT customer_id, t, RANK() OVER (ORDER BY t DESC NULLS LAST) AS r FROM all_totals)
SELECT r.customer_id, n.customer_name, CAST(ROUND(r.t, 2) AS DOUBLE) AS total_sales,
       CAST(r.r AS INTEGER) AS sales_rank
FROM ranked r JOIN names n ON n.customer_id = r.customer_id
WHERE r.r <= 3
"""

SALES_LEADERBOARD_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """
SELECT n.customer_name, CAST(t.t AS DOUBLE) AS total_sales,
       CAST(RANK() OVER (ORDER BY t.t DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM totals t JOIN names n ON n.customer_id = t.customer_id
ORDER BY sales_rank, customer_name NULLS LAST
"""

TOP_CUSTOMERS_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """,
ct AS (
  SELECT t.customer_id, n.customer_name, CAST(ROUND(t.t, 2) AS DOUBLE) AS total_sales
  FROM totals t JOIN names n ON n.customer_id = t.customer_id
)
SELECT * FROM ct ORDER BY total_sales DESC NULLS LAST, customer_id NULLS LAST, customer_name NULLS LAST LIMIT 5
"""

BOTTOM_CUSTOMERS_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """,
ct AS (
  SELECT t.customer_id, n.customer_name, CAST(ROUND(t.t, 2) AS DOUBLE) AS total_sales
  FROM totals t JOIN names n ON n.customer_id = t.customer_id
)
SELECT * FROM ct ORDER BY total_sales ASC NULLS FIRST, customer_id NULLS LAST, customer_name NULLS LAST LIMIT 5
"""

SALES_CUSTOMER_SUMMARY_SQL = "WITH" + SALES_LINES_AND_NAMES_CTE + """,
per_id AS (
  SELECT customer_id, COUNT(order_id) AS line_count, SUM(CAST(sales AS DECIMAL(38,9))) AS t,
         MAX(sales) AS highest_sale
  FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT p.customer_id, n.customer_name, p.line_count, CAST(ROUND(p.t, 2) AS DOUBLE) AS total_sales,
       p.highest_sale, CAST(RANK() OVER (ORDER BY p.t DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM per_id p JOIN names n ON n.customer_id = p.customer_id
"""

REGION_SEGMENT_SALES_SQL = """
WITH lines AS (SELECT DISTINCT row_id, customer_id, region, segment, sales, profit FROM sales_raw),
per AS (
  SELECT region, segment, COUNT(*) AS line_count, COUNT(DISTINCT customer_id) AS customer_count,
         SUM(CAST(sales AS DECIMAL(38,9))) AS s, SUM(CAST(profit AS DECIMAL(38,9))) AS p
  FROM lines GROUP BY region, segment
)
SELECT region, segment, line_count, customer_count,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_sales, CAST(ROUND(p, 2) AS DOUBLE) AS total_profit,
       CAST(RANK() OVER (PARTITION BY region ORDER BY s DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM per
"""

MONTHLY_SALES_SQL = """
WITH lines AS (
  SELECT DISTINCT row_id, order_id, TRY_CAST(order_date AS DATE) AS order_date, sales, profit FROM sales_raw
),
per AS (
  SELECT date_trunc('month', order_date) AS order_month, COUNT(*) AS line_count,
         COUNT(DISTINCT order_id) AS order_count,
         SUM(CAST(sales AS DECIMAL(38,9))) AS s, SUM(CAST(profit AS DECIMAL(38,9))) AS p
  FROM lines WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT CAST(order_month AS DATE) AS order_month, line_count, order_count,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_sales, CAST(ROUND(p, 2) AS DOUBLE) AS total_profit,
       CAST(ROUND(s - LAG(s) OVER (ORDER BY order_month), 2) AS DOUBLE) AS sales_change
FROM per
"""

PRODUCT_SALES_RANK_SQL = """
WITH lines AS (SELECT DISTINCT row_id, product_id, CAST(quantity AS INTEGER) AS quantity, sales FROM sales_raw),
per AS (
  SELECT product_id, COUNT(*) AS line_count, SUM(quantity) AS units, SUM(CAST(sales AS DECIMAL(38,9))) AS t
  FROM lines WHERE product_id IS NOT NULL GROUP BY product_id
),
names AS (SELECT DISTINCT product_id, product_name FROM sales_raw)
SELECT p.product_id, n.product_name, p.line_count, CAST(p.units AS BIGINT) AS units,
       CAST(ROUND(p.t, 2) AS DOUBLE) AS total_sales,
       CAST(RANK() OVER (ORDER BY p.t DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM per p JOIN names n ON n.product_id = p.product_id
"""

REPEAT_CUSTOMERS_SQL = """
WITH lines AS (SELECT DISTINCT row_id, customer_id, TRY_CAST(order_date AS DATE) AS d FROM sales_raw),
per AS (
  SELECT customer_id, COUNT(DISTINCT date_trunc('month', d)) AS month_count,
         CAST(MIN(date_trunc('month', d)) AS DATE) AS first_month,
         CAST(MAX(date_trunc('month', d)) AS DATE) AS latest_month
  FROM lines WHERE customer_id IS NOT NULL AND d IS NOT NULL
  GROUP BY customer_id HAVING COUNT(DISTINCT date_trunc('month', d)) >= 2
),
names AS (SELECT DISTINCT customer_id, customer_name FROM sales_raw)
SELECT p.customer_id, n.customer_name, p.month_count, p.first_month, p.latest_month
FROM per p JOIN names n ON n.customer_id = p.customer_id
"""

SALES_PREVIEW_SQL = "SELECT * FROM sales_raw LIMIT 10"
