"""A star schema of the sales extract: one row per customer and per product.

The extract repeats customer and product details on every line and spells some
of them in several ways, so joining lines to distinct details multiplies them.
Here each id has one row, which holds the latest value known of each attribute.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import parse_iso_date
from ledgerline.session import work_dir
from ledgerline.sources.tables import read_table

CUSTOMER_ATTRIBUTES = ["customer_name", "segment"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category"]
LINE_COLUMNS = [
    "row_id", "order_id", "order_date", "customer_id", "city", "state", "region", "product_id",
    "sales", "quantity", "discount", "profit",
]


def latest_values(rows: DataFrame, key: str, attributes: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the latest non-NULL value of each attribute.

    Attributes may come from different rows. Rows are ordered by the columns in
    ``order``; an attribute without any value is NULL. One aggregate finds all
    of them and combines before its shuffle, so a frequent key is no burden.
    """
    when = F.struct(*order)
    latest = [F.max_by(a, F.when(F.col(a).isNotNull(), when)).alias(a) for a in attributes]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*latest)


def typed_lines(raw: DataFrame) -> DataFrame:
    """The extract with typed dates and figures, not yet de-duplicated."""
    return raw.withColumns(
        {
            "order_date": parse_iso_date("order_date"),
            "sales": F.col("sales").cast("double"),
            "quantity": F.col("quantity").cast("int"),
            "discount": F.col("discount").cast("double"),
            "profit": F.col("profit").cast("double"),
        }
    )


def write_star_schema(raw: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write ``customers``, ``products`` and ``lines`` under ``out_dir`` and return them read back.

    Customers and products hold one row per id, lines one row per line of the
    extract; a line loaded twice appears once.
    """
    lines = typed_lines(raw)
    order = ["order_date", "row_id"]
    frames = {
        "customers": latest_values(lines, "customer_id", CUSTOMER_ATTRIBUTES, order),
        "products": latest_values(lines, "product_id", PRODUCT_ATTRIBUTES, order),
        "lines": lines.select(*LINE_COLUMNS).distinct(),
    }
    tables = {}
    for name, frame in frames.items():
        path = os.path.join(out_dir, name)
        frame.write.mode("errorifexists").parquet(path)
        tables[name] = raw.sparkSession.read.schema(frame.schema).parquet(path)
    return tables


def star_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Every order line with the attributes of its customer and product.

    Ids are unique in both dimensions, so no line is multiplied; lines whose
    customer is NULL keep NULL attributes.
    """
    return (
        tables["lines"]
        .join(tables["customers"], "customer_id", "left")
        .join(tables["products"], "product_id", "left")
        .select(
            *LINE_COLUMNS[:4], *CUSTOMER_ATTRIBUTES, *LINE_COLUMNS[4:8], *PRODUCT_ATTRIBUTES, *LINE_COLUMNS[8:]
        )
    )


def sales_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales extract as a star schema and return its lines with all attributes."""
    return star_lines(write_star_schema(read_table(spark, data_dir, "sales_raw"), out_dir or work_dir(spark, "sales-star")))


# The same result in DuckDB SQL, used by the tests.
SALES_STAR_SCHEMA_SQL = """
WITH c AS (
  SELECT customer_id,
         arg_max(customer_name, (order_date, row_id)) FILTER (customer_name IS NOT NULL) AS customer_name,
         arg_max(segment, (order_date, row_id)) FILTER (segment IS NOT NULL) AS segment
  FROM sales_raw WHERE customer_id IS NOT NULL GROUP BY customer_id
),
p AS (
  SELECT product_id,
         arg_max(product_name, (order_date, row_id)) FILTER (product_name IS NOT NULL) AS product_name,
         arg_max(category, (order_date, row_id)) FILTER (category IS NOT NULL) AS category,
         arg_max(sub_category, (order_date, row_id)) FILTER (sub_category IS NOT NULL) AS sub_category
  FROM sales_raw GROUP BY product_id
),
l AS (
  SELECT DISTINCT row_id, order_id, CAST(order_date AS DATE) AS order_date, customer_id, city, state, region,
         product_id, sales, CAST(quantity AS INTEGER) AS quantity, discount, profit
  FROM sales_raw
)
SELECT l.row_id, l.order_id, l.order_date, l.customer_id, c.customer_name, c.segment, l.city, l.state, l.region,
       l.product_id, p.product_name, p.category, p.sub_category, l.sales, l.quantity, l.discount, l.profit
FROM l LEFT JOIN c ON c.customer_id = l.customer_id LEFT JOIN p ON p.product_id = l.product_id
"""
