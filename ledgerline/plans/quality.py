"""Shop data-quality reports: keys, e-mail uniqueness, required values, value
rules, references and text lengths, alone or as one report.

Each report reads the four shop tables and returns violations as
``(table_name, rule, row_key, row_count)``.  ``shop_quality_report`` is the
union of all of them as a single plan, run as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.quality import (
    check_foreign_key,
    check_lengths,
    check_not_null,
    check_primary_key,
    check_row_rules,
    check_rules,
    check_unique,
    union_all,
)
from ledgerline.sources.schemas import SHOP_SPECS
from ledgerline.sources.tables import read_table

SHOP_TABLES = ["shop_customers", "shop_products", "shop_orders", "shop_order_items"]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_primary_key(tables[n], SHOP_SPECS[n]) for n in SHOP_TABLES])


def email_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return check_unique(tables["shop_customers"], SHOP_SPECS["shop_customers"], "email", "unique_email")


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_not_null(tables[n], SHOP_SPECS[n]) for n in SHOP_TABLES])


def rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_rules(tables[n], SHOP_SPECS[n]) for n in SHOP_TABLES if SHOP_SPECS[n].rules])


def reference_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for name in SHOP_TABLES:
        spec = SHOP_SPECS[name]
        for column, (parent, _, _) in spec.references.items():
            frames.append(check_foreign_key(tables[name], spec, column, tables[parent]))
    return union_all(frames)


def length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([check_lengths(tables[n], SHOP_SPECS[n]) for n in SHOP_TABLES if SHOP_SPECS[n].lengths])


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL primary keys of the four shop tables."""
    return primary_key_violations(_tables(spark, data_dir))


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose e-mail (ignoring case and accents) is used by another customer."""
    return email_violations(_tables(spark, data_dir))


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the required columns of the shop tables."""
    return not_null_violations(_tables(spark, data_dir))


def check_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the price, stock, status, total, quantity or discount rules."""
    return rule_violations(_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and items referring to customers, orders or products that do not exist."""
    return reference_violations(_tables(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their declared column length."""
    return length_violations(_tables(spark, data_dir))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations of the four tables as one plan.  The per-row rules
    (not-null, value, length) of each table are checked in one scan of it."""
    return union_all(
        [
            primary_key_violations(tables),
            email_violations(tables),
            *[check_row_rules(tables[n], SHOP_SPECS[n]) for n in SHOP_TABLES],
            reference_violations(tables),
        ]
    )


def shop_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key, uniqueness, not-null, value, reference and length violation."""
    return quality_report(_tables(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, used by the tests.
# ---------------------------------------------------------------------------

CHECK_PRIMARY_KEYS_SQL = """
SELECT table_name, CASE WHEN k IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       k AS row_key, n AS row_count
FROM (
  SELECT 'shop_customers' AS table_name, customer_id AS k, COUNT(*) AS n FROM shop_customers GROUP BY 2
  UNION ALL SELECT 'shop_products', product_id, COUNT(*) FROM shop_products GROUP BY 2
  UNION ALL SELECT 'shop_orders', order_id, COUNT(*) FROM shop_orders GROUP BY 2
  UNION ALL SELECT 'shop_order_items', item_id, COUNT(*) FROM shop_order_items GROUP BY 2
) WHERE k IS NULL OR n > 1
"""

CHECK_UNIQUE_EMAIL_SQL = """
WITH e AS (
  SELECT customer_id, lower(strip_accents(email)) AS v FROM shop_customers WHERE email IS NOT NULL
),
s AS (SELECT v, MIN(customer_id) AS lo, MAX(customer_id) AS hi FROM e GROUP BY v)
SELECT 'shop_customers' AS table_name, 'unique_email' AS rule, e.customer_id AS row_key,
       COUNT(*) AS row_count
FROM e JOIN s USING (v)
WHERE (e.customer_id IS NOT NULL AND s.lo <> s.hi) OR (e.customer_id IS NULL AND s.hi IS NOT NULL)
GROUP BY e.customer_id
"""

_NOT_NULL_UNPIVOT = """
SELECT table_name, rule, row_key, COUNT(*) AS row_count FROM (
  SELECT 'shop_customers' AS table_name, customer_id AS row_key,
         unnest(list_filter([
           CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
           CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
           CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
           CASE WHEN email IS NULL THEN 'not_null:email' END,
           CASE WHEN city IS NULL THEN 'not_null:city' END,
           CASE WHEN state IS NULL THEN 'not_null:state' END,
           CASE WHEN join_date IS NULL THEN 'not_null:join_date' END], lambda x: x IS NOT NULL)) AS rule
  FROM shop_customers
  UNION ALL
  SELECT 'shop_products', product_id,
         unnest(list_filter([
           CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
           CASE WHEN product_name IS NULL THEN 'not_null:product_name' END,
           CASE WHEN category IS NULL THEN 'not_null:category' END,
           CASE WHEN brand IS NULL THEN 'not_null:brand' END,
           CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END,
           CASE WHEN stock_qty IS NULL THEN 'not_null:stock_qty' END], lambda x: x IS NOT NULL))
  FROM shop_products
  UNION ALL
  SELECT 'shop_orders', order_id,
         unnest(list_filter([
           CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
           CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
           CASE WHEN order_date IS NULL THEN 'not_null:order_date' END,
           CASE WHEN status IS NULL THEN 'not_null:status' END,
           CASE WHEN total_amount IS NULL THEN 'not_null:total_amount' END], lambda x: x IS NOT NULL))
  FROM shop_orders
  UNION ALL
  SELECT 'shop_order_items', item_id,
         unnest(list_filter([
           CASE WHEN item_id IS NULL THEN 'not_null:item_id' END,
           CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
           CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
           CASE WHEN quantity IS NULL THEN 'not_null:quantity' END,
           CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END], lambda x: x IS NOT NULL))
  FROM shop_order_items
) GROUP BY table_name, rule, row_key
"""
CHECK_NOT_NULL_SQL = _NOT_NULL_UNPIVOT

CHECK_RULES_SQL = """
SELECT table_name, rule, row_key, COUNT(*) AS row_count FROM (
  SELECT 'shop_products' AS table_name, product_id AS row_key, 'unit_price_positive' AS rule
    FROM shop_products WHERE NOT (unit_price > 0)
  UNION ALL SELECT 'shop_products', product_id, 'stock_non_negative' FROM shop_products WHERE NOT (stock_qty >= 0)
  UNION ALL SELECT 'shop_orders', order_id, 'status_allowed' FROM shop_orders
    WHERE NOT (status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled'))
  UNION ALL SELECT 'shop_orders', order_id, 'total_non_negative' FROM shop_orders WHERE NOT (total_amount >= 0)
  UNION ALL SELECT 'shop_order_items', item_id, 'quantity_positive' FROM shop_order_items WHERE NOT (quantity > 0)
  UNION ALL SELECT 'shop_order_items', item_id, 'unit_price_positive' FROM shop_order_items
    WHERE NOT (unit_price > 0)
  UNION ALL SELECT 'shop_order_items', item_id, 'discount_range' FROM shop_order_items
    WHERE NOT (discount_pct BETWEEN 0 AND 100)
) GROUP BY table_name, rule, row_key
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT table_name, rule, row_key, COUNT(*) AS row_count FROM (
  SELECT 'shop_orders' AS table_name, 'fk_customer' AS rule, o.order_id AS row_key FROM shop_orders o
  WHERE o.customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
  UNION ALL
  SELECT 'shop_order_items', 'fk_order', i.item_id FROM shop_order_items i
  WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
  UNION ALL
  SELECT 'shop_order_items', 'fk_product', i.item_id FROM shop_order_items i
  WHERE i.product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
) GROUP BY table_name, rule, row_key
"""

CHECK_TYPES_SQL = """
SELECT table_name, rule, row_key, COUNT(*) AS row_count FROM (
  SELECT 'shop_customers' AS table_name, customer_id AS row_key,
         unnest(list_filter([
           CASE WHEN length(first_name) > 50 THEN 'too_long:first_name' END,
           CASE WHEN length(last_name) > 50 THEN 'too_long:last_name' END,
           CASE WHEN length(email) > 100 THEN 'too_long:email' END,
           CASE WHEN length(city) > 50 THEN 'too_long:city' END,
           CASE WHEN length(state) > 50 THEN 'too_long:state' END], lambda x: x IS NOT NULL)) AS rule
  FROM shop_customers
  UNION ALL
  SELECT 'shop_products', product_id,
         unnest(list_filter([
           CASE WHEN length(product_name) > 100 THEN 'too_long:product_name' END,
           CASE WHEN length(category) > 50 THEN 'too_long:category' END,
           CASE WHEN length(brand) > 50 THEN 'too_long:brand' END], lambda x: x IS NOT NULL))
  FROM shop_products
  UNION ALL
  SELECT 'shop_orders', order_id,
         unnest(list_filter([CASE WHEN length(status) > 20 THEN 'too_long:status' END], lambda x: x IS NOT NULL))
  FROM shop_orders
) GROUP BY table_name, rule, row_key
"""

SHOP_QUALITY_REPORT_SQL = (
    "SELECT * FROM (" + CHECK_PRIMARY_KEYS_SQL + ") UNION ALL SELECT * FROM (" + CHECK_UNIQUE_EMAIL_SQL
    + ") UNION ALL SELECT * FROM (" + CHECK_NOT_NULL_SQL + ") UNION ALL SELECT * FROM (" + CHECK_RULES_SQL
    + ") UNION ALL SELECT * FROM (" + CHECK_FOREIGN_KEYS_SQL + ") UNION ALL SELECT * FROM (" + CHECK_TYPES_SQL + ")"
)
