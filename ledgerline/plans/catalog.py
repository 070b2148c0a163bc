"""Scraped product catalog: profile, clean, de-duplicate and export.

The cleaning recipe, in this order:

1. fill missing values (NULL, or NaN in float columns) with fixed defaults:
   discount 0 and four text columns with labels;
2. drop the ``videos`` column;
3. keep one copy of rows equal in every remaining column;
4. add ``total_amount`` = final price x quantity (quantity 1: the catalog has none).

De-duplication follows the fill and the drop, so rows that differed only in
``videos``, or only by a missing versus 0 discount, collapse into one.  A NaN
rating is output as NULL wherever rows are compared or filtered, so that NaN
neither passes ``rating > 4`` nor stops two copies from matching.

Each ``*_SQL`` constant states the same result in DuckDB SQL and is used by
the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import exact, mean_of
from ledgerline.operators.clean import deduplicate, drop_columns, fill_missing, nan_to_null, with_total_amount
from ledgerline.operators.order import head, tail
from ledgerline.operators.profile import schema_profile, shape, staged_null_counts
from ledgerline.session import work_dir
from ledgerline.sources.csv import read_csv, read_csv_exact, write_csv
from ledgerline.sources.tables import read_table, table_path

# Fixed fill values for missing catalog fields.
FILL_DEFAULTS = {
    "discount": 0.0,
    "what_customers_said": "No Review",
    "seller_information": "Not Available",
    "variations": "No Variations",
    "seller_name": "Unknown Seller",
}
DROPPED = ["videos"]
PRICE_VIEW = ["product_id", "title", "category", "initial_price", "discount", "final_price"]
HIGH_DISCOUNT = 80
HIGH_RATING = 4


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_raw")


def filled(df: DataFrame) -> DataFrame:
    """Defaults filled, ``videos`` dropped, NaN rating as NULL; no rows removed."""
    return nan_to_null(drop_columns(fill_missing(df, FILL_DEFAULTS), DROPPED))


def clean_catalog(df: DataFrame) -> DataFrame:
    """Fill, drop videos, de-duplicate, add total_amount (in that order)."""
    return with_total_amount(deduplicate(filled(df)), "final_price")


def catalog_clean_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the catalog and export it as one headed CSV data set.

    Writes ``<out_dir>/cleaned`` (the CSV) and ``<out_dir>/missing_counts``
    (missing values per column before and after filling, also as CSV), and
    returns the exported rows as read back from the CSV with their types.
    """
    raw = _catalog(spark, data_dir)
    cleaned = clean_catalog(raw)
    base = (out_dir or work_dir(spark, "catalog-export")).rstrip("/")
    write_csv(catalog_missing_counts(raw), f"{base}/missing_counts")
    write_csv(cleaned, f"{base}/cleaned")
    return read_csv_exact(spark, f"{base}/cleaned", cleaned.schema)


def catalog_missing_counts(raw: DataFrame) -> DataFrame:
    """Missing values per column of the raw catalog, before and after filling."""
    after = drop_columns(fill_missing(raw, FILL_DEFAULTS), DROPPED)
    return staged_null_counts({"before": raw, "after": after})


def catalog_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column before filling, and after filling and dropping videos."""
    return catalog_missing_counts(_catalog(spark, data_dir))


def catalog_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each catalog column as stored; only file footers are read."""
    return schema_profile(spark.read.parquet(table_path(data_dir, "catalog_raw")))


def catalog_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns as loaded, and after cleaning with de-duplication."""
    raw = _catalog(spark, data_dir)
    return shape(raw, "raw").unionByName(shape(deduplicate(filled(raw)), "deduplicated"))


def catalog_head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the catalog in stored order (file, then position in file)."""
    return head(_catalog(spark, data_dir), n)


def catalog_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The last rows of the catalog, returned in stored order."""
    return tail(_catalog(spark, data_dir), n)


def catalog_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every catalog row as headed CSV and read it back with inferred types."""
    path = out_dir or work_dir(spark, "catalog-csv")
    catalog = _catalog(spark, data_dir)
    write_csv(catalog, path)
    return read_csv(spark, path, written=catalog.schema)


def catalog_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row with missing discount and text fields filled by their defaults."""
    return fill_missing(_catalog(spark, data_dir), FILL_DEFAULTS)


def catalog_drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row without the videos column."""
    return drop_columns(_catalog(spark, data_dir), DROPPED)


def catalog_high_discount(spark: SparkSession, data_dir: str, above: float = HIGH_DISCOUNT) -> DataFrame:
    """Filled rows (no de-duplication) with discount strictly above 80."""
    return filled(_catalog(spark, data_dir)).where(F.col("discount") > above)


def catalog_high_rating(spark: SparkSession, data_dir: str, above: float = HIGH_RATING) -> DataFrame:
    """Filled rows (no de-duplication) with rating strictly above 4; NaN is out."""
    return filled(_catalog(spark, data_dir)).where(F.col("rating") > above)


def catalog_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price view: id, title, category, initial price, filled discount, final price."""
    return fill_missing(_catalog(spark, data_dir), {"discount": 0.0}).select(*PRICE_VIEW)


def catalog_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row de-duplication of the raw catalog; NaN and NULL count as equal."""
    return deduplicate(nan_to_null(_catalog(spark, data_dir)))


def catalog_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row plus total_amount (final price x 1)."""
    return with_total_amount(_catalog(spark, data_dir), "final_price")


def catalog_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of the reviews with the mean rating of reviews with and without it.

    A review counts once however often its row repeats. Words are runs of letters, digits and
    combining marks in lower case, and count once per review.
    """
    rated = nan_to_null(read_table(spark, data_dir, "catalog_raw").select("product_id", "what_customers_said", "rating"))
    reviews = rated.dropna().distinct().withColumn("rating", exact("rating"))
    words = F.regexp_extract_all(F.lower("what_customers_said"), F.lit(r"[\p{L}\p{Nd}\p{M}]+"), F.lit(0))
    per_word = (
        reviews.select(F.explode(F.array_distinct(words)).alias("word"), "rating")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_sum"))
    )
    total = reviews.agg(F.count(F.lit(1)).alias("_reviews"), F.sum("rating").alias("_ratings"))
    others = F.col("_reviews") - F.col("review_count")
    return per_word.join(F.broadcast(total)).select(  # one row
        "word", "review_count",
        mean_of("_sum", "review_count").alias("avg_rating"),
        F.when(others > 0, mean_of(F.col("_ratings") - F.col("_sum"), others)).alias("avg_rating_without"),
    )


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, used by the tests.
# ---------------------------------------------------------------------------

_NAN_FREE = """
WITH c AS (
  SELECT product_id, title, category,
         CASE WHEN isnan(initial_price) THEN NULL ELSE initial_price END AS initial_price,
         CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
         CASE WHEN isnan(final_price) THEN NULL ELSE final_price END AS final_price,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         what_customers_said, seller_information, variations, seller_name, videos, currency
  FROM catalog_raw
),
f AS (
  SELECT product_id, title, category, initial_price, COALESCE(discount, 0) AS discount,
         final_price, rating,
         COALESCE(what_customers_said, 'No Review') AS what_customers_said,
         COALESCE(seller_information, 'Not Available') AS seller_information,
         COALESCE(variations, 'No Variations') AS variations,
         COALESCE(seller_name, 'Unknown Seller') AS seller_name,
         currency
  FROM c
)
"""

CATALOG_CLEAN_EXPORT_SQL = _NAN_FREE + "SELECT DISTINCT *, final_price AS total_amount FROM f"
CATALOG_HIGH_DISCOUNT_SQL = _NAN_FREE + "SELECT * FROM f WHERE discount > 80"
CATALOG_HIGH_RATING_SQL = _NAN_FREE + "SELECT * FROM f WHERE rating > 4"
CATALOG_DROP_DUPLICATES_SQL = _NAN_FREE + "SELECT DISTINCT * FROM c"
CATALOG_SHAPE_SQL = _NAN_FREE + """
SELECT 'raw' AS stage, COUNT(*) AS row_count, 13 AS column_count FROM catalog_raw
UNION ALL
SELECT 'deduplicated', COUNT(*), 12 FROM (SELECT DISTINCT * FROM f)
"""
CATALOG_FILL_MISSING_SQL = """
SELECT product_id, title, category, initial_price,
       CASE WHEN discount IS NULL OR isnan(discount) THEN 0 ELSE discount END AS discount,
       final_price, rating,
       COALESCE(what_customers_said, 'No Review') AS what_customers_said,
       COALESCE(seller_information, 'Not Available') AS seller_information,
       COALESCE(variations, 'No Variations') AS variations,
       COALESCE(seller_name, 'Unknown Seller') AS seller_name,
       videos, currency
FROM catalog_raw
"""
CATALOG_DROP_COLUMN_SQL = "SELECT * EXCLUDE (videos) FROM catalog_raw"
CATALOG_PRICE_COLUMNS_SQL = """
SELECT product_id, title, category, initial_price,
       CASE WHEN discount IS NULL OR isnan(discount) THEN 0 ELSE discount END AS discount,
       final_price
FROM catalog_raw
"""
CATALOG_TOTAL_AMOUNT_SQL = "SELECT *, final_price AS total_amount FROM catalog_raw"
CATALOG_HEAD_SQL = "SELECT * FROM catalog_raw LIMIT 5"
CATALOG_TAIL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER () AS rn FROM catalog_raw) ORDER BY rn DESC LIMIT 5
) ORDER BY rn
"""
CATALOG_SCHEMA_PROFILE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'catalog_raw'
"""
CATALOG_NULL_PROFILE_SQL = """
SELECT 'before' AS stage, column_name, null_count FROM (
  UNPIVOT (
    SELECT COUNT(*) - COUNT(product_id) AS product_id, COUNT(*) - COUNT(title) AS title,
           COUNT(*) - COUNT(category) AS category,
           COUNT(*) FILTER (WHERE initial_price IS NULL OR isnan(initial_price)) AS initial_price,
           COUNT(*) FILTER (WHERE discount IS NULL OR isnan(discount)) AS discount,
           COUNT(*) FILTER (WHERE final_price IS NULL OR isnan(final_price)) AS final_price,
           COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS rating,
           COUNT(*) - COUNT(what_customers_said) AS what_customers_said,
           COUNT(*) - COUNT(seller_information) AS seller_information,
           COUNT(*) - COUNT(variations) AS variations, COUNT(*) - COUNT(seller_name) AS seller_name,
           COUNT(*) - COUNT(videos) AS videos, COUNT(*) - COUNT(currency) AS currency
    FROM catalog_raw
  ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
UNION ALL
SELECT 'after', column_name, null_count FROM (
  UNPIVOT (
    SELECT COUNT(*) - COUNT(product_id) AS product_id, COUNT(*) - COUNT(title) AS title,
           COUNT(*) - COUNT(category) AS category,
           COUNT(*) FILTER (WHERE initial_price IS NULL OR isnan(initial_price)) AS initial_price,
           0 AS discount,
           COUNT(*) FILTER (WHERE final_price IS NULL OR isnan(final_price)) AS final_price,
           COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS rating,
           0 AS what_customers_said, 0 AS seller_information, 0 AS variations, 0 AS seller_name,
           COUNT(*) - COUNT(currency) AS currency
    FROM catalog_raw
  ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
"""
CATALOG_CSV_ROUNDTRIP_SQL = """
SELECT product_id,
       CASE WHEN title IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE title END AS title,
       CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                              '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE category END AS category,
       CASE WHEN isnan(initial_price) THEN NULL ELSE initial_price END AS initial_price,
       CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
       CASE WHEN isnan(final_price) THEN NULL ELSE final_price END AS final_price,
       CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
       CASE WHEN what_customers_said IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE what_customers_said END AS what_customers_said,
       CASE WHEN seller_information IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE seller_information END AS seller_information,
       CASE WHEN variations IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE variations END AS variations,
       CASE WHEN seller_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE seller_name END AS seller_name,
       CASE WHEN videos IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE videos END AS videos,
       CASE WHEN currency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
            THEN NULL ELSE currency END AS currency
FROM catalog_raw
"""

CATALOG_REVIEW_WORDS_SQL = r"""
WITH r AS (
  SELECT DISTINCT product_id, what_customers_said, rating FROM catalog_raw
  WHERE what_customers_said IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
),
w AS (SELECT unnest(list_distinct(regexp_extract_all(lower(what_customers_said), '[\p{L}\p{Nd}\p{M}]+'))) AS word, rating FROM r),
t AS (SELECT COUNT(*) AS n, SUM(CAST(rating AS DECIMAL(38,9))) AS s FROM r),
g AS (SELECT word, COUNT(*) AS n, SUM(CAST(rating AS DECIMAL(38,9))) AS s FROM w GROUP BY word)
SELECT word, g.n AS review_count, CAST(g.s AS DOUBLE) / g.n AS avg_rating,
       CASE WHEN t.n > g.n THEN CAST(t.s - g.s AS DOUBLE) / (t.n - g.n) END AS avg_rating_without
FROM g, t
"""
