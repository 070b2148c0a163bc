"""Lay orders out on storage so date and status filters read less.

Rows are range-partitioned and sorted by status and date, so each file holds
few statuses and a narrow range of days. A small index beside the files holds
the smallest and largest value of both columns in each file: a filter on
either column, or on both, opens only the files that can hold matching rows.
The number of files is the number of ranges, whatever the number of days.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_dir
from ledgerline.sources.schemas import SHOP_ORDERS
from ledgerline.sources.tables import read_table

CLUSTER_BY = ["status", "order_date"]
SPREAD_BY = ["order_id"]


def write_clustered(
    df: DataFrame,
    path: str,
    cluster_by: list[str] = CLUSTER_BY,
    spread_by: list[str] = SPREAD_BY,
    num_files: int | None = None,
) -> str:
    """Write ``df`` to ``<path>/rows``, clustered by ``cluster_by``, and its index to ``<path>/index``.

    The first column should have few values. ``spread_by`` only extends the
    ranges: rows that share all clustering values can then fall into several
    files, so a frequent combination is written by several tasks.
    ``num_files`` defaults to the number of shuffle partitions.
    """
    spark = df.sparkSession
    n = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = os.path.join(path, "rows")
    df.repartitionByRange(n, *cluster_by, *spread_by).sortWithinPartitions(*cluster_by).write.mode("errorifexists").parquet(rows)
    bounds = [f(c).alias(f"{name}_{c}") for c in cluster_by for name, f in (("low", F.min), ("high", F.max))]
    nulls = [F.bool_or(F.col(c).isNull()).alias(f"null_{c}") for c in cluster_by]
    index = spark.read.schema(df.schema).parquet(rows).groupBy(F.col("_metadata.file_name").alias("file")).agg(*bounds, *nulls)
    index.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, "index"))
    return path


def read_clustered(spark: SparkSession, path: str, schema=SHOP_ORDERS, **wanted: tuple | None) -> DataFrame:
    """Rows of a clustered data set: all of them, or those within the ranges ``wanted``.

    ``wanted`` maps a clustering column to its lowest and highest value, both
    included (``order_date=(first, last)``, ``status=("Shipped", "Shipped")``),
    or to None for rows without a value. Only files that can hold such rows
    are opened.
    """
    def within(low: str, high: str, missing: Column, bounds: tuple | None) -> Column:
        return missing if bounds is None else (F.col(high) >= F.lit(bounds[0])) & (F.col(low) <= F.lit(bounds[1]))

    rows = os.path.join(path, "rows")
    if not wanted:
        return spark.read.schema(schema).parquet(rows)
    index, keep = spark.read.parquet(os.path.join(path, "index")), F.lit(True)
    for c, bounds in wanted.items():
        index = index.where(within(f"low_{c}", f"high_{c}", F.col(f"null_{c}"), bounds))
        keep = keep & within(c, c, F.col(c).isNull(), bounds)
    files = [os.path.join(rows, r["file"]) for r in index.select("file").collect()]
    return spark.read.schema(schema).parquet(*files).where(keep) if files else spark.createDataFrame([], schema)


def orders_layout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the orders clustered by status and date; return them read back."""
    path = out_dir or work_dir(spark, "orders-clustered")
    return read_clustered(spark, write_clustered(read_table(spark, data_dir, "shop_orders"), path))


ORDERS_LAYOUT_SQL = "SELECT * FROM shop_orders"
