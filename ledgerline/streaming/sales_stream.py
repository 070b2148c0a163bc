"""Sales extract as a stream: load order lines, and keep customer totals current.

Both jobs are Structured Streaming queries over a folder of extract files.
Progress (which files were read) and operator state (lines already seen,
running totals) live in the query's checkpoint folder, so a query stopped at
any point and started again with the same checkpoint resumes where it left
off: no file is read twice into the result and none is skipped.  The totals
are stored as per-batch changes; readers take each customer's newest row.

Rows may arrive in any order and more than once; there is no watermark, so a
late line is never dropped.  De-duplication therefore keeps every line id in
state; use the RocksDB state store provider for large extracts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import exact
from ledgerline.plans.sales import conform_orders
from ledgerline.session import work_dir
from ledgerline.sources.schemas import SALES_RAW
from ledgerline.sources.tables import table_path

ORDERS_SCHEMA = "id bigint, order_id string, order_date date, ship_date date, ship_mode string, " \
    "customer_id string, product_id string, sales double, quantity int, discount double, profit double"


def read_extract_stream(
    spark: SparkSession, source: str, files_per_trigger: int | None = None, name_glob: str | None = None
) -> DataFrame:
    """The raw extract files in folder ``source`` as a stream, with the
    declared schema; ``name_glob`` keeps only matching file names."""
    reader = spark.readStream.schema(SALES_RAW)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(source)


def extract_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder to stream the extract from, and the file names to keep in it.

    A table stored as a folder of part files is streamed whole.  Spark cannot
    stream a single file, so for one the folder around it is streamed and only
    that file kept.
    """
    table = table_path(data_dir, "sales_raw")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"no sales extract at {table}")
    return (table, None) if fs.getFileStatus(path).isDirectory() else (data_dir, os.path.basename(table))


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Typed order lines of a raw stream, each distinct line emitted once.

    The extract promises that rows sharing a row id are copies, so the line
    id alone identifies a line: state holds one id per line seen instead of
    the whole line.
    """
    return conform_orders(stream).dropDuplicates(["id"])


def load_orders(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    name_glob: str | None = None,
) -> None:
    """Append every new distinct line of the extract to the orders table.

    Runs until all files present at start are processed.  The Parquet file
    sink commits each micro-batch together with the checkpoint, so a restart
    neither loses nor doubles rows.
    """
    query = (
        distinct_lines(read_extract_stream(spark, source, files_per_trigger, name_glob))
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_orders_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(ORDERS_SCHEMA).parquet(target)


def sales_stream_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the sales extract into a stored orders table and return the table."""
    base = work or work_dir(spark, "sales-stream-load")
    source, names = extract_source(spark, data_dir)
    load_orders(spark, source, os.path.join(base, "orders"), os.path.join(base, "_checkpoint"), name_glob=names)
    return read_orders_table(spark, os.path.join(base, "orders"))


def running_totals(lines: DataFrame) -> DataFrame:
    """Line count and exact sales total per non-NULL customer_id."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(exact("sales")).alias("total_exact"))
    )


def _batch_path(target: str, batch_id: int) -> str:
    """A new folder for the changes of micro-batch ``batch_id``; a batch
    replayed after a restart gets a folder of its own, so nothing written
    earlier is ever replaced."""
    return os.path.join(target, f"batch={batch_id:020d}-{uuid.uuid4().hex[:8]}")


def update_totals(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    name_glob: str | None = None,
) -> None:
    """Keep a stored customer totals table current as extract files arrive.

    The aggregation runs in update mode: each micro-batch writes only the
    customers whose totals it changed, tagged with the batch id, so the
    stored data grows with the changes, not with batches x customers.  A
    batch replayed after a restart writes the same rows again under the
    same batch id.  ``read_totals`` takes each customer's latest row.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            _batch_path(target, batch_id)
        )

    query = (
        running_totals(distinct_lines(read_extract_stream(spark, source, files_per_trigger, name_glob)))
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _complete_folders(spark: SparkSession, target: str, prefix: str) -> list[str]:
    """Sub-folders of ``target`` named ``prefix...`` whose write finished."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(
        st.getPath().toString()
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith(prefix)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )


_CHANGES_SCHEMA = "customer_id string, line_count bigint, total_exact decimal(38,9), batch_id bigint"


def _batch_of(folder: str) -> int:
    """The micro-batch id in a folder name such as ``batch=<20 digits>-<tag>``."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return int(name.split("=", 1)[1][:20])


def _current_folders(spark: SparkSession, target: str) -> list[str]:
    """The newest complete snapshot, if any, and every later change folder."""
    snapshots = _complete_folders(spark, target, "snapshot=")
    since = _batch_of(snapshots[-1]) if snapshots else -1
    folders = [f for f in _complete_folders(spark, target, "batch=") if _batch_of(f) > since]
    if snapshots:
        folders.insert(0, snapshots[-1])
    return folders


def _latest_rows(changes: DataFrame) -> DataFrame:
    latest = changes.groupBy("customer_id").agg(
        F.max_by(F.struct("line_count", "total_exact"), "batch_id").alias("_t"),
        F.max("batch_id").alias("batch_id"),
    )
    return latest.select(
        "customer_id", F.col("_t.line_count").alias("line_count"), F.col("_t.total_exact").alias("total_exact"), "batch_id"
    )


def read_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current totals (customer_id, line_count, total_sales): for each
    customer, the row written by the latest micro-batch that changed it."""
    folders = _current_folders(spark, target)
    if not folders:
        return spark.createDataFrame([], "customer_id string, line_count bigint, total_sales double")
    return _latest_rows(spark.read.schema(_CHANGES_SCHEMA).parquet(*folders)).select(
        "customer_id", "line_count", F.col("total_exact").cast("double").alias("total_sales")
    )


def compact_totals(spark: SparkSession, target: str) -> str | None:
    """Write the current totals as one snapshot folder named by the newest
    batch id it covers.  Readers then start from the snapshot and skip the
    older change folders, which are left in place."""
    folders = _current_folders(spark, target)
    if not folders:
        return None
    # From the same listing, so a batch that arrives meanwhile is not counted as covered.
    newest = max(_batch_of(f) for f in folders)
    changes = spark.read.schema(_CHANGES_SCHEMA).parquet(*folders)
    path = os.path.join(target, f"snapshot={newest:020d}-{uuid.uuid4().hex[:8]}")
    _latest_rows(changes).withColumn("batch_id", F.lit(newest).cast("long")).write.mode("errorifexists").parquet(path)
    return path


def customer_totals_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream the sales extract into running customer totals and return them."""
    base = work or work_dir(spark, "customer-totals-stream")
    source, names = extract_source(spark, data_dir)
    update_totals(spark, source, os.path.join(base, "totals"), os.path.join(base, "_checkpoint"), name_glob=names)
    return read_totals(spark, os.path.join(base, "totals"))


CUSTOMER_TOTALS_STREAM_SQL = """
WITH lines AS (
  SELECT DISTINCT row_id AS id, order_id, TRY_CAST(order_date AS DATE) AS order_date,
         TRY_CAST(ship_date AS DATE) AS ship_date, ship_mode, customer_id, product_id, sales,
         CAST(quantity AS INTEGER) AS quantity, discount, profit
  FROM sales_raw
)
SELECT customer_id, COUNT(*) AS line_count, CAST(SUM(CAST(sales AS DECIMAL(38,9))) AS DOUBLE) AS total_sales
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
