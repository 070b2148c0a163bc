"""Reading the text tables and shared steps of the text operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


#: Rows in an Arrow batch of texts.
BATCH_ROWS = 1000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``, one file or a folder of part files.

    Texts can be long, so the session is set to pass at most ``BATCH_ROWS`` rows at a time to Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def connected_components(links: DataFrame) -> DataFrame:
    """The group of every node that has a link: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; ``root`` is the smallest node of the
    group. Each step hangs every node under the smallest node it is linked with, first among its
    larger neighbours and then among its smaller ones, so groups turn into stars in a number of steps
    that grows with the logarithm of the longest chain. Links stay in Spark throughout, and each step is written
    to the checkpoint folder, so a lost executor costs one step at most.
    """
    edges = reliable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = reliable_checkpoint(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root"))
    )
