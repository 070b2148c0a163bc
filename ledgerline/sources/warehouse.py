"""Typed tables in the session catalog: create, insert by position, publish versions.

A database is created at an explicit location (shared storage on a cluster),
and each table is an external Parquet table with a declared schema.  Inserts
match columns by position and cast each value to the declared type, as an
``INSERT INTO ... SELECT`` does, so a renamed or reordered source cannot slip
mistyped data in.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import new_version_path


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a database (namespace) stored under ``location`` if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")
    return name


def create_table(spark: SparkSession, database: str, name: str, schema: T.StructType, location: str) -> str:
    """Create an empty external Parquet table with a declared schema."""
    full = f"{database}.{name}"
    spark.catalog.createTable(full, path=location, source="parquet", schema=schema)
    return full


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by position and cast to its types."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(*[F.col(src).cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)])


def insert_select(df: DataFrame, table: str) -> None:
    """Append a query result to ``table`` by position."""
    schema = df.sparkSession.table(table).schema
    conform_to(df, schema).write.insertInto(table)


def publish_version(df: DataFrame, table: str, location: str) -> str:
    """Write ``df`` (matched to the table's schema by position) as a new
    version folder under ``location`` and point ``table`` at it.

    Earlier versions stay where they are; the table switches to the new rows
    only once they are completely written, so a rerun replaces the table's
    contents without deleting anything and a stopped run leaves the previous
    version in place.
    """
    spark = df.sparkSession
    path = new_version_path(location)
    conform_to(df, spark.table(table).schema).write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return path


def insert_rows(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> None:
    """Append literal rows to ``table`` by position.

    Values are read as text where the declared type is a date, as a SQL
    literal would be, and then cast to the declared types.
    """
    schema = spark.table(table).schema
    staged = T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DateType) else f.dataType, True)
            for f in schema.fields
        ]
    )
    prepared = [
        tuple(v.isoformat() if hasattr(v, "isoformat") and isinstance(f.dataType, T.DateType) else v
              for v, f in zip(row, schema.fields))
        for row in rows
    ]
    insert_select(spark.createDataFrame(prepared, staged), table)
