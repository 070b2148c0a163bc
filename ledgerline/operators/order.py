"""First and last rows in stored order.

Spark tables have no row order.  Stored order here is the file name, then the
row's position inside its file, both read from Parquet's hidden ``_metadata``
column at the scan.  ``head`` and ``tail`` are top-k operators: each task keeps
only its own ``n`` best rows, so no full sort or shuffle of the table happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE, ROW = "_stored_file", "_stored_row"


def with_stored_order(scan: DataFrame) -> DataFrame:
    """Add the file path and in-file row index of each row of a file scan."""
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias(FILE),
        F.col("_metadata.row_index").alias(ROW),
    )


def head(scan: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a file scan in stored order."""
    cols = scan.columns
    return with_stored_order(scan).orderBy(FILE, ROW).limit(n).select(*cols)


def tail(scan: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` rows of a file scan, returned in stored order."""
    cols = scan.columns
    last = with_stored_order(scan).orderBy(F.col(FILE).desc(), F.col(ROW).desc()).limit(n)
    return last.orderBy(FILE, ROW).select(*cols)
