"""Whitening of embeddings: uncorrelated components of variance 1.

The covariance comes from variances alone. For two dimensions, the variance of their sum less both
variances is twice their covariance, so it is enough to sum squares of every dimension and of every
sum of two. All sums are of whole numbers and exact: vectors are rounded down to steps of 1/256, and
the result does not depend on the order of rows or on how they are split.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.session import reliable_checkpoint

COMPONENTS = 4
#: Squares of numbers below this are summed in 64 bits, larger ones as Python numbers.
_SMALL = 1 << 26


class Whitening(NamedTuple):
    """A fitted whitening. ``middle`` holds the whole numbers nearest to the means and ``rest`` what
    the sums exceed ``count * middle`` by; each column of ``axes`` is a unit vector."""

    count: int
    middle: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def in_steps(vectors: DataFrame) -> DataFrame:
    """The table with ``steps``, the vector in whole steps of 1/256, in place of ``embedding``.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are left out.
    """
    usable = "size(embedding) > 0 and forall(embedding, c -> c is not null and abs(c) < double('infinity'))"
    steps = F.expr("transform(embedding, c -> cast(floor(256D * c) as bigint))")
    return vectors.where(usable).withColumn("steps", steps).drop("embedding")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def square_sums(rows: np.ndarray) -> list[int]:
    """The sum of squares of each column, each followed by those of its sums with every later column."""
    columns = np.ascontiguousarray(rows.T)
    if np.abs(columns).max() >= _SMALL:
        columns = columns.astype(object)
    out: list[int] = []
    for i, own in enumerate(columns):
        sums = columns[i:] + own
        sums[0] = own
        out += (sums * sums).sum(axis=1).tolist()
    return out


def _add_squares(middle: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = square_sums(_matrix(batch.column(0)) - middle)
                total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            places = pa.array(range(len(total)), pa.int32())
            yield pa.RecordBatch.from_arrays([places, pa.array(map(Decimal, total), pa.decimal128(38, 0))], ["place", "squares"])

    return add


def _covariance(count: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """Covariances from the sums of squares around ``middle``; only the last division rounds."""
    size, places = len(rest), iter(squares)
    spread = {}
    for i in range(size):
        for j in range(i, size):
            off = rest[i] if i == j else rest[i] + rest[j]
            spread[i, j] = count * next(places) - off * off
    out = np.empty((size, size))
    for (i, j), both in spread.items():
        twice = 2 * both if i == j else both - spread[i, i] - spread[j, j]
        out[i, j] = out[j, i] = twice / (2 * count * count)
    return out


def _project(steps: np.ndarray, model: Whitening) -> np.ndarray:
    return ((steps - model.middle) - model.rest / model.count) @ model.axes / np.sqrt(model.variances)


def _add_products(model: Whitening):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            if batch.num_rows:
                white = _project(_matrix(batch.column(0)), model)
                total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "products"])

    return add


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the ``components`` directions of largest variance on the distinct vectors of ``steps``.

    Repeated vectors count once, so copies do not bend the result. The driver receives one number
    per pair of dimensions. Directions without variance are left out; None means that there is no
    vector. Vectors of different lengths are an error.
    """
    fit = reliable_checkpoint(vectors.select("steps").distinct())
    sizes = fit.agg(F.count("steps"), F.min(F.size("steps")), F.max(F.size("steps"))).first()
    count, size, longest = sizes
    if not count:
        return None
    if size != longest:
        raise ValueError(f"vectors have from {size} to {longest} dimensions")
    sums = fit.select(F.posexplode("steps")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"))
    totals = [int(r["s"]) for r in sums.orderBy("pos").collect()]
    middle = [round(s / count) for s in totals]
    rest = [s - count * m for s, m in zip(totals, middle)]
    found = fit.mapInArrow(_add_squares(np.array(middle)), "place int, squares decimal(38,0)")
    squares = found.groupBy("place").agg(F.sum("squares").alias("squares")).orderBy("place").collect()
    covariance = _covariance(count, rest, [int(r["squares"]) for r in squares])
    variances, axes = np.linalg.eigh(covariance)
    keep = [i for i in np.argsort(-variances)[:components] if variances[i] > np.trace(covariance) * size * 1e-15]
    model = Whitening(
        count, np.array(middle), np.array(rest), axes[:, keep], variances[keep], variances[keep] / np.trace(covariance), 0.0
    )
    products = fit.mapInArrow(_add_products(model), "place int, products double").groupBy("place").agg(F.sum("products").alias("p"))
    white = np.array([r["p"] for r in products.orderBy("place").collect()]).reshape((len(keep),) * 2) / count
    return model._replace(identity_error=float(np.abs(white - np.eye(len(keep))).max(initial=0.0)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): each row of ``steps`` in the directions of ``model``.

    ``deviation`` is the squared distance from the mean in units of 1 / ``model.count`` steps, exact;
    it is null where it exceeds 64 bits.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = _matrix(batch.column(1))
            white = _project(steps, model)
            off = (steps - model.middle) * model.count - model.rest
            near = ((steps - model.middle - model.rest / model.count) ** 2).sum(axis=1) * float(model.count) ** 2
            # Whole numbers wrap around at 64 bits, so a sum that fits is right whatever its parts are.
            deviation = pa.array((off * off).sum(axis=1), mask=near > 9.2e18)
            ends = pa.array(np.arange(0, white.size + 1, white.shape[1]), pa.int32())
            rows = pa.ListArray.from_arrays(ends, pa.array(white.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, rows], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "steps").mapInArrow(project, "vec_id bigint, deviation bigint, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in the four directions of largest variance, one row per direction.

    Rows with a null, empty or non-finite vector are left out; repeated vectors get the same values.
    Vectors that are all alike have no direction, so they give no rows, like an empty table.
    """
    vectors = in_steps(read(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    model = fit_whitening(vectors)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(x)) for x in model.explained])
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
