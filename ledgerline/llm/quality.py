"""A text quality classifier: a linear support vector machine on naive Bayes features.

The features say which n-grams a text holds: trigrams of its characters by kind, and runs of words
that it repeats. Each is scaled by its log-count ratio between the two labels, and dual coordinate
descent fits a linear hinge-loss model on them. A logistic curve turns its margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.words import shingles, word_runs

#: The model is fitted on at most this many labelled texts, those with the smallest hashes of their ids.
SAMPLE_ROWS = 6000

# Kinds of bytes: one each for lower case with non-ASCII letters, upper case, digits, white space and
# each other ASCII sign.
_KIND = np.zeros(256, dtype=np.int32)
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[:33] = 3
_SIGNS = [b for b in range(33, 128) if not chr(b).isalnum()]
_KIND[_SIGNS] = np.arange(4, 4 + len(_SIGNS))
_KINDS = 4 + len(_SIGNS)
_REPEATS = 12
FEATURES = _KINDS**3 + _REPEATS


class Model(NamedTuple):
    """Weight of each feature, and the curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, features: list[np.ndarray]) -> np.ndarray:
        margins = np.array([self.weights[f].sum() / np.sqrt(max(len(f), 1)) for f in features]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def text_features(texts: pa.Array) -> list[np.ndarray]:
    """The numbers of the features that each text has; none for a null or empty text."""
    out = []
    if texts.null_count:
        texts = texts.fill_null("")
    for run in word_runs(texts):
        grams, bounds = shingles(run.hashes, run.bounds, 3)
        for i in range(len(bounds) - 1):
            data = np.frombuffer(texts[run.first + i].as_buffer() or b"", dtype=np.uint8)
            kinds = _KIND[data]
            kinds = np.unique(kinds[:-2] * _KINDS**2 + kinds[1:-1] * _KINDS + kinds[2:]) if len(kinds) > 2 else kinds[:0]
            own = grams[bounds[i] : bounds[i + 1]]
            seen = np.ones(len(own), dtype=bool)
            seen[np.unique(own, return_index=True)[1]] = False
            edges = np.flatnonzero(np.diff(np.concatenate([[False], seen, [False]]).astype(np.int8)))
            longest = int((edges[1::2] - edges[::2]).max()) if len(edges) else 0
            out.append(np.concatenate([kinds, _KINDS**3 + np.arange(min(longest.bit_length(), _REPEATS))]).astype(np.int32))
    return out


def fit(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 20) -> Model:
    """Fit the model; with one label only, every score is that label's share after smoothing."""
    good = labels == 1
    if not len(labels) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = [np.bincount(np.concatenate([f for f, g in zip(features, good, strict=True) if g == side]), minlength=FEATURES) + 1.0 for side in (True, False)]
    ratio = np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))
    rows = [ratio[f] / np.sqrt(max(len(f), 1)) for f in features]
    norms = np.array([r @ r + 1 for r in rows])
    side = np.where(good, 1.0, -1.0)
    # The rarer label weighs more, so that both count alike.
    most = cost * len(labels) / (2 * np.where(good, good.sum(), (~good).sum()))
    weights, bias, dual, order = np.zeros(FEATURES), 0.0, np.zeros(len(labels)), np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(labels)):
            gradient = side[i] * (weights[features[i]] @ rows[i] + bias) - 1
            step = min(max(dual[i] - gradient / norms[i], 0.0), most[i]) - dual[i]
            if step:
                dual[i] += step
                weights[features[i]] += step * side[i] * rows[i]
                bias += step * side[i]
    margins = np.array([weights[f] @ r for f, r in zip(features, rows, strict=True)]) + bias
    slope, shift = _curve(margins, good)
    return Model(weights * ratio, bias, slope, shift)


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the margin, towards slightly smoothed labels."""
    target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (at - [1, 0]))
        at = at - np.clip(step, -1, 1)
    return float(max(at[0], 0)), float(at[1])


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"features": pa.array(text_features(batch.column("text")), pa.list_(pa.int32())), "quality": batch.column("quality").cast(pa.int32())})


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept from the fit: a fourth of all, by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on the labelled documents that are not held out, at most ``sample_rows`` of them."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    table = rows.mapInArrow(_featured, "features array<int>, quality int").toArrow().combine_chunks()
    features = [f.values.to_numpy() for f in table["features"]]
    labels = table["quality"].to_numpy()
    order = sorted(range(len(features)), key=lambda i: (labels[i], features[i].tobytes()))  # however rows arrive
    return fit([features[i] for i in order], labels[order])


def _scored(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.value.scores(text_features(batch.column("text")))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of ``docs`` with ``quality_score``, from 0 to 1; higher is better.

    Only ``text`` is looked at. A null or empty text has no feature and gets the score of the bias.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    fields = [f for f in docs.schema.fields if f.name != "quality_score"]
    schema = docs.select([f.name for f in fields]).schema.add("quality_score", "double")
    return docs.select([f.name for f in fields]).mapInArrow(partial(_scored, model=held), schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from labels of other documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )
