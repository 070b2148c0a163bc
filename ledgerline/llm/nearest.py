"""Nearest vectors by inner product, with an adaptive scan over dimensions.

Vectors are dealt into lists around centres, and a query looks at the lists whose centres fit it
best. Within a list all vectors are rotated at random and read in blocks of columns: after each
block, a hypothesis test on the partial product tells which vectors can hardly reach the results
found so far, and those are read no further. Neighbouring lists share a task, which searches them
for many queries at once. The query's best list comes first, and the last score that still counts is
carried from list to list, so later lists add little and a task returns ``k`` rows a query at most.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.session import reliable_checkpoint

#: The centres and the number of lists to look at are fitted on at most this many vectors.
SAMPLE_ROWS = 10_000
#: Vectors in a list on average, and the most lists there are.
LIST_ROWS, MOST_LISTS = 1000, 1024
#: A task holds about this many vectors and as many queries at most; lists beyond it are split.
_PART_ROWS = 16_000
#: Products worked on at once, which bounds a task's memory besides its vectors.
_PAIRS = 500_000
_BLOCK = 16
#: Standard deviations that a partial product may lie below what is needed before it is given up.
_DOUBT = 3.0
#: Pairs are read one by one once fewer than this share of them is left.
_FEW = 0.1


class Index(NamedTuple):
    """Centres of the lists, and how many of them a query looks at."""

    centres: np.ndarray
    probes: int


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows with an id whose vector isn't null or zero and holds finite numbers only."""
    good = "forall({0}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({0}, x -> x <> 0)"
    return vectors.where("vec_id is not null").where(F.expr(good.format(column)))


def fit_index(vectors: DataFrame, k: int, recall: float = 0.97) -> Index:
    """Fit on a sample: the vectors with the smallest hashes of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").collect()
    count = vectors.count()
    lists = int(np.clip(count // LIST_ROWS, 1, MOST_LISTS))
    if lists == 1:
        return Index(np.zeros((1, len(rows[0][0]) if rows else 1)), 1)
    sample = np.array([r[0] for r in rows], dtype=np.float64)
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:lists]]
    for _ in range(12):
        own = (sample @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        for i in range(lists):
            if (own == i).any():
                centres[i] = sample[own == i].mean(axis=0)
    own = (sample @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
    # How far down its order of lists a query finds its nearest vectors of the sample.
    asked = np.arange(0, len(sample), max(1, len(sample) // 500))
    near = sample[asked] @ sample.T
    near[np.arange(len(asked)), asked] = -np.inf
    best = np.argpartition(-near, k, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1), axis=1)
    depth = np.sort(np.take_along_axis(place, own[best], axis=1).ravel())
    return Index(centres, int(depth[min(len(depth) - 1, int(recall * len(depth)))]) + 1)


def _assign(batches, index):
    """The list of each vector: that of the closest centre."""
    centres = index.value.centres
    for rows in batches:
        if len(rows):
            x = np.stack(rows["embedding"]).astype(np.float64)
            yield rows.assign(list=(x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1).astype(np.int32))


def _shelves(sizes: np.ndarray) -> np.ndarray:
    """The shelf of each list: neighbouring lists are put together up to ``_PART_ROWS`` vectors."""
    out, shelf, held = np.zeros(len(sizes), dtype=np.int32), 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > _PART_ROWS:
            shelf, held = shelf + 1, 0
        out[i], held = shelf, held + size
    return out


def _choose(batches, index, sizes: np.ndarray, shelves: np.ndarray, k: int):
    """The lists each query looks at, by shelf and best first: those whose centres fit it best, and as
    many as hold more than k vectors."""
    centres, probes = index.value
    for rows in batches:
        if len(rows):
            x = np.stack(rows["embedding"]).astype(np.float64)
            near = np.argsort(-(x @ centres.T), axis=1, kind="stable").astype(np.int32)
            needed = (np.cumsum(sizes[near], axis=1) <= k).sum(axis=1) + 1
            lists = [own[: max(probes, n)] for own, n in zip(near, needed, strict=True)]
            split = [[own[shelves[own] == s] for s in np.unique(shelves[own])] for own in lists]
            yield rows.assign(lists=split).explode("lists").assign(shelf=lambda t: [shelves[own[0]] for own in t["lists"]])


class _Best:
    """The k best results of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.full(queries, -np.inf)
        self.query, self.ids, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(c) for c in ((self.query, query), (self.ids, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.k - 1]] = score[place == self.k - 1]
        kept = place < self.k
        self.query, self.ids, self.score = query[kept], ids[kept], score[kept]


def _reachable(part: np.ndarray, least: np.ndarray, lengths: np.ndarray, heads: np.ndarray, read: int, width: int) -> np.ndarray:
    """Which pairs may still reach ``least``, by their product ``part`` over the first ``read`` columns.

    ``lengths`` and ``heads`` are the products of both vectors' lengths, over all columns and over those
    read. Columns are rotated at random, so the cosine over those read estimates the whole one. Like a
    correlation, it has the same spread everywhere once taken through atanh. A pair stays unless its
    estimate lies ``_DOUBT`` spreads below the cosine that it needs.
    """
    slack = 1e-9 * lengths
    if read >= width:
        return part >= least - slack
    doubt = np.tanh(_DOUBT * np.sqrt((width - read) / (width * max(1, read - 1))))
    needed = np.maximum(least / lengths, -1.0)
    return (needed <= 1 + 1e-9) & (part >= (needed - doubt) / (1 - doubt * np.minimum(needed, 1.0)) * heads - slack)


def _scan(x: np.ndarray, turned: np.ndarray, ids: np.ndarray, q: np.ndarray, q_turned: np.ndarray, own: np.ndarray, at: np.ndarray, best: _Best) -> None:
    """Compare one list with the queries numbered ``at`` and keep what belongs to their best.

    ``turned`` and ``q_turned`` hold the rotated vectors. All pairs are read block by block until few
    can still reach their query's last result; from then on only those few are.
    """
    width, step = x.shape[1], max(1, _PAIRS // len(x))
    ends = [*range(_BLOCK, width, _BLOCK), width]
    heads = {end: np.linalg.norm(turned[:, :end], axis=1) for end in ends}
    for first in range(0, len(at), step):
        some = at[first : first + step]
        least = best.least[some]
        if not np.isfinite(least).all():  # no results yet: begin with a few vectors
            few = np.arange(min(len(x), 4 * best.k))
            rough = np.where(ids[few] != own[some][:, None], q_turned[some] @ turned[few].T, -np.inf)
            if len(few) > best.k:
                least = np.maximum(least, np.partition(rough, -best.k, axis=1)[:, -best.k])
        q_heads = {end: np.linalg.norm(q_turned[some, :end], axis=1) for end in ends}
        lengths = np.outer(heads[width], q_heads[width])
        part, row, query, start = np.zeros(lengths.shape), None, None, 0
        for end in ends:
            if row is None:
                part += turned[:, start:end] @ q_turned[some, start:end].T
                stay = _reachable(part, least, lengths, np.outer(heads[end], q_heads[end]), end, width)
                if end == width or np.count_nonzero(stay) < _FEW * stay.size:
                    row, query = np.nonzero(stay)
                    part, lengths = part[row, query], lengths[row, query]
            else:
                part = part + np.einsum("ij,ij->i", turned[row, start:end], q_turned[some[query], start:end])
                stay = _reachable(part, least[query], lengths, heads[end][row] * q_heads[end][query], end, width)
                row, query, part, lengths = row[stay], query[stay], part[stay], lengths[stay]
            start = end
        query = some[query]
        other = ids[row] != own[query]
        row, query = row[other], query[other]
        best.add(query, ids[row], (x[row] * q[query]).sum(axis=1))


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best results of each query in the lists of one task that it looks at."""
    if not len(vectors) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors = vectors.drop_duplicates("vec_id")
    x, q = (np.stack(t["embedding"]).astype(np.float64) for t in (vectors, queries))
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(x.shape[1], x.shape[1])))[0]
    turned, q_turned = x @ turn, q @ turn
    ids, own, lists = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), vectors["list"].to_numpy()
    asked = pd.DataFrame({"query": np.arange(len(q)), "list": queries["lists"]}).explode("list")
    asked["later"] = asked.groupby("query").cumcount() > 0
    best = _Best(len(q), k)
    for (_, number), group in asked.groupby(["later", "list"]):
        held = np.flatnonzero(lists == number)
        if len(held):
            _scan(x[held], turned[held], ids[held], q, q_turned, own, group["query"].to_numpy(), best)
    return pd.DataFrame({"query_id": own[best.query], "vec_id": best.ids, "score": best.score})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors to each query by inner product, other than the query's own row.

    Both tables have ``vec_id`` and ``embedding`` (arrays of one length); other columns are ignored.
    Rows without an id, and those whose vector is null, zero or holds null or non-finite numbers, take
    no part. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, computed in double precision; equal
    scores are ordered by ``vec_id``. A query finds fewer than ``k`` only if there are no more. Repeated
    rows of either table count once. An empty table gives an empty result.
    """
    vectors, queries = (usable(t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")) for t in (vectors, queries))
    index = fit_index(vectors, k)
    spark = vectors.sparkSession
    held = spark.sparkContext.broadcast(index)
    kind, query_kind = (t.schema["embedding"].dataType.simpleString() for t in (vectors, queries))
    stored = reliable_checkpoint(vectors.mapInPandas(partial(_assign, index=held), f"vec_id long, embedding {kind}, list int"))
    sizes = np.zeros(len(index.centres), dtype=np.int64)
    for row in stored.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    shelves = _shelves(sizes)
    asked = queries.mapInPandas(
        partial(_choose, index=held, sizes=sizes, shelves=shelves, k=k),
        f"vec_id long, embedding {query_kind}, lists array<int>, shelf int",
    )
    # Full shelves are split: each part of the vectors meets each part of the queries.
    number = F.xxhash64("vec_id")
    per_shelf = np.bincount(shelves, sizes)
    parts = spark.createDataFrame([(i, int(-(-n // _PART_ROWS))) for i, n in enumerate(per_shelf)], "shelf int, parts int")
    parts = parts.join(asked.groupBy("shelf").agg(F.ceil(F.count("*") / _PART_ROWS).cast("int").alias("query_parts")), "shelf")
    shelf_of = F.get(F.array(*[F.lit(int(s)) for s in shelves]), "list")
    left = stored.withColumn("shelf", shelf_of).join(F.broadcast(parts), "shelf").select(
        "vec_id", "embedding", "list", "shelf", F.pmod(number, "parts").cast("int").alias("part"), F.explode(F.expr("sequence(0, query_parts - 1)")).alias("query_part")
    )
    right = asked.join(F.broadcast(parts), "shelf").select(
        "vec_id", "embedding", "lists", "shelf", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.pmod(number, "query_parts").cast("int").alias("query_part")
    )
    cell = ["shelf", "part", "query_part"]
    found = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInPandas(
        lambda x, q: _search(x, q, k), "query_id long, vec_id long, score double"
    ).distinct()
    best = found.selectExpr("*", "row_number() over (partition by query_id order by score desc, vec_id) as rank")
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
