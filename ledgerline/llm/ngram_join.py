"""Near-duplicate documents by the Jaccard similarity of their word n-gram sets.

The join is exact. N-grams have one global order, rare ones first, so two similar sets share an
n-gram among the first few of each; only those are shuffled. Documents that meet there and whose
sizes and histograms allow the similarity form a block. In a block, the ordered sets are stored in a
prefix tree, and each set is compared with all others in one walk over it: sets with a common
beginning share the partial overlap, and a branch is left as soon as its remaining length cannot
bring the overlap to what the similarity needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import connected_components, read
from ledgerline.llm.words import shingles, word_runs
from ledgerline.session import reliable_checkpoint

#: Counters in the table of n-gram frequencies that every task gets (4 bytes each, whatever the input).
SKETCH_BITS = 18
#: A block of more n-grams than this is dealt out in parts, and each pair of parts is a task.
PART_GRAMS = 2_000_000
#: Tokens in a node of the prefix tree.
_NODE = 16


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted n-gram set of each text."""
    for run in word_runs(batch.column("text")):
        grams, bounds = shingles(run.hashes, run.bounds, size)
        for i in range(len(bounds) - 1):
            yield run.first + i, np.unique(grams[bounds[i] : bounds[i + 1]])


def _node_id(grams: np.ndarray) -> int:
    """One id for all documents with the same set."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _count(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    for batch in batches:
        for run in word_runs(batch.column("text")):
            grams, _ = shingles(run.hashes, run.bounds, size)
            counts += np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"range": pa.array(found, pa.int64()), "n": pa.array(counts[found], pa.int64())})


def gram_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How often the n-grams of each hash range occur in all texts; a table of fixed size."""
    parts = docs.select("text").mapInArrow(partial(_count, size=size), "range long, n long")
    rows = parts.groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    total[rows["range"].to_numpy()] = rows["n"].to_numpy()
    # Only the order matters, so 32 bits are enough once the largest count fits.
    return (total >> max(0, int(total.max()).bit_length() - 31)).astype(np.int32)


def _histogram(grams: np.ndarray) -> bytes:
    """Counts of the set's n-grams by hash range, about one range for each 8 of them, or 64 in long texts.

    The counts of two sets differ by at most the number of n-grams that only one of them has. The
    finer the ranges, the closer they come to it, which keeps texts apart that are only alike in part.
    """
    bits = max(4, min(9, (len(grams) // 8).bit_length()), (len(grams) // 64).bit_length())
    return np.minimum(np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _memberships(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, len(s), _node_id(s), _histogram(s)) if len(s) else (i, 0, None, None) for i, s in _sets(batch, size)]
        at, n, nodes, histograms = zip(*rows, strict=True) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), pa.array(histograms, pa.binary())],
            names=["doc_id", "n_shingles", "node", "histogram"],
        )


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, counts) -> Iterator[pa.RecordBatch]:
    """The first n-grams of each set, once for all copies that a task sees."""
    counts, seen = counts.value, set()
    for batch in batches:
        grams, nodes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for _, own in _sets(batch, size):
            if len(own) and (node := _node_id(own)) not in seen:
                seen.add(node)
                kept = len(own) - -(-percent * len(own) // 100) + 1
                often = counts[(own >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                grams.append(own[np.lexsort((own, often))[:kept]].view(np.int64))
                nodes.append(np.full(kept, node))
        yield pa.RecordBatch.from_pydict({"gram": np.concatenate(grams), "node": np.concatenate(nodes)})


class _Histograms:
    """Finds sets that can be similar to one set, by size and histogram; never leaves out one that is."""

    def __init__(self, n: np.ndarray, histograms: np.ndarray, percent: int):
        self.n, self.percent, self.width = n, percent, np.array([len(h) for h in histograms])
        self.tables = {}
        for width in np.unique(self.width):
            # Wider histograms are summed up to this width, so sets are compared at the finest that both have.
            table = np.zeros((len(n), width), dtype=np.int32)
            for i in np.flatnonzero(self.width >= width):
                table[i] = np.frombuffer(histograms[i], dtype=np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int32)
            self.tables[width] = table

    def near(self, i: int, others: np.ndarray) -> np.ndarray:
        n, percent = self.n, self.percent
        out = 100 * np.minimum(n[others], n[i]) >= percent * np.maximum(n[others], n[i])
        at = np.flatnonzero(out)
        widths = np.minimum(self.width[others[at]], self.width[i])
        for width in np.unique(widths):
            own = at[widths == width]
            apart = np.abs(self.tables[width][others[own]] - self.tables[width][i]).sum(axis=1)
            out[own] = apart * (100 + percent) <= (100 - percent) * (n[others[own]] + n[i])
        return out


def _meetings(batches: Iterator[pd.DataFrame], percent: int, piece: int = 50_000) -> Iterator[pd.DataFrame]:
    """Links that join all sets which share a leading n-gram and may be similar.

    Rows come sorted by n-gram. A group of more than ``piece`` rows is worked on in pieces, whose
    sets are simply joined with each other, since the exact comparison follows.
    """
    held, joined = None, set()
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        grams = batch["gram"].to_numpy()
        end = int(np.searchsorted(grams, grams[-1]))
        if end == 0 and len(batch) >= piece:
            end = len(batch)
            joined.add(int(grams[-1]))
            held = batch.iloc[-1:]
        else:
            held = batch.iloc[end:]
        yield _group_links(batch.iloc[:end], percent, joined)
        joined &= {int(grams[-1])}
    if held is not None:
        yield _group_links(held, percent, joined)


def _group_links(rows: pd.DataFrame, percent: int, joined: set[int]) -> pd.DataFrame:
    grams, nodes, sizes, histograms = (rows[c].to_numpy() for c in ("gram", "node", "n", "histogram"))
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, dtype=int)
    ends = np.append(starts[1:], len(grams))
    found: set[tuple[int, int]] = set()
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
        n, node = sizes[start:end].astype(np.int64), nodes[start:end]
        if joined and int(grams[start]) in joined:
            found.update((int(node[-1]), int(other)) for other in node[:-1])
            continue
        sets, left, queue = _Histograms(n, histograms[start:end], percent), np.arange(end - start), []
        while len(left):
            if not queue:
                queue, left = [left[0]], left[1:]
            i = queue.pop()
            near = sets.near(i, left)
            found.update((int(node[i]), int(node[j])) for j in left[near])
            queue += left[near].tolist()
            left = left[~near]
    return pd.DataFrame(sorted(found), columns=["a", "b"], dtype="int64")


class PrefixTree:
    """Ordered sets that share their beginnings, in nodes of a few n-grams each."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        grams, places, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(grams), dtype=np.int64)
        rank[np.argsort(-often, kind="stable")] = np.arange(len(grams))
        shared = int((often > 1).sum())  # those of one set alone only add to its size
        ranks = rank.astype(np.int32)[places]
        del grams, places
        self.sets = [np.sort(r[r < shared]) for r in np.split(ranks, np.cumsum(self.sizes)[:-1])]
        self.mark = np.zeros(shared + 1, dtype=np.int32)
        self._build(shared)

    def _build(self, blank: int) -> None:
        """By level: each node's n-grams, parent, most n-grams from here down, and the sets ending there."""
        self.levels = []
        lengths = np.array([len(s) for s in self.sets])
        at, live = np.zeros(len(self.sets), dtype=np.int64), np.arange(len(self.sets))
        for depth in range(0, max(int(lengths.max()), 1), _NODE):
            runs = np.full((len(live), _NODE), blank, dtype=np.int64)
            for k, i in enumerate(live):
                piece = self.sets[i][depth : depth + _NODE]
                runs[k, : len(piece)] = piece
            keys, own = np.unique(np.column_stack([at[live], runs]), axis=0, return_inverse=True)
            own = own.ravel()
            rest, largest = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
            np.maximum.at(rest, own, np.maximum(lengths[live] - depth - _NODE, 0))
            smallest = np.full(len(keys), np.iinfo(np.int64).max)
            np.minimum.at(smallest, own, self.sizes[live])
            np.maximum.at(largest, own, self.sizes[live])
            ends = lengths[live] <= depth + _NODE
            order = np.argsort(own[ends], kind="stable")
            self.levels.append((keys[:, 1:], keys[:, 0], rest, smallest, largest, own[ends][order], live[ends][order]))
            at[live] = own
            live = live[~ends]
            if not len(live):
                break

    def similar(self, i: int) -> np.ndarray:
        """The sets whose similarity with the i-th is high enough, itself included."""
        own, size, percent = self.sets[i], int(self.sizes[i]), self.percent
        self.mark[own] = 1
        found, above = [], None
        for runs, parent, rest, smallest, largest, ends, members in self.levels:
            if above is None:
                nodes, base = np.arange(len(runs)), 0
            else:
                nodes = np.flatnonzero(above[parent] >= 0)
                base = above[parent[nodes]]
            if not len(nodes):
                break
            overlap = np.full(len(runs), -1, dtype=np.int64)
            overlap[nodes] = base + self.mark[runs[nodes]].sum(axis=1)
            here = overlap[ends] >= 0
            other, both = members[here], overlap[ends[here]]
            found.append(other[100 * both >= percent * (size + self.sizes[other] - both)])
            # The overlap that the smallest set below would need is the least that any of them needs.
            most = overlap[nodes] + rest[nodes]
            lost = (100 + percent) * most < percent * (size + smallest[nodes])
            overlap[nodes[lost | (100 * largest[nodes] < percent * size)]] = -1
            above = overlap
        self.mark[own] = 0
        return np.concatenate(found)


def block_links(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets which chains of similar pairs connect."""
    tree, root = PrefixTree(sets, percent), np.arange(len(sets))
    links, todo = [], np.ones(len(sets), dtype=bool)
    while True:
        # A link of the largest group with any other set is also found from that other set.
        open_ = np.flatnonzero(todo & (root != np.bincount(root).argmax()))
        if not len(open_):
            return links
        i = int(open_[0])
        todo[i] = False
        for j in tree.similar(i):
            if root[j] != root[i]:
                links.append((int(nodes[i]), int(nodes[j])))
                root[root == root[j]] = root[i]


def _block(rows: pa.Table, size: int, percent: int) -> pa.Table:
    rows = rows.select(["node", "text"])
    sets = [s for batch in rows.to_batches() for _, s in _sets(batch, size)]
    nodes = rows["node"].to_numpy()
    del rows
    links = np.array(block_links(nodes, sets, percent), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets are similar, directly or through a chain of others.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Words are split at
    ASCII white space, with A-Z in lower case. Two documents link when the distinct n-grams of
    ``size`` words in both are at least ``percent`` % of those in either. A text with fewer words
    counts as one n-gram; a null, empty or blank text has none and links with nothing. Rows without a
    ``doc_id`` are left out.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` (smallest doc_id of the
    group, the document's own when it is alone). An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    member = reliable_checkpoint(
        docs.mapInArrow(partial(_memberships, size=size), "doc_id long, n_shingles long, node long, histogram binary")
    )
    nodes = member.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("grams"))
    counts = spark.sparkContext.broadcast(gram_frequencies(docs, size))
    leading = docs.mapInArrow(partial(_prefixes, size=size, percent=percent, counts=counts), "gram long, node long")
    leading = leading.selectExpr("gram", "node", "lag(node) over (partition by gram order by node) as before")
    # N-grams that the same sets lead with all tell the same, so one row for each such group of sets is enough.
    sharers = "over (partition by gram)"
    shared = (
        leading.where("before is null or before <> node")
        .selectExpr("node", f"count(*) {sharers} as n_sets", f"bit_xor(xxhash64(node)) {sharers} as sets")
        .where("n_sets > 1")
        .selectExpr("xxhash64(sets, n_sets) as gram", "node")
        .distinct()
    )
    sizes = member.join(nodes, ["node", "doc_id"], "left_semi").selectExpr("node", "n_shingles as n", "histogram")
    meetings = (
        shared.join(sizes, "node")
        .repartition("gram")
        .sortWithinPartitions("gram", "n", "node")
        .mapInPandas(partial(_meetings, percent=percent), "a long, b long")
    )
    blocks = connected_components(meetings).withColumnRenamed("root", "block")
    blocks = blocks.join(nodes, "node")
    parts = blocks.groupBy("block").agg(F.ceil(F.sum("grams") / PART_GRAMS).cast("int").alias("parts"))
    placed = (
        blocks.join(parts, "block")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select("doc_id", "node", "block", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"))
    )
    links = (
        docs.join(placed, "doc_id")
        .groupBy("block", "row", "column")
        .applyInArrow(lambda rows: _block(rows, size, percent), "a long, b long")
    )
    groups = connected_components(links)
    ids = groups.join(nodes, "node").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(ids, "root").select("node", "component_id").unionByName(
        nodes.join(groups, "node", "left_anti").select("node", F.col("doc_id").alias("component_id"))
    )
    return member.drop("histogram").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_documents(read(spark, data_dir, "documents"), size=3, percent=90)
