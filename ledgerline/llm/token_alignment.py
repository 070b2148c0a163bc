"""Which tokens of two tokenizers stand for the same bytes, and which pairs usually do.

Both token sequences of a text cover the same bytes. Where tokens of both end, the text is cut into
groups; tokens whose bytes overlap are linked. Every stretch between neighbouring ends lies in one
token of each side, so the links of a text are the rows of a join of both on (document, end).

Each batch of texts is worked on as Arrow tables, without a Python object per token. Pair counts are
combined per batch, then by Spark.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.session import reliable_checkpoint, work_dir

#: Texts are worked on in runs of about this many bytes, which bounds the memory used besides them.
RUN_BYTES = 1 << 19
#: Pairs that make up at least this share of all links are looked up in every task, so there are at
#: most 1 / share of them; the others are joined.
FREQUENT_SHARE = 1e-5

#: How byte-level tokenizers split a text before they merge bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_COUNTS = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
    "pairs array<bigint>, times array<bigint>"
)


@lru_cache(maxsize=2)
def byte_level_tokenizer(path: str) -> tuple[Callable[[list[str]], pa.ListArray], pa.Array]:
    """A byte-level BPE tokenizer from its JSON file: an encoder of texts, and the bytes of each token.

    The ids of such a vocabulary follow the order of its merges, so they serve as merge ranks.
    Strings of special tokens inside a text are encoded like any other.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Printable characters stand for their own byte, those from U+0100 on for the other bytes in order.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in own}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
    special = {t: i for t, i in vocabulary.items() if t.startswith("<|") and t.endswith("|>")}
    ranks = {token: i for token, i in ranks.items() if i not in special.values()}
    encoding = tiktoken.Encoding(path, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    tokens = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in special.items()}

    def encode(texts: list[str]) -> pa.ListArray:
        ids = [encoding.encode_to_numpy(text, disallowed_special=()) for text in texts]
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return encode, pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[Callable[[list[str]], pa.ListArray], pa.Array]:
    """A SentencePiece tokenizer from its model file: an encoder of texts, and the bytes of each token."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def token(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(texts: list[str]) -> pa.ListArray:
        return pa.array(model.encode(texts, num_threads=1), pa.list_(pa.int32()))

    return encode, pa.array(map(token, range(model.get_piece_size())), pa.binary())


def _joined(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of all tokens of each list, one after the other."""
    own = tokens.take(ids.flatten())
    places = np.frombuffer(own.buffers()[1], np.int32)[own.offset :][: len(own) + 1]
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(places[ids.offsets.to_numpy()].copy()), own.buffers()[2]]
    )


def _ends(ids: pa.ListArray, tokens: pa.Array, name: str) -> pa.Table:
    """Each token with the document it is in and the byte where it ends there, both in one key."""
    flat, parents = ids.flatten(), pc.list_parent_indices(ids).to_numpy().astype(np.int64)
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(tokens.take(flat)), pa.int64())).to_numpy()
    before = np.concatenate([[0], ends])[ids.offsets.to_numpy()[:-1]]
    return pa.table({"key": (parents << 32) + ends - before[parents], name: flat})


def _lists(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _grouped(ids: pa.Array, cut: np.ndarray) -> pa.Array:
    """The ids of each group joined by commas; ``cut`` tells the ids that end one."""
    return pc.binary_join(_lists(pc.cast(ids, pa.string()), np.concatenate([[0], np.flatnonzero(cut) + 1])), ",")


def align(a: pa.ListArray, b: pa.ListArray, tokens_a: pa.Array, tokens_b: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The links and groups of texts whose tokens cover the same bytes on both sides.

    Returns the pair of every link (the id of A in the upper 32 bits, that of B below), the text of every group (``a1,a2|b1``)
    and, per document, where its links and groups begin.
    """
    met = _ends(a, tokens_a, "a").join(_ends(b, tokens_b, "b"), "key", join_type="full outer", use_threads=False)
    met = met.take(pc.sort_indices(met["key"])).combine_chunks()
    key, in_a, in_b = (met[c].combine_chunks() if isinstance(met[c], pa.ChunkedArray) else met[c] for c in ("key", "a", "b"))
    has_a, has_b = (pc.is_valid(x).to_numpy(zero_copy_only=False) for x in (in_a, in_b))
    both = has_a & has_b
    groups = pc.binary_join_element_wise(_grouped(a.flatten(), both[has_a]), _grouped(b.flatten(), both[has_b]), "|")
    # Past its last end, a stretch belongs to the token that ends next; a document ends on both sides.
    full = [pc.cast(pc.fill_null_backward(x), pa.int64()) for x in (in_a, in_b)]
    links = np.searchsorted(key.to_numpy() >> 32, np.arange(len(a) + 1))
    return pc.bit_wise_or(pc.shift_left(full[0], 32), full[1]), groups, np.stack([links, np.concatenate([[0], np.cumsum(both)])[links]])


def _pair_counts(pairs: pa.Array, bounds: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """The distinct pairs of each document and how often each occurs."""
    parents = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    table = pa.table({"doc": parents, "pair": pairs}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
    table = table.take(pc.sort_indices(table, sort_keys=[("doc", "ascending"), ("pair", "ascending")])).combine_chunks()
    own = np.searchsorted(table["doc"].to_numpy(), np.arange(len(bounds)))
    return tuple(_lists(table[c].combine_chunks().cast(pa.int64()), own) for c in ("pair", "count_all"))


def _align_texts(ids: pa.Array, texts: pa.Array, path_a: str, path_b: str) -> pa.RecordBatch:
    (encode_a, tokens_a), (encode_b, tokens_b) = byte_level_tokenizer(path_a), piece_tokenizer(path_b)
    texts = pc.fill_null(texts, "")
    plain = texts.to_pylist()
    a, b = encode_a([" " + t for t in plain]), encode_b(plain)
    wanted = pc.cast(pc.binary_join_element_wise("", texts, " "), pa.binary())
    same = pc.and_(pc.equal(_joined(a, tokens_a), wanted), pc.equal(_joined(b, tokens_b), wanted))
    usable = pc.and_(same, pc.greater(pc.binary_length(texts), 0)).to_numpy(zero_copy_only=False)
    # Unusable texts keep their place without tokens.
    a, b = (pc.if_else(usable, x, pa.scalar([], x.type)) for x in (a, b))
    pairs, groups, (links, cuts) = align(a, b, tokens_a, tokens_b)
    texts_of_groups = pc.binary_join(_lists(groups, cuts), ";")
    digests = [hashlib.sha256(g.as_buffer()).hexdigest() if u else "" for g, u in zip(texts_of_groups, usable)]
    counts = [pc.cast(pc.list_value_length(x), pa.int64()) for x in (a, b)]
    return pa.RecordBatch.from_arrays(
        [ids, *counts, pa.array(np.diff(cuts)), pa.array(np.diff(links)), pa.array(digests, pa.string()), *_pair_counts(pairs, links)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
    )


def _runs(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices with about ``size`` bytes of text each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align every ``text``: counts, the digest of the groups, and distinct pairs with their counts.

    ``path_a`` is the JSON file of a byte-level tokenizer, which gets a space before the text, and
    ``path_b`` a SentencePiece model. A text that is null or empty, or that either tokenizer does not
    reproduce byte by byte, has no tokens.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(batch, RUN_BYTES):
                yield _align_texts(run.column(0), run.column(1), path_a, path_b)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(work, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, links): how many links each pair of token ids has in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"pair": batch.column(0).flatten(), "links": batch.column(1).flatten()})
            table = table.group_by("pair", use_threads=False).aggregate([("links", "sum")]).select(["pair", "links_sum"])
            yield from table.rename_columns(["pair", "links"]).to_batches()

    partial = aligned.select("pairs", "times").mapInArrow(count, "pair bigint, links bigint")
    return partial.groupBy("pair").agg(F.sum("links").alias("links"))


def _look_up(pairs: np.ndarray, links: np.ndarray, best: np.ndarray):
    """Sum the counts of the given pairs (sorted) for each document; leave the other pairs in the lists."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            own = pc.list_parent_indices(lists).to_numpy()
            found, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
            known = pairs[at] == found
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], own[known], (times * best[at])[known])
            np.add.at(sums[1], own[known], (times * links[at])[known])
            bounds = np.searchsorted(own[~known], np.arange(batch.num_rows + 1))
            rest = [_lists(pa.array(x[~known]), bounds) for x in (found, times)]
            kept = [batch.column(c) for c in _COUNTS]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), *rest], [*_COUNTS, "best", "sum", "pairs", "times"])

    return work


def score_links(aligned: DataFrame) -> DataFrame:
    """The counts of each document with ``n_best`` and ``count_sum`` in place of its pairs.

    The count of a pair is the number of its links in the whole table. ``count_sum`` adds it up over
    a document's links; ``n_best`` is the number of links whose pair is the most frequent one of its
    B token. ``aligned`` must be a written table, since it is read several times.
    """
    spark = aligned.sparkSession
    counts = reliable_checkpoint(pair_counts(aligned).withColumn("b", F.expr("pair & 4294967295")))
    highest = counts.groupBy("b").agg(F.max("links").alias("most"))
    scored = reliable_checkpoint(counts.join(highest, "b").selectExpr("pair", "links", "int(links = most) as best"))
    total = scored.agg(F.sum("links")).first()[0]
    if total is None:
        return aligned.select(*_COUNTS, F.lit(0).cast("bigint").alias("n_best"), F.lit(0).cast("bigint").alias("count_sum")).drop("row")
    # The most frequent pair is always among them, so that there is one to look up.
    least = F.least(F.lit(total * FREQUENT_SHARE), scored.select(F.max("links")).scalar())
    frequent = scored.where(F.col("links") >= least).orderBy("pair").toPandas()
    looked = aligned.mapInArrow(
        _look_up(*(frequent[c].to_numpy(np.int64) for c in ("pair", "links", "best"))),
        ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in _COUNTS)
        + ", best bigint, sum bigint, pairs array<bigint>, times array<bigint>",
    )
    rest = (
        looked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
        .select("row", "p.pairs", "p.times")
        .join(scored, F.col("pairs") == F.col("pair"))
        .groupBy("row")
        .agg(F.expr("sum(times * best) as more_best"), F.expr("sum(times * links) as more"))
    )
    return looked.drop("pairs", "times").join(rest, "row", "left").select(
        *[c for c in _COUNTS if c != "row"],
        F.expr("best + coalesce(more_best, 0) as n_best"),
        F.expr("sum + coalesce(more, 0) as count_sum"),
    )


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align every document between ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``.

    Both files lie in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    target = work_dir(spark, "aligned-tokens")
    aligned = align_documents(read(spark, data_dir, "documents").select("doc_id", "text"), *paths)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(target)
    return score_links(spark.read.parquet(target))
