"""Passages of a benchmark in training texts, found with spaced seeds.

A seed is a fixed mask over a few words: the hash of the words it selects stays the same when a word
it ignores is replaced. Texts and benchmark items are joined on these hashes, and each hit is
verified by comparing the words around it one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.words import mix, word_runs

#: Each mask selects the words marked 1. Wherever two words of a passage are replaced, one of the masks
#: fits beside or around them, so they never hide it.
MASKS = ("11111100", "11001111", "11101011")
#: A leak is a run of this many words of which at least the given share equals the item's.
PASSAGE_WORDS, SHARE = 13, 0.8
#: Bits of the filter that tasks get; its size is fixed. A large benchmark fills it, and then more
#: rows than needed reach the join, but none is missed.
FILTER_BITS = 24
_SPAN = len(MASKS[0])
_WINDOW = 2 * PASSAGE_WORDS + _SPAN


def _seeds(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, its seeds and the number of the word where each begins."""
    count = len(hashes) - _SPAN + 1
    if count < 1:
        return
    ends = np.repeat(bounds[1:], np.diff(bounds))
    whole = np.flatnonzero(np.arange(count) + _SPAN <= ends[:count])
    for number, mask in enumerate(MASKS):
        seed = np.full(count, number + 1, dtype=np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                seed *= np.uint64(0xD6E8FEB86659FD93)
                seed += hashes[k : k + count]
        yield mix(seed[whole]), whole


def _bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64), (seeds & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _rows(batches: Iterator[pa.RecordBatch], key: str, filter_=None) -> Iterator[pa.RecordBatch]:
    """Seeds with the words around them; of texts only those that the filter lets through."""
    table = None if filter_ is None else np.frombuffer(filter_.value, dtype=np.uint8)
    for batch in batches:
        ids = batch.column(key).to_numpy(zero_copy_only=False)
        for run in word_runs(batch.column("text")):
            for seeds, at in _seeds(run.hashes, run.bounds):
                if table is not None:
                    high, low = _bits(seeds)
                    hit = np.flatnonzero((table[high >> 3] >> (high & 7)) & 1)
                    hit = hit[((table[low[hit] >> 3] >> (low[hit] & 7)) & 1).astype(bool)]
                    # All hits stay: only the join tells which of them are real.
                    seeds, at = seeds[hit], at[hit]
                own = np.searchsorted(run.bounds, at, side="right") - 1
                around = at[:, None] + np.arange(-PASSAGE_WORDS, PASSAGE_WORDS + _SPAN)
                inside = (around >= run.bounds[own][:, None]) & (around < run.bounds[own + 1][:, None])
                words = np.where(inside, run.hashes[np.clip(around, 0, len(run.hashes) - 1)], 0).view(np.int64)
                for k in range(0, len(at), 10_000):
                    part = slice(k, k + 10_000)
                    offsets = np.arange(len(at[part]) + 1, dtype=np.int32) * _WINDOW
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(seeds[part].view(np.int64)),
                            pa.array(ids[run.first + own[part]], pa.int64()),
                            pa.array((at[part] - run.bounds[own[part]]).astype(np.int32)),
                            pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[part].ravel())),
                        ],
                        names=["seed", key, "at", "words"],
                    )


def _filter_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        high, low = _bits(batch.column("seed").to_numpy().view(np.uint64))
        places = np.unique(np.concatenate([high, low]))
        bits = np.bitwise_or.reduceat(1 << (places & 7), np.flatnonzero(np.diff(places >> 3, prepend=-1))) if len(places) else places
        yield pa.RecordBatch.from_pydict({"byte": pa.array(np.unique(places >> 3).astype(np.int32)), "bits": pa.array(bits.astype(np.int32))})


def seed_filter(items: DataFrame) -> bytes:
    """A table of fixed size with the bits of all seeds of the benchmark set."""
    rows = items.select("seed").mapInArrow(_filter_part, "byte int, bits int").groupBy("byte").agg(F.bit_or("bits").alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for batch in [rows.toArrow()]:
        out[batch.column("byte").to_numpy()] = batch.column("bits").to_numpy()
    return out.tobytes()


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            text, item = np.stack(rows["words"]), np.stack(rows["item_words"])
            same = np.pad(np.cumsum((text == item) & (text != 0), axis=1), ((0, 0), (1, 0)))
            most = (same[:, PASSAGE_WORDS:] - same[:, :-PASSAGE_WORDS]).max(axis=1)
            yield rows.assign(share=most / PASSAGE_WORDS)[["doc_id", "item_id", "at", "share"]][most >= SHARE * PASSAGE_WORDS]


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, also with some words replaced.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are
    ignored. A document leaks an item when 13 words in a row have at least four fifths of their words
    equal, place by place (ASCII white space splits words, A-Z count as lower case). Null and short
    texts, items of fewer words, and rows without an id leak nothing.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``start_word`` (where the first
    hit lies) and ``share`` (of equal words in the best run).
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        partial(_rows, key="item_id"), "seed long, item_id long, at int, words array<long>"
    )
    found = docs.sparkSession.sparkContext.broadcast(seed_filter(items))
    hits = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_rows, key="doc_id", filter_=found), "seed long, doc_id long, at int, words array<long>"
    )
    pairs = hits.join(items.select("seed", "item_id", F.col("words").alias("item_words")), "seed").drop("seed")
    return (
        pairs.mapInPandas(_verify, "doc_id long, item_id long, at int, share double")
        .groupBy("doc_id", "item_id")
        .agg(F.min("at").alias("start_word"), F.max("share").alias("share"))
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no passage of the benchmark, with all their columns."""
    leaks = leaked_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return leaked_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
