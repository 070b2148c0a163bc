"""Passages that several documents share, found with content-defined chunks.

A gear rolling hash over the words decides where a text is cut, so a cut depends only on the few
words before it: text put in or taken out elsewhere moves no other cut, and a shared passage falls
into the same chunks wherever it stands. Single chunks are short and common, so successive ones that
together have the length of a passage are looked up by one digest. The document with the smallest id
keeps such a stretch, and in the others it is a shared passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.words import Words, span_hashes, word_runs
from ledgerline.session import work_dir

#: Words that the rolling hash looks back on, and cuts in sixteen places on average.
GEAR_WORDS, CUTS = 4, 5
#: A shared passage has at least this many words in whole shared chunks. The chunks at its two ends,
#: which also hold words of its surroundings, come on top, so passages of 50 words are found.
PASSAGE_WORDS = 22


def chunk_starts(run: Words) -> np.ndarray:
    """Word numbers in the run at which a chunk starts; every text starts one."""
    gear = np.zeros(len(run.hashes), dtype=np.uint64)
    place = np.arange(len(gear)) - np.repeat(run.bounds[:-1], np.diff(run.bounds))
    for back in range(GEAR_WORDS):
        gear[back:] += (run.hashes[: len(gear) - back] << np.uint64(back)) * (place[back:] >= back)
    # Bits higher than these depend on words further back.
    cut = (gear & np.uint64((1 << GEAR_WORDS) - 1)) < CUTS
    starts = place == 0
    starts[1:] |= cut[:-1]
    return np.flatnonzero(starts)


def _stretches(run: Words, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of the shortest stretches of whole chunks that have enough words.

    There is one from every start of a chunk and one up to every end, so those inside a passage cover
    it from its first cut to its last.
    """
    starts = chunk_starts(run)
    cuts = np.append(starts, len(run.hashes))
    own = np.searchsorted(run.bounds, starts, side="right") - 1
    # The bounds of texts are cuts too, so a stretch that fits into its text ends there at the latest.
    onward = np.searchsorted(cuts, starts + passage_words)
    fits = starts + passage_words <= run.bounds[own + 1]
    back = np.searchsorted(cuts, cuts[1:] - passage_words, side="right") - 1
    more = np.flatnonzero(cuts[1:] - passage_words >= run.bounds[own])
    more = more[onward[back[more]] != more + 1]
    return np.concatenate([starts[fits], cuts[back[more]]]), np.concatenate([cuts[onward[fits]], cuts[more + 1]])


def _digests(batches: Iterator[pa.RecordBatch], passage_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        for run in word_runs(batch.column("text")):
            if not len(run.hashes):
                continue
            starts, ends = _stretches(run, passage_words)
            own = np.searchsorted(run.bounds, starts, side="right") - 1
            yield pa.RecordBatch.from_pydict(
                {
                    "digest": pa.array(span_hashes(run.hashes, starts, ends).view(np.int64)),
                    "doc_id": pa.array(ids[run.first + own], pa.int64()),
                    "start": pa.array((starts - run.bounds[own]).astype(np.int32)),
                    "words": pa.array((ends - starts).astype(np.int32)),
                }
            )


def shared_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of each document that a document with a smaller id also has.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Words are split at
    ASCII white space, with A-Z in lower case. Null, empty and blank texts and rows without a
    ``doc_id`` have no passages, and repeats inside one document are left alone. Repeated rows count
    once.

    Returns one row per passage: ``doc_id``, ``first_doc_id``, ``start_word`` and ``n_words``. Every word
    of it lies in a run of at least ``passage_words`` words that ``first_doc_id`` also has, and no smaller
    id has that run. Passages kept by different documents may overlap. An empty table gives an empty result.
    """
    stretches = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_digests, passage_words=passage_words), "digest long, doc_id long, start int, words int"
    )
    # Counts are mostly 1, so they take less room in the shuffle than a second id would.
    keepers = stretches.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("times")).where("times > 1")
    # Spark splits a passage that very many documents share only in a join of plain shuffles, so the
    # aggregate is written first.
    written = work_dir(docs.sparkSession, "repeated-stretches")
    keepers.drop("times").write.parquet(written)
    repeats = (
        stretches.join(docs.sparkSession.read.parquet(written), "digest")
        .where("doc_id > first_doc_id")
        .selectExpr("doc_id", "first_doc_id", "start", "start + words as end")
        .repartition("doc_id")
    )
    # A stretch that begins after the end of all before it begins a new passage.
    own = "partition by doc_id, first_doc_id order by start, end"
    begun = repeats.selectExpr("*", f"max(end) over ({own} rows between unbounded preceding and 1 preceding) as reached")
    runs = begun.selectExpr("*", f"count_if(reached is null or start > reached) over ({own} rows unbounded preceding) as run")
    return (
        runs.groupBy("doc_id", "first_doc_id", "run")
        .agg(F.min("start").alias("start_word"), (F.max("end") - F.min("start")).cast("long").alias("n_words"))
        .select("doc_id", "first_doc_id", "start_word", "n_words")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for joined in batches:
        batch = pa.RecordBatch.from_struct_array(joined.column("row"))
        texts, cuts = batch.column("text"), joined.column("passages")
        out = []
        for run in word_runs(texts):
            for i in range(len(run.bounds) - 1):
                passages = cuts[run.first + i].as_py()
                text = texts[run.first + i].as_py()
                if passages:
                    data, low, kept, at = text.encode(), run.bounds[i], [], 0
                    for p in passages:
                        kept.append(data[at : run.starts[low + p["start_word"]]])
                        at = max(at, run.ends[low + p["start_word"] + p["n_words"] - 1])
                    text = b"".join([*kept, data[at:]]).decode()
                out.append(text)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(out, pa.string()))


def remove_shared_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents without the passages that a document with a smaller id also has.

    All rows and columns stay; only ``text`` changes. The text around a passage is kept as it is. Where
    different texts have one ``doc_id``, it doesn't tell whose the passages are, so those texts stay whole.
    """
    unclear = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b")).where("a <> b")
    cuts = (
        shared_passages(docs, passage_words)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start_word", "n_words"))).alias("passages"))
        .join(unclear, "doc_id", "left_anti")
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct(*docs.columns).alias("row"))
    return rows.join(cuts, "doc_id", "left").select("row", "passages").mapInArrow(_cut, docs.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents repeat a passage of another document, with the document that has it first."""
    return shared_passages(read(spark, data_dir, "documents"))
