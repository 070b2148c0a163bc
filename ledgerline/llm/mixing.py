"""An order of documents in which every source keeps to its target weight throughout.

The order follows proportionate-fair scheduling. The documents of a source are dealt into blocks. The
k-th block of a source with weight w is released after (k-1)/w blocks of all sources and due before
k/w, and of the released blocks the one that is due first comes next. So at every point the blocks
taken from a source differ from its share by less than one.

The pattern repeats, so it is worked out once for a fixed number of blocks and applied to any number
of documents. When a source runs out, the others go on with the same relative weights.

Sources of very small weight are scheduled together, as one source with the sum of their weights. Each
has its documents spread over the time that it lasts by its own weight. So the driver plans for a bounded
number of sources, however many there are.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.session import work_dir

#: Documents in a block, and blocks after which the pattern repeats. Weights are rounded to whole
#: blocks of that pattern.
BLOCK_ROWS, PATTERN_BLOCKS = 16, 1000
#: Documents of a source are numbered in parts of about this size.
_PART_ROWS = 20_000
#: Sources below this share of all weights are scheduled together, so there are at most 100 others.
LEAST_SHARE = 0.01
_TOGETHER = "~"


def pattern_shares(weights: dict, blocks: int) -> dict:
    """Whole blocks of a pattern for each source, by largest remainder; at least one each."""
    blocks = max(blocks, len(weights))
    total = sum(Fraction(w) for w in weights.values())
    exact = {s: Fraction(w) * (blocks - len(weights)) / total for s, w in weights.items()}
    out = {s: 1 + floor(x) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (floor(exact[s]) - exact[s], str(s)))
    for s in by_rest[: blocks - sum(out.values())]:
        out[s] += 1
    return out


def interleave(shares: dict) -> list:
    """The source of each block of a pattern, earliest deadline first among the released blocks."""
    total, out = sum(shares.values()), []
    # Blocks to come by release, and released ones by deadline; each source has one block in either.
    coming = [(0, str(s), 0, s) for s in shares]
    heapq.heapify(coming)
    due: list[tuple] = []
    for slot in range(total):
        while coming and coming[0][0] <= slot:
            _, name, number, s = heapq.heappop(coming)
            heapq.heappush(due, (-(-(number + 1) * total // shares[s]), name, number, s))
        _, name, number, s = heapq.heappop(due)
        out.append(s)
        if number + 1 < shares[s]:
            heapq.heappush(coming, ((number + 1) * total // shares[s], name, number + 1, s))
    return out


def _phases(blocks: dict, weights: dict, pattern_blocks: int) -> list[tuple]:
    """Patterns until all sources have run out: one row for each slot of each pattern.

    A row holds the source, the first and last of its blocks that the phase covers, the block's number
    in the pattern and the pattern's blocks of the source, its slot, the slots of a pattern, and the
    first slot of the phase.
    """
    done, first, rows = dict.fromkeys(blocks, 0), 0, []
    while live := {s: weights[s] for s, n in blocks.items() if done[s] < n}:
        shares = pattern_shares(live, pattern_blocks)
        order = interleave(shares)
        # The phase ends with the pattern in which the first source runs out.
        rounds = max(1, min((blocks[s] - done[s]) // shares[s] for s in live))
        ends = {s: min(blocks[s], done[s] + rounds * shares[s]) for s in live}
        number = dict.fromkeys(live, 0)
        for slot, s in enumerate(order):
            rows.append((s, done[s], ends[s], number[s], shares[s], slot, len(order), first))
            number[s] += 1
        done |= ends
        first += rounds * len(order)
    return rows


def mix_sources(docs: DataFrame, weights: dict | None = None, block_rows: int = BLOCK_ROWS, pattern_blocks: int = PATTERN_BLOCKS) -> DataFrame:
    """All rows and columns of ``docs`` with ``mix_position``, which puts the sources in proportion.

    ``docs`` has ``doc_id`` and ``source``; null is a source of its own. ``weights`` gives the target
    weight of each source (positive; a source without one gets the smallest given). Left out, a
    source's weight is the square root of its number of documents, so large sources lead but don't
    crowd out small ones. No row is dropped or repeated. Within a source the order is shuffled by a
    hash of ``doc_id``. Positions rise along the order but leave gaps where a block isn't full. An
    empty table gives an empty result.

    A source with a hundredth of all weights or more is never a block or more away from its share.
    Smaller ones keep to that together, and each of them to its own share on average.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "mix_position"]
    keyed = docs.select(
        F.struct(columns).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        F.xxhash64(F.lit(7), "doc_id").alias("hash"),
        F.col("doc_id").alias("id"),
    )
    sizes = keyed.groupBy("source_key").agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.sqrt("n"))
    else:
        given = spark.createDataFrame([("" if s is None else f"={s}", float(w)) for s, w in weights.items()], "source_key string, weight double")
        sizes = sizes.join(given, "source_key", "left").fillna(float(min(weights.values())), ["weight"])
    written = work_dir(spark, "source-sizes")
    sizes.write.parquet(written)
    sizes = spark.read.parquet(written)
    rows, weight = sizes.agg(F.sum("n"), F.sum("weight")).first()
    small = F.col("weight") < (weight or 0) * LEAST_SHARE
    groups = {r["source_key"]: (r["n"], r["weight"]) for r in sizes.where(~small).collect()}
    together, shared, longest = sizes.where(small).agg(F.sum("n"), F.sum("weight"), F.max(F.col("n") / F.col("weight"))).first()
    if together:
        groups[_TOGETHER] = (together, shared)
    phases = _phases({k: -(-n // block_rows) for k, (n, _) in groups.items()}, {k: w for k, (_, w) in groups.items()}, pattern_blocks)
    slots = F.broadcast(
        spark.createDataFrame(phases, "key string, start long, end long, number long, share long, slot long, slots long, first long")
    )
    lasts = sizes.select(
        "source_key",
        F.when(small, _TOGETHER).otherwise(F.col("source_key")).alias("key"),
        F.when(small, F.col("n") / F.col("weight") / (longest or 1.0)).otherwise(1.0).alias("lasts"),
    )

    # Parts are ranges of time, so the numbers in a part go on from those in the parts before it.
    parts = max(1, (rows or 0) // _PART_ROWS)
    keyed = (
        keyed.join(lasts, "source_key")
        .withColumn("time", (F.col("hash") / 2.0**64 + 0.5) * F.col("lasts"))
        .withColumn("part", F.least(F.floor(F.col("time") * parts), F.lit(parts - 1)))
    )
    before = keyed.groupBy("key", "part").agg(F.count("*").alias("n")).selectExpr(
        "key", "part", "sum(n) over (partition by key order by part) - n as before"
    )
    return (
        keyed.join(before, ["key", "part"])
        .selectExpr("key", "row", "row_number() over (partition by key, part order by time, hash, id) - 1 + before as place")
        .withColumn("block", F.floor(F.col("place") / block_rows))
        .join(F.broadcast(slots.select("key", "start", "end", "share").distinct()), "key")
        .where("block >= start and block < end")
        .withColumn("number", (F.col("block") - F.col("start")) % F.col("share"))
        .withColumn("round", F.expr("(block - start) div share"))
        .join(slots.drop("end", "share"), ["key", "start", "number"])
        .selectExpr(
            "row.*",
            f"(first + round * slots + slot) * {block_rows} + place % {block_rows} as mix_position",
        )
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that keeps the sources in proportion."""
    return mix_sources(read(spark, data_dir, "documents"))
