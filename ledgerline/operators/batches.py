"""Deciding which change batches apply, in batch order, all or nothing.

Batches are judged in ascending ``batch_id`` against the state left by the
earlier *accepted* batches.  Run literally, that is one Spark job per batch.
Here the decision is a set-based fixpoint instead, with one small status row
per batch (accepted / rejected / undecided):

* a batch failing a rule that does not depend on other batches is rejected
  up front;
* **claims** are keys a batch adds (an order id, an e-mail).  A batch fails if
  an earlier accepted batch claimed the same key; it is clear of the rule
  if no earlier batch that may still be accepted claimed it;
* **needs** are keys a batch relies on another batch to add (an item's
  order).  They are met if an earlier accepted batch claimed the key, and
  fail if no earlier batch that may be accepted did;
* **usage** draws on a capacity (units of stock).  Lower and upper bounds of
  what earlier batches consumed come from running sums per resource, over
  accepted batches and over accepted-or-undecided ones; the sums are split
  over batch-id buckets, so a resource used by most batches is not one task.

The earliest undecided batches depend on nothing that is still open, so each
round first settles as many of them as ``REPLAYED_ROWS`` keys allow one after
the other: only their keys and amounts are read, a bounded number of small
rows. A long chain of conflicts, each decided by the one before, is settled
this way many steps at a time. If batches are left, a set-based step then
decides all those whose outcome is already certain. Keys are compared through
per-key aggregates (the earliest accepted and the earliest undecided
claimant), so no pairs of batches are ever formed, and a key shared by many
batches is combined map-side. The status table is written out each round (to
a progress folder when given, so a rerun resumes) to keep lineage short.

Batches are judged in the order of their ``turn``: the ``batch_id``, except
that batches which arrive after others were decided come after those.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.operators.ranking import cut_points, default_buckets, running_sums
from ledgerline.session import complete_folders, reliable_checkpoint

ACCEPTED, REJECTED, UNDECIDED = "accepted", "rejected", "undecided"

#: Keys and amounts read at once to settle the earliest batches one by one.
REPLAYED_ROWS = 50_000


@dataclass
class BatchRules:
    """What couples batches to each other.

    ``claims`` and ``needs`` map a key kind to a DataFrame (batch_id, key);
    ``needs[kind]`` is satisfied by ``claims[kind]`` of earlier batches.
    ``usage`` is (batch_id, resource, amount) and ``capacity`` (resource, cap);
    a NULL cap means no limit.
    """

    claims: dict[str, DataFrame] = field(default_factory=dict)
    needs: dict[str, DataFrame] = field(default_factory=dict)
    usage: DataFrame | None = None
    capacity: DataFrame | None = None


def _flags(turn: Column, fail: Column, pending: Column) -> list[Column]:
    return [turn.alias("turn"), F.coalesce(fail, F.lit(False)).alias("fail"),
            F.coalesce(pending, F.lit(False)).alias("pending")]


def _live(keys: DataFrame, status: DataFrame) -> DataFrame:
    return keys.join(status, "batch_id").where(F.col("state") != REJECTED)


def _undecided(keys: DataFrame, status: DataFrame) -> DataFrame:
    return keys.join(status.where(F.col("state") == UNDECIDED), "batch_id")


def _per_key(live: DataFrame) -> DataFrame:
    return live.groupBy("key").agg(
        F.min(F.when(F.col("state") == ACCEPTED, F.col("turn"))).alias("a_min"),
        F.min(F.when(F.col("state") == UNDECIDED, F.col("turn"))).alias("u_min"),
    )


def _claim_flags(claims: DataFrame, status: DataFrame) -> DataFrame:
    live = _live(claims, status)
    rows = live.where(F.col("state") == UNDECIDED).select("turn", "key").join(_per_key(live), "key")
    t = F.col("turn")
    fail = F.col("a_min") < t
    return rows.select(*_flags(t, fail, ~F.coalesce(fail, F.lit(False)) & (F.col("u_min") < t)))


def _need_flags(needs: DataFrame, claims: DataFrame, status: DataFrame) -> DataFrame:
    per_key = _per_key(_live(claims, status))
    rows = _undecided(needs, status).select("turn", "key").join(per_key, "key", "left")
    t = F.col("turn")
    met = F.coalesce(F.col("a_min") < t, F.lit(False))
    possible = met | F.coalesce(F.col("u_min") < t, F.lit(False))
    return rows.select(*_flags(t, ~possible, ~met & possible))


def _used_before(usage: DataFrame, status: DataFrame, cuts: list[float]) -> DataFrame:
    """Undecided batches' usage with what accepted (``low``) and accepted or
    undecided batches (``high``) before them use of the same resource."""
    amount = F.col("amount")
    low = F.when(F.col("state") == ACCEPTED, amount).otherwise(F.lit(0))
    sums = running_sums(_live(usage, status), ["resource"], "turn", {"low": low, "high": amount}, cuts)
    return sums.where(F.col("state") == UNDECIDED)


def _usage_flags(usage: DataFrame, capacity: DataFrame, status: DataFrame, cuts: list[float]) -> DataFrame:
    rows = _used_before(usage, status, cuts).join(capacity, "resource", "left")
    cap, amount = F.col("cap"), F.col("amount")
    fail = cap - F.col("low") - amount < 0
    clear = cap.isNull() | (cap - F.col("high") - amount >= 0)
    return rows.select(*_flags(F.col("turn"), fail, ~F.coalesce(fail, F.lit(False)) & ~clear))


def _open_rows(rules: BatchRules, status: DataFrame, decided: bool, cuts: list[float]) -> DataFrame:
    """What undecided batches claim, need and use: (turn, rule, key, held, amount, room).

    ``held`` tells whether an earlier accepted batch claimed the key, ``room``
    how much of the capacity such batches left (NULL for no limit). Without
    ``decided`` no batch is accepted yet, which saves looking.
    """
    parts = []
    for rule, kinds in (("claim", rules.claims), ("need", rules.needs)):
        for kind, keys in kinds.items():
            rows = _undecided(keys, status)
            held = F.lit(False)
            if decided:
                first = _per_key(_live(rules.claims[kind], status)).select("key", "a_min")
                rows = rows.join(first, "key", "left")
                held = F.coalesce(F.col("a_min") < F.col("turn"), F.lit(False))
            name = F.concat(F.lit(f"{kind} "), F.col("key").cast("string"))
            parts.append(rows.select("turn", F.lit(rule).alias("rule"), name.alias("key"), held.alias("held"),
                                     F.lit(0).cast("long").alias("amount"), F.lit(None).cast("long").alias("room")))
    if rules.usage is not None:
        rows = _used_before(rules.usage, status, cuts) if decided else _undecided(rules.usage, status).withColumn("low", F.lit(0))
        rows = rows.join(rules.capacity, "resource").where("cap is not null")
        parts.append(rows.select("turn", F.lit("use").alias("rule"), F.col("resource").cast("string").alias("key"),
                                 F.lit(False).alias("held"), F.col("amount").cast("long"), (F.col("cap") - F.col("low")).cast("long").alias("room")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _replay(rows: list[Row]) -> list[int]:
    """Settle the batches of ``rows`` (sorted by turn) one by one; returns the turns rejected."""
    claimed: set[str] = set()
    used: Counter[str] = Counter()
    rejected = []
    for turn, own in groupby(rows, lambda r: r.turn):
        own = list(own)
        fails = {
            "claim": lambda r: r.held or r.key in claimed,
            "need": lambda r: not r.held and r.key not in claimed,
            "use": lambda r: used[r.key] + r.amount > r.room,
        }
        if any(fails[r.rule](r) for r in own):
            rejected.append(turn)
            continue
        claimed.update(r.key for r in own if r.rule == "claim")
        for r in own:
            used[r.key] += r.amount
    return rejected


def _save_status(status: DataFrame, progress_dir: str | None) -> DataFrame:
    """Cut the status lineage: to ``progress_dir`` when given (so a later run
    can resume from it), else to the reliable checkpoint folder."""
    if progress_dir is None:
        return reliable_checkpoint(status)
    # Named by creation time, so the newest status sorts last across reruns.
    path = f"{progress_dir.rstrip('/')}/round={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    status.write.mode("errorifexists").parquet(path)
    return status.sparkSession.read.schema(status.schema).parquet(path)


def _first_status(batches: DataFrame, progress_dir: str | None) -> tuple[DataFrame, bool]:
    """(batch_id, turn, state) to start from, and whether an earlier run decided some of it."""
    spark = batches.sparkSession
    state = F.when(F.col("static_ok"), F.lit(UNDECIDED)).otherwise(F.lit(REJECTED)).alias("state")
    status = batches.select("batch_id", F.col("batch_id").cast("long").alias("turn"), state)
    done = complete_folders(spark, progress_dir, "round=") if progress_dir else []
    if not done:
        return status, False
    saved = spark.read.schema("batch_id bigint, turn bigint, state string").parquet(done[-1])
    new = status.join(saved, "batch_id", "left_anti")
    last, first = saved.agg(F.max("turn")).first()[0], new.agg(F.min("turn")).first()[0]
    if first is not None and last is not None and first <= last:
        new = new.withColumn("turn", F.col("turn") + (last - first + 1))
    return saved.unionByName(new), True


def resolve_in_order(
    batches: DataFrame, rules: BatchRules, progress_dir: str | None = None, replayed_rows: int = REPLAYED_ROWS
) -> DataFrame:
    """Decide each batch: (batch_id, turn, accepted).

    ``batches`` holds one row per batch: (batch_id, static_ok) where
    ``static_ok`` is false when the batch breaks a rule that does not depend
    on other batches.  With ``progress_dir``, each round's status is kept
    there and a rerun resumes from the newest one: batches already decided
    stay decided, and batches that arrived since are judged after them,
    whatever their ids.
    """
    status, decided = _first_status(batches, progress_dir)
    usage = rules.usage
    if usage is not None:
        usage = usage.groupBy("batch_id", "resource").agg(F.sum("amount").alias("amount"))
    rules = BatchRules(rules.claims, rules.needs, usage, rules.capacity)
    cuts: list[float] = []
    rounds = 0
    while True:
        if decided and usage is not None and not cuts:
            # Turns that split a much-used resource's running sums over many tasks.
            cuts = cut_points(usage.join(status, "batch_id"), "turn", default_buckets(status))
        rows = _open_rows(rules, status, decided, cuts).orderBy("turn").limit(replayed_rows + 1).collect()
        everything = len(rows) <= replayed_rows
        if not everything:  # the last batch may have more rows than were read
            rows = [r for r in rows if r.turn < rows[-1].turn]
        settled = F.lit(True) if everything else F.col("turn") <= rows[-1].turn if rows else F.lit(False)
        rejected = status.sparkSession.createDataFrame([(t, True) for t in _replay(rows)], "turn long, failed boolean")
        state = F.col("state")
        status = _save_status(
            status.join(F.broadcast(rejected), "turn", "left").select(
                "batch_id", "turn",
                F.when((state != UNDECIDED) | ~settled, state)
                .when(F.col("failed"), F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("state"),
            ),
            progress_dir,
        )
        if everything:
            return status.select("batch_id", "turn", (state == ACCEPTED).alias("accepted"))
        if not rounds:  # read in every round from here on
            usage = reliable_checkpoint(usage) if usage is not None else None
            claims, needs = ({k: reliable_checkpoint(v.select("batch_id", "key")) for k, v in d.items()} for d in (rules.claims, rules.needs))
            rules = BatchRules(claims, needs, usage, rules.capacity)
        rounds, decided = rounds + 1, True
        status = _decide_certain(rules, status, cuts, progress_dir)


def _decide_certain(rules: BatchRules, status: DataFrame, cuts: list[float], progress_dir: str | None) -> DataFrame:
    """Decide every batch whose outcome no longer depends on undecided ones; the
    earliest undecided batch is always among them."""
    parts = [_claim_flags(c, status) for c in rules.claims.values()]
    parts += [_need_flags(n, rules.claims[k], status) for k, n in rules.needs.items()]
    if rules.usage is not None:
        parts.append(_usage_flags(rules.usage, rules.capacity, status, cuts))
    flags = parts[0]
    for p in parts[1:]:
        flags = flags.unionByName(p)
    verdict = flags.groupBy("turn").agg(F.max("fail").alias("_f"), F.max("pending").alias("_p"))
    state = F.col("state")
    return _save_status(
        status.join(verdict, "turn", "left").select(
            "batch_id", "turn",
            F.when(state != UNDECIDED, state)
            .when(F.coalesce("_f", F.lit(False)), F.lit(REJECTED))
            .when(F.coalesce("_p", F.lit(False)), F.lit(UNDECIDED))
            .otherwise(F.lit(ACCEPTED))
            .alias("state"),
        ),
        progress_dir,
    )


def row_failures(rows: DataFrame, checks: dict[str, Column], key: str) -> DataFrame:
    """(batch_id, rule, row_key) for each row failing each named check."""
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return rows.select(
        "batch_id", F.col(key).cast("long").alias("row_key"), F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("rule")
    ).select("batch_id", "rule", "row_key")
