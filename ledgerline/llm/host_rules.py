"""Quality rules judged by host: where documents usually fail a rule, all of them are left out.

A single document can break a rule by accident, a host does so by habit. Failures are counted per
host and rule, and each rate is drawn towards the rate of all hosts, the more so the fewer documents
the host has. How far follows from how much hosts really differ, so one bad page condemns no host.

Everything runs on Spark's built-in functions. Texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.session import reliable_checkpoint

#: Rules that a document must pass itself, as conditions for failing.
BASE_RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
#: Rules that only count towards the verdict on the host, besides the base rules.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars not between 3 * n_words and 10 * n_words",
}
#: A host is left out if it fails a rule at more than this rate.
MAX_RATE = 0.5

_SPACE = r"\\x20\\x09-\\x0D"


def measure_texts(docs: DataFrame) -> DataFrame:
    """The table with counts of words, symbols and repeats in place of ``text``.

    A null text counts as empty. Words lie between white space; ``n_repeat_words`` counts those in
    runs of three words that occur more than once in the text, the first time included.
    """
    keep = [c for c in docs.columns if c != "text"]
    words = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text")).selectExpr(
        "*",
        f"array_remove(split(_text, '[{_SPACE}]+'), '') as _words",
        rf"filter(split(_text, '\n'), line -> line rlike '[^{_SPACE}]') as _lines",
    )
    counted = words.selectExpr(
        *keep,
        "cast(size(_words) as bigint) as n_words",
        "cast(length(array_join(_words, '')) as bigint) as word_chars",
        "cast(regexp_count(_text, '[#*$%&|<>]') as bigint) as n_symbols",
        "cast(size(_lines) as bigint) as n_lines",
        "cast(size(_lines) - size(array_distinct(_lines)) as bigint) as n_dup_lines",
        """if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3),
            i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)))) as _runs""",
    )
    # Equal runs lie side by side once sorted; most texts have none and skip the sort.
    found = counted.withColumn(
        "_sorted",
        F.expr("if(size(array_distinct(_runs)) < size(_runs), sort_array(transform(_runs, (x, i) -> struct(x as run, i as at))), array())"),
    )
    places = found.withColumn(
        "_places",
        F.expr("""sort_array(transform(
            filter(transform(_sorted, (x, i) -> if(x.run = get(_sorted, i - 1).run or x.run = get(_sorted, i + 1).run, x.at, null)),
                   x -> x is not null), x -> x))"""),
    )
    covered = "aggregate(transform(_places, (x, i) -> least(3, coalesce(get(_places, i + 1) - x, 3))), 0L, (a, b) -> a + b)"
    return places.withColumn("n_repeat_words", F.expr(covered)).drop("_runs", "_sorted", "_places")


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """(host, rule, n, failed, rate): how often the documents of each host fail each rule.

    ``rate`` is the mean of a beta distribution: the prior shared by all hosts, fitted to how much
    their rates differ beyond chance, updated with the host's own documents. The prior weighs at
    least as much as two documents. Rows without a host are left out.
    """
    rules = BASE_RULES | HOST_RULES
    per_host = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.expr(fails)).alias(rule) for rule, fails in rules.items()]
    )
    counts = per_host.unpivot(["host", "n"], list(rules), "rule", "failed")
    # Variance between and within hosts; their ratio says how alike documents of one host are.
    prior = (
        counts.groupBy("rule")
        .agg(F.expr("count(*) as h"), F.expr("sum(n) as n"), F.expr("sum(failed) as k"),
             F.expr("sum(failed * failed / n) as q"), F.expr("sum(cast(n as double) * n) as n2"))
        .selectExpr("rule", "k / n as mean", "try_divide(q - k / n * k, h - 1) as between",
                    "try_divide(k - q, n - h) as within", "try_divide(n - n2 / n, h - 1) as size")
        .selectExpr("rule", "mean", "try_divide(between - within, between + (size - 1) * within) as alike")
        .selectExpr("rule", "mean", "greatest(0D, least(1 / 3D, coalesce(alike, 0D))) as alike")
    )
    return counts.join(prior, "rule").selectExpr(
        "host", "rule", "n", "failed", "mean + n * alike / (1 + (n - 1) * alike) * (failed / n - mean) as rate"
    )


def judge_by_host(docs: DataFrame, host: str = "source", max_rate: float = MAX_RATE) -> DataFrame:
    """The table with its measures, ``base_failed`` and ``kept`` in place of ``text``.

    A document is kept if it passes the base rules and its host fails no rule at a rate above
    ``max_rate``. Documents without a host are judged by the base rules alone.
    """
    measured = reliable_checkpoint(measure_texts(docs))
    rejected = host_rates(measured, host).where(F.col("rate") > max_rate).select(F.col("host").alias("_host")).distinct()
    # Written first, so that a host with many documents can be split in the join.
    judged = measured.join(reliable_checkpoint(rejected), F.col(host) == F.col("_host"), "left")
    base = F.expr(" or ".join(f"({fails})" for fails in BASE_RULES.values()))
    return judged.withColumn("base_failed", base).withColumn("kept", ~base & F.col("_host").isNull()).drop("_host")


def documents_by_host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, taking its source as its host."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judge_by_host(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source"
    )
