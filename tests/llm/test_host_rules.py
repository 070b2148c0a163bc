"""Host rules against plain counting, and verdicts on made-up hosts."""

from __future__ import annotations

import random
import re

from ledgerline.llm import host_rules

SPACE = "[\x20\x09-\x0d]+"


def plain_counts(text):
    words = [w for w in re.split(SPACE, text or "") if w]
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    marked = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, dup, len(marked)


def test_counts_equal_plain_counting(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "one", "a b", "a b c", "a a a a", "a b c a b c", "x\x0by\x0cz\r\nx y z\n\n \n", "é𝄞 #|é x <>",
             "same\nsame\n same\nsame \n\nsame", "\\n a\\n a", "word " * 3000]
    texts += [" ".join(rng.choice("abcdef") + rng.choice(["", "", "\n", "  "]) for _ in range(rng.randrange(90))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_lines_id long, text string").repartition(3)
    got = {r[0]: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in host_rules.measure_texts(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_bad_hosts_go_and_one_bad_page_condemns_no_host(spark):
    def page(seed, symbols):
        rng = random.Random(seed)
        return " ".join(f"word{rng.randrange(10**6)}" + "#" * symbols for _ in range(60))

    rows = [(i, "junk.test", page(i, i % 10 != 0)) for i in range(200)]  # nine in ten are full of symbols
    rows += [(1000 + i, f"h{i % 20}.test", page(i, i % 50 == 7)) for i in range(1000)]
    rows += [(3000, "single.test", page(1, True)), (3001, None, page(2, True)), (3002, None, "short"), (3003, "h1.test", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r for r in host_rules.judge_by_host(docs).collect()}
    assert len(got) == len(rows)
    assert {i for i, r in got.items() if not r.kept} == {*range(200), 3002, 3003}
    assert {i for i, r in got.items() if r.base_failed} == {3002, 3003}


def test_rates_follow_the_beta_prior(spark):
    rows = [("a", 60, s) for s in [20] * 30 + [0] * 70] + [("b", 60, s) for s in [20] * 90 + [0] * 10] + [("c", 60, 20)] * 2
    measured = spark.createDataFrame(rows, "host string, n_words long, n_symbols long").selectExpr(
        "*", "5 * n_words as word_chars", "9 as n_lines", "0 as n_dup_lines", "0 as n_repeat_words"
    )
    got = {(r.host, r.rule): r for r in host_rules.host_rates(measured, "host").collect()}
    a, b, c = (got[h, "symbols"] for h in "abc")
    assert 0.3 < a.rate < 0.32 and 0.88 < b.rate < 0.9 and 0.6 < c.rate < 0.95 and (c.n, c.failed) == (2, 2)
    assert all(r.rate == 0 for (_, rule), r in got.items() if rule != "symbols")
    one = host_rules.host_rates(measured.where("host = 'a'"), "host").where("rule = 'symbols'").first()
    assert abs(one.rate - 0.3) < 1e-12 and host_rules.judge_by_host(spark.createDataFrame([], "source string, text string")).count() == 0
