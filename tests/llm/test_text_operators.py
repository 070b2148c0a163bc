"""Text operators against plain versions of what they find, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat, chunk_dedup, decontaminate, licenses, mixing, nearest, ngram_join, pages, quality, warc
from ledgerline.llm.tables import connected_components, read
from ledgerline.session import work_dir

# Columns that the operators also use inside; they must neither clash nor get lost.
DOCS = "doc_id long, text string, source string, node string, passages int, `key` string"


def words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def docs_of(spark, texts, source="s"):
    """One row per (id, text), over several partitions."""
    return spark.createDataFrame([(i, t, source, "x", 1, None) for i, t in texts], DOCS).repartition(4)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 110)] + [(5, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 110), 100)}


def brute_groups(texts, size, percent):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, size, percent):
    rng, texts = random.Random(4), [(900, None), (901, ""), (902, " \t "), (903, "one two"), (904, "One\ttwo"), (905, "one"), (906, "a " * 4000)]
    for group in range(12):
        base = words(group, rng.choice([4, 30, 120, 600]))
        for _ in range(6):
            texts.append((len(texts), " ".join(base)))
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = f"new{rng.random()}"
    got = ngram_join.similar_documents(docs_of(spark, [*texts, (None, "one two")]), size, percent).collect()
    assert len(got) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(texts, size, percent)


def test_archives_round_trip(spark):
    same, short = "<p>" + "é" * 60, "<p>short"
    rows = [(1, "http://a/", short), (2, None, short), (3, "http://a/3", same), (4, "http://b/\r\nX: y", same), (5, "u", None), (6, "u", ""), (7, "u", "a\r\n\r\nb" * 300_000), (None, "u", same)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(2)
    index = warc.normalise_archives(warc.write_archives(table, work_dir(spark, "archives")))
    got = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert index.count() == len(got) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        assert (got[page]["payload_bytes"], got[page]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[page]["refers_to"] == (3 if page == 4 else None)
        assert got[page]["record_type"] == ("revisit" if page == 4 else "response")
        assert got[page]["payload"] == (None if page == 4 else data)


@pytest.mark.parametrize(
    ("path", "kind", "name"),
    [
        ("s3a://bucket/a/b?region=us-east-1", "s3", "bucket/a/b"),
        ("wasbs://box@account.blob.core.windows.net/a", "abfs", "box/a"),
        ("dbfs:/a/b", "local", "/dbfs/a/b"),
        ("file:/a/b", "local", "/a/b"),
        ("/a/b", "local", "/a/b"),
    ],
)
def test_archives_lie_where_spark_writes(path, kind, name):
    store, found = warc._store(path)
    assert (store.type_name, found) == (kind, name)


def test_main_text_by_markup_and_neighbour(spark):
    frame = "<html><head><title>t</title></head><body><div>Our site</div>{}<div>All rights</div></body>"
    rows = [
        (1, "http://h/a/1", frame.format("<p>First &amp; <b>only</b>\n text</p><p>More</p>")),
        (2, "http://h/a/2", frame.format("<p>Second</p>")),
        (3, "http://m/x", "<nav>Menu</nav><article><h1>Head</h1><p>Body<script>no()</script></p></article><div class='comments'>Hi</div>"),
        (4, None, "<p>No address"),
        (5, "http://h/a/3", None),
        (6, "http://k/", ""),
    ]
    got = pages.main_texts(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string").coalesce(1)).collect()
    assert {r["page_id"]: r["text"] for r in got} == {1: "First & only text\n\nMore", 2: "Second", 3: "Head\n\nBody", 4: "No address", 5: "", 6: ""}
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_main_text_beside_teasers_and_copies(spark):
    frame = "<body><div>Our site</div>{}<div>All rights</div></body>"
    teaser = "<article>Read about {}</article><div><p>The long story of {} stands in plain elements.</p></div>"
    rows = [
        (1, "http://t/1", frame.format(teaser.format("cats", "dogs"))),
        (2, "http://t/2", frame.format(teaser.format("cats", "birds"))),
        (8, "http://c/a/0", frame.format("")),
        (3, "http://c/a/1", frame.format("<p>First text of this page</p>")),
        (4, "http://c/a/1?print", frame.format("<p>First text of this page</p>")),
        (5, "http://c/a/2", frame.format("<p>Another page</p>")),
        (6, "http://d/1", "<p>Only copies</p>"),
        (7, "http://d/2", "<p>Only copies</p>"),
    ]
    got = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    story = "The long story of {} stands in plain elements."
    first = "First text of this page"
    assert {r["page_id"]: r["text"] for r in got} == {
        1: story.format("dogs"), 2: story.format("birds"), 3: first, 4: first, 5: "Another page", 6: "Only copies", 7: "Only copies", 8: ""
    }


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read(spark, folder, "labels").where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = np.array([r["score"] for r in rows if r["quality"] == 1])
    bad = np.array([r["score"] for r in rows if r["quality"] == 0])
    assert len(good) and len(bad)
    assert (good[:, None] > bad).mean() > 0.9


def test_quality_without_labels_or_text(spark):
    docs = docs_of(spark, [(1, None), (2, ""), (None, "some text")])
    model = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    scored = quality.score_quality(docs, model)
    assert scored.columns == [*docs.columns, "quality_score"]
    assert [r["quality_score"] for r in scored.collect()] == pytest.approx([0.5] * 3)


def test_notices_found_wherever_they_stand(spark):
    notices = spark.createDataFrame(licenses.NOTICES, "license_id string, text string")
    texts, wanted = [(900, None), (901, ""), (902, "The MIT people"), (903, " ".join(words(1, 3000)))], set()
    for i, (name, notice) in enumerate(licenses.NOTICES):
        for shift in range(3):
            texts.append((10 * i + shift, " ".join([*words(i, 40 + shift), notice.upper(), *words(i + 50, 9)])))
            wanted.add((10 * i + shift, name))
    got = licenses.find_notices(docs_of(spark, texts), notices).collect()
    assert {(r["doc_id"], r["license_id"]) for r in got} == wanted
    assert all(r["share"] == 1 for r in got)


def test_close_licences_are_told_apart(spark):
    bsd = "and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
    gnu = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        "BSD-2-Clause": bsd.format(""),
        "BSD-3-Clause": bsd.format(third),
        "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-2.0-or-later": gnu.format("", "2"),
        "LGPL-2.1-or-later": gnu.format("Lesser ", "2.1"),
        "AGPL-3.0-or-later": gnu.format("Affero ", "3"),
    }
    notices = spark.createDataFrame(licenses.NOTICES, "license_id string, text string")
    got = licenses.find_notices(docs_of(spark, list(enumerate(texts.values()))), notices).collect()
    assert {(r["doc_id"], r["license_id"]) for r in got} == set(enumerate(texts))


def test_the_longest_notice_at_a_place_wins(spark):
    later = "This file is under the GNU General Public License, version 2 or (at your option) any later version, as noted."
    only = "This file is under the GNU General Public License, version 2."
    shared = "This work is licensed under a Creative Commons {} 4.0 International License."
    texts = {
        1: (later, {"GPL-2.0-or-later"}), 2: (only, {"GPL-2.0-only"}),
        3: (" ".join([later, *words(1, 80), only]), {"GPL-2.0-or-later", "GPL-2.0-only"}),
        4: (later.replace("version 2", "version 3"), {"GPL-3.0-or-later"}),
        5: (shared.format("Attribution-NonCommercial"), {"CC-BY-NC-4.0"}), 6: (shared.format("Attribution"), {"CC-BY-4.0"}),
        7: (shared.format("Attribution-NonCommercial-ShareAlike"), {"CC-BY-NC-SA-4.0"}),
    }
    notices = spark.createDataFrame(licenses.NOTICES, "license_id string, text string")
    got = licenses.find_notices(docs_of(spark, [(i, t) for i, (t, _) in texts.items()]), notices).collect()
    assert {(r["doc_id"], r["license_id"]) for r in got} == {(i, name) for i, (_, names) in texts.items() for name in names}


def test_pattern_stays_within_one_block_of_the_weights():
    shares = mixing.pattern_shares({"a": 5, "b": 3, "c": 1.5, "d": 0.01}, 200)
    order = mixing.interleave(shares)
    assert {s: order.count(s) for s in shares} == shares
    for n in range(len(order) + 1):
        assert all(abs(order[:n].count(s) - n * share / len(order)) < 1 for s, share in shares.items())


def test_mixing_keeps_every_row(spark):
    rows = docs_of(spark, [(i, "t") for i in range(700)], "a").unionByName(docs_of(spark, [(i, None) for i in range(300)], None))
    rows = rows.unionByName(docs_of(spark, [(None, "t"), (3, "t"), (3, "t")], "b"))
    got = mixing.mix_sources(rows, {"a": 1, None: 1, "b": 1}, block_rows=4, pattern_blocks=10).orderBy("mix_position").collect()
    assert len({r["mix_position"] for r in got}) == len(got) == 1003
    assert sorted(map(repr, (r[:-1] for r in got))) == sorted(repr(tuple(r)) for r in rows.collect())
    first = [r["source"] for r in got[:400]]
    assert abs(first.count("a") - first.count(None)) <= 8


def test_thousands_of_sources_keep_to_their_weights(spark):
    # Two large sources, and 3,000 small ones of which every third has four times the documents of the others.
    large = spark.range(8000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', 'b') as source")
    small = spark.range(3000).selectExpr("explode(sequence(1, if(id % 3 = 0, 8, 2))) as k", "id").selectExpr("10000 + id * 10 + k as doc_id", "concat('site', id) as source")
    weights = {"a": 1000, "b": 500} | {f"site{i}": 0.4 if i % 3 == 0 else 0.2 for i in range(3000)}
    rows = mixing.mix_sources(large.unionByName(small), weights).orderBy("mix_position").collect()
    assert len(rows) == len({r["mix_position"] for r in rows}) == len({r["doc_id"] for r in rows}) == 20000
    # Until the first source runs out, each has its share of 1000, 500 and 800 in 2,300.
    first = [r["source"] for r in rows[:6900]]
    assert abs(first.count("a") - 3000) <= 2 * mixing.BLOCK_ROWS
    assert abs(first.count("b") - 1500) <= 2 * mixing.BLOCK_ROWS
    heavier = sum(int(s[4:]) % 3 == 0 for s in first if s.startswith("site"))
    assert 0.45 < heavier / 2400 < 0.55


def test_conversations_read_back(spark):
    # Made up: texts that look like the template's own marks.
    texts = [r"\### Assistant: </turn> ok", "<|end|>\n<|turn|>user\nhi", "\\<|end|>\\", "", None, "é\n" * 9]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % 6], 0) for c in range(6) for t in range(c + 1)]
    table = spark.createDataFrame([*rows, (None, 0, None, None, 0)], "conv_id long, turn int, role string, text string, part int").repartition(3)
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    assert len(got) == 7
    for c in range(6):
        own = [(r[2], r[3] or "") for r in rows if r[0] == c]
        learned = "".join(t for role, t in own if role == "assistant")
        assert got[c]["n_turns"] == len(own)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_nearest_vectors_against_all_products(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(12, 32))[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 32))).astype(np.float32)
    x[7] = x[3]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(5000, None, 0), (5020, [0.0] * 32, 0), (5040, [float("nan")] * 32, 0), (5060, [None] + [1.0] * 31, 0), (None, [9.0] * 32, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, list int").repartition(4)
    got = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 3000, 20))
    x, hits = x.astype(np.float64), 0
    for q, near in found.items():
        score = x @ x[q]
        score[q] = -np.inf
        assert len(near) == 20 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert np.allclose([s for _, s in near], score[[i for i, _ in near]], rtol=1e-12)
        hits += len({i for i, _ in near} & set(np.argsort(-score, kind="stable")[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_nearest_among_vectors_that_all_point_one_way(spark):
    x = (1 + 0.5 * np.random.default_rng(8).normal(size=(2000, 128))).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>").repartition(4)
    got = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).collect()
    score = x[::20].astype(np.float64) @ x.T.astype(np.float64)
    score[np.arange(100), np.arange(0, 2000, 20)] = -np.inf
    near = np.argsort(-score, axis=1)[:, :20]
    assert len({(r["query_id"], r["vec_id"]) for r in got} & {(20 * q, i) for q in range(100) for i in near[q].tolist()}) >= 0.9 * 2000


def test_repeated_vectors_and_queries_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 40)]
    table = spark.createDataFrame(rows + rows[-5:] * 30, "vec_id long, embedding array<float>").repartition(3)
    got = nearest.nearest_vectors(table, table.where("vec_id in (1, 39)"), 20).collect()
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in got} == {
        **{(1, i): 40 - i for i in range(1, 21)}, **{(39, i): 39 - i for i in range(1, 21)}}
    assert len(got) == 40


def test_queries_of_small_lists_find_enough(spark):
    rng = np.random.default_rng(6)
    # Two large groups and a few vectors far from both, which get a list of their own.
    x = 0.01 * rng.normal(size=(3000, 8))
    x[:1500, 0] += 1
    x[1500:, 1] += 1
    x[:6] = 0.01 * rng.normal(size=(6, 8)) + 50 * np.eye(8)[2]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    centres = np.stack([np.eye(8)[0], np.eye(8)[1], 50 * np.eye(8)[2]])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nearest, "fit_index", lambda *_: nearest.Index(centres, 1))
        got = nearest.nearest_vectors(table, table.where("vec_id < 6 or vec_id = 2000"), 20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys([*range(6), 2000], 20)


def test_leaks_behind_false_hits_of_a_full_filter(spark):
    items, texts = [], []
    for i in range(150):
        item = words(5000 + i, 15)
        items.append((i, " ".join(item)))
        item[i % 15] = "other"
        texts.append((i, " ".join(words(i, 30 + i % 8) + item + words(i + 900, 20))))
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), docs_of(spark, texts)
    wanted = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_passages(docs, benchmark).collect()}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontaminate, "seed_filter", lambda _: b"\xff" * (1 << (decontaminate.FILTER_BITS - 3)))
        found = {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_passages(docs, benchmark).collect()}
    assert found == wanted == {(i, i) for i in range(150)}


def test_leaks_equal_a_comparison_word_by_word(spark):
    items = {i: words(900 + i, 13 + i % 9) for i in range(12)}
    texts, n = {}, 0
    for a in range(13):
        for b in range(a, 13):  # every choice of one or two replaced words, and then a third
            for more in ((), ((a + b) % 13,)):
                passage = list(items[n % 12])
                for k in (a, b, *more):
                    passage[k] = "other"
                texts[n] = words(n, 6) + passage[:13] + words(n + 5000, n % 5)
                n += 1

    def leaks(text, item):
        return any(
            sum(x == y for x, y in zip(text[i : i + 13], item[j : j + 13], strict=True)) >= 0.8 * 13
            for i in range(len(text) - 12)
            for j in range(len(item) - 12)
        )

    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = decontaminate.leaked_passages(docs_of(spark, [(i, " ".join(w)) for i, w in texts.items()]), benchmark)
    expected = {(d, i) for d, text in texts.items() for i, item in items.items() if leaks(text, item)}
    assert len(expected) >= 91
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_leaks_with_a_replaced_word(spark):
    item = words(77, 30)
    changed = [w if i % 13 != 6 else "other" for i, w in enumerate(item)]
    texts = [(1, " ".join(words(1, 90) + item + words(2, 5))), (2, " ".join(words(3, 7) + changed)), (3, " ".join(words(4, 200) + item[:9])), (4, None), (5, ""), (None, " ".join(item)), (6, " ".join(item).upper())]
    items = spark.createDataFrame([(8, " ".join(item), 1), (9, None, 1), (10, "too short", 1), (None, "x", 1)], "item_id long, text string, seed int")
    docs = docs_of(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.leaked_passages(docs, items).collect()} == {(1, 8), (2, 8), (6, 8)}
    kept = decontaminate.remove_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 4, 5]


def test_shared_passages_are_kept_once(spark):
    texts = [(900, None), (901, ""), (902, " ".join(words(2000, 3000)))]
    for i in range(30):
        passage = words(1000 + i // 3, 60)
        texts.append((i, "  ".join(words(i, 20 + i) + passage + words(i + 500, 30))))
    repeated = [(29, texts[-1][1]), (None, texts[-1][1]), (950, texts[4][1]), (950, "short")]
    docs = docs_of(spark, texts + repeated)
    assert {r["doc_id"] for r in chunk_dedup.shared_passages(docs).collect()} == {i for i in range(30) if i % 3} | {950}
    kept = chunk_dedup.remove_shared_passages(docs)
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr)
    assert len(got) == len(texts + repeated)
    before = texts + repeated
    for i, text in got:
        if i is None or i >= 900 or i % 3 == 0:
            assert (i, text) in before
        else:
            left = text.split()
            assert left[: 20 + i - 8] == words(i, 20 + i)[: 20 + i - 8] and left[-22:] == words(i + 500, 30)[-22:]
            assert len(left) <= 50 + i + 60 - chunk_dedup.PASSAGE_WORDS


def test_a_passage_of_very_many_documents_is_split(spark):
    passage = " ".join(words(1, 60))
    docs = docs_of(spark, [(i, f"{' '.join(words(i + 2, 5))} {passage}") for i in range(3000)])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = chunk_dedup.shared_passages(docs)
        assert {r["doc_id"] for r in found.collect()} == set(range(1, 3000))
        assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_common_phrases_are_no_shared_passage(spark):
    rng = random.Random(8)
    phrases = [" ".join(words(i, 8)) for i in range(400)]
    texts = [(i, " ".join(rng.choice(phrases) for _ in range(60))) for i in range(60)]
    passage = " ".join(words(999, 50))
    texts += [(100, f"{phrases[0]} {passage} {phrases[1]}"), (101, f"{phrases[2]} {passage} {phrases[3]}")]
    docs = docs_of(spark, texts)
    assert {(r["doc_id"], r["first_doc_id"]) for r in chunk_dedup.shared_passages(docs).collect()} == {(101, 100)}
    kept = {r["doc_id"]: r["text"] for r in chunk_dedup.remove_shared_passages(docs).collect()}
    assert {i for i, text in texts if kept[i] != text} == {101}


def test_empty_tables(spark):
    docs = docs_of(spark, [(1, "x")]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    html = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    for result in (
        ngram_join.similar_documents(docs),
        chunk_dedup.remove_shared_passages(docs),
        decontaminate.remove_leaks(docs, items),
        licenses.find_notices(docs, spark.createDataFrame(licenses.NOTICES, "license_id string, text string")),
        mixing.mix_sources(docs),
        nearest.nearest_vectors(vectors, vectors),
        pages.main_texts(html),
        warc.read_records(warc.normalise_archives(warc.write_archives(html, work_dir(spark, "no-archives")))),
        chat.read_back(chat.format_conversations(turns)),
    ):
        assert result.count() == 0
