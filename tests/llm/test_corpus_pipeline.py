"""The whole corpus pipeline, on a small table with planted rows."""

from __future__ import annotations

import os

import corpus_pipeline
from ledgerline.llm.tables import read


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, sf001, tmp_path):
    documents, labels, benchmark = (read(spark, sf001, name) for name in ("documents", "labels", "benchmark"))
    good = [r["text"] for r in documents.join(labels.where("quality = 1"), "doc_id").orderBy("doc_id").select("text").limit(3).collect()]
    # Made up: good texts with changed words, so that no other document has the planted ones.
    own = [" ".join(f"{w}{k}" if w.isalpha() and len(w) > 6 else w for w in t.split(" ")) for k, t in enumerate(good)]
    item = " ".join(f"q{w}" for w in good[2].split()[:30])
    benchmark = benchmark.unionByName(spark.createDataFrame([(10_000_000, item)], benchmark.schema))
    planted = {
        10_000_001: own[0],
        10_000_002: own[0],  # a copy
        10_000_003: f"{own[1]} {item}",  # a benchmark passage
        10_000_004: None,
        10_000_005: "",
    }
    columns = documents.columns
    row = documents.where("text is not null").first().asDict()
    rows = [tuple((row | {"doc_id": i, "text": t})[c] for c in columns) for i, t in planted.items()]
    documents.unionByName(spark.createDataFrame(rows, documents.schema)).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    labels.write.parquet(os.path.join(tmp_path, "labels.parquet"))
    benchmark.write.parquet(os.path.join(tmp_path, "benchmark.parquet"))

    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*columns, "mix_position"]
    kept = [r["doc_id"] for r in got.select("doc_id").collect()]
    assert len(kept) == len(set(kept))
    assert {i for i in kept if i in planted} - {10_000_004, 10_000_005} == {10_000_001}
    assert len(kept) > documents.count() / 2
    assert got.select("mix_position").distinct().count() == len(kept)
