"""Turn raw documents into a training corpus.

Each stage takes the documents that the stage before it kept, and ``run`` applies all of them:
documents of low quality go, one document of each group of near-duplicates stays, passages that
several documents share are kept once, documents with benchmark passages go, and the rest is put in
an order that keeps the sources in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.chunk_dedup import remove_shared_passages
from ledgerline.llm.decontaminate import remove_leaks
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.ngram_join import similar_documents
from ledgerline.llm.quality import fit_quality, score_quality
from ledgerline.llm.tables import read
from ledgerline.session import work_dir

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(f"quality_score >= {LEAST_QUALITY}").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    others = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def keep_passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id also has."""
    return remove_shared_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return remove_leaks(docs, read(spark, sf_dir, "benchmark"))


def order_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the position at which each document goes into training."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate join", keep_one_of_similar),
    ("shared passages", keep_passages_once),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", order_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written as Parquet and read again."""
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
