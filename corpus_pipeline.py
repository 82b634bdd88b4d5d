"""From raw documents to token ids for training a language model.

Each stage takes (spark, docs, folder) and returns what it keeps; its result is written before the next
one reads it. All but the last keep the columns of documents, also those that are named like a result. A null text
counts as empty. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsignal.llm.bpe import encode_texts
from rxsignal.llm.contamination import find_benchmark_passages
from rxsignal.llm.frames import materialize
from rxsignal.llm.jobs import KEEP_SCORE, quality_model, ranks_path
from rxsignal.llm.passages import remove_repeated_passages
from rxsignal.llm.quality import score_quality
from rxsignal.llm.similarity import similar_documents


def beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *results: str) -> DataFrame:
    """Apply an operator that adds the result columns, and return the documents' own columns, also those of such a name."""
    own = {c: f"{c} of the document" if c.lower() in results else c for c in docs.columns}
    return operator(docs.select([F.col(f"`{c}`").alias(name) for c, name in own.items()])).select(
        [F.col(f"`{name}`").alias(c) for c, name in own.items()])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels of these documents, scores low.

    An empty text gets a score like any other.
    """
    model = quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return beside(docs, lambda own: score_quality(own, model).filter(F.col("score") >= KEEP_SCORE), "score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id, and of equal rows one.

    Different texts that share an id stay or go together. Documents without an id or without words stay.
    """
    others = similar_documents(docs).filter("doc_id <> class_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    # Ids normally occur once, so only the few rows of repeated ids are compared by their texts.
    repeated = materialize(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id").coalesce(1), "repeated")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 or more words that occur more than once. Every document stays, if only with an empty text."""
    return beside(docs, lambda own: remove_repeated_passages(own).withColumns(
        {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}), "n_words", "n_removed", "kept_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return beside(docs, lambda own: find_benchmark_passages(own, items).filter("n_hit = 0"), "n_words", "n_hit", "found_items", "hit_words")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document: doc_id, token_ids and n_tokens."""
    return encode_texts(docs.select("doc_id", "text"), ranks_path()).select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "corpus")
    return docs
