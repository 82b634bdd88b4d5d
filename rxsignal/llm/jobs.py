"""Jobs that apply the text operators to whole tables. Each takes (spark, folder) and returns a DataFrame.

The folder holds documents, labels, pages and benchmark as <name>.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsignal.llm.bpe import decode_tokens, encode_texts
from rxsignal.llm.contamination import find_benchmark_passages
from rxsignal.llm.fingerprints import edit_sensitivity
from rxsignal.llm.languages import identify_languages, learn_languages
from rxsignal.llm.neighbours import nearest_by_product
from rxsignal.llm.passages import remove_repeated_passages
from rxsignal.llm.phrases import find_collocations
from rxsignal.llm.quality import SAMPLE, Model, score_quality, train
from rxsignal.llm.similarity import similar_documents
from rxsignal.llm.url_rules import judge_urls, rules_table
from rxsignal.llm.vectors import whole_vectors
from rxsignal.llm.warc import archive_folder, read_archives, write_archives
from rxsignal.llm.wrappers import extract_articles

KEEP_SCORE = 0.3  # documents that score less are of low quality
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn labels.quality from SAMPLE of the labels, chosen by hash, of documents that aren't held out.

    The labels are chosen before their texts are looked up, so no text is shuffled for the join.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE)
    return train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))


def ranks_path() -> str:
    """The rank file of the byte-level BPE vocabulary for many languages, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page's article, from its text, its markup, its address and its site."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    articles = extract_articles(pages.withColumn("declared", declared)).drop("html")
    model = learn_languages(_table(spark, folder, "documents"))
    return identify_languages(articles, model).select("page_id", "url", "declared", "lang", "probability")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's address, by RULES."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules_table(spark, RULES)).drop("url")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which."""
    found = find_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("found_items").cast("long").alias("n_items"),
                        _digest(F.array_join("found_items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 or more words that occur elsewhere."""
    kept = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return kept.select("doc_id", "n_words", "n_removed", _digest(words).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their runs of five words."""
    return similar_documents(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    tokens = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks_path()).drop("text")
    return decode_tokens(tokens, ranks_path()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and list what they hold."""
    pages = _table(spark, folder, "pages")
    records = read_archives(write_archives(pages, archive_folder(pages)), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document's fingerprint tells an edit of its last third from another document."""
    found = edit_sensitivity(_table(spark, folder, "documents"))
    return found.withColumn("edited_sha256", _digest(F.col("edited_text"))).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 1024)
    found = nearest_by_product(vectors, vectors.filter("vec_id % 100 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")
