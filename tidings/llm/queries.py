"""Ready-made runs of the operators over a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.decontaminate import find_contamination
from tidings.llm.languages import fit_languages, language_of
from tidings.llm.main_text import main_text
from tidings.llm.near_duplicates import near_duplicate_groups
from tidings.llm.packing import pack, token_pieces
from tidings.llm.passages import remove_repeated_passages
from tidings.llm.quality import fit_quality, score_quality
from tidings.llm.samples import in_training_part
from tidings.llm.secrets import BASE_RULES, secret_spans
from tidings.llm.source_mix import mix_sources
from tidings.llm.vector_links import linked_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_contaminated() -> Column:
    """Whether the hit words are 5% of a document's words or more."""
    n_hit = F.expr("aggregate(hit_spans, 0L, (n, s) -> n + s.end - s.start)")
    return (n_hit > 0) & (20 * n_hit >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents held against the benchmark: words, hit words, items found, and whether 5% of the words are hit."""
    found = find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.expr("aggregate(hit_spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the smallest id of their group of near copies, and whether they are the one to keep."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with the number of near copies under their label, their group, and whether they are kept."""
    links = linked_vectors(table(spark, folder, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with how many words repeat 50-word passages of earlier ones, and a digest of what is left."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    n_removed = F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)")
    return kept.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, all spans, and a digest of those of the three base kinds."""
    found = secret_spans(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(r.kind) for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; rows held out from learning are marked."""
    documents = table(spark, folder, "documents")
    found = documents.select("doc_id", language_of(documents, fit_languages(documents)).alias("found"))
    return found.select("doc_id", (~in_training_part("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, and whether it passes at 0.3; rows held out from learning are marked."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, fit_quality(documents, table(spark, folder, "labels")))
    return scored.select("doc_id", (~in_training_part("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(table(spark, folder, "documents"), tokenizer))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(pages).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document, by weights of the sources."""
    return mix_sources(table(spark, folder, "documents"))
