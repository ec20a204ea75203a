"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it as Parquet
and reads it back as the next stage's documents. All but the last keep the columns of the
documents. The folder also holds the tables ``labels`` and ``benchmark``.

Defined cases: a null text is empty; it is judged like any other by the quality model, is no copy
of anything, is never contaminated, holds no secrets, and is packed as its end token alone.
Repeated rows are judged alike and stay repeated unless they are near copies of each other. An
empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.decontaminate import find_contamination
from tidings.llm.near_duplicates import near_duplicate_groups
from tidings.llm.packing import pack, token_pieces
from tidings.llm.quality import fit_quality, score_quality
from tidings.llm.queries import is_contaminated, table
from tidings.llm.secrets import redact_secrets
from tidings.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model scores below 0.3."""
    score = "_".join([*docs.columns, "score"])
    scored = score_quality(docs, fit_quality(docs, table(spark, folder, "labels")), score=score)
    return scored.where(F.col(score) >= 0.3).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents of which 5% of the words or more are benchmark passages."""
    found = find_contamination(docs, table(spark, folder, "benchmark")).where(is_contaminated()).select("doc_id")
    return docs.join(stored(found, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens.

    ``ids`` holds the tokens of each piece. Those of a sequence, by ``offset``, are one row of training data.
    """
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
