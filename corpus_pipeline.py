"""Prepare a text collection for training: filter, de-duplicate, protect, balance, encode.

Every stage takes (spark, docs, tables_root) and returns the next one's docs;
``run`` writes each stage's result to the shared checkpoint folder and goes on
from there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlens.llm import mixing, near_duplicates, pieces, pseudonyms, queries, toxicity
from mirrorlens.llm.tables import read, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scored below 0.5 by a model of the labelled ones."""
    model = toxicity.fit_toxicity(docs, read(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def protect(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, personal data replaced by pseudonyms."""
    safe = pseudonyms.pseudonymise(docs, queries.PSEUDONYM_KEY)
    return safe.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def balance(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A sample with balanced sources, languages and topics."""
    attributes = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic(F.col("text"))}
    return mixing.mix_documents(docs, attributes).where("mix_kept").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document left."""
    return pieces.encode_pieces(docs.select("doc_id", "text"), queries.tokenizer("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("personal data", protect),
    ("mixture", balance),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order, applied to the table ``documents``."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
