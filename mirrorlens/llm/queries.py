"""The operators applied to whole tables, as functions of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlens.llm import block_search, hard_negatives, vector_graph
from mirrorlens.llm import license_scan as licenses
from mirrorlens.llm import near_duplicates as duplicates
from mirrorlens.llm import alignment, language_model, mixing, pieces, pseudonyms, quality, token_archive, toxicity
from mirrorlens.llm.tables import read

# A key for trials; pass a secret one of your own to keep pseudonyms private.
PSEUDONYM_KEY = "mirrorlens"


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column) -> Column:
    """One of five folds (0 to 4), from the id's text alone."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return duplicates.near_duplicates(read(spark, root, "documents"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Usual license notices in every document."""
    return licenses.license_scan(read(spark, root, "documents"), licenses.notices(spark))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced."""
    return pseudonyms.pseudonymise(read(spark, root, "documents"), PSEUDONYM_KEY)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(fold(F.col("doc_id")) != 0))
    scores = documents.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scores.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from learning."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = quality.fit_quality(documents, labels.where(fold(F.col("doc_id")) != 0))
    scores = documents.select("doc_id", quality.quality_score(F.col("text"), model).alias("score"))
    return scores.select(
        "doc_id",
        (fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def subword_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = tokenizer("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(read(spark, root, "documents").select("doc_id", "text"), model)
    decoded = pieces.decode_pieces(encoded, model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "ids", same.alias("lossless"))


def token_archive_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document in a token archive written from all."""
    shards = token_archive.write_token_archive(read(spark, root, "documents"), tokenizer("word_bpe_49k.json"))
    return token_archive.read_token_archive(shards)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    return alignment.align_tokenizers(read(spark, root, "documents"), *files)[0]


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth one, by inner product."""
    return vector_graph.nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def highest_scores(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector."""
    return block_search.exact_search(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, where a seventh of the vectors has the next label.

    The moved labels stand for labelling mistakes, which put near neighbours under different labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read(spark, root, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability of every document in a mix balanced by source, language and topic."""
    text = F.col("text")
    attributes = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.topic(text)}
    mixed = mixing.mix_documents(read(spark, root, "documents"), attributes)
    return mixed.select(
        "doc_id", "source", "lang", mixing.topic(text).alias("topic"),
        F.col("mix_tokens").alias("n_tokens"), F.col("mix_probability").alias("probability"), F.col("mix_kept").alias("kept"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document; a fifth of them is held out from learning."""
    return language_model.language_model_scores(read(spark, root, "documents"), fold(F.col("doc_id")) == 1)
