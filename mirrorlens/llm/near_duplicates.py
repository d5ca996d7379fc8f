"""Near-duplicate documents: MinHash bands propose links, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.functions.joins import broadcast_if_small
from mirrorlens.llm.components import connected_components
from mirrorlens.llm.sketches import band_keys, minima
from mirrorlens.llm.tables import staged
from mirrorlens.llm.words import shingle_sets, text_slices, words_of

WIDTH = 5
PERCENT = 75
# A pair of similarity 0.75 shares no band once in about 6,000 pairs, one of
# 0.8 once in 300,000; a missed pair usually stays linked through others.
BANDS, ROWS = 32, 5
# Documents of a bucket that one task compares with each other.
BLOCK = 256


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        sets = shingle_sets(words_of(part.column("text")), WIDTH)
        keys = band_keys(minima(sets, BANDS * ROWS), ROWS)
        yield pa.record_batch(
            {
                "doc_id": part.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "content": pa.array([blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                "keys": pa.FixedSizeListArray.from_arrays(keys.ravel(), BANDS).cast(pa.list_(pa.int64())),
            }
        )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        sets = shingle_sets(words_of(part.column("text")), WIDTH)
        shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        yield pa.record_batch({"doc_id": part.column("doc_id"), "shingles": shingles})


def _similar(shared: Column, first: Column, second: Column) -> Column:
    return 100 * shared >= PERCENT * (first + second - shared)


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the two sides of one block pair, one for each document and other component.

    Counts shared shingles of a document with all documents of the other side
    at once, through an index from shingle to documents.
    """
    left, right = rows[rows["asks"]], rows[~rows["asks"]]
    sizes = right["shingles"].str.len().to_numpy()
    values = np.concatenate([*right["shingles"], np.zeros(0, np.int64)])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(right)), sizes)[order]
    ids, components = right["doc_id"].to_numpy(), right["component"].to_numpy()
    found = []
    for doc, component, own in zip(left["doc_id"], left["component"], left["shingles"], strict=True):
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        n = high - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        shared = np.bincount(owner[at], minlength=len(right))
        hit = (100 * shared >= PERCENT * (sizes + len(own) - shared)) & (components != component)
        _, first = np.unique(components[hit], return_index=True)
        found += [(doc, other) for other in ids[hit][first]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _rest(spokes: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) inside buckets that still hold several components.

    In such a bucket only the pairs with the centre have been tested. Every
    document outside the bucket's largest component is compared with all
    others, block against block, so neither a task nor the rows sent grow with
    the pairs of a bucket.
    """
    spokes = spokes.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = spokes.groupBy("key", "component").agg(F.count("*").alias("n"))
    buckets = (
        parts.groupBy("key")
        .agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select(
            "key",
            F.col("top.component").alias("largest"),
            F.ceil((F.col("n") - F.col("top.n")) / BLOCK).cast("int").alias("asking"),
            F.ceil(F.col("n") / BLOCK).cast("int").alias("asked"),
        )
    )
    rows = staged(spokes.join(buckets, "key"), "mixed_buckets")
    place = F.xxhash64("doc_id")
    asks = rows.where("component <> largest").select(
        "key", "doc_id", "component", F.lit(True).alias("asks"),
        F.pmod(place, "asking").cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("asked") - 1)).alias("j"),
    )
    asked = rows.select(
        "key", "doc_id", "component", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.col("asking") - 1)).alias("i"), F.pmod(place, "asked").cast("int").alias("j"),
    )
    return (
        asks.unionByName(asked)
        .join(sets, "doc_id")
        .groupBy("key", "i", "j")
        .applyInPandas(_block_links, "a long, b long")
        .distinct()
    )


def single_rows(documents: DataFrame) -> DataFrame:
    """One row of each doc_id; rows without an id all stay. Only rows that repeat an id are shuffled."""
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = staged(repeated, "repeated")
    if repeated.isEmpty():
        return documents
    single = documents.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return documents.join(broadcast_if_small(repeated), "doc_id", "left_anti").unionByName(single)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents whose sets of distinct 5-word shingles have a Jaccard similarity
    of at least 0.75 are linked; ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks that document.

    * Sets that are equal link their documents without any pair being formed.
    * Of the distinct sets, those sharing a band of a densified
      one-permutation sketch fall into one bucket. Each bucket forms a star:
      its smallest doc_id with every other. Full sets confirm the links.
    * Buckets that still hold several components are compared exactly, in
      blocks (see ``_rest``), so a bucket of any size loses no link.

    A null or empty text has no shingles and links with nothing. Repeated rows
    of a doc_id come back as often as given, with one component. Rows with a
    null doc_id link with nothing and have a null component. Other columns are
    ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = staged(
        documents.mapInArrow(_sketches, "doc_id long, n_shingles long, content binary, keys array<long>"), "sketches"
    )
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    copies = staged(full.groupBy("content").agg(F.min("doc_id").alias("first")), "distinct_sets")
    distinct = full.join(copies, (full["content"] == copies["content"]) & (full["doc_id"] == copies["first"]), "left_semi")
    members = staged(distinct.select("doc_id", "n_shingles", F.explode("keys").alias("key")).distinct(), "bands")
    centres = members.groupBy("key").agg(F.min(F.struct("doc_id", "n_shingles")).alias("first"), F.count("*").alias("n"))
    centres = centres.where("n > 1").select("key", F.col("first.doc_id").alias("centre"), F.col("first.n_shingles").alias("n_centre"))
    spokes = staged(members.join(centres, "key").where("doc_id <> centre"), "spokes")

    # Sets whose sizes differ too much cannot be similar, whatever they share.
    least, most = F.least("n_shingles", "n_centre"), F.greatest("n_shingles", "n_centre")
    pairs = staged(spokes.where(100 * least >= PERCENT * most).select("centre", "doc_id").distinct(), "pairs")
    compared = spokes.select(F.explode(F.array("centre", "doc_id")).alias("doc_id")).distinct()
    texts = documents.join(broadcast_if_small(compared), "doc_id", "left_semi")  # ids, so the texts need no shuffle
    sets = staged(single_rows(texts).mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingle_sets")
    second = sets.toDF("doc_id", "b_set")
    first = sets.toDF("centre", "a_set").join(broadcast_if_small(pairs.select("centre").distinct()), "centre", "left_semi")
    links = staged(
        pairs.join(second, "doc_id")
        .join(first, "centre")
        .where(_similar(F.size(F.array_intersect("a_set", "b_set")), F.size("a_set"), F.size("b_set")))
        .select(F.col("centre").alias("a"), F.col("doc_id").alias("b")),
        "links",
    )
    labels = staged(connected_components(links).toDF("doc_id", "component"), "star_components")
    links = links.unionByName(_rest(spokes.select("key", "doc_id"), labels, sets))
    same = full.join(copies, "content").where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    labels = connected_components(links.unionByName(same)).toDF("doc_id", "component_id")
    return (
        sketches.select("doc_id", "n_shingles")
        .join(labels, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate component, the one with the smallest doc_id.

    Only the ids to drop are joined, so the texts stay where they are. Of rows
    that repeat a doc_id one stays; rows without an id all stay.
    """
    dropped = staged(near_duplicates(documents).where("not kept").select("doc_id").distinct(), "dropped")
    return single_rows(documents.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(documents.columns))
