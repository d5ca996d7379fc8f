"""Quality scores by the labels of the most similar texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.llm.tables import small_table, staged
from mirrorlens.llm.words import text_slices, word_hashes, words_of

TRAINING_ROWS = 10_000
TERMS = 1024
DIMENSIONS = 64
NEIGHBOURS = 15
# How much the words of a text count beside their shapes: they tell its topic more than its quality.
WORD_SHARE = 0.05
# Texts whose similarities to all labelled ones are held at once.
BLOCK_ROWS = 512
# What stands for the characters of a word in its shape.
SHAPES = ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"[\p{Lo}\p{Lm}\p{Lt}]+", "o"), (r"\p{N}+", "9"))


@dataclass
class QualityModel:
    """Labelled texts as unit vectors of latent meaning, and how to get a text's vector.

    ``terms`` holds the hashes of the terms that count (sorted), ``loadings``
    their weights in each dimension.
    """

    terms: np.ndarray
    loadings: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, term hash, weighted share of the text's words) of all terms of the texts.

    A word counts as itself, without case and outer signs, and by its shape:
    "Word!!" is also "Aa!!". One more term stands for words that repeat the word before.
    """
    words = words_of(texts, lower=False)
    lengths = np.diff(words.starts)
    owner = np.repeat(np.arange(len(texts)), lengths)
    if not len(owner):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
    shapes = words.distinct
    for pattern, sign in SHAPES:
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    plain = pc.utf8_lower(pc.replace_substring_regex(words.distinct, r"^[^\p{L}]+|[^\p{L}]+$", ""))
    marked = [pc.binary_join_element_wise(mark, v, "") for mark, v in (("shape ", pc.utf8_slice_codeunits(shapes, 0, 16)), ("word ", plain))]
    coded = pa.concat_arrays([*marked, pa.array(["repeated"])]).dictionary_encode()
    codes, size = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    repeated = np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])) + 1
    n = len(words.distinct)
    found = np.concatenate([
        owner * size + codes[words.codes], owner * size + codes[n + words.codes], owner[repeated] * size + codes[-1],
    ])
    pairs, counts = np.unique(found, return_counts=True)
    weight = np.where(pc.starts_with(coded.dictionary, "word ").to_numpy(zero_copy_only=False), WORD_SHARE, 1)
    return pairs // size, word_hashes(coded.dictionary)[pairs % size], weight[pairs % size] * counts / lengths[pairs // size]


def _term_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        owner, terms, shares = _shares(part.column("text"))
        ends = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
        columns = {"terms": pa.array(terms.view(np.int64)), "shares": pa.array(shares)}
        lists = {name: pa.ListArray.from_arrays(ends, values) for name, values in columns.items()}
        yield pa.record_batch({"quality": part.column("quality"), **lists})


def _rows(owner: np.ndarray, terms: np.ndarray, shares: np.ndarray, n: int, known: np.ndarray) -> np.ndarray:
    """One row per text with the root share of each of the ``known`` terms."""
    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    kept = known[place] == terms
    rows = np.zeros((n, len(known)), np.float32)
    rows[owner[kept], place[kept]] = np.sqrt(shares[kept])
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _listed_rows(batch: pa.RecordBatch, known: np.ndarray) -> np.ndarray:
    terms, shares = batch.column("terms"), batch.column("shares")
    owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
    return _rows(owner, terms.flatten().to_numpy().view(np.uint64), shares.flatten().to_numpy(), batch.num_rows, known)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, dimensions: int = DIMENSIONS) -> QualityModel:
    """Latent vectors of labelled texts.

    ``labels`` holds (doc_id, quality). At most about ``max_rows`` labelled
    texts, chosen by a hash of their id, are used. The TERMS most widespread
    terms count, the rarer of them more. The driver receives only these, the
    products of each pair of them, and ``dimensions`` numbers for each text.

    Rows without a text, an id or a label are not used; an id with several
    labels has the least of them. Without labelled texts every score is 0.5.
    """
    known = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = documents.select("doc_id", "text").dropna().join(known, "doc_id").select("quality", "text").dropDuplicates()
    listed = staged(rows.mapInArrow(_term_lists, "quality int, terms array<long>, shares array<double>"), "labelled_terms")
    n = listed.count()
    spread = listed.select(F.explode("terms").alias("term")).groupBy("term").count().orderBy(F.desc("count"), "term")
    top = small_table(spread.limit(TERMS), TERMS)
    if not len(top):
        return QualityModel(np.zeros(0, np.uint64), np.zeros((0, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    hashes = top["term"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    terms, rarity = hashes[order], (1 + np.log(n / top["count"].to_numpy()[order])).astype(np.float32)

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms), len(terms)))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                x = _unit(_listed_rows(batch.slice(start, BLOCK_ROWS), terms) * rarity)
                total += x.T @ x
        yield pa.record_batch({"products": pa.array([total.tobytes()], pa.binary())})

    parts = small_table(listed.coalesce(8).mapInArrow(products, "products binary"), 8)
    _, axes = np.linalg.eigh(sum(np.frombuffer(p).reshape(len(terms), -1) for p in parts["products"]))
    loadings = (axes[:, ::-1][:, :dimensions] * rarity[:, None]).astype(np.float32)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                yield pa.record_batch({"quality": part.column("quality"), "vector": pa.array(list(_unit(_listed_rows(part, terms) @ loadings)))})

    placed = small_table(listed.mapInArrow(place, "quality int, vector array<float>"), 2 * max_rows + 100)
    return QualityModel(terms, loadings, np.stack(placed["vector"]), placed["quality"].to_numpy(float))


def _votes(vectors: np.ndarray, model: QualityModel) -> np.ndarray:
    """Mean label of the most similar labelled texts, each weighted by its cosine."""
    near = np.maximum(vectors @ model.vectors.T, 0)
    if near.shape[1] > NEIGHBOURS:
        best = np.argpartition(near, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS:]
        near, labels = np.take_along_axis(near, best, 1), model.labels[best]
    else:
        labels = np.broadcast_to(model.labels, near.shape)
    weight = near.sum(1)
    return np.where(weight > 0, (near * labels).sum(1) / np.maximum(weight, 1e-12), model.labels.mean())


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of each whole ``text`` between 0 and 1: how good the texts most like it are.

    Every text is compared with all labelled ones. A null or empty text, and
    one without any known term, has the mean label as its score.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in text_slices([pa.record_batch({"text": texts})], "text"):
            if not len(model.terms):
                found.append(np.full(part.num_rows, 0.5))
                continue
            owner, terms, shares = _shares(part.column("text"))
            for start in range(0, part.num_rows, BLOCK_ROWS):
                n = min(BLOCK_ROWS, part.num_rows - start)
                own = slice(*np.searchsorted(owner, [start, start + n]))
                rows = _rows(owner[own] - start, terms[own], shares[own], n, model.terms)
                found.append(np.clip(_votes(_unit(rows @ model.loadings), model), 0, 1))
        return pa.array(np.concatenate(found))

    return score(text)
