"""Toxicity scores from a sparse word model that ignores which group a text names."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.llm.words import text_slices, word_hashes, words_of

# Interchangeable names of groups: a text's score should not depend on them.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "foreigners", "natives", "refugees"),
    ("old", "young"),
    ("disabled", "blind", "deaf"),
)
TRAINING_ROWS = 10_000
LEAST_TEXTS = 5
SCREENED_WORDS = 2_000
# Letters of the word beginnings that count besides whole words: they join the
# forms of a word that are too rare to learn one by one.
BEGINNINGS = (4, 6)


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings by hash (sorted), and the bias of a text without any."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def _beginnings(words: pa.Array, letters: int) -> pa.Array:
    """The first ``letters`` of each longer word, marked by a star; empty for others."""
    cut = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, letters), "*", "")
    return pc.if_else(pc.greater(pc.utf8_length(words), letters), cut, "")


def _texts_of_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each distinct word and word beginning of each text.

    Signs around a word are cut off, so "idiot!!" counts as "idiot".
    """
    words = words_of(texts)
    if not len(words.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    clean = pc.utf8_lower(pc.replace_substring_regex(words.distinct, r"^[^\p{L}]+|[^\p{L}]+$", ""))
    coded = pa.concat_arrays([clean, *(_beginnings(clean, n) for n in BEGINNINGS)]).dictionary_encode()
    names, size = coded.dictionary, len(coded.dictionary)
    filled = pc.greater(pc.binary_length(names), 0).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    pairs = []
    for codes in coded.indices.to_numpy().reshape(-1, len(clean)):
        found = codes[words.codes]
        kept = filled[found]
        pairs.append(np.unique(owner[kept] * size + found[kept]))
    pairs = np.unique(np.concatenate(pairs))
    return pairs // size, word_hashes(names)[pairs % size]


def _word_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        owner, hashes = _texts_of_words(part.column("text"))
        ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
        words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
        yield pa.record_batch({"toxic": part.column("toxic"), "words": words})


def _swaps(rows: np.ndarray, cols: np.ndarray, hashes: np.ndarray, groups: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """(old column, new column) for each identity term of a text and each other term of its group."""
    column = {int(h): i for i, h in enumerate(hashes)}
    terms = [[column[int(h)] for h in word_hashes(pa.array(g))] for g in groups]
    swaps = []
    for group in terms:
        for old in group:
            n = np.count_nonzero(cols == old)
            swaps += [(old, new, n) for new in group if new != old and n]
    return np.array(swaps, np.int64).reshape(-1, 3)


def _descend(
    row: np.ndarray,
    col: np.ndarray,
    y: np.ndarray,
    width: int,
    swaps: tuple[np.ndarray, np.ndarray, np.ndarray],
    sparsity: np.ndarray,
    fairness: float,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Word weights and bias, by proximal gradient descent with momentum.

    Text ``row[i]`` holds word ``col[i]``; ``sparsity`` has the penalty of each
    word. The step size fits the longest row and all swaps.
    """
    n, (old, new, times) = len(y), swaps
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    step = 1 / (0.25 * (1 + np.bincount(row, minlength=n).max()) + 4 * fairness * times.sum() / n)
    w, b = np.zeros(width), np.log(rate / (1 - rate))
    ahead, ahead_b, t = w, b, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-ahead_b - np.bincount(row, ahead[col], n))) - y
        gradient = np.bincount(col, error[row], width) / n
        change = 2 * fairness * times / n * (ahead[new] - ahead[old])
        gradient += np.bincount(new, change, width) - np.bincount(old, change, width)
        moved = ahead - step * gradient
        next_w = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
        next_b, next_t = ahead_b - step * error.mean(), (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_b = next_w + (t - 1) / next_t * (next_w - w), next_b + (t - 1) / next_t * (next_b - b)
        w, b, t = next_w, next_b, next_t
    return w, b


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    max_rows: int = TRAINING_ROWS,
    sparsity: float = 2.0,
    fairness: float = 1.0,
) -> ToxicityModel:
    """Logistic regression on words and word beginnings of labelled texts, penalised for unfair scores.

    ``labels`` holds (doc_id, toxic). At most about ``max_rows`` labelled texts,
    chosen by a hash of their id, are used; the rest of the method sees all.
    For every text that names a group, each swap of that term for another of
    ``identity_terms`` should leave the score as it is: ``fairness`` weighs the
    mean squared change. ``sparsity`` keeps chance words of long texts out of the
    model: a word gets a weight only if it tells more than that many standard
    errors of a chance word in as many texts. So rare words, such as those of a
    language with few texts, are held to the same measure as common ones.
    Beginnings of identity terms get no weight.

    Rows without a text, an id or a label are not used; an id with several
    labels counts as toxic if one says so. Without labelled texts every score
    is 0.5.
    """
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = documents.select("doc_id", "text").dropna().join(known, "doc_id").select("toxic", "text")
    rows = rows.dropDuplicates()  # copies of a text would make its chance words look telling
    table = rows.mapInArrow(_word_sets, "toxic int, words array<long>").toArrow().combine_chunks()
    y = table.column("toxic").to_numpy().astype(float)
    if not len(y):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    lists = table.column("words").combine_chunks()
    row = np.repeat(np.arange(len(y)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    hashes, col, count = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True, return_counts=True)

    # Keep the words whose share of toxic texts is least like chance, and all identity terms.
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    distance = np.abs(np.bincount(col, y[row], len(hashes)) - rate * count) / np.sqrt(rate * (1 - rate) * count)
    distance[count < LEAST_TEXTS] = 0
    chosen = hashes[np.argsort(-distance, kind="stable")[:SCREENED_WORDS]]
    terms = pa.array([t for g in identity_terms for t in g], pa.string())
    named = word_hashes(terms) if identity_terms else chosen[:0]
    hidden = [word_hashes(_beginnings(terms, n)) for n in BEGINNINGS if identity_terms]
    chosen = np.setdiff1d(np.concatenate([chosen, named]), np.concatenate([chosen[:0], *hidden]))
    place = np.searchsorted(chosen, hashes[col])
    kept = chosen[np.minimum(place, len(chosen) - 1)] == hashes[col]
    row, col = row[kept], place[kept]
    old, new, times = _swaps(row, col, chosen, identity_terms).T

    # First choose the words, then weigh the chosen ones anew with less shrinkage.
    penalty = sparsity * np.sqrt(rate * (1 - rate) * np.bincount(col, minlength=len(chosen))) / len(y)
    w, b = _descend(row, col, y, len(chosen), (old, new, times), penalty, fairness)
    telling = w[col] != 0
    w, b = _descend(row[telling], col[telling], y, len(chosen), (old, new, times), penalty / 4, fairness)
    return ToxicityModel(chosen[w != 0], w[w != 0], float(b))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole ``text`` between 0 and 1, from its words and nothing else.

    A null or empty text has the score of a text without any telling word.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in text_slices([pa.record_batch({"text": texts})], "text"):
            total = np.zeros(part.num_rows)
            if len(model.hashes):
                owner, hashes = _texts_of_words(part.column("text"))
                place = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
                total = np.bincount(owner, model.weights[place] * (model.hashes[place] == hashes), part.num_rows)
            found.append(1 / (1 + np.exp(-np.clip(total + model.bias, -500, 500))))
        return pa.array(np.concatenate(found))

    return score(text)
