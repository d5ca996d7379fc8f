"""Vectorised words and word shingles of whole texts, for use inside tasks.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return; upper-case A-Z count as lower case. Everything works on
Arrow arrays, so a batch costs a few passes in native code and Python touches
only distinct words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once in a task; a longer text is handled alone.
SLICE_BYTES = 6 * 1024 * 1024

_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Row slices of the batches holding about ``max_bytes`` of text at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(part)], strict=True):
            yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of some texts: ``codes[starts[i]:starts[i + 1]]`` index ``distinct``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """All words of the texts in order; null texts have none."""
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, offsets = split.flatten(), split.offsets.to_numpy()
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    coded = flat.filter(full).dictionary_encode()
    return Words(coded.indices.to_numpy(), kept[offsets], coded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; distinct inputs stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word, the same in every task."""
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    hashes = word_hashes(words.distinct)[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    n = max(len(hashes) - width + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i : i + n]) * _ODD
        runs ^= runs >> np.uint64(29)
    sets = []
    for a, b in zip(words.starts[:-1], words.starts[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in hashes[a:b]:
                whole = mix((whole ^ h) * _ODD)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
