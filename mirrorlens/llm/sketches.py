"""One-permutation MinHash sketches with optimal densification, and their bands.

One hash per element: its leading part names a bin, and each bin keeps its
smallest hash. An empty bin borrows the value of another one, tried in an order
fixed for that bin, so two sets agree in any bin with a probability equal to
their Jaccard similarity, however small the sets are.
"""

from __future__ import annotations

import numpy as np

from mirrorlens.llm.words import mix


def minima(sets: list[np.ndarray], bins: int, seed: int = 7) -> np.ndarray:
    """A ``len(sets) x bins`` array of bin minima; rows of empty sets are zero.

    Each set is a sorted array of distinct 64-bit hashes.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.zeros((len(sets), bins), np.uint64)
    if not sizes.sum():
        return out
    values = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), sizes)
    slot = row * bins + (((values >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))  # sorted, so the smallest of its bin
    filled = np.zeros(len(sets) * bins, bool)
    filled[slot[first]] = True
    out.ravel()[slot[first]] = mix(values[first])
    filled = filled.reshape(out.shape)
    rows, cols = np.nonzero(~filled & (sizes > 0)[:, None])
    rng = np.random.default_rng(seed)
    order = np.argsort(rng.random((bins, bins)), axis=1)  # for each bin, all bins in its own order
    for k in range(bins):
        if not len(rows):
            break
        source = order[cols, k]
        found = filled[rows, source]
        out[rows[found], cols[found]] = out[rows[found], source[found]]
        rows, cols = rows[~found], cols[~found]
    return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` neighbouring bins, as signed integers."""
    bands = sketch.shape[1] // rows
    parts = sketch[:, : bands * rows].reshape(len(sketch), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys ^ parts[:, :, i])
    return keys.view(np.int64)
