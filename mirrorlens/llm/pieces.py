"""Subword pieces with seeded merge dropout, on the vocabulary of a SentencePiece BPE model.

Text is cut where no merge can reach across (before spaces, around line breaks)
and each cut is merged by an agenda: the best-scored pair of neighbours first.
A keyed hash of the candidate's place and of the cut's own occurrence decides
whether a merge is skipped, so a word has several segmentations. All decode to
the same text. Cuts of equal length are merged together, one step at a time.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from mirrorlens.llm.words import mix, text_slices

# No piece of the usual models joins a letter or digit to another sign but spaces.
CUTS = re.compile(r" *(?:\w+|[^\w \n]+)|\n| +")
SPACE = "▁"  # stands for a space in the model's pieces
TOGETHER = 32  # longest cuts, in characters, that are merged in arrays
BLOCK_BYTES = 2 * 1024 * 1024  # of text encoded at once
DECODED_ROWS = 500


@dataclass
class Model:
    """A vocabulary. Parts of a text are numbered: a piece by its id, another character by ``size`` + its code point."""

    size: int
    single: np.ndarray  # ids of the 256 single bytes
    content: list[bytes]  # of each id
    characters: np.ndarray  # part number by code point
    pairs: np.ndarray  # sorted (left part, right part) that join, as left << 21 | right
    joined: np.ndarray  # the id that each pair joins to
    scores: np.ndarray  # by id; the last one stands for no id

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair of parts joins to, or -1."""
        wanted = left.astype(np.int64) << 21 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.joined[at], -1)


@lru_cache(maxsize=2)
def _model(path: str) -> Model:
    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    ids, single, content = {}, np.zeros(256, np.int32), []
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            content.append(bytes([int(piece[3:5], 16)]))
            single[content[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i):
            content.append(b"")
        else:
            piece = piece.replace(SPACE, " ")
            ids[piece] = i
            content.append(piece.encode())
    characters = np.arange(size, size + 0x110000, dtype=np.int32)
    for piece, i in ids.items():
        if len(piece) == 1:
            characters[ord(piece)] = i
    part = lambda text: int(characters[ord(text)]) if len(text) == 1 else ids.get(text)
    pairs = {}
    for piece, i in ids.items():
        for k in range(1, len(piece)):
            left, right = part(piece[:k]), part(piece[k:])
            if left is not None and right is not None:
                pairs[left << 21 | right] = i
    keys = np.array(sorted(pairs), np.int64)
    scores = np.array([*(model.get_score(i) for i in range(size)), -np.inf], np.float32)
    return Model(size, single, content, characters, keys, np.array([pairs[k] for k in keys.tolist()], np.int32), scores)


def _skipped(keys: np.ndarray, start: np.ndarray, middle: np.ndarray, stop: np.ndarray, level: int) -> np.ndarray:
    """Whether each candidate merge is skipped, with probability ``level`` / 2**16."""
    place = (start.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ stop.astype(np.uint64)
    return mix(keys + mix(place)) >> np.uint64(48) < level


def merge_together(model: Model, parts: np.ndarray, keys: np.ndarray, level: int) -> np.ndarray:
    """Merged parts of cuts of one length (cuts x characters); -1 where a character was joined to an earlier one.

    Every step performs the best candidate of each cut, the leftmost on ties.
    """
    count, n = parts.shape
    parts = parts.copy()
    end = np.tile(np.arange(1, n + 2), (count, 1))  # of the part that starts here
    before = np.tile(np.arange(-1, n), (count, 1))  # start of the part that ends here
    joined = np.full((count, n), -1, np.int32)  # what the part here and the next one join to
    scores = np.full((count, n), -np.inf, np.float32)

    def propose(rows: np.ndarray, start: np.ndarray, middle: np.ndarray, stop: np.ndarray) -> None:
        found = model.join(parts[rows, start], parts[rows, middle])
        if level:
            found[_skipped(keys[rows], start, middle, stop, level)] = -1
        joined[rows, start] = found
        scores[rows, start] = model.scores[found]

    rows = np.arange(count)
    for i in range(n - 1):
        place = np.full(count, i)
        propose(rows, place, place + 1, place + 2)
    while len(rows):
        start = scores[rows].argmax(axis=1)
        more = scores[rows, start] > -np.inf
        rows, start = rows[more], start[more]
        middle = end[rows, start]
        stop = end[rows, middle]
        parts[rows, start], parts[rows, middle] = joined[rows, start], -1
        end[rows, start], before[rows, stop] = stop, start
        scores[rows, start] = scores[rows, middle] = -np.inf
        first, last = start > 0, stop < n
        propose(rows[first], before[rows[first], start[first]], start[first], stop[first])
        propose(rows[last], start[last], stop[last], end[rows[last], stop[last]])
    return parts


def merge_long(model: Model, parts: np.ndarray, key: int, level: int) -> np.ndarray:
    """The same for one cut of any length, with a heap as agenda."""
    n = len(parts)
    parts, end, before, agenda = parts.tolist(), list(range(1, n + 2)), list(range(-1, n)), []
    places = np.arange(n - 1)
    found = model.join(np.array(parts[:-1]), np.array(parts[1:]))
    found[_skipped(np.full(n - 1, key, np.uint64), places, places + 1, places + 2, level)] = -1
    agenda = [(-float(model.scores[found[i]]), i, i + 1, i + 2, int(found[i])) for i in np.flatnonzero(found >= 0).tolist()]
    heapq.heapify(agenda)
    while agenda:
        _, start, middle, stop, whole = heapq.heappop(agenda)
        if parts[start] < 0 or end[start] != middle or end[middle] != stop:
            continue
        parts[start], parts[middle], end[start], before[stop] = whole, -1, stop, start
        near = [(before[start], start, stop)] if start else []
        near += [(start, stop, end[stop])] if stop < n else []
        if near:
            a, b, c = np.array(near).T
            found = model.join(np.array([parts[i] for i in a]), np.array([parts[i] for i in b]))
            found[_skipped(np.full(len(a), key, np.uint64), a, b, c, level)] = -1
            for place, whole in zip(near, found.tolist(), strict=True):
                if whole >= 0:
                    heapq.heappush(agenda, (-float(model.scores[whole]), *place, whole))
    return np.array(parts, np.int32)


def encode_texts(model: Model, texts: list[str], dropout: float, seed: int) -> pa.Array:
    """Lists of piece ids, one for each text."""
    level = round(dropout * 2**16)
    texts = [" " + text if text else "" for text in texts]
    cuts = [CUTS.findall(text) for text in texts]
    counts = np.array([len(c) for c in cuts], np.int64)
    sizes = np.array([len(cut) for of_text in cuts for cut in of_text], np.int64)
    seeds = np.array([crc32(text.encode(), seed) for text in texts], np.uint64)
    turn = np.arange(len(sizes)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = mix(np.repeat(seeds << np.uint64(32), counts) + turn.astype(np.uint64))
    parts = model.characters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(sizes, kind="stable")
    edges = np.searchsorted(sizes[order], np.arange(2, TOGETHER + 2))
    for n, a, b in zip(range(2, TOGETHER + 1), edges[:-1], edges[1:], strict=True):
        if a < b:
            chosen = order[a:b]
            places = starts[chosen][:, None] + np.arange(n)
            parts[places] = merge_together(model, parts[places], keys[chosen], level)
    for i in order[edges[-1] :].tolist():
        place = slice(starts[i], starts[i] + sizes[i])
        parts[place] = merge_long(model, parts[place], keys[i], level)

    # A character without a piece becomes its bytes.
    width = (parts >= 0).astype(np.int64)
    odd = np.flatnonzero(parts >= model.size)
    spelled = [chr(c).encode() for c in (parts[odd] - model.size).tolist()]
    width[odd] = [len(b) for b in spelled]
    ids = np.repeat(parts, width)
    ids[ids >= model.size] = model.single[np.frombuffer(b"".join(spelled), np.uint8)]
    ends = np.cumsum([len(text) for text in texts])
    offsets = np.concatenate([[0], np.concatenate([[0], np.cumsum(width)])[ends]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))


def _encoder(path: str, dropout: float, seed: int) -> Callable:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, start = _model(path), crc32(b"%d" % seed)
        for part in text_slices(batches, "text", BLOCK_BYTES):
            ids = encode_texts(model, pc.fill_null(part.column("text"), "").to_pylist(), dropout, start)
            yield pa.record_batch([*part.columns, ids], [*part.schema.names, "ids"])

    return encode


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema)


def encode_pieces(documents: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``documents`` with the piece ids of ``text`` in a new column ``ids``.

    ``model`` is the path of a SentencePiece BPE model with byte pieces, on
    every executor. Each candidate merge is dropped with probability
    ``dropout``, anew at every occurrence of a word; 0 gives the model's own
    segmentation. The draws depend on ``seed`` and the text alone, so a rerun
    gives the same ids and another ``seed`` cuts all texts anew.

    A null or empty text has no ids. An existing column ``ids`` is replaced;
    all other columns are kept.
    """
    documents = documents.drop("ids")
    return documents.mapInArrow(_encoder(model, dropout, seed), _fields(documents) + ", ids array<int>")


def decode_ids(content: pa.Array, ids: pa.Array) -> pa.Array:
    """The text of each list of ids; ``content`` holds the bytes of every id."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    joined = content.take(ids.flatten())  # its bytes lie one after another, in order
    places = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :]
    ends = places[np.concatenate([[0], np.cumsum(sizes)])] if len(joined) else np.zeros(len(sizes) + 1, np.int64)
    texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), joined.buffers()[2])
    return pc.utf8_slice_codeunits(texts, 1).cast(pa.string())  # without the space before the text


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for in a new column ``decoded``.

    Exactly the text that was encoded; no ids and null ids give an empty text.
    An existing column ``decoded`` is replaced; all other columns are kept.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = pa.array(_model(model).content, pa.large_binary())
        for whole in batches:
            for i in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(i, DECODED_ROWS)
                texts = decode_ids(content, batch.column("ids"))
                yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, _fields(encoded) + ", decoded string")
