"""Token ids of all documents, stored as one wavelet matrix per shard.

A shard holds about two million tokens of neighbouring documents. The bits of
its tokens are stored plane by plane, from the highest; after each plane the
tokens are parted by that bit, order kept. With counts of ones before every
512th bit that answers, without unpacking: the token at a place, how often a
token occurs before a place, and where its k-th occurrence is.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mirrorlens.llm.tables import staged
from mirrorlens.llm.words import text_slices, words_of

SHARD_TOKENS = 2_000_000
SHARD = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "matrix": pa.binary(),
    }
)
SHARD_DDL = "part int, number int, n_tokens long, doc_ids array<long>, sizes array<long>, matrix binary"
HEADER = struct.Struct("<4sIQ")  # name, number of planes, number of tokens
NAME = b"WVM1"
STEP = 512
# Distinct words whose ids a process keeps (about 150 MB), the share of unknown
# words from which it starts anew, and how many words are encoded at once.
CACHED_WORDS = 600_000
MOSTLY_NEW = 0.75
GROUP_WORDS = 500
MARK = "\x01"  # parts words that are encoded together


class WaveletMatrix:
    """Token ids as bit planes with rank and select."""

    def __init__(self, planes: np.ndarray, size: int):
        self.planes, self.size = planes, size
        ones = np.bitwise_count(planes.reshape(len(planes), -1, STEP // 8)).sum(axis=2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.zeros = size - self.before[:, -1]

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        depth = max(int(tokens.max(initial=0)).bit_length(), 1)
        planes = np.zeros((depth, (len(tokens) // STEP + 1) * (STEP // 8)), np.uint8)
        tokens = tokens.astype(np.min_scalar_type((1 << depth) - 1))
        for level in range(depth):
            bits = (tokens >> (depth - 1 - level)) & 1 == 1
            packed = np.packbits(bits)
            planes[level, : len(packed)] = packed
            tokens = np.concatenate([tokens[np.flatnonzero(~bits)], tokens[np.flatnonzero(bits)]])
        return cls(planes, len(tokens))

    def to_bytes(self) -> bytes:
        return HEADER.pack(NAME, len(self.planes), self.size) + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        name, depth, size = HEADER.unpack_from(data)
        if name != NAME:
            raise ValueError("not a token shard")
        return cls(np.frombuffer(data, np.uint8, offset=HEADER.size).reshape(depth, -1), size)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block, rest = divmod(end, STEP)
        first = block * (STEP // 8)
        bits = np.unpackbits(self.planes[level, first : first + STEP // 8])[:rest] if rest else ()
        return int(self.before[level, block]) + int(np.sum(bits))

    def _step(self, level: int, place: int, bit: int) -> int:
        ones = self._ones(level, place)
        return int(self.zeros[level]) + ones if bit else place - ones

    def access(self, place: int) -> int:
        """The token at ``place``."""
        token = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, place // 8] >> (7 - place % 8)) & 1
            token, place = token << 1 | bit, self._step(level, place, bit)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie after the last plane."""
        first = 0
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            first, end = self._step(level, first, bit), self._step(level, end, bit)
        return first, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before place ``end`` (in the whole shard by default)."""
        if token < 0 or token >> len(self.planes):
            return 0
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def locate(self, token: int, k: int) -> int:
        """The place of the k-th occurrence of ``token``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError("no such occurrence")
        place = self._range(token, self.size)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            place -= int(self.zeros[level]) if bit else 0
            low, high = 0, self.size  # the bit with ``place`` equal bits before it
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > place else (middle + 1, high)
            place = low
        return place

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        out = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.size).view(bool)
            parted, out, zeros = out, np.empty_like(out), self.zeros[level]
            out[np.flatnonzero(~bits)] = parted[:zeros]
            out[np.flatnonzero(bits)] = parted[zeros:] | out.dtype.type(1 << (len(self.planes) - 1 - level))
        return out.astype(np.uint32)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordIds:
    """Ids of the words met so far, so that a process encodes a repeated word only once.

    Words that find no more room are encoded for the texts at hand alone. Those
    known stay, because the frequent words are among the first to be met; only
    when few words are known any more, as after a change of language, are they
    forgotten.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = _tokenizer(tokenizer)
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.sizes, self.flat = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and the ids of all words in a row.

        Words are encoded as texts of many, with a mark between each two. Where
        there are more marks than that, a word holds one itself; then the
        tokenizer has to say which word an id belongs to, which takes longer.
        """
        sizes, flat = [], []
        for i in range(0, len(words), GROUP_WORDS):  # one at a time: a found token takes over a hundred bytes
            group = words[i : i + GROUP_WORDS]
            found = self.tokenizer.encode_batch_fast([f" {MARK} ".join(group)], add_special_tokens=False)[0]
            ids = np.array(found.ids, np.uint32)
            marks = np.flatnonzero(ids == self.mark)
            if len(marks) == len(group) - 1:
                sizes.append(np.diff(marks, prepend=-1, append=len(ids)) - 1)
                flat.append(np.delete(ids, marks))
            else:
                found = self.tokenizer.encode(group, is_pretokenized=True, add_special_tokens=False)
                sizes.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(group)))
                flat.append(np.array(found.ids, np.uint32))
        return np.concatenate(sizes), np.concatenate(flat)

    def find(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each of these distinct words, an index of the sizes
        that follow, and the ids of all numbered words in a row."""
        numbers = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(numbers < 0)
        full = len(self.places) + len(new) > CACHED_WORDS
        if full and len(new) > MOSTLY_NEW * len(words):
            self.forget()
            new, full = np.arange(len(words)), False
        if not len(new):
            return numbers, self.sizes, self.flat
        unknown = [words[i] for i in new]
        more_sizes, more_ids = self.encode(unknown)
        numbers[new] = np.arange(len(self.sizes), len(self.sizes) + len(new))
        sizes, flat = np.concatenate([self.sizes, more_sizes]), np.concatenate([self.flat, more_ids])
        if not full:
            self.places.update(zip(unknown, numbers[new].tolist(), strict=True))
            self.sizes, self.flat = sizes, flat
        return numbers, sizes, flat


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def token_ids(texts: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and where each text starts (one place more than texts).

    The tokenizer must cut at white space and drop it. Then each distinct word
    needs encoding only once.
    """
    words, known = words_of(texts, lower=False), _word_ids(tokenizer)
    numbers, sizes, flat = known.find(words.distinct.to_pylist())
    numbers = numbers[words.codes]
    n = sizes[numbers]
    ends = np.concatenate([[0], np.cumsum(n)])
    first = (np.cumsum(sizes) - sizes)[numbers]
    return flat[np.repeat(first - ends[:-1], n) + np.arange(ends[-1])], ends[words.starts]


def write_token_archive(documents: DataFrame, tokenizer: str, end_id: int = 1, name: str = "token_archive") -> DataFrame:
    """Encode all texts in ascending doc_id order and store them; return the stored shards.

    ``tokenizer`` is the path of a tokenizers file that cuts at white space and
    drops it, on every executor; ``end_id`` is appended to each document. Each
    row is a shard: its wavelet matrix as bytes, the doc_ids and token counts of
    its documents in order, and its place (part, number in part). The shards
    are written under the shared checkpoint folder by Spark's own writer, so
    they survive lost executors and may lie in any store.

    Null and empty texts are stored as their end id. Repeated ids are stored as
    often as given, documents with a null id first.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        docs, sizes, tokens, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(tokens))
            columns = ([part], [number], [matrix.size], [docs], [sizes], [matrix.to_bytes()])
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, SHARD, strict=True)], SHARD)

        for batch in text_slices(batches, "text", 16 * 1024 * 1024):
            ids, starts = token_ids(batch.column("text"), tokenizer)
            ids = np.insert(ids, starts[1:], end_id)
            starts = starts + np.arange(len(starts))
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                docs.append(doc)
                sizes.append(int(starts[i + 1] - starts[i]))
                tokens.append(ids[starts[i] : starts[i + 1]])
                held += sizes[-1]
                if held >= SHARD_TOKENS:
                    yield shard()
                    number, held = number + 1, 0
                    docs, sizes, tokens = [], [], []
        if docs:
            yield shard()

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return staged(ordered.mapInArrow(encode, SHARD_DDL), name)


def read_token_archive(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, from the stored tokens.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = WaveletMatrix.from_bytes(row["matrix"]).tokens().astype("<u4")
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                sums = [crc32(tokens[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(row["first"] + starts),
                        "n_tokens": pa.array(row["sizes"], pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    # One row for each part, then for each shard of a part: never one for each document.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("n_tokens")
    places = shards.select("part", "number", within.alias("within")).join(parts, "part")
    places = places.select("part", "number", (F.col("earlier") + F.col("within")).alias("first"))
    return (
        shards.join(places, ["part", "number"])
        .select("first", "doc_ids", "sizes", "matrix")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
