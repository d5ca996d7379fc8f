"""Which tokens of one tokenizer stand for which of another, over whole documents.

Both tokenizers cut a text into bytes in a row, so their tokens can be matched
by place. Where both end a token they agree; between two such cuts their tokens
form a group. Tokens that share bytes are linked, and how widespread a link is
among all documents tells how well an id of one stands for an id of the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mirrorlens.llm.tables import staged
from mirrorlens.llm.words import text_slices

BLOCK_BYTES = 8 * 1024 * 1024
WORDS_AT_ONCE = 1000
# Words that could change their tokens beside others: with white space at an end, or with the sign that B writes for a space.
ALONE = r"^ [\s\v\x{85}\p{Z}]|[\s\v\x{85}\p{Z}]$|▁"
TEXTS_AT_ONCE = 256
# What a block of texts keeps until the counts of its links are known.
BLOCK = pa.schema(
    [("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("digests", pa.list_(pa.string()))]
    + [(name, pa.list_(pa.int32())) for name in ("word_ends", "words", "times", "link_ends", "links")]
)
BLOCK_DDL = "packed binary, pairs array<long>, documents array<long>"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def token_groups(a: np.ndarray, b: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The smallest groups (first and end token of ``a``, of ``b``) between places where both end a token.

    ``a`` and ``b`` hold the places where tokens end, and ``parts`` intervals
    of tokens, in the same form as the groups, whose last tokens end together.
    In each part a common end near the middle is looked up in ``b`` by
    bisection, and both halves are cut further; a part without one is a group.
    All parts take each step at once.
    """
    groups, turn = [], np.zeros(len(parts), np.int64)
    while len(parts):
        first, end, b_first, b_end = parts.T
        done = (turn > end - first) | (b_end - b_first == 1)
        groups.append(parts[done])
        parts, turn = parts[~done], turn[~done]
        first, end, b_first, b_end = parts.T
        # The middle, then by turns the tokens behind and before it.
        i = (first + end) // 2 - 1 + (turn + 1) // 2 * np.where(turn % 2, 1, -1)
        inside = (first <= i) & (i < end - 1)
        i = np.where(inside, i, first)
        j = np.searchsorted(b, a[i])
        found = inside & (b[j] == a[i])
        i, j = i[found] + 1, j[found] + 1
        halves = np.column_stack([first[found], i, b_first[found], j]), np.column_stack([i, end[found], j, b_end[found]])
        parts = np.concatenate([*halves, parts[~found]])
        turn = np.concatenate([np.zeros(2 * len(i), np.int64), turn[~found] + 1])
    groups = np.concatenate(groups) if groups else parts
    return groups[np.argsort(groups[:, 0])]


@dataclass
class Encoded:
    """Token ids of some words in a row, and each word's number of tokens."""

    ids: np.ndarray
    sizes: np.ndarray


class TokenizerPair:
    """A byte-level tokenizer (A) and a sentencepiece one with byte fallback (B), with the bytes of all their ids."""

    def __init__(self, a_file: str, b_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True  # their strings are plain text here
        self.b = SentencePieceProcessor(model_file=b_file)
        # Byte-level vocabularies write printable bytes as themselves, the others as the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [byte for byte in range(256) if byte not in shown]
        byte_of = {chr(c): c for c in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
        tokens = {i: bytes(byte_of.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}
        self.a_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in known]) for known in (self.a_bytes, self.b_bytes))
        # Every id as text with the sign behind it: in a group, and at its end.
        signs = [f"{i}{sign}" for known, last in ((self.a_bytes, "|"), (self.b_bytes, ";")) for i in range(len(known)) for sign in (",", last)]
        self.texts = pa.array(signs)

    def _ids(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of A and of B for texts that start with a space, which B adds itself; None where they do not give back the text."""
        for text in texts:
            x = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
            y = self.b.encode(text[1:])
            same = b"".join([self.a_bytes[i] for i in x]) == b"".join([self.b_bytes[i] for i in y]) == text.encode()
            yield (np.array(x, np.int64), np.array(y, np.int64)) if same else None

    def encode(self, words: pa.Array) -> tuple[np.ndarray, Encoded, Encoded]:
        """(numbers of the words in the order of the results, ids of A, ids of B).

        Words are encoded many at once, in a row; only words with white space
        at an end, and those of a row that is not given back, are encoded
        alone. A word that is not given back then has no tokens.
        """
        single = pc.match_substring_regex(words, ALONE).to_numpy(zero_copy_only=False)
        plain, size = np.flatnonzero(~single), pc.binary_length(words).to_numpy()
        waiting = [plain[i : i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)] + [np.array([i]) for i in np.flatnonzero(single)]
        order, found = [], []
        while waiting:
            texts = ["".join(words.take(pa.array(group)).to_pylist()) for group in waiting]
            again = []
            for group, ids in zip(waiting, self._ids(texts), strict=True):
                if ids is None and len(group) > 1:
                    again += [np.array([i]) for i in group]
                    continue
                order.append(group)
                ends = np.cumsum(size[group])
                for x, sizes in zip(ids or (np.zeros(0, np.int64),) * 2, (self.a_sizes, self.b_sizes), strict=True):
                    found.append((x, np.diff(np.searchsorted(np.cumsum(sizes[x]), ends, side="right"), prepend=0)))
            waiting = again
        a, b = (Encoded(*(np.concatenate(part) for part in zip(*found[k::2], strict=True))) for k in (0, 1))
        return np.concatenate(order), a, b

    def align(self, a: Encoded, b: Encoded) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """(groups as text, linked id pairs in a row, and token, group and link counts) of each word."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a.ids]), np.cumsum(self.b_sizes[b.ids])
        last, b_last = np.cumsum(a.sizes), np.cumsum(b.sizes)
        whole = np.column_stack([last - a.sizes, last, b_last - b.sizes, b_last])[a.sizes > 0]
        first, end, b_first, b_end = token_groups(a_ends, b_ends, whole).T
        # A place where any token ends closes the bytes that one pair of tokens shares.
        places = np.union1d(a_ends, b_ends)
        links = a.ids[np.searchsorted(a_ends, places)] << 32 | b.ids[np.searchsorted(b_ends, places)]
        n_groups = np.diff(np.searchsorted(end, last, side="right"), prepend=0)
        # In the text, the tokens of A stand before those of B in each group.
        signs = np.empty(len(a.ids) + len(b.ids), np.int64)
        closing, b_closing = np.zeros(len(a.ids), np.int64), np.zeros(len(b.ids), np.int64)
        closing[end - 1], b_closing[b_end - 1] = 1, 1
        signs[np.arange(len(a.ids)) + np.repeat(b_first, end - first)] = 2 * a.ids + closing
        signs[np.arange(len(b.ids)) + np.repeat(end, b_end - b_first)] = 2 * (len(self.a_bytes) + b.ids) + b_closing
        texts = _joined(self.texts.take(pa.array(signs)), last + b_last)
        return texts, links, np.column_stack([a.sizes, b.sizes, n_groups, a.sizes + b.sizes - n_groups])


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values up to each end in a row."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def _joined(texts: pa.Array, ends: np.ndarray) -> pa.Array:
    """The texts up to each end in a row, joined."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), texts), "")


@lru_cache(maxsize=1)
def _tokenizers(a_file: str, b_file: str) -> TokenizerPair:
    return TokenizerPair(a_file, b_file)


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Each text behind a space, cut before every single space with a word on both sides.

    No token of either tokenizer reaches over such a place, so that all tokens
    end there and each distinct part needs encoding only once.
    """
    marks = (chr(c) for c in range(0xE000, 0xF8FF))
    mark = next(m for m in marks if not pc.any(pc.match_substring(texts, m)).as_py())
    whole = pc.binary_join_element_wise(" ", texts, "")
    cut = pc.replace_substring(whole, " ", f"{mark} ")
    cut = pc.utf8_slice_codeunits(cut, 1)  # none before the first word
    runs = pc.match_substring_regex(whole, r" (\s|$)")  # spaces beside other white space
    if pc.any(runs).as_py():
        careful = whole.filter(runs)
        for _ in range(2):  # a word of one letter hides the space behind it from the first pass
            careful = pc.replace_substring_regex(careful, rf"([^ {mark}]) (\S)", rf"\1{mark} \2")
        cut = pc.replace_with_mask(cut, runs, careful)
    return pc.split_pattern(cut, mark)


def _spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers first[i], first[i] + 1, ... (n[i] of them) for each i in a row."""
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _align_block(doc_ids: pa.Array, texts: pa.Array, tokenizers: TokenizerPair) -> pa.RecordBatch:
    split = spaced_words(pc.fill_null(texts, ""))
    starts = split.offsets.to_numpy() - split.offsets[0].as_py()
    coded = split.flatten().dictionary_encode()
    order, a, b = tokenizers.encode(coded.dictionary)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    codes = place[coded.indices.to_numpy()]
    groups, links, counts = tokenizers.align(a, b)

    bad = _sums((counts[:, 0] == 0)[codes], starts[1:]) > 0
    total = np.column_stack([_sums(n[codes], starts[1:]) for n in counts.T])
    total[bad] = 0
    digests = []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        ends = starts[start : start + TEXTS_AT_ONCE + 1]
        lines = _joined(groups.take(pa.array(codes[ends[0] : ends[-1]])), ends[1:] - ends[0])
        for wrong, line in zip(bad[start:], lines, strict=False):
            digests.append("" if wrong else sha256(line.as_buffer()[:-1]).hexdigest())
    # Each document's distinct words and how often it has them.
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    good = ~bad[owner]
    held, times = np.unique(owner[good] * len(order) + codes[good], return_counts=True)
    owner, held = held // len(order), held % len(order)
    # The distinct linked pairs of the block, and how many of its documents hold each.
    pairs, link = np.unique(links, return_inverse=True)
    n_links = counts[:, 3]
    link_ends = np.cumsum(n_links)
    word_ends = np.searchsorted(owner, np.arange(len(texts)), side="right")
    documents = np.zeros(len(pairs), np.int64)
    for start in range(0, len(texts) if len(pairs) else 0, TEXTS_AT_ONCE):
        part = slice(*np.searchsorted(owner, [start, start + TEXTS_AT_ONCE]))
        n = n_links[held[part]]
        met = np.repeat((owner[part] - start) * len(pairs), n) + link[_spread((link_ends - n_links)[held[part]], n)]
        met.sort()
        documents += np.bincount(met[np.flatnonzero(np.diff(met, prepend=-1))] % len(pairs), minlength=len(pairs))
    columns = {
        "doc_ids": doc_ids.to_pylist(), "sizes": total.ravel(), "digests": digests,
        "word_ends": word_ends, "words": held, "times": times, "link_ends": link_ends, "links": link,
    }
    packed = pa.BufferOutputStream()
    batch = pa.record_batch([pa.array([columns[f.name]], f.type) for f in BLOCK], schema=BLOCK)
    with pa.ipc.new_stream(packed, BLOCK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return pa.record_batch({
        "packed": pa.array([packed.getvalue().to_pybytes()], pa.binary()),
        "pairs": pa.array([pairs], pa.list_(pa.int64())), "documents": pa.array([documents], pa.list_(pa.int64())),
    })


def _score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Documents of a block with the counts of their links; ``counts`` holds (place, n, best) of its pairs.

    Pairs that only texts without tokens have are missing from ``counts``.
    """
    kept = pa.ipc.open_stream(block.column("packed")[0].as_buffer()).read_all()
    lists = {name: kept.column(name).combine_chunks().flatten() for name in BLOCK.names}
    part = {name: values.to_numpy() for name, values in lists.items() if name not in ("doc_ids", "digests")}
    value = np.zeros((part["links"].max(initial=-1) + 1, 2), np.int64)
    value[counts.column("place").to_numpy()] = np.column_stack([counts.column("best").to_numpy(), counts.column("n").to_numpy()])
    per_word = [_sums(v[part["links"]], part["link_ends"]) for v in value.T]
    best, total = (_sums(v[part["words"]] * part["times"], part["word_ends"]) for v in per_word)
    sizes = part["sizes"].reshape(-1, len(COUNTS))
    return pa.table({
        "doc_id": lists["doc_ids"], **{name: sizes[:, i] for i, name in enumerate(COUNTS)},
        "n_best": best, "count_sum": total, "groups_sha256": lists["digests"],
    })


def align_tokenizers(documents: DataFrame, a_file: str, b_file: str) -> tuple[DataFrame, DataFrame]:
    """(documents, links) of two tokenizers over all whole texts.

    ``documents`` holds (doc_id, text). ``a_file`` is a byte-level tokenizers
    file and ``b_file`` a sentencepiece model that adds a space in front; both
    must be on every executor. The space counts for both.

    The second result holds (a_id, b_id, n, best): every linked pair of ids, in
    how many documents it occurs, and whether no other link of ``a_id`` is more
    widespread. The first has for each document its numbers of tokens, groups
    and links, how many links are such best ones, the sum of ``n`` over its
    links, and the SHA-256 of its groups, written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either tokenizer does not give back
    byte for byte, has zeros and an empty hash. Repeated rows count as
    documents of their own, and rows without an id are kept.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(a_file, b_file)
        for part in text_slices(batches, "text", BLOCK_BYTES):
            if part.num_rows:
                yield _align_block(part.column("doc_id"), part.column("text"), tokenizers)
                pa.default_memory_pool().release_unused()

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCK_DDL)
    blocks = staged(rows.withColumn("block", F.monotonically_increasing_id()), "aligned_blocks")
    met = blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("met"))
    totals = met.groupBy(F.col("met.pairs").alias("pair")).agg(F.sum("met.documents").alias("n")).where("n > 0")
    of_a = Window.partitionBy(F.shiftright("pair", 32))  # at most as many rows as B has ids
    counts = staged(totals.withColumn("best", (F.col("n") == F.max("n").over(of_a)).cast("int")), "link_counts")
    wanted = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
    wanted = wanted.select(F.col("block").alias("of_block"), "place", "n", "best")
    scored = blocks.select("block", "packed").groupBy("block").cogroup(wanted.groupBy("of_block")).applyInArrow(_score_block, RESULT)
    links = counts.select(
        F.shiftright("pair", 32).cast("int").alias("a_id"), F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b_id"),
        "n", (F.col("best") == 1).alias("best"),
    )
    return scored, links
