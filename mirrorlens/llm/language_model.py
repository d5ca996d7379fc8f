"""Log-likelihood of whole documents under a recurrent language model and under word counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlens.llm import recurrent
from mirrorlens.llm.tables import small_table, staged
from mirrorlens.llm.words import text_slices, word_hashes, words_of

# Frequent words whose counts every task holds (4 MB); all others are joined.
HEAD_WORDS = 262_144
SLICE = 16 * 1024 * 1024
END = np.uint64(1)  # stands for the end of a text among the word hashes
CHUNK = 16_384
# Parts of the training texts learned from before each averaging: all, once.
ROUNDS = ((0, 1), (1, 4), (4, 16))


@dataclass
class Vocabulary:
    """Counts of the frequent words by hash (sorted), their model numbers, and totals over all words."""

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int

    @property
    def end(self) -> int:
        return int(self.numbers[np.searchsorted(self.hashes, END)])


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the texts' words as indexes of them with an end after each text, and the starts."""
    words = words_of(texts)
    hashes = np.append(word_hashes(words.distinct) if len(words.distinct) else np.zeros(0, np.uint64), END)
    codes = np.insert(words.codes.astype(np.int64), words.starts[1:], len(hashes) - 1)
    return hashes, codes, words.starts + np.arange(len(words.starts))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", SLICE):
        hashes, codes, _ = _hashed(part.column("text"))
        yield pa.record_batch({"word": hashes.view(np.int64), "n": np.bincount(codes, minlength=len(hashes))})


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The frequent part of a table (word, n), cut by count so that its size is bounded."""
    total = counts.agg(F.sum("n"), F.count("*")).first()
    level = F.floor(F.log2("n") * 16).cast("int")
    levels = small_table(counts.groupBy(level.alias("level")).count(), 64 * 16 + 1).sort_values("level", ascending=False)
    fits = levels["level"][levels["count"].cumsum() <= HEAD_WORDS]
    frequent = (level >= int(fits.min() if len(fits) else 2**30)) | (F.col("word") == int(END))
    head = small_table(counts.where(frequent), HEAD_WORDS + 1)
    head = head.assign(word=head["word"].to_numpy(np.int64).view(np.uint64)).sort_values(["n", "word"], ascending=[False, True])
    if int(END) not in set(head["word"]):
        head = pd.concat([head, pd.DataFrame({"word": np.array([END]), "n": [0]})])
    # The end always has a number; the others get theirs by frequency.
    order = np.argsort(head["word"].to_numpy() != END, kind="stable")
    numbers = np.empty(len(head), np.int64)
    numbers[order] = np.minimum(np.arange(len(head)), recurrent.RARE)
    head = head.assign(number=numbers).sort_values("word")
    named = head["number"] < recurrent.RARE
    tokens, distinct = int(total[0] or 0), int(total[1])
    return Vocabulary(
        head["word"].to_numpy(np.uint64), head["n"].to_numpy(np.int64), head["number"].to_numpy(), tokens, distinct,
        tokens - int(head["n"][named].sum()), distinct - int((head["n"][named] > 0).sum()),
    )


def _looked_up(v: Vocabulary, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count (-1: not among the frequent words) and model number of each hash."""
    place = np.minimum(np.searchsorted(v.hashes, hashes), len(v.hashes) - 1)
    known = v.hashes[place] == hashes
    return np.where(known, v.counts[place], -1), np.where(known, v.numbers[place], recurrent.RARE)


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def _shaped(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    ends = np.cumsum([w.size for w in like.values()])
    return {k: part.reshape(w.shape).copy() for (k, w), part in zip(like.items(), np.split(flat, ends[:-1]), strict=True)}


def _mean(rows: pd.DataFrame) -> pd.DataFrame:
    weight = rows["weight"].to_numpy()
    values = sum(v * (n / weight.sum()) for v, n in zip(rows["values"], weight, strict=True))
    return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "part": 0, "weight": weight.sum(), "values": [values]})


def train_model(texts: DataFrame, v: Vocabulary, rate: float = 0.1) -> dict[str, np.ndarray]:
    """Network weights learned from every row of ``texts`` (text), once.

    Each task trains a copy on its own texts; the copies' weighted mean starts
    the next round, which takes other texts. Only chunks of weights are
    shuffled, and only their mean reaches the driver.
    """
    counts = np.bincount(v.numbers, v.counts, recurrent.RARE + 1)
    counts[recurrent.RARE] = v.rare_tokens
    weights = recurrent.initial(counts)
    memory = {k: np.full_like(w, 1e-6) for k, w in weights.items()}
    turn = F.pmod(F.xxhash64("text"), F.lit(ROUNDS[-1][1]))
    schema = "chunk int, part int, weight double, values array<float>"
    for first, last in ROUNDS:

        def learn(batches: Iterable[pa.RecordBatch], start: tuple = (weights, memory)) -> Iterator[pa.RecordBatch]:
            weights, memory = ({k: w.copy() for k, w in x.items()} for x in start)
            n = 0
            for part in text_slices(batches, "text", SLICE):
                hashes, codes, starts = _hashed(part.column("text"))
                recurrent.train(weights, memory, _looked_up(v, hashes)[1][codes], starts, v.end, rate)
                n += len(codes)
            if n:
                chunks = np.split(np.concatenate([_flat(weights), _flat(memory)]), range(CHUNK, 2 * _flat(weights).size, CHUNK))
                part = TaskContext.get().partitionId() % 64
                yield pa.record_batch(
                    {
                        "chunk": pa.array(range(len(chunks)), pa.int32()),
                        "part": pa.array([part] * len(chunks), pa.int32()),
                        "weight": pa.array([float(n)] * len(chunks)),
                        "values": pa.array(chunks, pa.list_(pa.float32())),
                    }
                )

        copies = staged(texts.where((turn >= first) & (turn < last)).select("text").mapInArrow(learn, schema), "model_copies")
        means = copies.groupBy("chunk", "part").applyInPandas(_mean, schema).groupBy("chunk").applyInPandas(_mean, schema)
        found = small_table(means, 2 * _flat(weights).size // CHUNK + 1).sort_values("chunk")
        if len(found):
            flat = np.concatenate(found["values"].to_list()).astype(np.float32)
            weights, memory = (_shaped(x, weights) for x in np.split(flat, 2))
    return weights


def language_model_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every document's whole text, from the other documents' words.

    Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are words with A-Z in lower case, then one end for each text.
    ``base_score`` takes each token by its smoothed count in the documents that
    are not held out. ``score`` comes from a recurrent network trained on those
    documents; a word that has no number in the network gets its class's
    probability times its smoothed share of that class, so the probabilities
    of all words add up to one.

    Null and empty texts consist of an end. Repeated rows are scored as often
    as given. Without training documents every token is equally unlikely.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), held_out.alias("held_out")
    )
    learned = rows.where(~F.col("held_out")).select("text")
    counts = staged(learned.mapInArrow(_count, "word long, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    v = vocabulary(counts)
    weights = train_model(learned, v)
    base = np.log10(v.tokens + 0.5 * (v.distinct + 1))
    rare = np.log10(v.rare_tokens + 0.5 * (v.rare_distinct + 1))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in text_slices(batches, "text", SLICE):
            hashes, codes, starts = _hashed(part.column("text"))
            count, number = _looked_up(v, hashes)
            share = np.log10(np.maximum(count, 0) + 0.5)
            known, number = count[codes] >= 0, number[codes]
            model = recurrent.score(weights, number, starts, v.end) / np.log(10)
            model += np.where(number == recurrent.RARE, np.where(known, share[codes], 0) - rare, 0)
            sums = lambda x: np.add.reduceat(x.astype(float), starts[:-1])
            others = np.concatenate([[0], np.cumsum(~known)])[starts]
            yield pa.record_batch(
                {
                    "row": np.arange(row, row + part.num_rows),
                    "doc_id": part.column("doc_id"),
                    "held_out": part.column("held_out"),
                    "n_tokens": np.diff(starts).astype(np.int64),
                    "n_known": sums((count > 0)[codes]).astype(np.int64),
                    "base_score": sums(np.where(known, share[codes], 0) - base),
                    "score": sums(model),
                    "others": pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(hashes.view(np.int64)[codes[~known]])),
                }
            )
            row += part.num_rows

    scored = staged(
        rows.mapInArrow(
            score,
            "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, others array<long>",
        ),
        "scores",
    )
    # The less frequent words' counts come by a join, and their shares are added to both scores.
    others = scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    others = others.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("share"))
    share = F.coalesce("share", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + share).alias("base_score"),
        (F.col("score") + share).alias("score"),
    )
