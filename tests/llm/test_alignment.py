"""Tokens of two tokenizers matched word by word, against a plain walk over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest

from mirrorlens.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for the test: odd white space, strings of special tokens, characters of several bytes, signs of the tokenizers.
ODD = [
    None, "", " ", "a", "  two  spaces ", "a b c d", "tab\tand\n\nlines \n x", " no  break   y", "x  　 y",
    "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "▁", "naïve ½ 🤷🏽‍♀️ 中文字 العربية", "it's we'll 'twas 2024-01-02", "é \x00 \x85 z",
    " private ", "x" * 5000, "中文" * 700, "don't " * 300, " \r\n ", "\x1c a \x1f", "a\x0b b \x0b c",
]


def _walk(texts, tokenizers):
    """(n_a, n_b, links, groups) of each text that both tokenizers give back, else None."""
    found = []
    for text in texts:
        whole = " " + (text or "")
        a, b = tokenizers.a.encode(whole, add_special_tokens=False).ids, tokenizers.b.encode(text or "")
        parts = [tokenizers.a_bytes[i] for i in a], [tokenizers.b_bytes[i] for i in b]
        if not text or any(b"".join(p) != whole.encode() for p in parts):
            found.append(None)
            continue
        ends = [list(accumulate(map(len, p))) for p in parts]
        both, i, j, groups, group, links = set(ends[0]) & set(ends[1]), 0, 0, [], ([a[0]], [b[0]]), [(a[0], b[0])]
        while ends[0][i] < len(whole.encode()) or ends[1][j] < len(whole.encode()):
            at = min(ends[0][i], ends[1][j])
            if at in both:
                groups.append(group)
                group = ([], [])
            next_i, next_j = i + (ends[0][i] == at), j + (ends[1][j] == at)
            group[0].extend(a[i + 1 : next_i + 1])
            group[1].extend(b[j + 1 : next_j + 1])
            i, j = next_i, next_j
            links.append((a[i], b[j]))
        found.append((len(a), len(b), links, [*groups, group]))
    return found


def _expected(texts, tokenizers):
    found = _walk(texts, tokenizers)
    held = Counter(pair for f in found if f for pair in set(f[2]))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    want = []
    for f in found:
        if f is None:
            want.append((0, 0, 0, 0, 0, 0, ""))
            continue
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in f[3])
        best = sum(held[p] == most[p[0]] for p in f[2])
        want.append((f[0], f[1], len(f[3]), len(f[2]), best, sum(held[p] for p in f[2]), sha256(text.encode()).hexdigest()))
    return want, held, most


def test_equals_a_walk_over_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)  # many blocks, so that counts come from all of them
    rng = random.Random(3)
    letters = "abc  é中'.,\n\t ▁9" + "de " * 8
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 300))).replace("▁", "▁" if rng.random() < 0.1 else "") for _ in range(150)]
    texts += texts[-20:]  # repeated texts count as documents of their own
    want, held, most = _expected(texts, alignment.TokenizerPair(*FILES))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    documents, links = alignment.align_tokenizers(rows, *FILES)
    got = {r["doc_id"]: tuple(r)[1:] for r in documents.collect()}
    for i, text in enumerate(texts):
        assert got[i] == want[i], text
    assert sum(w[0] == 0 for w in want) < len(texts) / 2
    assert {tuple(r) for r in links.collect()} == {(*p, n, n == most[p[0]]) for p, n in held.items()}


@pytest.mark.parametrize("seed", range(5))
def test_groups_lie_between_neighbouring_common_ends(seed):
    rng = np.random.default_rng(seed)
    a, b = (np.union1d(rng.choice(400, rng.integers(1, 300), replace=False) + 1, [401]) for _ in range(2))
    cuts = np.intersect1d(a, b)
    i, j = np.searchsorted(a, cuts) + 1, np.searchsorted(b, cuts) + 1
    want = np.column_stack([np.append(0, i[:-1]), i, np.append(0, j[:-1]), j])
    assert alignment.token_groups(a, b, np.array([[0, len(a), 0, len(b)]])).tolist() == want.tolist()


def test_tables_without_texts(spark):
    for rows in ([], [(1, None), (None, "")]):
        documents, links = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *FILES)
        assert {tuple(r) for r in documents.collect()} == {(r[0], 0, 0, 0, 0, 0, 0, "") for r in rows}
        assert links.count() == 0
