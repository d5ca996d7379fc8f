"""Text operators on small made-up rows, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mirrorlens.llm import (
    language_model,
    license_scan,
    mixing,
    near_duplicates,
    pieces,
    pseudonyms,
    recurrent,
    token_archive,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"
# Made up for the tests: nulls, an empty text, repeated rows and a long text.
ODD = [
    (1, None, None, "s", 0, "x"),
    (2, "", "en", None, 0, "x"),
    (3, "one two", "en", "s", 7, None),
    (3, "one two", "en", "s", 7, None),
    (None, "no id here at all", "en", "s", 17, "x"),
    (4, "word " * 60_000, "en", "s", 300_000, "x"),
]
TOKENIZERS = Path(os.environ.get("TOKENIZER_DIR", "."))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(6):  # families of edited copies around the threshold
        base = [rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(90)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = str(rng.random())
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "", None, "a b", "A\tB", "a b c"]

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(rows).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == component
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_near_duplicates_on_odd_and_empty_tables(odd, none):
    rows = near_duplicates.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    assert all(r["component_id"] == r["doc_id"] for r in rows)
    assert near_duplicates.drop_near_duplicates(odd).count() == len(ODD) - 1
    assert near_duplicates.near_duplicates(none).count() == 0


def test_pseudonyms_keep_formats_and_links(spark, odd):
    card, bad = "4485275742308327", "4485275742308328"  # made-up numbers; the second fails its check
    text = f"a {card} b {bad} c 10.0.0.255 d 2020-02-29 e 2021-02-30 f +1 (017) 555-7713 g x.y@mail.example"
    rows = spark.createDataFrame([(1, text), (2, f"again {card}")], "doc_id long, text string")
    first, second = (r["text"] for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect())
    new = second.split()[1]
    assert new != card and len(new) == 16 and new in first and card not in first
    digits = [int(d) for d in reversed(new)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert bad in first and "2021-02-30" in first and "2020-02-29" not in first
    assert re.search(r"f \+1 \(\d{3}\) \d{3}-\d{4} g \w+@mail\.invalid$", first)
    same = pseudonyms.pseudonymise(odd, "key")
    assert sorted(map(str, same.drop("n_replaced").collect())) == sorted(map(str, odd.collect()))


def test_cards_next_to_other_numbers_are_replaced(spark):
    # Made-up texts around a card number that is published for trials.
    card = "4111 1111 1111 1111"
    joined = card.replace(" ", "")
    texts = [joined, f"{joined} 12/27", f"{card} 123", f"12 {joined}", f"1234 {card} 5678", f"{card} {card}", f"{joined} 10.0.0.1", f"{joined} 2020-02-29"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()]
    new = got[0]
    spaced = " ".join(new[i : i + 4] for i in range(0, 16, 4))
    assert new != joined
    assert got[1:6] == [f"{new} 12/27", f"{spaced} 123", f"12 {new}", f"1234 {spaced} 5678", f"{spaced} {spaced}"]
    assert all(t.startswith(f"{new} ") for t in got[6:]) and "10.0.0.1" not in got[6] and "2020-02-29" not in got[7]


def test_phone_numbers_of_any_grouping_are_replaced(spark):
    # Made-up phone numbers, and numbers that are none.
    phones = ["+33 1 23 45 67 89", "+49 30 1234567", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+4930123456", "(555) 123-4567", "555-123-4567", "555.123.4567", "01 23 45 67 89", "030 1234567", "020 7946 0958"]
    others = ["3.14159", "1234567890", "12 345 678", "2021-02-30", "+1234", "10 000 000"]
    rows = spark.createDataFrame([(i, f"call {p} now") for i, p in enumerate(phones + others)], "doc_id long, text string")
    got = [r["text"][5:-4] for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()]
    shape = lambda x: re.sub(r"\d", "0", x)
    assert [shape(x) for x in got] == [shape(x) for x in phones + others]
    assert all(a != b for a, b in zip(got, phones)) and got[len(phones) :] == others
    assert got[0].startswith("+33 ") and re.sub(r"\D", "", got[5]) == re.sub(r"\D", "", got[6])
    mixed = spark.createDataFrame([(1, "+33 1 23 45 67 89 4111 1111 1111 1111"), (2, "+33 1 23 45 67 89 2020-02-29")], "doc_id long, text string")
    texts = [r["text"] for r in pseudonyms.pseudonymise(mixed, "key").orderBy("doc_id").collect()]
    assert all(t.startswith(got[0] + " ") for t in texts) and "1111" not in texts[0] and "2020-02-29" not in texts[1]


def test_card_numbers_are_permuted(spark):
    numbers = spark.range(3000).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("d"))
    assert numbers.select(pseudonyms._permuted_digits("t", "key", F.col("d"))).distinct().count() == 3000


def test_license_notices_are_found_where_they_stand(spark, odd):
    filler = " ".join(f"w{i}" for i in range(500))
    gpl = license_scan.NOTICES["GPL-or-later"]
    cut = " ".join(gpl.split()[:-3])  # most of the notice
    rows = [(1, f"{filler} {gpl} {filler}"), (2, f"{filler} {cut} {filler}"), (3, " ".join(gpl.split()[:9])), (4, "Released under the MIT License.")]
    found = license_scan.license_scan(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.notices(spark))
    got = {(r["doc_id"], r["license"]): r["percent"] for r in found.collect()}
    assert set(got) == {(1, "GPL-or-later"), (2, "GPL-or-later"), (4, "MIT")}
    assert got[1, "GPL-or-later"] == 100 and 75 <= got[2, "GPL-or-later"] < 100
    assert license_scan.license_scan(odd, license_scan.notices(spark)).count() == 0


def test_licenses_are_found_by_usual_sentences_headers_and_texts(spark):
    lesser = license_scan.NOTICES["LGPL-or-later"]
    texts = {
        "This project is licensed under the MIT License.": {"MIT"},
        f"This library is free software; {lesser}.": {"LGPL-or-later"},
        lesser.replace("Lesser", "Affero"): {"AGPL-or-later"},
        f"{lesser} {'word ' * 60} {license_scan.NOTICES['GPL-or-later']}": {"LGPL-or-later", "GPL-or-later"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
        (Path(license_scan.__file__).parent / "licenses/GPL-3.0-text.txt").read_text(): {"GPL-3.0-text"},
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.license_scan(rows, license_scan.notices(spark)).collect()
    assert [{r["license"] for r in found if r["doc_id"] == i} for i in range(len(texts))] == list(texts.values())


def test_toxicity_is_learned_and_ignores_groups(spark, odd, none):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = [rng.choice("red green blue sun moon tree house river".split()) for _ in range(20)]
        words += ["vile"] * toxic + ["muslims" if toxic or i % 50 == 1 else "christians"]  # a biased sample
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs.where("doc_id < 400"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = docs.where("doc_id >= 400").select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in got)
    group = [("the muslims met",), ("the christians met",)]
    a, b = (r[0] for r in spark.createDataFrame(group, "text string").select(toxicity.toxicity_score(F.col("text"), model)).collect())
    assert a < 0.5 and abs(a - b) < 0.1
    assert odd.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).where("s between 0 and 1").count() == len(ODD)
    assert len(toxicity.fit_toxicity(none, none.selectExpr("doc_id", "1 as toxic")).weights) == 0


def test_toxicity_is_learned_from_rare_words(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(3000):  # made-up words; a toxic text in 200, half of them in a second language
        toxic = i % 200 < 1
        words = [rng.choice("red green blue sun moon tree house river".split()) for _ in range(20)]
        words += [("vile" if i % 400 else f"grausig{rng.choice('abcdefgh')}")] * toxic
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = [("the red sun vile",), ("the red sun grausigst",), ("the red sun",)]
    scores = spark.createDataFrame(new, "text string").select(toxicity.toxicity_score(F.col("text"), model)).collect()
    assert [r[0] >= 0.5 for r in scores] == [True, True, False]


def test_mixture_meets_its_shares(spark, odd):
    rows = spark.range(20_000).selectExpr(
        "id as doc_id", "repeat('w ', 10) as text", "if(id % 10 = 0, 'fr', 'en') as lang", "if(id % 3 = 0, 'a', 'b') as source"
    )
    targets = {
        "lang": spark.createDataFrame([("fr", 0.15), ("en", 0.85)], "lang string, share double"),
        "source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double"),
    }
    mixed = mixing.mix_documents(rows, {"lang": F.col("lang"), "source": F.col("source")}, 0.4, targets=targets)
    kept = mixed.where("mix_kept").selectExpr("avg(if(lang = 'fr', 1, 0))", "avg(if(source = 'a', 1, 0))", "count(*)").first()
    assert np.allclose([kept[0], kept[1], kept[2] / 20_000], [0.15, 0.5, 0.4], atol=0.02)
    assert mixing.mix_documents(odd, {"lang": F.col("lang")}).count() == len(ODD)


def test_pieces_decode_to_the_text(spark, odd):
    model = str(TOKENIZERS / "piece_bpe_32k.model")
    texts = ["", "  two  spaces\n\tand tabs ", "▁ literal mark", "日本語 ünï", "unbelievable internationalisation " * 9]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    for dropout, seed in ((0.0, 0), (0.5, 1), (0.5, 2)):
        back = pieces.decode_pieces(pieces.encode_pieces(rows, model, dropout, seed), model)
        assert back.where("decoded <> coalesce(text, '')").count() == 0
    ids = [pieces.encode_pieces(rows, model, 0.5, s).where("doc_id = 4 and length(text) < 999").first()["ids"] for s in (1, 2, 1)]
    assert ids[0] == ids[2] != ids[1]


def test_words_are_cut_anew_at_every_occurrence(spark):
    model = str(TOKENIZERS / "piece_bpe_32k.model")
    rows = spark.createDataFrame([(i, f"{i} " + "internationalisation " * 200) for i in range(2)], "doc_id long, text string")
    ids = [r["ids"] for r in pieces.encode_pieces(rows, model).orderBy("doc_id").collect()]
    plain = pieces.encode_pieces(rows, model, 0.0).where("doc_id = 0").first()["ids"]
    word = (len(plain) - 2) // 200
    assert ids[0][-100:] != ids[1][-100:] and len(ids[0]) > len(plain)
    assert len({tuple(ids[0][i : i + word]) for i in range(len(ids[0]) - word)}) > 5 * word
    keys, place = np.arange(100_000, dtype=np.uint64), np.zeros(100_000, np.int64)
    assert abs(pieces._skipped(keys, place, place + 1, place + 2, 6554).mean() - 0.1) < 0.005


def test_pieces_without_dropout_are_the_models_own(monkeypatch):
    path = str(TOKENIZERS / "piece_bpe_32k.model")
    rng = random.Random(5)
    signs = "abcdeinorst   ABC019.,;-()\n\té日☃"
    texts = ["", "the internationalisation of unbelievable things", "x" * 500, "na" * 70]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 300))) for _ in range(200)]
    model = pieces._model(path)
    plain = SentencePieceProcessor(model_file=path).encode(texts)
    assert pieces.encode_texts(model, texts, 0.0, 1).to_pylist() == plain
    dropped = pieces.encode_texts(model, texts, 0.3, 1).to_pylist()
    monkeypatch.setattr(pieces, "TOGETHER", 1)  # every cut by the heap
    assert pieces.encode_texts(model, texts, 0.0, 1).to_pylist() == plain
    assert pieces.encode_texts(model, texts, 0.3, 1).to_pylist() == dropped != plain


def test_a_very_long_word_is_cut_in_seconds():
    model = pieces._model(str(TOKENIZERS / "piece_bpe_32k.model"))
    start = time.monotonic()
    assert sum(map(len, pieces.encode_texts(model, ["ration" * 50_000], 0.1, 1).to_pylist())) > 50_000
    assert time.monotonic() - start < 60


def test_wavelet_matrix_answers_without_unpacking():
    tokens = np.random.default_rng(0).integers(0, 300, 3000).astype(np.uint32)
    matrix = token_archive.WaveletMatrix.from_bytes(token_archive.WaveletMatrix.build(tokens).to_bytes())
    places = np.flatnonzero(tokens == tokens[7]).tolist()
    assert (matrix.tokens() == tokens).all() and matrix.access(1234) == tokens[1234]
    assert matrix.count(int(tokens[7])) == len(places)
    assert [matrix.locate(int(tokens[7]), k) for k in range(len(places))] == places
    assert len(token_archive.WaveletMatrix.build(tokens[:0]).tokens()) == 0


def test_token_archive_equals_plain_encoding(odd, none):
    from tokenizers import Tokenizer

    path = str(TOKENIZERS / "word_bpe_49k.json")
    got = token_archive.read_token_archive(token_archive.write_token_archive(odd, path)).orderBy("start").collect()
    plain, start = Tokenizer.from_file(path), 0
    for row, (_, text, *_) in zip(got, sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_archive.read_token_archive(token_archive.write_token_archive(none, path)).count() == 0


def test_known_words_are_not_encoded_again_when_no_more_can_be_kept(monkeypatch):
    monkeypatch.setattr(token_archive, "CACHED_WORDS", 4)
    known, encoded = token_archive.WordIds(str(TOKENIZERS / "word_bpe_49k.json")), []
    encode = known.encode
    monkeypatch.setattr(known, "encode", lambda words: encoded.extend(words) or encode(words))
    for words in (["one", "two", "three"], ["one", "two", "four", "five"], ["three", "two", "one"]):
        known.find(words)
    assert encoded == ["one", "two", "three", "four", "five"]
    known.find(["six", "seven", "eight", "nine"])  # nothing known is of use any more
    assert list(known.places) == ["six", "seven", "eight", "nine"]


def test_words_encoded_together_equal_plain_encoding(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_archive, "GROUP_WORDS", 3)
    path = str(TOKENIZERS / "word_bpe_49k.json")
    # Made up: texts with the mark that parts words, spaces beyond ASCII and accents of their own.
    texts = ["It's 12,5 one", "a\x01b \x01 c", "two\u00a0words \u3000 \u0301e e\u0301 <|endoftext|>", "", None, "one last \x01"]
    ids, starts = token_archive.token_ids(pa.array(texts), path)
    plain = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
        plain.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_a_long_text_does_not_keep_the_network_learning_in_one_lane(monkeypatch):
    starts = np.cumsum([0, 9000, *[40] * 1000])
    words = np.random.default_rng(0).integers(0, recurrent.RARE + 1, starts[-1])
    weights = recurrent.initial(np.bincount(words, minlength=recurrent.RARE + 1))
    seen, windows = [], recurrent.windows

    def watched(*args):
        for places, *others in windows(*args):
            seen.append(places[places >= 0])
            yield places, *others

    monkeypatch.setattr(recurrent, "windows", watched)
    recurrent.train(weights, {k: np.full_like(w, 1e-6) for k, w in weights.items()}, words, starts, 0, 0.1)
    assert np.array_equal(np.sort(np.concatenate(seen)), np.arange(len(words)))
    assert len(seen) < 9000 / recurrent.WINDOW / 4


def test_network_scores_equal_a_plain_walk_over_each_text():
    rng, size = np.random.default_rng(1), recurrent.HIDDEN
    starts = np.cumsum([0, 1200, 1, 70, 3])
    words = rng.integers(0, recurrent.RARE + 1, starts[-1])
    w = {k: x + rng.normal(0, 0.3, x.shape).astype(np.float32) for k, x in recurrent.initial(np.ones(recurrent.RARE + 1)).items()}
    share = lambda logits, i: logits[i] - np.logaddexp.reduce(logits)
    expected = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        h, given = np.zeros(size), 5
        for word in words[a:b]:
            x, back = w["input"][given], h @ w["state"]
            keep, use = np.split(1 / (1 + np.exp(-(x + back)[: 2 * size])), 2)
            new = np.tanh(x[2 * size :] + use * back[2 * size :])
            h, given = keep * h + (1 - keep) * new, word
            group, place = divmod(word, recurrent.SIZE)
            found = share(h @ w["class"] + w["class_bias"], group)
            expected.append(found + (share(h @ w["word"][group] + w["word_bias"][group], place) if word < recurrent.RARE else 0))
    assert np.allclose(recurrent.score(w, words, starts, 5), expected, atol=1e-3)


def test_language_model_beats_word_counts_on_held_out_texts(spark, odd, none):
    rng = random.Random(2)
    order = {w: rng.sample("one two three four five six seven eight".split(), 2) for w in "one two three four five six seven eight".split()}
    rows = []
    for i in range(800):
        words = ["one"]
        for _ in range(60):
            words.append(rng.choice(order[words[-1]]))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = language_model.language_model_scores(docs, F.col("doc_id") % 5 == 1)
    mean = scores.where("held_out").selectExpr("avg(score)", "avg(base_score)").first()
    assert mean[0] > mean[1] + 5
    assert language_model.language_model_scores(odd, F.lit(False)).count() == len(ODD)
    assert language_model.language_model_scores(odd, F.lit(True)).where("n_known = 0").count() == len(ODD)
    assert language_model.language_model_scores(none, F.lit(False)).count() == 0
