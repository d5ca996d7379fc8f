"""Quality scores on made-up texts, good ones and noise."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from mirrorlens.llm import quality

WORDS = "the river runs past an old mill where people grind corn and sell bread to all who come".split()


def _texts(n, seed):
    """Made-up texts: sentences (quality 1), and words with signs, in capitals or repeated (quality 0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randint(20, 80))
        kind = i % 6
        if kind == 0:
            words = [w + rng.choice(["$$$", "%%%", "&&&"]) for w in words]
        elif kind == 1:
            words = [w.upper() + "!!" for w in words]
        elif kind == 2:
            words = words[:1] * 40 + words[:5]
        rows.append((seed * 10_000 + i, " ".join(words).capitalize() if kind != 1 else " ".join(words), int(kind > 2)))
    return rows


def _scores(spark, texts, model):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r["s"] for r in rows.select("id", quality.quality_score(F.col("text"), model).alias("s")).orderBy("id").collect()]


def _fit(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return quality.fit_quality(table.select("doc_id", "text", F.lit("x").alias("quality")), table.select("doc_id", "quality"))


def test_held_out_texts_are_told_apart(spark):
    model = _fit(spark, _texts(600, 1) + [(None, "no id", 1), (7, None, 1), (8, "no label", None)])
    new = _texts(300, 2)
    scores = _scores(spark, [t for _, t, _ in new], model)
    assert sum((s >= 0.3) == q for s, (_, _, q) in zip(scores, new, strict=True)) >= 0.98 * len(new)
    assert all(0 <= s <= 1 for s in scores)


def test_votes_equal_a_plain_loop(spark):
    model = _fit(spark, _texts(200, 3))
    vectors = model.vectors[:20] + 0.01
    for vector, vote in zip(vectors, quality._votes(vectors, model), strict=True):
        near = sorted(((float(vector @ v), label) for v, label in zip(model.vectors, model.labels, strict=True)), reverse=True)[:15]
        assert abs(vote - sum(s * label for s, label in near) / sum(s for s, _ in near)) < 0.05  # equal cosines may change places


def test_odd_texts_have_a_score(spark):
    model = _fit(spark, _texts(100, 4))
    mean = model.labels.mean()
    scores = _scores(spark, [None, "", " \n ", "the " * 400_000], model)
    assert scores[:3] == [mean] * 3 and scores[3] < 0.3


def test_without_labels_nothing_is_known(spark):
    assert _scores(spark, ["some text", None], _fit(spark, [])) == [0.5, 0.5]
