"""Hard negatives for contrastive training, mined exactly with cover trees.

For an anchor and one of its positives, a hard negative is a vector of another
label that scores almost as high as the positive, but not higher.
"""

from __future__ import annotations

import io
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mirrorlens.llm.tables import staged
from mirrorlens.llm.vectors import search_shards

SHARD_ROWS = 8192
LEAF_ROWS = 128
# Children of a node: enough to halve its covering radius where rows lie in
# groups, and few where all rows are about equally far apart.
CHILDREN = 8
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _net(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres far apart that cover the points within ``radius``, or within the
    least radius that CHILDREN centres reach: (centres, nearest centre and distance of each point)."""
    centres, owner = [0], np.zeros(len(points), np.int64)
    away = np.linalg.norm(points - points[0], axis=1)
    while away.max() > radius and len(centres) < CHILDREN:
        centres.append(int(away.argmax()))
        distance = np.linalg.norm(points - points[centres[-1]], axis=1)
        closer = distance < away
        owner[closer], away[closer] = len(centres) - 1, distance[closer]
    return np.array(centres), owner, away


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row order, nodes, covering radii) of a cover tree over ``points``.

    A node is (centre row, first and end place of its rows in the order, first
    and end number of its children). Its first child keeps its centre. Nodes of few or of
    equal rows are leaves.
    """
    order = np.arange(len(points))
    nodes, radii = [[0, 0, len(points), 0, 0]], [np.linalg.norm(points - points[0], axis=1).max()]
    for i, node in enumerate(nodes):  # grows on the way: level after level
        centre, first, end = node[:3]
        if end - first <= LEAF_ROWS or radii[i] == 0:
            continue
        rows = order[first:end]
        rows = np.concatenate([[centre], rows[rows != centre]])
        centres, owner, away = _net(points[rows], radii[i] / 2)
        order[first:end] = rows[np.argsort(owner, kind="stable")]
        ends = first + np.cumsum(np.bincount(owner))
        node[3:] = len(nodes), len(nodes) + len(centres)
        nodes += [[rows[c], start, end, 0, 0] for c, start, end in zip(centres, [first, *ends[:-1]], ends, strict=True)]
        radii += [away[owner == c].max() for c in range(len(centres))]
    return order, np.array(nodes), np.array(radii)


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """A number type in which all inner products of these whole numbers are exact."""
    longest = [np.sqrt((v.astype(float) ** 2).sum(1).max(initial=0)) for v in (a, b)]
    return float if longest[0] * longest[1] < 2**53 else object  # every partial sum is below the product


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products, cut to what a long holds."""
    found = a @ b.T
    return (np.clip(found, LEAST, MOST) if found.dtype == object else found).astype(np.int64)


def pack_tree(rows: pd.DataFrame) -> bytes:
    """The cover tree of some (vec_id, label, vector) rows as bytes.

    Each vector gets one more component that makes all equally long. Then
    distances and inner products tell each other, so covering radii bound the
    inner products of all rows below a node.
    """
    x = _stacked(rows["vector"])
    lengths = (x.astype(float) ** 2).sum(1)
    points = np.hstack([x.astype(float), np.sqrt(np.maximum(lengths.max() - lengths, 0))[:, None]])
    order, nodes, radii = cover_tree(points)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    nodes[:, 0] = place[nodes[:, 0]]
    small = np.abs(x).max(initial=0) < 2**15
    parts = {"ids": rows["vec_id"].to_numpy()[order], "labels": rows["label"].to_numpy()[order], "x": x[order].astype(np.int16 if small else np.int64)}
    packed = io.BytesIO()
    np.savez(packed, nodes=nodes, radii=radii, length=lengths.max(), **parts)
    return packed.getvalue()


def _stacked(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of one array; shorter ones end in zeros."""
    width = max(width, vectors.map(len).max())
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def search_tree(
    packed: bytes, asker: np.ndarray, labels: np.ndarray, q: np.ndarray, same: bool, least: np.ndarray, most: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores), each queries x k: the best rows whose score lies from ``least`` to ``most``.

    Only rows of the query's label (``same``) or of other labels count, and
    never its own id; where there are fewer than ``k``, the score is LEAST.
    The covering radii bound the scores below each node, from the root down, so
    that a query passes over all nodes outside its window. It opens the leaves
    left in order of their bounds, in growing batches, and skips those that
    cannot beat its k-th result so far.
    """
    tree = np.load(io.BytesIO(packed))
    ids, kinds, x, nodes, radii = (tree[n] for n in ("ids", "labels", "x", "nodes", "radii"))
    width = max(x.shape[1], q.shape[1])
    kind = exact_type(x, q)
    x, q = (np.pad(v.astype(np.int64), ((0, 0), (0, width - v.shape[1]))).astype(kind) for v in (x, q))
    total = ((q.astype(float) ** 2).sum(1) + float(tree["length"]))[:, None]
    slack = 1e-9 * total + 1  # far above rounding errors

    hopes = np.full((len(q), len(nodes)), -np.inf)
    hopes[:, 0] = np.inf
    for n in np.flatnonzero(nodes[:, 4]):
        who, below = np.flatnonzero(hopes[:, n] > -np.inf), slice(*nodes[n, 3:])
        away = np.sqrt(np.maximum(total[who] - 2 * inner_products(q[who], x[nodes[below, 0]]).astype(float), 0))
        high = (total[who] - np.maximum(away - radii[below], 0) ** 2) / 2 + slack[who]
        low = (total[who] - (away + radii[below]) ** 2) / 2 - slack[who]
        inside = (high >= least[who, None]) & (low <= most[who, None])
        hopes[who, below] = np.where(inside, np.minimum(high, hopes[who, n, None]), -np.inf)

    leaves = np.flatnonzero(nodes[:, 4] == 0)
    hopes = hopes[:, leaves]
    turns = np.argsort(-hopes, axis=1, kind="stable")
    best, best_ids = np.full((len(q), k), LEAST), np.full((len(q), k), MOST)
    opened = 0
    while opened < len(leaves):
        batch = turns[:, opened : 2 * opened + 1]
        opened = 2 * opened + 1
        hope = np.take_along_axis(hopes, batch, 1)
        who, turn = np.nonzero((hope > -np.inf) & (hope >= best[:, -1:]))
        leaf = batch[who, turn]
        for n in np.unique(leaf):
            asking = who[leaf == n]
            first, end = nodes[leaves[n], 1:3]
            scores = inner_products(q[asking], x[first:end])
            fits = scores >= np.maximum(best[asking, -1], least[asking])[:, None]
            some = fits.any(1)
            asking, scores, fits = asking[some], scores[some], fits[some]
            fits &= ((kinds[first:end] == labels[asking, None]) == same) & (ids[first:end] != asker[asking, None]) & (scores <= most[asking, None])
            found = np.hstack([best_ids[asking], np.where(fits, ids[first:end], MOST)])
            scores = np.hstack([best[asking], np.where(fits, scores, LEAST)])
            kept = np.lexsort((found, ~scores), axis=1)[:, :k]  # ~ turns the order and cannot overflow
            best[asking], best_ids[asking] = np.take_along_axis(scores, kept, 1), np.take_along_axis(found, kept, 1)
    return best_ids, best


def _search(rows: DataFrame, trees: DataFrame, shards: int, same: bool, k: int, low: int, high: int) -> DataFrame:
    """(anchor_id, positive_score, vec_id, score): results of every shard for each anchor and positive score.

    ``rows`` holds (vec_id, label, vector, positive_scores); an anchor without scores asks once, without a window.
    """

    def search(asked: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(asking):
            return pd.DataFrame({c: [] for c in ("anchor_id", "positive_score", "vec_id", "score")}, dtype="int64")
        times = asking["positive_scores"].map(len).to_numpy()
        anchors, labels, q = (np.repeat(np.asarray(v), times, axis=0) for v in (asking["vec_id"], asking["label"], _stacked(asking["vector"])))
        scores = np.concatenate(asking["positive_scores"].to_list()).astype(np.int64)
        least, most = np.full(len(scores), LEAST), np.full(len(scores), MOST)
        if not same:  # whole numbers of any size, rounded into the window
            least = np.array([min(-(-low * int(s) // 100), MOST) for s in scores], np.int64)
            most = np.array([max(high * int(s) // 100, LEAST) for s in scores], np.int64)
        ids, found = search_tree(asked["tree"].iloc[0], anchors, labels, q, same, least, most, k)
        table = pd.DataFrame({
            "anchor_id": np.repeat(anchors, k), "positive_score": np.repeat(scores, k), "vec_id": ids.ravel(), "score": found.ravel(),
        })
        return table[table["vec_id"] != MOST]

    found = search_shards(trees, shards, rows, search, "anchor_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor.

    ``vectors`` holds (vec_id, embedding, label); anchors are the rows where
    ``is_anchor`` holds. A component x counts as floor(256 * x), and a score is
    the inner product with the anchor. The ``positives`` best other rows of an
    anchor's label are its positives; for each of them come the ``negatives``
    best rows of other labels that score from ``low`` to ``high`` percent of
    it. Ties go to the smaller id; where there are fewer rows, all are taken.

    Rows with a null id or label, or a vector that is null, empty or not
    finite, take no part. Repeated rows count once, and of rows with one id the
    least counts. Shorter vectors end in zeros; scores beyond a long are cut to
    its ends. Without anchors or without other labels there are no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    usable = vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"), is_anchor.alias("anchor")
    )
    unique = usable.groupBy("vec_id").agg(F.min("row").alias("row"), F.bool_or("anchor").alias("anchor"))
    rows = staged(unique.select("vec_id", "row.label", "row.vector", "anchor"), "labelled_vectors")
    shards = ceil(max(rows.count(), 1) / SHARD_ROWS)
    pack = lambda part: pd.DataFrame({"shard": part["shard"].iloc[:1], "tree": [pack_tree(part)]})
    dealt = rows.drop("anchor").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    trees = staged(dealt.groupBy("shard").applyInPandas(pack, "shard int, tree binary"), "cover_trees")

    anchors = rows.where("anchor").drop("anchor")
    asking = anchors.withColumn("positive_scores", F.array(F.lit(0).cast("long")))
    alike = staged(
        _search(asking, trees, shards, True, positives, low, high).select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        "positives",
    )
    windows = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    unlike = _search(anchors.join(windows, "vec_id"), trees, shards, False, negatives, low, high)
    return alike.join(unlike, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
