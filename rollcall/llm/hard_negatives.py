"""Hard negatives by segment summaries: the most similar rows with another label.

A vector is cut into segments, and for each the mean and the deviation (the root of the
summed squared distances to the mean) are stored.  For two segments of ``k`` components

    k * mean * mean'  -  deviation * deviation'  <=  inner product  <=  the same with plus

so the summaries alone bound a score.  Bounds start from one segment over the whole
vector and are refined by halving segments; only what could still be
among the best is scored exactly.

Anchors and rows meet in pairs of blocks of bounded size, whatever their labels.  Each pair
of blocks keeps a few rows per anchor, and the best over all blocks count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.ordering import materialize

# Components in a stored segment; longer segments are joined from these.
SEGMENT = 4
# Anchors and rows in a block, and anchors scored at once.
ANCHOR_BLOCK = 2048
ROW_BLOCK = 8192
TILE = 256
# Whole numbers up to this size stay exact in floating point.
EXACT = float(1 << 53)


def summarised(vectors: DataFrame, vector_id: str, label: str, vector: str, scale: int) -> DataFrame:
    """``(vec_id, label, vector, means, deviations)`` of the rows that can be scored.

    Components become whole numbers of ``1 / scale``, rounded down.  Rows with
    a null label or vector, or with a component that is null or not finite, are left out.
    """

    def summaries(parts):
        for part in parts:
            if not part.num_rows:
                continue
            sizes = part.column(2).value_lengths().to_numpy(zero_copy_only=False)
            matrix = _matrix(part.column(2), -(-max(sizes.max(), 1) // SEGMENT) * SEGMENT)
            cut = matrix.reshape(len(matrix), -1, SEGMENT)
            means = cut.mean(axis=2)
            deviations = np.sqrt(((cut - means[:, :, None]) ** 2).sum(axis=2))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *[pa.array(list(x), pa.list_(pa.float64())) for x in (means, deviations)]],
                ["vec_id", "label", "vector", "means", "deviations"],
            )

    value = F.col("vector")
    finite = ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.select(
            F.col(vector_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector")
        )
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & finite)
        .withColumn("vector", F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("double")))
        .mapInArrow(summaries, _summary_types(vectors.schema[label].dataType.simpleString()))
    )


def _summary_types(label: str) -> str:
    return f"vec_id long, label {label}, vector array<double>, means array<double>, deviations array<double>"


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` numbers per list; shorter lists end in zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return matrix


class Summaries:
    """Vectors of one block, cut into ``segments``, with their summaries at every level."""

    def __init__(self, table: pa.Table, segments: int) -> None:
        columns = {name: table.column(name).combine_chunks() for name in ("vector", "means", "deviations")}
        self.vectors = _matrix(columns["vector"], segments * SEGMENT)
        self.ids, self.labels = (table.column(name).to_numpy() for name in ("vec_id", "label"))
        means, deviations = (_matrix(columns[name], segments) for name in ("means", "deviations"))
        # Weighted means and deviations, from one segment over the whole vector to the stored ones.
        self.levels = [(means * SEGMENT**0.5, deviations)]
        size = SEGMENT
        while means.shape[1] > 1:
            left, right = means[:, ::2], means[:, 1::2]
            squares = deviations[:, ::2] ** 2 + deviations[:, 1::2] ** 2 + size / 2 * (left - right) ** 2
            means, deviations, size = (left + right) / 2, np.sqrt(squares), size * 2
            self.levels.insert(0, (means * size**0.5, deviations))


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, without rounding."""
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if largest < EXACT:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def candidates(
    anchors: Summaries, rows: Summaries, at: np.ndarray, lowest: np.ndarray, highest: np.ndarray, same_label: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, row, score)`` of the pairs with a score from ``lowest`` to ``highest`` of the anchor.

    ``at`` picks the anchors.  A row or an anchor leaves as soon as the bounds
    rule out all its pairs.
    """
    kept = np.arange(len(rows.ids))
    for (means, deviations), (row_means, row_deviations) in zip(anchors.levels, rows.levels):
        centre = means[at] @ row_means[kept].T
        # A little more than the deviations' product, as these sums are rounded.
        radius = deviations[at] @ row_deviations[kept].T
        radius += 1e-9 * (np.abs(centre) + radius) + 1e-6
        possible = (centre + radius >= lowest[:, None]) & (centre - radius <= highest[:, None])
        alive, reached = possible.any(axis=1), possible.any(axis=0)
        at, lowest, highest, kept = at[alive], lowest[alive], highest[alive], kept[reached]
        if not len(at) or not len(kept):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    scores = exact_scores(anchors.vectors[at], rows.vectors[kept])
    fits = (scores >= lowest[:, None]) & (scores <= highest[:, None])
    fits &= (anchors.labels[at][:, None] == rows.labels[kept]) == same_label
    a, r = np.nonzero(fits)
    return at[a], kept[r], scores[a, r]


def _best_first(anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by anchor, falling score and id, and each place's rank in its anchor from 0."""
    order = np.lexsort([ids, -score, anchor])
    ranked = anchor[order]
    heads = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)])
    return order, np.arange(len(ranked)) - np.repeat(heads, np.diff(np.r_[heads, len(ranked)]))


def _in_blocks(
    anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], score: Callable[[pa.Table, pa.Table], pa.Table], types: str
) -> DataFrame:
    """``score`` of every block of anchors with every block of rows."""

    def dealt(table: DataFrame, own: str, other: str, n: int, n_other: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>"))
        )

    # Anchors come from the same table as the rows: new names tell them apart.
    asking = anchors.toDF(*anchors.columns)
    left = dealt(asking, "a", "r", *blocks).groupBy("a", "r")
    right = dealt(rows, "r", "a", *reversed(blocks)).groupBy("a", "r")
    return left.cogroup(right).applyInArrow(score, types)


def _closest(n_positives: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Of two blocks, the best rows with each anchor's label."""

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            anchors, rows = _summaries(left, right)
            for first in range(0, len(anchors.ids), TILE):
                at = np.arange(first, min(first + TILE, len(anchors.ids)))
                lowest = np.full(len(at), -np.inf)
                # A few rows of the same label give each anchor a score to beat.
                for label in np.unique(anchors.labels[at]):
                    mine, near = at[anchors.labels[at] == label], np.flatnonzero(rows.labels == label)[: 8 * n_positives]
                    if len(near) > n_positives:
                        scores = exact_scores(anchors.vectors[mine], rows.vectors[near])
                        scores = np.where(anchors.ids[mine][:, None] == rows.ids[near], np.iinfo(np.int64).min, scores)
                        lowest[mine - first] = np.sort(scores, axis=1)[:, -n_positives]
                a, r, s = candidates(anchors, rows, at, lowest, np.full(len(at), np.inf), True)
                other = anchors.ids[a] != rows.ids[r]
                a, r, s = a[other], r[other], s[other]
                order, rank = _best_first(a, s, rows.ids[r])
                order = order[rank < n_positives]
                found = [np.r_[f, x] for f, x in zip(found, (anchors.ids[a[order]], rows.ids[r[order]], s[order]))]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), found)))

    return score


def _summaries(left: pa.Table, right: pa.Table) -> tuple[Summaries, Summaries]:
    """Both blocks, cut alike into a power of two of segments, the rows in order of id."""
    longest = max(pc.max(pc.list_value_length(t.column("means"))).as_py() for t in (left, right))
    segments = 1 << max(longest - 1, 0).bit_length()
    return Summaries(left, segments), Summaries(right.sort_by("vec_id"), segments)


def _hardest(n_negatives: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Of two blocks, the best rows of other labels in the range of scores that each positive allows."""

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            anchors, rows = _summaries(left, right)
            positives = left.column("positives").to_pylist()
            for first in range(0, len(anchors.ids), TILE):
                at = np.arange(first, min(first + TILE, len(anchors.ids)))
                # Whole scores from ceil(least * p / 100) to floor(most * p / 100).
                ranges = [
                    (i, p["id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100)
                    for i in at.tolist()
                    for p in positives[i]
                ]
                who, ids, own, low, high = (np.array(x, np.int64) for x in zip(*ranges))
                lowest, highest = np.full(len(at), np.inf), np.full(len(at), -np.inf)
                np.minimum.at(lowest, who - first, low)
                np.maximum.at(highest, who - first, high)
                a, r, s = candidates(anchors, rows, at, lowest, highest, False)
                order, _ = _best_first(a, s, rows.ids[r])
                a, r, s = a[order], r[order], s[order]
                starts = np.searchsorted(a, [at, at + 1]).T
                for i, positive, p, l, h in zip(who.tolist(), ids.tolist(), own.tolist(), low.tolist(), high.tolist()):
                    begin, end = starts[i - first]
                    begin += np.searchsorted(-s[begin:end], -h)
                    for k in range(begin, min(begin + n_negatives, end)):
                        if s[k] < l:
                            break
                        found.append((anchors.ids[i], positive, p, rows.ids[r[k]], s[k]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pa.table({n: np.array(c, np.int64) for n, c in zip(names, zip(*found) if found else [[]] * 5)})

    return score


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vector_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    n_positives: int = 5,
    n_negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A row's score is its inner product with the anchor, in whole numbers (see
    :func:`summarised`, which also tells which rows take no part).  An anchor's positives are
    the ``n_positives`` best other rows with its label.  For each of them the best
    ``n_negatives`` rows of other labels follow that score from ``least`` to ``most`` percent
    of the positive.  Equal scores are in order of id.  ``is_anchor`` is a condition on the columns
    of ``vectors``.  Ids must not repeat; a shorter vector counts as ending in zeros, and scores
    must fit in 64 bits.  An anchor without positives or negatives has no row.
    """
    chosen = vectors.where(is_anchor).select(F.col(vector_id).cast("long").alias("vec_id")).dropna()
    rows = materialize(summarised(vectors, vector_id, label, vector, scale))
    anchors = rows.join(chosen, "vec_id", "left_semi")
    blocks = (-(-max(anchors.count(), 1) // ANCHOR_BLOCK), -(-max(rows.count(), 1) // ROW_BLOCK))

    def first(table: DataFrame, keys: list[str], score: str, by: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), by)
        return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = _in_blocks(anchors, rows, blocks, _closest(n_positives), "anchor_id long, positive_id long, positive_score long")
    near = first(near, ["anchor_id"], "positive_score", "positive_id", n_positives)
    positive = F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))
    positives = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(positive).alias("positives"))
    asking = materialize(anchors.join(positives, "vec_id"))
    types = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _in_blocks(asking, rows, blocks, _hardest(n_negatives, least, most), types)
    return first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
