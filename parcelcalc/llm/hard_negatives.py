"""Hard negatives: vectors of another label that are near an anchor, though not as near as its positives.

Anchors meet the other vectors in blocks.  A block keeps one sorted list of its vectors for
every dimension.  For an anchor all lists are read at once, from the end that gives its sign
the larger products (Fagin's threshold algorithm): each vector met for the first time is
scored in full, and the products at the places reached bound the scores of all vectors not
met yet.  Reading stops once that bound is below the last score still wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors and anchors of a block.
BLOCK, ANCHORS = 16384, 2048
#: Places that are read from every list at first; each further step reads as many as all before.
FIRST_PLACES = 64


class SortedLists:
    """Whole-number vectors with an ascending list of them for every dimension."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.order = np.argsort(values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, axis=0)

    def scores(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of vectors, among them the ``wanted`` best ones of every window.

        A window (low, high) holds the scores s with low <= 100 * s <= high.
        """
        count = len(self.values)
        columns = np.flatnonzero(anchor) if anchor.any() else np.arange(1)
        weights, falling = anchor[columns], anchor[columns] > 0
        met, scores = np.zeros(count, bool), np.zeros(count, self.values.dtype if self.values.dtype == object else np.float64)
        read, upto = 0, min(FIRST_PLACES, count)
        while True:
            places = np.arange(read, upto)[:, None]
            places = np.where(falling, count - 1 - places, places)
            now = met.copy()
            now[self.order[places, columns]] = True
            new = np.flatnonzero(now & ~met & allowed)
            met = now
            scores[new] = self.values[new] @ anchor
            if upto == count or met.all():
                break
            bound = (weights * self.sorted[places[-1], columns]).sum()
            found = scores[met & allowed]
            if all(100 * bound < low or self._enough(found, low, high, wanted, bound) for low, high in windows):
                break
            read, upto = upto, min(2 * upto, count)
        found = np.flatnonzero(met & allowed)
        return found, scores[found]

    @staticmethod
    def _enough(scores: np.ndarray, low: float, high: float, wanted: int, bound: float) -> bool:
        inside = scores[(100 * scores >= low) & (100 * scores <= high)]
        return len(inside) >= wanted and bound < np.partition(inside, -wanted)[-wanted]


def whole_numbers(table: pa.Table) -> np.ndarray:
    """Components as floor(256 * x), one row for each vector."""
    return np.floor(256 * table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(table.num_rows, -1)


def _exact(*parts: np.ndarray) -> list[np.ndarray]:
    """The arrays in the fastest kind of number in which sums of their products are exact."""
    largest = max(1.0, *(float(np.abs(p).max(initial=0)) for p in parts))
    bound = largest**2 * parts[0].shape[1]
    if bound < 2**53 / 100:
        return [p.astype(np.float32 if bound < 2**24 else np.float64) for p in parts]
    return [np.array([[int(x) for x in row] for row in p], object).reshape(p.shape) for p in parts]


def _search(anchors: pa.Table, others: pa.Table, same_label: bool, wanted: int) -> Iterator[list]:
    """Rows (anchor, key of the window, vector, score): the best of this block for every window of every anchor."""
    directions, values = _exact(whole_numbers(anchors), whole_numbers(others))
    lists = SortedLists(values)
    ids, labels = others["vec_id"].to_numpy(), others["label"].to_numpy()
    for row, direction in zip(anchors.select(["vec_id", "label", "windows"]).to_pylist(), directions, strict=True):
        allowed = ((labels == row["label"]) == same_label) & (ids != row["vec_id"])
        # A window without key holds all scores; one with a key lies below the score of that positive.
        windows = [(w["key"], *((30 * w["score"], 90 * w["score"]) if w["key"] is not None else (-np.inf, np.inf))) for w in row["windows"]]
        places, scores = lists.scores(direction, allowed, [w[1:] for w in windows], wanted)
        for key, low, high in windows:
            inside = np.flatnonzero((100 * scores >= low) & (100 * scores <= high))
            if len(inside) > wanted:
                inside = inside[scores[inside] >= np.partition(scores[inside], -wanted)[-wanted]]
            best = inside[np.lexsort((ids[places[inside]], -scores[inside]))][:wanted]
            yield from ([row["vec_id"], key, int(ids[places[i]]), int(scores[i])] for i in best)


def _nearest(anchors: DataFrame, vectors: DataFrame, same_label: bool, wanted: int) -> DataFrame:
    """For every anchor and window the first ``wanted`` vectors: ``anchor_id``, ``key``, ``vec_id``, ``score``, ``rank``.

    ``anchors`` and ``vectors`` are dealt into blocks, and each pair of blocks meets in one task.
    """
    names = ["anchor_id", "key", "vec_id", "score"]

    def meet(a: pa.Table, v: pa.Table) -> pa.Table:
        rows = list(_search(a, v, same_label, wanted)) if a.num_rows and v.num_rows else []
        return pa.table({name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(names)})

    blocks, groups = (frame.count() // size + 1 for frame, size in ((vectors, BLOCK), (anchors, ANCHORS)))
    block, group = (F.pmod(F.xxhash64("vec_id", F.lit("dealt")), F.lit(n)).cast("int") for n in (blocks, groups))
    width = F.size("embedding").alias("width")
    left = anchors.select("*", width, group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = vectors.select("*", width, block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    keys = ["width", "group", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, ", ".join(f"{n} long" for n in names))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= wanted)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10) -> DataFrame:
    """For every anchor and each of its positives the nearest vectors of other labels that are not too near.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  The score of two vectors is the
    product of their components as whole numbers floor(256 * x); equal scores are ordered by
    the smaller ``vec_id``.  The positives are the first others of the anchor's label; a
    negative scores between 30 and 90 per cent of the positive.

    Rows take no part if the id, the label or the vector is NULL or a component is NULL or not
    finite.  Of rows with one id, that with the smallest label and vector counts.  Only vectors
    of equal length are compared.  Anchors without positives, and positives without negatives,
    give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label"), F.col("embedding"))).alias("row"))
        .select("vec_id", "row.label", "row.embedding")
        .checkpoint()
    )
    window = T.ArrayType(T.StructType([T.StructField("key", T.LongType()), T.StructField("score", T.LongType())]))
    anchors = usable.filter(is_anchor)
    every = F.array(F.struct(F.lit(None).alias("key"), F.lit(None).alias("score"))).cast(window)
    near = _nearest(anchors.withColumn("windows", every), usable, True, positives)
    windows = near.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("vec_id").alias("key"), "score")).alias("windows"))
    wanted = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id").checkpoint()
    scores = wanted.select(F.col("vec_id").alias("anchor_id"), F.inline("windows")).withColumnRenamed("score", "positive_score")
    found = _nearest(wanted, usable, False, negatives)
    return found.join(scores, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
