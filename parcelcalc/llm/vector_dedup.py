"""Near-duplicate vectors by int8 products with error bounds.

Vectors of a label are dealt into tiles, and every pair of tiles meets in one task.
There each vector is quantised to int8.  The length of what quantising loses bounds the
error of every product, so a pair whose quantised product plus bound is below the
threshold cannot be a link; only the others are computed again in double precision.
A task returns counts and a spanning tree of its links, never the pairs themselves, and
exact copies are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcalc.operators.graph import components

TILE_ROWS = 4096
BLOCK_ROWS = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, their scales, and the length of the quantisation error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def links(unit: np.ndarray, rows: slice, columns: slice, threshold: float, quantities: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (row, column) of all pairs with a cosine of at least ``threshold``."""
    codes, scale, lost = quantities
    # Sums of int8 products below 2**24 are exact in single precision, which multiplies fastest.
    kind = np.float32 if codes.shape[1] <= 1040 else np.float64
    near = (codes[rows].astype(kind) @ codes[columns].astype(kind).T) * scale[rows, None] * scale[None, columns]
    bound = lost[rows, None] * (1 + lost[None, columns]) + lost[None, columns] + 1e-5
    i, j = np.nonzero(near + bound >= threshold)
    i, j = i + rows.start, j + columns.start
    true = np.concatenate([np.zeros(0, bool), *(np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold for a, b in _parts(i, j))])
    return i[true], j[true]


def _parts(i: np.ndarray, j: np.ndarray, size: int = 100_000):
    return ((i[k : k + size], j[k : k + size]) for k in range(0, len(i), size))


def tile_links(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the two tiles of a pair, or within a tile paired with itself.

    Returns per linked vector the number of vectors that it links with here, copies
    included, and the smallest vector of its tree of links.
    """
    tile = tile.sort_values(["side", "vec_id"], ignore_index=True)
    vectors = np.stack(tile["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    copies, ids = tile["copies"].to_numpy(), tile["vec_id"].to_numpy()
    split = int((tile["side"] == 0).sum())
    alone = tile["a"].iat[0] == tile["b"].iat[0]
    columns = slice(0 if alone else split, len(tile))
    counts, labels = np.zeros(len(tile), np.int64), np.arange(len(tile))
    quantities = quantised(unit)
    for begin in range(0, split, BLOCK_ROWS):
        i, j = links(unit, slice(begin, min(begin + BLOCK_ROWS, split)), columns, threshold, quantities)
        i, j = i[i != j], j[i != j]
        np.add.at(counts, i, copies[j])
        if not alone:
            np.add.at(counts, j, copies[i])
        for row, partners in zip(*_grouped(i, j), strict=True):
            trees = np.unique(labels[np.r_[row, partners]])
            if len(trees) > 1:
                labels[np.isin(labels, trees)] = trees[0]
    linked = np.flatnonzero(counts)
    smallest = pd.Series(ids).groupby(labels).transform("min").to_numpy()
    return pd.DataFrame({"vec_id": ids[linked], "n": counts[linked], "tree": smallest[linked]})


def _grouped(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    rows, first = np.unique(i, return_index=True)
    return rows, np.split(j, first[1:]) if len(rows) else []


def near_duplicates(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors with the same label and length are linked if their cosine is at least
    ``threshold``.  Vectors that are NULL, zero or hold a NULL or non-finite number, and
    those without label, link with nothing and are components of their own.  Repeated
    rows count as copies of each other.
    """
    limit = F.lit(float("inf"))
    usable = (
        F.col("label").isNotNull()
        & F.coalesce(F.size("embedding") > 0, F.lit(False))
        & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = (
        rows.filter("usable and vec_id is not null")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("embedding"))
        .checkpoint()
    )
    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias("tiles"))
    dealt = distinct.join(tiles, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
    # Tile t meets every tile u once, as the pair (smaller, larger).
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label",
        "size",
        F.least("tile", "other").alias("a"),
        F.greatest("tile", "other").alias("b"),
        (F.col("tile") > F.col("other")).cast("int").alias("side"),
        "vec_id",
        "copies",
        "embedding",
    )
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = (
        pairs.groupBy("label", "size", "a", "b")
        .applyInPandas(lambda tile: tile_links(tile, threshold), f"vec_id {id_type}, n long, tree {id_type}")
        .checkpoint()
    )
    tree = found.filter("vec_id != tree").select(F.col("vec_id").alias("src"), F.col("tree").alias("dst"))
    linked = components(tree).select(F.col("node").alias("vec_id"), F.col("label").alias("component"))
    counted = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    classes = (
        distinct.join(counted, "vec_id", "left")
        .join(linked, "vec_id", "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    return rows.join(classes, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )
