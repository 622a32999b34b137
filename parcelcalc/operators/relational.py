"""Generic relational building blocks: exclusion, latest row per key, samples.

Exclusion lists are joined, never collected: a ``left_anti`` join lets the
planner broadcast a small list or shuffle a large one, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcalc.params import PROMOTIONAL_LIST, SMALL_PARCEL_LIST


def list_accounts(excluded_accounts: DataFrame, *lists: str) -> DataFrame:
    """Account keys (column ``key``) on the named exclusion lists, NULL keys included."""
    names = lists or (PROMOTIONAL_LIST, SMALL_PARCEL_LIST)
    return excluded_accounts.filter(F.col("liste").isin(*names)).select(F.col("abrnr").alias("key"))


def exclude_listed(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` equals a non-NULL key; NULL keys in the list are ignored.

    A NULL ``column`` is dropped as well unless the list holds no non-NULL
    key, which is how ``x NOT IN (SELECT key ... WHERE key IS NOT NULL)``
    treats it.  The emptiness test is a scalar subquery, evaluated once.
    """
    present = keys.filter(F.col("key").isNotNull())
    kept = df.join(present, df[column] == present["key"], "left_anti")
    list_is_empty = present.select(F.count(F.lit(1))).scalar() == 0
    return kept.filter(F.col(column).isNotNull() | list_is_empty)


def exclude_matching(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` equals a key, where NULL matches NULL."""
    listed = keys.select(F.col("key")).distinct()
    return df.join(listed, df[column].eqNullSafe(listed["key"]), "left_anti")


def mark_matching(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` equals a key, NULL matching NULL."""
    listed = keys.select(F.col("key").alias("__key")).distinct().withColumn("__hit", F.lit(True))
    joined = df.join(listed, df[column].eqNullSafe(listed["__key"]), "left")
    return joined.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(False))).drop("__key", "__hit")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order``.

    Written as ``row_number() = 1`` so that the planner adds a partial group
    limit before the shuffle.  ``order`` must break every tie that matters.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(window)).filter(F.col("__rank") == 1).drop("__rank")


def repeatable_sample(df: DataFrame, seed: int, key_text: Column, n: int, tie_order: Sequence[Column]) -> DataFrame:
    """The ``n`` rows with the smallest MD5 of ``'<seed>|' + key_text``.

    A top-n over a hash is a repeatable pseudo-random sample that any SQL
    engine can reproduce; each partition keeps its own top-n before merging.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key_text))
    return df.withColumn("__h", digest).orderBy(F.col("__h"), *tie_order).limit(n).drop("__h")


def union_by_name(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns become NULL."""
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return combined.select(*columns) if columns else combined


def shape(df: DataFrame, name: str) -> DataFrame:
    """One row: ``dataset``, ``zeilen`` (rows) and ``spalten`` (columns)."""
    return df.agg(F.count(F.lit(1)).alias("zeilen")).select(
        F.lit(name).alias("dataset"), F.col("zeilen"), F.lit(len(df.columns)).alias("spalten")
    )
