"""Trie of conversations: which beginnings they share, and what computing each of these once saves.

Identical conversations are collapsed first into one sequence, with a weight and a list of
the conversations that end there.  Sequences that are a proper prefix of another one are no
leaves; an anti-join finds those that are.  Every node of the trie is then an aggregate over
the weighted sequences that pass through it.

Hashes stand for the turns, and for a beginning the exclusive-or of the hashes of its turns
and their places (twice 64 bits), so no text is shuffled and no conversation is collected.
A conversation of very many turns is cut into runs: each adds up its own turns and then takes
over the totals of the runs before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A sequence's conversation ids are joined to texts of up to 2 ** LISTED_BITS ids before they are hashed.
LISTED_BITS = 12
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _with_totals(turns: DataFrame, sums: list[str], hashes: list[str]) -> DataFrame:
    """Replaces columns by their totals up to each turn of its conversation: sums, or exclusive-or of hashes.

    The totals of earlier runs are needed only where a conversation goes on in another run,
    which happens at most once for each partition of ``hashed_turns``; so they are few
    enough to broadcast.
    """
    total = {c: F.sum for c in sums} | {c: F.bit_xor for c in hashes}
    within = Window.partitionBy("conv_id", "run").orderBy("order", "a", "b").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = turns.groupBy("conv_id", "run").agg(*[f(c).alias(c) for c, f in total.items()])
    earlier = runs.select("conv_id", "run", *[f(c).over(before).alias(f"{c}_before") for c, f in total.items()]).dropna()
    found = turns.withColumns({c: f(c).over(within) for c, f in total.items()}).join(F.broadcast(earlier), ["conv_id", "run"], "left")
    added = {c: F.col(c) + F.coalesce(f"{c}_before", F.lit(0)) for c in sums}
    mixed = {c: F.col(c).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))) for c in hashes}
    return found.withColumns(added | mixed).drop(*[f"{c}_before" for c in total])


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """Every turn as ``conv_id``, ``run``, ``place`` (from 1), content hashes ``a`` and ``b``, and ``n_bytes`` of its text.

    Turns are ordered by ``turn``, NULL first, and those of the same number by their hash.
    A NULL role or text counts as empty, every repeated row as a turn of its own.  Rows
    without ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = conversations.filter("conv_id is not null").select(
        "conv_id",
        F.col("turn").alias("order"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.lit(1).cast("long").alias("place"),
    )
    runs = slim.repartitionByRange("conv_id", "order", "a", "b").withColumn("run", F.spark_partition_id()).checkpoint()
    return _with_totals(runs, ["place"], []).drop("order")


def _sequences(ends: DataFrame) -> DataFrame:
    """Distinct whole conversations: ``conv_id`` (the smallest), ``weight``, ``length``, ``total`` bytes, ``ends_sha256``.

    However many conversations are identical, their ids pass through one hash in order,
    as texts of a bounded length that are not held together.
    """
    listed = (
        ends.groupBy("a", "b", "length", "total", F.shiftright("conv_id", LISTED_BITS).alias("part"))
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "part")
        .select("a", "b", "length", "total", "conv_id", "weight", "ids")
    )

    def collapse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["a", "b", "length", "total", "conv_id", "weight"]
        current, digest = None, None
        for part in parts:
            done = []
            for *row, ids in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if current and current[:2] == row[:2]:
                    current[5] += row[5]
                    digest.update(b"," + ids.encode())
                    continue
                if current:
                    done.append([*current, digest.hexdigest()])
                current, digest = row, hashlib.sha256(ids.encode())
            yield _batch(done, [*columns, "ends_sha256"])
        if current:
            yield _batch([[*current, digest.hexdigest()]], [*columns, "ends_sha256"])

    return listed.mapInArrow(collapse, "a long, b long, length long, total long, conv_id long, weight long, ends_sha256 string")


def _batch(rows: list[list], columns: list[str]) -> pa.RecordBatch:
    kinds = [pa.string() if c == "ends_sha256" else pa.int64() for c in columns]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], columns)


def trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``turns`` has the columns of ``hashed_turns``; ``conversations`` has every ``conv_id``,
    also of conversations without turns.  A node's members are the conversations that begin
    with it:

    - ``conv_id`` is the smallest member, ``depth`` the number of turns, ``n_convs`` the number of members;
    - ``parent_conv_id`` is that of the beginning one turn shorter, NULL for the empty one;
    - ``n_children`` counts the beginnings one turn longer, ``n_leaves`` the longest ones from here;
    - ``saved_tokens`` is the number of text bytes, here and further on, that members share with an earlier one;
    - ``ends_sha256`` is the digest of the ascending, comma-joined ids of the members that end here.

    Without conversations there are no rows.
    """
    keyed = turns.select(
        "conv_id", "run", F.col("place").alias("order"), F.xxhash64("place", "a").alias("a"), F.xxhash64("b", "place").alias("b"), "n_bytes", F.col("n_bytes").alias("upto")
    ).withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    beginnings = (
        _with_totals(keyed, ["upto"], ["a", "b"])
        .select(
            "conv_id", F.col("order").alias("depth"), "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"),
            "upto", (F.col("upto") - F.col("n_bytes")).alias("before"),
        )
        .checkpoint()
    )
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b", "upto")).alias("last"))
    end = {name: F.coalesce(F.col("last")[c], F.lit(0)).cast("long").alias(name) for name, c in {"a": "a", "b": "b", "length": "depth", "total": "upto"}.items()}
    ids = conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
    sequences = _sequences(ids.join(last, "conv_id", "left").select("conv_id", *end.values())).checkpoint()

    weighted = sequences.drop("a", "b")
    nothing = [F.lit(value).cast("long").alias(name) for name, value in {"depth": 0, "a": 0, "b": 0, "parent_a": None, "parent_b": None, "upto": 0, "before": 0}.items()]
    paths = beginnings.withColumn("conv_id", F.col("conv_id").cast("long")).unionByName(sequences.select("conv_id", *nothing)).join(weighted, "conv_id").checkpoint()
    leaves = sequences.join(paths.filter("depth < length").select("a", "b").distinct(), ["a", "b"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # The smallest sequence through a node owns it; what a sequence owns is the end of its path.
    owned = (
        paths.groupBy("a", "b")
        .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("before").alias("before"))
        .groupBy("conv_id")
        .agg(F.min("depth").alias("own_depth"), F.min("before").alias("own_before"))
    )
    nodes = (
        paths.join(owned.join(leaves, "conv_id", "left"), "conv_id", "left")
        .groupBy("a", "b", "depth", "parent_a", "parent_b")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            F.count_if(F.expr("depth < length and depth + 1 >= coalesce(own_depth, length + 1)")).alias("n_children"),
            F.count("leaf").alias("n_leaves"),
            # All members' bytes from here on, without those of every distinct turn, counted where it is owned.
            F.sum(F.expr("weight * (total - before) - (total - greatest(before, coalesce(own_before, total)))")).alias("saved_tokens"),
            F.coalesce(F.max(F.expr("if(depth = length, ends_sha256, null)")), F.lit(NO_ENDS)).alias("ends_sha256"),
        )
        .checkpoint()
    )
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, ["parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table with ``conv_id``, ``turn``, ``role`` and ``text``; see ``hashed_turns`` and ``trie``."""
    return trie(hashed_turns(conversations), conversations)
