"""Mixing sources to target weights by temperature.

The share of each source in the tokens, raised to an exponent and normalised, is its
weight in the mix.  Exponent 1 keeps the natural mix, 0 weighs all sources alike.  The
exponent is bisected until the mix has a wanted entropy, or until the most repeated
source is passed through a given number of times.

Weights become rows as budgeted block permutations.  A hash permutes the documents of
a source and cuts them into blocks.  The source's token budget pays for whole passes,
and then for blocks in order; inside the block where it runs out, for documents in
order.  Running totals are taken over the few blocks, and over the documents of one
block per source, so that no source has to be sorted in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096
#: Candidates for the exponent that one pass over the sources' totals compares.
CANDIDATES = 16
#: Up to so many sources, their plan is sent to every executor instead of shuffling the documents.
BROADCAST_SOURCES = 20_000


@dataclass(frozen=True)
class Target:
    """What the mix must meet; without ``budget_tokens`` every document is used at least once."""

    max_repeats: float | None = 1.5
    entropy: float | None = None
    budget_tokens: int | None = None


def word_count(text: Column) -> Column:
    """White-space separated words, the measure of size where no tokenizer is given; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _power(exponent: float) -> Column:
    return F.pow("share", F.lit(float(exponent)))


def find_exponent(shares: DataFrame, target: Target, total: int, precision: float = 1e-6) -> tuple[float, float]:
    """Exponent in 0..1 and the budget in tokens for sources with a given ``share`` of ``total``.

    A lower exponent makes the mix more even, raises its entropy and repeats small sources
    more.  The exponent nearest to 0 is taken that keeps the repetition limit; if an
    entropy is wanted, the one nearest to 1 that reaches it, within the limit.
    """

    def measure(exponents: list[float]) -> list[tuple[float, float, float]]:
        """(entropy, repeats of the most repeated source, budget) for each exponent."""
        sums = [F.sum(_power(a)) for a in exponents] + [F.sum(_power(a) * F.log("share")) for a in exponents]
        row = shares.agg(F.min("share"), F.max("share"), *sums).first()
        least, most, values = row[0], row[1], row[2:]
        out = []
        for a, z, zl in zip(exponents, values, values[len(exponents) :], strict=False):
            budget = target.budget_tokens or total * z * most ** (1 - a)
            out.append((math.log(z) - a * zl / z, budget / total * least ** (a - 1) / z, budget))
        return out

    def lowest(fits) -> float:
        """Smallest exponent that fits, where all larger ones fit as well."""
        low, high = 0.0, 1.0
        if fits(*measure([0.0])[0]):
            return 0.0
        while high - low > precision:
            points = [low + (high - low) * i / (CANDIDATES + 1) for i in range(1, CANDIDATES + 1)]
            good = [p for p, m in zip(points, measure(points), strict=True) if fits(*m)]
            high = min([high, *good])
            low = max([low, *(p for p in points if p < high)])
        return high

    exponent = 0.0 if target.max_repeats is None else lowest(lambda h, r, b: r <= target.max_repeats * (1 + 1e-9))
    if target.entropy is not None:
        exponent = max(exponent, lowest(lambda h, r, b: h < target.entropy))
    return exponent, measure([exponent])[0][2]


def plan(sizes: DataFrame, target: Target) -> DataFrame:
    """Per source its ``weight``, the whole ``passes`` and the hash up to which one more pass goes.

    ``sizes`` has ``source``, ``draw`` (a document's place in the permutation, 0 to below 1)
    and ``tokens``, and is read three times.
    """
    blocks = (
        sizes.groupBy("source", F.floor(F.col("draw") * BLOCKS).cast("int").alias("block"))
        .agg(F.sum("tokens").alias("tokens"))
        .checkpoint()
    )
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("total")).filter("total > 0").checkpoint()
    total = totals.agg(F.sum("total")).first()[0] or 0
    if not total:
        return totals.select("source", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"), F.lit(1).alias("passes"), F.lit(-1.0).alias("until"))
    shares = totals.select("source", "total", (F.col("total") / F.lit(total)).alias("share"))
    exponent, budget = find_exponent(shares, target, total)
    norm = shares.agg(F.sum(_power(exponent))).first()[0]
    wanted = shares.select("source", "total", (_power(exponent) / F.lit(norm)).alias("weight")).withColumn(
        "repeats", F.col("weight") * F.lit(float(budget)) / F.col("total")
    )
    # Rounding of the last digits must not cost the last document of a whole pass.
    wanted = wanted.withColumn("passes", F.floor(F.col("repeats") + 1e-9).cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), (F.col("repeats") - F.col("passes")) * F.col("total"))
    )
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("block"))
    edge = (
        blocks.withColumn("up_to", running)
        .join(wanted.select("source", "rest"), "source")
        .filter((F.col("up_to") > F.col("rest")) & (F.col("up_to") - F.col("tokens") <= F.col("rest")))
        .select("source", "block", (F.col("rest") - F.col("up_to") + F.col("tokens")).alias("left"))
    )
    inside = sizes.withColumn("block", F.floor(F.col("draw") * BLOCKS).cast("int")).join(edge, ["source", "block"])
    spent = F.sum("tokens").over(Window.partitionBy("source").orderBy("draw"))
    until = (
        inside.select("source", "block", "draw", "left", spent.alias("spent"))
        .groupBy("source")
        .agg(F.max(F.when(F.col("spent") <= F.col("left"), F.col("draw"))).alias("paid"), (F.min("block") / F.lit(BLOCKS)).alias("begin"))
        # Nothing of the block is paid for: the pass ends just before it.
        .select("source", F.coalesce("paid", F.col("begin") - F.lit(2.0**-54)).alias("until"))
    )
    return wanted.join(until, "source", "left").select("source", "weight", "repeats", "passes", F.coalesce("until", F.lit(-1.0)).alias("until"))


def mix(docs: DataFrame, target: Target = Target(), seed: int = 0) -> DataFrame:
    """Rows of ``docs`` as often as the mix uses them, with ``mix_weight``, ``mix_pass`` and ``mix_order``.

    Sorted by ``mix_order`` (0 to 1), any long stretch of the result has each source at its
    weight.  NULL is a source like any other.  Documents without words cost nothing: in a
    source that has none but these, each is used once.  Repeated rows stand or fall together.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(2.0**53)).cast("double")
    sizes = docs.select(key.alias("source"), draw.alias("draw"), word_count(F.col("text")).alias("tokens"))
    planned = plan(sizes, target).select(F.col("source").alias("mix_source"), "weight", "repeats", "passes", "until").checkpoint()
    if planned.count() <= BROADCAST_SOURCES:
        planned = F.broadcast(planned)
    copies = F.coalesce(F.col("passes") + F.when(F.col("mix_draw") <= F.col("until"), 1).otherwise(0), F.lit(1))
    rows = (
        docs.select(F.struct("*").alias("row"), key.alias("mix_key"), draw.alias("mix_draw"))
        .join(planned, F.col("mix_key") == F.col("mix_source"), "left")
        .withColumn("mix_pass", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)).otherwise(F.array().cast("array<int>"))))
    )
    order = (F.col("mix_pass") - 1 + F.col("mix_draw")) / F.greatest(F.coalesce("repeats", F.lit(1.0)), F.lit(1e-12))
    return rows.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_weight", "mix_pass", "mix_order")],
        F.coalesce("weight", F.lit(0.0)).alias("mix_weight"),
        "mix_pass",
        F.least(order, F.lit(1.0)).alias("mix_order"),
    )
