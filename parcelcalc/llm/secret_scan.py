"""Secrets in texts: assigned passwords and keys, access keys, hexadecimal keys, random strings.

Patterns find the first three.  For the last, two character Markov models, one of random
strings and one of ordinary identifiers, are compared on every long string without
white space: it is a secret if it is much likelier under the first.  Everything is
column expressions; a document never leaves its row.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order that spans with the same start are listed in.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run that is long enough is matched as a whole, so the length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}()"
HEX = r"[0-9a-f]{24,}+()"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+()"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{6,}+()"
LEAST_ASSIGNED = 6

#: Values that are merged one after the other before blocks of them are.
SCANNED = 256
#: Lies behind every text.
NO_PLACE = 2**31 - 1

#: Printable ASCII characters from "!" to "~" are the states of the Markov models.
FIRST, STATES = 33, 94


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """All values of an array merged up to each of them, such as running sums.

    Appending to an array copies it, so the values are merged within blocks first and then
    with the total of the blocks before.
    """

    def scan(part: Column) -> Column:
        start = F.struct(F.lit(None).cast("int").alias("last"), F.array().cast("array<int>").alias("all"))

        def step(done: Column, x: Column) -> Column:
            return _let(F.coalesce(merge(done["last"], x), x), lambda new: F.struct(new.alias("last"), F.concat(done["all"], F.array(new)).alias("all")))

        return F.aggregate(part, start, step, lambda done: done["all"])

    def merged(v: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(v) - 1) / SCANNED).cast("int"))
        blocks = F.transform(numbers, lambda b: scan(F.slice(v, b * SCANNED + 1, SCANNED)))

        def joined(found: Column) -> Column:
            before = F.concat(F.array(F.lit(None).cast("int")), scan(F.transform(found, lambda block: F.element_at(block, -1))))
            # The total of all blocks comes last and has no block to go with.
            pairs = F.zip_with(found, F.slice(before, 1, F.size(found)), lambda block, total: F.transform(block, lambda x: F.coalesce(merge(total, x), x)))
            return F.flatten(pairs)

        return _let(blocks, joined)

    return _let(values, lambda v: F.when(F.size(v) > 0, merged(v)).otherwise(F.array().cast("array<int>")))


def spans(text: Column, pattern: str, hint: str, least: int = 0) -> Column:
    """Leftmost matches as an array of (``start``, ``end``, ``value``) in code points, end exclusive.

    ``pattern`` has one group; matches whose group is shorter than ``least`` are dropped
    after matching.  Texts without ``hint`` are not searched further.
    """
    # Each match begins where the one before ended, with the text between them in front.
    each = rf"(?s)\G(.*?)({pattern})"
    found = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, F.lit(each), 1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(each), 2).alias("value"),
        F.transform(F.regexp_extract_all(text, F.lit(each), 3), F.length).alias("size"),
    )

    def placed(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda m: m["gap"] + F.length(m["value"])), lambda a, b: a + b)
        return F.zip_with(
            matches, ends, lambda m, end: F.struct((end - F.length(m["value"])).alias("start"), end.alias("end"), m["value"].alias("value"), m["size"].alias("size"))
        )

    empty = F.array().cast("array<struct<start:int,end:int,value:string,size:int>>")
    listed = F.when(text.rlike(hint), _let(found, placed))
    return F.coalesce(F.filter(listed, lambda s: s["size"] >= least) if least else listed, empty)


def with_pattern_spans(docs: DataFrame) -> DataFrame:
    """Adds one array column per pattern kind: ``assign_spans``, ``access_spans`` and ``hex_spans``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumns(
        {
            "assign_spans": spans(text, ASSIGN, ASSIGN, LEAST_ASSIGNED),
            "access_spans": spans(text, ACCESS, ACCESS),
            "hex_spans": spans(text, HEX, HEX),
        }
    )


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples (``value``, ``random``): what the patterns find, and all other identifiers."""
    scanned = with_pattern_spans(docs.select("text")).withColumn(
        "secrets", F.concat("assign_spans", "access_spans", "hex_spans")
    )
    value = F.transform("secrets", lambda s: F.regexp_extract(s["value"], r"([A-Za-z0-9+/_.=-]+)$", 1))
    others = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"({IDENTIFIER})"), 1)
    secret = scanned.select(F.explode(value).alias("value"), F.lit(True).alias("random"))
    ordinary = scanned.filter(F.size("secrets") == 0).select(F.explode(others).alias("value"), F.lit(False).alias("random"))
    return secret.unionAll(ordinary)


def log_ratios(samples: DataFrame, smoothing: float = 5.0) -> list[float]:
    """Log-likelihood ratio of every pair of characters: random strings against identifiers.

    ``samples`` has ``value`` and ``random``.  The counts have at most one row per model
    and pair of states.  Where a model has seen a character seldom, the next one follows
    its general frequency: that in all identifiers, or evenly the characters of random strings.
    """
    neighbours = _let(F.split("value", ""), lambda c: F.zip_with(c, F.slice(c, 2, F.size(c)), lambda a, b: F.concat(a, b)))
    pairs = samples.filter(F.length("value") >= 2).select("random", F.explode(neighbours).alias("pair"))
    counts = {True: [0.0] * STATES**2, False: [0.0] * STATES**2}
    for row in pairs.filter(F.col("pair").rlike(r"^[!-~]{2}$")).groupBy("random", "pair").count().collect():
        counts[row["random"]][(ord(row["pair"][0]) - FIRST) * STATES + ord(row["pair"][1]) - FIRST] = row["count"]

    even = [1.0 if re.fullmatch("[A-Za-z0-9+/_=-]", chr(FIRST + i)) else 0.01 for i in range(STATES)]
    usual = [0.5 + sum(counts[False][i::STATES]) for i in range(STATES)]

    def logs(model: list[float], general: list[float]) -> list[float]:
        out = []
        for state in range(STATES):
            after = model[state * STATES : (state + 1) * STATES]
            total = sum(after) + smoothing
            out += [math.log((n + smoothing * g / sum(general)) / total) for n, g in zip(after, general, strict=True)]
        return out

    return [a - b for a, b in zip(logs(counts[True], even), logs(counts[False], usual), strict=True)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the log ratios over all pairs of neighbouring characters of a string."""
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")

    def ratios_of(states: Column) -> Column:
        following = F.slice(states, 2, F.size(states))
        return F.zip_with(states, following, lambda a, b: F.coalesce(F.get(table, a * STATES + b), F.lit(0.0)))

    states = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST)
    return F.aggregate(_let(states, ratios_of), F.lit(0.0), lambda total, r: total + r)


def _of_kind(found: str, kind: str) -> Column:
    place = F.lit(KINDS.index(kind))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), place.alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _apart(found: Column) -> Column:
    """Sorted spans with ``apart``: whether no span of a pattern overlaps them."""
    pattern, ends, starts = KINDS.index("random"), F.lit(0), F.lit(NO_PLACE)
    reached = running(F.transform(found, lambda s: F.when(s["kind"] < pattern, s["end"]).otherwise(ends)), lambda a, b: F.greatest(a, b))
    following = F.transform(F.reverse(found), lambda s: F.when(s["kind"] < pattern, s["start"]).otherwise(starts))
    following = F.reverse(running(following, lambda a, b: F.least(a, b)))
    return F.transform(
        F.arrays_zip(found.alias("span"), reached.alias("reached"), following.alias("following")),
        lambda x: x["span"].withField("apart", (x["reached"] <= x["span"]["start"]) & (x["following"] >= x["span"]["end"])),
    )


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 12.0) -> DataFrame:
    """Rows of ``docs`` with ``secret_spans``: (``start``, ``kind`` as its place in ``KINDS``, ``end``), sorted.

    Positions count code points from 0, ends are exclusive.  Random strings that overlap
    a span of another kind are left to that kind.  A NULL text has no spans.
    """
    kept = [c for c in docs.columns if c != "secret_spans"]
    texts = docs.select(F.struct("*").alias("row"), "text")
    found = with_pattern_spans(texts).withColumn("string_spans", spans(F.coalesce(F.col("text"), F.lit("")), STRING, STRING))
    sorted_spans = F.array_sort(F.concat(*[_of_kind(f"{name}_spans", name) for name in KINDS[:3]], _of_kind("string_spans", "random")))
    secret = F.filter(
        _let(sorted_spans, _apart), lambda s: (s["kind"] < KINDS.index("random")) | (s["apart"] & (log_ratio(s["value"], ratios) >= least_ratio))
    )
    spans_found = F.transform(secret, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select(*[F.col("row")[c].alias(c) for c in kept], spans_found.alias("secret_spans"))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans get one mask."""

    def masked(characters: Column) -> Column:
        reached = running(F.transform(found, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        before = F.concat(F.array(F.lit(0)), reached)

        def part(s: Column, at: Column) -> Column:
            # The last place has no span: the rest of the text follows it.
            rest = F.array_join(F.slice(characters, at + 1, F.coalesce(s["start"], F.size(characters)) - at), "")
            return F.when(s.isNull(), rest).when(s["start"] >= at, F.concat(rest, F.lit(mask))).otherwise("")

        return F.array_join(F.zip_with(found, before, part), "")

    return F.when(F.size(found) > 0, _let(F.split(text, ""), masked)).otherwise(text)
