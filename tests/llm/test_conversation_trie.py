"""The trie of conversations against a brute-force one, on turns made up for these tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from parcelcalc.llm import conversation_trie
from parcelcalc.session import shared_dir

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """All nodes of the trie, with turns of one number in any order that their contents fix."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(found)) for c, found in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in whole.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, nodes = {}, {}, Counter()
    for start in sorted(members, key=len, reverse=True):
        found = members[start]
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        own = (len(found) - 1) * len(start[-1][1].encode()) if start else 0
        saved[start] = own + sum(saved[c] for c in children[start])
        ends = ",".join(str(c) for c in sorted(found) if whole[c] == start)
        parent = min(members[start[:-1]]) if start else None
        nodes[min(found), len(start), parent, len(found), len(children[start]), leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return nodes


def found(spark, rows):
    shared_dir(spark)
    return Counter(map(tuple, conversation_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()))


def test_random_conversations(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(300):
        rows += [(conv, turn, draw.choice(["user", None]), draw.choice(["", "yes", "nö", None])) for turn in range(draw.randint(1, 6))]
    draw.shuffle(rows)
    assert found(spark, rows) == brute_force(rows)


def test_nulls_repeated_rows_and_empty_table(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (-7, 3, None, None), (None, 1, "user", "lost"), (2, 1, "user", "a")]
    assert found(spark, rows) == brute_force(rows)
    assert found(spark, []) == Counter()


@pytest.fixture()
def small_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_one_conversation_over_many_runs_and_one_with_many_copies(spark, monkeypatch, small_partitions):
    monkeypatch.setattr(conversation_trie, "LISTED_BITS", 3)
    long = [(conv, turn, "user", str(turn % 7)) for conv in (3, 4) for turn in range(900)]
    copies = [(conv, 0, "user", "same") for conv in range(10, 130)]
    assert found(spark, long + copies) == brute_force(long + copies)
    turns = conversation_trie.hashed_turns(spark.createDataFrame(long + copies, SCHEMA))
    assert turns.filter("conv_id = 3").select("run").distinct().count() > 1


@pytest.mark.parametrize("text", ["x" * 200_000])
def test_very_long_text(spark, text):
    assert found(spark, [(1, 0, "user", text), (2, 0, "user", text)]) == brute_force([(1, 0, "user", text), (2, 0, "user", text)])
