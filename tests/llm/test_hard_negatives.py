"""Hard negatives against a comparison of all vectors, on small vectors made up for these tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcalc.llm import hard_negatives
from parcelcalc.session import shared_dir

SCHEMA = "vec_id long, embedding array<float>, label int, note string"


def brute_force(rows, positives=5, negatives=10):
    usable = {}
    for vec_id, vector, label, _ in rows:
        if vec_id is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [float(np.float32(x)) for x in vector]
            usable[vec_id] = min(usable.get(vec_id, row), row)
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % 10:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v, strict=True)) for i, (_, v) in whole.items() if i != anchor and len(v) == len(vector)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if whole[i][0] == label][:positives]:
            own = score[positive]
            near = [i for i in order if whole[i][0] != label and 30 * own <= 100 * score[i] <= 90 * own][:negatives]
            found |= {(anchor, positive, rank, i, own, score[i]) for rank, i in enumerate(near, 1)}
    return found


def mined(spark, rows):
    shared_dir(spark)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


def clustered(draw, count, width=6):
    """Vectors around few centres, labelled by another rule, with many equal scores."""
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    return [(i, [round(c + draw.gauss(0, 0.3), 1) for c in draw.choice(centres)], draw.randrange(3), None) for i in range(count)]


def test_all_blocks_meet(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 13)
    monkeypatch.setattr(hard_negatives, "FIRST_PLACES", 2)
    rows = clustered(random.Random(6), 500)
    expected = brute_force(rows)
    assert len(expected) > 500
    assert mined(spark, rows) == expected


def test_odd_rows(spark):
    rows = clustered(random.Random(8), 60)
    vector = rows[0][1]
    odd = [
        (None, vector, 1, "x"), (61, None, 1, "x"), (62, [], 1, "x"), (63, [None] * 6, 1, "x"), (64, [math.nan] * 6, 1, "x"), (65, [math.inf] * 6, 1, "x"),
        (66, vector, None, "x"), (70, [0.0] * 6, 1, "x"), (71, [1.0, 2.0], 1, "x"), (80, [1.0, 3.0], 1, "x"), (72, [1.0, 1.5], 2, "x"), (10, vector, 2, "again"), rows[20],
    ]
    assert mined(spark, rows + odd) == brute_force(rows + odd)
    assert mined(spark, []) == set()


def test_numbers_too_large_for_exact_floats(spark):
    rows = [(i, [x * 3e5 for x in vector], label, note) for i, vector, label, note in clustered(random.Random(9), 40)]
    assert mined(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("wanted", [1, 3])
def test_reading_stops_early_where_few_vectors_are_near(wanted):
    draw = np.random.default_rng(2)
    values = np.floor(draw.normal(0, 3, (4000, 5)))
    values[:wanted] = 200
    lists = hard_negatives.SortedLists(values)
    places, scores = lists.scores(np.full(5, 10.0), np.ones(4000, bool), [(-np.inf, np.inf)], wanted)
    assert len(places) < 2000 and sorted(scores)[-wanted:] == [10_000.0] * wanted
