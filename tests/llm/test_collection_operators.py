"""Operators that compare rows with each other, against brute force on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcalc.llm import lsh_forest, repeated_spans, source_mixing, vector_dedup
from parcelcalc.session import shared_dir


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = least
    return label


def words(draw, count):
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(count)]


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_documents(documents, width):
    draw = random.Random(width)
    texts = [None, "", "word", "WORD", " \n"]
    for _ in range(12):
        base = words(draw, 120)
        texts += [" ".join(base), " ".join(base).upper()]
        for changes in (1, 2, 4, 9):
            copy = list(base)
            for place in draw.sample(range(120), changes):
                copy[place] = "changed"
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    sets = {i: set(lsh_forest.shingles(t, width).tolist()) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    found = lsh_forest.near_duplicates(documents(rows).repartition(3), width).collect()
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_crowded_regions_look_further(documents, monkeypatch):
    """Documents that see one neighbour at first still find their whole group."""
    monkeypatch.setattr(lsh_forest, "NEAR", 1)
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join([*words[:i], f"other{i}", *words[i + 1 :]])) for i in range(40)]
    found = lsh_forest.near_duplicates(documents(rows), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict.fromkeys(range(40), 0)


def test_links_across_a_crowd_on_one_template(documents):
    """Similar documents are found however many others of their template stand between them."""
    draw = random.Random(5)
    template = words(draw, 180)
    own = [words(draw, 26) for _ in range(2000)]
    for i in range(0, 2000, 2):
        own[i + 1][:6] = own[i][:6]
    # All texts have the template's 179 pairs of words and 26 more.
    pairs = [set(zip([template[-1], *o], o, strict=False)) for o in own]
    links = [(a, b) for b in range(2000) for a in range(b) if 10 * (179 + (n := len(pairs[a] & pairs[b]))) >= 8 * (231 - n)]
    assert len(links) == 1000
    found = lsh_forest.near_duplicates(documents([(i, " ".join(template + o)) for i, o in enumerate(own)]), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(range(2000), links)


def test_near_duplicates_of_no_documents(documents):
    assert lsh_forest.near_duplicates(documents([])).isEmpty()


def test_near_duplicate_vectors(spark, monkeypatch):
    shared_dir(spark)
    draw = np.random.default_rng(3)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [1.0, None] * 4, 1), (3, [float("nan")] * 8, 1), (4, [1.0] * 8, None), (5, [1.0] * 4, 1)]
    for group in range(20):
        base = draw.normal(size=8)
        for noise in (0, 0, 0.03, 0.06, 0.1):
            rows.append((len(rows), [float(x) for x in (base + noise * draw.normal(size=8)).astype(np.float32)], group % 3))
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[4:] if label is not None}
    labels = {i: label for i, _, label in rows}
    links = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98]
    expected = smallest_reachable(labels, links)
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert links and {r.vec_id: r.component_id for r in found} == expected
    assert {r.vec_id: r.n_links for r in found} == {i: sum(i in link for link in links) for i in labels}


def test_error_bounds_hold():
    unit = np.random.default_rng(1).normal(size=(300, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codes, scale, lost = vector_dedup.quantised(unit)
    near = (codes.astype(int) @ codes.T.astype(int)) * scale[:, None] * scale
    assert (np.abs(near - unit @ unit.T) <= lost[:, None] * (1 + lost) + lost + 1e-12).all()


def test_repeated_passages_stay_in_the_first_document(documents):
    draw = random.Random(8)
    sentence = lambda: " ".join(words(draw, 9)) + ". "
    passage = "".join(sentence() for _ in range(7))
    own = {i: [sentence() for _ in range(6)] for i in (1, 2, 3)}
    rows = [(i, "".join(own[i][:3]) + passage + "".join(own[i][3:])) for i in own] + [(7, None), (8, ""), (9, own[1][0]), (None, passage)]
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(documents(rows)).collect()}
    assert found[1].text == rows[0][1] and found[None].text == passage
    assert [found[i].text for i in (2, 3)] == ["".join(own[i]) for i in (2, 3)]
    assert found[3].removed == list(range(3, 10))
    assert (found[7].text, found[8].text, found[9].text) == (None, "", own[1][0])


def test_repeated_passages_go_up_to_their_last_sentence(documents):
    draw = random.Random(9)
    sentence = lambda n: " ".join(words(draw, n)) + ". "
    passage = sentence(20) + sentence(20) + sentence(3)
    long = sentence(60)
    rows = [(i, sentence(5) + passage + sentence(30) + long + sentence(5)) for i in (1, 2)]
    found = {r.doc_id: r for r in repeated_spans.remove_repeats(documents(rows)).collect()}
    assert (found[1].removed, found[2].removed) == ([], [1, 2, 3, 5])


def test_passages_repeated_inside_a_document(documents):
    draw = random.Random(10)
    sentence = lambda: " ".join(words(draw, 9)) + ". "
    passage, own = "".join(sentence() for _ in range(5)), sentence()
    rows = [(1, passage + own + passage + passage), (1, own * 2 + "".join(sentence() for _ in range(15)))]
    found = [r.text for r in repeated_spans.remove_repeats(documents(rows)).collect()]
    assert sorted(found) == sorted([passage + own, rows[1][1]])


def test_mix_meets_the_repetition_limit_and_keeps_every_document(documents):
    rows = [(i, "w " * 10, None, "large" if i % 10 else "small") for i in range(2000)] + [(5000, None, None, None), (5001, "", None, "large")]
    docs = documents(rows).withColumn("weight", F.lit(1))
    mixed = source_mixing.mix(docs, source_mixing.Target(max_repeats=2.5)).toPandas()
    assert set(mixed.doc_id) == {r[0] for r in rows}
    used = mixed.groupby("source").size()
    assert abs(used["small"] - 500) <= 1 and used["large"] == 1801
    early = mixed[mixed.mix_order < 0.5].groupby("source").size()
    assert abs(early["small"] / early.sum() - 500 / 2300) < 0.03


def test_mix_meets_an_entropy_and_a_budget(documents):
    docs = documents([(i, "w " * 10, None, "a" if i % 4 else "b") for i in range(4000)])
    target = source_mixing.Target(max_repeats=None, entropy=0.65, budget_tokens=20_000)
    shares = source_mixing.mix(docs, target).groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.first("mix_weight").alias("w")).toPandas()
    assert abs(-(shares.w * np.log(shares.w)).sum() - 0.65) < 1e-3
    assert abs(shares.n.sum() - 2000) <= 2 and np.allclose(shares.n / shares.n.sum(), shares.w, atol=0.002)


def test_mix_of_no_documents(documents):
    assert source_mixing.mix(documents([])).isEmpty()


def without_repeats(texts, least_words):
    """The rule of the operator, with the runs themselves in place of hashes."""
    parts = {i: repeated_spans.sentences(t) for i, t in texts.items()}
    first, places = {}, []
    for doc in sorted(parts):
        own, count = parts[doc], [len(s.split()) for s in parts[doc]]
        spans = set()
        for i in range(len(own)):
            spans |= set([(i, j) for j in range(i + 1, len(own) + 1) if sum(count[i:j]) >= least_words][:1])
            spans |= set([(j, i + 1) for j in range(i, -1, -1) if sum(count[j : i + 1]) >= least_words][:1])
        for i, j in sorted(spans):
            run = tuple(" ".join(s.lower().split()) for s in own[i:j])
            first.setdefault(run, (doc, j))
            places.append((run, doc, i, j))
    gone = {(doc, k) for run, doc, i, j in places if doc != first[run][0] or i >= first[run][1] for k in range(i, j)}
    return {doc: "".join(s for k, s in enumerate(own) if (doc, k) not in gone) for doc, own in parts.items()}


def test_removed_passages_equal_those_of_a_plain_search(documents):
    draw = random.Random(15)
    pool = [" ".join(words(draw, draw.randint(1, 6))) + draw.choice([". ", "! ", "\n"]) for _ in range(40)]
    texts = {i: "".join(draw.choices(pool[: draw.choice([8, 40])], k=draw.randint(0, 25))) for i in range(200)}
    found = {r.doc_id: r.text for r in repeated_spans.remove_repeats(documents(list(texts.items())), 9).collect()}
    assert found == without_repeats(texts, 9)


def test_vectors_of_different_tiles_meet(spark, monkeypatch):
    shared_dir(spark)
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 7)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = centres[draw.integers(0, 12, 150)] + draw.normal(size=(150, 16)) * 0.08
    rows = [(i, [float(np.float32(x)) for x in v], 1) for i, v in enumerate(vectors)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.98), strict=True) if i != j]
    label = smallest_reachable(range(150), links)
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(links) > 100
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (sum(a == i for a, _ in links), label[i]) for i in range(150)}


def test_empty_tables(spark, documents):
    assert repeated_spans.remove_repeats(documents([])).collect() == []
    assert lsh_forest.near_duplicates(documents([])).collect() == []
    assert vector_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
