"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document's set of word shingles gets a MinHash signature of ``SIGNATURE`` bytes.
A tree of the forest is the list of all signatures in sorted order, each tree beginning
at another byte, so similar documents stand near each other: the longer their common
prefix, the nearer.  Candidates are near neighbours that share a prefix.

Trees are sorted by range partitioning with the document id as last key, so any number
of equal signatures spreads over tasks.  Candidates whose signatures agree well enough
are confirmed on the full sets and give groups.

The depth of a tree adapts to its regions.  Where documents stand by chance, a prefix that
grows with their number tells neighbours apart.  In a crowded region, such as pages on one
template, longer prefixes agree, and many others can stand between two similar documents.
Documents that have more neighbours of the same prefix in some tree than are compared are
therefore joined on their rarest shingles too: two sets that are similar enough always
share one of these, and sets that have only a template in common rarely do.  Partners are
looked for in other groups only, so a large group of copies costs no more than its nearest pairs.

Neighbours in different partitions of a tree are not compared there; that leaves out a few
documents of each partition, in one tree out of sixteen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from parcelcalc.llm.texts import map_texts
from parcelcalc.operators.graph import components

#: Bytes of a signature.
SIGNATURE = 128
TREES = 16
#: Neighbours in each direction that every document looks at.
NEAR = 4
#: Counters for the frequency of shingles; several shingles can share one.
COUNTERS = 1 << 20
COUNTER_BLOCK = 1 << 12
#: Documents with the same rare shingle that are compared with all others in one piece.
PIECE = 1000
#: Least common prefix in bytes that is asked of neighbours.
LEAST_PREFIX = 3
#: Links that one task reduces to trees.
LINKS_OF_A_TASK = 1_000_000
#: Word hashes that a worker remembers before it starts anew.
REMEMBERED_WORDS = 200_000

_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, SIGNATURE, dtype=np.uint32) | np.uint32(1)
_CAPITALS = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = WordHashes()


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, in small letters A-Z.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text.encode().translate(_CAPITALS).split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    joined = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        joined = (joined ^ hashes[i : i + len(joined)]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def signature(hashes: np.ndarray) -> bytes:
    """One byte for the smallest of the set's hashes under each of the permutations."""
    least = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for begin in range(0, len(low), 2048):
        np.minimum(least, (low[begin : begin + 2048, None] * _FACTORS).min(axis=0), out=least)
    return ((least * np.uint32(0x85EBCA6B)) >> np.uint32(24)).astype(np.uint8).tobytes()


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets, NULL for empty ones) and ``signature``."""

    def sketch(texts: list[str | None]) -> dict[str, list]:
        sets = [shingles(t, width) for t in texts]
        return {
            "n_shingles": [len(s) for s in sets],
            "set_key": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "signature": [signature(s) if len(s) else None for s in sets],
        }

    return map_texts(docs, {"n_shingles": pa.int64(), "set_key": pa.binary(), "signature": pa.binary()}, sketch)


def chance_depth(documents: int) -> int:
    """Prefix in bytes that hardly any two of so many documents share by chance."""
    return max(LEAST_PREFIX, math.ceil(math.log(4 * max(documents, 1), 256)))


def neighbours(forest: DataFrame, similarity: float, reach: int, depth: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of near neighbours that share a prefix of ``depth`` bytes.

    ``forest`` has rows (``tree``, ``key``, ``doc``) sorted within partitions.  A
    document that has more such neighbours than ``reach`` is also paired with itself.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for part in parts:
            if not part.num_rows:
                continue
            known = held.num_rows if held else 0
            rows = pa.concat_batches([held, part]) if held else part
            tree = rows.column(0).to_numpy()
            key = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.uint8).reshape(rows.num_rows, -1)
            # The estimate from a signature is kept down to four standard deviations below the threshold.
            possible = similarity - 4 * (similarity * (1 - similarity) / key.shape[1]) ** 0.5
            prefix = np.ascontiguousarray(key[:, :8]).view(">u8").ravel().astype(np.uint64)
            left, right, likeness = [], [], []
            for distance in range(1, min(reach + 1, len(tree) - 1) + 1):
                later = np.arange(max(known, distance), len(tree))
                near = (prefix[later] ^ prefix[later - distance]) >> np.uint64(64 - 8 * depth) == 0
                later = later[near & (tree[later] == tree[later - distance])]
                if distance > reach:
                    crowded = np.union1d(later, later - distance)
                    left, right, likeness = [*left, crowded], [*right, crowded], [*likeness, np.ones(len(crowded))]
                    break
                alike = (key[later] == key[later - distance]).mean(axis=1)
                later, alike = later[alike >= possible], alike[alike >= possible]
                left, right, likeness = [*left, later - distance], [*right, later], [*likeness, alike]
            if left:
                doc, i, j = rows.column(2), pa.array(np.concatenate(left)), pa.array(np.concatenate(right))
                yield pa.RecordBatch.from_arrays([doc.take(i), doc.take(j), pa.array(np.concatenate(likeness))], ["x", "y", "alike"])
            held = rows.slice(max(0, len(tree) - reach - 1))

    kind = forest.schema["doc"].dataType
    fields = T.StructType([T.StructField("x", kind), T.StructField("y", kind), T.StructField("alike", T.DoubleType())])
    pairs = forest.mapInArrow(batches, fields)
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.max("alike").alias("alike"))


def sorted_trees(distinct: DataFrame) -> DataFrame:
    """All trees of the forest for rows (``doc``, ``signature``), each in its order."""
    step = SIGNATURE // TREES
    forest = distinct.select("doc", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "tree",
        F.concat(
            F.expr(f"substring(signature, tree * {step} + 1, {SIGNATURE} - tree * {step})"),
            F.expr(f"substring(signature, 1, tree * {step})"),
        ).alias("key"),
        "doc",
    )
    return forest.repartitionByRange("tree", "key", "doc").sortWithinPartitions("tree", "key", "doc")


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many sets have a shingle, by the shingle's first bits.

    Tasks hand on their counters in blocks, which are added up in parallel before the sums,
    of a fixed size, reach the driver.
    """

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for part in parts:
            for text in part.column(0).to_pylist():
                np.add.at(counts, _counter(shingles(text, width)), 1)
        blocks = counts.reshape(-1, COUNTER_BLOCK)
        yield _packed({int(i): blocks[i] for i in np.flatnonzero(blocks.any(axis=1))})

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for part in parts:
            for block, counts in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int64)
        yield _packed(sums)

    schema = "block int, counts binary"
    found = texts.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toArrow()
    total = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), np.int64)
    for block, counts in zip(found.column(0).to_pylist(), found.column(1).to_pylist(), strict=True):
        total[block] = np.frombuffer(counts, np.int64)
    return np.minimum(total.ravel(), 0xFFFFFFFF).astype(np.uint32)


def _packed(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array([b.tobytes() for b in blocks.values()], pa.binary())], ["block", "counts"])


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - COUNTERS.bit_length())).astype(np.int64)


def sharing_rare_shingles(texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) from different groups, among them all that have the given similarity.

    ``texts`` has rows (``doc``, ``text``, ``group``).  With the shingles of every set in one
    order, rare ones first, the first one that two similar sets share stands so early in both
    that the rest can still hold enough common ones.
    """
    counts = shingle_counts(texts, width)
    per_mille = round(similarity * 1000)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rare, sizes = [np.zeros(0, np.uint64)], []
            for text in part.column(1).to_pylist():
                found = shingles(text, width)
                sizes.append(len(found))
                rare.append(found[np.lexsort((found, counts[_counter(found)]))][: len(found) - -(-per_mille * len(found) // 1000) + 1])
            taken = [len(x) for x in rare[1:]]
            row = pa.array(np.repeat(np.arange(len(taken)), taken))
            place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, taken)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(rare).view(np.int64)), pa.array(place), pa.array(sizes, pa.int64()).take(row), part.column(0).take(row), part.column(2).take(row)],
                ["shingle", "place", "size", "doc", "group"],
            )

    whole = [T.StructField(name, T.LongType()) for name in ("shingle", "place", "size")]
    rows = texts.select("doc", "text", "group").mapInArrow(batches, T.StructType([*whole, texts.schema["doc"], texts.schema["group"]]))
    # In the smaller of two sets the first common shingle stands earlier still.
    rows = rows.withColumn("early", F.expr(f"(size - place) * {1000 + per_mille} >= 2 * {per_mille} * size")).checkpoint()
    shared = (
        rows.groupBy("shingle")
        .agg(F.min("group").alias("least"), F.max("group").alias("most"), F.max("early").alias("any_early"), F.count("*").alias("n"))
        .filter("least < most and any_early")
        .select("shingle", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces"))
    )
    rows = rows.join(shared, "shingle")
    smaller = rows.filter("early").withColumn("piece", F.expr("cast(pmod(xxhash64(doc), pieces) as int)")).alias("s")
    larger = rows.withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)"))).alias("l")
    possible = F.expr(
        f"""s.shingle = l.shingle and s.piece = l.piece and s.group != l.group
        and (s.size < l.size or s.size = l.size and s.doc < l.doc) and 1000 * s.size >= {per_mille} * l.size
        and least(s.size - s.place, l.size - l.place) * {1000 + per_mille} >= {per_mille} * (s.size + l.size)"""
    )
    return smaller.join(larger, possible).select(F.col("s.doc").alias("a"), F.col("l.doc").alias("b")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """Those pairs (``a``, ``b``) whose full sets have at least the given Jaccard similarity."""
    fields = T.StructType([pairs.schema["a"], pairs.schema["b"]])
    per_mille = round(similarity * 1000)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            linked = []
            for x, y in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                x, y = shingles(x, width), shingles(y, width)
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(1000 * common >= per_mille * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of_a = texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a"))
    of_b = texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(of_a, "a").join(of_b, "b").select("a", "b", "text_a", "text_b").mapInArrow(batches, fields)


def spanning_forest(links: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) that connect the same documents as ``links`` (``a``, ``b``), with few left.

    Every task reduces its links to trees around their smallest documents, before and after
    they are dealt out to tasks of a bounded number of links.
    """

    def trees(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def root(x):
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for part in parts:
            for a, b in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
        found = [(x, r) for x in list(parent) if (r := root(x)) != x]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i in (0, 1)], ["src", "dst"])

    id_type = links.schema["a"].dataType
    kind = to_arrow_type(id_type)
    schema = T.StructType([T.StructField(name, id_type) for name in ("src", "dst")])
    tasks = links.count() // LINKS_OF_A_TASK + 1
    return links.select("a", "b").mapInArrow(trees, schema).repartition(tasks).mapInArrow(trees, schema)


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if the sets of their ``width``-word shingles have at least the
    given Jaccard similarity; a component has the smallest id that links lead to.
    Texts that are NULL or have no word link with nothing.
    """
    sketched = sketches(docs, width).checkpoint()
    distinct = sketched.filter("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc"), F.first("signature").alias("signature")
    )
    groups = _linked_groups(distinct.select("doc", "signature"), docs, width, similarity)
    sets = distinct.select("set_key", "doc").join(groups.select(F.col("node").alias("doc"), F.col("label").alias("component")), "doc", "left")
    result = sketched.join(sets.select("set_key", F.coalesce("component", "doc").alias("component")), "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def _linked_groups(distinct: DataFrame, docs: DataFrame, width: int, similarity: float) -> DataFrame:
    """Component labels (``node``, ``label``) of all documents with a link."""

    def texts_of(pairs: DataFrame) -> DataFrame:
        needed = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
        texts = docs.select(F.col("doc_id").alias("doc"), "text")
        return texts.join(needed, "doc", "left_semi").dropDuplicates(["doc"]).checkpoint()

    def grouped(links: DataFrame) -> DataFrame:
        return components(spanning_forest(links))

    found = neighbours(sorted_trees(distinct), similarity, NEAR, chance_depth(distinct.count())).checkpoint()
    pairs = found.filter("a < b")
    links = confirmed(pairs, texts_of(pairs), width, similarity).checkpoint()
    groups = grouped(links)
    crowded = found.filter("a = b").select(F.col("a").alias("doc"))
    if crowded.isEmpty():
        return groups
    labelled = groups.select(F.col("node").alias("doc"), F.col("label").alias("group"))
    group_of = crowded.join(labelled, "doc", "left").select("doc", F.coalesce("group", "doc").alias("group")).checkpoint()
    texts = texts_of(group_of.select(F.col("doc").alias("a"), F.col("doc").alias("b")))
    further = sharing_rare_shingles(texts.join(group_of, "doc"), width, similarity)
    # Groups that are linked now are joined as wholes; the links within them aren't followed again.
    between = (
        confirmed(further, texts, width, similarity)
        .join(group_of.toDF("a", "group_a"), "a")
        .join(group_of.toDF("b", "group_b"), "b")
        .select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
        .distinct()
        .checkpoint()
    )
    joined = grouped(between)
    moved = groups.join(joined.toDF("label", "joined_label"), "label", "left")
    return moved.select("node", F.coalesce("joined_label", "label").alias("label")).unionAll(joined).distinct()
