"""Removal of passages that repeat across documents, by sliding spans of sentences.

The shortest runs of consecutive sentences with enough words are hashed, one from every
sentence on and one up to every sentence, so that they reach both ends of a passage; a long
sentence is a run by itself.  Runs with a hash that stands earlier, in another document or
in the same one, are repeats; the sentences that they cover are removed there.
Only hashes are shuffled to find repeats, and they are counted before the shuffle.  Runs
that very many documents share are looked up where they stand instead of being gathered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A sentence with the marks and the white space after it; clauses count, as passages are often cut inside sentences.
SENTENCE = re.compile(r"[^.!?,;:\n]*(?:[.!?,;:\n]+\s*|$)")


#: A hash with more than this part of all runs is frequent, so there are at most as many frequent ones.
FREQUENT = 2000


def sentences(text: str) -> list[str]:
    """Consecutive parts that joined together are the text."""
    return [s for s in SENTENCE.findall(text) if s]


def run_hashes(parts: list[str], first: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of sentences; case and white space are ignored."""
    joined = b"".join(xxhash.xxh3_64_digest(" ".join(s.lower().split())) for s in parts)
    hashes = [xxhash.xxh3_64_intdigest(joined[8 * a : 8 * b]) for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
    return np.array(hashes, np.uint64).view(np.int64)


def runs(text: str, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first sentence and end (exclusive) of the shortest long-enough runs from and up to every sentence.

    The last array tells which runs the text has before, without a sentence in common with the first such run.
    """
    parts = sentences(text)
    passed = np.r_[0, np.cumsum([len(s.split()) for s in parts], dtype=np.int64)]
    places = np.arange(len(parts))
    first = np.r_[places, np.searchsorted(passed, passed[1:] - least_words, "right") - 1]
    ends = np.r_[np.searchsorted(passed, passed[:-1] + least_words), places + 1]
    inside = (first >= 0) & (ends <= len(parts))
    first, ends = np.divmod(np.unique(first[inside] * (len(parts) + 1) + ends[inside]), len(parts) + 1)
    hashes = run_hashes(parts, first, ends)
    _, earliest, which = np.unique(hashes, return_index=True, return_inverse=True)
    return hashes, first, ends, first >= ends[earliest][which]


def span_hashes(docs: DataFrame, least_words: int) -> DataFrame:
    """(``hash``, ``doc_id``, ``first``, ``end``, ``again``) of every run of every whole text."""
    fields = [T.StructField("hash", T.LongType()), docs.schema["doc_id"], T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]
    fields.append(T.StructField("again", T.BooleanType()))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [runs(t or "", least_words) for t in part.column(1).to_pylist()]
            if not found:
                continue
            row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            hashes, first, ends, again = (np.concatenate([f[i] for f in found]) for i in range(4))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), part.column(0).take(row), pa.array(first.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(again)],
                ["hash", "doc_id", "first", "end", "again"],
            )

    return docs.select("doc_id", "text").mapInArrow(batches, T.StructType(fields))


def remove_repeats(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """``doc_id``, ``text`` without repeats, ``n_sentences`` and ``removed`` (numbers of removed sentences).

    Of the documents with a run, the one with the smallest id is the first and keeps it
    where it stands first.  Rows that share an id don't take passages from each other; rows
    without id are returned unchanged, as are texts that are NULL, empty or short.
    """
    named = docs.filter("doc_id is not null")
    spans = span_hashes(named, least_words)
    shared = (
        spans.groupBy("hash")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.max("again").alias("any_again"), F.count("*").alias("n"))
        .filter("first_doc < last_doc or any_again")
        .select("hash", "first_doc", "n")
        .checkpoint()
    )
    least = (shared.agg(F.sum("n")).first()[0] or 0) // FREQUENT
    frequent = shared.filter(F.col("n") > least).select("hash", F.col("first_doc").alias("known_doc"))
    rare = shared.filter(F.col("n") <= least).select("hash", "first_doc", F.lit(0).alias("salt"))
    # Runs whose first document is known already are dealt out evenly; their salt matches no rare hash.
    salt = F.when(F.col("known_doc").isNotNull(), 1 + F.pmod(F.xxhash64("doc_id", "first"), F.lit(FREQUENT)).cast("int")).otherwise(0)
    repeats = (
        spans.join(F.broadcast(frequent), "hash", "left")
        .withColumn("salt", salt)
        .join(rare, ["hash", "salt"], "left")
        .withColumn("first_doc", F.coalesce("known_doc", "first_doc"))
        .filter("first_doc is not null and (doc_id > first_doc or again)")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("first", "end", "hash")).alias("repeats"))
    )
    joined = docs.select("doc_id", "text").join(repeats, "doc_id", "left")
    fields = [
        docs.schema["doc_id"],
        T.StructField("text", T.StringType()),
        T.StructField("n_sentences", T.IntegerType()),
        T.StructField("removed", T.ArrayType(T.IntegerType())),
    ]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, counts, removed = [], [], []
            for text, found in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                own = sentences(text or "")
                # Another row with the same id can have another text.
                spans = [x for x in found or () if x["end"] <= len(own)]
                first, ends, hashes = (np.array([x[k] for x in spans], np.int64) for k in ("first", "end", "hash"))
                same = run_hashes(own, first, ends) == hashes if spans else ()
                gone = sorted({i for x, holds in zip(spans, same, strict=True) if holds for i in range(x["first"], x["end"])})
                if gone:
                    dropped = set(gone)
                    text = "".join(s for i, s in enumerate(own) if i not in dropped)
                texts.append(text)
                counts.append(len(own))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32()), pa.array(removed, pa.list_(pa.int32()))],
                [f.name for f in fields],
            )

    return joined.mapInArrow(batches, T.StructType(fields))
