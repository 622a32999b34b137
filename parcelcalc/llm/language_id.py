"""Language identification from averaged subword embeddings.

A text is the average embedding of its subwords (byte runs of two to four within
words, hashed into buckets); a linear softmax on that average gives the language.
Embeddings and softmax are trained together by stochastic gradient descent on a
bounded sample of labelled documents.  A part of the sample is kept aside to
calibrate the probabilities and to set the confidence below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelcalc.llm.texts import map_texts

UNDETERMINED = "und"

#: Up to so many languages, their sampling shares are sent to every executor instead of shuffling the texts.
BROADCAST_LANGUAGES = 10_000

BUCKETS = 1 << 13
_SHIFT = np.uint32(32 - 13)
_SPREAD = np.uint32(2_654_435_761)
_STEP = np.uint32(16_777_619)
#: Digits, ASCII punctuation and white space separate words.
_SEPARATORS = bytes(range(0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_WORD_BYTES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket occurs among the subwords of a whole text."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_WORD_BYTES) + b" ", np.uint8)
    space = data == 32
    codes = data.astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    gram, broken = codes, np.zeros(len(data), bool)
    for size in (2, 3, 4):
        if len(data) < size:
            break
        gram = gram[:-1] * _STEP + codes[size - 1 :]
        # A space may begin or end a subword, but not stand inside it.
        broken = (space[:-1] & space[1:]) if size == 2 else broken[:-1] | space[size - 2 : -1] | broken[1:]
        counts += np.bincount((gram[~broken] * _SPREAD) >> _SHIFT, minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Contribution of each bucket to each language's logit: embeddings times softmax weights.
    weights: np.ndarray
    bias: np.ndarray
    #: Factor on the logits that makes the probabilities fit the calibration rows.
    sharpness: float
    #: Texts whose best probability is below this are rejected.
    least_probability: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its calibrated probability; ``und`` and 0 without a letter."""
        if not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        counts = subword_counts(text)
        if not self.languages or not counts.any():
            return UNDETERMINED, 0.0
        p = softmax((counts @ self.weights / counts.sum() + self.bias) * self.sharpness)
        best = int(p.argmax())
        return self.languages[best], float(p[best])

    def accepts(self, language: str, probability: float) -> bool:
        return language != UNDETERMINED and probability >= self.least_probability


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], size: int = 16, epochs: int = 20, rate: float = 20.0, batch: int = 32, reject: float = 0.001, seed: int = 7) -> LanguageModel:
    """Train on rows (language, buckets, their counts); every fifth row only calibrates."""
    languages = tuple(sorted({row[0] for row in rows}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    random = np.random.default_rng(seed)
    order = random.permutation(len(rows))
    aside, used = (order[::5], np.delete(order, np.s_[::5])) if len(rows) >= 5 * len(languages) else (order, order)
    target = np.array([languages.index(row[0]) for row in rows])

    def shares(which: np.ndarray) -> np.ndarray:
        x = np.zeros((len(which), BUCKETS), np.float32)
        for share, i in zip(x, which, strict=True):
            share[rows[i][1]] = rows[i][2]
        return x / np.maximum(x.sum(axis=1, keepdims=True), 1)

    embeddings = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    output = random.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(random.permutation(used), -(-len(used) // batch)):
            x = shares(part)
            hidden = x @ embeddings
            error = softmax(hidden @ output + bias)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            seen = np.flatnonzero(x.any(axis=0))
            embeddings[seen] -= step * (x[:, seen].T @ (error @ output.T))
            output -= 0.05 * step * (hidden.T @ error)
            bias -= 0.005 * step * error.sum(axis=0)
    # Subwords that no training text has say nothing about the language.
    embeddings[np.setdiff1d(np.arange(BUCKETS), np.concatenate([rows[i][1] for i in used]))] = 0
    weights = (embeddings @ output).astype(np.float64)
    logits = np.concatenate([shares(part) @ weights + bias for part in np.array_split(aside, -(-len(aside) // 256))])
    at = np.arange(len(aside)), target[aside]
    sharpness = min(np.geomspace(0.1, 10, 41), key=lambda s: -np.log(softmax(logits * s)[at] + 1e-12).mean())
    p = softmax(logits * sharpness)
    right = p.max(axis=1)[p.argmax(axis=1) == target[aside]]
    least = min(0.5, float(np.quantile(right, reject))) if len(right) else 0.0
    return LanguageModel(languages, weights, bias.astype(np.float64), float(sharpness), least)


def train(labelled: DataFrame, sample_rows: int = 3000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most about ``sample_rows`` documents.

    Every language gives at most an equal part of the sample (ten rows at least), chosen by
    a hash of the document's id.  Rows without text or language teach nothing.
    """
    known = labelled.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    totals = known.groupBy("lang").count()
    n_languages = max(1, totals.count())
    part = max(10, sample_rows // n_languages)
    share = totals.select("lang", F.least(F.lit(1e6), F.lit(1e6 * part) / F.col("count")).alias("share"))
    if n_languages <= BROADCAST_LANGUAGES:
        share = F.broadcast(share)
    chosen = (
        known.withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)))
        .join(share, "lang")
        .filter("draw < share")
    )

    def count(texts: list[str | None]) -> dict[str, list]:
        counts = [subword_counts(t or "") for t in texts]
        buckets = [np.flatnonzero(c) for c in counts]
        return {
            "buckets": [b.astype("<u2").tobytes() for b in buckets],
            "counts": [c[b].astype("<u4").tobytes() for c, b in zip(counts, buckets, strict=True)],
        }

    rows = map_texts(chosen, {"buckets": pa.binary(), "counts": pa.binary()}, count, keep=("doc_id", "lang"))
    sample = rows.orderBy("doc_id", "lang", "buckets", "counts").toLocalIterator()
    return fit([(r.lang, np.frombuffer(r.buckets, "<u2"), np.frombuffer(r.counts, "<u4")) for r in sample])


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``lang_pred``, ``score`` (calibrated probability) and ``accepted``.

    Texts that are NULL or have no letter get ``und``, score 0 and are not accepted; nor
    are texts whose best language is less probable than the calibrated limit.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> dict[str, list]:
        found = [sent.value.predict(t) for t in texts]
        return {
            "lang_pred": [language for language, _ in found],
            "score": [p for _, p in found],
            "accepted": [sent.value.accepts(language, p) for language, p in found],
        }

    return map_texts(docs, {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}, predict, keep)


def acceptable(text: Column, model: LanguageModel) -> Column:
    """Whether ``identify`` would accept a text, as a column to filter by."""

    @F.pandas_udf("boolean")
    def accepts(texts: pd.Series) -> pd.Series:
        return pd.Series([model.accepts(*model.predict(t)) for t in texts.astype(object).where(texts.notna(), None)], dtype=bool)

    return accepts(text)
