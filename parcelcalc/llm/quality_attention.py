"""Document quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages.  Every passage is encoded as a vector, gated
attention weighs the passages, and the weighted mean vector is scored.  Only whole
documents are labelled: the attention learns by itself which passages decide.

The encoding describes form, not vocabulary, so it holds for any language: letters,
digits and spaces are reduced to classes, and hashed runs of one to four of these
classes are counted, next to how much of the passage repeats itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcalc.llm.texts import bounded_sample, map_texts

PASSAGE_BYTES = 1200
RUN_BUCKETS = 128
FEATURES = RUN_BUCKETS + 4

_SPREAD = np.uint32(2_654_435_761)
_STEP = np.uint32(16_777_619)


def _classes() -> np.ndarray:
    """Small letters, capitals, digits and bytes of other letters become one code each."""
    codes = np.arange(256, dtype=np.uint32)
    codes[ord("a") : ord("z") + 1] = ord("a")
    codes[ord("A") : ord("Z") + 1] = ord("A")
    codes[ord("0") : ord("9") + 1] = ord("0")
    codes[128:] = ord("a")
    return codes


CLASSES = _classes()


def encode_passages(text: str) -> np.ndarray:
    """One row of features per passage of the whole text; an empty text is one passage of zeros."""
    raw = text.encode()
    count = max(1, round(len(raw) / PASSAGE_BYTES))
    bounds = np.linspace(0, len(raw), count + 1).astype(np.int64)
    vectors = np.zeros((count, FEATURES), np.float32)
    if not raw:
        return vectors
    codes = CLASSES[np.frombuffer(raw, np.uint8)]
    passage = (np.repeat(np.arange(count), np.diff(bounds)) * RUN_BUCKETS).astype(np.int64)
    runs = np.zeros(count * RUN_BUCKETS, np.int64)
    gram = np.zeros(len(codes), np.uint32)
    for size in (1, 2, 3, 4):
        if len(codes) < size:
            break
        gram = (gram if size == 1 else gram[:-1]) * _STEP + codes[size - 1 :]
        runs += np.bincount(passage[: len(gram)] + ((gram * _SPREAD) >> np.uint32(25)), minlength=len(runs))
    runs = np.sqrt(runs.reshape(count, RUN_BUCKETS))
    vectors[:, :RUN_BUCKETS] = runs / np.maximum(np.linalg.norm(runs, axis=1, keepdims=True), 1)
    for row, begin, end in zip(vectors, bounds, bounds[1:], strict=False):
        words = raw[begin:end].split()
        if words:
            pairs = set(zip(words, words[1:], strict=False))
            row[RUN_BUCKETS:] = (
                1 - len(set(words)) / len(words),
                1 - len(pairs) / max(1, len(words) - 1),
                min(1.0, len(words) / 200),
                min(1.0, (end - begin) / len(words) / 20),
            )
    return vectors


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class AttentionModel:
    #: Gated attention: the tanh side, the sigmoid gate and the weight of each hidden unit.
    value: np.ndarray
    gate: np.ndarray
    unit: np.ndarray
    score: np.ndarray
    bias: float
    mean: np.ndarray
    spread: np.ndarray

    def __call__(self, passages: np.ndarray) -> float:
        """Probability that a document made of these passages is of good quality."""
        h = (passages - self.mean) / self.spread
        a = (np.tanh(h @ self.value) * sigmoid(h @ self.gate)) @ self.unit
        a = np.exp(a - a.max())
        return float(sigmoid((a / a.sum()) @ h @ self.score + self.bias))


def fit(bags: list[np.ndarray], labels: list[int], hidden: int = 12, steps: int = 300, rate: float = 0.02, decay: float = 1e-3, seed: int = 5) -> AttentionModel:
    """Train on bags of passages with one label each, by full-batch gradient steps (Adam)."""
    if not bags:
        bags, labels = [np.zeros((1, FEATURES), np.float32)], [1]
    random = np.random.default_rng(seed)
    x = np.concatenate(bags).astype(np.float64)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 0.02
    x = (x - mean) / spread
    sizes = np.array([len(b) for b in bags])
    first = np.r_[0, sizes.cumsum()[:-1]]
    y = np.asarray(labels, float)
    p = [random.normal(0, 0.1, (FEATURES, hidden)), random.normal(0, 0.1, (FEATURES, hidden)), random.normal(0, 0.1, hidden), np.zeros(FEATURES), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in p]
    for step in range(1, steps + 1):
        value, gate, unit, score, bias = p
        t, g = np.tanh(x @ value), sigmoid(x @ gate)
        a = (t * g) @ unit
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), sizes))
        a /= np.repeat(np.add.reduceat(a, first), sizes)
        z = np.add.reduceat(a[:, None] * x, first)
        error = (sigmoid(z @ score + bias) - y) / len(y)
        # Back through the softmax over the passages of each document.
        pull = np.repeat(error, sizes) * (x @ score)
        da = a * (pull - np.repeat(np.add.reduceat(a * pull, first), sizes))
        slopes = [
            x.T @ (da[:, None] * unit * g * (1 - t * t)),
            x.T @ (da[:, None] * unit * t * g * (1 - g)),
            (t * g).T @ da,
            z.T @ error,
            error.sum(keepdims=True),
        ]
        for i, (slope, (m, v)) in enumerate(zip(slopes, moments, strict=True)):
            slope = slope + decay * p[i] * (i < 4)
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            p[i] = p[i] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return AttentionModel(*p[:4], float(p[4][0]), mean, spread)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, largest_bag: int = 40) -> AttentionModel:
    """Fit a model to ``quality`` of labelled documents.

    Uses about ``sample_rows`` labelled documents chosen by a hash of their id; documents
    of more than ``largest_bag`` passages are scored like any other but not learned from.
    """
    known = bounded_sample(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id", sample_rows)
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= largest_bag * PASSAGE_BYTES).join(known, "doc_id")

    def encode(batch: list[str | None]) -> dict[str, list]:
        return {"passages": [encode_passages(t or "").tobytes() for t in batch]}

    rows = map_texts(texts, {"passages": pa.binary()}, encode, keep=("doc_id", "quality")).orderBy("doc_id", "quality", "passages")
    bags, quality = [], []
    for row in rows.toLocalIterator():
        bags.append(np.frombuffer(row.passages, np.float32).reshape(-1, FEATURES))
        quality.append(int(row.quality))
    return fit(bags, quality)


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id``, ``score`` and ``n_passages`` of every document; NULL texts count as empty."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batch: list[str | None]) -> dict[str, list]:
        scores, sizes = [], []
        for text in batch:
            passages = encode_passages(text or "")
            scores.append(sent.value(passages))
            sizes.append(len(passages))
        return {"score": scores, "n_passages": sizes}

    return map_texts(docs, {"score": pa.float64(), "n_passages": pa.int64()}, judge)
