"""Quality rules on whole texts: word counts, symbols, repeats and compression bands.

Repetitive text compresses much better than prose, and encoded or random data much
worse.  The zstandard ratio (compressed size by size) of the whole text must lie in a
band that depends on the text's length, since short texts compress less.  Fixed chunks
are held to a band of their own, which finds a long stretch of junk in a good text; the
last chunk ends with the text and can overlap the one before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from parcelcalc.llm.texts import SPACES, map_texts

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    #: From so many bytes on, the smallest and largest accepted ratio of a whole text.
    bands: tuple[tuple[int, float, float], ...] = ((0, 0.0, 100.0), (128, 0.35, 1.0), (512, 0.3, 0.75), (4096, 0.25, 0.68))
    chunk_bytes: int = 4096
    chunk_band: tuple[float, float] = (0.25, 0.7)
    #: Largest accepted share of chunks outside their band.
    odd_chunks: float = 0.25
    least_words: int = 50
    #: Largest accepted share of words in three-word windows that occur again.
    repeated_words: float = 0.5


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    ids, known = pd.factorize(np.array(words, object))
    pairs, _ = pd.factorize(ids[:-1] * len(known) + ids[1:])
    windows, _ = pd.factorize(pairs[:-1] * len(known) + ids[2:])
    again = np.bincount(windows)[windows] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def measure(text: str, limits: Limits, compressor: zstandard.ZstdCompressor) -> dict[str, object]:
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    again = repeated_words(words)
    base_failed = len(words) < limits.least_words or again > limits.repeated_words * len(words)
    ratio = len(compressor.compress(raw)) / len(raw) if raw else None
    low, high = next((low, high) for size, low, high in reversed(limits.bands) if len(raw) >= size)
    starts = [*range(0, len(raw) - limits.chunk_bytes + 1, limits.chunk_bytes)]
    if starts and len(raw) % limits.chunk_bytes:
        starts.append(len(raw) - limits.chunk_bytes)
    ratios = [len(compressor.compress(raw[i : i + limits.chunk_bytes])) / limits.chunk_bytes for i in starts]
    odd = sum(not limits.chunk_band[0] <= r <= limits.chunk_band[1] for r in ratios)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": again,
        "base_failed": base_failed,
        "kept": not base_failed and ratio is not None and low <= ratio <= high and odd <= limits.odd_chunks * len(ratios),
        "compression_ratio": ratio,
        "n_odd_chunks": odd,
    }


def judge(docs: DataFrame, limits: Limits = Limits(), level: int = 3) -> DataFrame:
    """Measures and verdict of every whole text.

    A NULL or empty text has no words, fails the base rule and has no ratio.
    """
    columns = {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "compression_ratio": pa.float64(),
        "n_odd_chunks": pa.int64(),
    }

    def rows(texts: list[str | None]) -> dict[str, list]:
        compressor = zstandard.ZstdCompressor(level=level)
        measured = [measure(t or "", limits, compressor) for t in texts]
        return {name: [m[name] for m in measured] for name in columns}

    return map_texts(docs, columns, rows)
