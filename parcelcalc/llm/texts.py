"""Shared steps of the text operators: batches of whole texts, folds and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ASCII white space; every other character belongs to a word.
SPACES = " \t\n\v\f\r"

SPARK_TYPES = {
    pa.int64(): T.LongType(),
    pa.int32(): T.IntegerType(),
    pa.float64(): T.DoubleType(),
    pa.bool_(): T.BooleanType(),
    pa.string(): T.StringType(),
    pa.binary(): T.BinaryType(),
    pa.list_(pa.int32()): T.ArrayType(T.IntegerType()),
    pa.list_(pa.int64()): T.ArrayType(T.LongType()),
}


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows chosen by a hash of ``key``, all of them in a smaller table."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < F.lit(int(1_000_000 * size / total) + 1))


def map_texts(
    docs: DataFrame, results: dict[str, pa.DataType], function: Callable[[list[str | None]], dict[str, list]], keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep`` and those that ``function`` computes from batches of whole texts.

    ``function`` gets a list of texts and returns one list per result column.  Rows stay
    where they are: nothing is shuffled, and a lost task repeats only its own batches.
    """
    fields = [docs.schema[k] for k in keep] + [T.StructField(k, SPARK_TYPES[v]) for k, v in results.items()]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            computed = function(part.column(len(keep)).to_pylist())
            arrays = [part.column(i) for i in range(len(keep))] + [pa.array(computed[k], v) for k, v in results.items()]
            yield pa.RecordBatch.from_arrays(arrays, [*keep, *results])

    return docs.select(*keep, F.col("text").cast("string").alias("text")).mapInArrow(batches, T.StructType(fields))
