"""Semicolon-separated text extracts.

Extracts arrive as UTF-8 text with a header line, ``;`` between fields and
``"`` around values, an inner quote written twice.  Every field is read as
text with an explicit schema: no type inference, so leading zeros and spaces
survive.  An empty unquoted field is NULL and a quoted empty field is the
empty string.  A line with the wrong number of fields fails the read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A value no extract contains, so that only unquoted empty fields become NULL.
_NO_NULL_TOKEN = "\u0000"


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _options(sep: str) -> dict[str, str]:
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "nullValue": _NO_NULL_TOKEN,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sep: str = ";",
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read a delimited extract with every column as text.

    ``columns`` is the expected header; a file whose header names other
    columns, or a line with too few or too many fields, fails the job.
    ``multiline`` allows line breaks inside quoted values, at the price of
    reading each file in one task.
    """
    return (
        spark.read.schema(text_schema(columns))
        .options(**_options(sep))
        .option("header", str(header).lower())
        .option("enforceSchema", "false")
        # Otherwise a query that needs few columns, or none, would accept lines of any length.
        .option("columnPruning", "false")
        .option("encoding", "UTF-8")
        .option("multiLine", str(multiline).lower())
        .csv(path)
    )


def read_with_rejects(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Typed rows of an extract, with its damaged records set apart.

    A damaged record has NULL in all columns of ``schema``, its text in ``zeile`` and the
    reason in ``grund``: ``felder`` for a wrong number of fields, ``wert`` for a value that
    doesn't fit its type.  Both are NULL for good rows.  Records may have line breaks within
    quotes, so each file is read by one task; extracts should come as several files.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {**_options(sep), "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "zeile"}
    rows = (
        spark.read.schema(f"{columns}, zeile string")
        .options(**options, header="true", enforceSchema="false", columnPruning="false", encoding="UTF-8", multiLine="true", lineSep="\n")
        .csv(path)
    )
    # Read as text, a record is damaged only if its number of fields is wrong.
    as_text = F.from_csv("zeile", ", ".join(f"`{f.name}` string" for f in schema.fields) + ", __damaged string", {**options, "columnNameOfCorruptRecord": "__damaged"})
    reason = F.when(as_text["__damaged"].isNotNull(), "felder").otherwise("wert")
    good = F.col("zeile").isNull()
    return rows.select(*[F.when(good, F.col(f.name)).alias(f.name) for f in schema.fields], "zeile", F.when(~good, reason).alias("grund"))


def read_reports(spark: SparkSession, path: str, columns: Sequence[str], skip_lines: int, sep: str = ";") -> DataFrame:
    """Read text reports as one table, every column as text, without the first lines of each file.

    After ``skip_lines`` lines of any text, each file has a header with exactly
    ``columns`` and then one line per row.  Another header, or a line with too
    few or too many fields, fails the job.

    Spark numbers the lines of a scan within each task, and a file's first lines
    lie in the task that reads its beginning.  So a line's place in its file is the
    distance to the first line there; only one number per file is joined.  The
    first lines and the header must fit in one input split.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        (F.col("_metadata.file_block_start") == 0).alias("begins"),
        F.monotonically_increasing_id().alias("line"),
    )
    first = lines.filter("begins").groupBy("file", "begins").agg(F.min("line").alias("first"))
    place = F.col("line") - F.col("first")
    header = F.replace("value", F.lit('"'), F.lit("")) == sep.join(columns)
    wrong_header = F.raise_error(F.concat(F.lit("unexpected header in "), "file", F.lit(": "), "value")).cast("boolean")
    is_row = F.when(place < skip_lines, False).when(place > skip_lines, True).when(place.isNull(), True).when(header, False).otherwise(wrong_header)
    # A generator is evaluated for every line, even where a query needs no column.
    parsed = F.from_csv("value", ", ".join(f"`{c}` string" for c in columns), _options(sep))
    rows = lines.join(first, ["file", "begins"], "left").filter(is_row & (F.col("value") != ""))
    return rows.select(F.inline(F.array(parsed)))
