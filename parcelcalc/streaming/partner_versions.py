"""The current contract-partner table, maintained by upserting versions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelcalc.operators.master import PARTNER_KEY
from parcelcalc.sources.tables import SCHEMAS
from parcelcalc.streaming import best_rows

#: The key, then the columns that rank the versions: latest start, latest end, then the others.
COLUMNS = SCHEMAS["partner_history"].fieldNames()


def start(versions: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start merging the streaming ``versions`` into the table kept under ``checkpoint``."""
    return best_rows.keep(versions.select(COLUMNS), PARTNER_KEY, checkpoint, available_now)


def table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current version of every partner key."""
    return best_rows.read(spark, checkpoint).select(COLUMNS)
