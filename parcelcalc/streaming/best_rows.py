"""The best row per key of a stream, kept in Spark's own state store.

The stream is aggregated to the greatest value per key, so it doesn't matter in which order
and how often rows arrive.  Every micro-batch updates the state of its own keys and commits it
with the stream's progress; a restart goes on from there.  The state is the stored table:
``read`` opens it with Spark's state reader.

For states larger than the executors' memory set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.  The number of
state partitions is that of ``spark.sql.shuffle.partitions`` at the first start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def keep(rows: DataFrame, keys: Sequence[str], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the best of the streaming ``rows`` for each of ``keys``.

    The best row has the greatest first other column, then the greatest second one, and so
    on; NULL is smallest.  With ``available_now`` the query takes what has arrived and stops.
    """
    ranked = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*ranked)))
    writer = best.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The best row of every key after the last finished micro-batch."""
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.max.*")
