"""Customer numbers linked through shared shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcalc.operators import graph
from parcelcalc.session import shared_dir
from parcelcalc.sources.tables import Tables


def linked_customer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked customer text: its component (smallest text) and the component's size."""
    shared_dir(spark)
    t = Tables(spark, tables_dir)
    edges = graph.star_edges(graph.shipment_texts(t.scan_events, t.announcements))
    return graph.component_sizes(graph.components(edges))
