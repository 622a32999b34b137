"""Data-quality jobs over the event sources and master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcalc.operators import quality
from parcelcalc.sources.tables import Tables


def source_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest scan day and announcement load time."""
    t = Tables(spark, tables_dir)
    return quality.date_range(t.scan_events, "ereignis_datum", "scan_events").unionByName(
        quality.date_range(t.announcements, "load_dtm", "announcements")
    )


def scan_month_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds, lookback start, day key and neighbours of every month with scans."""
    return quality.month_calendar(Tables(spark, tables_dir).scan_events)


def normalized_customer_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer text of the event sources and its normalised 10-character form."""
    t = Tables(spark, tables_dir)
    values = t.scan_events.select(F.col("auftraggeber_ekp").alias("roh")).unionAll(
        t.announcements.select(F.col("ekp_no").alias("roh"))
    )
    return quality.normalized_codes(values)


def duplicate_scan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan rows delivered more than once, with their count."""
    return quality.duplicate_rows(Tables(spark, tables_dir).scan_events)


def late_scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event month: scan rows loaded after the month closed and the longest delay."""
    return quality.late_scans(Tables(spark, tables_dir).scan_events)


def customer_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable customer-number values by source column and reason."""
    t = Tables(spark, tables_dir)
    return quality.range_violations(
        [
            ("scan_events.auftraggeber_ekp", t.scan_events, "auftraggeber_ekp"),
            ("announcements.ekp_no", t.announcements, "ekp_no"),
            ("contracts.ekpnr", t.contracts, "ekpnr"),
            ("customer_groups.ag_ekp", t.customer_groups, "ag_ekp"),
        ]
    )


def approx_distinct_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct shipments per raw shipper value and month."""
    return quality.approx_distinct_shipments(Tables(spark, tables_dir).scan_events)


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate weight quantiles per procedure code."""
    return quality.approx_weight_quantiles(Tables(spark, tables_dir).scan_events)
