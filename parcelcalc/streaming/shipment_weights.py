"""Shipment weights maintained from streams of scans and announcements.

Scans and announcements arrive in load order, some of them months late.  A late row can
replace the latest scan or announcement of a shipment in an earlier month and so move that
shipment-month to another owner.  The stream therefore keeps, per shipment and month, the
latest weighed scan and the latest announcement of the month's window (``best_rows``); the
weights follow from these rows by the operators of the batch job.

The state is bounded by the weight window; use a new checkpoint for each reference month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelcalc.operators import weights
from parcelcalc.params import MonthWindow, as_date, weight_months
from parcelcalc.streaming import best_rows

KEY = ("sendungs_code", "jahr_monat", "gescannt")


def keyed_events(scans: DataFrame, announcements: DataFrame, months: MonthWindow) -> DataFrame:
    """Both sources as rows of one shipment and month, with the columns in the order that ranks them.

    Scans keep their event month when weighed; announcements are repeated for every month
    whose window holds their load day.
    """
    scanned = weights.weighed_scans(scans, months).select(
        "sendungs_code", "jahr_monat", F.lit(True).alias("gescannt"), "ereignis_datum", "gewicht", F.col("auftraggeber_ekp").alias("ekp"), "verf", "teiln"
    )
    announced = weights.announcements_by_month(announcements, months).select(
        F.col("shipment_code").alias("sendungs_code"), "jahr_monat", F.lit(False).alias("gescannt"), "load_dtm", F.col("ekp_no").alias("ekp"), "verf", "teiln"
    )
    rows = scanned.unionByName(announced, allowMissingColumns=True)
    return rows.select(*KEY, "ereignis_datum", "gewicht", "load_dtm", "ekp", "verf", "teiln")


def start(scans: DataFrame, announcements: DataFrame, checkpoint: str, reference_date=None, available_now: bool = True) -> StreamingQuery:
    """Start maintaining weights from streaming ``scans`` and ``announcements``."""
    events = keyed_events(scans, announcements, weight_months(as_date(reference_date)))
    return best_rows.keep(events, KEY, checkpoint, available_now)


def result(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Weights of the whole window per (abrnr, ekpnr), from all rows that have arrived."""
    rows = best_rows.read(spark, checkpoint)
    scans = rows.filter("gescannt").withColumnRenamed("ekp", "auftraggeber_ekp")
    announced = rows.filter("not gescannt").withColumnsRenamed({"sendungs_code": "shipment_code", "ekp": "ekp_no"})
    return weights.weight_histogram(weights.owned_shipments(weights.with_owners(scans, announced)), ["abrnr", "ekpnr"])
