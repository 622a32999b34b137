"""Monthly shipment weights that are stored, and brought up to date after late deliveries.

Late scans and announcements change only the months that they belong to.  These months are
computed again from the events; all others are taken over as they are stored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcalc.operators import weights
from parcelcalc.params import MonthWindow, as_date, month_ranges, weight_months
from parcelcalc.session import scratch_path
from parcelcalc.sources.datasets import DatasetStore
from parcelcalc.sources.tables import Tables

#: Stored datasets: weights per month and account, and their sums over all months.
MONTHLY, TOTAL = "monthly_shipment_weights", "shipment_weights"


def touched_months(scans: DataFrame, announcements: DataFrame, months: MonthWindow) -> list[int]:
    """Months of the window in which newly delivered events can change a weight."""
    parts = [weights.weighed_scans(scans, months), weights.announcements_by_month(announcements, months)]
    found = reduce(DataFrame.unionAll, [p.select("jahr_monat").distinct() for p in parts]).distinct()
    # At most one row for each month of the window.
    return sorted(r[0] for r in found.collect())


def monthly_weights(scans: DataFrame, announcements: DataFrame, months: list[int]) -> DataFrame:
    """Weights per month and account; each run of months reads only its own events."""
    parts = [
        weights.weight_histogram(weights.owned_shipments(weights.attribute_owners(scans, announcements, span)), ["jahr_monat", "abrnr", "ekpnr"])
        for span in month_ranges(months)
    ]
    return reduce(DataFrame.unionAll, parts)


def store_weights(store: DatasetStore, scans: DataFrame, announcements: DataFrame, months: list[int]) -> None:
    """Compute the given months and store them beside the other stored months."""
    if months:
        new = monthly_weights(scans, announcements, months)
        if store.exists(MONTHLY):
            new = store.read(MONTHLY).filter(~F.col("jahr_monat").isin(months)).unionByName(new)
        store.write(MONTHLY, new)
        store.write(TOTAL, weights.sum_of_months(store.read(MONTHLY)))


def change_report(before: DataFrame, after: DataFrame, months: MonthWindow, touched: list[int]) -> DataFrame:
    """Per month whether it was computed again, with shipments and weight before and after."""

    def totals(rows: DataFrame, when: str) -> DataFrame:
        weight = F.sum(F.col("gewicht_sum").cast(weights.WEIGHT_TOTAL)).cast("double")
        return rows.groupBy("jahr_monat").agg(F.sum(weights.shipments()).alias(f"sendungen_{when}"), weight.alias(f"gewicht_{when}"))

    spine = before.sparkSession.createDataFrame([(m, m in touched) for m in months.keys], "jahr_monat int, betroffen boolean")
    joined = spine.join(totals(before, "vorher"), "jahr_monat", "left").join(totals(after, "nachher"), "jahr_monat", "left")
    return joined.na.fill(0).select("jahr_monat", "betroffen", "sendungen_vorher", "sendungen_nachher", "gewicht_vorher", "gewicht_nachher")


def late_data_restatement(
    spark: SparkSession, tables_dir: str, delivered_until: dt.datetime = dt.datetime(2026, 6, 15), reference_date=None, staging_root: str | None = None
) -> DataFrame:
    """How the monthly weights change through everything that was loaded since ``delivered_until``.

    Weights not stored yet are first computed from the events loaded before that time.
    Afterwards the stored weights are those of the whole tables.
    """
    t, months = Tables(spark, tables_dir), weight_months(as_date(reference_date))
    store = DatasetStore(spark, staging_root or scratch_path(spark, "weights"))
    scans, announcements, time = t.scan_events, t.announcements, F.lit(delivered_until).cast("timestamp_ntz")
    if not store.exists(MONTHLY):
        store_weights(store, scans.filter(F.col("erfasst_ts") < time), announcements.filter(F.col("load_dtm") < time), months.keys)
    before = store.read(MONTHLY)
    touched = touched_months(scans.filter(F.col("erfasst_ts") >= time), announcements.filter(F.col("load_dtm") >= time), months)
    store_weights(store, scans, announcements, touched)
    return change_report(before, store.read(MONTHLY), months, touched)
