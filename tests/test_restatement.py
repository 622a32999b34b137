"""Stored monthly weights after late deliveries, against weights computed from the whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import diff, rows
from parcelcalc.operators import weights
from parcelcalc.params import MonthWindow, as_date, month_ranges, weight_months
from parcelcalc.plans import restatement
from parcelcalc.plans.weights import monthly_shipment_weights, shipment_weights
from parcelcalc.sources.datasets import DatasetStore


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_stored_weights_equal_those_of_the_whole_tables(spark, request, tables, scratch):
    folder, cut = request.getfixturevalue(tables), dt.datetime(2026, 6, 15)
    report = {r.jahr_monat: r for r in restatement.late_data_restatement(spark, folder, cut, staging_root=scratch).collect()}
    store = DatasetStore(spark, scratch)
    assert not diff(rows(store.read(restatement.MONTHLY).toPandas()), rows(monthly_shipment_weights(spark, folder).toPandas()))
    assert not diff(rows(store.read(restatement.TOTAL).toPandas()), rows(shipment_weights(spark, folder).toPandas()))
    scans, announcements = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("scan_events", "announcements"))
    months = weight_months(as_date(None))
    first = restatement.monthly_weights(scans.filter(F.col("erfasst_ts") < cut), announcements.filter(F.col("load_dtm") < cut), months.keys)
    sums = lambda frame: {r[0]: (r[1], r[2]) for r in frame.groupBy("jahr_monat").agg(F.sum(weights.shipments()), F.sum("gewicht_sum")).collect()}
    for when, expected in (("vorher", sums(first)), ("nachher", sums(monthly_shipment_weights(spark, folder)))):
        for month in months.keys:
            shipments, weight = expected.get(month, (0, 0.0))
            assert report[month][f"sendungen_{when}"] == shipments
            assert report[month][f"gewicht_{when}"] == pytest.approx(weight)
    # All late rows carry their months with them; the earliest months are long closed.
    assert report[202608].betroffen and not report[202508].betroffen


def test_nothing_new_changes_nothing(spark, small, scratch):
    for _ in range(2):
        report = restatement.late_data_restatement(spark, small, dt.datetime(2100, 1, 1), staging_root=scratch).collect()
        assert not any(r.betroffen for r in report) and len(report) == 13
        assert all(r.sendungen_vorher == r.sendungen_nachher for r in report)


def test_months_as_few_windows():
    assert month_ranges([202601, 202512, 202603, 202601]) == [MonthWindow(202512, 202601), MonthWindow(202603, 202603)]
    assert month_ranges([]) == []
