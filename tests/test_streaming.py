"""Streaming jobs end equal to their batch results, across restarts and late rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import diff, rows
from parcelcalc.operators import weights
from parcelcalc.params import as_date, weight_months
from parcelcalc.plans.weights import shipment_weights
from parcelcalc.sources.tables import SCHEMAS
from parcelcalc.streaming import shipment_weights as weight_stream


def arriving(spark, folder, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 3).parquet(f"{folder}/{name}")


def deliver(df, folder, name):
    df.write.mode("append").parquet(f"{folder}/{name}")


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_weight_stream_with_late_rows(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    scans, announcements = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("scan_events", "announcements"))
    cuts = ["2000-01-01", "2026-01-15", "2026-05-01", "2100-01-01"]
    for since, until in zip(cuts, cuts[1:], strict=False):
        deliver(scans.filter((F.col("erfasst_ts") >= since) & (F.col("erfasst_ts") < until)), scratch, "scan_events")
        deliver(announcements.filter((F.col("load_dtm") >= since) & (F.col("load_dtm") < until)), scratch, "announcements")
        events = (arriving(spark, scratch, name) for name in ("scan_events", "announcements"))
        weight_stream.start(*events, f"{scratch}/checkpoint").awaitTermination()
    got = weight_stream.result(spark, f"{scratch}/checkpoint")
    assert not diff(rows(got.toPandas()), rows(shipment_weights(spark, folder).toPandas()))


def test_a_late_announcement_moves_a_shipment_to_another_owner(spark, scratch):
    # Rows made up for the test.
    scan = ("S1", 2.5, "5000000001", dt.date(2026, 3, 5), "01", "01", dt.datetime(2026, 3, 5, 9))
    late = ("S1", "5000000002", dt.datetime(2026, 3, 1), "01", "02")
    owners = []
    for new_scans, new_announcements in (([scan], []), ([], [late]), ([scan], [])):
        deliver(spark.createDataFrame(new_scans, SCHEMAS["scan_events"]), scratch, "scan_events")
        deliver(spark.createDataFrame(new_announcements, SCHEMAS["announcements"]), scratch, "announcements")
        events = (arriving(spark, scratch, name) for name in ("scan_events", "announcements"))
        weight_stream.start(*events, f"{scratch}/checkpoint").awaitTermination()
        owners += [(r.abrnr, r.gewicht_sum, r.gewicht_bis05kg) for r in weight_stream.result(spark, f"{scratch}/checkpoint").collect()]
    assert owners == [("50000000010101", 2.5, 1), ("50000000020102", 2.5, 1), ("50000000020102", 2.5, 1)]


def test_weight_stream_runs_no_python(spark, small):
    events = weight_stream.keyed_events(
        spark.read.parquet(f"{small}/scan_events.parquet"), spark.read.parquet(f"{small}/announcements.parquet"), weight_months(as_date(None))
    )
    scans = events.filter("gescannt").withColumnRenamed("ekp", "auftraggeber_ekp")
    announced = events.filter("not gescannt").withColumnsRenamed({"sendungs_code": "shipment_code", "ekp": "ekp_no"})
    plan = weights.with_owners(scans, announced)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
