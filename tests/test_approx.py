"""Approximate aggregates stay within their stated error."""

import pytest
from pyspark.sql import functions as F

from parcelcalc.functions import is_valid_customer, strip_text
from parcelcalc.functions.periods import month_key_of
from parcelcalc.params import as_date, closed_months
from parcelcalc.plans import summaries
from parcelcalc.plans.quality import approx_distinct_shipments, approx_weight_quantiles


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, tables):
    small = f"{data_root}/{tables}"
    scans = spark.read.parquet(f"{small}/scan_events.parquet")
    exact = scans.groupBy("auftraggeber_ekp", month_key_of("ereignis_datum").alias("jahr_monat")).agg(
        F.count_distinct("sendungs_code").alias("exact")
    )
    got = approx_distinct_shipments(spark, small)
    joined = got.join(exact, [got.auftraggeber_ekp.eqNullSafe(exact.auftraggeber_ekp), got.jahr_monat == exact.jahr_monat], "full")
    assert joined.count() == exact.count() == got.count()
    assert joined.filter(F.abs(F.col("sendungen") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_quantiles_within_rank_error(spark, small):
    scans = spark.read.parquet(f"{small}/scan_events.parquet").filter("gewicht > 0").toPandas()
    got = approx_weight_quantiles(spark, small).toPandas()
    for _, row in got.iterrows():
        group = scans[scans.verf.isna()] if row.verf is None else scans[scans.verf == row.verf]
        weights = group.gewicht.sort_values().to_numpy()
        n = len(weights)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = (weights < value).sum()
            high = (weights <= value).sum()
            assert low - 0.01 * n <= q * n <= high + 0.01 * n


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_shipper_spans_from_monthly_summaries(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    found = {(r.ekpnr, r.monate): r for r in summaries.shipper_span_profile(spark, folder, staging_root=scratch).collect()}
    scans = spark.read.parquet(f"{folder}/scan_events.parquet").filter(F.col("gewicht") > 0).filter(is_valid_customer("auftraggeber_ekp"))
    rows = scans.select(strip_text("auftraggeber_ekp").alias("ekpnr"), "ereignis_datum", "sendungs_code", "gewicht").toPandas()
    exact = 0
    for months in (1, 3, 6, 9, 12):
        window = closed_months(as_date(None), months)
        inside = rows[(rows.ereignis_datum >= window.first_day) & (rows.ereignis_datum <= window.last_day)]
        for customer, own in inside.groupby("ekpnr"):
            exact += 1
            row, n, shipments = found[customer, months], len(own), own.sendungs_code.nunique()
            assert row.scans == n and abs(row.sendungen - shipments) <= max(1, 0.05 * shipments)
            for share, weight in ((0.5, row.gewicht_p50), (0.9, row.gewicht_p90)):
                below, upto = (own.gewicht < weight).sum() + 1, (own.gewicht <= weight).sum()
                assert upto >= below and below - 0.02 * n - 1 <= share * n <= upto + 0.02 * n + 1
    assert exact == len(found)


def test_a_span_is_answered_without_the_scans(spark, small, scratch):
    summaries.shipper_span_profile(spark, small, staging_root=scratch)
    # The second call gets a folder without tables.
    assert summaries.shipper_span_profile(spark, scratch, staging_root=scratch).count() > 0
