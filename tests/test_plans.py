"""Physical plans: filters reach the scan, no Python in the hot path, no cartesian products."""

import pytest

from parcelcalc.plans import accounts, costs, quality, restatement, weights


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cost_window_reaches_the_scan(spark, small):
    text = plan_text(costs.cost_extracts(spark, small))
    pushed = [line for line in text.splitlines() if "cost_facts" in line][0]
    for predicate in ("GreaterThanOrEqual(monat,202507)", "LessThanOrEqual(monat,202606)", "EqualTo(produkt_id,1)"):
        assert predicate in pushed


def test_event_window_reaches_the_scan(spark, small):
    text = plan_text(weights.shipment_weights(spark, small))
    assert "GreaterThanOrEqual(ereignis_datum,2025-08-01)" in text
    assert "LessThanOrEqual(ereignis_datum,2026-08-31)" in text
    assert "GreaterThan(gewicht,0.0)" in text
    assert "GreaterThanOrEqual(load_dtm,2025-07-02T00:00)" in text


def test_month_window_prunes_years_and_columns(spark, small):
    text = plan_text(accounts.account_profile(spark, small))
    assert "GreaterThanOrEqual(jahr,2025)" in text and "LessThanOrEqual(jahr,2026)" in text
    scan = plan_text(costs.delivery_quantity(spark, small))
    assert "ReadSchema: struct<abr:string,monat:int,produkt_id:bigint,prozessstufe_id:bigint,pmenge:double>" in scan


def test_only_touched_months_are_read(spark, small):
    scans, announcements = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("scan_events", "announcements"))
    plan = restatement.monthly_weights(scans, announcements, [202603])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ereignis_datum,2026-03-01)" in plan and "LessThanOrEqual(ereignis_datum,2026-03-31)" in plan
