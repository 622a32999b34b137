"""Shipment-weight jobs: attribution, weight classes, shares and distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcalc.operators import weights
from parcelcalc.params import as_date, weight_months
from parcelcalc.sources.tables import Tables


def shipment_owner_attribution(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Per shipment and month: latest weighed scan, latest windowed announcement and owner."""
    t = Tables(spark, tables_dir)
    attributed = weights.attribute_owners(t.scan_events, t.announcements, weight_months(as_date(reference_date)))
    return attributed.select("sendungs_code", "jahr_monat", "gewicht", "scan_ekp", "announced_ekp", "owner")


def _owned(spark, tables_dir, reference_date):
    t = Tables(spark, tables_dir)
    return weights.owned_shipments(weights.attribute_owners(t.scan_events, t.announcements, weight_months(as_date(reference_date))))


def shipment_weights(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Per owner account: total weight and shipments per weight class over the weight window."""
    return weights.weight_histogram(_owned(spark, tables_dir, reference_date), ["abrnr", "ekpnr"])


def monthly_shipment_weights(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """The weight histogram per month and owner account, before months are summed."""
    return weights.weight_histogram(_owned(spark, tables_dir, reference_date), ["jahr_monat", "abrnr", "ekpnr"])


def weight_class_shares(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Shipments, average weight and class shares per weighed account and calculation."""
    t = Tables(spark, tables_dir)
    return weights.class_shares(shipment_weights(spark, tables_dir, reference_date), t.contracts)


def weight_distribution(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Expected weight-class mix per rounded average weight."""
    return weights.distribution(weight_class_shares(spark, tables_dir, reference_date))


def calculation_weight_shares(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Class shares per customer and calculation, counts summed before shares are taken."""
    t = Tables(spark, tables_dir)
    return weights.calculation_shares(shipment_weights(spark, tables_dir, reference_date), t.contracts)


def announcement_coverage(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Per month: weighed shipments, announced ones and those whose owner came from the announcement."""
    t = Tables(spark, tables_dir)
    return weights.coverage(weights.attribute_owners(t.scan_events, t.announcements, weight_months(as_date(reference_date))))


def top_shippers(spark: SparkSession, tables_dir: str, reference_date=None, n: int = 20) -> DataFrame:
    """The customers with the most owner-attributed weighed shipments."""
    return weights.top_customers(shipment_weights(spark, tables_dir, reference_date), n)


def shipments_in_several_months(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Shipments whose weighed scans fall into more than one month of the weight window."""
    t = Tables(spark, tables_dir)
    return weights.shipments_in_several_months(weights.weighed_scans(t.scan_events, weight_months(as_date(reference_date))))


def reweighed_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments whose positive scan weights disagree."""
    return weights.reweighed(Tables(spark, tables_dir).scan_events)
