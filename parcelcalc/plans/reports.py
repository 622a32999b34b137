"""Reports that join the costs, volumes, weights and prices of several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcalc.functions import customer_number
from parcelcalc.operators import costs, profiling
from parcelcalc.params import WEIGHT_CLASS_NAMES, as_date, closed_months
from parcelcalc.plans.accounts import account_profile, monthly_account_volume
from parcelcalc.plans.contracts import account_calculation_mapping
from parcelcalc.plans.costs import cost_drivers_by_month, cost_extracts
from parcelcalc.plans.master import customer_group_master
from parcelcalc.plans.pricing import current_price_list
from parcelcalc.plans.weights import shipment_weights
from parcelcalc.sources.tables import Tables


def _total(column: str, kind: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def _costs(extract: DataFrame, key: str) -> DataFrame:
    cost = F.coalesce("fixkosten", F.lit(0)) + F.coalesce("varkosten", F.lit(0))
    return extract.groupBy(key).agg(F.sum(cost).alias("kosten_12m"))


def corporate_group_report(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Per corporate group its active customers with their twelve-month shipments and parcel costs.

    Customers are summed before they meet the group table, where each has one row.
    """
    shipped = monthly_account_volume(spark, tables_dir, reference_date).groupBy("ekpnr").agg(F.sum("num_sendung").alias("sendungen_12m"))
    billed = _costs(cost_extracts(spark, tables_dir, reference_date), "ekpnr")
    customers = shipped.filter("ekpnr is not null").join(billed.filter("ekpnr is not null"), "ekpnr", "full")
    groups = customer_group_master(spark, tables_dir).groupBy(F.col("ag_ekp").alias("ekpnr")).agg(
        F.min("konzern_code").alias("konzern"), F.min("mac_code").alias("mac")
    )
    level = F.when(F.col("konzern").isNotNull(), "konzern").when(F.col("mac").isNotNull(), "mac").otherwise("kunde")
    return (
        customers.join(groups, "ekpnr", "left")
        .groupBy(level.alias("ebene"), F.coalesce("konzern", "mac", "ekpnr").alias("gruppe"))
        .agg(
            F.count(F.lit(1)).alias("kunden"),
            _total("sendungen_12m", "bigint").alias("sendungen_12m"),
            _total("kosten_12m", "decimal(28,2)").alias("kosten_12m"),
        )
    )


def cost_totals_by_level(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Parcel costs in total and per corporate group, customer, calculation and account.

    An account counts for its smallest calculation, a customer for its smallest group code,
    so that no cost counts twice within a level.
    """
    t = Tables(spark, tables_dir)
    accounts = cost_extracts(spark, t, reference_date).groupBy("abrnr", "ekpnr").agg(*[F.sum(c).alias(c) for c in ("prozessmenge", "fixkosten", "varkosten")])
    calculations = t.contracts.groupBy("abrnr").agg(F.min("kalknr").alias("kalknr"))
    groups = customer_group_master(spark, t).groupBy(F.col("ag_ekp").alias("ekpnr")).agg(F.min("konzern_code").alias("gruppe"))
    return costs.totals_by_level(accounts.join(calculations, "abrnr", "left").join(groups, "ekpnr", "left"))


def largest_accounts(spark: SparkSession, tables_dir: str, reference_date=None, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most shipments in twelve months, with their monthly shipments.

    The monthly columns, whose names depend on the reference date, are taken by pattern.
    The customer number is returned as a number, NULL where it is none.
    """
    accounts = account_profile(spark, tables_dir, reference_date).withColumn("kundennummer", customer_number("ekpnr"))
    order = [F.col("amount_12m").desc_nulls_last(), F.col("abrnr")]
    return profiling.preview(profiling.columns_matching(accounts, "abrnr|kundennummer|amount_12m|mnt_[0-9]+"), order, n)


def volume_source_check(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Per parcel account and closed month the cost drivers' units and volume beside the recorded shipments."""
    months = closed_months(as_date(reference_date))
    parcel = F.substring("abrnr", 11, 2) == "01"
    drivers = cost_drivers_by_month(spark, tables_dir, reference_date).filter(F.col("monat").between(months.first, months.last) & parcel)
    both = F.col("vol_ber").isNotNull() & F.col("num_sendung").isNotNull()
    recorded = (
        Tables(spark, tables_dir)
        .monthly_volume.filter(F.col("jahr").between(*months.years))
        .select(
            F.concat("auftraggeber_ekp", "auftraggeber_verfahren", "auftraggeber_teilnahme").alias("abrnr"),
            (F.col("jahr") * 100 + F.col("monat")).cast("int").alias("monat"),
            "vol_ber",
            "num_sendung",
        )
        .filter(F.col("monat").between(months.first, months.last) & parcel)
        .groupBy("abrnr", "monat")
        .agg(
            F.sum("num_sendung").alias("sendungen"),
            F.try_divide(F.sum(F.when(both, F.col("vol_ber") * F.col("num_sendung"))), F.sum(F.when(both, F.col("num_sendung")))).alias("volumen_je_sendung"),
        )
    )
    joined = drivers.select("abrnr", "monat", "menge", "raummass").join(recorded, ["abrnr", "monat"], "full")
    return joined.select(
        "abrnr",
        "monat",
        "menge",
        "sendungen",
        (F.coalesce("menge", F.lit(0.0)) - F.coalesce("sendungen", F.lit(0))).alias("differenz"),
        "raummass",
        "volumen_je_sendung",
        F.try_divide("raummass", "volumen_je_sendung").alias("verhaeltnis"),
    )


def calculation_profile(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Per customer and price calculation twelve months of shipments, volume, cost and weight, with its price list."""
    accounts = account_calculation_mapping(spark, tables_dir).filter("verfa = '01' and kalknr is not null").select("abrnr", "kalknr").distinct()
    shipped = monthly_account_volume(spark, tables_dir, reference_date).groupBy("abrnr").agg(
        F.sum("num_sendung").alias("sendungen"), F.sum("vol_ber").alias("volumen"), F.min("kunden_seit").alias("kunden_seit")
    )
    costs = _costs(cost_extracts(spark, tables_dir, reference_date), "abrnr")
    weighed = shipment_weights(spark, tables_dir, reference_date).groupBy("abrnr").agg(
        F.sum("gewicht_sum").alias("gewicht"), F.sum(F.expr(" + ".join(WEIGHT_CLASS_NAMES))).alias("gewogen")
    )
    prices = current_price_list(spark, tables_dir).select("ekpnr", "kalknr", "pl", "gueltig_ab", "gueltig_bis")
    summed = (
        accounts.join(shipped, "abrnr", "left")
        .join(costs, "abrnr", "left")
        .join(weighed, "abrnr", "left")
        .groupBy(F.substring("abrnr", 1, 10).alias("ekpnr"), "kalknr")
        .agg(
            F.count(F.lit(1)).alias("konten"),
            F.min("kunden_seit").alias("kunden_seit"),
            _total("sendungen", "bigint").alias("sendungen_12m"),
            _total("volumen", "double").alias("volumen_12m"),
            _total("kosten_12m", "decimal(28,2)").alias("kosten_12m"),
            F.try_divide(F.sum("gewicht"), F.sum("gewogen")).alias("gewicht_avg"),
        )
    )
    per_shipment = F.when(F.col("sendungen_12m") > 0, F.col("kosten_12m").cast("double") / F.col("sendungen_12m"))
    return summed.join(prices, ["ekpnr", "kalknr"], "left").select(
        "ekpnr", "kalknr", "konten", "kunden_seit", "sendungen_12m", "volumen_12m", "kosten_12m",
        per_shipment.alias("kosten_je_sendung"), "gewicht_avg", "pl", "gueltig_ab", "gueltig_bis",
    )
