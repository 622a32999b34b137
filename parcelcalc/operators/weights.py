"""Shipment weights: owner attribution, weight classes, shares and distribution.

The weight extract covers several months.  Each month keeps, per shipment,
its latest weighed scan of that month and its latest announcement loaded in
the month's window (30 days before the first day to the last day).  Instead
of one query per month, both event logs are scanned once: scans carry their
event month, and every announcement is exploded to the (at most three)
months whose window contains its load day.  Both sides are then reduced to
one row per (shipment, month) and joined on that key; both reductions hash
the data on the same key, so the join needs no further shuffle.  The
shipment code, not the customer, is the partitioning key, so a very large
shipper spreads over all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcalc.functions import account_key, is_valid_customer, round_half_even, safe_ratio, strip_text
from parcelcalc.functions.periods import month_key_of
from parcelcalc.operators.relational import latest_per_key
from parcelcalc.params import ANNOUNCEMENT_LOOKBACK_DAYS, WEIGHT_CLASS_EDGES, WEIGHT_CLASS_NAMES, MonthWindow

WEIGHT_TOTAL = "decimal(24,3)"


def weighed_scans(scan_events: DataFrame, months: MonthWindow) -> DataFrame:
    """Scans with a positive weight in the month window, with ``jahr_monat``."""
    return scan_events.filter(
        F.col("ereignis_datum").between(F.lit(months.first_day), F.lit(months.last_day)) & (F.col("gewicht") > 0)
    ).withColumn("jahr_monat", month_key_of("ereignis_datum"))


def latest_scans(scans: DataFrame) -> DataFrame:
    """Per shipment and month the latest scan: latest day, then higher weight,
    then greater customer (NULL last); procedure and participation settle the rest."""
    order = [
        F.col("ereignis_datum").desc(),
        F.col("gewicht").desc(),
        F.col("auftraggeber_ekp").desc_nulls_last(),
        F.col("verf").desc_nulls_last(),
        F.col("teiln").desc_nulls_last(),
    ]
    return latest_per_key(scans, ["sendungs_code", "jahr_monat"], order)


def announcements_by_month(announcements: DataFrame, months: MonthWindow, lookback_days: int = ANNOUNCEMENT_LOOKBACK_DAYS) -> DataFrame:
    """Announcements exploded to every window month whose window holds their load day.

    A load on day d serves month M when M's first day minus the lookback is
    on or before d and M's last day is on or after d, i.e. the months from
    month(d) to month(d + lookback).
    """
    lo = months.first_day - dt.timedelta(days=lookback_days)
    hi = months.last_day + dt.timedelta(days=1)
    day = F.to_date("load_dtm")
    served = F.sequence(
        F.trunc(day, "month"), F.trunc(F.date_add(day, lookback_days), "month"), F.expr("interval 1 month")
    )
    return (
        announcements.filter((F.col("load_dtm") >= F.lit(dt.datetime.combine(lo, dt.time())))
                             & (F.col("load_dtm") < F.lit(dt.datetime.combine(hi, dt.time()))))
        .withColumn("__served", F.explode(served))
        .withColumn("jahr_monat", month_key_of("__served"))
        .drop("__served")
        .filter(F.col("jahr_monat").between(months.first, months.last))
    )


def latest_announcements(announcements: DataFrame) -> DataFrame:
    """Per shipment and month the latest load, then the greater customer (NULL last)."""
    order = [
        F.col("load_dtm").desc(),
        F.col("ekp_no").desc_nulls_last(),
        F.col("verf").desc_nulls_last(),
        F.col("teiln").desc_nulls_last(),
    ]
    return latest_per_key(announcements, ["shipment_code", "jahr_monat"], order)


def attribute_owners(scan_events: DataFrame, announcements: DataFrame, months: MonthWindow) -> DataFrame:
    """One row per shipment and month with a weighed scan, and its owner.

    Columns: ``sendungs_code``, ``jahr_monat``, ``gewicht``, ``scan_ekp``,
    ``announced_ekp``, ``owner``, ``announced`` (a windowed announcement was
    kept), and ``owner_verf``/``owner_teiln`` of the row that supplied the owner.
    """
    return attribute(weighed_scans(scan_events, months), announcements_by_month(announcements, months))


def attribute(scans_by_month: DataFrame, announcements_by_month: DataFrame) -> DataFrame:
    """Attribute owners from scans and announcements already assigned to their months.

    ``scans_by_month`` holds weighed scans with ``jahr_monat``;
    ``announcements_by_month`` holds announcements once per month they serve.
    """
    return with_owners(latest_scans(scans_by_month), latest_announcements(announcements_by_month))


def with_owners(scans: DataFrame, announcements: DataFrame) -> DataFrame:
    """Join scans and announcements that are already reduced to one per shipment and month."""
    anns = announcements.select(
        F.col("shipment_code").alias("sendungs_code"),
        "jahr_monat",
        F.col("ekp_no").alias("announced_ekp"),
        F.col("verf").alias("a_verf"),
        F.col("teiln").alias("a_teiln"),
        F.lit(True).alias("announced"),
    )
    joined = scans.join(anns, ["sendungs_code", "jahr_monat"], "left")
    from_announcement = F.col("announced_ekp").isNotNull()
    return joined.select(
        "sendungs_code",
        "jahr_monat",
        "gewicht",
        F.col("auftraggeber_ekp").alias("scan_ekp"),
        "announced_ekp",
        F.coalesce("announced_ekp", "auftraggeber_ekp").alias("owner"),
        F.coalesce("announced", F.lit(False)).alias("announced"),
        F.when(from_announcement, F.col("a_verf")).otherwise(F.col("verf")).alias("owner_verf"),
        F.when(from_announcement, F.col("a_teiln")).otherwise(F.col("teiln")).alias("owner_teiln"),
    )


def owned_shipments(attributed: DataFrame) -> DataFrame:
    """Shipment-months whose owner is a valid customer, with ``ekpnr`` and ``abrnr``.

    ``ekpnr`` is the trimmed owner; ``abrnr`` adds the owner row's procedure
    and participation when both are known, else it is the customer alone.
    """
    ekpnr = strip_text("owner")
    full = account_key(ekpnr, "owner_verf", "owner_teiln")
    return attributed.filter(is_valid_customer("owner")).select(
        "sendungs_code",
        "jahr_monat",
        "gewicht",
        F.coalesce(full, ekpnr).alias("abrnr"),
        ekpnr.alias("ekpnr"),
    )


def _class_conditions() -> list[tuple[str, str]]:
    """(column name, SQL condition on ``gewicht``) for each weight class."""
    out, lower = [], None
    for edge, name in zip(WEIGHT_CLASS_EDGES, WEIGHT_CLASS_NAMES):
        cond = f"gewicht <= {edge}" if lower is None else f"gewicht > {lower} AND gewicht <= {edge}"
        out.append((name, cond))
        lower = edge
    out.append((WEIGHT_CLASS_NAMES[-1], f"gewicht > {WEIGHT_CLASS_EDGES[-1]}"))
    return out


def weight_histogram(owned: DataFrame, keys: list[str]) -> DataFrame:
    """Total weight and one shipment count per weight class, per ``keys``.

    Weights are summed as decimals (they carry three places), so the total
    does not depend on the order in which partitions are combined.
    """
    return owned.groupBy(*keys).agg(
        F.sum(F.col("gewicht").cast(WEIGHT_TOTAL)).cast("double").alias("gewicht_sum"),
        *[F.expr(f"count_if({cond})").alias(name) for name, cond in _class_conditions()],
    )


def sum_of_months(monthly: DataFrame) -> DataFrame:
    """The histogram of the whole window from the monthly ones."""
    return monthly.groupBy("abrnr", "ekpnr").agg(
        F.sum(F.col("gewicht_sum").cast(WEIGHT_TOTAL)).cast("double").alias("gewicht_sum"), *[F.sum(c).alias(c) for c in WEIGHT_CLASS_NAMES]
    )


SHIPMENTS = " + ".join(WEIGHT_CLASS_NAMES)


def shipments() -> Column:
    """Shipments of a weight row: the sum of its class counts."""
    return F.expr(SHIPMENTS)


def in_range_contracts(contracts: DataFrame) -> DataFrame:
    """Contract rows of valid customers that name a calculation."""
    return contracts.filter(is_valid_customer("ekpnr") & F.col("kalknr").isNotNull()).select("abrnr", "kalknr")


def _shares() -> list[Column]:
    """Class share columns, each count over the row's shipments, six places, halves to even."""
    return [
        F.expr(f"rint(try_divide(CAST({c} AS DOUBLE), CAST({SHIPMENTS} AS DOUBLE)) * 1000000D) / 1000000D").alias(f"anteil_{c}")
        for c in WEIGHT_CLASS_NAMES
    ]


def class_shares(weights: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per weighed account and each matching contract row: shipments, average weight, class shares."""
    joined = weights.join(in_range_contracts(contracts), "abrnr", "inner")
    anz = shipments()
    return joined.select(
        "abrnr",
        "ekpnr",
        "kalknr",
        anz.alias("anz_sdg"),
        round_half_even(safe_ratio("gewicht_sum", anz), 1).alias("gewicht_avg"),
        *_shares(),
    )


def calculation_shares(weights: DataFrame, contracts: DataFrame) -> DataFrame:
    """Class shares per (customer, calculation), counts summed before shares are taken."""
    joined = weights.join(in_range_contracts(contracts), "abrnr", "inner")
    summed = joined.groupBy("ekpnr", "kalknr").agg(
        F.sum(F.col("gewicht_sum").cast(WEIGHT_TOTAL)).cast("double").alias("gewicht_sum"),
        *[F.sum(c).alias(c) for c in WEIGHT_CLASS_NAMES],
    )
    anz = shipments()
    return summed.select(
        "ekpnr",
        "kalknr",
        "gewicht_sum",
        anz.alias("anz_sdg"),
        round_half_even(safe_ratio("gewicht_sum", anz), 1).alias("gewicht_avg"),
        *_shares(),
    )


def _quotient(total: str, count: str) -> str:
    """SQL for the whole number nearest to ``total / count``, ties to the even one, without fractions in between."""
    rest = f"2 * ({total} % {count})"
    return f"{total} div {count} + IF({rest} > {count} OR ({rest} = {count} AND ({total} div {count}) % 2 = 1), 1, 0)"


def distribution(shares: DataFrame) -> DataFrame:
    """Expected class mix per rounded average weight; every row weighs equally.

    Shares carry six places.  They are summed, and the means rounded, as whole
    millionths, so neither the order of the rows nor a tie at the seventh place
    depends on how doubles round.
    """
    grouped = shares.filter(F.col("gewicht_avg").isNotNull()).groupBy(F.col("gewicht_avg").alias("gewicht_avg_est")).agg(
        *[F.expr(f"CAST(sum(CAST(anteil_{c} AS DECIMAL(30,6))) * 1000000 AS BIGINT)").alias(c) for c in WEIGHT_CLASS_NAMES]
    )
    rows = grouped.withColumn("rows", F.expr(f"nullif({_quotient('(' + SHIPMENTS + ')', '1000000L')}, 0)"))
    return rows.select(
        "gewicht_avg_est",
        F.expr("CAST(coalesce(rows, 0) AS DOUBLE)").alias("anz_kunde"),
        *[F.expr(f"({_quotient(c, 'rows')}) / 1000000D").alias(f"anteil_{c}_est") for c in WEIGHT_CLASS_NAMES],
    )


def coverage(attributed: DataFrame) -> DataFrame:
    """Per month: weighed shipments, announced ones and those re-owned by the announcement."""
    rekeyed = F.col("announced_ekp").isNotNull() & (
        F.col("scan_ekp").isNull() | (F.col("announced_ekp") != F.col("scan_ekp"))
    )
    return (
        attributed.groupBy("jahr_monat")
        .agg(
            F.count(F.lit(1)).alias("sendungen"),
            F.count_if("announced").alias("angekuendigt"),
            F.count_if(rekeyed).alias("umgeschluesselt"),
        )
        .withColumn("anteil_angekuendigt", safe_ratio("angekuendigt", "sendungen"))
    )


def top_customers(weights: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most shipments, ranked 1..n (ties by customer)."""
    per_customer = weights.groupBy("ekpnr").agg(
        F.sum(shipments()).cast("long").alias("sendungen"),
        F.sum(F.col("gewicht_sum").cast(WEIGHT_TOTAL)).cast("double").alias("gewicht_sum"),
    )
    top = per_customer.orderBy(F.col("sendungen").desc(), F.col("ekpnr").asc_nulls_last()).limit(n)
    # The window runs over the n rows left after the limit only.
    rank = F.row_number().over(Window.orderBy(F.col("sendungen").desc(), F.col("ekpnr").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rang"), "ekpnr", "sendungen", "gewicht_sum")


def shipments_in_several_months(scans: DataFrame) -> DataFrame:
    """Shipments whose weighed scans fall into two or more months."""
    return (
        scans.groupBy("sendungs_code")
        .agg(
            F.count_distinct("jahr_monat").alias("monate"),
            F.min("jahr_monat").alias("erster_monat"),
            F.max("jahr_monat").alias("letzter_monat"),
        )
        .filter(F.col("monate") >= 2)
    )


def reweighed(scan_events: DataFrame) -> DataFrame:
    """Shipments whose positive scan weights disagree."""
    return (
        scan_events.filter(F.col("gewicht") > 0)
        .groupBy("sendungs_code")
        .agg(
            F.count(F.lit(1)).alias("scans"),
            F.min("gewicht").alias("min_gewicht"),
            F.max("gewicht").alias("max_gewicht"),
        )
        .filter(F.col("min_gewicht") != F.col("max_gewicht"))
    )

