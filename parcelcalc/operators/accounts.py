"""Account volumes: monthly shipments, customer-since and the trailing profile.

The monthly volume table is filtered on the raw ``jahr`` column first, which
reaches the Parquet scan, and then on the computed ``yyyyMM`` key.  Accounts
are aggregated to one row per account and month before anything is joined,
so the customer-since join sees one row per account on both sides and a
very large shipper cannot skew it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcalc.functions import account_key, customer_of, month_key_from_parts, round_significant
from parcelcalc.operators.relational import exclude_listed
from parcelcalc.params import PROFILE_HORIZONS, MonthWindow

PARTS = ("auftraggeber_ekp", "auftraggeber_verfahren", "auftraggeber_teilnahme")


def with_account(monthly_volume: DataFrame) -> DataFrame:
    """Add ``abrnr`` (the three parts concatenated) and drop rows with a NULL part."""
    return monthly_volume.withColumn("abrnr", account_key(*PARTS)).filter(F.col("abrnr").isNotNull())


def window_rows(monthly_volume: DataFrame, months: MonthWindow) -> DataFrame:
    """Rows of the month window with ``jahr_monat`` and ``abrnr``."""
    y_lo, y_hi = months.years
    return with_account(
        monthly_volume.filter(F.col("jahr").between(y_lo, y_hi))
        .withColumn("jahr_monat", month_key_from_parts("jahr", "monat"))
        .filter(F.col("jahr_monat").between(months.first, months.last))
    )


def base_rows(monthly_volume: DataFrame, excluded: DataFrame, months: MonthWindow) -> DataFrame:
    """Window rows without accounts on the exclusion lists (``excluded`` has column ``key``)."""
    return exclude_listed(window_rows(monthly_volume, months), "abrnr", excluded)


def customer_since(customer_since_rows: DataFrame) -> DataFrame:
    """One row per account with ``since``: its smallest non-NULL customer-since month."""
    return (
        customer_since_rows.filter(F.col("kunden_seit").isNotNull())
        .groupBy("abrnr")
        .agg(F.min("kunden_seit").alias("since"))
    )


def _shipped_volume() -> F.Column:
    return F.col("vol_ber") * F.col("num_sendung")


def monthly_volume_per_account(base: DataFrame, since: DataFrame) -> DataFrame:
    """Per account and month: shipments, volume and the customer-since month.

    ``kunden_seit`` is the smaller of the account's since and the month,
    NULL for accounts without a since.
    """
    monthly = base.groupBy("abrnr", *PARTS, "jahr_monat").agg(
        F.sum(_shipped_volume()).alias("vol_ber"), F.sum("num_sendung").alias("num_sendung")
    )
    joined = monthly.join(since, "abrnr", "left")
    return joined.select(
        "jahr_monat",
        "abrnr",
        F.col("auftraggeber_ekp").alias("ekpnr"),
        F.col("auftraggeber_verfahren").alias("verfa"),
        F.col("auftraggeber_teilnahme").alias("teiln"),
        F.when(F.col("since").isNotNull(), F.least("since", "jahr_monat")).alias("kunden_seit"),
        "vol_ber",
        "num_sendung",
    )


def duplicate_since(monthly: DataFrame) -> DataFrame:
    """Accounts whose monthly rows carry more than one customer-since value."""
    return (
        monthly.filter(F.col("kunden_seit").isNotNull())
        .groupBy("abrnr")
        .agg(F.count_distinct("kunden_seit").alias("anzahl"))
        .filter(F.col("anzahl") > 1)
    )


def missing_since(base: DataFrame, since: DataFrame) -> DataFrame:
    """Active accounts without a customer-since month, with their shipments."""
    per_account = base.groupBy("abrnr").agg(F.coalesce(F.sum("num_sendung"), F.lit(0)).alias("sendungen"))
    return per_account.join(since, "abrnr", "left_anti")


def _plus(terms: list[str]) -> str:
    return " + ".join(terms)


def profile(base: DataFrame, since: DataFrame, months: MonthWindow, horizons=PROFILE_HORIZONS) -> DataFrame:
    """One row per account with monthly columns and trailing horizons.

    All 24 monthly sums come from one aggregation over the long table;
    ``mnt_<yyyyMM>`` counts shipments and ``vol_<yyyyMM>`` shipped volume.
    ``amount_<hh>m`` and ``vol_<hh>m_avg`` cover the last ``hh`` months and
    are NULL unless the account was a customer at the start of that span.
    The wide expressions are written as SQL text: one call each instead of
    hundreds of small column calls while the plan is built.
    """
    keys = months.keys
    aggs = [F.min("jahr_monat").alias("__first")]
    aggs += [F.expr(f"sum(CASE WHEN jahr_monat = {k} THEN num_sendung END)").alias(f"mnt_{k}") for k in keys]
    aggs += [F.expr(f"sum(CASE WHEN jahr_monat = {k} THEN vol_ber * num_sendung END)").alias(f"vol_{k}") for k in keys]
    per_account = base.groupBy("abrnr", *PARTS).agg(*aggs)
    joined = per_account.join(since, "abrnr", "inner")
    cols = [
        "abrnr",
        F.col("auftraggeber_ekp").alias("ekpnr"),
        F.col("auftraggeber_verfahren").alias("verfa"),
        F.col("auftraggeber_teilnahme").alias("teiln"),
        F.least("since", "__first").alias("kunden_seit"),
    ]
    cols += [F.expr(f"CAST(coalesce(mnt_{k}, 0) AS BIGINT)").alias(f"mnt_{k}") for k in keys]
    cols += [F.expr(f"coalesce(vol_{k}, 0D)").alias(f"vol_{k}") for k in keys]
    wide = joined.select(*cols)
    out = []
    for h in horizons:
        span = keys[-h:]
        amount = _plus([f"mnt_{k}" for k in span])
        volume = _plus([f"vol_{k}" for k in span])
        active = f"kunden_seit <= {span[0]}"
        out.append(F.expr(f"CASE WHEN {active} THEN {amount} END").alias(f"amount_{h:02d}m"))
        average = f"rint(try_divide({volume}, CAST({amount} AS DOUBLE)) * 100D) / 100D"
        out.append(F.expr(f"CASE WHEN {active} THEN {average} END").alias(f"vol_{h:02d}m_avg"))
    return wide.select("*", *out)


def profile_history(base: DataFrame, since: DataFrame, references: Sequence[dt.date], horizons=PROFILE_HORIZONS) -> DataFrame:
    """The trailing horizons of the profile for several reference dates at once.

    ``base`` holds the twelve months before each of ``references``, which follow each other
    by a month.  Window frames run over month numbers, not over rows, so a month without
    volumes counts as zero.  An account has at most one row for each month and reference
    date, however large it is.
    """

    def number(day: dt.date) -> int:
        return day.year * 12 + day.month - 1

    months = F.expr("jahr_monat div 100 * 12 + jahr_monat % 100 - 1").cast("int")
    monthly = base.groupBy("abrnr", *PARTS, months.alias("month")).agg(
        F.coalesce(F.sum("num_sendung"), F.lit(0)).alias("amount"),
        F.coalesce(F.sum(_shipped_volume()), F.lit(0.0)).alias("volume"),
        F.min("jahr_monat").alias("jahr_monat"),
    )
    # A row without volumes for the last month before every reference date.
    ends = F.explode(F.sequence(F.lit(number(references[0]) - 1), F.lit(number(references[-1]) - 1)))
    nothing = [F.lit(0).cast("long").alias("amount"), F.lit(0.0).alias("volume"), F.lit(True).alias("asked")]
    asked = monthly.select("abrnr", *PARTS).distinct().select("*", ends.alias("month"), *nothing)
    by_month = Window.partitionBy("abrnr", *PARTS).orderBy("month")
    frames = {h: by_month.rangeBetween(1 - h, 0) for h in {*horizons, 12}}
    sums = {f"{c}_{h}": F.sum(c).over(frames[h]) for h in horizons for c in ("amount", "volume")}
    rows = (
        monthly.unionByName(asked, allowMissingColumns=True)
        .withColumns({**sums, "first": F.min("jahr_monat").over(frames[12])})
        .filter("asked and first is not null")
        .join(since, "abrnr")
        .withColumn("kunden_seit", F.least("since", "first"))
    )
    started = F.expr("kunden_seit div 100 * 12 + kunden_seit % 100 - 1")
    columns = []
    for h in horizons:
        known = started <= F.col("month") - (h - 1)
        average = F.rint(F.try_divide(F.col(f"volume_{h}"), F.col(f"amount_{h}").cast("double")) * 100) / 100
        columns += [F.when(known, F.col(f"amount_{h}")).alias(f"amount_{h:02d}m"), F.when(known, average).alias(f"vol_{h:02d}m_avg")]
    reference = F.expr("make_date((month + 1) div 12, (month + 1) % 12 + 1, 1)")
    return rows.select(reference.alias("stichtag"), "abrnr", F.col("auftraggeber_ekp").alias("ekpnr"), "kunden_seit", *columns)


def activity_months(window: DataFrame, since: DataFrame) -> DataFrame:
    """Per account: active months in the window, first and last, and customer-since."""
    active = window.filter(F.col("num_sendung") > 0)
    per_account = active.groupBy("abrnr").agg(
        F.count_distinct("jahr_monat").alias("aktive_monate"),
        F.min("jahr_monat").alias("erster_monat"),
        F.max("jahr_monat").alias("letzter_monat"),
    )
    joined = per_account.join(since, "abrnr", "left")
    return joined.select(
        "abrnr",
        "aktive_monate",
        "erster_monat",
        "letzter_monat",
        F.col("since").alias("kunden_seit"),
        (F.col("since") > F.col("erster_monat")).alias("seit_nach_erstem"),
    )


def shipment_totals(rows: DataFrame) -> DataFrame:
    """Per account: total shipments (NULL counts skipped, 0 when none)."""
    return rows.groupBy("abrnr").agg(F.coalesce(F.sum("num_sendung"), F.lit(0)).cast("long").alias("sendungen"))


def significant_buckets(rows: DataFrame) -> DataFrame:
    """Per account: total shipments and the total at two significant digits."""
    return shipment_totals(rows).select("abrnr", "sendungen", round_significant("sendungen").alias("gerundet"))


def key_cardinality(monthly_volume: DataFrame) -> DataFrame:
    """Rows, distinct customers and distinct complete accounts per procedure code."""
    return monthly_volume.groupBy("auftraggeber_verfahren").agg(
        F.count(F.lit(1)).alias("zeilen"),
        F.count_distinct("auftraggeber_ekp").alias("kunden"),
        F.count_distinct(*PARTS).alias("konten"),
    )


def rollup_to_holder(profile_rows: DataFrame, holders: DataFrame, months: MonthWindow) -> DataFrame:
    """Profiles per paying customer: the framework holder, else the account's customer."""
    keys = months.keys
    shipments = F.expr(_plus([f"mnt_{k}" for k in keys]))
    volume = F.expr(_plus([f"vol_{k}" for k in keys]))
    joined = profile_rows.join(holders, "abrnr", "left")
    payer = F.coalesce(F.col("holder"), customer_of("abrnr"))
    return joined.groupBy(payer.alias("ekpnr")).agg(
        F.count(F.lit(1)).alias("konten"),
        F.sum(shipments).cast("long").alias("sendungen_12m"),
        F.sum(volume).alias("volumen_12m"),
    )
