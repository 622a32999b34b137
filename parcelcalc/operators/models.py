"""Smoothed weight-class mix, shipment forecasts and full-year estimates, computed with aggregations.

All are fitted with plain grouped sums: no
rows are collected and no group is handed to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcalc.params import WEIGHT_CLASS_NAMES, MonthWindow, month_key


def kernel_weight_mix(shares: DataFrame, bandwidth: float = 0.15, reach: int = 3, step: float = 0.1) -> DataFrame:
    """Nadaraya-Watson estimate of the class mix for every average weight on a grid.

    ``shares`` holds one row per weighed account (``gewicht_avg`` and the
    ``anteil_<class>`` columns); each row counts once.  Distances are taken
    on ``log(1 + weight)`` with a Gaussian kernel of width ``bandwidth``,
    cut off at ``reach`` widths.  The grid covers the observed averages in
    ``step`` kg steps.  Where no average lies within reach, the width is
    doubled until one does, so every grid weight gets a mix.

    Rows are first summed per distinct average (bounded by the number of
    distinct rounded averages); grid points and support points meet by an
    equi-join on neighbouring kernel buckets, never by a cross join.
    """
    classes = [f"anteil_{c}" for c in WEIGHT_CLASS_NAMES]
    rows = shares.filter(F.col("gewicht_avg").isNotNull() & (F.col("gewicht_avg") >= 0))
    support = (
        rows.groupBy(F.col("gewicht_avg").alias("s_weight"))
        .agg(F.count(F.lit(1)).alias("s_n"), *[F.sum(c).alias(f"s_{c}") for c in classes])
        .checkpoint()
    )
    bounds = support.agg(F.floor(F.min("s_weight") / step).cast("long").alias("lo"), F.ceil(F.max("s_weight") / step).cast("long").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias("i")).select(F.round(F.col("i") * step, 6).alias("gewicht_avg"))
    fitted, width = None, bandwidth
    while not grid.isEmpty():
        now = _kernel_sums(grid, support, classes, width, reach).checkpoint()
        fitted = now if fitted is None else fitted.unionAll(now)
        grid = grid.join(now, "gewicht_avg", "left_anti").checkpoint()
        width *= 2
    fitted = _kernel_sums(grid, support, classes, bandwidth, reach) if fitted is None else fitted
    total = sum((F.col(c) for c in classes[1:]), F.col(classes[0]))
    return fitted.select(
        "gewicht_avg",
        *[F.try_divide(F.col(c), total).alias(f"{c}_modell") for c in classes],
        "stuetze",
    )


def _kernel_sums(grid: DataFrame, support: DataFrame, classes: list[str], width: float, reach: int) -> DataFrame:
    """Kernel-weighted sums for the grid weights that have an observed average within reach."""
    near = support.withColumn("s_log", F.log1p("s_weight")).withColumn("bucket", F.floor(F.col("s_log") / width).cast("long"))
    own = F.floor(F.log1p("gewicht_avg") / width).cast("long")
    points = grid.select("gewicht_avg", F.log1p("gewicht_avg").alias("g_log"), F.explode(F.sequence(own - reach, own + reach)).alias("bucket"))
    pairs = points.join(near, "bucket").filter(F.abs(F.col("g_log") - F.col("s_log")) <= reach * width)
    kernel = F.exp(-0.5 * F.pow((F.col("g_log") - F.col("s_log")) / width, 2))
    return pairs.groupBy("gewicht_avg").agg(
        F.sum(kernel * F.col("s_n")).alias("stuetze"), *[F.sum(kernel * F.col(f"s_{c}")).alias(c) for c in classes]
    )


def median_forecast(monthly: DataFrame, months: MonthWindow, reference, horizon: int = 3) -> DataFrame:
    """Per account its median month, as the forecast of each of the next ``horizon`` months.

    ``monthly`` has one row per account and month (``abrnr``,
    ``jahr_monat``, ``num_sendung``, ``kunden_seit``).  Months of the window
    without rows count as 0; months before the customer-since month are not
    part of the history.  Shipments of small accounts come in bursts, which
    pull a mean or a fitted trend far from the usual month but hardly move
    the median.  Forecasts below 0 are cut to 0.
    """
    keys = months.keys
    shipped = [F.coalesce(F.sum(F.when(F.col("jahr_monat") == k, F.col("num_sendung"))), F.lit(0)) for k in keys]
    accounts = monthly.groupBy("abrnr").agg(F.array(*shipped).alias("months"), F.min("kunden_seit").alias("since"))
    before = sum((F.when(F.col("since") > k, 1).otherwise(0) for k in keys[:-1]), F.lit(0))
    history = F.array_sort(F.slice("months", before + 1, len(keys) - before))
    n = F.size("history")
    middle = (F.get("history", F.floor((n - 1) / 2).cast("int")) + F.get("history", F.floor(n / 2).cast("int"))) / 2
    targets = F.array(*[F.lit(month_key(reference, h)).cast("int") for h in range(horizon)])
    return accounts.withColumn("history", history).select(
        "abrnr", F.explode(targets).alias("prognose_monat"), F.greatest(F.lit(0.0), middle).alias("sendungen_prognose")
    )


def season(profile: DataFrame, months: MonthWindow) -> DataFrame:
    """How the shipments of established accounts spread over the twelve months, per procedure.

    ``anteil`` is the month's share of the year and ``anteil_ab`` that of the month and all
    later ones.  An account is established if it was a customer in the first month.  The
    year is spread evenly where established accounts have no shipments on balance.
    """
    keys = months.keys
    shipped = [F.sum(F.expr(f"if(kunden_seit <= {months.first}, mnt_{k}, 0)")) for k in keys]
    totals = profile.groupBy("verfa").agg(F.array(*shipped).alias("shipped"))
    year = F.aggregate("shipped", F.lit(0).cast("long"), lambda total, x: total + x)
    # Whole numbers are added before dividing, so that months that cancel out give exactly 0.
    spread = F.when(year > 0, F.col("shipped")).otherwise(F.array_repeat(F.lit(1).cast("long"), len(keys)))
    following = F.sum("sendungen").over(Window.partitionBy("verfa").orderBy(F.desc("monat")))
    whole = F.sum("sendungen").over(Window.partitionBy("verfa"))
    rows = totals.select("verfa", F.explode(F.arrays_zip(F.array(*map(F.lit, keys)).alias("monat"), spread.alias("sendungen"))).alias("m"))
    return rows.select("verfa", "m.*").select("verfa", "monat", (F.col("sendungen") / whole).alias("anteil"), (following / whole).alias("anteil_ab"))


def full_year(profile: DataFrame, season_shares: DataFrame, account_costs: DataFrame, months: MonthWindow) -> DataFrame:
    """Shipments, volume and cost of every account, projected to a full year by its procedure's season.

    ``anteil`` is the part of a year that the account's history covers.  Nothing can be
    projected from months whose share is not above 0.
    """
    year = {c: F.expr(" + ".join(f"{c}_{k}" for k in months.keys)) for c in ("mnt", "vol")}
    accounts = profile.select("abrnr", "ekpnr", "verfa", "kunden_seit", year["mnt"].alias("sendungen"), year["vol"].alias("volumen"))
    started = season_shares.select("verfa", F.col("monat").alias("kunden_seit"), "anteil_ab")
    joined = accounts.join(started, ["verfa", "kunden_seit"], "left").join(account_costs.select("abrnr", "kosten"), "abrnr", "left")
    covered = F.when(F.col("kunden_seit") <= months.first, F.lit(1.0)).otherwise(F.col("anteil_ab"))
    projected = [F.when(F.col("anteil") > 0, F.col(c).cast("double") / F.col("anteil")).alias(f"{c}_jahr") for c in ("sendungen", "volumen", "kosten")]
    return joined.withColumn("anteil", covered).select("abrnr", "ekpnr", "verfa", "kunden_seit", "anteil", *projected)
