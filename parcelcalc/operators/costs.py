"""Cost report extracts: process costs, cost drivers and delivery quantities.

All of them read the cost facts of a month window, filtered on the raw
``monat`` and ``produkt_id`` columns so that both predicates reach the Parquet
scan.  Aggregations are plain sums with partial aggregation before the
shuffle, so a very large account costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcalc.functions import customer_of, safe_ratio
from parcelcalc.operators.relational import exclude_listed
from parcelcalc.params import MonthWindow, Product

COST_TOTAL = "decimal(28,2)"


def window_cost_lines(cost_facts: DataFrame, months: MonthWindow, product: Product) -> DataFrame:
    """Cost lines of the product booked in the month window."""
    return cost_facts.filter(
        F.col("monat").between(months.first, months.last) & F.col("produkt_id").isin(*product.cost_product_ids)
    )


def monthly_costs(cost_facts: DataFrame, promotional: DataFrame, months: MonthWindow, product: Product) -> DataFrame:
    """Total cost per account and month, from the lines that ``process_costs`` sums."""
    lines = exclude_listed(window_cost_lines(cost_facts, months, product), "abr", promotional)
    cost = F.coalesce("fix_kosten", F.lit(0)) + F.coalesce("var_kosten", F.lit(0))
    return lines.groupBy(F.col("abr").alias("abrnr"), "monat").agg(F.sum(cost).cast(COST_TOTAL).alias("kosten"))


def process_costs(cost_facts: DataFrame, promotional: DataFrame, months: MonthWindow, product: Product) -> DataFrame:
    """Per account and process level: process quantity, fixed and variable cost.

    ``promotional`` holds the promotional accounts in column ``key``; a NULL
    account is dropped too unless that list is empty.
    """
    lines = exclude_listed(window_cost_lines(cost_facts, months, product), "abr", promotional)
    return (
        lines.groupBy(F.col("abr").alias("abrnr"), "prozessebene_id")
        .agg(
            F.sum("pmenge").alias("prozessmenge"),
            F.sum("fix_kosten").cast(COST_TOTAL).alias("fixkosten"),
            F.sum("var_kosten").cast(COST_TOTAL).alias("varkosten"),
        )
        .select("abrnr", customer_of("abrnr").alias("ekpnr"), "prozessebene_id", "prozessmenge", "fixkosten", "varkosten")
    )


def cost_drivers(drivers: DataFrame, until_month: int, product: Product) -> DataFrame:
    """Per account and month: volume, units with a known volume, mean volume, all units.

    ``volumen`` sums units x volume with NULL factors as 0; ``absatz`` sums
    the units of rows with a known volume and is NULL when that sum is 0;
    ``raummass`` is their ratio and ``menge`` sums all units.
    """
    units = F.coalesce(F.col("absatz"), F.lit(0.0))
    rows = drivers.filter((F.col("produkt") == product.name) & (F.col("monat") <= until_month))
    agg = rows.groupBy(F.col("abr").alias("abrnr"), "monat").agg(
        F.sum(units * F.coalesce(F.col("volumen"), F.lit(0.0))).alias("volumen"),
        F.sum(F.when(F.col("volumen").isNotNull(), units)).alias("__known"),
        F.sum(units).alias("menge"),
    )
    absatz = F.when(F.col("__known") != 0, F.col("__known"))
    return agg.select(
        customer_of("abrnr").alias("ekpnr"),
        "abrnr",
        "monat",
        safe_ratio("volumen", absatz).alias("raummass"),
        "volumen",
        absatz.alias("absatz"),
        "menge",
    )


def delivery_quantity(cost_facts: DataFrame, months: MonthWindow, product: Product, stage: int = 6) -> DataFrame:
    """Per account: the process quantity at the delivery stage; other stages count 0."""
    lines = window_cost_lines(cost_facts, months, product)
    at_stage = F.when(F.col("prozessstufe_id") == stage, F.col("pmenge")).otherwise(F.lit(0.0))
    return (
        lines.groupBy(F.col("abr").alias("abrnr"))
        .agg(F.sum(at_stage).alias("rz"))
        .select("abrnr", customer_of("abrnr").alias("ekpnr"), "rz")
    )


def cost_by_month_and_product(cost_facts: DataFrame) -> DataFrame:
    """Finance roll-up over the whole cost table, per booking month and product."""
    return cost_facts.groupBy("monat", "produkt_id").agg(
        F.count(F.lit(1)).alias("zeilen"),
        F.sum("pmenge").alias("prozessmenge"),
        F.sum("fix_kosten").cast(COST_TOTAL).alias("fixkosten"),
        F.sum("var_kosten").cast(COST_TOTAL).alias("varkosten"),
    )


def cost_per_shipment(costs: DataFrame, shipments: DataFrame) -> DataFrame:
    """Twelve-month cost per account divided by its twelve-month shipments.

    ``costs`` are process-cost rows; ``shipments`` has one row per account
    with ``sendungen``.  Accounts without shipments get 0 and a NULL ratio.
    """
    zero = F.lit(0).cast(COST_TOTAL)
    per_account = costs.groupBy("abrnr").agg(
        F.sum(F.coalesce("fixkosten", zero) + F.coalesce("varkosten", zero)).cast(COST_TOTAL).alias("kosten")
    )
    joined = per_account.join(shipments, "abrnr", "left")
    sendungen = F.coalesce(F.col("sendungen"), F.lit(0)).cast("long")
    return joined.select(
        "abrnr",
        "kosten",
        sendungen.alias("sendungen"),
        F.when(sendungen > 0, safe_ratio(F.col("kosten"), sendungen)).alias("kosten_je_sendung"),
    )


def totals_by_level(accounts: DataFrame) -> DataFrame:
    """Costs in total and per group, customer, calculation and account, in one pass.

    ``accounts`` has one row per account with ``gruppe``, ``ekpnr``, ``kalknr`` and ``abrnr``.
    A NULL ``schluessel`` stands for the accounts without such a key, or for everything
    at the level ``gesamt``.
    """
    levels = {"gruppe": "gruppe", "kunde": "ekpnr", "kalkulation": "kalknr", "konto": "abrnr"}
    summed = accounts.groupingSets([[], *[[c] for c in levels.values()]], *levels.values()).agg(
        *[F.grouping(c).alias(f"all_{c}") for c in levels.values()],
        F.count(F.lit(1)).alias("konten"),
        F.sum("prozessmenge").alias("prozessmenge"),
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("fixkosten", "varkosten")],
    )
    level = F.coalesce(*[F.when(F.col(f"all_{c}") == 0, name) for name, c in levels.items()], F.lit("gesamt"))
    # All keys but that of the level are NULL.
    return summed.select(level.alias("ebene"), F.coalesce(*levels.values()).alias("schluessel"), "konten", "prozessmenge", "fixkosten", "varkosten")


def audit_sample(process_cost_rows: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """Per process level ``n`` accounts drawn with a chance that grows with their costs, in the order drawn.

    Every row gets an exponential random number whose rate is its cost; the smallest ones
    are drawn.  The numbers come from a hash, so the same data give the same sample.
    Each task keeps its own first ``n`` rows of a level, so a large level is not gathered.
    """
    cost = (F.coalesce("fixkosten", F.lit(0)) + F.coalesce("varkosten", F.lit(0))).cast(COST_TOTAL)
    digits = F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), "abrnr", F.col("prozessebene_id").cast("string"))), 1, 12)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(16**12)
    rows = process_cost_rows.select("prozessebene_id", "abrnr", cost.alias("kosten"), uniform.alias("u")).filter("abrnr is not null and kosten > 0")
    place = F.row_number().over(Window.partitionBy("prozessebene_id").orderBy(-F.ln("u") / F.col("kosten").cast("double"), "abrnr"))
    return rows.withColumn("rang", place).filter(F.col("rang") <= n).select("prozessebene_id", "rang", "abrnr", "kosten")
