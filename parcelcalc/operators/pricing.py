"""Price conditions: eligibility, validity periods and the current price list.

The billing system delivers, per account, price-condition rows with a left
and a right validity candidate.  A row qualifies by procedure and material
(or, for parcels, by letters in its price-list code); its price list is kept
only when it is one of the product's lists, and its single validity period
is resolved from the two candidates.  One row per account is chosen, joined
to the account's calculation and reduced to one row per customer and
calculation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcalc.functions import account_key, month_key_of, strip_text
from parcelcalc.operators.relational import exclude_matching, latest_per_key, mark_matching
from parcelcalc.params import MonthWindow, PriceCodes, Product, first_day


def stripped(price_conditions: DataFrame) -> DataFrame:
    """Every column as text (dates as yyyy-MM-dd) with white space removed at both ends."""
    return price_conditions.select(
        [strip_text(F.col(c).cast("string")).alias(c) for c in price_conditions.columns]
    )


def resolved_validity(rows: DataFrame, listed: F.Column) -> DataFrame:
    """Add ``gueltig_ab``/``gueltig_bis`` from the left and right candidates.

    A listed price list takes the left value, else the right one.  Otherwise
    the later start wins together with its own end (even a NULL end); equal
    or missing starts take the later known start and the right end, else
    the left end.
    """
    ab_l, ab_r = F.col("gueltig_ab_l"), F.col("gueltig_ab_r")
    bis_l, bis_r = F.col("gueltig_bis_l"), F.col("gueltig_bis_r")
    start = (
        F.when(listed, F.coalesce(ab_l, ab_r))
        .when(ab_l > ab_r, ab_l)
        .when(ab_l < ab_r, ab_r)
        .otherwise(F.greatest(ab_l, ab_r))
    )
    end = (
        F.when(listed, F.coalesce(bis_l, bis_r))
        .when(ab_l > ab_r, bis_l)
        .when(ab_l < ab_r, bis_r)
        .otherwise(F.coalesce(bis_r, bis_l))
    )
    return rows.withColumn("gueltig_ab", start).withColumn("gueltig_bis", end)


def validity_periods(price_conditions: DataFrame, small_parcel: DataFrame, product: Product, codes: PriceCodes = PriceCodes()) -> DataFrame:
    """Eligible price-condition rows with resolved price list and validity period.

    ``small_parcel`` holds the small-parcel accounts in column ``key``; rows
    of those accounts are dropped, NULL matching NULL.
    """
    rows = exclude_matching(price_conditions, "abrnr", small_parcel)
    pl = F.coalesce(F.col("pl"), F.lit(""))
    material = F.coalesce(F.col("material"), F.lit(""))
    qualifies = material.isin(*codes.materials)
    if product.uses_letter_rule:
        qualifies = qualifies | pl.rlike(codes.letters)
    eligible = rows.filter((strip_text("verf") == product.procedure) & qualifies)
    lists = product.price_lists + codes.extra_lists
    listed_pl = F.when(pl.isin(*lists), pl).otherwise(F.lit(""))
    shaped = eligible.select(
        F.col("auftr_geb").alias("ekpnr"),
        account_key("auftr_geb", "verf", "teiln").alias("abrnr"),
        listed_pl.alias("pl"),
        "gueltig_ab_l",
        "gueltig_bis_l",
        "gueltig_ab_r",
        "gueltig_bis_r",
    )
    resolved = resolved_validity(shaped, F.col("pl") != "")
    return resolved.select("ekpnr", "abrnr", "pl", "gueltig_ab", "gueltig_bis")


def current_price_list(periods: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per (customer, calculation) with its price list and validity.

    Per account the row with the latest start, then latest end, then greatest
    price list wins.  After joining the calculation, account, start and list
    each come from the smallest account that has a value; the end is the latest.
    """
    order = [F.col("gueltig_ab").desc_nulls_last(), F.col("gueltig_bis").desc_nulls_last(), F.col("pl").desc_nulls_last()]
    best = latest_per_key(periods, ["ekpnr", "abrnr"], order)
    calculations = contracts.filter(F.col("kalknr").isNotNull()).select("abrnr", "kalknr")
    joined = best.join(calculations, "abrnr", "inner")

    def from_smallest_account(c: str) -> F.Column:
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("abrnr")))

    return joined.groupBy("ekpnr", "kalknr").agg(
        F.min("abrnr").alias("abrnr"),
        from_smallest_account("gueltig_ab").alias("gueltig_ab"),
        F.max("gueltig_bis").alias("gueltig_bis"),
        from_smallest_account("pl").alias("pl"),
    )


# Days are counted from 0001-01-01, so all dates lie below 2^22, the end of periods that never end.
_FIRST_DAY, _LEVELS = "0001-01-01", 22
_NEVER = 1 << _LEVELS


def _blocks() -> F.Column:
    """The days from ``since`` to before ``until`` as few blocks (level, number) of 2^level aligned days."""
    # On each level, whole blocks lie between these two; one at either end may have no sibling inside.
    low, high = "-shiftright(-since, level)", "shiftright(until, level)"
    return F.expr(f"""
        filter(flatten(transform(sequence(0, {_LEVELS}), level -> array(
            IF({low} < {high} AND {low} % 2 = 1, named_struct('level', level, 'number', {low}), NULL),
            IF({low} < {high} AND {high} % 2 = 1, named_struct('level', level, 'number', {high} - 1), NULL)))),
        block -> block IS NOT NULL)""")


def price_list_history(periods: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per (customer, calculation) which price list applied from when to when.

    On each day the valid row of the smallest account counts, then the latest start,
    the latest end (no end last) and the greatest list.  Days without a valid row
    belong to no period.

    Rows are not compared with each other.  Each period is cut into at most 44 aligned
    blocks of days, the best row of each block is found by an aggregation, and a day on
    which anything changes looks up the 23 blocks that contain it.  So the work stays in
    proportion to the rows, however many of them one customer has.
    """
    group = ["ekpnr", "kalknr"]
    calculations = contracts.filter(F.col("kalknr").isNotNull()).select("abrnr", "kalknr").distinct()
    valid = (
        periods.filter(F.col("gueltig_ab").isNotNull() & (F.col("gueltig_bis").isNull() | (F.col("gueltig_bis") >= F.col("gueltig_ab"))))
        .groupBy("ekpnr", "abrnr", "gueltig_ab", "gueltig_bis")
        .agg(F.max("pl").alias("pl"))
        .join(calculations, "abrnr")
        .withColumn("since", F.datediff("gueltig_ab", F.to_date(F.lit(_FIRST_DAY))))
        .withColumn("until", F.coalesce(F.datediff("gueltig_bis", F.to_date(F.lit(_FIRST_DAY))) + 1, F.lit(_NEVER)))
    )
    last_day = F.when(F.col("until") < _NEVER, F.col("until")).otherwise(-1)
    rank = F.struct("abrnr", (-F.col("since")).alias("start"), (-last_day).alias("end"), "pl")
    best = (
        valid.select(*group, rank.alias("rank"), F.inline(_blocks()))
        .groupBy(*group, "level", "number")
        .agg(F.min("rank").alias("rank"))
    )
    changes = valid.select(*group, F.explode(F.array("since", "until")).alias("day")).filter(F.col("day") < _NEVER).distinct()
    containing = F.expr(f"transform(sequence(0, {_LEVELS}), level -> named_struct('level', level, 'number', shiftright(day, level)))")
    lists = (
        changes.select(*group, "day", F.inline(containing))
        .join(best, [*group, "level", "number"], "left")
        .groupBy(*group, "day")
        .agg(F.min("rank")["pl"].alias("pl"))
    )
    # At most one row per calendar day and group is left for these windows.
    by_day = Window.partitionBy(*group).orderBy("day")
    starts = lists.withColumn("before", F.lag("pl").over(by_day)).filter(~F.col("pl").eqNullSafe(F.col("before")))
    ended = starts.withColumn("next", F.lead("day").over(by_day)).filter(F.col("pl").isNotNull())
    return ended.select(
        *group,
        F.date_add(F.to_date(F.lit(_FIRST_DAY)), F.col("day")).alias("gueltig_ab"),
        F.date_add(F.to_date(F.lit(_FIRST_DAY)), F.col("next") - 1).alias("gueltig_bis"),
        "pl",
    )


def price_list_by_month(periods: DataFrame, months: MonthWindow) -> DataFrame:
    """The price row that is valid on the first day of each month, per account and month.

    Of several valid rows that with the latest start counts, then the latest end (no end
    last), then the greatest list.  A period is repeated for the months that it covers, at
    most all of the window, and reduced to one row per account and month before the shuffle;
    so periods are never compared with each other, however many an account has.
    """
    first_days = F.array(*[F.lit(first_day(key)) for key in months.keys])
    covered = F.filter(first_days, lambda day: (day >= F.col("gueltig_ab")) & (F.col("gueltig_bis").isNull() | (day <= F.col("gueltig_bis"))))
    return (
        periods.select("abrnr", F.explode(covered).alias("day"), F.struct("gueltig_ab", "gueltig_bis", "pl").alias("row"))
        .groupBy("abrnr", month_key_of("day").alias("monat"))
        .agg(F.max("row").alias("row"))
        .select("abrnr", "monat", "row.pl", "row.gueltig_ab", "row.gueltig_bis")
    )


def exclusion_report(price_conditions: DataFrame, small_parcel: DataFrame) -> DataFrame:
    """One row: all price-condition rows, those on the small-parcel list and those kept."""
    marked = mark_matching(price_conditions.select("abrnr"), "abrnr", small_parcel, "__listed")
    return marked.agg(
        F.count(F.lit(1)).alias("zeilen"), F.count_if("__listed").alias("entfernt")
    ).withColumn("verbleibend", F.col("zeilen") - F.col("entfernt"))
