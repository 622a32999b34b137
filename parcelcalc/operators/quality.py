"""Data-quality reports over the raw event and master tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcalc.functions import customer_problem, normalize_code, safe_ratio
from parcelcalc.functions.periods import month_key_of


def date_range(df: DataFrame, column: str, source: str) -> DataFrame:
    """One row: the source name and the smallest and largest value, as timestamps."""
    value = F.col(column).cast("timestamp_ntz")
    return df.agg(F.min(value).alias("min_datum"), F.max(value).alias("max_datum")).select(
        F.lit(source).alias("quelle"), "min_datum", "max_datum"
    )


def month_calendar(scan_events: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Month key, bounds, lookback start, day key and neighbours of every scanned month."""
    months = scan_events.select(F.trunc("ereignis_datum", "month").alias("erster_tag")).distinct()
    first = F.col("erster_tag")
    return months.select(
        month_key_of(first).alias("jahr_monat"),
        first,
        F.last_day(first).alias("letzter_tag"),
        F.date_sub(first, lookback_days).alias("lookback_start"),
        F.date_format(first, "yyyyMMdd").cast("int").alias("tag_key"),
        month_key_of(F.add_months(first, -1)).alias("vormonat"),
        month_key_of(F.add_months(first, 1)).alias("folgemonat"),
    )


def normalized_codes(values: DataFrame, width: int = 10) -> DataFrame:
    """Distinct raw customer texts (column ``roh``) and their normalised form."""
    return values.select("roh").distinct().select("roh", normalize_code("roh", width).alias("normiert"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows delivered more than once (NULL equal to NULL) and how often."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("anzahl")).filter(F.col("anzahl") >= 2)


def late_scans(scan_events: DataFrame) -> DataFrame:
    """Per event month: rows, rows loaded after the month closed, their share and the longest delay."""
    next_month = F.add_months(F.trunc("ereignis_datum", "month"), 1).cast("timestamp_ntz")
    late = F.col("erfasst_ts") >= next_month
    delay = F.datediff(F.to_date("erfasst_ts"), F.col("ereignis_datum"))
    return (
        scan_events.groupBy(month_key_of("ereignis_datum").alias("jahr_monat"))
        .agg(F.count(F.lit(1)).alias("zeilen"), F.count_if(late).alias("spaet"), F.max(delay).alias("max_verzug_tage"))
        .select("jahr_monat", "zeilen", "spaet", safe_ratio("spaet", "zeilen").alias("anteil_spaet"), "max_verzug_tage")
    )


def range_violations(sources: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Unusable customer-number values per source column and reason.

    ``sources`` lists (name, frame, column); every row counts.
    """
    values = reduce(
        DataFrame.unionAll,
        [df.select(F.lit(name).alias("quelle"), F.col(col).alias("wert")) for name, df, col in sources],
    )
    return (
        values.select("quelle", customer_problem("wert").alias("grund"))
        .filter(F.col("grund").isNotNull())
        .groupBy("quelle", "grund")
        .agg(F.count(F.lit(1)).alias("zeilen"))
    )


def approx_distinct_shipments(scan_events: DataFrame, size: int = 14) -> DataFrame:
    """Estimated distinct shipments per raw shipper value and month.

    The sketches grow with their group up to 2 to the power of ``size`` cells, so many small
    groups stay cheap and are counted exactly.
    """
    return scan_events.groupBy("auftraggeber_ekp", month_key_of("ereignis_datum").alias("jahr_monat")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sendungs_code", size)).alias("sendungen")
    )


def approx_weight_quantiles(scan_events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive weights per procedure."""
    q = F.percentile_approx("gewicht", [0.5, 0.9, 0.99], accuracy)
    return (
        scan_events.filter(F.col("gewicht") > 0)
        .groupBy("verf")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select("verf", "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )
