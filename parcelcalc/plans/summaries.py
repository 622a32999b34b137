"""Monthly summaries of a shipper's scans that can be merged to answer for any span of months.

A summary holds the number of scans, a HyperLogLog sketch of the shipment codes and a KLL
sketch of the weights.  Merged sketches count a shipment of several months once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcalc.functions import is_valid_customer, strip_text
from parcelcalc.functions.periods import month_key_of
from parcelcalc.params import PROFILE_HORIZONS, MonthWindow, as_date, closed_months
from parcelcalc.session import scratch_path
from parcelcalc.sources.datasets import DatasetStore
from parcelcalc.sources.tables import Tables

SUMMARIES = "monthly_shipper_summaries"

#: Size of the sketches: about 0.8 % standard error of the counts, and of the weights' ranks far below 1 %.
COUNT_BITS, WEIGHT_ITEMS = 14, 800


def monthly_summaries(scan_events: DataFrame, months: MonthWindow) -> DataFrame:
    """One summary per customer and month of the weighed scans of valid customers."""
    weighed = scan_events.filter(F.col("ereignis_datum").between(F.lit(months.first_day), F.lit(months.last_day)) & (F.col("gewicht") > 0))
    return (
        weighed.filter(is_valid_customer("auftraggeber_ekp"))
        .groupBy(strip_text("auftraggeber_ekp").alias("ekpnr"), month_key_of("ereignis_datum").alias("monat"))
        .agg(
            F.count(F.lit(1)).alias("scans"),
            F.hll_sketch_agg("sendungs_code", COUNT_BITS).alias("sendungen"),
            F.kll_sketch_agg_double("gewicht", WEIGHT_ITEMS).alias("gewichte"),
        )
    )


def spans(summaries: DataFrame, reference: dt.date, lengths=PROFILE_HORIZONS) -> DataFrame:
    """Scans, estimated shipments and weight quantiles over the last months, for several numbers of months."""
    first = F.create_map(*[F.lit(x) for length in lengths for x in (length, closed_months(reference, length).first)])
    within = F.filter(F.array(*map(F.lit, lengths)), lambda length: first[length] <= F.col("monat"))
    return (
        summaries.filter(F.col("monat") <= closed_months(reference).last)
        .withColumn("monate", F.explode(within))
        .groupBy("ekpnr", "monate")
        .agg(
            F.sum("scans").alias("scans"),
            F.hll_sketch_estimate(F.hll_union_agg("sendungen")).alias("sendungen"),
            F.kll_merge_agg_double("gewichte", WEIGHT_ITEMS).alias("gewichte"),
        )
        .select("ekpnr", "monate", "scans", "sendungen", *[F.kll_sketch_get_quantile_double("gewichte", F.lit(q / 100)).alias(f"gewicht_p{q}") for q in (50, 90)])
    )


def shipper_span_profile(spark: SparkSession, tables_dir: str, reference_date=None, staging_root: str | None = None) -> DataFrame:
    """How many parcels a customer sent and how heavy they were over the last 1, 3, 6, 9 and 12 months.

    The summaries are stored; spans are answered from them without the scans.
    """
    reference = as_date(reference_date)
    store = DatasetStore(spark, staging_root or scratch_path(spark, "summaries"))
    if not store.exists(SUMMARIES):
        store.write(SUMMARIES, monthly_summaries(Tables(spark, tables_dir).scan_events, closed_months(reference, max(PROFILE_HORIZONS))))
    return spans(store.read(SUMMARIES), reference)
