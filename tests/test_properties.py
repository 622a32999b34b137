"""Properties that hold whatever the data: totals add up and partitioning does not matter."""

from pyspark.sql import functions as F

from oracle import diff, rows
from parcelcalc.params import WEIGHT_CLASS_NAMES
from parcelcalc.plans import accounts, costs, weights

SHIPMENTS = " + ".join(WEIGHT_CLASS_NAMES)


def test_results_do_not_depend_on_partitioning(spark, odd):
    results = []
    for partitions in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            results.append([rows(f(spark, odd).toPandas()) for f in (weights.shipment_weights, accounts.account_profile, costs.cost_extracts)])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    for a, b in zip(*results):
        assert not diff(a, b)


def test_monthly_weights_sum_to_the_window(spark, odd):
    monthly = weights.monthly_shipment_weights(spark, odd)
    summed = monthly.groupBy("abrnr", "ekpnr").agg(
        F.sum("gewicht_sum").alias("gewicht_sum"), *[F.sum(c).alias(c) for c in WEIGHT_CLASS_NAMES]
    )
    assert not diff(rows(summed.toPandas()), rows(weights.shipment_weights(spark, odd).toPandas()))


def test_class_counts_add_up_to_owned_shipments(spark, odd):
    attributed = weights.shipment_owner_attribution(spark, odd)
    total = weights.shipment_weights(spark, odd).agg(F.sum(F.expr(SHIPMENTS))).collect()[0][0]
    owned = attributed.filter(F.col("owner").isNotNull()).count()
    assert 0 < total <= owned


def test_shares_add_to_one(spark, odd):
    shares = weights.weight_class_shares(spark, odd)
    total = F.expr(" + ".join(f"anteil_{c}" for c in WEIGHT_CLASS_NAMES))
    assert shares.filter(F.abs(total - 1) > 4e-6).count() == 0
    dist = weights.weight_distribution(spark, odd)
    est = F.expr(" + ".join(f"anteil_{c}_est" for c in WEIGHT_CLASS_NAMES))
    assert dist.filter(F.abs(est - 1) > 1e-5).count() == 0


def test_horizons_cover_their_months(spark, odd):
    prof = accounts.account_profile(spark, odd)
    months = [c for c in prof.columns if c.startswith("mnt_")]
    last_three = F.expr(" + ".join(months[-3:]))
    assert prof.filter(F.col("amount_03m").isNotNull() & (F.col("amount_03m") != last_three)).count() == 0
    assert prof.filter(F.col("amount_12m").isNotNull() & F.col("amount_01m").isNull()).count() == 0
