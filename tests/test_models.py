"""Kernel mix and forecasts against direct NumPy computations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelcalc.operators import models
from parcelcalc.params import WEIGHT_CLASS_NAMES, MonthWindow, closed_months
from parcelcalc.plans.accounts import monthly_account_volume
from parcelcalc.plans.weights import weight_class_shares


def test_forecast_is_the_median_month_since_the_account_began(spark):
    months = MonthWindow(202401, 202412)
    rows = [("A", 202400 + m, 10 + 2 * m, None) for m in range(1, 13)]
    # Customer since September: 0, 40, 0 and 10 shipments count, not the eight months before.
    rows += [("B", 202410, 40, 202409), ("B", 202412, 10, 202409)]
    rows += [("C", 202412, 5, None), ("D", 202412, 7, 202412), ("E", 202412, -4, 202501), ("F", 202403, None, 202301)]
    df = spark.createDataFrame(rows, "abrnr string, jahr_monat int, num_sendung long, kunden_seit int")
    got = {(r.abrnr, r.prognose_monat): r.sendungen_prognose for r in models.median_forecast(df, months, dt.date(2025, 1, 1)).collect()}
    expected = {"A": 23.0, "B": 5.0, "C": 0.0, "D": 7.0, "E": 0.0, "F": 0.0}
    assert got == {(account, month): value for account, value in expected.items() for month in (202501, 202502, 202503)}


def test_kernel_mix_beats_the_overall_mix_on_held_out_accounts(spark, data_root):
    shares = weight_class_shares(spark, f"{data_root}/sf0.01").filter("gewicht_avg IS NOT NULL AND gewicht_avg <= 31.5")
    held_out = F.pmod(F.xxhash64("abrnr", "kalknr"), F.lit(5)) == 0
    train, test = shares.filter(~held_out), shares.filter(held_out).toPandas()
    model = models.kernel_weight_mix(train).toPandas()
    cols = [f"anteil_{c}" for c in WEIGHT_CLASS_NAMES]
    model["key"] = (model.gewicht_avg * 10).round().astype(int)
    test["key"] = (test.gewicht_avg * 10).round().astype(int)
    joined = test.merge(model, on="key", how="left")
    inside = joined[joined.stuetze.notna()]
    assert len(inside) >= 0.9 * len(test)
    truth = inside[cols].to_numpy(dtype=float)
    fitted = inside[[f"{c}_modell" for c in cols]].to_numpy(dtype=float)
    overall = train.select(*[F.mean(c) for c in cols]).toPandas().to_numpy(dtype=float)
    assert np.abs(truth - fitted).mean() < np.abs(truth - overall).mean()


def test_gaps_between_distant_averages_get_a_mix(spark):
    shares = [(weight, *[float(i == k) for i in range(len(WEIGHT_CLASS_NAMES))]) for k, weight in ((0, 1.0), (6, 100.0))]
    columns = ["gewicht_avg", *[f"anteil_{c}" for c in WEIGHT_CLASS_NAMES]]
    mix = models.kernel_weight_mix(spark.createDataFrame(shares, columns)).toPandas()
    assert len(mix) == mix.gewicht_avg.nunique() == 991
    assert mix.notna().all().all()


def test_full_year_follows_the_season_of_established_accounts(spark):
    months = MonthWindow(202401, 202412)

    def row(account, procedure, since, shipped):
        by_month = [shipped.get(k, 0) for k in months.keys]
        return (account, "5000000001", procedure, since, *by_month, *[2.0 * n for n in by_month])

    rows = [
        row("old", "01", 202301, {202401: 80, 202411: 10, 202412: 10}),
        row("new", "01", 202412, {202412: 10}),
        row("even", "62", 202407, {202408: 6}),
        row("returned", "53", 202401, {202401: 5, 202411: 3, 202412: -3}),
        row("nothing", "53", 202411, {202411: 4}),
    ]
    columns = [f"mnt_{k} long" for k in months.keys] + [f"vol_{k} double" for k in months.keys]
    profile = spark.createDataFrame(rows, ", ".join(["abrnr string, ekpnr string, verfa string, kunden_seit int", *columns]))
    costs = spark.createDataFrame([("new", 3), ("old", None)], "abrnr string, kosten long")
    found = models.full_year(profile, models.season(profile, months), costs, months)
    assert {r.abrnr: tuple(r)[4:] for r in found.collect()} == {
        "old": (1.0, 100.0, 200.0, None),
        "new": (0.1, 100.0, 200.0, 30.0),
        "even": (0.5, 12.0, 24.0, None),
        "returned": (1.0, 5.0, 10.0, None),
        "nothing": (0.0, None, None, None),
    }
