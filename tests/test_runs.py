"""The monthly run, its restart and re-keying, on the smallest tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from oracle import diff
from parcelcalc.plans import runs
from parcelcalc.plans.accounts import account_profile
from parcelcalc.plans.costs import cost_extracts
from parcelcalc.plans.pricing import current_price_list
from parcelcalc.plans.weights import shipment_weights
from parcelcalc.sources.tables import INPUT_TABLES


def counts(df):
    return {r.dataset: r.zeilen for r in df.collect()}


def test_unknown_product_fails_the_run(spark, small, scratch):
    with pytest.raises(ValueError):
        runs.monthly_run(spark, small, product_name="brief", staging_root=scratch)


def test_rekey_and_restore_twice(spark, small, scratch):
    store = runs.run_store(spark, "k", staging_root=scratch)
    runs.build_datasets(spark, small, store, runs.REKEYED_DATASETS)
    before = {n: store.read(n).count() for n in runs.REKEYED_DATASETS}
    original = store.state("cost_extracts")["current"]
    contracts = spark.read.parquet(f"{small}/contracts.parquet")
    for _ in range(2):
        runs.rekey(store, contracts)
        for name in runs.REKEYED_DATASETS:
            rekeyed = store.read(name)
            assert rekeyed.count() == before[name] and rekeyed.columns[-1] == "ag_ekp"
        runs.restore(store)
        assert store.state("cost_extracts")["current"] == original
    assert "ag_ekp" not in store.read("cost_extracts").columns
    assert store.state("cost_extracts")["aside"] is not None


def test_rekeyed_weights_keep_totals(spark, small, scratch):
    rekeyed = runs.rekey_shipment_weights(spark, small, run_name="w", staging_root=scratch)
    plain = shipment_weights(spark, small)
    assert rekeyed.count() == plain.count()
    total = lambda df: df.agg(F.sum("gewicht_bis01kg"), F.sum("gewicht_sum")).collect()[0]
    assert total(rekeyed) == total(plain)


def test_a_mistyped_input_fails_the_run_before_anything_is_built(spark, small, scratch):
    import os
    import shutil

    from parcelcalc.sources.tables import SchemaMismatch

    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in INPUT_TABLES:
        if name != "contracts":
            src = f"{small}/{name}.parquet"
            (shutil.copytree if os.path.isdir(src) else shutil.copy)(src, f"{tables}/{name}.parquet")
    contracts = spark.read.parquet(f"{small}/contracts.parquet")
    contracts.withColumn("kalknr", F.length("kalknr")).write.parquet(f"{tables}/contracts.parquet")
    with pytest.raises(SchemaMismatch):
        runs.monthly_run(spark, tables, run_name="bad", staging_root=scratch)
    assert not runs.run_store(spark, "bad", staging_root=scratch).exists("cost_extracts")


def target():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def content(df):
    return sorted(map(str, df.collect()))
