"""The monthly run, its restart, and re-keying of its results to framework holders.

A run builds the datasets of one product and reference date, stages each
as a versioned dataset under ``<staging_root>/<run_name>/<product>`` and
publishes the cost, weight and price results to target tables.  Every dataset
remembers the content of the tables it was built from.  Starting the same run
again builds only what is missing or whose tables have changed since: a run that
stopped part-way is finished, half-written datasets were never made current,
and only new versions are published.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcalc.operators import profiling, weights
from parcelcalc.operators.contracts import holders, rekey_to_holder
from parcelcalc.params import as_date, product
from parcelcalc.plans import accounts as account_jobs
from parcelcalc.plans import contracts as contract_jobs
from parcelcalc.plans import costs as cost_jobs
from parcelcalc.plans import master as master_jobs
from parcelcalc.plans import pricing as pricing_jobs
from parcelcalc.plans import weights as weight_jobs
from parcelcalc.session import shared_dir
from parcelcalc.sources import jdbc
from parcelcalc.sources.datasets import DatasetStore
from parcelcalc.sources.fingerprints import fingerprints
from parcelcalc.sources.tables import Tables

RUN_DATASETS = (
    "active_framework_contracts",
    "cost_extracts",
    "cost_extracts_copy",
    "cost_drivers_by_month",
    "delivery_quantity",
    "customer_group_master",
    "current_contract_partners",
    "shipment_weights",
    "account_profile",
    "duplicate_customer_since",
    "account_calculation_mapping",
    "weight_class_shares",
    "weight_distribution",
    "current_price_list",
)

# Datasets published to a target table of the same name.
PUBLISHED = ("cost_extracts", "shipment_weights", "weight_distribution", "current_price_list")
# Of these, the ones that depend on the product; a goods-mail run publishes no others.
PRODUCT_RESULTS = ("cost_extracts", "current_price_list")

# Inputs of the run; each is checked against its declared schema first.
RUN_INPUTS = (
    "scan_events",
    "announcements",
    "cost_facts",
    "cost_drivers",
    "monthly_volume",
    "customer_since",
    "excluded_accounts",
    "framework_contracts",
    "contracts",
    "customer_groups",
    "partner_history",
    "price_conditions",
)

REKEYED_DATASETS = ("cost_extracts", "cost_drivers_by_month", "delivery_quantity", "shipment_weights", "account_profile")


def default_run_name(tables_dir: str, reference_date=None, product_name: str = "paket") -> str:
    """A run name that is stable for the same inputs and parameters."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{product(product_name).name}-{as_date(reference_date):%Y%m}-{digest}"


def run_store(spark: SparkSession, run_name: str, product_name: str = "paket", staging_root: str | None = None) -> DatasetStore:
    """The staged datasets of one product in a run."""
    return DatasetStore(spark, f"{staging_root or shared_dir(spark) + '/runs'}/{run_name}/{product(product_name).name}")


def _built(store: DatasetStore, name: str) -> DataFrame:
    """A staged dataset as it was built, also while its re-keyed version is current."""
    state = store.state(name)
    return store.read(name, state["source"] if state and state["kind"] == "rekey" else None)


def _builders(spark: SparkSession, tables_dir: str | Tables, store: DatasetStore, ref, prod) -> dict[str, Callable[[], DataFrame]]:
    name = prod.name
    return {
        "active_framework_contracts": lambda: contract_jobs.active_framework_contracts(spark, tables_dir, ref),
        "cost_extracts": lambda: cost_jobs.cost_extracts(spark, tables_dir, ref, name),
        "cost_extracts_copy": lambda: _built(store, "cost_extracts"),
        "cost_drivers_by_month": lambda: cost_jobs.cost_drivers_by_month(spark, tables_dir, ref, name),
        "delivery_quantity": lambda: cost_jobs.delivery_quantity(spark, tables_dir, ref, name),
        "customer_group_master": lambda: master_jobs.customer_group_master(spark, tables_dir),
        "current_contract_partners": lambda: master_jobs.current_contract_partners(spark, tables_dir),
        "shipment_weights": lambda: weight_jobs.shipment_weights(spark, tables_dir, ref),
        "account_profile": lambda: account_jobs.account_profile(spark, tables_dir, ref),
        "duplicate_customer_since": lambda: account_jobs.duplicate_customer_since(spark, tables_dir, ref),
        "account_calculation_mapping": lambda: contract_jobs.account_calculation_mapping(spark, tables_dir),
        "weight_class_shares": lambda: weights.class_shares(_built(store, "shipment_weights"), Tables(spark, tables_dir).contracts),
        "weight_distribution": lambda: weights.distribution(_built(store, "weight_class_shares")),
        "current_price_list": lambda: pricing_jobs.current_price_list(spark, tables_dir, name),
    }


# Datasets built from other staged datasets; the rest depend only on the inputs.
DEPENDS_ON = {
    "cost_extracts_copy": ("cost_extracts",),
    "weight_class_shares": ("shipment_weights",),
    "weight_distribution": ("weight_class_shares",),
}

# Input tables that each dataset reads itself.
READS = {
    "active_framework_contracts": ("framework_contracts",),
    "cost_extracts": ("cost_facts", "excluded_accounts"),
    "cost_drivers_by_month": ("cost_drivers",),
    "delivery_quantity": ("cost_facts",),
    "customer_group_master": ("customer_groups",),
    "current_contract_partners": ("partner_history",),
    "shipment_weights": ("scan_events", "announcements"),
    "account_profile": ("monthly_volume", "customer_since", "excluded_accounts"),
    "duplicate_customer_since": ("monthly_volume", "customer_since", "excluded_accounts"),
    "account_calculation_mapping": ("contracts",),
    "weight_class_shares": ("contracts",),
    "current_price_list": ("price_conditions", "excluded_accounts", "contracts"),
}


def tables_behind(name: str) -> set[str]:
    """Input tables that a dataset depends on, itself or through other datasets."""
    return set(READS.get(name, ())).union(*map(tables_behind, DEPENDS_ON.get(name, ())))


def build_datasets(
    spark: SparkSession,
    tables_dir: str | Tables,
    store: DatasetStore,
    names: Sequence[str],
    reference_date=None,
    product_name: str = "paket",
    parallelism: int = 4,
) -> list[str]:
    """Build and stage the named datasets that are missing or whose inputs have changed.

    Datasets whose inputs are ready are built together, up to
    ``parallelism`` Spark jobs at a time; the first failure fails the call.
    Returns the names that were built in this call.
    """
    ref, prod = as_date(reference_date), product(product_name)
    tables = Tables(spark, tables_dir)
    builders = _builders(spark, tables, store, ref, prod)
    read = sorted(set().union(*map(tables_behind, names)))
    contents = fingerprints({table: tables.read(table) for table in read})
    inputs = {n: {"stichtag": str(ref), **{table: contents[table] for table in sorted(tables_behind(n))}} for n in names}
    pending = [n for n in names if (store.state(n) or {}).get("inputs") != inputs[n]]
    built: list[str] = []

    def build(name: str) -> str:
        store.write(name, builders[name](), inputs=inputs[name])
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        while pending:
            ready = [n for n in pending if all(d not in pending for d in DEPENDS_ON.get(n, ()))]
            futures = [pool.submit(build, n) for n in ready]
            try:
                for future in futures:
                    built.append(future.result())
            finally:
                for future in futures:
                    future.cancel()
            pending = [n for n in pending if n not in ready]
    return [n for n in names if n in built]


def publish(store: DatasetStore, name: str, url: str, table: str | None = None) -> bool:
    """Make the current version of ``name`` the content of its target table.

    The published version is recorded in the dataset's state.  The table is the run's own
    and is replaced, so a restart before the record repeats it without harm.  Re-keyed
    versions have other columns and are not published.
    """
    state = store.state(name)
    if state is None or state["kind"] == "rekey" or state.get("published") == state["current"]:
        return False
    jdbc.replace(store.read(name), url, table or name)
    store.mark_published(name)
    return True


# Catalog tables replaced by each run, with the columns they are bucketed on.
CATALOG_TABLES = {
    "customer_group_master": ("customer_groups", ["ag_ekp"]),
    "current_contract_partners": ("contract_partners", ["ekpnr", "vbeln", "posnr"]),
}

CHECKS = "run_checks"


def run_checks(spark: SparkSession, tables_dir: str, store: DatasetStore, names: Sequence[str]) -> DataFrame:
    """The figures a run records besides its datasets.

    Shape of every dataset; the date range of both event sources; rows and
    distinct keys of the account profile, overall and per procedure; a small
    repeatable sample of the customer groups; the total of ``anz_kunde``.
    """
    t = Tables(spark, tables_dir)
    parts = [profiling.shape_profile(store.read(n), n) for n in names]
    if "shipment_weights" in names:
        parts.append(profiling.date_profile(t.scan_events, "scan_events", "ereignis_datum"))
        parts.append(profiling.date_profile(t.announcements, "announcements", "load_dtm"))
    if "account_profile" in names:
        prof = store.read("account_profile")
        keys = [["abrnr"], ["ekpnr"], ["ekpnr", "verfa", "teiln"]]
        parts.append(profiling.key_profile(prof, "account_profile", keys))
        for procedure in ("01", "62"):
            parts.append(profiling.key_profile(prof, "account_profile", keys, F.col("verfa") == procedure, f"verfa={procedure}"))
    if "customer_group_master" in names:
        groups = store.read("customer_group_master")
        parts.append(profiling.sample_profile(groups, "customer_group_master", F.concat_ws("|", *groups.columns)))
    if "weight_distribution" in names:
        parts.append(profiling.total_profile(store.read("weight_distribution"), "weight_distribution", "anz_kunde", "anz_kunde_summe"))
    return profiling.combine(parts)


def _run(
    spark: SparkSession,
    tables_dir: str,
    reference_date,
    product_name: str,
    run_name: str | None,
    staging_root: str | None,
    target_url: str | None,
    datasets: Sequence[str],
    catalog_tables: bool,
) -> tuple[DatasetStore, list[str]]:
    """Build, stage and publish; returns the store and the datasets that were built."""
    prod = product(product_name).name
    tables = Tables(spark, tables_dir)
    for name in RUN_INPUTS:
        tables.read(name)
    run = run_name or default_run_name(tables_dir, reference_date, prod)
    label = "".join(ch if ch.isalnum() else "_" for ch in f"{run}_{prod}")
    store = run_store(spark, run, prod, staging_root)
    built = build_datasets(spark, tables, store, datasets, reference_date, prod)
    if catalog_tables:
        for name, (table, keys) in CATALOG_TABLES.items():
            if name in built or (name in datasets and not spark.catalog.tableExists(f"{label}_{table}")):
                store.replace_table(name, f"{label}_{table}", keys)
    versions = {name: store.state(name)["current"] for name in datasets}
    if (store.state(CHECKS) or {}).get("inputs") != versions:
        store.write(CHECKS, run_checks(spark, tables, store, datasets), inputs=versions)
    if target_url:
        for name in PUBLISHED if prod == "paket" else PRODUCT_RESULTS:
            if name in datasets:
                publish(store, name, target_url, f"{name}_{label}")
    return store, built


def monthly_run(
    spark: SparkSession,
    tables_dir: str,
    reference_date=None,
    product_name: str = "paket",
    run_name: str | None = None,
    staging_root: str | None = None,
    target_url: str | None = None,
    datasets: Sequence[str] = RUN_DATASETS,
    catalog_tables: bool = True,
) -> DataFrame:
    """Build, stage and publish the datasets of one product and reference date.

    Inputs are validated against their declared schemas before anything is
    built; the first failing step fails the run.  The customer-group and
    contract-partner tables are also replaced as catalog tables bucketed on
    their keys, and the run's checks are staged as ``run_checks``.  Results go to
    target tables named ``<dataset>_<run>_<product>``.  Returns one row per
    dataset with its row count, read back from the staged data.
    """
    store, _ = _run(spark, tables_dir, reference_date, product_name, run_name, staging_root, target_url, datasets, catalog_tables)
    return staged_counts(store, datasets)


def refresh_monthly_run(
    spark: SparkSession,
    tables_dir: str,
    run_name: str,
    reference_date=None,
    product_name: str = "paket",
    staging_root: str | None = None,
    target_url: str | None = None,
    datasets: Sequence[str] = RUN_DATASETS,
    catalog_tables: bool = True,
) -> DataFrame:
    """Repeat a run after tables were delivered again.

    Only datasets whose tables have other rows now are built and published again.
    Returns one row per dataset: whether it was built (``neu_gebaut``) and its row count.
    """
    store, built = _run(spark, tables_dir, reference_date, product_name, run_name, staging_root, target_url, datasets, catalog_tables)
    return staged_counts(store, datasets).select("dataset", F.col("dataset").isin(built).alias("neu_gebaut"), "zeilen")


def cost_history_run(
    spark: SparkSession, tables_dir: str, target_url: str, reference_date=None, product_name: str = "paket", table: str = "cost_history"
) -> bool:
    """Append the cost extract of one reference date to a target table that all dates share.

    Rows have the reference date in ``stichtag``.  Repeating a run, also one that broke off
    half-way, leaves every row once.  Returns whether anything was appended.
    """
    shared_dir(spark)
    ref = as_date(reference_date)
    rows = cost_jobs.cost_extracts(spark, tables_dir, ref, product_name)
    own = {"stichtag": ref}
    return jdbc.append_missing(rows.select(F.lit(ref).alias("stichtag"), "*"), target_url, table, own, ["abrnr", "prozessebene_id"])


def staged_counts(store: DatasetStore, names: Sequence[str]) -> DataFrame:
    """Row counts of the staged datasets, taken from the run's recorded checks."""
    checks = store.read(CHECKS)
    return checks.filter((F.col("kennzahl") == "zeilen") & F.col("dataset").isin(*names)).select(
        "dataset", F.col("wert").cast("long").alias("zeilen")
    )


def price_list_run(
    spark: SparkSession,
    tables_dir: str,
    product_name: str = "paket",
    run_name: str | None = None,
    staging_root: str | None = None,
    target_url: str | None = None,
) -> DataFrame:
    """Stage and publish the current price list of one product.

    Stages ``current_price_list_<product>`` and records how many
    price-condition rows the small-parcel list removed (in
    ``price_checks_<product>``); publishes the list to a target table once.
    Returns the staged price list.
    """
    prod = product(product_name)
    tables = Tables(spark, tables_dir)
    for name in ("price_conditions", "excluded_accounts", "contracts"):
        tables.read(name)
    run = run_name or default_run_name(tables_dir, None, prod.name)
    store = run_store(spark, run, prod.name, staging_root)
    dataset, checks = f"current_price_list_{prod.name}", f"price_checks_{prod.name}"
    if not store.exists(dataset):
        store.write(dataset, pricing_jobs.current_price_list(spark, tables_dir, prod.name))
    if not store.exists(checks):
        report = pricing_jobs.small_parcel_exclusion_report(spark, tables_dir)
        store.write(checks, profiling.combine([
            profiling.metric_rows("price_conditions", report),
            profiling.shape_profile(store.read(dataset), dataset),
        ]))
    if target_url:
        publish(store, dataset, target_url, f"{dataset}_{run.replace('-', '_')}")
    return store.read(dataset)


def all_price_lists_run(spark: SparkSession, tables_dir: str, target_url: str, run_name: str | None = None, staging_root: str | None = None, table: str = "price_lists") -> DataFrame:
    """Stage the price lists of all products, publish them to one table and return its content.

    The table is replaced as a whole, so repeating the run leaves it as it was.
    """
    lists = [
        price_list_run(spark, tables_dir, name, run_name, staging_root).select(F.lit(name).alias("produkt"), "ekpnr", "kalknr", "abrnr", "gueltig_ab", "gueltig_bis", "pl")
        for name in ("paket", "warenpost")
    ]
    jdbc.replace(lists[0].unionByName(lists[1]), target_url, table)
    return jdbc.read_table(spark, target_url, table)


def rekey(store: DatasetStore, contract_rows: DataFrame, names: Sequence[str] = REKEYED_DATASETS) -> None:
    """Re-key the current versions of ``names`` to the accounts' framework holders.

    Each dataset gets a new version; the version it was made from stays as
    the backup.  Re-keying an already re-keyed dataset starts again from
    that backup, so repeated calls never stack.
    """
    account_holders = holders(contract_rows)
    for name in names:
        state = store.state(name)
        if state is None:
            raise FileNotFoundError(f"dataset {name} is not staged under {store.root}")
        source = state["source"] if state["kind"] == "rekey" else state["current"]
        store.write(name, rekey_to_holder(store.read(name, source), account_holders), kind="rekey", source=source)


def restore(store: DatasetStore, names: Sequence[str] = REKEYED_DATASETS) -> None:
    """Republish the versions from before the re-keying; keep the re-keyed ones aside."""
    for name in names:
        state = store.state(name)
        if state is not None and state["kind"] == "rekey":
            store.switch(name, state["source"], kind="restore", aside=state["current"])


def rekey_datasets(
    spark: SparkSession,
    tables_dir: str,
    reference_date=None,
    run_name: str | None = None,
    staging_root: str | None = None,
) -> DataFrame:
    """Re-key the run's five result datasets to the framework holders.

    Datasets the run has not staged yet are built first.  Returns the
    re-keyed cost dataset.
    """
    run = run_name or default_run_name(tables_dir, reference_date)
    store = run_store(spark, run, staging_root=staging_root)
    build_datasets(spark, tables_dir, store, REKEYED_DATASETS, reference_date)
    rekey(store, Tables(spark, tables_dir).contracts)
    return store.read("cost_extracts")


def rekey_shipment_weights(
    spark: SparkSession,
    tables_dir: str,
    reference_date=None,
    run_name: str | None = None,
    staging_root: str | None = None,
) -> DataFrame:
    """Re-key the run's shipment-weight dataset to each account's framework holder.

    The re-keyed rows become a new version; the previous one is kept.
    """
    run = run_name or default_run_name(tables_dir, reference_date)
    store = run_store(spark, run, staging_root=staging_root)
    build_datasets(spark, tables_dir, store, ["shipment_weights"], reference_date)
    rekey(store, Tables(spark, tables_dir).contracts, ["shipment_weights"])
    return store.read("shipment_weights")


__all__ = [
    "RUN_DATASETS",
    "all_price_lists_run",
    "build_datasets",
    "cost_history_run",
    "monthly_run",
    "price_list_run",
    "publish",
    "refresh_monthly_run",
    "rekey",
    "rekey_datasets",
    "rekey_shipment_weights",
    "restore",
    "run_store",
]
