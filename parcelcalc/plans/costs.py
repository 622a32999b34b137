"""Cost report jobs: process costs, drivers, deliveries and finance roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcalc.operators import accounts, costs
from parcelcalc.operators.relational import list_accounts
from parcelcalc.params import PROMOTIONAL_LIST, as_date, closed_months, month_key, product
from parcelcalc.sources.tables import Tables


def cost_extracts(spark: SparkSession, tables_dir: str, reference_date=None, product_name: str = "paket") -> DataFrame:
    """Twelve months of process quantity and cost per account and process level,
    without promotional accounts."""
    t = Tables(spark, tables_dir)
    ref, prod = as_date(reference_date), product(product_name)
    promo = list_accounts(t.excluded_accounts, PROMOTIONAL_LIST)
    return costs.process_costs(t.cost_facts, promo, closed_months(ref), prod)


def cost_extracts_goods_mail(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """The cost extract of the goods-mail product."""
    return cost_extracts(spark, tables_dir, reference_date, "warenpost")


def cost_drivers_by_month(spark: SparkSession, tables_dir: str, reference_date=None, product_name: str = "paket") -> DataFrame:
    """Units, volume and mean volume per unit per account and month, up to the last closed month."""
    t = Tables(spark, tables_dir)
    ref, prod = as_date(reference_date), product(product_name)
    return costs.cost_drivers(t.cost_drivers, month_key(ref, -1), prod)


def delivery_quantity(spark: SparkSession, tables_dir: str, reference_date=None, product_name: str = "paket") -> DataFrame:
    """Twelve-month process quantity at the delivery stage per account."""
    t = Tables(spark, tables_dir)
    ref, prod = as_date(reference_date), product(product_name)
    return costs.delivery_quantity(t.cost_facts, closed_months(ref), prod)


def monthly_cost_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, quantity and cost per booking month and product over the whole cost table."""
    return costs.cost_by_month_and_product(Tables(spark, tables_dir).cost_facts)


def account_cost_per_shipment(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Twelve-month parcel cost per account divided by its twelve-month shipments."""
    t = Tables(spark, tables_dir)
    ref = as_date(reference_date)
    extract = cost_extracts(spark, tables_dir, ref, "paket")
    shipped = accounts.shipment_totals(accounts.window_rows(t.monthly_volume, closed_months(ref)))
    return costs.cost_per_shipment(extract, shipped)


def cost_audit_sample(spark: SparkSession, tables_dir: str, reference_date=None, n: int = 20) -> DataFrame:
    """A repeatable sample of ``n`` accounts per process level, weighted by their parcel costs."""
    return costs.audit_sample(cost_extracts(spark, tables_dir, reference_date), n)
