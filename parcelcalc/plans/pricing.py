"""Price-list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcalc.operators import costs, pricing
from parcelcalc.operators.relational import list_accounts
from parcelcalc.params import PROMOTIONAL_LIST, SMALL_PARCEL_LIST, PriceCodes, as_date, closed_months, product
from parcelcalc.sources.tables import Tables


def price_validity_periods(spark: SparkSession, tables_dir: str, product_name: str = "paket", codes: PriceCodes = PriceCodes()) -> DataFrame:
    """Eligible price-condition rows with resolved price list and validity period."""
    t = Tables(spark, tables_dir)
    small = list_accounts(t.excluded_accounts, SMALL_PARCEL_LIST)
    return pricing.validity_periods(t.price_conditions, small, product(product_name), codes)


def current_price_list(spark: SparkSession, tables_dir: str, product_name: str = "paket", codes: PriceCodes = PriceCodes()) -> DataFrame:
    """Per customer and calculation: the applicable price list and its validity period."""
    periods = price_validity_periods(spark, tables_dir, product_name, codes)
    return pricing.current_price_list(periods, Tables(spark, tables_dir).contracts)


def current_price_list_goods_mail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current price list of the goods-mail product."""
    return current_price_list(spark, tables_dir, "warenpost")


def price_list_history(spark: SparkSession, tables_dir: str, product_name: str = "paket", codes: PriceCodes = PriceCodes()) -> DataFrame:
    """Per customer and calculation: every price list that applied, with its first and last day."""
    periods = price_validity_periods(spark, tables_dir, product_name, codes)
    return pricing.price_list_history(periods, Tables(spark, tables_dir).contracts)


def priced_monthly_costs(spark: SparkSession, tables_dir: str, reference_date=None, product_name: str = "paket") -> DataFrame:
    """Costs per account and month with the price list that was valid when the month began."""
    t, months = Tables(spark, tables_dir), closed_months(as_date(reference_date))
    billed = costs.monthly_costs(t.cost_facts, list_accounts(t.excluded_accounts, PROMOTIONAL_LIST), months, product(product_name))
    prices = pricing.price_list_by_month(price_validity_periods(spark, t, product_name), months)
    return billed.join(prices, ["abrnr", "monat"], "left").select("abrnr", "monat", "kosten", "pl", "gueltig_ab", "gueltig_bis")


def small_parcel_exclusion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-condition rows removed by the small-parcel list, and rows kept."""
    t = Tables(spark, tables_dir)
    return pricing.exclusion_report(t.price_conditions, list_accounts(t.excluded_accounts, SMALL_PARCEL_LIST))


def stripped_price_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-condition extract as text with white space stripped at both ends."""
    return pricing.stripped(Tables(spark, tables_dir).price_conditions)
