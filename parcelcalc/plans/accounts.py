"""Account volume jobs: monthly volumes, the account profile and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelcalc.operators import accounts
from parcelcalc.operators.contracts import holders
from parcelcalc.operators.relational import list_accounts
from parcelcalc.params import add_months, as_date, closed_months
from parcelcalc.sources.tables import Tables


def _base(t: Tables, reference_date):
    months = closed_months(as_date(reference_date))
    base = accounts.base_rows(t.monthly_volume, list_accounts(t.excluded_accounts), months)
    return base, accounts.customer_since(t.customer_since), months


def monthly_account_volume(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Shipments and volume per account and closed month, with the customer-since month."""
    base, since, _ = _base(Tables(spark, tables_dir), reference_date)
    return accounts.monthly_volume_per_account(base, since)


def account_profile(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Per account: twelve monthly shipment and volume columns and trailing horizons."""
    base, since, months = _base(Tables(spark, tables_dir), reference_date)
    return accounts.profile(base, since, months)


def account_profile_history(spark: SparkSession, tables_dir: str, reference_date=None, count: int = 12) -> DataFrame:
    """The account profile's trailing horizons for ``count`` reference dates, the last one given."""
    t, last = Tables(spark, tables_dir), as_date(reference_date)
    references = [add_months(last, -k) for k in reversed(range(count))]
    base = accounts.base_rows(t.monthly_volume, list_accounts(t.excluded_accounts), closed_months(last, count + 11))
    return accounts.profile_history(base, accounts.customer_since(t.customer_since), references)


def duplicate_customer_since(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Accounts whose monthly rows carry several customer-since values."""
    return accounts.duplicate_since(monthly_account_volume(spark, tables_dir, reference_date))


def accounts_missing_customer_since(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Active accounts dropped from the profile for want of a customer-since month."""
    base, since, _ = _base(Tables(spark, tables_dir), reference_date)
    return accounts.missing_since(base, since)


def account_activity_months(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Active months, first and last month, and customer-since per account."""
    t = Tables(spark, tables_dir)
    window = accounts.window_rows(t.monthly_volume, closed_months(as_date(reference_date)))
    return accounts.activity_months(window, accounts.customer_since(t.customer_since))


def significant_volume_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total shipments per account over all months, and the total at two significant digits."""
    return accounts.significant_buckets(accounts.with_account(Tables(spark, tables_dir).monthly_volume))


def key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, customers and complete accounts per procedure code of the monthly volume table."""
    return accounts.key_cardinality(Tables(spark, tables_dir).monthly_volume)


def framework_customer_rollup(spark: SparkSession, tables_dir: str, reference_date=None) -> DataFrame:
    """Account profiles summed per paying customer (framework holder or own customer)."""
    t = Tables(spark, tables_dir)
    months = closed_months(as_date(reference_date))
    rows = account_profile(spark, tables_dir, reference_date)
    return accounts.rollup_to_holder(rows, holders(t.contracts), months)
