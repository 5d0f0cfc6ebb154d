"""Predefined audit queries over a Parquet extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits import amounts, arrivals, customers, losses, waiting
from tillhouse.defaults import NOW
from tillhouse.sources.warehouse import Extract


def sales_row_accounting(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count each run's raw sales by outcome: quarantined, dropped, superseded, orphaned or reported."""
    return losses.sales_row_accounting(Extract(spark, data_dir), now)


def history_dropped_rows(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return sales and stores that are neither merged into history nor quarantined."""
    return losses.incomplete_rows(Extract(spark, data_dir), now)


def orphan_sales(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return sales excluded from the fact table by missing master records, flagging those pending runs resolve."""
    return losses.orphan_sales(Extract(spark, data_dir), now)


def sales_awaiting_masters(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return sales blocked on master data as runs passing the quality gate load, and when each enters the fact table."""
    return waiting.sales_awaiting_masters(Extract(spark, data_dir), now)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders delivered more than once, classified as resends, corrections or conflicts."""
    return arrivals.duplicate_orders(Extract(spark, data_dir))


def sales_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order arrival lag in days, which shows when daily figures can be considered complete."""
    return arrivals.arrival_lag(Extract(spark, data_dir))


def late_master_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master records that arrived after the first sale referencing them, or never arrived."""
    return arrivals.late_masters(Extract(spark, data_dir))


def customer_versions(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return every version of each customer, with its validity range given as run IDs."""
    return customers.customer_versions(Extract(spark, data_dir), now)


def full_load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that differ between the latest full load and history."""
    return customers.full_load_comparison(Extract(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked, directly or transitively, by shared email addresses."""
    return customers.identity_clusters(Extract(spark, data_dir))


def sales_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose unit price differs from the list price as of the sale date."""
    return amounts.sales_off_list_price(Extract(spark, data_dir))


def sale_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per store and day whose amount does not reconcile with quantity, price, discount and tax."""
    return amounts.amount_reconciliation(Extract(spark, data_dir))


def pending_restatements(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return previously reported dates that late-arriving orders and corrections in pending runs would restate."""
    return amounts.pending_restatements(Extract(spark, data_dir), now)
