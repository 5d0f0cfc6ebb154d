"""Predefined data quality queries over a Parquet extract. Any writes go to a new scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import NOW, SITE_ROOT
from tillhouse.quality import follow_up, grading
from tillhouse.quality.checks import get_invalid_rows
from tillhouse.quality.counts import (
    batch_counts,
    validate_all_runs,
    failure_trend,
    reason_counts,
)
from tillhouse.quality.profile import profile_raw_columns
from tillhouse.quality.rules import RULES
from tillhouse.registry import (
    CUSTOMERS,
    LINEAGE_COLUMNS,
    MASTERS,
    PRODUCTS,
    SALES,
    STORES,
    Source,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Extract, Warehouse

_MASTER_TRAILING_COLUMNS = ("created_date", "created_date_dt", "load_type")


def dq_reason_counts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Rank each batch's failure reasons by frequency so that sites can prioritize fixes."""
    return reason_counts(validate_all_runs(Extract(spark, data_dir), now))


def dq_failure_trend(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compare each batch's invalid rate with the source's rolling baseline and flag spikes."""
    return failure_trend(batch_counts(validate_all_runs(Extract(spark, data_dir), now)))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column in the four raw tables."""
    return profile_raw_columns(Extract(spark, data_dir))


def site_quality_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = NOW, site_root: str = SITE_ROOT
) -> DataFrame:
    """Return the invalid rate and top failure reason per site and source, to route issues to the responsible site."""
    return follow_up.site_scorecard(
        validate_all_runs(Extract(spark, data_dir), now), site_root
    )


def quarantine_recovery(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each quarantined business key and whether a later run repaired it."""
    return follow_up.quarantine_recovery(Extract(spark, data_dir), now)


def foreign_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched customer, product and store IDs in raw sales, with suggested corrections where available."""
    return follow_up.foreign_key_repairs(Extract(spark, data_dir))


def threshold_review(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Report each rule's threshold coverage, failure metrics and threshold breaches across runs."""
    extract = Extract(spark, data_dir)
    counts_df = batch_counts(validate_all_runs(extract, now))
    return grading.threshold_review(
        counts_df, extract.read("dq_rule_thresholds"), RULES.values()
    )
