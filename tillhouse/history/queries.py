"""Predefined history queries over a Parquet extract. Each query writes to a new scratch warehouse."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.defaults import NOW
from tillhouse.functions.sql import literal, alias_columns
from tillhouse.functions.times import timestamp_literal
from tillhouse.history.jobs import HISTORY_TABLES, merge_raw, merge_valid
from tillhouse.operators.frames import union_all
from tillhouse.quality.checks import get_valid_rows
from tillhouse.registry import CUSTOMERS, PRODUCTS, SALES, SOURCES, STORES, Source
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def customers_history_merge(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return customer history after merging valid rows from all runs."""
    return _build_merged_history(spark, data_dir, now, CUSTOMERS)


def products_history_merge(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return product history after merging valid rows from all runs, including the run that last wrote each row."""
    return _build_merged_history(spark, data_dir, now, PRODUCTS)


def stores_history_merge(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return store history after merging valid, complete rows from all runs."""
    return _build_merged_history(spark, data_dir, now, STORES)


def sales_history_merge(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return sales history after merging valid, complete rows from all runs, including late orders and corrections."""
    return _build_merged_history(spark, data_dir, now, SALES)


def _build_merged_history(
    spark: SparkSession, data_dir: str, now: datetime, source: Source
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    merge_raw(warehouse, source, now)
    history_table = warehouse.table(source.history_table)
    return history_table.read().selectExpr(
        *StructType.fromDDL(history_table.spec.columns).names
    )
