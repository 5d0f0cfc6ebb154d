"""Predefined reports over a Parquet extract's history tables, treating the star schema as loaded once at ``now``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW
from tillhouse.reports import customers, secure
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.aggregates import (
    DAILY,
    DAILY_CUSTOMER,
    DAILY_PRODUCT,
    DAILY_STORE,
    DailyAggregate,
)
from tillhouse.star.model import (
    FACT_TABLE,
    PRODUCT,
    STORE,
    Dimension,
    build_star_from_extract,
)


def daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily totals, as materialized for dashboards."""
    return _build_aggregate_warehouse(spark, data_dir, DAILY).read(DAILY.table)


def daily_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily totals per customer from the materialized aggregate."""
    return _build_aggregate_warehouse(spark, data_dir, DAILY_CUSTOMER).read(
        DAILY_CUSTOMER.table
    )


def masked_customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who could be re-identified from the quasi-identifiers in the masked view."""
    return secure.masked_customer_exposure(build_star_from_extract(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer with a purchase from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(build_star_from_extract(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for customer cohorts defined by week of first purchase."""
    return customers.cohort_retention(build_star_from_extract(spark, data_dir))


def _build_aggregate_warehouse(
    spark: SparkSession,
    data_dir: str,
    aggregate: DailyAggregate,
    *dimensions: Dimension
) -> Warehouse:
    """Build a scratch warehouse containing one aggregate and the dimensions its view needs."""
    star = build_star_from_extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = {aggregate.table: aggregate.of(star.read(FACT_TABLE))}
    tables |= {dimension.table: star.read(dimension.table) for dimension in dimensions}
    map_concurrently(
        spark, lambda name: warehouse.table(name).overwrite(tables[name]), tables
    )
    return warehouse
