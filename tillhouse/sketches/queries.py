"""Predefined approximate queries over a Parquet extract. Any stored sketches are written to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sketches import keys, sales
from tillhouse.sources.warehouse import Extract, Warehouse
from tillhouse.star.model import FACT_TABLE, build_star_from_extract


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per day and region."""
    return sales.daily_reach(build_star_from_extract(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over trailing weeks, using one stored sketch per day."""
    warehouse = Warehouse.scratch(spark)
    facts_df = build_star_from_extract(spark, data_dir).read(FACT_TABLE)
    warehouse.table(sales.DAILY_CUSTOMER_SKETCHES).overwrite(
        sales.customer_sketches(facts_df)
    )
    return sales.estimate_rolling_customers(warehouse)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per product category."""
    return sales.order_value_quantiles(build_star_from_extract(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that appear in at least 1% of raw sales, such as placeholder IDs."""
    return keys.heavy_keys(Extract(spark, data_dir))


def approx_foreign_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Bloom filters to find customer and product IDs in raw sales that are missing from the master data."""
    return keys.screen_raw_sales(Warehouse.scratch(spark, data_dir))
