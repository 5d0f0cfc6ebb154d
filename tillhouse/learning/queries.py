"""Predefined model queries over a Parquet extract. Models are saved to and loaded from a new scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW
from tillhouse.learning import (
    anomalies,
    baskets,
    categories,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import build_star_from_extract


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two to four products bought together in at least five baskets, with their lift."""
    return baskets.frequent_product_sets(build_star_from_extract(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchasing customer's recency, frequency and spend, and one of five segments fitted on them."""
    return segments.segment_customers(
        Warehouse.scratch(spark), build_star_from_extract(spark, data_dir)
    )


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's predicted and actual orders for the last fourteen days, which are held out of training."""
    return forecast.backtest(build_star_from_extract(spark, data_dir))


def suggest_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggested and delivered categories for each delivered product with no category in history."""
    return categories.categorise_products(Warehouse.scratch(spark, data_dir))


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat purchase probability as of four weeks before the latest sale, and the outcome."""
    return repeat_purchase.backtest(
        Warehouse.scratch(spark), build_star_from_extract(spark, data_dir)
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten recommendations for each known customer, excluding products they have already bought."""
    return recommendations.recommend_to_all(
        Warehouse.scratch(spark), build_star_from_extract(spark, data_dir)
    )


def unusual_sales_scores(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score every valid raw sale by its deviation from the historical baselines for its product and store."""
    return anomalies.score_valid_sales(Warehouse.scratch(spark, data_dir), now)
