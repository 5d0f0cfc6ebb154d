"""Approximate distinct counts and order value quantiles."""

from pyspark.sql import DataFrame

from tillhouse.functions.parsing import AMOUNT_TYPE
from tillhouse.functions.sql import alias_columns
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.merge import refresh_partitions
from tillhouse.reports.detail import get_enriched_facts
from tillhouse.reports.trading import facts_with_region
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, Warehouse
from tillhouse.star.model import FACT_TABLE, PRODUCT

# HyperLogLog sketches of 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
REGISTER_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

DAILY_CUSTOMER_SKETCHES = TableSpec(
    "daily_customer_sketches",
    "sale_date date, total_orders bigint, customers binary",
    partition_by="sale_date",
)


def daily_reach(star: Tables) -> DataFrame:
    """Return the order count and approximate distinct customer and product counts per day and region."""
    measures = alias_columns(
        total_orders="count(*)",
        approx_customers=f"hll_sketch_estimate({_hll_sketch_expr('customer_id')})",
        approx_products=f"hll_sketch_estimate({_hll_sketch_expr('product_id')})",
    )
    return facts_with_region(star).groupBy("sale_date", "store_region").agg(*measures)


def customer_sketches(facts_df: DataFrame) -> DataFrame:
    """Return the order count and a customer HLL sketch per day. Unlike distinct counts, sketches can be merged."""
    return facts_df.groupBy("sale_date").agg(
        *alias_columns(
            total_orders="count(*)", customers=_hll_sketch_expr("customer_id")
        )
    )


def refresh_customer_sketches(warehouse: Warehouse) -> None:
    """Refresh the stored sketches for date partitions whose facts have changed."""
    refresh_partitions(
        warehouse.table(DAILY_CUSTOMER_SKETCHES),
        warehouse.table(FACT_TABLE),
        customer_sketches,
    )


def estimate_rolling_customers(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct customers over the trailing 7 and 28 days and to date, using only the stored sketches.

    Each window contains one sketch per day, regardless of sales volume.
    """

    def rolling_count_expr(lookback_days: int | str) -> str:
        window_spec = f"ORDER BY unix_date(sale_date) RANGE BETWEEN {lookback_days} PRECEDING AND CURRENT ROW"
        return f"hll_sketch_estimate(hll_union_agg(customers) OVER ({window_spec}))"

    return warehouse.read(DAILY_CUSTOMER_SKETCHES).selectExpr(
        "sale_date",
        "total_orders",
        f"{rolling_count_expr(6)} AS approx_customers_7d",
        f"{rolling_count_expr(27)} AS approx_customers_28d",
        f"{rolling_count_expr('UNBOUNDED')} AS approx_customers_to_date",
    )


def order_value_quantiles(star: Tables) -> DataFrame:
    """Return the order count and approximate median, 90th and 99th percentile order values per product category."""
    orders_df = get_enriched_facts(star, PRODUCT).selectExpr(
        "product_category", "sale_amount", "CAST(sale_amount AS DOUBLE) AS value"
    )
    probabilities = ", ".join(map(str, QUANTILES.values()))
    estimates_df = materialize(
        orders_df.groupBy("product_category").agg(
            *alias_columns(
                total_orders="count(*)",
                estimates=f"percentile_approx(value, array({probabilities}), {QUANTILE_ACCURACY})",
            )
        )
    )
    # The sketch uses doubles, which preserve nine decimal places below 1e6. Otherwise, join back for the exact amount.
    if estimates_df.filter("array_max(estimates) >= 1e6").isEmpty():
        quantile_exprs = {
            name: f"CAST(estimates[{index}] AS {AMOUNT_TYPE})"
            for index, name in enumerate(QUANTILES)
        }
        return estimates_df.select(
            "product_category", "total_orders", *alias_columns(**quantile_exprs)
        )
    quantile_exprs = {
        name: f"min(IF(value = estimates[{index}], sale_amount, NULL))"
        for index, name in enumerate(QUANTILES)
    }
    joined_df = join_null_safe(orders_df, estimates_df, ["product_category"])
    return joined_df.groupBy("product_category", "total_orders").agg(
        *alias_columns(**quantile_exprs)
    )


def _hll_sketch_expr(column: str) -> str:
    return f"hll_sketch_agg({column}, {REGISTER_BITS})"
