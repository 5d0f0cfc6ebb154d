"""Audits for duplicate orders, late-arriving sales and late-arriving master data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_first, struct

from tillhouse.functions.parsing import parse_column
from tillhouse.functions.sql import literal, alias_columns, with_columns
from tillhouse.functions.text import is_not_blank
from tillhouse.functions.times import utc_day
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_per_group
from tillhouse.quality.checks import read_raw_rows
from tillhouse.registry import MASTERS, ORDER_PAYLOAD_COLUMNS, SALES
from tillhouse.sources.warehouse import Tables


def duplicate_orders(tables: Tables) -> DataFrame:
    """Return orders delivered more than once, classified by duplicate type.

    RESENT: all copies are identical. CONFLICT: copies differ within a single run, so only the tie-breaker determined
    which was kept. CORRECTED: copies differ only across runs.
    """
    sales_df = tables.read(SALES.raw_table).filter(is_not_blank("order_id"))
    # Duplicates are rare. Finding them by ID first keeps all other orders' payloads out of the aggregations below.
    duplicate_ids_df = (
        sales_df.groupBy("order_id").count().filter("count > 1").select("order_id")
    )
    deliveries_df = (
        lookup_join(sales_df, duplicate_ids_df, ["order_id"], "left_semi")
        .groupBy(
            "order_id",
            *alias_columns(run="pipeline_run_id"),
            struct(*ORDER_PAYLOAD_COLUMNS).alias("version"),
        )
        .agg(
            *alias_columns(
                copies="count(*)",
                first_loaded_at="min(load_timestamp)",
                last_loaded_at="max(load_timestamp)",
            )
        )
    )
    duplicate_type_expr = """CASE
        WHEN count(DISTINCT version) = 1 THEN 'RESENT'
        WHEN count(run) > count(DISTINCT run) THEN 'CONFLICT'
        ELSE 'CORRECTED'
    END"""
    return deliveries_df.groupBy("order_id").agg(
        *alias_columns(
            copies="sum(copies)",
            runs="count(DISTINCT run)",
            versions="count(DISTINCT version)",
            kind=duplicate_type_expr,
            first_loaded_at="min(first_loaded_at)",
            last_loaded_at="max(last_loaded_at)",
        )
    )


def arrival_lag(tables: Tables) -> DataFrame:
    """Return a histogram of days from sale date to first arrival for new orders, with the cumulative share."""
    deliveries_df = (
        tables.read(SALES.raw_table)
        .selectExpr(
            "order_id", "load_timestamp", f"{parse_column('sale_date')} AS sale_date"
        )
        .filter(
            f"{is_not_blank('order_id')} AND load_timestamp IS NOT NULL AND sale_date IS NOT NULL"
        )
    )
    # Orders already in history get a row with a null timestamp, which sorts first and excludes them below.
    combined_df = union_all(
        [deliveries_df, tables.read(SALES.history_table).select("order_id")]
    )
    earliest_df = first_per_group(
        combined_df, ["order_id"], [asc_nulls_first("load_timestamp"), asc("sale_date")]
    )
    first_arrivals_df = earliest_df.filter("load_timestamp IS NOT NULL")
    lag_columns = alias_columns(
        lag_days=f"CAST(datediff({utc_day('load_timestamp')}, sale_date) AS BIGINT)"
    )
    histogram_df = first_arrivals_df.groupBy(*lag_columns).agg(
        *alias_columns(order_count="count(*)")
    )
    # The histogram has only one row per lag value, so an unpartitioned window is safe.
    return with_columns(
        histogram_df,
        cumulative_share="sum(order_count) OVER (ORDER BY lag_days) / sum(order_count) OVER ()",
    )


def late_masters(tables: Tables) -> DataFrame:
    """Return customers, products and stores that arrived in a later run than a sale referencing them, or never."""
    references_df = (
        read_raw_rows(tables, SALES)
        .selectExpr(
            "pipeline_run_id", *(f"{master.key} AS {master.name}" for master in MASTERS)
        )
        .unpivot("pipeline_run_id", None, "source_name", "master_id")
        .filter(is_not_blank("master_id"))
        .groupBy("source_name", "master_id", "pipeline_run_id")
        .agg(*alias_columns(sales="count(*)"))
    )
    deliveries_df = union_all(
        tables.read(master.raw_table).selectExpr(
            f"{literal(master.name)} AS source_name",
            f"{master.key} AS master_id",
            "pipeline_run_id",
        )
        for master in MASTERS
    )
    # A master row with a null run ID was loaded before run IDs existed, so it predates any sale that has one.
    first_deliveries_df = deliveries_df.groupBy("source_name", "master_id").agg(
        *alias_columns(
            first_master_run="min(pipeline_run_id)",
            predates_runs="bool_or(pipeline_run_id IS NULL)",
        )
    )
    return (
        references_df.join(first_deliveries_df, ["source_name", "master_id"], "left")
        .filter("(predates_runs OR first_master_run <= pipeline_run_id) IS NOT TRUE")
        .groupBy("source_name", "master_id")
        .agg(
            *alias_columns(
                early_rows="sum(sales)",
                first_sales_run="min(pipeline_run_id)",
                first_master_run="min(first_master_run)",
            )
        )
    )
