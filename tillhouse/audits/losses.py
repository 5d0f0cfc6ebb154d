"""Audits for rows lost between the raw tables and the fact table. Only validation failures are quarantined."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.money import ZERO_AMOUNT
from tillhouse.functions.sql import (
    all_of,
    labels_where,
    literal,
    alias_columns,
    with_columns,
)
from tillhouse.history.completeness import (
    REQUIREMENTS,
    filter_complete_rows,
    is_complete,
    cast_to_history_schema,
)
from tillhouse.operators.frames import union_all, filter_without_pushdown
from tillhouse.operators.joins import with_exists_flag
from tillhouse.quality.checks import read_raw_rows, get_valid_rows
from tillhouse.registry import MASTERS, SALES, Source
from tillhouse.sources.warehouse import Tables
from tillhouse.star.model import (
    DIMENSIONS,
    IS_REPORTABLE,
    StarOverHistory,
    with_dimension_keys,
)


def sales_row_accounting(tables: Tables, now: datetime) -> DataFrame:
    """Count each run's raw sales by outcome, assuming all runs are merged. The five counts sum to the raw row count.

    A row is quarantined by a validation rule, dropped as incomplete, superseded by a later run's row for the same
    order, orphaned because a master record is missing from history, or reported.
    """
    valid_df = with_columns(
        cast_to_history_schema(get_valid_rows(tables, SALES, now), SALES),
        complete=is_complete(SALES),
    )
    # An order has at most one valid row per run, so the number of runs bounds the window partition size.
    last_complete_run = "max(IF(complete, pipeline_run_id, NULL)) OVER (PARTITION BY xxhash64(order_id), order_id)"
    flagged_df = _with_masters_after_merge(
        with_columns(valid_df, last_run=last_complete_run), tables, now, "has_masters"
    )
    outcome_expr = """CASE
        WHEN NOT complete THEN 'dropped'
        WHEN pipeline_run_id < last_run THEN 'superseded'
        WHEN NOT has_masters THEN 'orphaned'
        ELSE 'reported'
    END"""
    count_exprs = {
        f"{outcome}_rows": f"count_if(fate = '{outcome}')"
        for outcome in ("dropped", "superseded", "orphaned", "reported")
    }
    valid_counts_df = (
        with_columns(flagged_df, fate=outcome_expr)
        .groupBy("pipeline_run_id")
        .agg(
            *alias_columns(
                valid_rows="count(*)",
                **count_exprs,
                reported_amount="sum(IF(fate = 'reported', sale_amount, NULL))",
            )
        )
    )
    raw_counts_df = (
        read_raw_rows(tables, SALES)
        .groupBy("pipeline_run_id")
        .agg(*alias_columns(raw_rows="count(*)"))
    )
    return raw_counts_df.join(valid_counts_df, "pipeline_run_id", "left").selectExpr(
        "pipeline_run_id",
        "raw_rows",
        "raw_rows - coalesce(valid_rows, 0) AS quarantined_rows",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        f"coalesce(reported_amount, {ZERO_AMOUNT}) AS reported_amount",
    )


def incomplete_rows(tables: Tables, now: datetime) -> DataFrame:
    """Return valid sales and stores that are excluded from history as incomplete, with the failing columns."""

    def find_incomplete_rows(source: Source) -> DataFrame:
        failure_conditions = {
            column: f"NOT ({condition})"
            for column, condition in REQUIREMENTS[source].items()
        }
        valid_df = cast_to_history_schema(get_valid_rows(tables, source, now), source)
        return filter_without_pushdown(
            valid_df, f"NOT {is_complete(source)}"
        ).selectExpr(
            f"{literal(source.name)} AS source_name",
            "pipeline_run_id",
            f"{source.key} AS record_id",
            f"{labels_where(failure_conditions, '|')} AS failed_columns",
            "source_file_name",
        )

    return union_all(map(find_incomplete_rows, REQUIREMENTS))


def orphan_sales(tables: Tables, now: datetime) -> DataFrame:
    """Return history sales excluded from the fact table by missing master records, flagging those pending runs resolve."""
    keyed_df = with_dimension_keys(
        tables.read(SALES.history_table), StarOverHistory(tables, now)
    ).filter(IS_REPORTABLE)
    missing_conditions = {
        dimension.key.removesuffix("_id"): f"{dimension.surrogate} IS NULL"
        for dimension in DIMENSIONS
    }
    orphans_df = keyed_df.selectExpr(
        "order_id",
        *(master.key for master in MASTERS),
        "sale_date",
        "sale_amount",
        f"{labels_where(missing_conditions, '|')} AS missing",
    ).filter("missing <> ''")
    return _with_masters_after_merge(orphans_df, tables, now, "recoverable")


def _with_masters_after_merge(
    sales_df: DataFrame, tables: Tables, now: datetime, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true if the sale's customer, product and store would be in history after merging all runs."""
    masters_by_flag = {f"_has_{master.key}": master for master in MASTERS}
    for exists_flag, master in masters_by_flag.items():
        pending_df = filter_complete_rows(get_valid_rows(tables, master, now), master)
        master_keys_df = union_all(
            df.select(master.key)
            for df in (tables.read(master.history_table), pending_df)
        )
        sales_df = with_exists_flag(sales_df, master_keys_df, master.key, exists_flag)
    return with_columns(sales_df, **{flag_column: all_of(masters_by_flag)}).drop(
        *masters_by_flag
    )
