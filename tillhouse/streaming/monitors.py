"""Streaming data quality and completeness monitors for in-progress pipeline runs.

Each micro-batch is aggregated by run and merged into a small table of running totals. Distinct counts are not additive
across batches, so they are computed from first-seen markers emitted in the same stream as the data rows.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.sql import all_of, literal, alias_columns, with_columns
from tillhouse.operators.frames import union_all
from tillhouse.quality.checks import violates_rule, with_dq_reasons
from tillhouse.quality.grading import rule_results
from tillhouse.registry import SALES, SOURCES, Source
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    IS_MARKER,
    IS_ROW,
    rows_and_markers,
    start_stream,
    write_once,
)
from tillhouse.streaming.sales import ARRIVAL_RULES

_ROW_COUNTS = {f"{source.name}_rows": source for source in SOURCES}
_RULE_COUNTS = {rule.code.lower(): rule.code for rule in ARRIVAL_RULES.rules}

SALES_COUNTS = TableSpec(
    "stream_sales_counts",
    f"""pipeline_run_id string, source_file_name string, total_records bigint, order_ids bigint,
    {", ".join(f"{column} bigint" for column in _RULE_COUNTS)}""",
)
SALES_GRADES = TableSpec(
    "stream_sales_grades",
    "pipeline_run_id string, rule_name string, total_records bigint, failed_records bigint, dq_status string",
)
RUN_STATES = TableSpec(
    "stream_run_states",
    f"""pipeline_run_id string, {", ".join(f"{column} bigint" for column in _ROW_COUNTS)}, complete boolean,
    file_count bigint, first_loaded_at timestamp, last_loaded_at timestamp""",
)


def start_quality_monitor(
    warehouse: Warehouse,
    sales_df: DataFrame,
    clock: Callable[[], datetime],
    interval: str | None = None,
) -> StreamingQuery:
    """Evaluate sales rules on each run's rows so far, to detect failing runs before the quality gate does."""
    counts_table = warehouse.table(SALES_COUNTS)
    grades_table = warehouse.table(SALES_GRADES)
    count_exprs = {
        "total_records": "count(*)",
        **{
            column: f"count_if({violates_rule(code)})"
            for column, code in _RULE_COUNTS.items()
        },
    }
    sum_exprs = {
        column: f"coalesce(sum({column}), 0)" for column in (*count_exprs, "order_ids")
    }
    # A run's duplicate count is its total row count minus its distinct order ID count.
    failures_expr = ", ".join(
        f"{literal(code)}, {column}" for column, code in _RULE_COUNTS.items()
    )
    failures_expr = (
        f"map('DUPLICATE_ORDER_ID', total_records - order_ids, {failures_expr})"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the streaming state, so materialize it once before splitting rows from markers.
        with staged(batch_df, partitionBy="entry") as staged_df:
            rows_df = staged_df.filter(IS_ROW)
            markers_df = staged_df.filter(IS_MARKER)
            checked_df = with_dq_reasons(rows_df, ARRIVAL_RULES, warehouse, clock())
            increment_dfs = [
                checked_df.groupBy("pipeline_run_id", "source_file_name").agg(
                    *alias_columns(**count_exprs)
                ),
                markers_df.groupBy("pipeline_run_id").agg(
                    *alias_columns(order_ids="count(*)")
                ),
            ]
            totals_df = _union_and_group_by_run(
                counts_table.read(), *increment_dfs
            ).agg(*alias_columns(source_file_name="max(source_file_name)", **sum_exprs))
            write_once(counts_table, totals_df, batch_id, replacing=None)
        running_counts_df = with_columns(
            counts_table.read(), source_name=literal(SALES.name), failures=failures_expr
        )
        results_df = rule_results(
            running_counts_df, warehouse.read("dq_rule_thresholds")
        )
        grades_table.overwrite(
            results_df.select(
                "pipeline_run_id",
                "rule_name",
                "total_records",
                "failed_records",
                "dq_status",
            )
        )

    rule_input_df = sales_df.select(
        "pipeline_run_id",
        "source_file_name",
        *(rule.column for rule in ARRIVAL_RULES.rules),
    )
    return start_stream(
        _with_first_seen_markers(rule_input_df, SALES.key),
        warehouse,
        "quality_monitor",
        process_batch,
        interval,
    )


def start_completeness_monitor(
    warehouse: Warehouse,
    source_streams: Mapping[Source, DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Track each run's row counts by source, file count, load times, and whether all four sources have arrived."""
    states_table = warehouse.table(RUN_STATES)
    count_exprs = {
        **{
            column: f"count_if(source_name = {literal(source.name)})"
            for column, source in _ROW_COUNTS.items()
        },
        "file_count": f"count_if({IS_MARKER} AND source_file_name IS NOT NULL)",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increment_df = batch_df.groupBy("pipeline_run_id").agg(
            *alias_columns(
                **count_exprs,
                first_loaded_at="min(load_timestamp)",
                last_loaded_at="max(load_timestamp)",
            )
        )
        total_exprs = alias_columns(
            **{column: f"sum({column})" for column in count_exprs},
            complete=all_of(f"sum({column}) > 0" for column in _ROW_COUNTS),
            first_loaded_at="min(first_loaded_at)",
            last_loaded_at="max(last_loaded_at)",
        )
        write_once(
            states_table,
            _union_and_group_by_run(states_table.read(), increment_df).agg(
                *total_exprs
            ),
            batch_id,
            replacing=None,
        )

    loads_df = union_all(
        stream_df.selectExpr(
            "pipeline_run_id",
            "source_file_name",
            "load_timestamp",
            f"{literal(source.name)} AS source_name",
        )
        for source, stream_df in source_streams.items()
    )
    loads_with_markers_df = _with_first_seen_markers(loads_df, "source_file_name")
    return start_stream(
        loads_with_markers_df, warehouse, "completeness", process_batch, interval
    )


def _with_first_seen_markers(stream_df: DataFrame, column: str) -> DataFrame:
    """Return rows with a non-null run ID, plus a marker for the first occurrence of each ``column`` value per run.

    The ``entry`` column distinguishes data rows from markers.
    """
    return rows_and_markers(
        stream_df.filter("pipeline_run_id IS NOT NULL"), ["pipeline_run_id", column]
    )


def _union_and_group_by_run(
    existing_df: DataFrame, *increment_dfs: DataFrame
) -> GroupedData:
    return union_all([existing_df, *increment_dfs]).groupBy("pipeline_run_id")
