"""Aggregate row-level validation results into counts.

A batch is the rows of one source in one run. Its counts take a single pass over those rows. Every grade, summary and
trend is then computed from the counts, which have one row per batch regardless of data volume.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from tillhouse.functions.money import ratio
from tillhouse.functions.sql import literal, literals, alias_columns, with_columns
from tillhouse.operators.frames import constant_frame, union_all
from tillhouse.quality.checks import IS_VALID, validate_rows
from tillhouse.registry import SOURCES, Source
from tillhouse.session import map_concurrently
from tillhouse.sources.warehouse import Tables

BATCH_KEYS = ("pipeline_run_id", "source_name")
NO_FILE = "NO_FILE_FOR_RUN"
BASELINE_RUNS = 7
SPIKE_FACTOR = 2

_REASON_CODE_ARRAY = "array_remove(split(dq_reason, '[|]'), '')"


def validate_all_runs(
    tables: Tables, now: datetime, sources: Sequence[Source] = SOURCES
) -> dict[Source, DataFrame]:
    """Validate each source's rows across all runs, without persisting the results."""
    return dict(
        zip(
            sources,
            map_concurrently(
                tables.spark, lambda source: validate_rows(tables, source, now), sources
            ),
        )
    )


def batch_counts(
    dq_results: Mapping[Source, DataFrame], run_id: str | None = None
) -> DataFrame:
    """Return one row per run and source with its last file, total and invalid row counts, and ``failures``.

    ``failures`` maps each rule code to its failed row count. The result covers every run found in any source, plus
    ``run_id`` if given. A source that is missing from a run counts as empty.
    """
    # Each row increments the total counter; an invalid row also increments the invalid counter and each violated rule's.
    counters = f"IF({IS_VALID}, array('total'), concat(array('total', 'invalid'), {_REASON_CODE_ARRAY}))"
    # Pre-aggregate by file and reason so that the pass over the rows is a plain count.
    partial_counts = (
        row_results(dq_results)
        .groupBy(*BATCH_KEYS, "source_file_name", "dq_reason")
        .agg(*alias_columns(records="count(*)"))
    )
    counter_totals = (
        with_columns(partial_counts, counter=f"explode({counters})")
        .groupBy(*BATCH_KEYS, "counter")
        .agg(*alias_columns(records="sum(records)", last_file="max(source_file_name)"))
    )
    if run_id is not None:
        counter_totals = union_all(
            [
                counter_totals,
                constant_frame(
                    counter_totals.sparkSession, [(run_id,)], "pipeline_run_id string"
                ),
            ]
        )
    return (
        counter_totals.groupBy("pipeline_run_id")
        .agg(
            *alias_columns(
                of_run="collect_list(struct(source_name, counter, records, last_file))"
            )
        )
        .selectExpr(
            "*",
            f"explode(array({literals(source.name for source in dq_results)})) AS source_name",
        )
        .selectExpr(
            *BATCH_KEYS,
            "filter(of_run, entry -> entry.source_name = source_name) AS of_batch",
        )
        .selectExpr(
            "*", "map_from_arrays(of_batch.counter, of_batch.records) AS records"
        )
        .selectExpr(
            *BATCH_KEYS,
            f"coalesce(array_max(of_batch.last_file), {literal(NO_FILE)}) AS source_file_name",
            "coalesce(records['total'], 0) AS total_records",
            "coalesce(records['invalid'], 0) AS invalid_records",
            "map_filter(records, (counter, count) -> counter NOT IN ('total', 'invalid')) AS failures",
        )
    )


def reason_counts(dq_results: Mapping[Source, DataFrame]) -> DataFrame:
    """Count failed rows per run, source and rule, ranked by frequency.

    ``only_reason_records`` is the number of rows that would pass if that one problem were fixed.
    """
    partial_counts = (
        row_results(dq_results)
        .groupBy(*BATCH_KEYS, "dq_reason")
        .agg(*alias_columns(records="count(*)"))
    )
    frequency_window = Window.partitionBy(*BATCH_KEYS).orderBy(
        desc("failed_records"), "reason"
    )
    return (
        with_columns(partial_counts, reason=f"explode({_REASON_CODE_ARRAY})")
        .groupBy(*BATCH_KEYS, "reason")
        .agg(
            *alias_columns(
                failed_records="sum(records)",
                only_reason_records=f"sum(IF(size({_REASON_CODE_ARRAY}) = 1, records, 0))",
            )
        )
        .withColumn("reason_rank", row_number().over(frequency_window).cast("bigint"))
    )


def failure_trend(counts: DataFrame) -> DataFrame:
    """Compare each batch's failure rate with the source's previous seven batches, flagging it if more than double.

    This detects a feed that is degrading while still within its thresholds.
    """
    baseline_window = (
        Window.partitionBy("source_name")
        .orderBy("pipeline_run_id")
        .rowsBetween(-BASELINE_RUNS, -1)
    )
    with_baseline = counts.filter("total_records > 0").withColumns(
        {
            "invalid_before": F.sum("invalid_records").over(baseline_window),
            "total_before": F.sum("total_records").over(baseline_window),
        }
    )
    # Cross-multiply as decimals so that rounding and overflow cannot affect borderline cases.
    is_spike = f"1BD * invalid_records * total_before > {SPIKE_FACTOR}BD * invalid_before * total_records"
    return with_baseline.selectExpr(
        "source_name",
        "pipeline_run_id",
        "total_records",
        "invalid_records",
        f"{ratio('invalid_records', 'total_records')} AS invalid_share",
        f"{ratio('invalid_before', 'total_before')} AS baseline_share",
        f"coalesce({is_spike}, FALSE) AS spike",
    )


def row_results(dq_results: Mapping[Source, DataFrame]) -> DataFrame:
    """Return the run, source, file and ``dq_reason`` of every row, across all sources."""
    return union_all(
        rows.selectExpr(
            "pipeline_run_id",
            f"{literal(source.name)} AS source_name",
            "source_file_name",
            "dq_reason",
        )
        for source, rows in dq_results.items()
    )
