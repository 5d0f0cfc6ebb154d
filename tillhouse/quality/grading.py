"""Derive statuses from batch counts: pass/fail per check, and a threshold-based status per rule and batch."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from tillhouse.functions.keys import stable_id
from tillhouse.functions.money import percentage
from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.operators.frames import constant_frame
from tillhouse.quality.counts import BATCH_KEYS
from tillhouse.quality.rules import RuleSet

CHECK_KEYS = ("run_id", "table_name")

# A threshold is breached only when strictly exceeded. A null max_failed_records means no row limit.
_RULE_STATUS_EXPR = """CASE
    WHEN total_records = 0 OR failed_records > max_failed_records OR failed_percentage > failure_percentage THEN 'FAIL'
    WHEN failed_percentage > warning_percentage THEN 'PASS_WITH_QUARANTINE'
    ELSE 'PASS'
END"""

_BATCH_STATUS_EXPR = """CASE
    WHEN total_records = 0 OR failed_rule_count > 0 THEN 'FAIL'
    WHEN warning_rule_count > 0 THEN 'PASS_WITH_QUARANTINE'
    ELSE 'PASS'
END"""


def validation_results(counts_df: DataFrame, rule_sets: Iterable[RuleSet]) -> DataFrame:
    """Return one check result per batch and rule. A check fails if any row violates it, regardless of thresholds."""
    checks_df = constant_frame(
        counts_df.sparkSession,
        [
            (
                rule_set.source.name,
                rule_set.source.raw_table,
                rule.code,
                rule.check_type,
                rule.column,
                rule.description,
            )
            for rule_set in rule_sets
            for rule in rule_set.rules
        ],
        """source_name string, table_name string, check_name string, check_type string, column_name string,
        error_message string""",
    )
    return counts_df.join(checks_df, "source_name").selectExpr(
        "pipeline_run_id AS run_id",
        "table_name",
        "check_name",
        "check_type",
        "column_name",
        "IF(failures[check_name] > 0, 'FAILED', 'PASSED') AS status",
        "coalesce(failures[check_name], 0) AS failed_record_count",
        "total_records AS total_record_count",
        "error_message",
        f"{stable_id('pipeline_run_id', 'table_name', 'check_name')} AS validation_id",
    )


def validation_summary(results_df: DataFrame) -> DataFrame:
    """Count passed and failed checks per run and table."""
    return results_df.groupBy(*CHECK_KEYS).agg(
        *alias_columns(
            total_checks="count(*)",
            passed_checks="count_if(failed_record_count = 0)",
            failed_checks="count_if(failed_record_count > 0)",
            warning_checks="0L",
            overall_status="IF(max(failed_record_count) > 0, 'FAILED', 'PASSED')",
        )
    )


def dashboard(summary_df: DataFrame) -> DataFrame:
    """Number the summary rows, latest run first. One row per run and table is small enough for a global window."""
    latest_first_window = Window.orderBy(desc("run_id"), "table_name")
    return summary_df.withColumn(
        "list_position", row_number().over(latest_first_window).cast("bigint")
    )


def rule_results(counts_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Evaluate each batch against its source's active thresholds. Undefined rules report zero failed records."""
    return _apply_thresholds(counts_df, thresholds_df, "inner").selectExpr(
        *BATCH_KEYS,
        "rule_name",
        "source_file_name",
        "severity",
        "total_records",
        "failed_records",
        "failed_percentage",
        "warning_percentage",
        "failure_percentage",
        "max_failed_records",
        "dq_status",
    )


def batch_summary(counts_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Assign each batch its most severe rule status.

    Rules without an active threshold quarantine rows but never fail the batch.
    """
    status_counts_df = (
        _apply_thresholds(counts_df, thresholds_df, "left")
        .groupBy(*BATCH_KEYS, "source_file_name", "total_records", "invalid_records")
        .agg(
            *alias_columns(
                passed_rule_count="count_if(dq_status = 'PASS')",
                warning_rule_count="count_if(dq_status = 'PASS_WITH_QUARANTINE')",
                failed_rule_count="count_if(dq_status = 'FAIL')",
            )
        )
    )
    return status_counts_df.selectExpr(
        *BATCH_KEYS,
        "source_file_name",
        "total_records",
        "total_records - invalid_records AS valid_records",
        "invalid_records",
        f"{percentage('invalid_records', 'total_records')} AS invalid_percentage",
        "passed_rule_count",
        "warning_rule_count",
        "failed_rule_count",
        f"{_BATCH_STATUS_EXPR} AS batch_status",
    )


def threshold_review(
    counts_df: DataFrame, thresholds_df: DataFrame, rule_sets: Iterable[RuleSet]
) -> DataFrame:
    """Summarize failures for each rule and threshold across all non-empty batches, to support threshold tuning.

    ``coverage`` identifies rules that can never fail a run and thresholds for undefined rules. ``runs_over_row_limit``
    counts runs that stay within the failure percentage but exceed the row limit, which does not scale with data volume.
    """
    rules_df = constant_frame(
        counts_df.sparkSession,
        [
            (rule_set.source.name, rule.code, True)
            for rule_set in rule_sets
            for rule in rule_set.rules
        ],
        "source_name string, rule_name string, is_rule boolean",
    )
    coverage_expr = """CASE
        WHEN is_rule IS NULL THEN 'NO_SUCH_RULE'
        WHEN active_flag THEN 'GRADED'
        WHEN NOT active_flag THEN 'INACTIVE'
        ELSE 'NO_THRESHOLD'
    END"""
    coverage_df = with_columns(
        rules_df.join(thresholds_df, ["source_name", "rule_name"], "full"),
        coverage=coverage_expr,
    )
    metrics_df = _with_failure_metrics(
        coverage_df.join(counts_df.filter("total_records > 0"), "source_name", "left")
    )
    exceeds_percentage = "failed_percentage > failure_percentage"
    return metrics_df.groupBy("source_name", "rule_name", "coverage").agg(
        *alias_columns(
            failed_records="sum(failed_records)",
            runs_with_failures="count_if(failed_records > 0)",
            worst_percentage="max(failed_percentage)",
            runs_over_percentage=f"count_if({exceeds_percentage})",
            runs_over_row_limit=f"count_if(failed_records > max_failed_records AND NOT {exceeds_percentage})",
        )
    )


def _apply_thresholds(
    counts_df: DataFrame, thresholds_df: DataFrame, how: str
) -> DataFrame:
    metrics_df = _with_failure_metrics(
        counts_df.join(thresholds_df.filter("active_flag"), "source_name", how)
    )
    return with_columns(
        metrics_df, dq_status=f"IF(rule_name IS NULL, NULL, {_RULE_STATUS_EXPR})"
    )


def _with_failure_metrics(batches_df: DataFrame) -> DataFrame:
    failure_counts_df = with_columns(
        batches_df, failed_records="coalesce(failures[rule_name], 0)"
    )
    return with_columns(
        failure_counts_df,
        failed_percentage=percentage("failed_records", "total_records"),
    )
