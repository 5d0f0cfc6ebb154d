"""Remediation reports for invalid rows: site scorecards, quarantine recovery status and suggested foreign key fixes."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, alias_columns, with_columns
from tillhouse.functions.text import is_not_blank, upper_trimmed
from tillhouse.ingest.headers import site_of
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import with_exists_flag
from tillhouse.quality.checks import (
    IS_INVALID,
    IS_VALID,
    REASON_CODES,
    validate_latest_rows,
)
from tillhouse.quality.counts import row_results
from tillhouse.registry import MASTERS, SALES, SOURCES, Source
from tillhouse.sources.warehouse import Tables


def site_scorecard(
    validated_dfs: Mapping[Source, DataFrame], site_root: str = ""
) -> DataFrame:
    """Return the latest run, row counts, invalid rate and most frequently failed rule per site and source.

    The quality gate evaluates a run across all sites, so bad data from one till can block the entire run or go
    unnoticed in the totals. Sites are the folders directly under ``site_root``, a path within the delivery folder.
    """
    file_counts_df = (
        row_results(validated_dfs)
        .groupBy("source_file_name", "source_name", "dq_reason", "pipeline_run_id")
        .count()
    )
    # Each reason code has a trailing delimiter, so every row also yields one empty code, whose count is the row total.
    rule_counts_df = (
        with_columns(
            file_counts_df,
            site=site_of("source_file_name", site_root),
            rule="explode(split(dq_reason, '[|]'))",
        )
        .groupBy("site", "source_name", "rule")
        .agg(
            *alias_columns(
                rows="sum(count)",
                invalid=f"sum(IF({IS_INVALID}, count, 0))",
                last_run="max(pipeline_run_id)",
            )
        )
    )
    return rule_counts_df.groupBy("site", "source_name").agg(
        *alias_columns(
            last_run="max(last_run)",
            total_records="max(rows)",
            invalid_records="max(invalid)",
            invalid_share="max(invalid) / max(rows)",
            top_reason="min(IF(rule <> '', struct(-rows, rule), NULL)).rule",
        )
    )


def quarantine_recovery(tables: Tables, now: datetime) -> DataFrame:
    """Return the recovery status of each business key quarantined for invalid data in any run.

    REPAIRED: a later run loaded a valid row. STALE: an earlier run loaded a valid row or the key exists in history, so
    an older version remains current and the latest change is lost. MISSING: no valid row was ever loaded. Superseded
    duplicates are excluded because they need no repair.
    """

    def get_validation_history(source: Source) -> DataFrame:
        latest_df = validate_latest_rows(tables, source, now).filter(
            is_not_blank(source.key)
        )
        # Treat history rows as valid rows with a null run ID, which sorts first.
        history_df = tables.read(source.history_table).selectExpr(
            source.key, "'' AS dq_reason"
        )
        return union_all(
            [latest_df.select(source.key, "pipeline_run_id", "dq_reason"), history_df]
        ).selectExpr(
            f"{literal(source.name)} AS source_name",
            f"{source.key} AS record_id",
            "pipeline_run_id",
            "dq_reason",
        )

    # Each key has one latest row per run, so the window partition size is bounded by the number of runs.
    key_window = "PARTITION BY xxhash64(record_id), record_id, source_name"
    recovery_df = with_columns(
        union_all(map(get_validation_history, SOURCES)),
        last_failed_run=f"max(IF({IS_INVALID}, pipeline_run_id, NULL)) OVER ({key_window})",
        ever_valid=f"bool_or({IS_VALID}) OVER ({key_window})",
        repaired_in_run=f"lead(pipeline_run_id) OVER ({key_window} ORDER BY pipeline_run_id)",
    )
    return recovery_df.filter("pipeline_run_id = last_failed_run").selectExpr(
        "source_name",
        "record_id",
        "last_failed_run",
        f"{REASON_CODES} AS quarantine_reason",
        "repaired_in_run",
        "IF(repaired_in_run IS NOT NULL, 'REPAIRED', IF(ever_valid, 'STALE', 'MISSING')) AS state",
    )


def foreign_key_repairs(tables: Tables) -> DataFrame:
    """Return each unmatched foreign key in raw sales with its row count and a suggested correction.

    A correction is suggested only if the trimmed, uppercased key exists in the master table. Those sales can be fixed
    without contacting the site; the rest need a new master record.
    """

    def suggest_repairs(master: Source) -> DataFrame:
        master_keys_df = tables.read(master.raw_table).select(master.key)
        sales_df = tables.read(SALES.raw_table).filter(is_not_blank(master.key))
        key_counts_df = sales_df.groupBy(master.key).agg(
            *alias_columns(sales_rows="count(*)")
        )
        unmatched_df = key_counts_df.join(
            master_keys_df.distinct(), master.key, "left_anti"
        )
        normalized_df = with_columns(
            unmatched_df,
            key_value=master.key,
            **{master.key: upper_trimmed(master.key)},
        )
        return with_exists_flag(
            normalized_df, master_keys_df, master.key, "repairable"
        ).selectExpr(
            f"{literal(master.key)} AS column_name",
            "key_value",
            "sales_rows",
            f"IF(repairable, {master.key}, NULL) AS suggested_id",
        )

    return union_all(map(suggest_repairs, MASTERS))
