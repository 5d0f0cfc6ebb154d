"""Jobs that merge valid raw rows into the history tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillhouse.functions.sql import with_columns
from tillhouse.functions.times import to_utc, timestamp_literal
from tillhouse.history.completeness import filter_complete_rows
from tillhouse.operators.merge import MergeRule, draft_bulk_merge, draft_merge
from tillhouse.quality.checks import IS_VALID, deduplicate_deliveries, get_valid_rows
from tillhouse.registry import PRODUCTS, SALES, SOURCES, Source
from tillhouse.sources.scratch import releasing_scratch
from tillhouse.sources.table import Table, TableState
from tillhouse.sources.warehouse import Warehouse

HISTORY_TABLES = tuple(source.history_table for source in SOURCES)


@releasing_scratch()
def merge_raw(
    warehouse: Warehouse, source: Source, now: datetime, run_id: str | None = None
) -> None:
    """Validate raw rows from one run, or all runs, and merge the valid ones, bypassing the quality gate."""
    merge_valid(warehouse, source, get_valid_rows(warehouse, source, now, run_id), now)


def merge_results(
    warehouse: Warehouse,
    source: Source,
    now: datetime,
    run_ids: list[str],
    version: int,
) -> None:
    """Merge the valid rows for ``run_ids`` from the results table ``version`` written by their quality check.

    A nightly sales batch is small relative to the history adopted from an extract, so rewriting that data is deferred
    to the next maintenance run.
    """
    results_df = warehouse.table(source.results_table).read(version=version)
    valid_df = results_df.filter(IS_VALID).filter(col("pipeline_run_id").isin(run_ids))
    merge_valid(warehouse, source, valid_df, now, spare_adopted=True)


def merge_valid(
    warehouse: Warehouse,
    source: Source,
    valid_df: DataFrame,
    now: datetime,
    *,
    spare_adopted: bool = False,
) -> None:
    """Upsert valid, complete rows. Matching keys are overwritten even if the incoming row is unchanged or older."""
    pending_state = draft_history(
        warehouse, source, valid_df, now, spare_adopted=spare_adopted
    )
    warehouse.table(source.history_table).publish(pending_state)


@releasing_scratch()
def draft_history(
    warehouse: Warehouse,
    source: Source,
    valid_df: DataFrame,
    now: datetime,
    *,
    spare_adopted: bool = False,
) -> TableState:
    """Write the result of ``merge_valid`` and return the uncommitted table state for the caller to publish."""
    latest_df = get_rows_to_merge(valid_df, source)
    # Only the product history records which run wrote a row.
    updates_df = latest_df if source == PRODUCTS else latest_df.drop("pipeline_run_id")
    history_table = warehouse.table(source.history_table)
    rule = MergeRule(source.key, spare_adopted=spare_adopted)
    # Sales rows were already staged for ranking during deduplication.
    return stage_timestamped_merge(
        history_table, updates_df, rule, now, stage=source != SALES
    )


def get_rows_to_merge(valid_df: DataFrame, source: Source) -> DataFrame:
    """Return the latest complete row for each key, by run ID, cast to the history schema.

    This is equivalent to applying the runs sequentially, so a backlog of any size needs only one merge.
    """
    complete_df = filter_complete_rows(valid_df, source)
    if source != SALES:
        # At most one valid row per key per run means no skew, so deduplication and the merge can share one shuffle.
        complete_df = complete_df.repartition(source.key)
    return deduplicate_deliveries(complete_df, source, [desc("pipeline_run_id")])


def stage_timestamped_merge(
    history_table: Table,
    updates_df: DataFrame,
    rule: MergeRule,
    now: datetime,
    *,
    stage: bool = True,
) -> TableState:
    """Write an uncommitted merge with audit timestamps set to ``now``. Updated rows keep their creation time."""
    timestamped_df = with_columns(
        updates_df,
        history_created_at=timestamp_literal(now),
        history_updated_at=timestamp_literal(now),
    )
    upsert = draft_bulk_merge if rule.key == SALES.key else draft_merge
    pending_state = upsert(
        history_table,
        timestamped_df,
        replace(rule, keep=("history_created_at",)),
        stage=stage,
    )
    return pending_state.noting(
        merge_version=pending_state.version, merged_at=to_utc(now).isoformat()
    )


def read_merged_between(
    history_table: Table, old_version: int, new_version: int
) -> DataFrame | None:
    """Read rows merged between two versions, identified by folder and update timestamp. May include extra rows.

    Returns None if the range includes an operation other than a merge or compaction, such as a restore, since any row
    may then have changed.
    """
    merge_times = []
    for version in range(old_version + 1, new_version + 1):
        metadata = history_table.state(version).notes
        if metadata.get("merge_version") == version:
            merge_times.append(datetime.fromisoformat(metadata["merged_at"]))
        elif metadata.get("compacted_version") != version:
            return None
    changes = history_table.turnover(old_version, new_version)
    changed_df = (
        changes[0]
        if changes
        else history_table.read(
            history_table.changed_between(old_version, new_version), new_version
        )
    )
    return changed_df.filter(
        f"history_updated_at >= {timestamp_literal(min(merge_times))}"
        if merge_times
        else "FALSE"
    )
