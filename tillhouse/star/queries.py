"""Predefined star schema queries over a Parquet extract. All writes go to a new scratch warehouse.

Most demonstrate one incremental load cycle: load the star schema from history at ``first_load``, merge the pending
runs into history, then load the star schema again at ``now``.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import FIRST_LOAD, NOW
from tillhouse.functions.sql import literal, alias_columns
from tillhouse.history.jobs import draft_history
from tillhouse.operators.frames import union_all
from tillhouse.quality.checks import get_valid_rows
from tillhouse.registry import SOURCES, Source
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.table import TableState
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.aggregates import (
    AGGREGATES,
    SALES_TOTALS,
    DailyAggregate,
    refresh_aggregates,
)
from tillhouse.star.model import (
    CUSTOMER,
    FACT_TABLE,
    PRODUCT,
    STAR_TABLES,
    STORE,
    Dimension,
)


def _merge_pending_after(
    warehouse: Warehouse,
    pre_merge_job: Callable[[], None],
    now: datetime,
    sources: Sequence[Source] = SOURCES,
) -> None:
    """Merge all runs into history, publishing only after ``pre_merge_job`` finishes.

    The job must read the pre-merge history, so the merge is staged concurrently and only the publish step waits.
    """

    def stage_merge(source: Source) -> TableState:
        return draft_history(
            warehouse, source, get_valid_rows(warehouse, source, now), now
        )

    _, staged_states = run_concurrently(
        warehouse.spark,
        pre_merge_job,
        lambda: map_concurrently(warehouse.spark, stage_merge, sources),
    )
    for source, state in zip(sources, staged_states):
        warehouse.table(source.history_table).publish(state)
