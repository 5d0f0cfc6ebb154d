"""Compute how long sales would wait for master data if each pending run were merged and loaded into the star schema.

Loads are not replayed individually. Master records are never deleted, so only the load in which each arrives matters:
each order version waits from its own load until all its master records exist or a newer version supersedes it.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.sql import labels_where, literals, alias_columns, with_columns
from tillhouse.history.completeness import filter_complete_rows
from tillhouse.operators.frames import union_all
from tillhouse.quality.checks import IS_VALID, validate_rows
from tillhouse.quality.counts import batch_counts
from tillhouse.quality.gate import decisions_on
from tillhouse.quality.grading import batch_summary
from tillhouse.registry import MASTERS, SALES, SOURCES, Source
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables
from tillhouse.star.model import IS_REPORTABLE

FIRST_LOAD_NAME = "INITIAL"

_ORIGINAL_SALE_COLUMNS = (
    *(master.key for master in MASTERS),
    "sale_date",
    "sale_amount",
)


def sales_awaiting_masters(tables: Tables, now: datetime) -> DataFrame:
    """Return each delayed order with its initially missing master records, loads waited and eventual fact table load.

    The initial load uses history as is. Each run that passes the quality gate adds a load named after its run ID.
    """
    validated_dfs = map_concurrently(
        tables.spark,
        lambda source: materialize(validate_rows(tables, source, now)),
        SOURCES,
    )
    validated_by_source = dict(zip(SOURCES, validated_dfs))
    decisions_df = decisions_on(
        batch_summary(
            batch_counts(validated_by_source), tables.read("dq_rule_thresholds")
        )
    )
    run_ids = sorted(
        run_id
        for (run_id,) in decisions_df.filter("passed")
        .select("pipeline_run_id")
        .collect()
    )
    # Loads are numbered from 0. One past the last load is the sentinel for events that never occur.
    sentinel_load = len(run_ids) + 1
    load_names = f"array({literals([FIRST_LOAD_NAME, *run_ids])})"

    def get_versions(source: Source, *columns: str) -> DataFrame:
        accepted_df = filter_complete_rows(
            validated_by_source[source].filter(IS_VALID), source
        )
        numbered_df = accepted_df.selectExpr(
            *columns,
            f"int(array_position(array({literals(run_ids)}), pipeline_run_id)) AS load",
        )
        history_df = tables.read(source.history_table).selectExpr(*columns, "0 AS load")
        return union_all([history_df, numbered_df.filter("load > 0")])

    sales_df = materialize(
        get_versions(SALES, SALES.key, "quantity", *_ORIGINAL_SALE_COLUMNS)
    )
    masters_by_name = {master.key.removesuffix("_id"): master for master in MASTERS}

    def find_late_masters(name: str) -> DataFrame:
        """Return the small set of master keys that a sale references before they arrive, each with its arrival load."""
        master = masters_by_name[name]
        key = masters_by_name[name].key
        key_loads_df = union_all(
            [
                sales_df.select(key, "load"),
                get_versions(master, key).withColumnRenamed("load", name),
            ]
        )
        first_loads_df = key_loads_df.groupBy(key).agg(
            *alias_columns(
                needed="min(load)", **{name: f"coalesce(min({name}), {sentinel_load})"}
            )
        )
        return materialize(first_loads_df.filter(f"{name} > needed").drop("needed"))

    # All other master records arrive in time for every sale that references them, so default their arrival load to 0.
    enriched_df = sales_df
    for name, late_df in zip(
        masters_by_name,
        map_concurrently(tables.spark, find_late_masters, masters_by_name),
    ):
        enriched_df = enriched_df.join(
            late_df, masters_by_name[name].key, "left"
        ).fillna({name: 0})
    early_orders_df = materialize(
        enriched_df.filter(f"greatest({', '.join(masters_by_name)}) > load").select(
            SALES.key
        )
    )

    # An order has at most one version per load, so the number of runs bounds the window partition size.
    intervals_df = with_columns(
        enriched_df.join(early_orders_df, SALES.key, "left_semi"),
        replaced=f"coalesce(lead(load) OVER (PARTITION BY order_id ORDER BY load), {sentinel_load})",
        ready=f"greatest(load, {', '.join(masters_by_name)})",
        missing=labels_where({name: f"{name} > load" for name in masters_by_name}, "|"),
    ).filter(IS_REPORTABLE)
    fact_load_expr = f"min(IF(ready < replaced, ready, {sentinel_load})) OVER (PARTITION BY order_id)"
    waiting_df = with_columns(intervals_df, taken=fact_load_expr).filter(
        "load < least(ready, taken)"
    )
    orders_df = waiting_df.groupBy("order_id", "taken").agg(
        *alias_columns(
            stood=f"min_by(struct({', '.join(_ORIGINAL_SALE_COLUMNS)}, missing), load)",
            first_load="min(load)",
            loads_waited="sum(least(ready, replaced) - load)",
        )
    )
    return orders_df.selectExpr(
        "order_id",
        "stood.*",
        f"get({load_names}, first_load) AS first_waiting_load",
        "loads_waited",
        f"get({load_names}, taken) AS fact_load",
    )
