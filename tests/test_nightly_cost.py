"""A nightly run must not repeat work that scales with history size. All sales and files here are synthetic."""

import pytest
from tests.comparing import collect_tuples
from tests.test_traffic import (
    FULL_SHUFFLE_BYTES,
    ROWS,
    make_typical_sales,
    make_wide_rows,
)
from tests.traffic import measure_shuffle_bytes
from tillhouse.defaults import NOW
from tillhouse.star.aggregates import DAILY, DAILY_STORE, refresh_aggregates
from tillhouse.star.model import StarOverHistory


def build_facts_from_history(warehouse):
    return (
        StarOverHistory(warehouse, NOW)
        .read("fact_sales")
        .select(warehouse.read("fact_sales").columns)
    )


def test_daily_totals_roll_up_from_store_aggregates(warehouse, monkeypatch):
    fact_table = warehouse.table("fact_sales")
    read_calls = []
    sales_df = make_typical_sales(fact_table, 300)
    original_read = fact_table.read
    monkeypatch.setattr(
        fact_table,
        "read",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    for df in (sales_df, sales_df.filter("sale_date > '2026-01-01' AND quantity > 1")):
        fact_table.overwrite(df.withColumn("store_id", df.quantity.cast("string")))
        refreshed_partitions = refresh_aggregates(warehouse, [DAILY, DAILY_STORE])
        assert (
            refreshed_partitions["daily"]
            == refreshed_partitions["store"]
            == {"2026-01-01", "2026-01-02", "2026-01-03"}
        )
        assert collect_tuples(warehouse.read(DAILY.table)) == collect_tuples(
            DAILY.of(df)
        )
    assert len(read_calls) == 2


def test_raw_rows_of_single_run_are_written_by_multiple_tasks(spark, warehouse):
    raw_table = warehouse.table("sales_raw")
    df = make_wide_rows(raw_table, pipeline_run_id="'r1'", source_file_name="id % 100")
    assert (
        measure_shuffle_bytes(spark, lambda: raw_table.append(df))
        < 1.5 * FULL_SHUFFLE_BYTES
    )
    assert (
        len(raw_table.read().inputFiles()) > 1
        and raw_table.read(["r1"]).count() == ROWS
    )
