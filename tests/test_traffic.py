"""Wide rows must cross the cluster no more often than their job demands. All sales here are made up for the tests."""

import pytest
from pyspark.errors import PythonException

from tests.building import BROADCAST_DISABLED, make_raw_masters
from tests.comparing import assert_same_rows, collect_tuples
from tests.traffic import incompressible_text_expr, measure_shuffle_bytes
from tillhouse.defaults import NOW
from tillhouse.functions.keys import surrogate_key
from tillhouse.history.jobs import stage_timestamped_merge, merge_raw
from tillhouse.operators import locations
from tillhouse.operators.census import KeyCensus
from tillhouse.operators.frames import constant_frame
from tillhouse.operators.merge import (
    MergeRule,
    aggregate_for_write,
    draft_bulk_merge,
    draft_merge,
    merge,
)
from tillhouse.operators.ranking import (
    first_per_group_in_place,
    first_per_group,
    numbered_in_place,
)
from tillhouse.registry import SALES
from tillhouse.sources.catalog import TableSpec
from tillhouse.star.aggregates import AGGREGATES, refresh_aggregates

ROWS, WIDTH = 2000, 2048
FULL_SHUFFLE_BYTES = ROWS * WIDTH
VALID_SALE_VALUES = {
    "customer_id": "'C1'",
    "product_id": "'P1'",
    "store_id": "'S1'",
    "quantity": "1",
    "sale_amount": "1",
}


def make_wide_rows(table, first=0, **values):
    """Rows for a table of sales, whose bulk is their ``batch_id``. Columns without a value are null."""
    usual = {
        "order_id": "id",
        "sale_date": "DATE '2026-01-01' + int(id % 3)",
        "batch_id": incompressible_text_expr("id", WIDTH),
    }
    values = usual | values
    columns = (
        f"CAST({values.get(name, 'NULL')} AS {kind}) AS {name}"
        for name, kind in table.read().dtypes
    )
    return table.spark.range(first, first + ROWS, numPartitions=2).selectExpr(*columns)


def test_an_upsert_of_sales_shuffles_them_once(spark, warehouse, broadcast_up_to):
    broadcast_up_to(BROADCAST_DISABLED)
    history = warehouse.table("sales_history")
    history.overwrite(make_wide_rows(history))

    def upsert():
        history.publish(
            stage_timestamped_merge(
                history, make_wide_rows(history, ROWS // 2), MergeRule("order_id"), NOW
            )
        )

    assert measure_shuffle_bytes(spark, upsert) < 1.5 * FULL_SHUFFLE_BYTES
    stamps = history.read().selectExpr(
        "count(*)", "count(history_created_at)", "count(history_updated_at)"
    )
    assert stamps.first() == (ROWS * 3 // 2, ROWS // 2, ROWS)


def test_a_bulk_merge_gives_the_rows_of_a_plain_one(spark, warehouse, tmp_path):
    columns = "id string, day string, value bigint, born bigint"
    adopted = str(tmp_path / "adopted")
    rule = MergeRule(
        "id", replace_when="value > stored.value", compare=("value",), keep=("born",)
    )
    stored = [
        ("a", "mon", 1, 0),
        ("b", "tue", 9, 0),
        ("c", None, 1, None),
        (None, "mon", 1, 0),
        ("e", "mon", None, 0),
    ]
    repeated = [("d", "mon", 1, 1), ("d", "tue", 1, 2), ("d", "tue", 9, 3)]
    constant_frame(spark, stored + repeated, columns).write.parquet(adopted)
    first = [("a", None, 2, 7), *((key, "wed", 2, 7) for key in "bcdef")]
    second = [("a", "thu", 3, 8), ("b", "thu", 3, 8), ("g", None, 3, 8)]

    def merged_by(upsert):
        table = warehouse.table(TableSpec(upsert.__name__, columns, partition_by="day"))
        table.adopt(adopted)
        for batch in (first, second):
            table.publish(upsert(table, constant_frame(spark, batch, columns), rule))
        return collect_tuples(table.read())

    assert_same_rows(merged_by(draft_bulk_merge), merged_by(draft_merge))


def test_rows_ranked_in_place_are_those_of_a_window_even_if_the_bits_are_too_many_to_broadcast(
    spark, monkeypatch
):
    rows = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "IF(id % 63 = 0, NULL, id % 19000) AS key", "id AS value"
    )
    expected = collect_tuples(first_per_group(rows, ["key"], ["value"]))
    assert_same_rows(
        collect_tuples(first_per_group_in_place(rows, ["key"], ["value"])), expected
    )
    monkeypatch.setattr(locations, "_MOST_BLOCKS_BROADCAST", 0)
    assert_same_rows(
        collect_tuples(first_per_group_in_place(rows, ["key"], ["value"])), expected
    )


def test_retired_rows_are_folded_away_without_a_shuffle(spark, warehouse):
    history = warehouse.table("sales_history")
    history.overwrite(make_wide_rows(history))
    merge(history, make_wide_rows(history, ROWS - 9), MergeRule("order_id"))
    assert (
        measure_shuffle_bytes(
            spark, lambda: history.publish(history.folded(history.state()))
        )
        < FULL_SHUFFLE_BYTES / 10
    )
    assert history.read().count() == 2 * ROWS - 9 and not history.state().retired


def test_raw_sales_reach_history_in_one_shuffle(spark, stocked):
    warehouse = stocked(**make_raw_masters())
    amounts = {
        "unit_price": "1",
        "discount_amount": "0",
        "tax_amount": "0",
        "payment_method": "'UPI'",
    }
    load = {
        "load_type": "'DELTA'",
        "source_file_name": "'f.csv'",
        "load_timestamp": "0",
        "pipeline_run_id": "'r1'",
    }
    raw = warehouse.table("sales_raw")
    raw.overwrite(make_wide_rows(raw, **VALID_SALE_VALUES, **amounts, **load))
    assert (
        measure_shuffle_bytes(spark, lambda: merge_raw(warehouse, SALES, NOW))
        < 1.5 * FULL_SHUFFLE_BYTES
    )
    assert warehouse.read("sales_history").count() == ROWS


def test_a_scan_is_located_in_its_own_files_and_a_union_in_a_copy(warehouse):
    history = warehouse.table("sales_history")
    history.overwrite(make_wide_rows(history))
    scan = history.read().filter("order_id <> '7'")
    in_place, copied = (
        locations.with_row_location(rows, stage=False)
        for rows in (scan, scan.union(scan))
    )
    assert set(in_place.inputFiles()) == set(scan.inputFiles())
    assert in_place.select(locations.LOCATION).distinct().count() == ROWS - 1
    assert copied.select(locations.LOCATION).distinct().count() == 2 * (ROWS - 1)


def test_a_bulk_merge_shares_a_large_day_among_tasks_of_bounded_size(
    warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.merge._ROWS_PER_TASK", ROWS // 20)
    history = warehouse.table("sales_history")
    history.overwrite(make_wide_rows(history))
    one_day = make_wide_rows(history, sale_date="'2026-02-01'")
    history.publish(
        draft_bulk_merge(history, one_day, MergeRule("order_id"), stage=False)
    )
    assert len(history.read(["2026-02-01"]).inputFiles()) >= 20
    assert history.read().selectExpr(
        "count(*)", "count(DISTINCT sale_date)"
    ).first() == (ROWS, 1)


def make_typical_sales(table, count):
    """Rows for a table of sales with ids and amounts of the usual size."""
    amounts = ("unit_price", "discount_amount", "tax_amount", "sale_amount")
    values = {
        "order_id": "concat('ORD', id)",
        "customer_id": "concat('C', pmod(hash(id, 1), 20000))",
        "product_id": "concat('P', pmod(hash(id, 2), 20000))",
        "store_id": "'S1'",
        "quantity": "1 + id % 5",
        "sale_date": "DATE '2026-01-01' + int(id % 3)",
        **{name: f"1 + pmod(hash(id, '{name}'), 200) / 100" for name in amounts},
    }
    values |= {
        f"{name}_sk": surrogate_key(values[f"{name}_id"])
        for name in ("customer", "product", "store")
    }
    columns = (
        f"CAST({values.get(name, 'NULL')} AS {kind}) AS {name}"
        for name, kind in table.read().dtypes
    )
    return table.spark.range(0, count, numPartitions=2).selectExpr(*columns)


def test_the_daily_aggregates_shuffle_a_few_bytes_a_fact(spark, warehouse):
    facts = warehouse.table("fact_sales")
    facts.overwrite(make_typical_sales(facts, 40_000))
    assert (
        measure_shuffle_bytes(spark, lambda: refresh_aggregates(warehouse))
        < 40_000 * 30
    )
    for aggregate in AGGREGATES:
        assert collect_tuples(warehouse.read(aggregate.table)) == collect_tuples(
            aggregate.of(facts.read())
        )


def test_a_bulk_merge_shuffles_about_as_much_as_it_writes(spark, warehouse):
    history = warehouse.table("sales_history")
    sales = make_typical_sales(history, 40_000)
    moved = measure_shuffle_bytes(
        spark,
        lambda: history.publish(
            draft_bulk_merge(history, sales, MergeRule("order_id"))
        ),
    )
    assert moved < 40_000 * 30
    assert collect_tuples(history.read()) == collect_tuples(sales)


def test_arranged_sums_are_those_of_spark_with_nulls_and_over_many_buffers(
    spark, configure, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.bundle_tasks._BUFFER_BYTES", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = spark.range(0, 600, numPartitions=2).selectExpr(
        "DATE '2026-01-01' + int(nullif(id % 3, 0)) AS day",
        "string(nullif(id % 7, 0)) AS key",
        "IF(id % 7 = 1 OR id % 5 = 0, NULL, id - 300) AS units",
        "CAST(IF(id % 7 = 2, NULL, id / 7) AS DECIMAL(38, 9)) AS amount",
    )
    sums = aggregate_for_write(rows, "day", "key", units="units", amount="amount")
    assert_same_rows(
        collect_tuples(sums),
        collect_tuples(rows.groupBy("day", "key").sum("units", "amount")),
    )


@pytest.mark.parametrize(
    "largest", [f"{2**63 - 1}L", f"CAST('{'9' * 29}' AS DECIMAL(38, 9))"]
)
def test_an_arranged_sum_that_overflows_fails(spark, largest):
    rows = spark.range(0, 4, numPartitions=1).selectExpr("'mon' AS day", "'a' AS key")
    with pytest.raises(PythonException, match="ArrowInvalid"):
        aggregate_for_write(rows, "day", "key", total=largest).collect()


def test_rows_numbered_in_place_get_the_numbers_of_a_window_even_under_a_hot_null_key(
    spark,
):
    rows = spark.range(0, 3000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, id % 2900) AS key", "id AS value"
    )
    in_place = numbered_in_place(
        rows, ["key"], ["value"], "rank", KeyCensus(rows, {}, ["key"], hot_rows=100)
    )
    assert collect_tuples(in_place) == collect_tuples(
        rows.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY value)")
    )
