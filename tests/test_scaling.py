"""Query plans must scale when broadcast joins are unavailable and one skewed key holds a third of the rows."""

import re

import pytest

from tests.building import (
    BROADCAST_DISABLED,
    KEYS_ONLY_BROADCAST_THRESHOLD,
    make_history_masters,
    make_raw_masters,
)
from tests.comparing import collect_tuples
from tillhouse.audits import queries as audits
from tillhouse.defaults import NOW
from tillhouse.learning import recommendations
from tillhouse.quality import queries as quality
from tillhouse.quality.checks import validate_rows, get_latest_rows, read_raw_rows
from tillhouse.registry import SALES
from tillhouse.reports.customers import cohort_retention
from tillhouse.reports.detail import sales_detail
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.warehouse import Extract
from tillhouse.star.model import (
    StarOverHistory,
    build_fact_rows,
    build_star_from_extract,
    with_dimension_keys,
)

# Simulate terabyte-scale query planning with kilobytes of data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": BROADCAST_DISABLED,
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}
SKEWED_CUSTOMER_EXPR = "IF(id % 3 = 0, 'C1', concat('C', id % 5000)) AS customer_id"
SINGLE_FILE_EXPR = "'f.csv' AS source_file_name"


@pytest.fixture
def plan_of(capsys):
    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_final_plan


@pytest.mark.parametrize(
    "limit", [BROADCAST_DISABLED, KEYS_ONLY_BROADCAST_THRESHOLD, "10m"]
)
def test_sales_validation_uses_one_wide_scan_without_forcing_broadcast(
    spark, sample_dir, broadcast_up_to, plan_of, limit
):
    broadcast_up_to(limit)
    plan = plan_of(validate_rows(Extract(spark, sample_dir), SALES, NOW))
    assert len(re.findall(r"ReadSchema: struct<order_id", plan)) == 1
    assert ("Broadcast" in plan) == (limit != BROADCAST_DISABLED)
    assert (
        limit == BROADCAST_DISABLED
        or len(re.findall(r"- ShuffleQueryStage", plan)) == 1
    )


def test_skewed_key_is_split_regardless_of_compression(spark, warehouse):
    warehouse.table("sales_raw").overwrite(
        spark.range(300_000).selectExpr("'r1' AS pipeline_run_id", SINGLE_FILE_EXPR)
    )
    validated_df = validate_rows(warehouse, SALES, NOW)
    assert (
        "_slice"
        in spark.read.parquet(*validated_df.inputFiles(), mergeSchema=True).columns
    )
    assert validated_df.selectExpr(
        "count(DISTINCT duplicate_rank)", "max(duplicate_rank)"
    ).first() == (300_000, 300_000)


def test_large_dimension_key_lookup_avoids_shuffle(
    spark, sample_dir, broadcast_up_to, plan_of
):
    expected = collect_tuples(
        build_star_from_extract(spark, sample_dir).read("fact_sales")
    )
    broadcast_up_to(KEYS_ONLY_BROADCAST_THRESHOLD)
    sales_df = Extract(spark, sample_dir).read("sales_history")
    facts_df = build_fact_rows(
        with_dimension_keys(sales_df, build_star_from_extract(spark, sample_dir)), NOW
    )
    assert "ShuffleQueryStage" not in plan_of(facts_df)
    assert collect_tuples(facts_df) == expected


def test_column_profile_does_not_group_by_table_or_column_name(
    spark, awkward_dir, plan_of
):
    grouping_keys = re.findall(
        r"Keys \[\d+\]: (.*)", plan_of(quality.raw_column_profile(spark, awkward_dir))
    )
    assert grouping_keys and not re.search(
        "table_name|column_name", " ".join(grouping_keys)
    )


def test_late_arriving_master_audit_prefilters_sales_with_semi_join(
    spark, awkward_dir, plan_of
):
    plan = plan_of(audits.sales_awaiting_masters(spark, awkward_dir))
    assert "LeftSemi" in plan and not re.search(
        r"hashpartitioning\((customer|product|store)_id", plan
    )


def test_foreign_key_check_uses_skew_join(spark, stocked, configure, plan_of):
    warehouse = stocked(**make_raw_masters())
    ids_df = spark.range(0, 150_000, numPartitions=8)
    sales_df = ids_df.selectExpr(
        "concat('O', id) AS order_id",
        SKEWED_CUSTOMER_EXPR,
        "'r1' AS pipeline_run_id",
        SINGLE_FILE_EXPR,
    )
    # Apply the config before writing so the table has many files, as a large table would.
    configure(LARGE_SCALE_CONF)
    warehouse.table("sales_raw").overwrite(
        sales_df.selectExpr("*", "order_id AS product_id", "order_id AS store_id")
    )
    assert "skew=true" in plan_of(
        validate_rows(warehouse, SALES, NOW).groupBy("dq_reason").count()
    )


def test_reports_use_skew_join_even_when_grouping_by_customer(
    spark, stocked, configure, plan_of
):
    warehouse = stocked(**make_history_masters())
    ids_df = spark.range(0, 150_000, numPartitions=8)
    measure_exprs = (
        "1L AS quantity",
        "CAST(id + 1 AS DECIMAL(38,9)) AS sale_amount",
        "DATE '2026-01-01' + int(id % 8) AS sale_date",
    )
    foreign_key_exprs = (
        "concat('P', id % 997) AS product_id",
        "concat('S', id % 991) AS store_id",
    )
    warehouse.table("sales_history").overwrite(
        ids_df.selectExpr(
            "concat('O', id) AS order_id",
            SKEWED_CUSTOMER_EXPR,
            *foreign_key_exprs,
            *measure_exprs,
        )
    )
    for entity, id_prefix in (("customer", "C"), ("product", "P"), ("store", "S")):
        master_df = spark.range(5000).selectExpr(
            f"concat('{id_prefix}', id) AS {entity}_id",
            "DATE '2026-01-01' AS created_date",
        )
        warehouse.table(f"{entity}s_history").overwrite(master_df)
    configure(LARGE_SCALE_CONF)
    assert "skew=true" in plan_of(cohort_retention(StarOverHistory(warehouse, NOW)))
    assert "skew=true" in plan_of(
        sales_detail(StarOverHistory(warehouse, NOW)).agg({"order_id": "max"})
    )


def test_recommendations_use_skew_join_for_best_sellers(
    spark, warehouse, configure, plan_of
):
    purchases_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "concat('C', id) AS customer_id",
        "concat('P', id % 50) AS product_id",
        "'K' AS category",
    )
    recommendations.train_popularity(warehouse, purchases_df)
    configure(LARGE_SCALE_CONF)
    assert "skew=true" in plan_of(
        recommendations.recommend(warehouse, purchases_df, offers=2)
        .groupBy("offer_rank")
        .count()
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse, configure):
    table = warehouse.table(
        TableSpec("days", "day bigint, value bigint", partition_by="day")
    )
    configure(LARGE_SCALE_CONF)
    table.overwrite(
        spark.range(0, 60_000, numPartitions=8).selectExpr(
            "IF(id < 10, 1L, 0L) AS day", "xxhash64(id) AS value"
        )
    )
    assert len(table.read(["0"]).inputFiles()) >= 4
    assert len(table.read(["1"]).inputFiles()) == 1


def test_raw_reads_prune_partitions_and_deduplicate_before_shuffle(
    spark, warehouse, plan_of
):
    warehouse.table("sales_raw").overwrite(
        spark.range(4).selectExpr(
            "'O1' AS order_id", "concat('r', id) AS pipeline_run_id", SINGLE_FILE_EXPR
        )
    )
    assert re.search(
        r"PartitionFilters: .*pipeline_run_id#\d+ = r1",
        plan_of(read_raw_rows(warehouse, SALES, "r1")),
    )
    assert re.search(
        r"row_number\(\), 1, Partial", plan_of(get_latest_rows(warehouse, SALES))
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.sales_price_as_of,
        audits.sales_row_accounting,
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, sample_dir, plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(query(spark, sample_dir))
    )
