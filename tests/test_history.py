from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.building import EARLIER, in_history, make_raw_masters, make_sale
from tests.comparing import assert_matches_sql, collect_tuples
from tillhouse.defaults import NOW
from tillhouse.history import expected_sql
from tillhouse.history.jobs import merge_raw
from tillhouse.registry import CUSTOMERS, SALES
from tillhouse.sources.warehouse import Warehouse


def test_incremental_merges_match_full_merge(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, awkward_dir)
    for run_id in ("r1", "r2", "r3", "r4", "r5", "r5"):
        merge_raw(warehouse, CUSTOMERS, NOW, run_id)
    history_df = warehouse.read("customers_history")
    assert_matches_sql(history_df, expected_sql.MERGED_CUSTOMERS, awkward_dir)
    for uri in (uri for uri in history_df.inputFiles() if "/data/write-id=" in uri):
        ids = (
            pq.ParquetFile(uri.removeprefix("file://"))
            .read()["customer_id"]
            .to_pylist()
        )
        assert "/created_date=" in uri and ids == sorted(ids)


def test_corrected_order_moves_partition_without_rewriting_other_partitions(stocked):
    warehouse = stocked(
        sales_history=[
            in_history(make_sale("O1", sale_date="2026-01-01")),
            in_history(make_sale("O2", sale_date="2026-01-02")),
        ],
        sales_raw=[
            make_sale("O3", "r1"),
            make_sale("O1", "r2", sale_date="2026-01-09"),
            make_sale("O2", "r2", tax_amount="-1"),
        ],
        **make_raw_masters(),
    )
    history_table = warehouse.table("sales_history")
    next_day = NOW + timedelta(days=1)
    merge_raw(warehouse, SALES, NOW, "r1")
    version = history_table.state().version
    merge_raw(warehouse, SALES, next_day, "r2")
    assert history_table.changed_between(version, version + 1) == {
        "2026-01-01",
        "2026-01-09",
    }
    assert history_table.read(["2026-01-01"]).isEmpty()
    history_table.publish(history_table.folded(history_table.state()))
    assert not any("2026-01-01" in uri for uri in history_table.read().inputFiles())
    assert collect_tuples(
        history_table.read(),
        "order_id",
        "sale_date",
        "history_created_at",
        "history_updated_at",
    ) == [
        ("O1", date(2026, 1, 9), EARLIER, next_day),
        ("O2", date(2026, 1, 2), EARLIER, EARLIER),
        ("O3", date(2026, 3, 1), NOW, NOW),
    ]


def test_merge_writes_and_moves_rows_in_ancient_date_partitions(stocked):
    sale_dates = {"O1": "0001-01-01", "O2": "1582-10-10", "O3": "0999-1-9"}
    initial_sales = [
        make_sale(order_id, "r1", sale_date=sale_date)
        for order_id, sale_date in sale_dates.items()
    ]
    warehouse = stocked(
        sales_raw=[*initial_sales, make_sale("O3", "r2")], **make_raw_masters()
    )
    for run_id in ("r1", "r2"):
        merge_raw(warehouse, SALES, NOW, run_id)
    actual = collect_tuples(warehouse.read("sales_history"), "order_id", "sale_date")
    assert actual == [
        ("O1", date.min),
        ("O2", date(1582, 10, 10)),
        ("O3", date(2026, 3, 1)),
    ]
