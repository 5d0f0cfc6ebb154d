import json
from datetime import date
from pathlib import Path

import pytest
from tests.building import (
    make_csv,
    make_customer,
    make_product,
    make_sale,
    make_store,
    write_files,
)
from tests.comparing import collect_tuples
from tillhouse.cli import main
from tillhouse.defaults import NOW
from tillhouse.plans.nightly import RunFolders, run_nightly
from tillhouse.plans.on_demand import ANALYSES
from tillhouse.sources.catalog import TABLES
from tillhouse.sources.table import Table

DELIVERY = {
    "office/customers_delta_20260401.csv": make_csv(
        "customers", make_customer("C1"), make_customer("C2", city="")
    ),
    "office/products_delta_20260401.csv": make_csv("products", make_product("P1")),
    "office/stores_delta_20260401.csv": make_csv("stores", make_store("S1")),
    "site/sales_delta_20260401.csv": make_csv(
        "sales", make_sale("O1"), make_sale("O2"), make_sale("O3", customer_id="C2")
    ),
    "site/sales_delta_20260402.csv": make_csv("sales", make_sale("O4")),
    "site/notes.txt": "not a delivery",
}


@pytest.fixture
def folders(warehouse, tmp_path):
    return RunFolders(
        *(str(tmp_path / name) for name in ("incoming", "validated", "rejected")),
        warehouse.folder.path
    )


def count_table_rows(warehouse):
    return {name: warehouse.read(name).count() for name in TABLES}


def test_cli_loads_subfolder_with_registry_overrides(folders, tmp_path, capsys):
    write_files(Path(folders.validated), DELIVERY)
    registry_path = tmp_path / "registry.toml"
    registry_path.write_text('[stores]\nmandatory = ["store_id", "manager_name"]\n')
    load_args = [
        "--validated",
        folders.validated,
        "--subfolder",
        "office/",
        "--registry",
        str(registry_path),
    ]
    assert (
        main(["--warehouse", folders.warehouse, "load", "r1", *load_args, "--dry-run"])
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"SUCCESS": 2, "REJECTED": 1}


def test_all_analyses_run_after_nightly_load(spark, warehouse, folders, tmp_path):
    write_files(Path(folders.incoming), DELIVERY)
    run_nightly(spark, folders, "r1", "20260401", NOW)
    for name in ANALYSES:
        arguments = [
            "--now",
            NOW.isoformat(),
            "analyse",
            name,
            "--output",
            str(tmp_path / name),
        ]
        assert main(["--warehouse", folders.warehouse, *arguments]) == 0

    def read_result(name, *columns):
        return collect_tuples(spark.read.parquet(str(tmp_path / name)), *columns)

    assert read_result("orphan_sales", "order_id", "missing") == [("O3", "customer")]
    assert read_result(
        "approx_rolling_customers", "total_orders", "approx_customers_7d"
    ) == [(2, 1)]
    assert read_result("repeat_purchase_outlook", "customer_id", "past_orders") == [
        ("C1", 2)
    ]
    assert read_result("store_demand_outlook")[0] == ("S1", date(2026, 3, 2), 2.0)
