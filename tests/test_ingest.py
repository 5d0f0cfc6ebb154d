from dataclasses import replace
from datetime import date

import pytest
from tests.building import make_csv, make_customer, make_sale
from tests.comparing import collect_tuples
from tillhouse.ingest.irregularities import find_missing_deliveries

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "90",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.files.maxPartitionNum": "8",
}

# Some of these files are intentionally malformed.
FILES = {
    "north/sales_delta_20260401.csv": make_csv(
        "sales", make_sale("O1"), make_sale("O2", gift="yes"), extra=("gift",)
    ),
    "south/sales_delta_20260401.csv": make_csv("sales", make_sale("O3")),
    "west/sales_delta_20260401.csv": make_csv(
        "sales", make_sale("O4"), make_sale("O5", load_type="DELTA,surplus")
    ),
    "west/sales_delta_20260402.csv": "order_id," + "x" * 2000 + "\nO6,1\n",
    "west/customers_delta_20260402.csv": make_csv("customers", make_customer("C1")),
    "west/returns_delta_20260402.csv": "a\n1\n",
}


@pytest.mark.parametrize("root", ["", "in/", "/data/in.coming/"])
def test_distinguishes_delivery_gap_from_ongoing_site_outage(stocked, root):
    def make_file_record(site, file_date, status="SUCCESS"):
        file_name = f"sales_delta_{file_date}.csv"
        return {
            "file_name": file_name,
            "gcs_uri": f"{root}{site}/{file_name}",
            "source_name": "sales",
            "status": status,
        }

    north_files = [
        make_file_record("north", "20260227"),
        make_file_record("north", "20260228", "FAILED"),
        make_file_record("north/late", "20260302"),
    ]
    south_files = [
        make_file_record("south", "20260228"),
        make_file_record("south", "20260228"),
        make_file_record("south", "20260230"),
    ]
    assert collect_tuples(
        find_missing_deliveries(
            stocked(processed_files=north_files + south_files), root
        )
    ) == [
        ("north", "sales", date(2026, 2, 28), date(2026, 3, 1), True, 2),
        ("south", "sales", date(2026, 3, 1), date(2026, 3, 2), False, 2),
    ]
