import pytest

from tests.building import (
    make_customer,
    in_history,
    make_raw_masters,
    make_sale,
    make_threshold,
)
from tests.comparing import collect_tuples
from tillhouse.defaults import NOW
from tillhouse.operators.frames import constant_frame
from tillhouse.quality import follow_up, grading
from tillhouse.quality.checks import validate_rows
from tillhouse.registry import CUSTOMERS, SALES
from tillhouse.sources.catalog import TABLES


def test_each_sales_rule_violation_has_its_own_dq_reason(stocked):
    overrides_by_reason = {
        "": {
            "payment_method": " upi",
            "sale_date": "2026-4-7",
            "unit_price": "no rule looks here",
        },
        "INVALID_ORDER_ID|": {"order_id": "\t"},
        "INVALID_QUANTITY|": {"quantity": "2.0"},
        "INVALID_SALE_AMOUNT|": {"sale_amount": "-500"},
        "INVALID_SALE_DATE|": {"sale_date": "2026-04-08"},
        "INVALID_PAYMENT_METHOD|": {"payment_method": "BARTER"},
        "INVALID_CUSTOMER_FK|": {"customer_id": None},
        "INVALID_PRODUCT_FK|": {"product_id": "P1 "},
        "INVALID_QUANTITY|INVALID_STORE_FK|": {"store_id": "s1", "quantity": "0"},
    }
    rows = [
        make_sale(f"O{i}", batch_id=reason) | overrides
        for i, (reason, overrides) in enumerate(overrides_by_reason.items())
    ]
    validated_df = validate_rows(
        stocked(sales_raw=rows, **make_raw_masters("another run")), SALES, NOW
    )
    assert collect_tuples(validated_df, "batch_id", "dq_reason") == sorted(
        (reason, reason) for reason in overrides_by_reason
    )


def test_older_duplicate_is_rejected_even_if_latest_row_is_invalid(stocked):
    rows = [
        make_customer("C1", source_file_name="a.csv"),
        make_customer("C1", source_file_name="b.csv", email="none"),
    ]
    validated_df = validate_rows(
        stocked(
            customers_raw=[*rows, make_customer("C1", "r2"), make_customer("C1", None)]
        ),
        CUSTOMERS,
        NOW,
    )
    assert collect_tuples(
        validated_df, "pipeline_run_id", "duplicate_rank", "dq_reason"
    ) == [
        ("r1", 1, "INVALID_EMAIL_FORMAT|"),
        ("r1", 2, "DUPLICATE_CUSTOMER_ID|"),
        ("r2", 1, ""),
    ]


def test_dq_status_changes_only_when_threshold_is_exceeded(spark, stocked):
    expected_statuses = {
        (1000, 10): "PASS",
        (1000, 11): "PASS_WITH_QUARANTINE",
        (1000, 50): "PASS_WITH_QUARANTINE",
        (1000, 51): "FAIL",
        (10**7, 100_004): "PASS",
        (10**7, 100_005): "PASS_WITH_QUARANTINE",
        (10**9, 200_000): "PASS",
        (10**9, 200_001): "FAIL",
        (0, 0): "FAIL",
    }
    batches = [
        (str(counts), "sales", "f", counts[0], counts[1], {"RULE": counts[1]})
        for counts in expected_statuses
    ]
    thresholds_df = stocked(
        dq_rule_thresholds=[make_threshold("sales", "RULE", "1", "5", 200_000)]
    ).read("dq_rule_thresholds")
    results_df = grading.rule_results(
        constant_frame(spark, batches, TABLES["dq_batch_counts"].columns), thresholds_df
    )
    assert dict(collect_tuples(results_df, "pipeline_run_id", "dq_status")) == {
        str(key): status for key, status in expected_statuses.items()
    }


def test_scorecard_counts_every_rule_violation_per_row(stocked):
    violations = [
        {"quantity": "0", "sale_amount": "0"},
        {"quantity": "0", "sale_date": "never"},
        {"quantity": "0"},
        *[{"payment_method": "BARTER"}] * 2,
    ]
    north_sales = [
        make_sale(f"O{i}", source_file_name=f"north/late/{i}.csv", **overrides)
        for i, overrides in enumerate(violations)
    ]
    warehouse = stocked(
        sales_raw=[*north_sales, make_sale("S", source_file_name="south/a.csv")],
        **make_raw_masters(),
    )
    assert collect_tuples(
        follow_up.site_scorecard({SALES: validate_rows(warehouse, SALES, NOW)})
    ) == [
        ("north", "sales", "r1", 5, 5, 1.0, "INVALID_QUANTITY"),
        ("south", "sales", "r1", 1, 0, 0.0, None),
    ]


def test_id_valid_only_in_history_is_stale(stocked):
    invalid_rows = [
        make_customer(customer_id, "r2", city="")
        for customer_id in ("in history", "earlier", "later", "never")
    ]
    warehouse = stocked(
        customers_raw=[
            *invalid_rows,
            make_customer("earlier", "r1"),
            make_customer("later", "r3"),
        ],
        customers_history=[
            in_history(make_customer(customer_id))
            for customer_id in ("in history", "later", "sound")
        ],
    )
    assert collect_tuples(
        follow_up.quarantine_recovery(warehouse, NOW),
        "record_id",
        "state",
        "repaired_in_run",
    ) == [
        ("earlier", "STALE", None),
        ("in history", "STALE", None),
        ("later", "REPAIRED", "r3"),
        ("never", "MISSING", None),
    ]
