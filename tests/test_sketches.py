from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

from tests.building import make_history_masters, in_history, read_extract, make_sale
from tests.comparing import collect_dicts, run_sql, collect_tuples
from tillhouse.defaults import NOW
from tillhouse.functions.text import WHITE_SPACE
from tillhouse.registry import CUSTOMERS, MASTERS, PRODUCTS
from tillhouse.reports.expected_sql import REGIONAL_SALES
from tillhouse.sketches import queries
from tillhouse.sketches.sales import (
    QUANTILES,
    order_value_quantiles,
    refresh_customer_sketches,
    estimate_rolling_customers,
)
from tillhouse.star.model import StarOverHistory


def group_facts_by(data_dir, *columns):
    groups = defaultdict(list)
    for fact in run_sql(REGIONAL_SALES, data_dir).to_pylist():
        groups[tuple(fact[column] for column in columns)].append(fact)
    return groups


def assert_close(estimate, facts, column):
    exact_count = len({fact[column] for fact in facts})
    assert abs(estimate - exact_count) <= max(2, 0.03 * exact_count)


def test_approx_daily_reach_is_within_tolerance(spark, data_dir):
    groups = group_facts_by(data_dir, "sale_date", "store_region")
    rows = collect_dicts(queries.approx_daily_reach(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        facts = groups[row["sale_date"], row["store_region"]]
        assert row["total_orders"] == len(facts)
        assert_close(row["approx_customers"], facts, "customer_id")
        assert_close(row["approx_products"], facts, "product_id")


def test_approx_rolling_customers_are_within_tolerance(spark, data_dir):
    facts_by_day = group_facts_by(data_dir, "sale_date")
    rows = collect_dicts(queries.approx_rolling_customers(spark, data_dir))
    assert {(row["sale_date"],): row["total_orders"] for row in rows} == {
        day: len(facts) for day, facts in facts_by_day.items()
    }
    for row in rows:
        for period, window_days in (("7d", 7), ("28d", 28), ("to_date", 10_000)):
            window_groups = (
                facts
                for (day,), facts in facts_by_day.items()
                if timedelta() <= row["sale_date"] - day < timedelta(window_days)
            )
            assert_close(
                row[f"approx_customers_{period}"],
                [fact for facts in window_groups for fact in facts],
                "customer_id",
            )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = group_facts_by(data_dir, "product_category")
    rows = collect_dicts(queries.approx_order_value_quantiles(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        amounts = [fact["sale_amount"] for fact in groups[row["product_category"],]]
        assert row["total_orders"] == len(amounts)
        for column, quantile in QUANTILES.items():
            assert row[column] in amounts
            assert (
                sum(amount < row[column] for amount in amounts)
                <= (quantile + 0.001) * len(amounts) + 1
            )
            assert (
                sum(amount <= row[column] for amount in amounts)
                >= (quantile - 0.001) * len(amounts) - 1
            )


def test_quantiles_preserve_decimals_beyond_double_precision(stocked):
    amount = "123456789012.123456789"
    star = StarOverHistory(
        stocked(
            sales_history=[in_history(make_sale("O1", sale_amount=amount))],
            **make_history_masters(),
        ),
        NOW,
    )
    assert collect_tuples(order_value_quantiles(star)) == [
        ("Drinks", 1, *[Decimal(amount)] * 3)
    ]


def test_heavy_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    sales = read_extract(data_dir, "sales_raw")
    counts = Counter(
        (master.key, row[master.key])
        for row in sales
        for master in MASTERS
        if row[master.key] is not None
    )
    expected = sorted(
        (*key, count, len(sales))
        for key, count in counts.items()
        if 100 * count >= len(sales)
    )
    assert collect_tuples(queries.approx_heavy_keys(spark, data_dir)) == expected


def test_foreign_key_screen_has_no_false_positives_and_high_recall(spark, data_dir):
    reported_rows = collect_tuples(queries.approx_foreign_key_screen(spark, data_dir))
    for master in (CUSTOMERS, PRODUCTS):
        master_keys = {
            row[master.key] for row in read_extract(data_dir, master.raw_table)
        }
        foreign_key_counts = Counter(
            row[master.key] for row in read_extract(data_dir, "sales_raw")
        )
        expected_orphans = {
            (key, count)
            for key, count in foreign_key_counts.items()
            if key not in master_keys and (key or "").strip(WHITE_SPACE)
        }
        reported_orphans = {
            (key, count) for column, key, count in reported_rows if column == master.key
        }
        assert reported_orphans <= expected_orphans
        assert len(expected_orphans - reported_orphans) <= 1 + 0.01 * len(
            expected_orphans
        )
