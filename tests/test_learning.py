import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.building import make_df, in_history, make_product, make_sale
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tillhouse.learning import (
    anomalies,
    categories,
    forecast,
    queries,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.learning.expected_sql import FREQUENT_PRODUCT_SETS
from tillhouse.operators.frames import constant_frame
from tillhouse.quality.expected_sql import validated_rows_sql
from tillhouse.registry import SALES, WALK_IN_CUSTOMER
from tillhouse.reports.expected_sql import CUSTOMER_ACTIVITY, SALES_DETAIL
from tillhouse.sources.catalog import TABLES
from tillhouse.star.model import build_star_from_extract

MODEL_QUERIES = [
    queries.frequent_product_sets,
    queries.customer_segments,
    queries.store_demand_forecast,
    queries.suggest_product_category,
    queries.repeat_purchase_scores,
    queries.recommend_products,
    queries.unusual_sales_scores,
]
PURCHASES_SCHEMA = "customer_id string, product_id string, category string"


@pytest.fixture(scope="module")
def facts(sample_dir):
    return run_sql(SALES_DETAIL, sample_dir).to_pylist()


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_product_sets_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.frequent_product_sets(spark, data_dir), FREQUENT_PRODUCT_SETS, data_dir
    )


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, sample_dir):
    segments_df = queries.customer_segments(spark, sample_dir)
    assert_matches_sql(segments_df, CUSTOMER_ACTIVITY, sample_dir, opaque=["segment"])
    data = np.array(
        collect_tuples(segments_df, "recency_days", "frequency", "monetary", "segment"),
        dtype=float,
    )
    points, labels = np.log(data[:, :3] + [1, 0, 0]), data[:, 3].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(100):
            centroids = cluster_means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        return squared_distances(points, centroids).min(axis=1).sum()

    distances = squared_distances(points, cluster_means(points, labels))
    assert set(labels) == set(range(5))
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * min(
        map(compute_kmeans_inertia, range(10))
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97


def test_saved_model_assigns_segments_to_new_customers(spark, warehouse):
    schema = (
        "customer_id string, recency_days bigint, frequency bigint, monetary double"
    )
    segments.train_segments(
        warehouse,
        constant_frame(
            spark, [("a", 3, 1, 5.0), ("b", 3, 1, 5.0), ("c", 3, 1, 900.0)], schema
        ),
    )
    new_df = constant_frame(
        spark, [("small", 40, 2, 6.0), ("large", 0, 9, 800.0)], schema
    )
    assert collect_tuples(
        segments.assign_segments(warehouse, new_df), "customer_id", "segment"
    ) == [("large", 1), ("small", 0)]


def test_forecast_outperforms_store_average_baseline(spark, sample_dir, facts):
    rows = collect_dicts(queries.store_demand_forecast(spark, sample_dir))
    days = [fact["sale_date"] for fact in facts]
    first_test_day = max(days) - timedelta(days=13)
    train_counts = Counter(
        fact["store_id"] for fact in facts if fact["sale_date"] < first_test_day
    )
    daily_counts = Counter((fact["store_id"], fact["sale_date"]) for fact in facts)
    assert (
        len({(row["store_id"], row["sale_date"]) for row in rows})
        == len(rows)
        == 14 * len(train_counts)
    )
    assert all(
        row["actual_orders"] == daily_counts[row["store_id"], row["sale_date"]]
        for row in rows
    )

    baseline = np.array(
        [
            train_counts[row["store_id"]] / (first_test_day - min(days)).days
            for row in rows
        ]
    )
    actual, predicted = (
        np.array([row[column] for row in rows])
        for column in ("actual_orders", "predicted_orders")
    )
    assert predicted.min() >= 0
    assert ((predicted - actual) ** 2).mean() < ((baseline - actual) ** 2).mean()


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    first_day = date(2026, 3, 2)

    def get_seasonal_orders(base, day):
        return base * (3 if day.weekday() == 5 else 1)

    calendar = [first_day + timedelta(days=offset) for offset in range(-28, 7)]
    rows = [
        (store_id, day, get_seasonal_orders(base, day) if day < first_day else 999)
        for store_id, base in (("S", 10), ("L", 40))
        for day in calendar
    ]
    forecast_df = forecast.forecast_orders(
        constant_frame(spark, rows, "store_id string, sale_date date, orders bigint"),
        first_day,
        7,
    )
    expected = [
        (store_id, day, float(get_seasonal_orders(base, day)))
        for store_id, base in (("S", 10), ("L", 40))
        for day in calendar[28:]
    ]
    assert_same_rows(collect_tuples(forecast_df), expected)


def test_forecast_does_not_treat_outlier_as_seasonality(spark):
    first_day = date(2026, 3, 2)
    rows = [
        ("S", first_day - timedelta(days=days_ago), 5000 if days_ago == 30 else 100)
        for days_ago in range(1, 71)
    ]
    orders_df = constant_frame(
        spark, rows, "store_id string, sale_date date, orders bigint"
    )
    assert all(
        90 < row["predicted_orders"] < 115
        for row in collect_dicts(forecast.forecast_orders(orders_df, first_day))
    )


def test_suggested_categories_mostly_match_delivered_categories(spark, sample_dir):
    rows = collect_dicts(queries.suggest_product_category(spark, sample_dir))
    matches = [
        row["suggested_category"] == row["delivered_category"]
        for row in rows
        if row["delivered_category"]
    ]
    assert np.mean(matches) >= 0.75
    assert all(0 <= row["confidence"] <= 1 for row in rows)


def test_suggestions_ignore_case_and_handle_missing_text(stocked):
    known_products = [
        make_product("P1"),
        make_product("P2", product_name="Spade", brand="Dig", category=" garden"),
        make_product("P3", category=" "),
    ]
    new_products = [
        make_product("P1"),
        make_product("P3", category="Wrong"),
        make_product("P4", product_name="big SPADE", brand=None, category=None),
    ]
    warehouse = stocked(
        products_history=list(map(in_history, known_products)),
        products_raw=new_products,
    )
    products_df = categories.find_uncategorised_products(warehouse)
    assert collect_tuples(
        categories.suggest_categories(warehouse, products_df), "suggested_category"
    ) == [(None,), (None,)]
    categories.train_category_model(warehouse)
    suggestions_df = categories.suggest_categories(warehouse, products_df)
    assert collect_tuples(
        suggestions_df, "delivered_category", "suggested_category"
    ) == [("WRONG", "DRINKS"), (None, "GARDEN")]


def test_suggestions_match_brute_force_scoring(stocked):
    rng = np.random.default_rng(0)
    words = [first + second for first in "abcdef" for second in "uvwxyz"]

    def make_random_product(product_id, category):
        return make_product(
            product_id,
            product_name=" ".join(rng.choice(words, 3)),
            brand=None,
            category=category,
        )

    def tokenize(row):
        return {*(row["product_name"] or "").split(), f"brand:{row['brand']}"}

    known_products = [
        make_random_product(f"P{i}", f"K{rng.geometric(0.1)}") for i in range(120)
    ]
    new_products = [
        make_random_product(f"N{i}", None) | {"brand": [None, "new"][i % 2]}
        for i in range(40)
    ]
    new_products.append(make_product("N40", product_name=None, brand="new"))
    warehouse = stocked(
        products_history=list(map(in_history, known_products)),
        products_raw=new_products,
    )
    suggestions = collect_dicts(categories.categorise_products(warehouse))

    label_counts = Counter(row["category"] for row in known_products)
    token_counts = {
        label: Counter(
            token
            for row in known_products
            if row["category"] == label
            for token in tokenize(row)
        )
        for label in label_counts
    }
    corpus_counts = sum(token_counts.values(), Counter())

    def score_category(row, label):
        token_probs = [
            (
                token_counts[label][t] / token_counts[label].total(),
                corpus_counts[t] / corpus_counts.total(),
            )
            for t in tokenize(row)
        ]
        return label_counts[label] * np.prod(
            [
                0.95 * label_prob + 0.05 * corpus_prob
                for label_prob, corpus_prob in token_probs
                if corpus_prob
            ]
        )

    assert len(suggestions) == len(new_products)
    for row in suggestions:
        scores = [score_category(row, label) for label in label_counts]
        assert score_category(row, row["suggested_category"]) / max(
            scores
        ) == pytest.approx(1)
        assert row["confidence"] == pytest.approx(max(scores) / sum(scores))


def test_repeat_scores_rank_returning_customers_higher_without_data_leakage(
    spark, warehouse, sample_dir, facts
):
    scores = collect_tuples(queries.repeat_purchase_scores(spark, sample_dir))
    cutoff = max(fact["sale_date"] for fact in facts) - timedelta(days=28)
    past_orders = Counter(
        fact["customer_id"] for fact in facts if fact["sale_date"] <= cutoff
    )
    returning_ids = {
        fact["customer_id"] for fact in facts if fact["sale_date"] > cutoff
    }
    assert [row[:3] for row in scores] == sorted(
        (customer_id, orders, customer_id in returning_ids)
        for customer_id, orders in past_orders.items()
    )
    positive_scores, negative_scores = (
        np.array([row[3] for row in scores if row[2] == label])
        for label in (True, False)
    )
    assert (
        np.sign(positive_scores[:, None] - negative_scores[None, :]).mean() + 1
    ) / 2 >= 0.72

    daily_orders_df = repeat_purchase.count_daily_customer_orders(
        build_star_from_extract(spark, sample_dir)
    ).filter(f"sale_date <= DATE '{cutoff}'")
    repeat_purchase.train_repeat_model(warehouse, daily_orders_df, cutoff)
    scores_at_cutoff = collect_tuples(
        repeat_purchase.score_customers(warehouse, daily_orders_df, cutoff)
    )
    assert [row[3] for row in scores_at_cutoff] == pytest.approx(
        [row[3] for row in scores], abs=1e-6
    )


def test_recommendations_outperform_best_sellers_on_holdout_set(spark, warehouse):
    purchases = run_sql(
        f"""SELECT customer_id, product_id, coalesce(upper(trim(product_category)), '') AS category,
            min(sale_date) >= DATE '2026-02-08' AS held_out
        FROM ({SALES_DETAIL}) WHERE customer_id <> '{WALK_IN_CUSTOMER}' GROUP BY ALL""",
        str(Path(os.environ["TEST_DATA_DIR"], "sf0.1")),
    ).to_pylist()
    train_rows = [row for row in purchases if not row["held_out"]]
    holdout_pairs = {
        (row["customer_id"], row["product_id"]) for row in purchases if row["held_out"]
    }
    train_df = make_df(spark, train_rows, PURCHASES_SCHEMA)
    recommendations.train_popularity(warehouse, train_df)
    offers = set(
        collect_tuples(
            recommendations.recommend(warehouse, train_df), "customer_id", "product_id"
        )
    )

    products_by_customer = defaultdict(set)
    for row in train_rows:
        products_by_customer[row["customer_id"]].add(row["product_id"])
    best_sellers = [
        product_id
        for product_id, _ in Counter(
            row["product_id"] for row in train_rows
        ).most_common(300)
    ]
    baseline_offers = {
        (customer_id, product_id)
        for customer_id, purchased in products_by_customer.items()
        for product_id in [p for p in best_sellers if p not in purchased][:10]
    }
    assert len(offers & holdout_pairs) > 1.1 * len(baseline_offers & holdout_pairs)


def test_recommendations_match_brute_force_scoring(spark, warehouse):
    rng = np.random.default_rng(0)
    pairs = {
        (f"C{rng.integers(25)}", int(rng.triangular(0, 0, 40))) for _ in range(200)
    }
    pairs |= {("owns all", i) for i in range(40)}
    rows = [(customer_id, f"P{i:02d}", f"K{i % 4}") for customer_id, i in pairs]
    purchases_df = constant_frame(spark, rows, PURCHASES_SCHEMA)
    recommendations.train_popularity(warehouse, purchases_df)

    buyer_counts = Counter(row[1:] for row in rows)
    category_counts = Counter(row[2] for row in rows)
    expected = []
    for customer_id in {row[0] for row in rows}:
        customer_category_counts = Counter(
            category for buyer_id, _, category in rows if buyer_id == customer_id
        )
        weights = [
            customer_category_counts[category] * count / category_counts[category]
            + 4 * count / len(rows)
            for (product_id, category), count in buyer_counts.items()
            if (customer_id, product_id, category) not in rows
        ]
        top_weights = sorted(weights, reverse=True)[:3]
        expected += [
            (customer_id, rank, weight / (customer_category_counts.total() + 4))
            for rank, weight in enumerate(top_weights, start=1)
        ]
    assert_same_rows(
        collect_tuples(
            recommendations.recommend(warehouse, purchases_df, 3),
            "customer_id",
            "offer_rank",
            "score",
        ),
        expected,
    )


def test_anomalous_sales_are_flagged_with_expected_signal(spark, warehouse):
    def make_sales_df(*rows):
        return make_df(
            spark, list(map(in_history, rows)), TABLES["sales_history"].columns
        )

    price_outlier = {
        "unit_price": "100.00",
        "tax_amount": "10.00",
        "sale_amount": "210.00",
    }
    history = [
        *(make_sale(f"H{i}") for i in range(20)),
        make_sale("H", **price_outlier),
        make_sale("N", quantity="0", unit_price=None),
    ]
    anomalies.train_baselines(warehouse, make_sales_df(*history))
    new_sales_df = make_sales_df(
        make_sale("usual", quantity="3", tax_amount="1.50", sale_amount="31.50"),
        make_sale("unknown", product_id="P9", store_id="S9"),
        make_sale("unit_price", **price_outlier),
        make_sale(
            "quantity",
            product_id="P9",
            quantity="300",
            tax_amount="150",
            sale_amount="3150",
        ),
        make_sale("discount_rate", discount_amount="18", sale_amount="3"),
        make_sale("amount_charged", sale_amount="210"),
    )
    scored_df = anomalies.score_sales(warehouse, new_sales_df)
    expected_signals = ["amount_charged", "discount_rate", "quantity", "unit_price"]
    assert collect_tuples(scored_df.filter("is_unusual"), "order_id", "signal") == [
        (signal, signal) for signal in expected_signals
    ]
    assert collect_tuples(scored_df.filter("score < 1"), "order_id") == [
        ("unknown",),
        ("usual",),
    ]


def test_anomaly_scores_cover_all_valid_sales_and_flag_unusable_prices(
    spark, sample_dir
):
    scored_rows = collect_dicts(queries.unusual_sales_scores(spark, sample_dir))
    assert (
        len(scored_rows)
        == run_sql(
            f"FROM ({validated_rows_sql(SALES)}) WHERE len(faults) = 0", sample_dir
        ).num_rows
    )
    invalid_price_flags = {
        (row["signal"], row["is_unusual"])
        for row in scored_rows
        if (row["unit_price"] or 0) <= 0
    }
    assert invalid_price_flags == {("unusable_unit_price", True)}
    assert sum(row["is_unusual"] for row in scored_rows) < 0.03 * len(scored_rows)


def test_recommends_ten_unpurchased_products_per_identified_customer(
    spark, sample_dir, facts
):
    offers = collect_tuples(
        queries.recommend_products(spark, sample_dir),
        "customer_id",
        "offer_rank",
        "product_id",
    )
    purchases = {
        (fact["customer_id"], fact["product_id"])
        for fact in facts
        if fact["customer_id"] != WALK_IN_CUSTOMER
    }
    assert [offer[:2] for offer in offers] == [
        (customer_id, rank)
        for customer_id in sorted(dict(purchases))
        for rank in range(1, 11)
    ]
    assert not purchases & {
        (customer_id, product_id) for customer_id, _, product_id in offers
    }
    assert {product_id for _, _, product_id in offers} <= {
        product_id for _, product_id in purchases
    }
