"""Predict the probability of a repeat purchase within four weeks, using logistic regression on purchase history."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.learning.models import load_model, save_model
from tillhouse.sources.scratch import materialize, staged
from tillhouse.sources.warehouse import Tables, Warehouse
from tillhouse.star.model import FACT_TABLE, get_latest_sale_date

MODEL_NAME = "repeat_purchase"
HORIZON = timedelta(days=28)

# Use rates and recent counts rather than totals, so features are comparable across history lengths. Adding two weeks
# to the tenure smooths the visit rate, so a single purchase made yesterday does not imply daily visits.
FEATURES = {
    "log_visit_rate": "ln(visits / (tenure_days + 14))",
    "log_recent_visits": "ln(1 + recent_visits)",
    "log_recency": "ln(1 + recency_days)",
    "missed_visits": "ln(1 + recency_days * visits / (tenure_days + 14))",
}


def count_daily_customer_orders(star: Tables) -> DataFrame:
    """Count ``orders`` per customer and day. The model needs nothing else from the fact table."""
    return materialize(
        star.read(FACT_TABLE)
        .groupBy("customer_id", "sale_date")
        .agg(*alias_columns(orders="count(*)"))
    )


def train_repeat_model(
    warehouse: Warehouse, daily_orders: DataFrame, as_of: date
) -> None:
    """Train on customer features from four weeks before ``as_of``, labelled by whether the customer bought again.

    Orders after ``as_of`` are ignored. No model is saved unless both classes are present.
    """
    history = daily_orders.filter(col("sale_date") <= as_of)
    with staged(
        with_columns(
            _build_customer_features(history, as_of - HORIZON),
            label="CAST(bought_again AS DOUBLE)",
        )
    ) as train_df:
        if train_df.select("label").distinct().count() == 2:
            stages = [
                VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                LogisticRegression(regParam=0.01, tol=1e-4),
            ]
            save_model(warehouse, MODEL_NAME, Pipeline(stages=stages).fit(train_df))


def score_customers(
    warehouse: Warehouse, daily_orders: DataFrame, as_of: date
) -> DataFrame:
    """Score customers who have bought by ``as_of`` with the stored model; ``bought_again`` is the observed outcome.

    Without a model, the score is the Poisson probability of at least one visit at the customer's historical rate.
    """
    features = _build_customer_features(daily_orders, as_of)
    model = load_model(warehouse, MODEL_NAME)
    if model is None:
        scored = with_columns(
            features, score=f"1 - exp(-{HORIZON.days} * exp(log_visit_rate))"
        )
    else:
        scored = model.transform(features).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select("customer_id", "past_orders", "bought_again", "score")


def outlook(warehouse: Warehouse, star: Tables) -> DataFrame:
    """Train and score as of the latest sale. The lowest scores indicate the highest churn risk."""
    return _train_and_score(warehouse, star, held_back=timedelta()).drop("bought_again")


def backtest(warehouse: Warehouse, star: Tables) -> DataFrame:
    """Train and score as of four weeks before the latest sale, returning each score with the observed outcome."""
    return _train_and_score(warehouse, star, held_back=HORIZON)


def _train_and_score(
    warehouse: Warehouse, star: Tables, held_back: timedelta
) -> DataFrame:
    daily_orders = count_daily_customer_orders(star)
    as_of = get_latest_sale_date(daily_orders) - held_back
    train_repeat_model(warehouse, daily_orders, as_of)
    return score_customers(warehouse, daily_orders, as_of)


def _build_customer_features(daily_orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's features up to and including ``as_of``, and whether they bought after that date."""
    customer_stats = (
        with_columns(daily_orders, age=f"datediff(DATE '{as_of}', sale_date)")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                past_orders="sum(orders) FILTER (WHERE age >= 0)",
                visits="count_if(age >= 0)",
                recent_visits=f"count_if(age >= 0 AND age < {HORIZON.days})",
                recency_days="min(age) FILTER (WHERE age >= 0)",
                tenure_days="max(age)",
                bought_again="min(age) < 0",
            )
        )
    )
    return with_columns(customer_stats.filter("visits > 0"), **FEATURES)
