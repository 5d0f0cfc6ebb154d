"""Customer analytics: recency, frequency and monetary (RFM) scoring, and cohort retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, datediff, lit

from tillhouse.functions.parsing import AMOUNT_TYPE
from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.operators.census import HOT_GROUP_ROWS
from tillhouse.operators.ranking import numbered
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables
from tillhouse.star.model import FACT_TABLE

SCORE_LEVELS = 5

# Maps each score column to its measure. Recency is negated so that higher is always better.
_MEASURES = {"r_score": "-recency_days", "f_score": "frequency", "m_score": "monetary"}


def customer_activity(star: Tables) -> DataFrame:
    """Return recency, order count and total spend for each customer with a purchase.

    Recency is the number of days from the customer's last purchase to the latest sale in the fact table.
    """
    customers_df = materialize(
        star.read(FACT_TABLE)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                last_purchase="max(sale_date)",
                frequency="count(*)",
                monetary="sum(sale_amount)",
            )
        )
    )
    (latest_sale_date,) = customers_df.agg(F.max("last_purchase")).first()
    recency = datediff(lit(latest_sale_date).cast("date"), "last_purchase").cast(
        "bigint"
    )
    return customers_df.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def rfm_scores(star: Tables, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Score customers from 1 to 5 on each RFM measure, based on the fraction of customers who rank strictly lower.

    The score increases by one for each quintile cutoff that the value exceeds. The distributed sort therefore only has
    to find four cutoffs per measure, and ties always get the same score.
    """
    activity_df = customer_activity(star)
    customer_count = activity_df.count()
    cutoff_ranks = [
        -(-level * customer_count // SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
    ]
    measures = {
        score: f"CAST({measure} AS {AMOUNT_TYPE})"
        for score, measure in _MEASURES.items()
    }
    unpivoted_df = activity_df.select(*alias_columns(**measures)).unpivot(
        [], None, "score", "value"
    )
    ranked_df = numbered(unpivoted_df, ["score"], [asc("value")], "position", hot_rows)
    cutoffs = {
        (row.score, row.position): row.value
        for row in ranked_df.filter(col("position").isin(cutoff_ranks)).collect()
    }

    def build_score_expr(score: str) -> str:
        increments = (
            f"IF({measures[score]} > {cutoffs[score, rank]:f}BD, 1, 0)"
            for rank in cutoff_ranks
            if rank
        )
        return " + ".join(["1L", *increments])

    return with_columns(
        activity_df, **{score: build_score_expr(score) for score in measures}
    )


def cohort_retention(star: Tables) -> DataFrame:
    """Return weekly active customers, retention and sales for each cohort, defined by week of first purchase.

    Weeks start on Monday. Sales are pre-aggregated to one row per customer and week to bound window partition sizes.
    """
    weekly_activity_df = (
        star.read(FACT_TABLE)
        .groupBy("customer_id", *alias_columns(week="trunc(sale_date, 'week')"))
        .agg(*alias_columns(amount="sum(sale_amount)"))
    )
    cohorts_df = (
        with_columns(
            weekly_activity_df, cohort_week="min(week) OVER (PARTITION BY customer_id)"
        )
        .groupBy(
            "cohort_week",
            *alias_columns(week_offset="datediff(week, cohort_week) DIV 7"),
        )
        .agg(
            *alias_columns(
                active_customers="count(*)", total_sales_amount="sum(amount)"
            )
        )
    )
    # Every cohort member is active in the first week, so the maximum active count equals the cohort size.
    return with_columns(
        cohorts_df, cohort_size="max(active_customers) OVER (PARTITION BY cohort_week)"
    ).selectExpr(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_sales_amount",
    )
