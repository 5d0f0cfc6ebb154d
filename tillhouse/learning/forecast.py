"""Forecast daily orders per store.

Store-level counts are too noisy to model individually, but all stores follow the same pattern. Trend and weekly
seasonality are therefore fitted at chain level, and the forecast is allocated by each store's recent share of orders.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables
from tillhouse.star.model import FACT_TABLE, get_latest_sale_date

HORIZON_DAYS = 14

# Half-life of the exponential decay applied to past orders when computing a store's share.
_HALF_LIFE_DAYS = 21
_WEIGHTED_ORDERS = f"orders * pow(2, day / {_HALF_LIFE_DAYS})"

# Holiday spikes do not represent normal weeks, so cap daily orders at this multiple of the weekday's median.
_PEAK_FACTOR = 2


def count_daily_orders(star: Tables) -> DataFrame:
    """Count ``orders`` per store and day. The forecast needs nothing else from the fact table."""
    return materialize(
        star.read(FACT_TABLE)
        .groupBy("store_id", "sale_date")
        .agg(*alias_columns(orders="count(*)"))
    )


def forecast_orders(
    orders: DataFrame, start_date: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each store's ``predicted_orders`` for ``days`` days from ``start_date``, using only earlier data."""
    history = with_columns(
        orders, day=f"datediff(sale_date, DATE '{start_date}')"
    ).filter("day < 0")
    store_weights = history.groupBy("store_id").agg(
        *alias_columns(weight=f"sum({_WEIGHTED_ORDERS})")
    )
    return (
        with_columns(store_weights, day=f"explode(sequence(0, {days - 1}))")
        .join(_forecast_chain_orders(history, days), "day")
        .selectExpr(
            "store_id",
            f"DATE '{start_date}' + day AS sale_date",
            "coalesce(try_divide(weight, chain_weight), 0) * expected AS predicted_orders",
        )
    )


def outlook(star: Tables, days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast orders for the ``days`` days after the latest sale."""
    orders = count_daily_orders(star)
    return forecast_orders(
        orders, get_latest_sale_date(orders) + timedelta(days=1), days
    )


def backtest(star: Tables, days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the last ``days`` days, forecast them from earlier data, and return actual and predicted orders."""
    orders = count_daily_orders(star)
    forecast = forecast_orders(
        orders, get_latest_sale_date(orders) - timedelta(days=days - 1), days
    )
    return forecast.join(orders, ["store_id", "sale_date"], "left").selectExpr(
        "store_id",
        "sale_date",
        "coalesce(orders, 0) AS actual_orders",
        "predicted_orders",
    )


def _forecast_chain_orders(history: DataFrame, horizon_days: int) -> DataFrame:
    """Return the chain's ``expected`` orders per day: a linear trend multiplied by a day-of-week factor.

    The windows stay small: they hold one row per day, regardless of the number of stores and sales.
    """
    date_spine = history.agg(*alias_columns(first_day="min(day)")).selectExpr(
        f"explode(sequence(first_day, {horizon_days - 1})) AS day"
    )
    daily_totals = date_spine.join(
        history.groupBy("day").agg(*alias_columns(orders="sum(orders)")), "day", "left"
    )
    zero_filled = daily_totals.selectExpr(
        "day", "IF(day < 0, coalesce(orders, 0), NULL) AS orders"
    )
    weekday_window = "OVER (PARTITION BY pmod(day, 7))"
    cap = f"{_PEAK_FACTOR} * median(nullif(orders, 0)) {weekday_window}"
    capped = with_columns(zero_filled, usual=f"IF(orders > {cap}, {cap}, orders)")
    seasonal = with_columns(
        capped,
        factor=f"coalesce(try_divide(avg(usual) {weekday_window}, avg(usual) OVER ()), 1)",
    )
    deseasonalised = with_columns(seasonal, level="try_divide(usual, factor)")
    trend = "regr_intercept(level, day) OVER () + regr_slope(level, day) OVER () * day"
    return deseasonalised.selectExpr(
        "day",
        f"greatest(coalesce({trend}, avg(level) OVER ()), 0) * factor AS expected",
        f"sum({_WEIGHTED_ORDERS}) OVER () AS chain_weight",
    )
