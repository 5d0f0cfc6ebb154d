"""Detect anomalous sales that pass validation, such as a misplaced decimal point or a quantity of 300.

Baselines are computed from sales history as a median and a quantile-based spread. Unlike the mean and standard
deviation, these are robust to outliers already in the history.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.money import ratio
from tillhouse.functions.sql import literal, alias_columns, with_columns
from tillhouse.history.completeness import cast_to_history_schema
from tillhouse.quality.checks import get_valid_rows
from tillhouse.registry import ORDER_PAYLOAD_COLUMNS, SALES
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.warehouse import Warehouse

# A sale is anomalous if a signal is at least this many spreads from its median.
ANOMALY_THRESHOLD = 6

# Score for a sale that fails any condition below. The row-level rules do not enforce all of them.
INVALID_MEASURE_SCORE = 100
_VALID_MEASURE_CONDITIONS = {
    "unit_price": "unit_price > 0",
    "quantity": "quantity > 0",
    "sale_amount": "sale_amount > 0",
    "discount_amount": "discount_amount >= 0",
    "tax_amount": "tax_amount >= 0",
}


@dataclass(frozen=True)
class Signal:
    """A sale metric, scored against the first grouping key in ``peers`` that has a baseline.

    ``least_spread`` is a floor on the spread, so small changes in a near-constant metric do not inflate the score.
    """

    name: str
    value: str
    peers: tuple[str, ...]
    least_spread: float


_GROSS = "(quantity * CAST(unit_price AS DOUBLE))"
_AMOUNT_DUE = f"({_GROSS} - discount_amount + tax_amount)"

SIGNALS = (
    Signal("unit_price", "ln(unit_price)", ("product_id",), 0.1),
    Signal("quantity", "ln(quantity)", ("product_id", "store_id"), 0.5),
    Signal("discount_rate", ratio("discount_amount", _GROSS), ("store_id",), 0.05),
    Signal("tax_rate", ratio("tax_amount", _GROSS), ("store_id",), 0.01),
    Signal("amount_charged", ratio("sale_amount", _AMOUNT_DUE), ("store_id",), 0.02),
)
_SIGNALS_BY_PEER = {
    key: [signal for signal in SIGNALS if key in signal.peers]
    for key in ("product_id", "store_id")
}


def score_valid_sales(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Train baselines on sales history and score every raw sale that passes the row-level rules."""
    valid_sales, _ = run_concurrently(
        warehouse.spark,
        lambda: cast_to_history_schema(get_valid_rows(warehouse, SALES, now), SALES),
        lambda: train_baselines(warehouse, warehouse.read(SALES.history_table)),
    )
    return score_sales(
        warehouse,
        valid_sales.select("pipeline_run_id", SALES.key, *ORDER_PAYLOAD_COLUMNS),
    )


def train_baselines(warehouse: Warehouse, history: DataFrame) -> None:
    """Store each signal's median and 16th and 84th percentiles (one sigma either side), per product and per store."""

    def train(key: str) -> None:
        quantiles = {
            _baseline_column(
                signal, key
            ): f"percentile_approx({signal.value}, array(0.16, 0.5, 0.84), 200)"
            for signal in _SIGNALS_BY_PEER[key]
        }
        warehouse.table(_baselines_table(key)).overwrite(
            history.groupBy(key).agg(*alias_columns(**quantiles))
        )

    map_concurrently(warehouse.spark, train, _SIGNALS_BY_PEER)


def score_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Add the anomaly ``score``, the ``signal`` that produced it, and ``is_unusual`` to typed sales.

    The score is the largest robust z-score (distance from the median, in spreads) of any signal, or 0 if neither the
    product nor the store has a baseline. A null or invalid measure has no z-score, so it is reported as its own signal
    with ``INVALID_MEASURE_SCORE``.
    """
    with_baselines = sales
    for key in _SIGNALS_BY_PEER:
        with_baselines = with_baselines.join(
            warehouse.read(_baselines_table(key)), key, "left"
        )
    invalid_signals = (
        f"IF({condition}, NULL, named_struct('score', {INVALID_MEASURE_SCORE}D, 'signal', 'unusable_{measure}'))"
        for measure, condition in _VALID_MEASURE_CONDITIONS.items()
    )
    top_signal = f"coalesce({', '.join(invalid_signals)}, greatest({', '.join(map(_deviation, SIGNALS))}))"
    return with_columns(with_baselines, worst=top_signal).selectExpr(
        *sales.columns,
        "coalesce(worst.score, 0) AS score",
        "IF(worst.score > 0, worst.signal, NULL) AS signal",
        f"coalesce(worst.score >= {ANOMALY_THRESHOLD}, FALSE) AS is_unusual",
    )


def _deviation(signal: Signal) -> str:
    baseline = (
        f"coalesce({', '.join(_baseline_column(signal, key) for key in signal.peers)})"
    )
    spread = f"greatest(({baseline}[2] - {baseline}[0]) / 2, {signal.least_spread})"
    return f"named_struct('score', abs({signal.value} - {baseline}[1]) / {spread}, 'signal', {literal(signal.name)})"


def _baseline_column(signal: Signal, key: str) -> str:
    return f"{signal.name}_by_{key}"


def _baselines_table(key: str) -> TableSpec:
    columns = (
        f"{_baseline_column(signal, key)} array<double>"
        for signal in _SIGNALS_BY_PEER[key]
    )
    return TableSpec(f"sales_norms_by_{key}", f"{key} string, {', '.join(columns)}")
