"""On-demand analyses that can be run on a warehouse by name, outside the nightly run."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.audits import amounts, arrivals, customers, losses, waiting
from tillhouse.ingest import irregularities, ledger
from tillhouse.learning import (
    anomalies,
    baskets,
    categories,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.quality import counts, follow_up, grading, profile
from tillhouse.quality.quarantine import master_repair_list
from tillhouse.quality.rules import RULES
from tillhouse.reports import secure, trading
from tillhouse.reports.customers import cohort_retention, rfm_scores
from tillhouse.sketches import keys, sales
from tillhouse.sources.warehouse import Tables, Warehouse


def run_analysis(
    name: str, warehouse: Warehouse, now: datetime, site_root: str = ""
) -> DataFrame:
    """Run one of the ``ANALYSES``. ``site_root`` is the parent of the site folders, relative to the delivery folder."""
    if name in _PER_SITE:
        return _PER_SITE[name](warehouse, now, site_root)
    if name in _RECHECKS:
        return _RECHECKS[name](warehouse, now)
    if name in _MODELS:
        return _MODELS[name](warehouse, warehouse)
    return _REPORTS[name](warehouse)


def _threshold_review(warehouse: Warehouse) -> DataFrame:
    batches = warehouse.read("dq_batch_counts")
    thresholds = warehouse.read("dq_rule_thresholds")
    return grading.threshold_review(batches, thresholds, RULES.values())


def _site_scorecard(warehouse: Warehouse, now: datetime, site_root: str) -> DataFrame:
    return follow_up.site_scorecard(counts.validate_all_runs(warehouse, now), site_root)


def _rolling_customers(warehouse: Warehouse) -> DataFrame:
    sales.refresh_customer_sketches(warehouse)
    return sales.estimate_rolling_customers(warehouse)


# Reports that only need the warehouse.
_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "load_status_summary": ledger.status_summary,
    "unfinished_loads": ledger.unfinished_attempts,
    "ledger_raw_reconciliation": ledger.reconcile_with_raw,
    "dq_dashboard": lambda warehouse: grading.dashboard(warehouse.read("dq_summary")),
    "dq_failure_trend": lambda warehouse: counts.failure_trend(
        warehouse.read("dq_batch_counts")
    ),
    "threshold_review": _threshold_review,
    "raw_column_profile": profile.profile_raw_columns,
    "master_quarantine": master_repair_list,
    "foreign_key_repairs": follow_up.foreign_key_repairs,
    "duplicate_orders": arrivals.duplicate_orders,
    "sales_arrival_lag": arrivals.arrival_lag,
    "late_master_references": arrivals.late_masters,
    "full_load_comparison": customers.full_load_comparison,
    "customer_identity_clusters": customers.identity_clusters,
    "sales_price_as_of": amounts.sales_off_list_price,
    "sale_amount_reconciliation": amounts.amount_reconciliation,
    "store_hierarchy_totals": trading.store_hierarchy_totals,
    "top_products_by_category": trading.top_products_by_category,
    "store_rolling_sales": trading.store_rolling_sales,
    "customer_rfm_scores": rfm_scores,
    "customer_cohort_retention": cohort_retention,
    "masked_customer_exposure": secure.masked_customer_exposure,
    "approx_daily_reach": sales.daily_reach,
    "approx_rolling_customers": _rolling_customers,
    "approx_order_value_quantiles": sales.order_value_quantiles,
    "approx_heavy_keys": keys.heavy_keys,
    "approx_foreign_key_screen": keys.screen_raw_sales,
    "frequent_product_sets": baskets.frequent_product_sets,
    "store_demand_forecast": forecast.backtest,
    "store_demand_outlook": forecast.outlook,
    "suggest_product_category": categories.categorise_products,
}

# Analyses that re-evaluate the row-level rules, which depend on the current date.
_RECHECKS: dict[str, Callable[[Warehouse, datetime], DataFrame]] = {
    "dq_reason_counts": lambda warehouse, now: counts.reason_counts(
        counts.validate_all_runs(warehouse, now)
    ),
    "quarantine_recovery": follow_up.quarantine_recovery,
    "sales_row_accounting": losses.sales_row_accounting,
    "history_dropped_rows": losses.incomplete_rows,
    "orphan_sales": losses.orphan_sales,
    "sales_awaiting_masters": waiting.sales_awaiting_masters,
    "customer_versions": customers.customer_versions,
    "pending_restatements": amounts.pending_restatements,
    "unusual_sales_scores": anomalies.score_valid_sales,
}

# ML analyses, which take a warehouse to store the model in and the star schema tables to train it on.
_MODELS: dict[str, Callable[[Warehouse, Tables], DataFrame]] = {
    "customer_segments": segments.segment_customers,
    "repeat_purchase_scores": repeat_purchase.backtest,
    "repeat_purchase_outlook": repeat_purchase.outlook,
    "recommend_products": recommendations.recommend_to_all,
}

# Analyses that need the site root to extract the site name from a file path.
_PER_SITE: dict[str, Callable[[Warehouse, datetime, str], DataFrame]] = {
    "missing_deliveries": lambda tables, _, root: irregularities.find_missing_deliveries(
        tables, root
    ),
    "site_quality_scorecard": _site_scorecard,
}

ANALYSES = sorted([*_REPORTS, *_RECHECKS, *_MODELS, *_PER_SITE])
