"""Expected results of the end-to-end pipelines, implemented independently in DuckDB SQL."""

from tillhouse.functions.expected_sql import NOW, count_where, union_all_by_name
from tillhouse.history.expected_sql import merged_history_sql
from tillhouse.quality.expected_sql import GATE_DECISIONS
from tillhouse.registry import SALES, SOURCES
from tillhouse.reports.expected_sql import SUMMARY_MEASURES, build_aggregate_sql
from tillhouse.star.expected_sql import (
    FACTS,
    build_upserted_dimension_sql,
    build_upserted_facts_sql,
)
from tillhouse.star.model import DIMENSIONS

_WITH_PASSED_RUNS = f"WITH passed_runs AS MATERIALIZED (SELECT pipeline_run_id FROM ({GATE_DECISIONS}) WHERE passed)"
_PASSED_RUN_FILTER = "pipeline_run_id IN (FROM passed_runs)"

DAILY_SALES_AFTER_CATCH_UP = f"""
{_WITH_PASSED_RUNS}
SELECT * EXCLUDE (avg_order_value, sales_per_order)
FROM ({build_aggregate_sql("sale_date", SUMMARY_MEASURES, build_upserted_facts_sql(_PASSED_RUN_FILTER))})
"""

_BEFORE_AND_AFTER = (
    *(
        (
            source.history_table,
            source,
            source.history_table,
            merged_history_sql(source, _PASSED_RUN_FILTER),
        )
        for source in SOURCES
    ),
    *(
        (
            dim.table,
            dim.source,
            dim.source.history_table,
            build_upserted_dimension_sql(dim, _PASSED_RUN_FILTER),
        )
        for dim in DIMENSIONS
    ),
    ("fact_sales", SALES, f"({FACTS})", build_upserted_facts_sql(_PASSED_RUN_FILTER)),
)

TABLES_AFTER_CATCH_UP = _WITH_PASSED_RUNS + union_all_by_name(
    [
        f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {source.key}) AS distinct_ids,
            {count_where(f"{source.key} NOT IN (SELECT {source.key} FROM {before})")} AS new_rows,
            {"sum(sale_amount)" if source == SALES else "NULL::DECIMAL(38,9)"} AS total_sale_amount FROM ({after})"""
        for table, source, before, after in _BEFORE_AND_AFTER
    ]
)

SEEDED_THRESHOLDS = f"""
SELECT * REPLACE ({NOW} AS created_at, {NOW} AS updated_at) FROM dq_rule_thresholds
WHERE active_flag AND max_failed_records IS NOT NULL
UNION ALL SELECT * FROM dq_rule_thresholds WHERE NOT active_flag OR max_failed_records IS NULL
"""
