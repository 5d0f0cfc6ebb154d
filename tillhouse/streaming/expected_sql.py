"""Independent DuckDB reference queries for the streaming jobs' expected output once all rows have arrived."""

from tillhouse.functions.expected_sql import (
    TODAY,
    is_blank_sql,
    count_where,
    parsed,
    union_all_by_name,
)
from tillhouse.history.expected_sql import is_complete_sql
from tillhouse.quality.expected_sql import RULE_RESULTS, rule_evaluation_sql
from tillhouse.registry import ORDER_PAYLOAD_COLUMNS, SALES, SOURCES

_VALIDATED_ON_ARRIVAL = f"""
SELECT * REPLACE ([fault FOR fault IN faults IF fault <> 'DUPLICATE_ORDER_ID'] AS faults) FROM ({rule_evaluation_sql(SALES)})
"""

QUARANTINED_ON_ARRIVAL = f"""
SELECT pipeline_run_id, order_id, customer_id, product_id, store_id, quantity, sale_amount, sale_date, payment_method,
    source_file_name, array_to_string(faults, '|') AS quarantine_reason
FROM ({_VALIDATED_ON_ARRIVAL}) WHERE len(faults) > 0
"""

LIVE_SALES_GRADES = f"""
SELECT pipeline_run_id, rule_name, total_records, failed_records, dq_status
FROM ({RULE_RESULTS}) WHERE source_name = 'sales' AND total_records > 0
"""

_UPSERT_COLUMNS = ("order_id", *ORDER_PAYLOAD_COLUMNS, "batch_id", "load_timestamp")

UPSERTED_SALES = f"""
WITH winners AS (
    SELECT DISTINCT ON (order_id) {", ".join(f"{parsed(column)} AS {column}" for column in _UPSERT_COLUMNS)}, pipeline_run_id
    FROM ({_VALIDATED_ON_ARRIVAL}) WHERE pipeline_run_id IS NOT NULL AND len(faults) = 0 AND {is_complete_sql(SALES)}
    ORDER BY pipeline_run_id DESC, duplicate_rank
)
SELECT * FROM winners UNION ALL SELECT {", ".join(_UPSERT_COLUMNS)}, NULL FROM sales_history ANTI JOIN winners USING (order_id)
"""

LIVE_DAILY_STORE_TOTALS = f"""
SELECT sale_date_dt AS sale_date, store_id, count(*) AS total_orders, sum(quantity_int)::BIGINT AS total_quantity_sold,
    sum(sale_amount_num) AS total_sales_amount
FROM (
    SELECT DISTINCT ON (order_id) * FROM ({rule_evaluation_sql(SALES)})
    WHERE NOT {is_blank_sql("order_id")} AND NOT {is_blank_sql("store_id")} AND load_timestamp IS NOT NULL
        AND quantity_int > 0 AND sale_amount_num > 0 AND sale_date_dt <= {TODAY}
    ORDER BY load_timestamp DESC, sale_date_dt DESC, sale_amount_num DESC, quantity_int DESC, store_id DESC
)
GROUP BY sale_date_dt, store_id
"""

DISTINCT_ORDER_VERSIONS = f"""
SELECT DISTINCT order_id, {", ".join(ORDER_PAYLOAD_COLUMNS)} FROM sales_raw WHERE NOT {is_blank_sql("order_id")}
"""

_LOADS = union_all_by_name(
    [f"SELECT *, '{source.name}' AS feed FROM {source.raw_table}" for source in SOURCES]
)
_ROWS_PER_FEED = ", ".join(
    f"{count_where(f'feed = {source.name!r}')} AS {source.name}_rows"
    for source in SOURCES
)

RUN_COMPLETENESS = f"""
SELECT pipeline_run_id, {_ROWS_PER_FEED}, count(DISTINCT feed) = 4 AS complete,
    count(DISTINCT source_file_name) AS file_count, min(load_timestamp) AS first_loaded_at,
    max(load_timestamp) AS last_loaded_at
FROM ({_LOADS}) WHERE pipeline_run_id IS NOT NULL GROUP BY pipeline_run_id
"""
