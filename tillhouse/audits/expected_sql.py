"""Independent DuckDB reference queries that define the expected audit results."""

from tillhouse.functions.expected_sql import (
    trim_sql,
    is_blank_sql,
    code,
    count_where,
    parsed,
    union_all_by_name,
    utc_day,
    is_email_sql,
)
from tillhouse.history.expected_sql import (
    INCOMPLETE_CONDITIONS,
    accepted_rows_sql,
    is_complete_sql,
    merged_history_sql,
)
from tillhouse.quality.expected_sql import GATE_DECISIONS, validated_rows_sql
from tillhouse.registry import CUSTOMERS, MASTERS, ORDER_PAYLOAD_COLUMNS, SALES
from tillhouse.star.expected_sql import REPORTABLE
from tillhouse.star.model import CUSTOMER


def _listed(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return f"concat_ws('|', {cases})"


_MASTERS_EXIST_AFTER_MERGE = " AND ".join(
    f"{master.key} IN (SELECT {master.key} FROM ({merged_history_sql(master)}))"
    for master in MASTERS
)
_OUTCOMES = ("quarantined", "dropped", "superseded", "orphaned", "reported")
_ROWS_PER_OUTCOME = ", ".join(
    f"{count_where(f'fate = {outcome!r}')} AS {outcome}_rows" for outcome in _OUTCOMES
)

ROW_ACCOUNTING = f"""
WITH fates AS (
    SELECT pipeline_run_id, sale_amount_num, CASE
        WHEN len(faults) > 0 THEN 'quarantined'
        WHEN NOT ({is_complete_sql(SALES)}) THEN 'dropped'
        WHEN pipeline_run_id < last_run THEN 'superseded'
        WHEN {_MASTERS_EXIST_AFTER_MERGE} THEN 'reported'
        ELSE 'orphaned'
    END AS fate
    FROM ({validated_rows_sql(SALES)})
    LEFT JOIN (SELECT order_id, max(pipeline_run_id) AS last_run FROM ({accepted_rows_sql(SALES)}) GROUP BY ALL) USING (order_id)
)
SELECT pipeline_run_id, count(*) AS raw_rows, {_ROWS_PER_OUTCOME},
    sum(if(fate = 'reported', sale_amount_num, 0)) AS reported_amount
FROM fates GROUP BY pipeline_run_id
"""

DROPPED_ROWS = union_all_by_name(
    [
        f"""SELECT '{source.name}' AS source_name, pipeline_run_id, {source.key} AS record_id,
            {_listed(conditions)} AS failed_columns, source_file_name
        FROM ({validated_rows_sql(source)}) WHERE len(faults) = 0 AND failed_columns <> ''"""
        for source, conditions in INCOMPLETE_CONDITIONS.items()
    ]
)

_MISSING = {
    master.name[
        :-1
    ]: f"{master.key} NOT IN (SELECT {master.key} FROM {master.history_table})"
    for master in MASTERS
}

ORPHANS = f"""
SELECT * FROM (
    SELECT order_id, customer_id, product_id, store_id, sale_date, sale_amount, {_listed(_MISSING)} AS missing,
        {_MASTERS_EXIST_AFTER_MERGE} AS recoverable
    FROM sales_history WHERE {REPORTABLE}
) WHERE missing <> ''
"""

DUPLICATE_ORDERS = f"""
SELECT order_id, count(*) AS copies, count(DISTINCT pipeline_run_id) AS runs, count(DISTINCT content) AS versions,
    CASE WHEN versions = 1 THEN 'RESENT' WHEN bool_or(conflicts) THEN 'CONFLICT' ELSE 'CORRECTED' END AS kind,
    min(load_timestamp) AS first_loaded_at, max(load_timestamp) AS last_loaded_at
FROM (
    SELECT *, [{", ".join(ORDER_PAYLOAD_COLUMNS)}] AS content,
        pipeline_run_id IS NOT NULL
            AND dense_rank() OVER (PARTITION BY order_id, pipeline_run_id ORDER BY content) > 1 AS conflicts
    FROM sales_raw WHERE NOT {is_blank_sql("order_id")}
)
GROUP BY order_id HAVING copies > 1
"""

ARRIVAL_LAG = f"""
WITH first_arrivals AS (
    SELECT first({utc_day("load_timestamp")} - sold_on ORDER BY load_timestamp, sold_on) AS lag_days
    FROM (SELECT *, {parsed("sale_date")} AS sold_on FROM sales_raw) ANTI JOIN sales_history USING (order_id)
    WHERE NOT {is_blank_sql("order_id")} AND load_timestamp IS NOT NULL AND sold_on IS NOT NULL
    GROUP BY order_id
)
SELECT DISTINCT lag_days, count(*) OVER (PARTITION BY lag_days) AS order_count,
    cume_dist() OVER (ORDER BY lag_days) AS cumulative_share
FROM first_arrivals
"""

LATE_MASTERS = union_all_by_name(
    [
        f"""SELECT '{master.name}' AS source_name, {master.key} AS master_id, count(*) AS early_rows,
            min(pipeline_run_id) AS first_sales_run,
            (SELECT min(m.pipeline_run_id) FROM {master.raw_table} m WHERE m.{master.key} = sale.{master.key})
                AS first_master_run
        FROM sales_raw sale
        WHERE pipeline_run_id IS NOT NULL AND NOT {is_blank_sql(master.key)} AND NOT EXISTS (
            FROM {master.raw_table} m WHERE m.{master.key} = sale.{master.key}
                AND (m.pipeline_run_id IS NULL OR m.pipeline_run_id <= sale.pipeline_run_id)
        )
        GROUP BY {master.key}"""
        for master in MASTERS
    ]
)

_ATTRIBUTES = ", ".join(CUSTOMER.attributes)

CUSTOMER_VERSIONS = f"""
WITH starts AS (
    SELECT * FROM (FROM customers_history UNION ALL BY NAME {accepted_rows_sql(CUSTOMERS)})
    QUALIFY row({_ATTRIBUTES}) IS DISTINCT FROM
        lag(row({_ATTRIBUTES})) OVER (PARTITION BY customer_id ORDER BY pipeline_run_id NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_order AS version, {_ATTRIBUTES}, pipeline_run_id AS valid_from_run,
    lead(pipeline_run_id) OVER in_order AS valid_to_run, valid_to_run IS NULL AS is_current
FROM starts WINDOW in_order AS (PARTITION BY customer_id ORDER BY pipeline_run_id NULLS FIRST)
"""

_DIFFERENCES = {
    column: f"sent.{column} IS DISTINCT FROM kept.{column}"
    for column in CUSTOMER.attributes
}

FULL_LOAD_DIFFERENCES = f"""
WITH sent AS (
    SELECT * REPLACE (created_date_dt AS created_date) FROM ({validated_rows_sql(CUSTOMERS)})
    WHERE NOT {is_blank_sql("customer_id")} AND duplicate_rank = 1 AND {code("load_type")} = 'FULL'
    QUALIFY pipeline_run_id = max(pipeline_run_id) OVER ()
)
SELECT customer_id,
    CASE WHEN kept.customer_id IS NULL THEN 'NEW' WHEN sent.customer_id IS NULL THEN 'GONE' ELSE 'CHANGED' END
        AS change_type,
    if(change_type = 'CHANGED', {_listed(_DIFFERENCES)}, NULL) AS changed_columns
FROM sent FULL JOIN customers_history kept USING (customer_id)
WHERE changed_columns IS DISTINCT FROM ''
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE people AS (
    SELECT * FROM (SELECT customer_id, email FROM customers_history UNION SELECT customer_id, email FROM customers_raw)
    WHERE NOT {is_blank_sql("customer_id")}
),
uses AS (SELECT DISTINCT customer_id, lower({trim_sql("email")}) AS address FROM people WHERE {is_email_sql("email")}),
labels(customer_id, cluster_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM people
    UNION ALL
    SELECT customer_id, min(offered)
    FROM (SELECT address, min(cluster_id) AS offered FROM labels JOIN uses USING (customer_id) GROUP BY address)
    JOIN uses USING (address) JOIN recurring.labels USING (customer_id)
    WHERE offered < cluster_id GROUP BY customer_id
)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
"""

SALES_OFF_LIST_PRICE = f"""
WITH points AS (
    SELECT product_id, load_timestamp AS price_loaded_at, max(price) AS list_price
    FROM (
        SELECT product_id, load_timestamp, price FROM products_history
        UNION ALL SELECT product_id, load_timestamp, {parsed("price")} FROM products_raw
    )
    WHERE NOT {is_blank_sql("product_id")} AND load_timestamp IS NOT NULL AND price > 0 GROUP BY ALL
),
sales AS (
    SELECT pipeline_run_id, order_id, product_id, {parsed("sale_date")} AS sale_date,
        {parsed("unit_price")} AS unit_price
    FROM sales_raw
)
SELECT sales.*, list_price, price_loaded_at, unit_price / list_price AS price_ratio
FROM sales ASOF JOIN points
    ON sales.product_id = points.product_id AND epoch_us(sale_date + 1) > epoch_us(price_loaded_at)
WHERE unit_price <> list_price
"""

AMOUNT_MISMATCHES = f"""
SELECT store_id, sale_date, count(*) AS order_count, count(*) - count(difference) AS unchecked_orders,
    {count_where("abs(difference) > 0.01")} AS mismatched_orders,
    sum(if(abs(difference) > 0.01, difference, 0)) AS net_difference
FROM (SELECT *, sale_amount - quantity * unit_price + discount_amount - tax_amount AS difference FROM sales_history)
GROUP BY store_id, sale_date
"""

PENDING_RESTATEMENTS = f"""
SELECT sale_date, count(earlier.order_id) AS orders_before, count(*) - count(earlier.order_id) AS orders_added,
    count(*) - count(later.order_id) AS orders_removed,
    {count_where("earlier.order_id = later.order_id AND earlier.sale_amount IS DISTINCT FROM later.sale_amount")}
        AS orders_repriced,
    sum(earlier.sale_amount) AS amount_before, sum(later.sale_amount) AS amount_after
FROM sales_history earlier FULL JOIN ({merged_history_sql(SALES)}) later USING (order_id, sale_date)
WHERE sale_date IS NOT NULL
GROUP BY sale_date HAVING orders_before > 0 AND orders_added + orders_removed + orders_repriced > 0
"""

_ARRIVALS = ", ".join(f"""{master.name}_since AS MATERIALIZED (
        SELECT {master.key} AS id, 0 AS since FROM {master.history_table}
        UNION ALL SELECT {master.key}, number FROM ({accepted_rows_sql(master)}) JOIN loads ON name = pipeline_run_id
    )""" for master in MASTERS)
_ABSENT = {
    master.key.removesuffix(
        "_id"
    ): f"NOT EXISTS (FROM {master.name}_since WHERE id = {master.key} AND since <= number)"
    for master in MASTERS
}

# Reconstruct each order's state in history as of every load.
WAITING_SALES = f"""
WITH loads AS MATERIALIZED (
    SELECT 'INITIAL' AS name, 0 AS number
    UNION ALL SELECT pipeline_run_id, row_number() OVER (ORDER BY pipeline_run_id) FROM ({GATE_DECISIONS}) WHERE passed
), {_ARRIVALS},
versions AS (
    SELECT *, 0 AS since FROM sales_history
    UNION ALL BY NAME
    SELECT sale.*, number AS since FROM ({accepted_rows_sql(SALES)}) AS sale JOIN loads ON name = pipeline_run_id
),
states AS MATERIALIZED (
    SELECT order_id, customer_id, product_id, store_id, sale_date, sale_amount, quantity, name, number
    FROM versions JOIN loads ON since <= number QUALIFY since = max(since) OVER (PARTITION BY order_id, number)
),
offered AS MATERIALIZED (SELECT *, {_listed(_ABSENT)} AS missing FROM states WHERE {REPORTABLE}),
facts AS (
    SELECT order_id, min(number) AS taken, arg_min(name, number) AS fact_load FROM offered WHERE missing = '' GROUP BY 1
)
SELECT order_id, customer_id, product_id, store_id, sale_date, sale_amount, missing, name AS first_waiting_load,
    count(*) OVER (PARTITION BY order_id) AS loads_waited, fact_load
FROM offered LEFT JOIN facts USING (order_id) WHERE taken IS NULL OR number < taken
QUALIFY number = min(number) OVER (PARTITION BY order_id)
"""
