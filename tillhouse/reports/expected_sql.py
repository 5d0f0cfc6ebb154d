"""Independent DuckDB SQL definitions of the expected report results, excluding surrogate keys."""

from tillhouse.functions.expected_sql import (
    NOW,
    trim_sql,
    is_blank_sql,
    round_to_cents,
    mean_cents,
    union_all_by_name,
)
from tillhouse.star.expected_sql import FACTS

_AUDIT_TIMESTAMPS = f"{NOW} AS reporting_created_at, {NOW} AS reporting_updated_at"

SALES_DETAIL = f"""
SELECT * EXCLUDE (load_type, history_created_at, history_updated_at), {_AUDIT_TIMESTAMPS}
FROM ({FACTS})
JOIN (SELECT customer_id, customer_name, email, city AS customer_city, state AS customer_state FROM customers_history)
    USING (customer_id)
JOIN (
    SELECT product_id, product_name, category AS product_category, brand AS product_brand, price AS product_price
    FROM products_history
) USING (product_id)
JOIN (SELECT store_id, store_name, city AS store_city, state AS store_state, region AS store_region FROM stores_history)
    USING (store_id)
"""

SUMMARY_MEASURES = {
    "total_orders": "count(DISTINCT order_id)",
    "total_customers": "count(DISTINCT customer_id)",
    "total_products": "count(DISTINCT product_id)",
    "total_stores": "count(DISTINCT store_id)",
    "total_quantity_sold": "sum(quantity)::BIGINT",
    "total_sales_amount": round_to_cents("sum(sale_amount)"),
    "total_discount_amount": round_to_cents("sum(discount_amount)"),
    "total_tax_amount": round_to_cents("sum(tax_amount)"),
    "avg_order_value": mean_cents("sale_amount"),
    "sales_per_order": mean_cents("sale_amount"),
}
_SALES_TOTALS = {
    "total_orders": "count(*)",
    "total_quantity_sold": "sum(quantity)::BIGINT",
    "total_sales_amount": "sum(sale_amount)",
}
_ALL_TOTALS = {
    **_SALES_TOTALS,
    "total_discount_amount": "sum(discount_amount)",
    "total_tax_amount": "sum(tax_amount)",
}
_STORE_COLUMNS = "store_id, store_name, store_city, store_state, store_region"


def build_aggregate_sql(
    group_columns: str, measures: dict[str, str], source_sql: str = SALES_DETAIL
) -> str:
    agg_exprs = ", ".join(f"{measure} AS {name}" for name, measure in measures.items())
    return f"SELECT {group_columns}, {agg_exprs} FROM ({source_sql}) GROUP BY ALL"


DAILY_SUMMARY = build_aggregate_sql("sale_date", SUMMARY_MEASURES)
STATE_SUMMARY = build_aggregate_sql("customer_state", SUMMARY_MEASURES)
CATEGORY_SUMMARY = build_aggregate_sql("product_category", SUMMARY_MEASURES)
PAYMENT_SUMMARY = build_aggregate_sql("payment_method", SUMMARY_MEASURES)
STORE_SUMMARY = f"SELECT * EXCLUDE total_stores FROM ({build_aggregate_sql(_STORE_COLUMNS, SUMMARY_MEASURES)})"

DAILY_TOTALS = build_aggregate_sql("sale_date", _ALL_TOTALS)
DAILY_PRODUCT_TOTALS = build_aggregate_sql(
    "sale_date, product_id, product_name, product_category AS category, product_brand AS brand",
    _ALL_TOTALS,
)
DAILY_STORE_TOTALS = build_aggregate_sql(f"sale_date, {_STORE_COLUMNS}", _ALL_TOTALS)
DAILY_CUSTOMER_TOTALS = build_aggregate_sql("sale_date, customer_id", _SALES_TOTALS)

SECURE_PAYMENT_SUMMARY = f"""
SELECT sale_date, payment_method, total_orders, total_quantity_sold AS total_quantity, total_sales_amount,
    avg_order_value AS average_order_value
FROM ({build_aggregate_sql("sale_date, payment_method", SUMMARY_MEASURES)})
"""

SECURE_CHANNEL_SUMMARY = f"""
SELECT sale_date, sale_channel, payment_method, total_orders, total_quantity_sold, total_sales_amount
FROM ({build_aggregate_sql("sale_date, sale_channel, payment_method", SUMMARY_MEASURES)})
"""

_MASKED_COLUMNS = f"""if({is_blank_sql("customer_name")}, NULL, customer_name[1] || '***') AS masked_customer_name,
    CASE WHEN email LIKE '_%@%' THEN email[1] || '***@' || string_split(email, '@')[-1]
        WHEN email NOT LIKE '@%' THEN 'INVALID_EMAIL' ELSE email END AS masked_email"""

MASKED_CUSTOMERS = f"SELECT customer_id, {_MASKED_COLUMNS}, city, state, created_date, {_AUDIT_TIMESTAMPS} FROM customers_history"

_QUASI_IDENTIFIERS = [
    "state",
    "city",
    "masked_customer_name",
    "masked_email",
    "created_date",
]

MASKED_CUSTOMER_EXPOSURE = union_all_by_name(
    [
        f"""SELECT '{"|".join(_QUASI_IDENTIFIERS[:prefix_length])}' AS known_traits, sum(crowd)::BIGINT AS total_customers,
            count(*) AS crowds, sum(if(crowd < 5, crowd, 0))::BIGINT AS exposed_customers,
            count(*) FILTER (WHERE crowd = 1) AS unique_customers
        FROM (SELECT count(*) AS crowd FROM ({MASKED_CUSTOMERS}) GROUP BY {", ".join(_QUASI_IDENTIFIERS[:prefix_length])})"""
        for prefix_length in range(1, len(_QUASI_IDENTIFIERS) + 1)
    ]
)

SECURE_SALES_DETAIL = f"""
SELECT * EXCLUDE (coupon_code, sale_channel, customer_name, email, product_price), {_MASKED_COLUMNS} FROM ({SALES_DETAIL})
"""

REGIONAL_SALES = f"SELECT * REPLACE (upper({trim_sql('store_region')}) AS store_region) FROM ({SALES_DETAIL})"

_HIERARCHY = ["store_region", "store_state", "store_id"]
_LEVELS = union_all_by_name(
    [
        f"""SELECT '{level}' AS level, {"".join(f"{column}, " for column in _HIERARCHY[:depth])}
            [{", ".join(["'chain'", *_HIERARCHY[:depth]])}] AS path, count(*) AS total_orders,
            count(DISTINCT customer_id) AS total_customers, sum(sale_amount) AS total_sales_amount
        FROM sales GROUP BY ALL HAVING count(*) > 0"""
        for depth, level in enumerate(["ALL", "REGION", "STATE", "STORE"])
    ]
)

STORE_HIERARCHY = f"""
WITH sales AS ({REGIONAL_SALES}), levels AS ({_LEVELS})
SELECT own.* EXCLUDE path, own.total_sales_amount / parent.total_sales_amount AS share_of_parent
FROM levels own LEFT JOIN levels parent ON parent.path IS NOT DISTINCT FROM array_pop_back(own.path)
"""

TOP_PRODUCTS = f"""
SELECT sale_month, product_category, row_number() OVER (category ORDER BY amount DESC, product_id) AS sales_rank,
    product_id, total_orders, amount AS total_sales_amount, amount / sum(amount) OVER category AS category_share
FROM (
    SELECT date_trunc('month', sale_date)::DATE AS sale_month, product_category, product_id, count(*) AS total_orders,
        sum(sale_amount) AS amount
    FROM ({SALES_DETAIL}) GROUP BY ALL
)
WINDOW category AS (PARTITION BY sale_month, product_category)
QUALIFY sales_rank <= 10
"""


def _amount_between(start_date: str, end_date: str) -> str:
    return f"coalesce(sum(amount) FILTER (WHERE sold_on BETWEEN {start_date} AND {end_date}), 0)"


ROLLING_STORE_SALES = f"""
WITH sold AS (SELECT store_id, sale_date AS sold_on, sum(sale_amount) AS amount FROM ({FACTS}) GROUP BY ALL),
calendar AS (
    SELECT store_id, unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold GROUP BY store_id
)
SELECT store_id, sale_date, {_amount_between("sale_date", "sale_date")} AS day_amount,
    {_amount_between("sale_date - 6", "sale_date")} AS week_amount,
    {_amount_between("sale_date - 13", "sale_date - 7")} AS previous_week_amount,
    {_amount_between("date_trunc('month', sale_date)", "sale_date")} AS month_to_date_amount,
    (week_amount - previous_week_amount) / nullif(previous_week_amount, 0) AS week_growth
FROM calendar JOIN sold USING (store_id) GROUP BY store_id, sale_date
"""

CUSTOMER_ACTIVITY = f"""
SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date) AS recency_days, count(*) AS frequency,
    sum(sale_amount) AS monetary
FROM ({FACTS}) GROUP BY customer_id
"""

RFM_SCORES = f"""
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM ({CUSTOMER_ACTIVITY})
"""

COHORT_RETENTION = f"""
WITH facts AS ({FACTS}),
cohorts AS (SELECT customer_id, date_trunc('week', min(sale_date))::DATE AS cohort_week FROM facts GROUP BY ALL),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, (sale_date - cohort_week) // 7 AS week_offset, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
    sum(sale_amount) AS total_sales_amount
FROM facts JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_offset, cohort_size
"""
