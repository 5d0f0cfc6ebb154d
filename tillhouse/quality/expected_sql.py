"""Expected results of the data quality queries, implemented independently in DuckDB SQL."""

from tillhouse.functions.expected_sql import (
    NOW,
    TODAY,
    trim_sql,
    is_blank_sql,
    code,
    count_where,
    parsed,
    percent,
    union_all_by_name,
    is_email_sql,
)
from tillhouse.registry import CUSTOMERS, PRODUCTS, SALES, SOURCES, STORES, Source

_MASTER_FAILURE_CONDITIONS = {
    "INVALID_CREATED_DATE": "created_date_dt IS NULL",
    "FUTURE_CREATED_DATE": f"created_date_dt > {TODAY}",
    "NULL_OR_BLANK_LOAD_TYPE": is_blank_sql("load_type"),
    "INVALID_LOAD_TYPE": f"{code('load_type')} NOT IN ('', 'FULL', 'DELTA')",
    "NULL_SOURCE_FILE_NAME": is_blank_sql("source_file_name"),
    "NULL_BATCH_ID": is_blank_sql("batch_id"),
    "NULL_LOAD_TIMESTAMP": "load_timestamp IS NULL",
}


def _foreign_key_violation_sql(master: Source) -> str:
    return (
        f"({master.key} IN (SELECT {master.key} FROM {master.raw_table})) IS NOT TRUE"
    )


FAILURE_CONDITIONS = {
    CUSTOMERS: {
        "NULL_OR_BLANK_CUSTOMER_ID": is_blank_sql("customer_id"),
        "DUPLICATE_CUSTOMER_ID": "duplicate_rank > 1",
        "NULL_OR_BLANK_CUSTOMER_NAME": is_blank_sql("customer_name"),
        "NULL_OR_BLANK_EMAIL": is_blank_sql("email"),
        "INVALID_EMAIL_FORMAT": f"NOT ({is_blank_sql('email')} OR {is_email_sql('email')})",
        "NULL_OR_BLANK_CITY": is_blank_sql("city"),
        "NULL_OR_BLANK_STATE": is_blank_sql("state"),
        **_MASTER_FAILURE_CONDITIONS,
    },
    PRODUCTS: {
        "NULL_OR_BLANK_PRODUCT_ID": is_blank_sql("product_id"),
        "DUPLICATE_PRODUCT_ID": "duplicate_rank > 1",
        "NULL_OR_BLANK_PRODUCT_NAME": is_blank_sql("product_name"),
        "NULL_OR_BLANK_CATEGORY": is_blank_sql("category"),
        "NULL_OR_BLANK_BRAND": is_blank_sql("brand"),
        "INVALID_PRICE": "price_num IS NULL",
        "PRICE_LESS_THAN_EQUAL_ZERO": "price_num <= 0",
        **_MASTER_FAILURE_CONDITIONS,
    },
    STORES: {
        "NULL_OR_BLANK_STORE_ID": is_blank_sql("store_id"),
        "DUPLICATE_STORE_ID": "duplicate_rank > 1",
        "NULL_OR_BLANK_STORE_NAME": is_blank_sql("store_name"),
        "INVALID_REGION": f"{code('region')} NOT IN ('NORTH', 'SOUTH', 'EAST', 'WEST')",
        "FUTURE_CREATED_DATE": f"(created_date_dt <= {TODAY}) IS NOT TRUE",
    },
    SALES: {
        "INVALID_ORDER_ID": is_blank_sql("order_id"),
        "DUPLICATE_ORDER_ID": "duplicate_rank > 1",
        "INVALID_QUANTITY": "(quantity_int > 0) IS NOT TRUE",
        "INVALID_SALE_AMOUNT": "(sale_amount_num > 0) IS NOT TRUE",
        "INVALID_SALE_DATE": f"(sale_date_dt <= {TODAY}) IS NOT TRUE",
        "INVALID_PAYMENT_METHOD": f"{code('payment_method')} NOT IN ('UPI', 'CARD', 'CASH', 'NETBANKING')",
        "INVALID_CUSTOMER_FK": f"{is_blank_sql('customer_id')} OR {_foreign_key_violation_sql(CUSTOMERS)}",
        "INVALID_PRODUCT_FK": f"{is_blank_sql('product_id')} OR {_foreign_key_violation_sql(PRODUCTS)}",
        "INVALID_STORE_FK": f"{is_blank_sql('store_id')} OR {_foreign_key_violation_sql(STORES)}",
    },
}

_PARSED_NAMES = {
    "created_date": "created_date_dt",
    "price": "price_num",
    "quantity": "quantity_int",
    "sale_amount": "sale_amount_num",
    "sale_date": "sale_date_dt",
}


def rule_evaluation_sql(source: Source) -> str:
    """Build SQL adding the duplicate rank, parsed columns and ``faults`` list to all raw rows, even without a run ID."""
    tiebreakers = ", ".join(
        f"{column} NULLS LAST" for column in (*source.columns[1:], "batch_id")
    )
    parsed_columns = ", ".join(
        f"{parsed(raw)} AS {name}"
        for raw, name in _PARSED_NAMES.items()
        if raw in source.columns
    )
    failure_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{rule}' END"
        for rule, condition in FAILURE_CONDITIONS[source].items()
    )
    return f"""
    SELECT *, [fault FOR fault IN [{failure_exprs}] IF fault IS NOT NULL] AS faults
    FROM (
        SELECT *, {parsed_columns}, row_number() OVER (
            PARTITION BY pipeline_run_id, {source.key}
            ORDER BY load_timestamp DESC NULLS LAST, source_file_name DESC NULLS LAST, {tiebreakers}
        ) AS duplicate_rank
        FROM {source.raw_table}
    )"""


def validated_rows_sql(source: Source) -> str:
    """Build SQL for validated rows that have a run ID, with failed rule codes as pipe-delimited strings."""
    return f"""
    SELECT *, array_to_string(faults, '|') AS quarantine_reason,
        if(len(faults) = 0, '', array_to_string(faults, '|') || '|') AS dq_reason
    FROM ({rule_evaluation_sql(source)}) WHERE pipeline_run_id IS NOT NULL"""


def _validation_output_sql(source: Source, columns: str) -> str:
    return f"""
    SELECT pipeline_run_id, {source.key}, duplicate_rank, {columns},
        source_file_name, batch_id, load_timestamp, dq_reason
    FROM ({validated_rows_sql(source)})"""


VALIDATED_CUSTOMERS = _validation_output_sql(
    CUSTOMERS,
    "customer_name, email, city, state, created_date, created_date_dt, load_type",
)
VALIDATED_PRODUCTS = _validation_output_sql(
    PRODUCTS,
    "product_name, category, brand, price, price_num, created_date, created_date_dt, load_type",
)
VALIDATED_STORES = _validation_output_sql(
    STORES, "store_name, city, state, region, created_date, created_date_dt, load_type"
)
VALIDATED_SALES = _validation_output_sql(
    SALES,
    "customer_id, product_id, store_id, quantity_int, sale_amount_num, sale_date_dt, payment_method",
)

QUARANTINED_SALES = f"""
SELECT pipeline_run_id, order_id AS sale_id, customer_id, product_id, store_id, {parsed("quantity")} AS quantity,
    {parsed("sale_amount")} AS sale_amount, sale_date_dt AS sale_date, quarantine_reason, 'sales_raw' AS source_table,
    sale_date_dt AS load_date, source_file_name, batch_id, load_timestamp, {NOW} AS quarantined_at
FROM ({validated_rows_sql(SALES)}) WHERE len(faults) > 0
"""

_VALIDATED_MASTERS = union_all_by_name(
    [
        f"""SELECT *, '{master.raw_table}' AS source_table, {master.key} AS record_id,
            {master.mandatory[1]} AS record_name FROM ({validated_rows_sql(master)})"""
        for master in (CUSTOMERS, PRODUCTS, STORES)
    ]
)

QUARANTINED_MASTERS = f"""
SELECT source_table, pipeline_run_id, record_id, record_name, email, city,
    if(source_table = 'stores_raw', state, NULL) AS state, category, price_num AS price,
    quarantine_reason, created_date_dt AS load_date, {NOW} AS quarantined_at
FROM ({_VALIDATED_MASTERS}) WHERE len(faults) > 0
"""

_ROW_RESULTS = union_all_by_name(
    [
        f"SELECT pipeline_run_id, '{source.name}' AS source_name, source_file_name, faults FROM ({validated_rows_sql(source)})"
        for source in SOURCES
    ]
)

REASON_COUNTS = f"""
SELECT pipeline_run_id, source_name, reason, count(*) AS failed_records,
    {count_where("len(faults) = 1")} AS only_reason_records,
    row_number() OVER (PARTITION BY pipeline_run_id, source_name ORDER BY count(*) DESC, reason) AS reason_rank
FROM (SELECT *, unnest(faults) AS reason FROM ({_ROW_RESULTS}))
GROUP BY pipeline_run_id, source_name, reason
"""

_AUDIT_CHECKS = (
    (
        "DUPLICATE_ORDER_ID",
        "DUPLICATE_CHECK",
        "order_id",
        "count(*) - count(DISTINCT [order_id])",
    ),
    (
        "INVALID_QUANTITY",
        "BUSINESS_RULE_CHECK",
        "quantity",
        count_where(f"({parsed('quantity')} > 0) IS NOT TRUE"),
    ),
    (
        "INVALID_SALE_AMOUNT",
        "BUSINESS_RULE_CHECK",
        "sale_amount",
        count_where(f"({parsed('sale_amount')} > 0) IS NOT TRUE"),
    ),
    (
        "INVALID_CUSTOMER_FK",
        "FK_CHECK",
        "customer_id",
        count_where(_foreign_key_violation_sql(CUSTOMERS)),
    ),
    (
        "INVALID_PRODUCT_FK",
        "FK_CHECK",
        "product_id",
        count_where(_foreign_key_violation_sql(PRODUCTS)),
    ),
    (
        "INVALID_STORE_FK",
        "FK_CHECK",
        "store_id",
        count_where(_foreign_key_violation_sql(STORES)),
    ),
)

FULL_SALES_AUDIT = union_all_by_name(
    [
        f"""SELECT '{check_name}' AS check_name, '{check_type}' AS check_type, '{column}' AS column_name,
            CASE {failed_count} WHEN 0 THEN 'PASSED' ELSE 'FAILED' END AS status, {failed_count} AS failed_record_count,
            count(*) AS total_record_count FROM sales_raw"""
        for check_name, check_type, column, failed_count in _AUDIT_CHECKS
    ]
)

CHECK_DASHBOARD = f"""
WITH verdicts AS (SELECT * FROM ({_ROW_RESULTS}) WHERE source_name IN ('customers', 'products')),
batches AS (SELECT DISTINCT pipeline_run_id, unnest(['customers', 'products']) AS source_name FROM verdicts),
broken AS (SELECT DISTINCT pipeline_run_id, source_name, unnest(faults) AS fault FROM verdicts)
SELECT pipeline_run_id AS run_id, source_name || '_raw' AS table_name, 14::BIGINT AS total_checks,
    14 - count(fault) AS passed_checks, count(fault) AS failed_checks, 0::BIGINT AS warning_checks,
    CASE count(fault) WHEN 0 THEN 'PASSED' ELSE 'FAILED' END AS overall_status,
    row_number() OVER (ORDER BY pipeline_run_id DESC, source_name) AS list_position
FROM batches LEFT JOIN broken USING (pipeline_run_id, source_name)
GROUP BY pipeline_run_id, source_name
"""

_BATCHES = f"""
WITH verdicts AS ({_ROW_RESULTS})
SELECT pipeline_run_id, source_name, coalesce(max(source_file_name), 'NO_FILE_FOR_RUN') AS source_file_name,
    count(faults) AS total_records, {count_where("len(faults) > 0")} AS invalid_records,
    flatten(list(faults)) AS all_faults
FROM (SELECT DISTINCT pipeline_run_id, unnest({[source.name for source in SOURCES]}) AS source_name FROM verdicts)
LEFT JOIN verdicts USING (pipeline_run_id, source_name)
GROUP BY pipeline_run_id, source_name
"""


def rule_results_sql(thresholds: str) -> str:
    """Build SQL that evaluates each rule against ``thresholds``, a table name or subquery."""
    return f"""
    SELECT pipeline_run_id, source_name, rule_name, source_file_name, severity, total_records,
        len([fault FOR fault IN all_faults IF fault = rule_name]) AS failed_records,
        {percent("failed_records", "total_records")} AS failed_percentage,
        warning_percentage, failure_percentage, max_failed_records,
        if(
            total_records > 0 AND failed_percentage <= failure_percentage
                AND failed_records <= coalesce(max_failed_records, failed_records),
            if(failed_percentage <= warning_percentage, 'PASS', 'PASS_WITH_QUARANTINE'),
            'FAIL'
        ) AS dq_status
    FROM ({_BATCHES}) JOIN {thresholds} USING (source_name) WHERE active_flag"""


RULE_RESULTS = rule_results_sql("dq_rule_thresholds")

BATCH_SUMMARY = f"""
SELECT pipeline_run_id, source_name, source_file_name, total_records, total_records - invalid_records AS valid_records,
    invalid_records, {percent("invalid_records", "total_records")} AS invalid_percentage,
    {count_where("dq_status = 'PASS'")} AS passed_rule_count,
    {count_where("dq_status = 'PASS_WITH_QUARANTINE'")} AS warning_rule_count,
    {count_where("dq_status = 'FAIL'")} AS failed_rule_count,
    if(total_records > 0 AND failed_rule_count = 0, coalesce(max(dq_status), 'PASS'), 'FAIL') AS batch_status
FROM ({_BATCHES})
LEFT JOIN (SELECT pipeline_run_id, source_name, dq_status FROM ({RULE_RESULTS})) USING (pipeline_run_id, source_name)
GROUP BY pipeline_run_id, source_name, source_file_name, total_records, invalid_records
"""


def _sources_where(condition: str) -> str:
    return f"coalesce(string_agg(source_name, ',' ORDER BY source_name) FILTER (WHERE {condition}), '')"


GATE_DECISIONS = f"""
SELECT pipeline_run_id, bool_and(batch_status <> 'FAIL') AS passed,
    {_sources_where("batch_status = 'FAIL'")} AS failed_sources,
    {_sources_where("batch_status = 'PASS_WITH_QUARANTINE'")} AS warning_sources,
    {_sources_where("total_records = 0")} AS empty_sources,
    sum(total_records)::BIGINT AS total_records, sum(invalid_records)::BIGINT AS invalid_records
FROM ({BATCH_SUMMARY}) GROUP BY pipeline_run_id
"""

FAILURE_TREND = f"""
SELECT source_name, pipeline_run_id, total_records, invalid_records, invalid_records / total_records AS invalid_share,
    sum(invalid_records) OVER recent / sum(total_records) OVER recent AS baseline_share,
    (invalid_records * sum(total_records) OVER recent > 2 * total_records * sum(invalid_records) OVER recent)
        IS TRUE AS spike
FROM ({_BATCHES}) WHERE total_records > 0
WINDOW recent AS (PARTITION BY source_name ORDER BY pipeline_run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

COLUMN_PROFILE = union_all_by_name(
    [
        f"""SELECT '{source.raw_table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count(cell) AS null_count, {count_where(f"{trim_sql('cell')} = ''")} AS blank_count,
            {count_where(f"{trim_sql('cell')} NOT IN ('', cell)")} AS padded_count, count(DISTINCT cell) AS distinct_count,
            max(length(cell)) AS max_length, first(cell ORDER BY frequency DESC, cell) AS top_value,
            coalesce(max(frequency), 0) AS top_count
        FROM (
            SELECT {column} AS cell, count({column}) OVER (PARTITION BY {column}) AS frequency FROM {source.raw_table}
        )"""
        for source in SOURCES
        for column in source.columns
    ]
)

SITE_SCORECARD = f"""
WITH sited AS (
    SELECT *, regexp_extract(regexp_replace(source_file_name, '^/*(incoming/)?', ''), '^([^/]*)/', 1) AS site
    FROM ({_ROW_RESULTS})
),
broken AS (SELECT site, source_name, rule, count(*) AS n FROM sited, unnest(faults) AS codes(rule) GROUP BY ALL)
SELECT site, source_name, max(pipeline_run_id) AS last_run, count(*) AS total_records,
    count(faults[1]) AS invalid_records, count(faults[1]) / count(*) AS invalid_share,
    (SELECT first(rule ORDER BY n DESC, rule) FROM broken
     WHERE broken.site IS NOT DISTINCT FROM sited.site AND broken.source_name = sited.source_name) AS top_reason
FROM sited GROUP BY site, source_name
"""

QUARANTINE_RECOVERY = union_all_by_name(
    [
        f"""WITH latest AS (FROM ({validated_rows_sql(source)}) WHERE duplicate_rank = 1 AND NOT {is_blank_sql(source.key)}),
        failed AS (
            SELECT {source.key}, max(pipeline_run_id) AS last_failed_run,
                arg_max(quarantine_reason, pipeline_run_id) AS quarantine_reason,
                {source.key} IN (SELECT {source.key} FROM {source.history_table}) AS in_history
            FROM latest WHERE len(faults) > 0 GROUP BY {source.key}
        ),
        valid AS (SELECT {source.key}, pipeline_run_id AS run FROM latest WHERE len(faults) = 0)
        SELECT '{source.name}' AS source_name, {source.key} AS record_id, last_failed_run, quarantine_reason,
            min(run) FILTER (WHERE run > last_failed_run) AS repaired_in_run,
            CASE WHEN max(run) > last_failed_run THEN 'REPAIRED'
                WHEN count(run) > 0 OR bool_or(in_history) THEN 'STALE' ELSE 'MISSING' END AS state
        FROM failed LEFT JOIN valid USING ({source.key}) GROUP BY record_id, last_failed_run, quarantine_reason"""
        for source in SOURCES
    ]
)

FOREIGN_KEY_REPAIRS = union_all_by_name(
    [f"""SELECT '{master.key}' AS column_name, key_value, count(*) AS sales_rows,
            (SELECT min({master.key}) FROM {master.raw_table} WHERE {master.key} = {code("key_value")}) AS suggested_id
        FROM (SELECT {master.key} AS key_value FROM sales_raw WHERE NOT {is_blank_sql(master.key)} AND {_foreign_key_violation_sql(master)})
        GROUP BY key_value""" for master in (CUSTOMERS, PRODUCTS, STORES)]
)

_RULES = ", ".join(
    f"('{source.name}', '{rule}')"
    for source, conditions in FAILURE_CONDITIONS.items()
    for rule in conditions
)

THRESHOLD_REVIEW = f"""
WITH rules(source_name, rule_name) AS (VALUES {_RULES}),
listed AS (
    SELECT *, if(active_flag, 'GRADED', 'INACTIVE') AS coverage
    FROM dq_rule_thresholds SEMI JOIN rules USING (source_name, rule_name)
    UNION ALL BY NAME
    SELECT *, 'NO_SUCH_RULE' AS coverage FROM dq_rule_thresholds ANTI JOIN rules USING (source_name, rule_name)
    UNION ALL BY NAME
    SELECT *, 'NO_THRESHOLD' AS coverage FROM rules ANTI JOIN dq_rule_thresholds USING (source_name, rule_name)
),
measured AS (
    SELECT *, coalesce(len([fault FOR fault IN all_faults IF fault = rule_name]), 0) AS failed,
        {percent("failed", "total_records")} AS share
    FROM listed LEFT JOIN (FROM ({_BATCHES}) WHERE total_records > 0) USING (source_name)
)
SELECT source_name, rule_name, coverage, sum(failed)::BIGINT AS failed_records,
    {count_where("failed > 0")} AS runs_with_failures, max(share) AS worst_percentage,
    {count_where("share > failure_percentage")} AS runs_over_percentage,
    {count_where("share <= failure_percentage AND failed > max_failed_records")} AS runs_over_row_limit
FROM measured GROUP BY source_name, rule_name, coverage
"""
