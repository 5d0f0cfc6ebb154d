"""Expected results of the star schema queries, implemented independently in DuckDB SQL.

Surrogate keys and record hashes are opaque, so they are excluded here and their properties are tested separately.
"""

from collections.abc import Callable, Sequence

from tillhouse.functions.expected_sql import (
    FIRST_LOAD,
    NOW,
    is_blank_sql,
    count_where,
    union_all_by_name,
)
from tillhouse.history.expected_sql import merged_history_sql
from tillhouse.registry import LINEAGE_COLUMNS, MASTERS, SALES, SOURCES, Source
from tillhouse.star.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT_ATTRIBUTES,
    PRODUCT,
    STORE,
    Dimension,
)

REPORTABLE = f"""least(coalesce(quantity, 0), coalesce(sale_amount, 0)) > 0 AND sale_date IS NOT NULL
    AND NOT ({" OR ".join(is_blank_sql(source.key) for source in SOURCES)})"""


def _build_facts_sql(get_history_sql: Callable[[Source], str]) -> str:
    foreign_key_filter = " AND ".join(
        f"{master.key} IN (SELECT {master.key} FROM {get_history_sql(master)})"
        for master in MASTERS
    )
    return f"SELECT * FROM {get_history_sql(SALES)} WHERE {REPORTABLE} AND {foreign_key_filter}"


FACTS = _build_facts_sql(lambda source: source.history_table)


def _build_upsert_sql(
    initial_sql: str, incoming_sql: str, key: str, attributes: Sequence[str]
) -> str:
    """Build SQL that selects, per key, the earliest row across both loads whose attributes match the latest row's."""
    attribute_struct = f"row({', '.join(attributes)})"
    return f"""
    SELECT {", ".join([key, *attributes, *LINEAGE_COLUMNS])}, reporting_created_at, loaded_at AS reporting_updated_at
    FROM (
        SELECT *, min(loaded_at) OVER (PARTITION BY {key}) AS reporting_created_at
        FROM (
            SELECT *, {FIRST_LOAD} AS loaded_at FROM {initial_sql}
            UNION ALL BY NAME SELECT *, {NOW} AS loaded_at FROM {incoming_sql}
        )
        QUALIFY {attribute_struct} IS NOT DISTINCT FROM first_value({attribute_struct}) OVER (PARTITION BY {key} ORDER BY loaded_at DESC)
    )
    QUALIFY loaded_at = min(loaded_at) OVER (PARTITION BY {key})"""


def build_upserted_dimension_sql(dimension: Dimension, run_filter: str = "TRUE") -> str:
    source = dimension.source
    return _build_upsert_sql(
        source.history_table,
        f"({merged_history_sql(source, run_filter)})",
        source.key,
        dimension.attributes,
    )


def build_upserted_facts_sql(run_filter: str = "TRUE") -> str:
    incoming_sql = _build_facts_sql(
        lambda source: f"({merged_history_sql(source, run_filter)})"
    )
    return _build_upsert_sql(
        f"({FACTS})", f"({incoming_sql})", "order_id", FACT_ATTRIBUTES
    )


UPSERTED_CUSTOMERS = build_upserted_dimension_sql(CUSTOMER)
UPSERTED_PRODUCTS = build_upserted_dimension_sql(PRODUCT)
UPSERTED_STORES = build_upserted_dimension_sql(STORE)
UPSERTED_FACTS = build_upserted_facts_sql()

REFRESHED_AGGREGATES = f"""
WITH facts AS ({UPSERTED_FACTS}),
written AS (SELECT order_id, sale_date FROM facts WHERE reporting_updated_at = {NOW}),
touched AS (
    SELECT sale_date FROM written UNION SELECT sale_date FROM ({FACTS}) WHERE order_id IN (SELECT order_id FROM written)
),
days AS (
    SELECT sale_date, [1, count(DISTINCT product_id), count(DISTINCT store_id), count(DISTINCT customer_id)] AS sizes,
        count(*) AS total_orders, sum(quantity)::BIGINT AS total_quantity_sold, sum(sale_amount) AS total_sales_amount
    FROM facts GROUP BY sale_date
)
SELECT unnest(['daily', 'product', 'store', 'customer']) AS aggregate_name, sale_date, unnest(sizes) AS group_count,
    total_orders, total_quantity_sold, total_sales_amount, sale_date IN (SELECT sale_date FROM touched) AS refreshed
FROM days
"""

_UPSERTED_TABLES = {
    **{dim.table: build_upserted_dimension_sql(dim) for dim in DIMENSIONS},
    "fact_sales": UPSERTED_FACTS,
}

CHANGES_SINCE_SNAPSHOTS = union_all_by_name(
    [
        f"""SELECT '{table}' AS source_table, '{table}_snap_20260407_220000' AS snapshot_name,
            TIMESTAMPTZ '2026-04-14 22:00:00+00' AS expires_at,
            {count_where(f"reporting_created_at < {NOW}")} AS snapshot_rows, count(*) AS live_rows,
            {count_where(f"reporting_created_at = {NOW}")} AS inserted_rows,
            {count_where("reporting_created_at < reporting_updated_at")} AS updated_rows,
            {count_where(f"reporting_updated_at < {NOW}")} AS unchanged_rows FROM ({table_sql})"""
        for table, table_sql in _UPSERTED_TABLES.items()
    ]
)

RECONCILED_ROW_COUNTS = union_all_by_name(
    [
        f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table_sql}) AS row_count, count(*) AS history_rows,
            count(*) - (SELECT count(*) FROM {table_sql}) AS missing_rows FROM {history_table}"""
        for table, table_sql, history_table in (
            *(
                (dim.table, dim.source.history_table, dim.source.history_table)
                for dim in DIMENSIONS
            ),
            ("fact_sales", f"({FACTS})", "sales_history"),
        )
    ]
)
