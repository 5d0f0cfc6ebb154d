"""Independent DuckDB reference SQL that defines the expected results of the history queries."""

from tillhouse.functions.expected_sql import (
    NOW,
    is_blank_sql,
    code,
    parsed,
    union_all_by_name,
)
from tillhouse.quality.expected_sql import validated_rows_sql
from tillhouse.registry import (
    CUSTOMERS,
    LINEAGE_COLUMNS,
    PRODUCTS,
    SALES,
    SOURCES,
    STORES,
    Source,
)

_MISSING_LINEAGE = {
    "load_type": f"{code('load_type')} NOT IN ('FULL', 'DELTA')",
    "source_file_name": is_blank_sql("source_file_name"),
    "batch_id": is_blank_sql("batch_id"),
    "load_timestamp": "load_timestamp IS NULL",
}

INCOMPLETE_CONDITIONS = {
    STORES: {
        "city": is_blank_sql("city"),
        "state": is_blank_sql("state"),
        **_MISSING_LINEAGE,
    },
    SALES: {
        "unit_price": f"({parsed('unit_price')} > 0) IS NOT TRUE",
        "discount_amount": f"({parsed('discount_amount')} >= 0) IS NOT TRUE",
        "tax_amount": f"({parsed('tax_amount')} >= 0) IS NOT TRUE",
        **_MISSING_LINEAGE,
    },
}

_EXTRA_COLUMNS = {
    PRODUCTS: ("pipeline_run_id",),
    SALES: ("coupon_code", "sale_channel"),
}


def is_complete_sql(source: Source) -> str:
    return (
        f"NOT ({' OR '.join(INCOMPLETE_CONDITIONS[source].values())})"
        if source in INCOMPLETE_CONDITIONS
        else "TRUE"
    )


def accepted_rows_sql(source: Source) -> str:
    """Build a query for the valid, complete raw rows from all runs, cast to their history data types."""
    cast_exprs = ", ".join(
        f"{parsed(column)} AS {column}" for column in source.mandatory
    )
    return f"SELECT * REPLACE ({cast_exprs}) FROM ({validated_rows_sql(source)}) WHERE len(faults) = 0 AND {is_complete_sql(source)}"


def merged_history_sql(source: Source, run_filter: str = "TRUE") -> str:
    """Build a query for the source's history table after merging the runs that match ``run_filter``."""
    columns = (
        *source.mandatory[:-1],
        *_EXTRA_COLUMNS.get(source, ()),
        "load_type",
        *LINEAGE_COLUMNS,
    )
    return f"""
    SELECT {", ".join(columns)},
        first_value(history_created_at) OVER writes AS history_created_at, history_updated_at
    FROM (
        SELECT * FROM {source.history_table}
        UNION ALL BY NAME
        SELECT *, {NOW} AS history_created_at, {NOW} AS history_updated_at FROM ({accepted_rows_sql(source)}) WHERE {run_filter}
    )
    WINDOW writes AS (PARTITION BY {source.key} ORDER BY pipeline_run_id NULLS FIRST)
    QUALIFY lead({source.key}) OVER writes IS NULL"""


MERGED_CUSTOMERS = merged_history_sql(CUSTOMERS)
MERGED_PRODUCTS = merged_history_sql(PRODUCTS)
MERGED_STORES = merged_history_sql(STORES)
MERGED_SALES = merged_history_sql(SALES)

REMAINING_SNAPSHOTS = union_all_by_name(
    [
        f"""SELECT '{source.history_table}_snap_{snapshot_date.replace("-", "")}_220000' AS snapshot_name,
            '{source.history_table}' AS source_table, TIMESTAMPTZ '{snapshot_date} 22:00:00+00' AS created_at,
            TIMESTAMPTZ '{expiry_date} 22:00:00+00' AS expires_at, count(*) AS row_count,
            max(history_updated_at) AS last_updated_at FROM {relation}"""
        for source in SOURCES
        for snapshot_date, expiry_date, relation in (
            ("2026-04-01", "2026-04-08", source.history_table),
            ("2026-04-07", "2026-04-14", f"({merged_history_sql(source)})"),
        )
    ]
)

_LAST_RUN = "(SELECT max(pipeline_run_id) FROM sales_raw)"

ROLLED_BACK_ORDERS = f"""
SELECT order_id, if(restored.order_id IS NULL, 'REMOVED', 'REVERTED') AS action,
    undone.sale_amount AS undone_sale_amount, undone.sale_date AS undone_sale_date,
    restored.sale_amount AS restored_sale_amount, restored.sale_date AS restored_sale_date,
    restored.batch_id AS restored_batch_id
FROM ({accepted_rows_sql(SALES)}) undone
LEFT JOIN ({merged_history_sql(SALES, f"pipeline_run_id < {_LAST_RUN}")}) restored USING (order_id)
WHERE pipeline_run_id = {_LAST_RUN}
"""
