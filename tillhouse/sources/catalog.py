"""Data dictionary defining the schema and storage layout of every warehouse table."""

from dataclasses import dataclass, replace

from tillhouse.registry import CUSTOMERS, PRODUCTS, SALES, STORES, Source


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema, partition column and sort order within files.

    ``spread`` marks tables where each write targets about one partition, so rows are distributed across tasks by the
    ``cluster_by`` columns. ``diverse`` lists high-cardinality columns that do not benefit from dictionary encoding.
    """

    name: str
    columns: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    spread: bool = False
    diverse: tuple[str, ...] = ()


_LINEAGE_DDL = "source_file_name string, batch_id string, load_timestamp timestamp"
_HISTORY_METADATA_DDL = f"load_type string, {_LINEAGE_DDL}, history_created_at timestamp, history_updated_at timestamp"
_STAR_METADATA_DDL = f"record_hash bigint, {_LINEAGE_DDL}, reporting_created_at timestamp, reporting_updated_at timestamp"
_QUARANTINE_METADATA_DDL = (
    "quarantine_reason string, source_table string, load_date date"
)

_CUSTOMER_DDL = (
    "customer_name string, email string, city string, state string, created_date date"
)
_PRODUCT_DDL = "product_name string, category string, brand string, price decimal(38,9), created_date date"
_STORE_DDL = (
    "store_name string, city string, state string, region string, created_date date"
)
_SALE_DDL = """customer_id string, product_id string, store_id string, quantity bigint, unit_price decimal(38,9),
    discount_amount decimal(38,9), tax_amount decimal(38,9), sale_amount decimal(38,9), sale_date date,
    payment_method string, coupon_code string, sale_channel string"""

_THRESHOLDS_DDL = "warning_percentage decimal(38,9), failure_percentage decimal(38,9), max_failed_records bigint"
_TOTALS_DDL = (
    "total_orders bigint, total_quantity_sold bigint, total_sales_amount decimal(38,9)"
)
_ALL_TOTALS_DDL = f"{_TOTALS_DDL}, total_discount_amount decimal(38,9), total_tax_amount decimal(38,9)"


def _build_staging_specs(source: Source, parsed_ddl: str) -> list[TableSpec]:
    landing_ddl = ", ".join(f"{column} string" for column in source.columns)
    raw_ddl = f"{landing_ddl}, source_file_name string, batch_id string, pipeline_run_id string, load_timestamp timestamp"
    dq_result_ddl = (
        "duplicate_rank bigint, dq_reason string, dq_run_timestamp timestamp"
    )
    return [
        TableSpec(source.landing_table, landing_ddl),
        TableSpec(
            source.raw_table,
            raw_ddl,
            partition_by="pipeline_run_id",
            cluster_by=("source_file_name",),
            spread=True,
        ),
        TableSpec(source.results_table, f"{raw_ddl}, {parsed_ddl}, {dq_result_ddl}"),
    ]


_SALES_STAGING = _build_staging_specs(
    SALES, "quantity_int bigint, sale_amount_num decimal(38,9), sale_date_dt date"
)
_STAGING = [
    *_build_staging_specs(CUSTOMERS, "created_date_dt date"),
    *_build_staging_specs(PRODUCTS, "price_num decimal(38,9), created_date_dt date"),
    *_build_staging_specs(STORES, "created_date_dt date"),
    *_SALES_STAGING,
    replace(_SALES_STAGING[-1], name="sales_audit_results"),
]

_LOAD_AUDIT = [
    TableSpec(
        "file_manifest",
        """run_id string, object_path string, file_name string, entity string, load_type string, load_date string,
        row_count bigint, column_count bigint, status string, errors string, warnings string, size_bytes bigint,
        source_uri string, target_uri string, processed_at timestamp, modified_at timestamp,
        column_findings array<struct<severity: string, code: string, column_name: string, occurrences: bigint>>""",
        partition_by="run_id",
    ),
    TableSpec(
        "processed_files",
        """file_name string, gcs_uri string, source_name string, target_table string, batch_id string,
        row_count bigint, status string, processed_timestamp timestamp, error_message string""",
    ),
    TableSpec(
        "load_audit_log",
        """audit_id string, pipeline_name string, source_name string, source_file_name string, target_dataset string,
        target_table string, load_start_time timestamp, load_end_time timestamp, status string, rows_loaded bigint,
        error_message string, created_by string""",
    ),
]

_QUARANTINE = [
    TableSpec(
        "customers_quarantine",
        f"""pipeline_run_id string, customer_id string, customer_name string, email string, phone string, city string,
        {_QUARANTINE_METADATA_DDL}, quarantined_at timestamp""",
    ),
    TableSpec(
        "products_quarantine",
        f"""pipeline_run_id string, product_id string, product_name string, category string, price decimal(38,9),
        {_QUARANTINE_METADATA_DDL}, quarantined_at timestamp""",
    ),
    TableSpec(
        "stores_quarantine",
        f"""pipeline_run_id string, store_id string, store_name string, city string, state string,
        {_QUARANTINE_METADATA_DDL}, quarantined_at timestamp""",
    ),
    TableSpec(
        "sales_quarantine",
        f"""pipeline_run_id string, sale_id string, customer_id string, product_id string, store_id string,
        quantity bigint, sale_amount decimal(38,9), sale_date date, {_QUARANTINE_METADATA_DDL}, {_LINEAGE_DDL},
        quarantined_at timestamp, dq_run_timestamp timestamp""",
    ),
]

# These tables get only a few dozen rows per run regardless of input size, so they are not worth partitioning.
_QUALITY_AUDIT = [
    TableSpec(
        "dq_rule_thresholds",
        f"""source_name string, rule_name string, severity string, {_THRESHOLDS_DDL}, warning_action string,
        failure_action string, active_flag boolean, created_at timestamp, updated_at timestamp""",
    ),
    TableSpec(
        "dq_batch_counts",
        """pipeline_run_id string, source_name string, source_file_name string, total_records bigint,
        invalid_records bigint, failures map<string,bigint>""",
    ),
    TableSpec(
        "dq_validation_results",
        """run_id string, table_name string, check_name string, check_type string, column_name string, status string,
        failed_record_count bigint, total_record_count bigint, error_message string, validation_id string,
        created_at timestamp""",
    ),
    TableSpec(
        "dq_summary",
        """run_id string, table_name string, total_checks bigint, passed_checks bigint, failed_checks bigint,
        warning_checks bigint, overall_status string, created_at timestamp""",
    ),
    TableSpec(
        "dq_rule_results",
        f"""pipeline_run_id string, source_name string, rule_name string, source_file_name string, severity string,
        total_records bigint, failed_records bigint, failed_percentage decimal(38,9), {_THRESHOLDS_DDL}, dq_status string,
        evaluated_at timestamp""",
    ),
    TableSpec(
        "dq_batch_summary",
        """pipeline_run_id string, source_name string, source_file_name string, total_records bigint,
        valid_records bigint, invalid_records bigint, invalid_percentage decimal(38,9), passed_rule_count bigint,
        warning_rule_count bigint, failed_rule_count bigint, batch_status string, evaluated_at timestamp""",
    ),
    TableSpec(
        "dq_gate_decisions",
        """pipeline_run_id string, passed boolean, failed_sources string, warning_sources string,
        empty_sources string, total_records bigint, invalid_records bigint, decided_at timestamp""",
    ),
]

_HISTORY = [
    TableSpec(
        "customers_history",
        f"customer_id string, {_CUSTOMER_DDL}, {_HISTORY_METADATA_DDL}",
        partition_by="created_date",
        cluster_by=("customer_id",),
    ),
    TableSpec(
        "products_history",
        f"product_id string, {_PRODUCT_DDL}, pipeline_run_id string, {_HISTORY_METADATA_DDL}",
        partition_by="created_date",
        cluster_by=("product_id",),
    ),
    TableSpec(
        "stores_history",
        f"store_id string, {_STORE_DDL}, {_HISTORY_METADATA_DDL}",
        partition_by="created_date",
        cluster_by=("store_id",),
    ),
    TableSpec(
        "sales_history",
        f"order_id string, {_SALE_DDL}, {_HISTORY_METADATA_DDL}",
        partition_by="sale_date",
        cluster_by=("customer_id", "product_id", "store_id"),
    ),
]

_STAR = [
    TableSpec(
        "dim_customer",
        f"customer_id string, customer_sk bigint, {_CUSTOMER_DDL}, {_STAR_METADATA_DDL}",
        cluster_by=("customer_id",),
    ),
    TableSpec(
        "dim_product",
        f"product_id string, product_sk bigint, {_PRODUCT_DDL}, {_STAR_METADATA_DDL}",
        cluster_by=("product_id",),
    ),
    TableSpec(
        "dim_store",
        f"store_id string, store_sk bigint, {_STORE_DDL}, {_STAR_METADATA_DDL}",
        cluster_by=("store_id",),
    ),
    TableSpec(
        "fact_sales",
        f"""order_id string, sales_sk bigint, customer_sk bigint, product_sk bigint, store_sk bigint, {_SALE_DDL},
        {_STAR_METADATA_DDL}""",
        partition_by="sale_date",
        cluster_by=("customer_sk", "product_sk", "store_sk"),
        diverse=("order_id", "sales_sk", "customer_id", "customer_sk", "record_hash"),
    ),
    TableSpec(
        "sales_awaiting_masters", f"order_id string, {_SALE_DDL}, {_LINEAGE_DDL}"
    ),
    TableSpec(
        "shared_surrogate_keys",
        "table_name string, surrogate_key bigint, business_id string",
    ),
]

_AGGREGATES = [
    TableSpec(
        "mv_daily_sales_summary",
        f"sale_date date, {_ALL_TOTALS_DDL}",
        partition_by="sale_date",
    ),
    TableSpec(
        "mv_daily_product_sales",
        f"sale_date date, product_id string, product_sk bigint, {_ALL_TOTALS_DDL}",
        partition_by="sale_date",
        cluster_by=("product_sk",),
    ),
    TableSpec(
        "mv_daily_store_sales",
        f"sale_date date, store_id string, store_sk bigint, {_ALL_TOTALS_DDL}",
        partition_by="sale_date",
        cluster_by=("store_sk",),
    ),
    TableSpec(
        "mv_daily_customer_sales",
        f"sale_date date, customer_id string, customer_sk bigint, {_TOTALS_DDL}",
        partition_by="sale_date",
        cluster_by=("customer_sk",),
    ),
]

TABLES = {
    spec.name: spec
    for spec in (
        *_STAGING,
        *_LOAD_AUDIT,
        *_QUARANTINE,
        *_QUALITY_AUDIT,
        *_HISTORY,
        *_STAR,
        *_AGGREGATES,
    )
}
