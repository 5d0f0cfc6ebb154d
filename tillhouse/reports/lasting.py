"""Published reports that persist across Spark sessions. Readers need only the report folder, not a running service.

Public reports are persistent views: their folder references the warehouse, so they always reflect the current star
schema. Secure reports use a separate folder with masked copies of only the columns they expose, so analyst access can
be limited to that folder. Facts and dimensions are stored separately there, so a customer address change does not
rewrite any sales.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import UnknownReport
from tillhouse.operators.merge import refresh_partitions
from tillhouse.reports import secure
from tillhouse.reports.detail import LABELS
from tillhouse.reports.views import VIEWS
from tillhouse.session import map_concurrently
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.folders import Folder, Journal
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import CUSTOMER, FACT_TABLE, PRODUCT, STORE, Dimension

PUBLIC_REPORTS = (
    "sales_detail",
    "daily_sales_summary",
    "sales_by_state",
    "sales_by_product_category",
    "payment_method_summary",
    "store_performance",
)
SECURE_REPORTS = ("customer_masked", "sales_detail_secure", "sales_summary_secure")

# The remaining columns of each table are inferred on its first write.
_SALES = TableSpec(
    "secure_sales", "order_id string, sale_date date", partition_by="sale_date"
)
_CUSTOMERS = TableSpec("secure_customers", "customer_sk bigint")
_PRODUCTS = TableSpec("secure_products", "product_id string")
_STORES = TableSpec("secure_stores", "store_id string")


def publish_reports(warehouse: Warehouse, public_path: str, secure_path: str) -> None:
    """Publish the public and secure reports to their respective folders. Every later star load refreshes them."""
    spark = warehouse.spark
    public_folder = Folder(spark, public_path).absolute()
    secure_folder = Folder(spark, secure_path).absolute()
    if any(
        f"{other.path}/".startswith(f"{secure_folder.path}/")
        for other in (public_folder, warehouse.folder.absolute())
    ):
        raise ValueError(
            "the secure reports need a folder that holds neither the warehouse nor the open reports"
        )
    _append_journal_entry_if_changed(
        warehouse.folder / "publication", secure_folder=secure_folder.path
    )
    refresh_published_reports(warehouse)
    _append_journal_entry_if_changed(
        secure_folder / "reports", names=list(SECURE_REPORTS)
    )
    _append_journal_entry_if_changed(
        public_folder / "reports",
        names=list(PUBLIC_REPORTS),
        warehouse=warehouse.folder.absolute().path,
    )


def refresh_published_reports(warehouse: Warehouse) -> None:
    """Refresh the secure tables, if published, rewriting only changed fact partitions and changed dimensions."""
    if not (
        publication := _read_latest_journal_entry(warehouse.folder / "publication")
    ):
        return
    secure_warehouse = Warehouse(warehouse.spark, publication["secure_folder"])
    table_sources: dict[TableSpec, tuple[str, Callable[[DataFrame], DataFrame]]] = {
        _SALES: (FACT_TABLE, _select_secure_columns),
        _CUSTOMERS: (CUSTOMER.table, secure.masked_customers),
        _PRODUCTS: (PRODUCT.table, partial(_select_dimension_columns, PRODUCT)),
        _STORES: (STORE.table, partial(_select_dimension_columns, STORE)),
    }

    def refresh_table(spec: TableSpec) -> None:
        source_table, transform = table_sources[spec]
        if not secure_warehouse.table(spec).exists():
            secure_warehouse.table(spec).add_columns(
                transform(warehouse.read(source_table)).schema.toNullable().toDDL()
            )
        refresh_partitions(
            secure_warehouse.table(spec),
            warehouse.table(source_table),
            transform,
            arranged=True,
        )

    # Refresh sales last so readers never see a sale without its dimension rows.
    map_concurrently(warehouse.spark, refresh_table, (_CUSTOMERS, _PRODUCTS, _STORES))
    refresh_table(_SALES)


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return all rows of a report published in ``folder``."""
    publication = _read_latest_journal_entry(Folder(spark, folder) / "reports")
    if name not in publication.get("names", ()):
        raise UnknownReport(f"no report {name} is published in {folder}")
    if name in PUBLIC_REPORTS:
        return VIEWS[f"vw_{name}"](Warehouse(spark, publication["warehouse"]))
    secure_warehouse = Warehouse(spark, folder)
    if name == "customer_masked":
        return secure_warehouse.read(_CUSTOMERS)
    if name == "sales_summary_secure":
        return secure.aggregate_payment_totals(secure_warehouse.read(_SALES))
    customers_df = secure_warehouse.read(_CUSTOMERS).selectExpr(
        CUSTOMER.key,
        "masked_customer_name",
        "masked_email",
        "city AS customer_city",
        "state AS customer_state",
    )
    return (
        secure_warehouse.read(_SALES)
        .join(customers_df, CUSTOMER.key, "left")
        .join(secure_warehouse.read(_PRODUCTS), PRODUCT.key, "left")
        .join(secure_warehouse.read(_STORES), STORE.key, "left")
        .select(*secure.SECURE_DETAIL_COLUMNS)
    )


def _select_secure_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *(column for column in rows.columns if column in secure.SECURE_DETAIL_COLUMNS)
    )


def _select_dimension_columns(dimension: Dimension, rows: DataFrame) -> DataFrame:
    return _select_secure_columns(
        rows.selectExpr(
            dimension.key,
            *(f"{column} AS {alias}" for alias, column in LABELS[dimension].items()),
        )
    )


def _read_latest_journal_entry(folder: Folder) -> dict:
    journal = Journal(folder)
    return journal.read(journal.latest_number())


def _append_journal_entry_if_changed(folder: Folder, **entry: object) -> None:
    if _read_latest_journal_entry(folder) != entry:
        journal = Journal(folder)
        journal.add(journal.latest_number() + 1, entry)
