"""Views for analysts who are not authorized to see customer PII."""

from pyspark.sql import DataFrame

from tillhouse.functions.masking import mask_email, mask_name
from tillhouse.functions.money import mean_to_cents, to_cents
from tillhouse.functions.sql import literals, alias_columns
from tillhouse.registry import LINEAGE_COLUMNS
from tillhouse.reports.detail import LABELS, sales_detail
from tillhouse.sources.warehouse import Tables
from tillhouse.star.model import CUSTOMER, FACT_TABLE, STORE

_MASKED_COLUMNS = (
    f"{mask_name('customer_name')} AS masked_customer_name",
    f"{mask_email('email')} AS masked_email",
)
_AUDIT_TIMESTAMPS = ("reporting_created_at", "reporting_updated_at")

# Explicit allowlist, so columns added to the sales detail are not exposed by default.
SECURE_DETAIL_COLUMNS = (
    "order_id",
    "sale_date",
    "quantity",
    "unit_price",
    "discount_amount",
    "tax_amount",
    "sale_amount",
    "payment_method",
    "customer_id",
    "masked_customer_name",
    "masked_email",
    "customer_city",
    "customer_state",
    "product_id",
    "product_name",
    "product_category",
    "product_brand",
    "store_id",
    *LABELS[STORE],
    *LINEAGE_COLUMNS,
    *_AUDIT_TIMESTAMPS,
)

# Customer attributes visible in the masked view, ordered from most to least likely to be known to an outsider.
QUASI_IDENTIFIERS = (
    "state",
    "city",
    "masked_customer_name",
    "masked_email",
    "created_date",
)


def customer_masked(star: Tables) -> DataFrame:
    """Return the customer dimension with names and emails masked."""
    return masked_customers(star.read(CUSTOMER.table))


def masked_customers(customers: DataFrame) -> DataFrame:
    """Mask names and emails in the given dimension rows and select the ``customer_masked`` columns."""
    return customers.selectExpr(
        "customer_sk",
        "customer_id",
        *_MASKED_COLUMNS,
        "city",
        "state",
        "created_date",
        *_AUDIT_TIMESTAMPS,
    )


def masked_customer_exposure(star: Tables, min_class_size: int = 5) -> DataFrame:
    """Measure re-identification risk in the masked customer view using k-anonymity.

    Returns one row per non-empty prefix of ``QUASI_IDENTIFIERS``. Customers with the same values in those columns form
    an equivalence class (``crowd``); those in a class smaller than ``min_class_size`` count as exposed.
    """
    counts_df = (
        customer_masked(star)
        .groupBy(*QUASI_IDENTIFIERS)
        .agg(*alias_columns(customers="count(*)"))
    )
    class_sizes_df = counts_df.rollup(*QUASI_IDENTIFIERS).agg(
        *alias_columns(
            known=f"{len(QUASI_IDENTIFIERS)} - bit_count(grouping_id())",
            crowd="sum(customers)",
        )
    )
    known_traits_expr = (
        f"array_join(slice(array({literals(QUASI_IDENTIFIERS)}), 1, known), '|')"
    )
    return (
        class_sizes_df.filter("known > 0")
        .groupBy(*alias_columns(known_traits=known_traits_expr))
        .agg(
            *alias_columns(
                total_customers="sum(crowd)",
                crowds="count(*)",
                exposed_customers=f"sum(IF(crowd < {min_class_size}, crowd, 0))",
                unique_customers="count_if(crowd = 1)",
            )
        )
    )


def sales_detail_secure(star: Tables) -> DataFrame:
    """Return the sales detail with names and emails masked."""
    return (
        sales_detail(star)
        .selectExpr("*", *_MASKED_COLUMNS)
        .selectExpr(*SECURE_DETAIL_COLUMNS)
    )


def sales_summary_secure(star: Tables) -> DataFrame:
    """Return daily totals per payment method, without customer data."""
    return aggregate_payment_totals(star.read(FACT_TABLE))


def aggregate_payment_totals(sales_df: DataFrame) -> DataFrame:
    """Aggregate the given facts by date and payment method for ``sales_summary_secure``."""
    totals = alias_columns(
        total_orders="count(*)",
        total_quantity="sum(quantity)",
        total_sales_amount=to_cents("sum(sale_amount)"),
        average_order_value=mean_to_cents("sum(sale_amount)", "count(*)"),
    )
    return sales_df.groupBy("sale_date", "payment_method").agg(*totals)


def sales_summary_by_channel(star: Tables) -> DataFrame:
    """Return daily totals per sales channel and payment method, without customer data."""
    totals = alias_columns(
        total_orders="count(*)",
        total_quantity_sold="sum(quantity)",
        total_sales_amount=to_cents("sum(sale_amount)"),
    )
    return (
        star.read(FACT_TABLE)
        .groupBy("sale_date", "sale_channel", "payment_method")
        .agg(*totals)
    )
