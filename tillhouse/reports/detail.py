"""Facts and daily aggregates joined with their dimensions."""

from pyspark.sql import DataFrame

from tillhouse.registry import LINEAGE_COLUMNS
from tillhouse.sources.warehouse import Tables
from tillhouse.star.aggregates import DAILY_PRODUCT, DAILY_STORE, DailyAggregate
from tillhouse.star.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    PRODUCT,
    STORE,
    Dimension,
    StarOverHistory,
)

# Maps report column aliases to source columns for each dimension.
LABELS = {
    CUSTOMER: {
        "customer_name": "customer_name",
        "email": "email",
        "customer_city": "city",
        "customer_state": "state",
    },
    PRODUCT: {
        "product_name": "product_name",
        "product_category": "category",
        "product_brand": "brand",
        "product_price": "price",
    },
    STORE: {
        "store_name": "store_name",
        "store_city": "city",
        "store_state": "state",
        "store_region": "region",
    },
}


def join_dimension_attributes(
    df: DataFrame, star: Tables, *dimensions: Dimension, how: str = "left"
) -> DataFrame:
    """Join the aliased attributes of the given dimensions. Spark prunes any columns the report does not use."""
    for dimension in dimensions:
        aliased_columns = (
            f"{column} AS {alias}" for alias, column in LABELS[dimension].items()
        )
        df = df.join(
            star.read(dimension.table).selectExpr(dimension.key, *aliased_columns),
            dimension.key,
            how,
        )
    return df


def get_enriched_facts(star: Tables, *dimensions: Dimension) -> DataFrame:
    """Return facts with dimension attributes. For facts derived on read, the same joins also drop orphan records."""
    if isinstance(star, StarOverHistory):
        return join_dimension_attributes(
            star.facts(unchecked=dimensions), star, *dimensions, how="inner"
        )
    return join_dimension_attributes(star.read(FACT_TABLE), star, *dimensions)


def sales_detail(star: Tables) -> DataFrame:
    """Return each fact with its customer, product and store attributes."""
    return get_enriched_facts(star, *DIMENSIONS).selectExpr(
        "order_id",
        "sales_sk",
        "sale_date",
        "quantity",
        "unit_price",
        "discount_amount",
        "tax_amount",
        "sale_amount",
        "payment_method",
        "coupon_code",
        "sale_channel",
        *(
            column
            for dim in DIMENSIONS
            for column in (dim.surrogate, dim.key, *LABELS[dim])
        ),
        *LINEAGE_COLUMNS,
        "reporting_created_at",
        "reporting_updated_at",
    )


def daily_product_sales(warehouse: Tables) -> DataFrame:
    """Return the materialized daily totals per product, with current product attributes."""
    return _read_enriched_aggregate(
        warehouse,
        DAILY_PRODUCT,
        "product_name",
        "product_category AS category",
        "product_brand AS brand",
    )


def daily_store_sales(warehouse: Tables) -> DataFrame:
    """Return the materialized daily totals per store, with current store attributes."""
    return _read_enriched_aggregate(warehouse, DAILY_STORE, *LABELS[STORE])


def _read_enriched_aggregate(
    warehouse: Tables, aggregate: DailyAggregate, *attributes: str
) -> DataFrame:
    totals_df = join_dimension_attributes(
        warehouse.read(aggregate.table), warehouse, aggregate.dimension
    )
    return totals_df.selectExpr(
        "sale_date", aggregate.dimension.key, *attributes, *aggregate.totals
    )
