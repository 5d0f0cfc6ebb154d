"""Star schema dimension and fact definitions, derived from the history tables."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import NOW
from tillhouse.functions.keys import record_hash, surrogate_key
from tillhouse.functions.sql import all_of, with_columns
from tillhouse.functions.text import is_not_blank
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.census import KeyCensus
from tillhouse.registry import (
    CUSTOMERS,
    LINEAGE_COLUMNS,
    PRODUCTS,
    SALES,
    SOURCES,
    STORES,
    Source,
)
from tillhouse.sources.warehouse import Extract, Tables

FACT_TABLE = "fact_sales"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 1 dimension built from master data. A row is overwritten when one of its ``attributes`` changes."""

    table: str
    source: Source
    surrogate: str
    attributes: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.source.key


CUSTOMER = Dimension(
    "dim_customer",
    CUSTOMERS,
    "customer_sk",
    ("customer_name", "email", "city", "state", "created_date"),
)
PRODUCT = Dimension(
    "dim_product",
    PRODUCTS,
    "product_sk",
    ("product_name", "category", "brand", "price", "created_date"),
)
STORE = Dimension(
    "dim_store",
    STORES,
    "store_sk",
    ("store_name", "city", "state", "region", "created_date"),
)
DIMENSIONS = (CUSTOMER, PRODUCT, STORE)

# Maps each star schema table to the source whose history table it is built from.
STAR_TABLES = {
    **{dimension.table: dimension.source for dimension in DIMENSIONS},
    FACT_TABLE: SALES,
}

# A fact row is overwritten when any of these columns changes.
FACT_ATTRIBUTES = (
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "tax_amount",
    "sale_amount",
    "sale_date",
    "payment_method",
    "coupon_code",
    "sale_channel",
)

HAS_VALID_MEASURES = "sale_date IS NOT NULL AND quantity > 0 AND sale_amount > 0"
HAS_ALL_KEYS = all_of(f"{dimension.surrogate} IS NOT NULL" for dimension in DIMENSIONS)

# History only enforces the ID and contains rows that predate row-level validation, so facts must pass this filter.
IS_REPORTABLE = all_of(
    [HAS_VALID_MEASURES, *(is_not_blank(source.key) for source in SOURCES)]
)


def build_dimension_rows(
    history_df: DataFrame, dimension: Dimension, now: datetime
) -> DataFrame:
    """Build dimension rows from a master data history table, using ``now`` as the load timestamp."""
    surrogate_key_expr = f"{surrogate_key(dimension.key)} AS {dimension.surrogate}"
    return history_df.selectExpr(
        dimension.key,
        surrogate_key_expr,
        *_with_audit_columns(dimension.attributes, now),
    )


def with_dimension_keys(sales_df: DataFrame, star: Tables) -> DataFrame:
    """Add the three surrogate keys to stored sales, using null where the ID is missing from the dimension.

    Surrogate keys are derived from natural keys, so dimensions are only needed to detect unmatched IDs. This avoids
    shuffling the sales, regardless of customer cardinality or skew.
    """
    key_profile = KeyCensus(
        sales_df,
        {dimension.key: star.read(dimension.table) for dimension in DIMENSIONS},
    )
    for dimension in DIMENSIONS:
        key_exprs = {
            dimension.surrogate: f"IF(_known, {surrogate_key(dimension.key)}, NULL)"
        }
        sales_df = with_columns(
            key_profile.with_flag(sales_df, dimension.key, "_known"), **key_exprs
        ).drop("_known")
    return sales_df


def build_fact_rows(
    keyed_sales_df: DataFrame, now: datetime, *passthrough_columns: str
) -> DataFrame:
    """Build fact rows from the output of ``with_dimension_keys``, using ``now`` as the load timestamp.

    Only reportable sales with all three surrogate keys are included.
    """
    return keyed_sales_df.filter(f"{IS_REPORTABLE} AND {HAS_ALL_KEYS}").selectExpr(
        "order_id",
        f"{surrogate_key('order_id')} AS sales_sk",
        *(dimension.surrogate for dimension in DIMENSIONS),
        *_with_audit_columns(FACT_ATTRIBUTES, now),
        *passthrough_columns,
    )


def fact_hash_exprs() -> dict[str, str]:
    """Return SQL expressions for the fact table's derived hash columns. These columns do not compress."""
    key_exprs = {
        dimension.surrogate: surrogate_key(dimension.key) for dimension in DIMENSIONS
    }
    return {
        "sales_sk": surrogate_key("order_id"),
        **key_exprs,
        "record_hash": record_hash(FACT_ATTRIBUTES),
    }


def get_latest_sale_date(df: DataFrame) -> date:
    """Return the latest ``sale_date``, or 1970-01-01 as an arbitrary default if there is none."""
    (latest_date,) = df.selectExpr(
        "coalesce(max(sale_date), DATE '1970-01-01')"
    ).first()
    return latest_date


class StarOverHistory:
    """A lazily computed star schema, equivalent to a single load from history at ``now``.

    Reports accept this in place of a warehouse, so they can run on an extract without writing any tables first.
    """

    def __init__(self, history: Tables, now: datetime):
        self.spark = history.spark
        self._history = history
        self._now = now
        self._tables: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._derive(name)
        return self._tables[name]

    def facts(self, unchecked: Collection[Dimension] = ()) -> DataFrame:
        """Return fact rows, skipping foreign key checks for ``unchecked`` dimensions, which the caller joins anyway."""
        key_exprs = {
            dimension.surrogate: surrogate_key(dimension.key)
            for dimension in DIMENSIONS
        }
        facts_df = build_fact_rows(
            with_columns(self._history.read(SALES.history_table), **key_exprs),
            self._now,
        )
        for dimension in DIMENSIONS:
            if dimension not in unchecked:
                keys_df = self._history.read(dimension.source.history_table).selectExpr(
                    f"{dimension.key} AS member"
                )
                facts_df = facts_df.join(
                    keys_df, facts_df[dimension.key] == keys_df.member, "left_semi"
                )
        return facts_df

    def _derive(self, name: str) -> DataFrame:
        if name == FACT_TABLE:
            return self.facts()
        (dimension,) = (
            dimension for dimension in DIMENSIONS if dimension.table == name
        )
        return build_dimension_rows(
            self._history.read(dimension.source.history_table), dimension, self._now
        )


def build_star_from_extract(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> StarOverHistory:
    """Build a star schema view over the history tables of a Parquet extract."""
    return StarOverHistory(Extract(spark, data_dir), now)


def _with_audit_columns(attributes: tuple[str, ...], now: datetime) -> list[str]:
    return [
        *attributes,
        f"{record_hash(attributes)} AS record_hash",
        *LINEAGE_COLUMNS,
        f"{timestamp_literal(now)} AS reporting_created_at",
        f"{timestamp_literal(now)} AS reporting_updated_at",
    ]
