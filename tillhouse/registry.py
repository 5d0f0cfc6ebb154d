"""Schema registry: the four sources that sites deliver and their expected columns."""

import tomllib
from dataclasses import dataclass, replace

# Placeholder customer ID that point-of-sale systems record for all anonymous purchases.
WALK_IN_CUSTOMER = "CUST000000000"

# Metadata columns that the loader adds to every raw row.
LOAD_COLUMNS = ("source_file_name", "batch_id", "pipeline_run_id", "load_timestamp")

# Load metadata columns propagated to the history tables and the star schema.
LINEAGE_COLUMNS = ("source_file_name", "batch_id", "load_timestamp")


@dataclass(frozen=True)
class Source:
    """Schema definition for one type of source file. The first mandatory column is the business key."""

    name: str
    mandatory: tuple[str, ...]
    optional: tuple[str, ...]
    allow_new_columns: bool = True

    @property
    def key(self) -> str:
        return self.mandatory[0]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.mandatory + self.optional

    @property
    def landing_table(self) -> str:
        return f"{self.name}_landing"

    @property
    def raw_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def results_table(self) -> str:
        return f"{self.name}_dq_results"

    @property
    def quarantine_table(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def history_table(self) -> str:
        return f"{self.name}_history"


# Schema contracts: mandatory columns in file order, followed by optional columns that sites may add.
CUSTOMERS = Source(
    "customers",
    mandatory=(
        "customer_id",
        "customer_name",
        "email",
        "city",
        "state",
        "created_date",
        "load_type",
    ),
    optional=("loyalty_tier", "customer_segment"),
)
PRODUCTS = Source(
    "products",
    mandatory=(
        "product_id",
        "product_name",
        "category",
        "brand",
        "price",
        "created_date",
        "load_type",
    ),
    optional=("supplier_id", "product_status"),
)
STORES = Source(
    "stores",
    mandatory=(
        "store_id",
        "store_name",
        "city",
        "state",
        "region",
        "created_date",
        "load_type",
    ),
    optional=("store_type", "manager_name"),
)
SALES = Source(
    "sales",
    mandatory=(
        "order_id",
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
        "load_type",
    ),
    optional=("coupon_code", "sale_channel", "delivery_type"),
)

MASTERS = (CUSTOMERS, PRODUCTS, STORES)
SOURCES = (*MASTERS, SALES)
SOURCES_BY_NAME = {source.name: source for source in SOURCES}

# Change detection columns: two records of an order are distinct versions only if at least one of these differs.
ORDER_PAYLOAD_COLUMNS = tuple(
    column for column in SALES.mandatory if column not in (SALES.key, "load_type")
)


def apply_source_overrides(config_toml: str) -> tuple[Source, ...]:
    """Return all sources with overrides applied from a TOML string containing one table per overridden source.

    Each table may set ``mandatory``, ``optional`` and ``allow_new_columns``.
    """
    sources = dict(SOURCES_BY_NAME)
    for name, options in tomllib.loads(config_toml).items():
        if name not in sources:
            raise ValueError(
                f"there is no source {name}; the sources are {', '.join(sources)}"
            )
        overrides = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in options.items()
        }
        sources[name] = replace(sources[name], **overrides)
    return tuple(sources.values())
