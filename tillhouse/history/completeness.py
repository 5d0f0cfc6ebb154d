"""Completeness checks for the history tables, applied in addition to the row-level quality rules.

The rules for customers and products already cover every column. Those for stores and sales do not, so a row can pass
validation and still be excluded from history as incomplete.
"""

from pyspark.sql import DataFrame

from tillhouse.functions.parsing import is_positive, parse_column
from tillhouse.functions.sql import all_of
from tillhouse.functions.text import is_not_blank, is_one_of
from tillhouse.operators.frames import filter_without_pushdown
from tillhouse.quality.rules import LOAD_TYPES, RULES
from tillhouse.registry import LOAD_COLUMNS, SALES, STORES, Source

_LINEAGE_REQUIREMENTS = {
    "load_type": is_one_of("load_type", LOAD_TYPES),
    "source_file_name": is_not_blank("source_file_name"),
    "batch_id": is_not_blank("batch_id"),
    "load_timestamp": "load_timestamp IS NOT NULL",
}

# Conditions that the typed columns must satisfy, by source. No condition ever evaluates to null.
REQUIREMENTS = {
    STORES: {
        "city": is_not_blank("city"),
        "state": is_not_blank("state"),
        **_LINEAGE_REQUIREMENTS,
    },
    SALES: {
        "unit_price": is_positive("unit_price"),
        "discount_amount": "coalesce(discount_amount >= 0, FALSE)",
        "tax_amount": "coalesce(tax_amount >= 0, FALSE)",
        **_LINEAGE_REQUIREMENTS,
    },
}

_RETAINED_OPTIONAL_COLUMNS = {SALES: ("coupon_code", "sale_channel")}


def cast_to_history_schema(
    checked_df: DataFrame, source: Source, *extra_columns: str
) -> DataFrame:
    """Select the history columns with numbers and dates parsed, followed by load metadata and ``extra_columns``."""
    parsed_columns = {raw_name: name for name, raw_name in RULES[source].parsed.items()}
    history_columns = (*source.mandatory, *_RETAINED_OPTIONAL_COLUMNS.get(source, ()))
    select_exprs = (
        f"{parsed_columns.get(name) or parse_column(name)} AS {name}"
        for name in history_columns
    )
    return checked_df.selectExpr(*select_exprs, *LOAD_COLUMNS, *extra_columns)


def filter_complete_rows(
    valid_df: DataFrame, source: Source, *extra_columns: str
) -> DataFrame:
    """Apply ``cast_to_history_schema`` to valid rows and keep those that pass the completeness checks."""
    return filter_without_pushdown(
        cast_to_history_schema(valid_df, source, *extra_columns), is_complete(source)
    )


def is_complete(source: Source) -> str:
    """Return the SQL predicate that a valid, typed row must satisfy to be merged into history."""
    return all_of(REQUIREMENTS[source].values()) if source in REQUIREMENTS else "TRUE"
