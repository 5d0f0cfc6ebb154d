"""Reconcile sale amounts against list prices, their component amounts and previously reported figures."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions.money import ZERO_AMOUNT, amount_difference, ratio
from tillhouse.functions.parsing import parse_column
from tillhouse.functions.sql import any_of, alias_columns, with_columns
from tillhouse.functions.text import is_not_blank
from tillhouse.functions.times import utc_day
from tillhouse.history.jobs import get_rows_to_merge
from tillhouse.operators.asof import asof_join
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import first_per_group
from tillhouse.quality.checks import get_valid_rows
from tillhouse.registry import PRODUCTS, SALES
from tillhouse.sources.warehouse import Tables

# Differences up to this amount are treated as point-of-sale rounding.
ROUNDING_TOLERANCE = "0.01"


def sales_off_list_price(tables: Tables) -> DataFrame:
    """Return raw sales whose unit price differs from the list price in effect at the end of the sale date."""
    prices_df = union_all(
        [
            tables.read(PRODUCTS.history_table).select(
                "product_id", "load_timestamp", "price"
            ),
            tables.read(PRODUCTS.raw_table).select(
                "product_id",
                "load_timestamp",
                *alias_columns(price=parse_column("price")),
            ),
        ]
    )
    valid_prices_df = prices_df.filter(
        f"{is_not_blank('product_id')} AND load_timestamp IS NOT NULL AND price > 0"
    ).selectExpr(
        "product_id",
        f"{utc_day('load_timestamp')} AS day",
        "price AS list_price",
        "load_timestamp AS price_loaded_at",
    )
    closing_prices_df = first_per_group(
        valid_prices_df,
        ["product_id", "day"],
        [desc("price_loaded_at"), desc("list_price")],
    )
    sales_df = tables.read(SALES.raw_table).select(
        "pipeline_run_id",
        "order_id",
        "product_id",
        *alias_columns(
            day=parse_column("sale_date"), unit_price=parse_column("unit_price")
        ),
    )
    return (
        asof_join(sales_df, closing_prices_df, "product_id", "day")
        .filter("unit_price <> list_price")
        .selectExpr(
            "pipeline_run_id",
            "order_id",
            "product_id",
            "day AS sale_date",
            "unit_price",
            "list_price",
            "price_loaded_at",
            f"{ratio('unit_price', 'list_price')} AS price_ratio",
        )
    )


def amount_reconciliation(tables: Tables) -> DataFrame:
    """Count orders per store and day whose amount differs from quantity * price - discount + tax.

    ``net_difference`` is null if an individual difference or their sum overflows the amount type.
    """
    measures = (
        "sale_amount",
        "quantity",
        "unit_price",
        "discount_amount",
        "tax_amount",
    )
    sales_df = with_columns(
        tables.read(SALES.history_table),
        unchecked=any_of(f"{measure} IS NULL" for measure in measures),
        difference=amount_difference(*measures),
    )
    # When all five measures are non-null, a null difference can only mean overflow.
    is_mismatched = (
        f"NOT unchecked AND coalesce(abs(difference) > {ROUNDING_TOLERANCE}, TRUE)"
    )
    has_overflow = "bool_or(NOT unchecked AND difference IS NULL)"
    return sales_df.groupBy("store_id", "sale_date").agg(
        *alias_columns(
            order_count="count(*)",
            unchecked_orders="count_if(unchecked)",
            mismatched_orders=f"count_if({is_mismatched})",
            net_difference=f"IF({has_overflow}, NULL, try_sum(IF({is_mismatched}, difference, {ZERO_AMOUNT})))",
        )
    )


def pending_restatements(tables: Tables, now: datetime) -> DataFrame:
    """Return the order and amount changes that merging all runs would cause for each date in sales history.

    Late-arriving orders and corrections restate dates that were already reported. This identifies them before the merge.
    """
    pending_df = get_rows_to_merge(get_valid_rows(tables, SALES, now), SALES)
    history_df = tables.read(SALES.history_table).selectExpr(
        "order_id", "struct(sale_date, sale_amount) AS before"
    )
    orders_df = history_df.join(
        pending_df.selectExpr("order_id", "struct(sale_date, sale_amount) AS after"),
        "order_id",
        "full",
    )
    # Unpivot each order into two rows: one for its current sale date and one for its post-merge sale date.
    unpivoted_df = with_columns(orders_df, after="coalesce(after, before)").selectExpr(
        "before.sale_date IS DISTINCT FROM after.sale_date AS moved",
        "before.sale_amount IS DISTINCT FROM after.sale_amount AS repriced",
        "stack(2, FALSE, before, TRUE, after) AS (is_after, sale)",
    )
    daily_df = unpivoted_df.groupBy(*alias_columns(sale_date="sale.sale_date")).agg(
        *alias_columns(
            orders_before="count_if(NOT is_after)",
            orders_added="count_if(is_after AND moved)",
            orders_removed="count_if(NOT is_after AND moved)",
            orders_repriced="count_if(is_after AND repriced AND NOT moved)",
            amount_before="sum(sale.sale_amount) FILTER (WHERE NOT is_after)",
            amount_after="sum(sale.sale_amount) FILTER (WHERE is_after)",
        )
    )
    has_changes = "orders_added + orders_removed + orders_repriced > 0"
    return daily_df.filter(
        f"sale_date IS NOT NULL AND orders_before > 0 AND {has_changes}"
    )
