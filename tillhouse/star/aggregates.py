"""Materialized daily aggregates for dashboards. Measures are additive, so each date can be refreshed independently."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.sql import alias_columns
from tillhouse.operators.merge import aggregate_for_write, refresh_partitions
from tillhouse.session import map_concurrently
from tillhouse.sources.table import Partitions
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import CUSTOMER, FACT_TABLE, PRODUCT, STORE, Dimension

# The aggregate expression for each measure. The fact table has one row per order.
SALES_TOTALS = {
    "total_orders": "count(*)",
    "total_quantity_sold": "sum(quantity)",
    "total_sales_amount": "sum(sale_amount)",
}
ALL_TOTALS = {
    **SALES_TOTALS,
    "total_discount_amount": "sum(discount_amount)",
    "total_tax_amount": "sum(tax_amount)",
}

# A single fact row's contribution to each measure.
_MEASURE_EXPRS = {
    "total_orders": "1L",
    "total_quantity_sold": "quantity",
    "total_sales_amount": "sale_amount",
    "total_discount_amount": "discount_amount",
    "total_tax_amount": "tax_amount",
}


@dataclass(frozen=True)
class DailyAggregate:
    """An aggregate grouped by sale date and, optionally, one dimension.

    A ``sparse`` aggregate has few sales per dimension member per day, so it has nearly as many rows as the fact table.
    ``finer`` names a finer-grained aggregate that rolls up to this one.
    """

    name: str
    table: str
    dimension: Dimension | None
    totals: dict[str, str]
    sparse: bool = False
    finer: str | None = None

    def of(self, facts_df: DataFrame) -> DataFrame:
        """Compute the aggregate from fact rows."""
        return self._grouped(facts_df, self.totals)

    def rolled_up(self, finer_df: DataFrame) -> DataFrame:
        """Compute the aggregate by rolling up the ``finer`` aggregate."""
        return self._grouped(
            finer_df, {measure: f"sum({measure})" for measure in self.totals}
        )

    def arranged(self, facts_df: DataFrame) -> DataFrame:
        """Compute the aggregate, partitioned for writing so that each task holds only a few dates."""
        if not self.sparse:
            return self.of(facts_df).hint("rebalance", "sale_date")
        key = self.dimension.key
        totals_df = aggregate_for_write(
            facts_df,
            "sale_date",
            key,
            **{measure: _MEASURE_EXPRS[measure] for measure in self.totals},
        )
        return totals_df.selectExpr(
            "sale_date",
            key,
            f"{surrogate_key(key)} AS {self.dimension.surrogate}",
            *self.totals,
        )

    def _grouped(self, df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
        dimension_keys = (
            (self.dimension.key, self.dimension.surrogate) if self.dimension else ()
        )
        return df.groupBy("sale_date", *dimension_keys).agg(*alias_columns(**agg_exprs))


DAILY = DailyAggregate(
    "daily", "mv_daily_sales_summary", None, ALL_TOTALS, finer="store"
)
DAILY_PRODUCT = DailyAggregate(
    "product", "mv_daily_product_sales", PRODUCT, ALL_TOTALS, sparse=True
)
DAILY_STORE = DailyAggregate("store", "mv_daily_store_sales", STORE, ALL_TOTALS)
DAILY_CUSTOMER = DailyAggregate(
    "customer", "mv_daily_customer_sales", CUSTOMER, SALES_TOTALS, sparse=True
)
AGGREGATES = (DAILY, DAILY_PRODUCT, DAILY_STORE, DAILY_CUSTOMER)


def refresh_aggregates(
    warehouse: Warehouse, aggregates: Sequence[DailyAggregate] = AGGREGATES
) -> dict[str, Partitions]:
    """Refresh the date partitions where facts were inserted, updated or moved out. Return them by aggregate name."""

    def refresh_from_facts(aggregate: DailyAggregate) -> None:
        table = warehouse.table(aggregate.table)
        refreshed[aggregate.name] = refresh_partitions(
            table, fact_table, aggregate.arranged, arranged=True
        )
        refresh_rollups(aggregate)

    def refresh_rollups(source: DailyAggregate) -> None:
        source_table = warehouse.table(source.table)
        for rollup in (
            aggregate for aggregate in aggregates if aggregate.finer == source.name
        ):
            refreshed[rollup.name] = refresh_partitions(
                warehouse.table(rollup.table),
                fact_table,
                rollup.rolled_up,
                through=source_table,
            )
            refresh_rollups(rollup)

    fact_table = warehouse.table(FACT_TABLE)
    refreshed = dict.fromkeys(aggregate.name for aggregate in aggregates)
    map_concurrently(
        warehouse.spark,
        refresh_from_facts,
        [aggregate for aggregate in aggregates if aggregate.finer not in refreshed],
    )
    return refreshed
