"""Market basket analysis: find products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.registry import WALK_IN_CUSTOMER
from tillhouse.sources.warehouse import Tables
from tillhouse.star.model import FACT_TABLE

BASKET_KEY = ("customer_id", "store_id", "sale_date")


def frequent_product_sets(
    star: Tables, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Return the product sets that appear in at least ``min_baskets`` baskets, with their lift.

    A basket is one customer's purchases in one store on one day. The walk-in customer is excluded because that ID is
    shared by many people.
    """
    purchases = star.read(FACT_TABLE).filter(col("customer_id") != WALK_IN_CUSTOMER)
    return frequent_itemsets(
        purchases, BASKET_KEY, "product_id", min_baskets, max_size
    ).selectExpr(
        "array_join(items, '|') AS product_ids",
        "CAST(size(items) AS BIGINT) AS set_size",
        "basket_count",
        "lift",
    )
