"""Recommend products for each customer's next purchase.

This is a mixture model: a customer picks a category according to their preferences, then a product in proportion to
its number of buyers. Preferences are smoothed towards the chain-wide distribution, so a customer with one purchase
mostly gets best sellers, while a frequent customer mostly gets products from the categories they buy.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number

from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.functions.text import upper_trimmed
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import numbered
from tillhouse.registry import WALK_IN_CUSTOMER
from tillhouse.reports.detail import join_dimension_attributes
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.scratch import materialize, staged
from tillhouse.sources.warehouse import Tables, Warehouse
from tillhouse.star.model import FACT_TABLE, PRODUCT

PRODUCT_POPULARITY = TableSpec(
    "product_popularity",
    """product_id string, category string, category_share double, chain_share double, category_rank bigint,
    chain_rank bigint""",
)

# Pseudocount: the chain-wide prior has the same weight as this many purchased products.
_SMOOTHING = 4


def recommend_to_all(warehouse: Warehouse, star: Tables) -> DataFrame:
    """Train on the fact table and generate recommendations for every known customer in it."""
    purchases = get_purchased_products(star)
    train_popularity(warehouse, purchases)
    return recommend(warehouse, purchases)


def get_purchased_products(star: Tables) -> DataFrame:
    """Return the distinct products bought by each known customer, with their category."""
    sales = star.read(FACT_TABLE).filter(col("customer_id") != WALK_IN_CUSTOMER)
    purchases = join_dimension_attributes(
        sales.select("customer_id", "product_id").distinct(), star, PRODUCT
    )
    category_expr = f"coalesce({upper_trimmed('product_category')}, '') AS category"
    return materialize(purchases.selectExpr("customer_id", "product_id", category_expr))


def train_popularity(warehouse: Warehouse, purchases: DataFrame) -> None:
    """Store each product's buyer share and rank, both within its category and chain-wide."""
    with staged(
        purchases.groupBy("category", "product_id").agg(
            *alias_columns(buyers="count(*)")
        )
    ) as buyer_counts:
        sort_order = [desc("buyers"), asc("product_id")]
        category_ranked = numbered(
            buyer_counts, ["category"], sort_order, "category_rank"
        )
        ranked = numbered(
            with_columns(category_ranked, chain="TRUE"),
            ["chain"],
            sort_order,
            "chain_rank",
        )
        category_totals = buyer_counts.groupBy("category").agg(
            *alias_columns(category_buyers="sum(buyers)")
        )
        popularity = lookup_join(ranked, category_totals, ["category"]).selectExpr(
            "product_id",
            "category",
            "buyers / category_buyers AS category_share",
            f"buyers / {purchases.count()} AS chain_share",
            "category_rank",
            "chain_rank",
        )
        warehouse.table(PRODUCT_POPULARITY).overwrite(popularity)


def recommend(
    warehouse: Warehouse, purchases: DataFrame, offers: int = 10
) -> DataFrame:
    """Return each customer's top unpurchased products; ``score`` is the probability of buying the product next.

    The result matches scoring every product for every customer, but avoids the cross join. The ranking within a
    category is the same for all customers, so only its top N products are candidates, where N is the number the
    customer has bought in that category plus ``offers``. The same applies to the chain-wide ranking. The candidate set
    therefore grows at most linearly with the number of purchases.
    """
    popularity = warehouse.read(PRODUCT_POPULARITY)
    preferences = purchases.groupBy("customer_id", "category").agg(
        *alias_columns(owned_in_category="count(*)")
    )
    customer_totals = purchases.groupBy("customer_id").agg(
        *alias_columns(owned_in_all="count(*)")
    )
    category_ranks = with_columns(
        preferences, category_rank=f"explode(sequence(1, owned_in_category + {offers}))"
    )
    chain_ranks = with_columns(
        customer_totals, chain_rank=f"explode(sequence(1, owned_in_all + {offers}))"
    )
    candidates = union_all(
        [
            category_ranks.join(popularity, ["category", "category_rank"]),
            chain_ranks.join(popularity, "chain_rank"),
        ]
    )
    # If a product is in both candidate sets, max picks the category row, which has the full weight.
    weight_expr = f"max(coalesce(owned_in_category, 0) * category_share + {_SMOOTHING} * chain_share)"
    weighted_candidates = candidates.groupBy("customer_id", "product_id").agg(
        *alias_columns(weight=weight_expr)
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("weight"), "product_id"
    )
    return (
        weighted_candidates.join(purchases, ["customer_id", "product_id"], "left_anti")
        .withColumn("offer_rank", row_number().over(rank_window))
        .filter(col("offer_rank") <= offers)
        .join(customer_totals, "customer_id")
        .selectExpr(
            "customer_id",
            "CAST(offer_rank AS BIGINT) AS offer_rank",
            "product_id",
            f"weight / (owned_in_all + {_SMOOTHING}) AS score",
        )
    )
