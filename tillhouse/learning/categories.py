"""Predict a product's category from its name and brand with naive Bayes.

The model is a table with one row per observed token and category pair, and scoring is a join, so the model need not
fit on one machine. A token's per-category probability is interpolated with its overall probability (Jelinek-Mercer
smoothing). A token then has the same weight in every category that lacks it and cancels out, so the sparse join is
exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, log1p

from tillhouse.functions.sql import literal, alias_columns, quoted, with_columns
from tillhouse.functions.text import is_not_blank, lower_trimmed, upper_trimmed
from tillhouse.operators.joins import join_null_safe, lookup_join
from tillhouse.registry import PRODUCTS
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.scratch import materialize, staged
from tillhouse.sources.warehouse import Tables, Warehouse

# ``prior`` is the category's share of products; ``evidence`` is the token's contribution to the log-likelihood.
CATEGORY_MODEL = TableSpec(
    "product_category_model",
    "token string, category string, prior double, evidence double",
)

# Interpolation weight of a token's overall probability across all categories.
_SMOOTHING = 0.05

_CATEGORY = f"nullif({upper_trimmed('category')}, '')"
_DESCRIPTION = ("product_name", "brand")

# Split the name into words and add the brand as one token. Digits in names are uninformative model numbers.
_WORD = literal(r"[\p{L}\p{M}]+")
_BRAND = literal("brand:")
_TOKEN = f"""explode(array_append(
    array_distinct(regexp_extract_all(lower(coalesce(product_name, '')), {_WORD}, 0)),
    {_BRAND} || coalesce({lower_trimmed("brand")}, '')
))"""


def categorise_products(warehouse: Warehouse) -> DataFrame:
    """Train on product history and suggest a category for each delivered product that has none in history."""
    train_category_model(warehouse)
    return suggest_categories(
        warehouse, materialize(find_uncategorised_products(warehouse))
    )


def train_category_model(warehouse: Warehouse) -> None:
    """Train on the categorised products in the history table and store the model."""
    tokens = _read_categorised_products(warehouse).select(
        *alias_columns(category=_CATEGORY, token=_TOKEN)
    )
    with staged(
        tokens.groupBy("category", "token").agg(*alias_columns(together="count(*)"))
    ) as pairs:
        # Every product has exactly one brand token, so counting brand tokens counts products.
        aggs = alias_columns(
            tokens="sum(together)",
            products=f"sum(IF(startswith(token, {_BRAND}), together, 0))",
        )
        totals = pairs.agg(*aggs).first()
        joined = lookup_join(pairs, pairs.groupBy("category").agg(*aggs), ["category"])
        counts = lookup_join(
            joined,
            pairs.groupBy("token").agg(*alias_columns(anywhere="sum(together)")),
            ["token"],
        )
        lift = expr("together / tokens / anywhere") * totals.tokens
        prior = col("products") / totals.products
        evidence = log1p((1 - _SMOOTHING) / _SMOOTHING * lift)
        model = counts.select(
            "token", "category", prior.alias("prior"), evidence.alias("evidence")
        )
        warehouse.table(CATEGORY_MODEL).overwrite(model)


def find_uncategorised_products(tables: Tables) -> DataFrame:
    """Return each delivered ID, name and brand with no category in history, plus its delivered category, if any."""
    raw_df = tables.read(PRODUCTS.raw_table).filter(is_not_blank("product_id"))
    products = raw_df.groupBy("product_id", *_DESCRIPTION).agg(
        *alias_columns(delivered_category=f"min({_CATEGORY})")
    )
    return products.join(_read_categorised_products(tables), "product_id", "left_anti")


def suggest_categories(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Add ``suggested_category`` and ``confidence`` using the stored model, or null and 0 if there is no model.

    Products with no known tokens get the most frequent category. Ties go to the category that sorts first.
    """
    model = warehouse.read(CATEGORY_MODEL)
    majority = model.orderBy(desc("prior"), "category").first()
    if majority is None:
        return with_columns(
            products, suggested_category="CAST(NULL AS STRING)", confidence="0D"
        )

    descriptions = products.select(*_DESCRIPTION).distinct()
    matches = (
        with_columns(descriptions, token=_TOKEN).join(model, "token").drop("token")
    )
    # Of the categories that share no token with a product, only the majority class can score highest.
    fallback = {
        "category": lit(majority.category),
        "prior": lit(majority.prior),
        "evidence": lit(0.0),
    }
    candidates = matches.unionByName(descriptions.withColumns(fallback)).groupBy(
        *_DESCRIPTION, "category", "prior"
    )
    # Sum as decimals so that ties do not depend on floating-point summation order.
    with staged(
        candidates.agg(
            *alias_columns(cost="-ln(prior) - sum(CAST(evidence AS DECIMAL(18,12)))")
        )
    ) as costs:
        suggestions = materialize(_select_most_likely_category(costs))
    with_suggestions = join_null_safe(products, suggestions, _DESCRIPTION)
    return with_suggestions.select(
        *map(quoted, products.columns), "suggested_category", "confidence"
    )


def _select_most_likely_category(costs: DataFrame) -> DataFrame:
    """Return the lowest-cost category for each description, with its posterior probability.

    Categories absent from ``costs`` contribute only their prior to the normalising constant.
    """
    min_costs = materialize(
        costs.groupBy(*_DESCRIPTION).agg(*alias_columns(least="min(cost)"))
    )
    odds = "sum(exp(least - cost)) + greatest(1 - sum(prior), 0) * exp(min(cost))"
    return (
        join_null_safe(costs, min_costs, _DESCRIPTION)
        .groupBy(*_DESCRIPTION)
        .agg(
            *alias_columns(
                suggested_category="min(category) FILTER (WHERE cost = least)",
                confidence=f"1 / ({odds})",
            )
        )
    )


def _read_categorised_products(tables: Tables) -> DataFrame:
    return tables.read(PRODUCTS.history_table).filter(is_not_blank("category"))
