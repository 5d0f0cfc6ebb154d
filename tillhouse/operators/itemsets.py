"""Exact frequent itemsets of bounded size, mined level by level with Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth has no itemset size limit, so five baskets that share thirty items would produce a billion itemsets.
Here a basket generates a candidate only if two of its subsets are already known to be frequent.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, staged

_MASK_BITS = 63

# Large baskets are split across tasks, with one slice for every this many items.
SLICE_ITEMS = 256


def frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    max_size: int,
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` string items that occur in at least ``min_baskets`` baskets.

    Returns ``items`` in ascending order, ``basket_count``, and ``lift``: the ratio of observed support to the support
    expected if the items were independent.
    """
    with ExitStack() as stack:
        basket_items_df = stack.enter_context(
            staged(df.select(*basket_cols, col(item_col).alias("item")).distinct())
        )
        sizes_df = stack.enter_context(
            staged(
                basket_items_df.groupBy(*basket_cols).agg(
                    *alias_columns(width="count(*)")
                )
            )
        )
        total_baskets = sizes_df.count()
        annotated_df = _with_slices(
            _with_largest_basket_bit(
                basket_items_df, sizes_df, basket_cols, min_baskets - 1
            ),
            sizes_df,
            basket_cols,
        )
        occurrences_df = _frequent_items(annotated_df, min_baskets, total_baskets)
        level_dfs = []
        for size in range(2, max_size + 1):
            occurrences_df = stack.enter_context(staged(occurrences_df))
            small_basket_candidates_df, large_baskets_df = _generate_candidates(
                occurrences_df.filter("slices = 1"), basket_cols
            ), occurrences_df.filter("slices > 1")
            if size < max_size:
                small_basket_candidates_df = stack.enter_context(
                    staged(small_basket_candidates_df)
                )
            candidates_df = union_all(
                [
                    small_basket_candidates_df,
                    _generate_candidates(large_baskets_df, basket_cols),
                ]
            )
            counts_df = candidates_df.groupBy("prefix", "item").agg(
                *alias_columns(
                    basket_count="count(*) + bit_count(max(in_widest))",
                    chance="max(prefix_share * share)",
                )
            )
            frequent_df = materialize(
                counts_df.filter(col("basket_count") >= min_baskets)
            )
            level_dfs.append(frequent_df)
            small_basket_frequent_df = small_basket_candidates_df.join(
                frequent_df, ["prefix", "item"], "left_semi"
            )
            occurrences_df = union_all(
                [
                    small_basket_frequent_df,
                    _lookup_frequent_candidates(
                        large_baskets_df, frequent_df, basket_cols
                    ),
                ]
            )
    return union_all(level_dfs).selectExpr(
        "array_append(prefix, item) AS items",
        "basket_count",
        f"basket_count / {total_baskets} / chance AS lift",
    )


def _with_largest_basket_bit(
    basket_items_df: DataFrame,
    sizes_df: DataFrame,
    basket_cols: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Assign a unique ``bit`` to each of the ``top_n`` largest baskets (at most ``_MASK_BITS``); null for the rest."""
    largest_df = sizes_df.orderBy(desc("width"), *basket_cols).limit(
        min(top_n, _MASK_BITS)
    )
    bits_df = largest_df.selectExpr(
        *basket_cols,
        f"shiftleft(1L, row_number() OVER (ORDER BY {', '.join(basket_cols)}) - 1) AS bit",
    )
    return basket_items_df.join(broadcast(bits_df), list(basket_cols), "left")


def _with_slices(
    basket_items_df: DataFrame, sizes_df: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Add ``slices``, the number of tasks to split each basket across."""
    large_baskets_df = sizes_df.filter(f"width > {SLICE_ITEMS}").selectExpr(
        *basket_cols, f"ceil(width / {SLICE_ITEMS}) AS slices"
    )
    return with_columns(
        basket_items_df.join(materialize(large_baskets_df), list(basket_cols), "left"),
        slices="coalesce(slices, 1)",
    )


def _frequent_items(
    annotated_df: DataFrame, min_baskets: int, total_baskets: int
) -> DataFrame:
    """Return the occurrences of frequent items, excluding the largest baskets.

    An itemset found in ``min_baskets`` baskets must occur in one outside the ``min_baskets - 1`` largest. Those can
    therefore skip candidate generation, which would be prohibitively expensive for a basket with half the catalogue.
    They still count towards support: each item's ``in_widest`` bitmask records which of them contain it.
    """
    item_counts_df = annotated_df.groupBy("item").agg(
        *alias_columns(baskets="count(*)", in_widest="coalesce(bit_or(bit), 0)")
    )
    frequent_df = item_counts_df.filter(col("baskets") >= min_baskets)
    occurrences_df = lookup_join(
        annotated_df.filter("bit IS NULL"), frequent_df, ["item"], "inner"
    )
    return with_columns(
        occurrences_df,
        prefix="CAST(array() AS ARRAY<STRING>)",
        prefix_share="1D",
        share=f"baskets / {total_baskets}",
    ).drop("bit", "baskets")


def _generate_candidates(
    occurrences_df: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Generate candidates by self-joining each basket's frequent itemsets that differ only in their last item."""
    left_df = with_columns(occurrences_df, slice="pmod(xxhash64(item), slices)")
    right_df = _alias_as_next_item(
        with_columns(occurrences_df, slice="explode(sequence(0L, slices - 1))"),
        [*basket_cols, "slice"],
    )
    return _merge_itemset_pairs(
        left_df.join(right_df, [*basket_cols, "prefix", "slice"]).filter(
            "item < next_item"
        ),
        basket_cols,
    )


def _lookup_frequent_candidates(
    occurrences_df: DataFrame, frequent_df: DataFrame, basket_cols: Sequence[str]
) -> DataFrame:
    """Look up the candidates that are in ``frequent_df``, without rerunning ``_generate_candidates`` on large baskets."""
    extensions_df = frequent_df.selectExpr(
        "slice(prefix, 1, size(prefix) - 1) AS prefix",
        "element_at(prefix, -1) AS item",
        "item AS next_item",
    )
    candidates_df = occurrences_df.join(extensions_df, ["prefix", "item"])
    return _merge_itemset_pairs(
        candidates_df.join(
            _alias_as_next_item(occurrences_df, basket_cols),
            [*basket_cols, "prefix", "next_item"],
        ),
        basket_cols,
    )


def _alias_as_next_item(
    occurrences_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    alias_exprs = (
        "item AS next_item",
        "share AS next_share",
        "in_widest AS next_in_widest",
    )
    return occurrences_df.selectExpr(*join_keys, "prefix", *alias_exprs)


def _merge_itemset_pairs(pairs_df: DataFrame, basket_cols: Sequence[str]) -> DataFrame:
    return pairs_df.selectExpr(
        *basket_cols,
        "slices",
        "array_append(prefix, item) AS prefix",
        "next_item AS item",
        "prefix_share * share AS prefix_share",
        "next_share AS share",
        "in_widest & next_in_widest AS in_widest",
    )
