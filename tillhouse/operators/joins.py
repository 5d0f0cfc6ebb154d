"""Joins that stay balanced under key skew.

None of these force a broadcast. Spark broadcasts a side that is under its size threshold. Otherwise it shuffles both
sides, and adaptive query execution (AQE) splits the partition of a hot key, such as the walk-in customer, across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.functions.sql import all_of, quoted, with_columns


def lookup_join(
    df: DataFrame, entries: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to the lookup table ``entries``, which was just grouped by the join keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but a side grouped by the join keys
    would reuse its existing partitioning. Wrapping one key in a no-op expression forces a new shuffle on that side.
    """
    return df.join(
        with_columns(
            entries, **{join_keys[0]: f"greatest({join_keys[0]}, {join_keys[0]})"}
        ),
        list(join_keys),
        how,
    )


def with_exists_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where ``key`` has an exact match in ``lookup_df``. No rows are dropped or duplicated."""
    joined_df = lookup_join(
        df, lookup_df.select(key).distinct().withColumn(flag_col, lit(True)), [key]
    )
    return joined_df.selectExpr(
        *map(quoted, df.columns), f"coalesce({flag_col}, FALSE) AS {flag_col}"
    )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left or anti join with null-safe equality, keeping only the left side's copy of the keys."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    condition = expr(all_of(f"{key} <=> {alias}" for key, alias in aliases.items()))
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
