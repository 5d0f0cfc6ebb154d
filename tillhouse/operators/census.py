"""Profile the key columns of a wide DataFrame in one pass to find unmatched foreign keys and hot keys.

Few sales reference missing master data, and few ids are heavily skewed. Finding them up front lets a second pass check
foreign keys against short lists, instead of shuffling the rows once per large master table, and split the hot keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literal, alias_columns, quoted
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize_by_partition

# Skew threshold: the maximum rows of one group that a single task sorts in excess of an even share.
HOT_GROUP_ROWS = 250_000

# Groups are counted by hash bucket, which bounds the per-task counters and the hot bucket list for any input.
_BUCKETS = 16_384
_SIZES, _TOTAL = "sizes", "total"


class KeyCensus:
    """Profiles ``rows`` for foreign keys missing from their ``known`` tables and for hot groups by ``group_cols``."""

    def __init__(
        self,
        rows: DataFrame,
        known: Mapping[str, DataFrame],
        group_cols: Sequence[str] = (),
        hot_rows: int = HOT_GROUP_ROWS,
    ):
        self._bucket = (
            f"pmod(xxhash64({', '.join(map(quoted, group_cols))}), {_BUCKETS})"
        )
        self._hot_rows = hot_rows
        self._lists: dict[str, DataFrame] = {}
        if not known and not group_cols:
            return
        stack_args = [f"{literal(key)}, {key}" for key in known]
        if group_cols:
            stack_args += [
                f"'{_SIZES}', string({self._bucket})",
                f"'{_SIZES}', '{_TOTAL}'",
            ]
        key_dfs = [
            rows.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, value)",
                "FALSE AS is_known",
            ),
            *(
                known[key].select(
                    *alias_columns(kind=literal(key), value=key, is_known="TRUE")
                )
                for key in known
            ),
        ]
        counts_df = (
            union_all(key_dfs)
            .groupBy("kind", "value")
            .agg(*alias_columns(rows="count(*)", found="bool_or(is_known)"))
        )
        anomalies_df = counts_df.filter(
            f"NOT found AND (kind <> '{_SIZES}' OR rows > {hot_rows})"
        ).drop("found")
        self._lists = (
            materialize_by_partition(anomalies_df, by="kind")
            if known
            else {_SIZES: anomalies_df}
        )

    def with_flag(self, rows: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add the boolean column ``flag_col``, true where ``key`` has an exact match in its reference table.

        ``rows`` must be a subset of the profiled rows.
        """
        if key not in self._lists:
            return rows.selectExpr("*", f"{key} IS NOT NULL AS {flag_col}")
        unmatched_df = self._lists[key].select(
            *alias_columns(**{key: "value", flag_col: "FALSE"})
        )
        flag_expr = f"coalesce({flag_col}, {key} IS NOT NULL) AS {flag_col}"
        return rows.join(unmatched_df, key, "left").selectExpr(
            *map(quoted, rows.columns), flag_expr
        )

    def hot_condition(self) -> str | None:
        """Return a SQL predicate matching hot groups and the few that share their buckets, or None if none are hot."""
        bucket_sizes = (
            dict(self._lists[_SIZES].select("value", "rows").collect())
            if _SIZES in self._lists
            else {}
        )
        threshold = self._hot_rows + 2 * bucket_sizes.pop(_TOTAL, 0) / _BUCKETS
        hot_buckets = sorted(
            bucket
            for bucket, row_count in bucket_sizes.items()
            if row_count > threshold
        )
        return f"{self._bucket} IN ({', '.join(hot_buckets)})" if hot_buckets else None
