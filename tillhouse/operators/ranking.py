"""Skew-tolerant row numbering and deduplication that never sends a very large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tillhouse.functions.sql import alias_columns, with_columns
from tillhouse.operators.census import HOT_GROUP_ROWS, KeyCensus
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.locations import LOCATION, with_row_location, flag_by_location
from tillhouse.sources.scratch import materialize


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group in the given order; null keys form a group.

    Spark also applies the limit before the shuffle, so each input task emits at most one row per hot key.
    """
    numbered_rows = rows.withColumn(
        "_position", F.row_number().over(_window(keys, order_by))
    )
    return numbered_rows.filter("_position = 1").drop("_position")


def first_per_group_in_place(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *,
    stage: bool = True,
) -> DataFrame:
    """Like ``first_per_group``, for wide rows with mostly unique keys. Only potential duplicates are shuffled."""
    unique_rows, duplicate_candidates = _split_duplicate_candidates(
        with_row_location(rows, stage=stage), keys
    )
    return union_all(
        [unique_rows, first_per_group(duplicate_candidates, keys, order_by)]
    )


def numbered_in_place(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    census: KeyCensus | None = None,
) -> DataFrame:
    """Like ``numbered``, for wide rows with mostly unique keys. Only potential duplicates are shuffled."""
    unique_rows, duplicate_candidates = _split_duplicate_candidates(
        with_row_location(rows, stage=False), keys
    )
    return union_all(
        [
            with_columns(unique_rows, **{name: "1L"}),
            numbered(duplicate_candidates, keys, order_by, name, census=census),
        ]
    )


def numbered(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    name: str,
    hot_rows: int = HOT_GROUP_ROWS,
    census: KeyCensus | None = None,
) -> DataFrame:
    """Add the column ``name`` to stored rows, numbering each group from 1 in the given order.

    Equivalent to ``row_number``, but handles skew. A window sends a whole group to one task, and a broken feed can
    give a third of all rows the same id, or a null id. Hot keys are detected by counting, unless ``census`` already
    provides a profile of these keys, and their rows are sorted and numbered in range partitions across the cluster.
    """
    row_number = F.row_number().over(_window(keys, order_by)).cast("bigint")
    is_hot = (census or KeyCensus(rows, {}, keys, hot_rows)).hot_condition()
    if is_hot is None:
        return rows.withColumn(name, row_number)
    partitioned = materialize(with_columns(rows, _hot=is_hot), partitionBy="_hot")
    skewed_rows, regular_rows = (
        partitioned.filter(condition).drop("_hot") for condition in ("_hot", "NOT _hot")
    )
    return union_all(
        [
            regular_rows.withColumn(name, row_number),
            _distributed_row_number(skewed_rows, keys, order_by, name),
        ]
    )


def _split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Split rows from ``with_row_location`` into those with a guaranteed unique key and potential duplicates."""
    # Hash collisions are harmless: the affected rows are just ranked unnecessarily.
    groups = rows.groupBy(xxhash64(*keys)).agg(
        *alias_columns(
            size="count(*)",
            file=f"max({LOCATION}.file)",
            number=f"max({LOCATION}.number)",
        )
    )
    flagged = flag_by_location(
        rows,
        groups.filter("size = 1").selectExpr(f"struct(file, number) AS {LOCATION}"),
        "_alone",
    )
    return [
        flagged.filter(condition).drop("_alone")
        for condition in ("_alone", "NOT _alone")
    ]


def _window(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    # Spark sorts on an 8-byte prefix of the first key before comparing whole rows. Business ids share that prefix,
    # while their hashes do not, so the hash goes first.
    return Window.partitionBy(xxhash64(*keys), *keys).orderBy(*order_by)


def _distributed_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Sort globally, then offset each row's position in its partition by its group's size in earlier partitions."""
    # The input partition id breaks ties, so that even exact duplicates spread over several range partitions.
    total_order = [*keys, *order_by, "_origin"]
    sorted_rows = materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*total_order)
        .sortWithinPartitions(*total_order)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_rows.groupBy(*keys, "_slice").agg(
        *alias_columns(_size="count(*)", _last_place="max(_place)")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (cumulative_count - col("_last_place")).alias("_offset")
    )
    with_offsets = join_null_safe(sorted_rows, materialize(offsets), [*keys, "_slice"])
    return with_columns(with_offsets, **{name: "_place + _offset"}).drop(
        "_origin", "_slice", "_place", "_offset"
    )
