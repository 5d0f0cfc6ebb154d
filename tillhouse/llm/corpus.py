"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    spark_partition_id,
    transform,
    xxhash64,
)

from tillhouse.functions.sql import quoted
from tillhouse.session import INITIAL_PARTITIONS, MAX_PARTITIONS, apply_session_defaults
from tillhouse.sources.scratch import staged

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

ROW_KEY_TYPE = "struct<doc_id: bigint, row_hash: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce(col(quoted(column)).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def doc_id() -> Column:
    """Return the document id cast to bigint."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(doc_id(), xxhash64(doc_id(), text_or_empty()).alias("row_hash"))


def hash_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic pseudorandom value in [0, 1)."""
    return pmod(xxhash64(*columns), lit(1 << 52)) / (1 << 52)


def sample_fraction(sample_size: int, total_rows: int) -> float:
    """Return the ``hash_uniform`` threshold for selecting ``sample_size`` rows, with a margin for sampling variance."""
    return (1.1 * sample_size + 50) / max(total_rows, 1)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns.

    Uses a generator because Spark would otherwise duplicate the expression in every downstream filter on its fields.
    """
    field_names = {name.lower() for name in df.select(struct).schema[0].dataType.names}
    other_columns = [
        quoted(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_columns, inline(array(struct)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is referenced repeatedly or in loops."""
    return transform(array(value), lambda x: func(x))[0]


def to_keyed_structs(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``document`` struct to avoid name collisions.

    The key's fields are made nullable to match stored keys. Otherwise, a join to stored keys would partition by a cast
    of the key, and a later operation on the key itself would shuffle the documents again.
    """
    return documents.select(
        row_key().cast(ROW_KEY_TYPE).alias("key"), F.struct("*").alias("document")
    )


def filter_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all columns of documents whose ``key`` is in ``keys``, keeping one arbitrary row per id and text."""
    matched_df = to_keyed_structs(documents).join(
        keys.select("key"), "key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (
        matched_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("document.*")
    )


def with_group_stats(df: DataFrame, *group_cols: str) -> DataFrame:
    """Add each group's ``first_id`` and ``group_size``. Requires a ``key`` column and non-null ``group_cols``.

    To handle skew, groups are salted with as many values as there are shuffle partitions, so even a dominant group is
    evenly distributed. Only its partial aggregates, one per salt, are combined in a single task.
    """
    num_salts = int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
    salted_df = df.withColumn("salt", pmod("key.row_hash", lit(num_salts)))
    subtotals = salted_df.groupBy(*group_cols, "salt").agg(
        F.min("key.doc_id").alias("least"), count("*").alias("size")
    )
    group_window = Window.partitionBy(*group_cols)
    totals = subtotals.select(
        *group_cols,
        "salt",
        F.min("least").over(group_window).alias("first_id"),
        F.sum("size").over(group_window).alias("group_size")
    )
    return salted_df.join(totals, [*group_cols, "salt"]).drop("salt")


@contextmanager
def sized_for(documents: DataFrame) -> Iterator[int]:
    """Temporarily use at least one shuffle partition per input split, and yield the partition count.

    Adaptive query execution coalesces small partitions but does not add any. Without this, the shuffle data per task
    would grow with the corpus.
    """
    spark = apply_session_defaults(documents.sparkSession)
    (num_splits,) = (
        documents.select(spark_partition_id().alias("split"))
        .selectExpr("max(split) + 1")
        .first()
    )
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        min(num_splits or 0, MAX_PARTITIONS),
    )
    with _temporary_conf(
        spark, _SHUFFLE_PARTITIONS_KEY, str(num_partitions)
    ), ExitStack() as stack:
        if (
            int(spark.conf.get(INITIAL_PARTITIONS, None) or num_partitions)
            < num_partitions
        ):
            stack.enter_context(
                _temporary_conf(spark, INITIAL_PARTITIONS, str(num_partitions))
            )
        yield num_partitions


@contextmanager
def steps(documents: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a DataFrame in shared storage and reads it back for use within the context.

    Staged data survives executor loss, so upstream shuffle files are no longer needed and are cleaned up immediately.
    Shuffle partitions are configured by ``sized_for(documents)``.
    """
    with sized_for(documents), _temporary_conf(
        documents.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"
    ), ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(df, compression="zstd"))


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
