"""Point-in-time joins. Rows and events are sorted into one timeline to avoid comparing each row with every event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, last, struct

from tillhouse.functions.sql import with_columns
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join


def asof_join(
    df: DataFrame, changes_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row to the latest change for its key on or before its date, dropping rows with no such change.

    ``changes_df`` must have at most one row per key and date. The timeline holds each key's distinct dates rather than
    its rows, so its size is bounded by the date range regardless of key skew.
    """
    value_cols = [
        column for column in changes_df.columns if column not in (key, date_col)
    ]
    timeline_df = union_all(
        [
            changes_df.select(key, date_col, struct(*value_cols).alias("_change")),
            df.select(key, date_col).distinct(),
        ]
    )
    asof_window = Window.partitionBy(key).orderBy(date_col)
    effective_df = (
        timeline_df.withColumn(
            "_in_force", last("_change", ignorenulls=True).over(asof_window)
        )
        .filter("_change IS NULL AND _in_force IS NOT NULL")
        .select(key, date_col, "_in_force.*")
    )
    return lookup_join(df, effective_df, [key, date_col], "inner")


def with_next_event(
    df: DataFrame,
    row_time_col: str,
    events_df: DataFrame,
    event_time_col: str,
    key: str,
) -> DataFrame:
    """Add ``event_time_col``: the time of the key's first event strictly after ``row_time_col``, or null if none.

    Each key's timeline is partitioned by hour to spread hot keys across tasks. The lookup checks the row's own hour
    first, then falls back to the earliest event in any later hour.
    """
    timeline_df = union_all(
        [
            with_columns(df, _at=f"unix_micros({row_time_col})"),
            events_df.filter(f"{event_time_col} IS NOT NULL").selectExpr(
                key,
                f"unix_micros({event_time_col}) AS _at",
                f"{event_time_col} AS _event",
            ),
        ]
    ).withColumn("_hour", expr("_at DIV 3600000000"))
    later_in_hour = (
        Window.partitionBy(key, "_hour")
        .orderBy(desc("_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    later_hours = (
        Window.partitionBy(key)
        .orderBy(desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    after_hour_df = timeline_df.groupBy(key, "_hour").agg(
        F.min(F.min("_event")).over(later_hours).alias("_after_hour")
    )
    within_hour_df = timeline_df.withColumn(
        "_within_hour", F.min("_event").over(later_in_hour)
    ).filter("_event IS NULL")
    return within_hour_df.join(after_hour_df, [key, "_hour"], "left").select(
        *df.columns, coalesce("_within_hour", "_after_hour").alias(event_time_col)
    )
