"""Column profiling for the raw tables, used to design validation rules and set thresholds."""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import literals, alias_columns, with_columns
from tillhouse.functions.text import trimmed
from tillhouse.operators.frames import constant_frame, union_all
from tillhouse.registry import SOURCES, Source
from tillhouse.sources.warehouse import Tables


def profile_raw_columns(tables: Tables) -> DataFrame:
    """Profile each business column: null, blank, padded and distinct counts, maximum length and most frequent value.

    Each table is scanned once. Value counts are partially aggregated before the shuffle, so a skewed value produces one
    row per task, and all metrics are derived from those counts. Columns are identified by index until the final
    projection because the table and column names would use more task memory than the values.
    """
    columns = [
        (source.raw_table, column) for source in SOURCES for column in source.columns
    ]

    def unpivot_source(source: Source) -> DataFrame:
        stack_args = ", ".join(
            f"{columns.index((source.raw_table, name))}, {name}"
            for name in source.columns
        )
        stack_expr = f"stack({len(source.columns)}, {stack_args}) AS (number, value)"
        return tables.read(source.raw_table).selectExpr(stack_expr, "1L AS cells")

    # Add a zero-count null row per column so that columns of empty tables still appear in the output.
    placeholders_df = constant_frame(
        tables.spark,
        [(index, None, 0) for index in range(len(columns))],
        "number int, value string, cells bigint",
    )
    unpivoted_df = union_all([*map(unpivot_source, SOURCES), placeholders_df])
    value_counts_df = unpivoted_df.groupBy("number", "value").agg(
        *alias_columns(cells="sum(cells)")
    )
    profiles_df = (
        with_columns(value_counts_df, bare=trimmed("value"))
        .groupBy("number")
        .agg(
            *alias_columns(
                row_count="sum(cells)",
                null_count="sum(IF(value IS NULL, cells, 0))",
                blank_count="sum(IF(bare = '', cells, 0))",
                padded_count="sum(IF(bare <> '' AND bare <> value, cells, 0))",
                distinct_count="count(value)",
                max_length="CAST(max(length(value)) AS BIGINT)",
                top_value="min(IF(value IS NULL, NULL, struct(-cells, value))).value",
                top_count="max(IF(value IS NULL, 0, cells))",
            )
        )
    )
    table_name, column_name = (
        f"array({literals(names)})[number]" for names in zip(*columns)
    )
    return profiles_df.select(
        *alias_columns(table_name=table_name, column_name=column_name),
        *profiles_df.columns[1:],
    )
