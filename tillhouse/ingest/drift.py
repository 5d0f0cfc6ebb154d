"""Schema drift reporting: column lineage and non-null counts for the raw tables."""

from pyspark.sql import DataFrame

from tillhouse.functions.sql import (
    literal,
    literals,
    alias_columns,
    quoted,
    with_columns,
)
from tillhouse.operators.frames import union_all
from tillhouse.registry import LOAD_COLUMNS, SOURCES, Source
from tillhouse.sources.warehouse import Tables


def summarize_column_lineage(tables: Tables, load_results_df: DataFrame) -> DataFrame:
    """Report each raw business column's kind, its non-null row count and the files in one load that contain it."""

    def profile_columns(source: Source) -> DataFrame:
        raw_df = tables.read(source.raw_table)
        non_null_counts_df = raw_df.agg(
            *alias_columns(
                **{
                    name: f"count({quoted(name)})"
                    for name in raw_df.columns
                    if name not in LOAD_COLUMNS
                }
            )
        )
        kind_expr = f"""CASE
            WHEN column_name IN ({literals(source.mandatory)}) THEN 'MANDATORY'
            WHEN column_name IN ({literals(source.optional)}) THEN 'OPTIONAL'
            ELSE 'NEW'
        END"""
        column_stats_df = non_null_counts_df.unpivot(
            [], None, "column_name", "filled_rows"
        )
        return with_columns(
            column_stats_df, source_name=literal(source.name), kind=kind_expr
        )

    file_counts_df = (
        load_results_df.filter("status = 'SUCCESS'")
        .selectExpr("source_name", "object_path", "explode(header) AS column_name")
        .groupBy("source_name", "column_name")
        .agg(*alias_columns(files="count(*)", first_file="min(object_path)"))
    )
    return (
        union_all(map(profile_columns, SOURCES))
        .join(file_counts_df, ["source_name", "column_name"], "left")
        .selectExpr(
            "source_name",
            "column_name",
            "kind",
            "coalesce(files, 0) AS files_with_column",
            "first_file",
            "filled_rows",
        )
    )
