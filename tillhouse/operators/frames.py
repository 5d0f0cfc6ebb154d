"""Helpers for creating, combining and filtering DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.sql import quoted, with_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for expensive columns such as parsed ones.

    Spark pushes a filter below a projection by inlining the projection's expressions. They are then evaluated twice,
    in a generated method too large for the JVM to compile. Filtering with a generator avoids this, as generators are
    not pushed down.
    """
    return with_columns(df, _kept=f"explode(IF({condition}, array(TRUE), NULL))").drop(
        "_kept"
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer prune the joins and unions that use it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).where("FALSE")


def constant_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of config rows. Using Arrow embeds them in the plan, so no Python workers start."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
