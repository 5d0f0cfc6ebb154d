"""Helpers for building Spark SQL identifiers, literals and expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote an identifier with backticks, since source column names can be SQL keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``AND``."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def labels_where(conditions: Mapping[str, str], separator: str) -> str:
    """Concatenate the labels of all true conditions in order, delimited by ``separator``; empty if none is true."""
    labels = ", ".join(
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"concat_ws({literal(separator)}, {labels})"


def alias_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add columns to ``rows`` from SQL expressions, replacing existing columns with the same name."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )
