"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an extract."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return in_order(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))
    )


def in_order(rows: Iterable[Sequence[Any]]) -> list[tuple[Any, ...]]:
    """Sort rows with a null-safe key that ignores small floating-point differences."""

    def sort_key(row: Sequence[Any]) -> list[tuple[bool, Any]]:
        return [
            (
                value is None,
                float(f"{value:.6g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"found  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, opaque: Sequence[str] = ()
) -> None:
    """Assert that ``df`` matches the SQL result's schema and rows, with ``opaque`` as its only extra columns."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    names = expected.column_names
    assert sorted(actual.column_names) == sorted([*names, *opaque])
    for name in names:
        actual_type = actual.schema.field(name).type
        expected_type = expected.schema.field(name).type
        assert (
            actual_type == expected_type
            or pa.types.is_timestamp(actual_type)
            and pa.types.is_timestamp(expected_type)
        ), (name, actual_type, expected_type)
    assert_same_rows(
        *(
            zip(*(table[name].to_pylist() for name in names))
            for table in (actual, expected)
        )
    )


def assert_is_key_of(
    rows: list[dict[str, Any]],
    key_column: str,
    columns: Sequence[str],
    signed: bool = False,
) -> None:
    """Assert that the key maps one-to-one to the values of ``columns`` and is non-negative unless ``signed``."""
    pairs = {
        (row[key_column], tuple(row[column] for column in columns)) for row in rows
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({values for _, values in pairs})
    )
    assert signed or all(key >= 0 for key, _ in pairs)


def _values_match(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
