"""DuckDB equivalents of the scalar functions, used by the ``expected_sql`` reference queries in tests."""

from tillhouse.functions.text import EMAIL_PATTERN, WHITE_SPACE

NOW = "TIMESTAMPTZ '2026-04-07 22:00:00+00'"
FIRST_LOAD = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
TODAY = "DATE '2026-04-07'"

_AMOUNTS = ("price", "unit_price", "discount_amount", "tax_amount", "sale_amount")


def trim_sql(text: str) -> str:
    return f"trim({text}, '{WHITE_SPACE}')"


def is_blank_sql(text: str) -> str:
    return f"(coalesce({trim_sql(text)}, '') = '')"


def code(text: str) -> str:
    return f"coalesce(upper({trim_sql(text)}), '')"


def is_email_sql(text: str) -> str:
    return f"regexp_matches(lower({trim_sql(text)}), '{EMAIL_PATTERN}')"


def parsed(column: str) -> str:
    """Cast a raw column to its data type in the history schema."""
    if column == "quantity":
        pattern, data_type = "[+-]?[0-9]+", "BIGINT"
    elif column in _AMOUNTS:
        pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        data_type = "DECIMAL(38,9)"
    elif column.endswith("_date"):
        pattern = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
        data_type = "DATE"
    else:
        return column
    return f"if(regexp_full_match({trim_sql(column)}, '{pattern}'), try_cast({trim_sql(column)} AS {data_type}), NULL)"


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def round_to_cents(amount: str) -> str:
    return f"CAST(round({amount}, 2) AS DECIMAL(38,2))"


def mean_cents(amount: str) -> str:
    """Average positive amounts, rounding half up. Uses integer math because DuckDB divides decimals as doubles."""
    half_cents = f"CAST(sum({amount}) * 1000000000 AS HUGEINT) // (5000000 * count(*))"
    return (
        f"CAST(CAST(({half_cents} + 1) // 2 AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2))"
    )


def percent(count: str, total: str) -> str:
    return f"CAST(if({total} = 0, 0, ({count} * 2000000 // nullif({total}, 0) + 1) // 2) * 0.0001 AS DECIMAL(38,9))"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def union_all_by_name(queries: list[str]) -> str:
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)
