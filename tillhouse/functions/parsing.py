"""Parse raw strings into numbers and dates. Malformed values become null and never fail a job.

Spark's casts are too lenient on their own: they accept ``2026-03`` as a date and non-ASCII digits as numbers, and an
extreme exponent makes even ``try_cast`` throw. Values are therefore validated with a regex before casting. Each
parser tries the untrimmed value first to avoid trimming clean input.
"""

from tillhouse.functions.sql import literal
from tillhouse.functions.text import trimmed

AMOUNT_TYPE = "DECIMAL(38,9)"

_INTEGER = literal(r"^[+-]?[0-9]+\z")
_DATE = literal(r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_DECIMAL = literal(r"^[+-]?[0-9]++\.?[0-9]*+\z")
_ANY_DECIMAL = literal(rf"^{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,5}})?\z")
# Matches zero with any exponent, or a number too small for the cast to rescale.
_ZERO_OR_UNDERFLOW_DECIMAL = literal(
    rf"^(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]+|{_MANTISSA}[eE]-0*+[0-9]{{6,}})\z"
)


def parse_integer(text: str) -> str:
    """Parse ASCII digits with an optional sign as a bigint. Out-of-range values and ``2.0`` become null."""
    return _cast_if_matching(text, _INTEGER, "BIGINT")


def parse_date(text: str) -> str:
    """Parse a valid calendar date in ``yyyy-M-d`` format (1-2 digit month and day), with no trailing text."""
    return _cast_if_matching(text, _DATE, "DATE")


def parse_amount(text: str) -> str:
    """Parse a decimal with optional sign, point and exponent, rounding half away from zero to nine places."""
    trimmed_text = trimmed(text)
    return f"""try_cast(CASE
        WHEN {text} RLIKE {_PLAIN_DECIMAL} THEN {text}
        WHEN {trimmed_text} RLIKE {_ZERO_OR_UNDERFLOW_DECIMAL} THEN '0'
        WHEN {trimmed_text} RLIKE {_ANY_DECIMAL} THEN {trimmed_text}
    END AS {AMOUNT_TYPE})"""


def _cast_if_matching(text: str, pattern: str, data_type: str) -> str:
    trimmed_text = trimmed(text)
    return f"""try_cast(CASE
        WHEN {text} RLIKE {pattern} THEN {text}
        WHEN {trimmed_text} RLIKE {pattern} THEN {trimmed_text}
    END AS {data_type})"""


_PARSERS = {
    "quantity": parse_integer,
    "price": parse_amount,
    "unit_price": parse_amount,
    "discount_amount": parse_amount,
    "tax_amount": parse_amount,
    "sale_amount": parse_amount,
    "created_date": parse_date,
    "sale_date": parse_date,
}


def parse_column(column: str) -> str:
    """Parse a raw numeric or date column to its history data type. Other columns are returned unchanged."""
    return _PARSERS[column](column) if column in _PARSERS else column


def is_positive(number: str) -> str:
    """Check whether a number is greater than zero. Null input evaluates to false."""
    return f"coalesce({number} > 0, FALSE)"
