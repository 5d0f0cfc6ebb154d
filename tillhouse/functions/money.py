"""Exact decimal arithmetic.

Amounts use Spark's maximum precision of 38 digits, so the native ``*``, ``/`` and ``+`` operators reduce the scale
of their results. These expressions avoid that precision loss.
"""

from collections.abc import Callable

from tillhouse.functions.parsing import AMOUNT_TYPE

ZERO_AMOUNT = f"CAST(0 AS {AMOUNT_TYPE})"


def to_cents(amount: str) -> str:
    """Round an amount to two decimal places, half away from zero."""
    return f"CAST({amount} AS DECIMAL(38,2))"


def mean_to_cents(total: str, count: str) -> str:
    """Round ``total / count`` to two decimal places, half away from zero, without double rounding.

    Subtracting the remainder first makes the quotient exact at three decimal places, so the division cannot round a
    value such as 0.00499999999 up to 0.005.
    """
    return to_cents(f"({total} - {total} % ({count} * 0.001BD)) / {count}")


def percentage(count: str, total: str) -> str:
    """Compute ``100 * count / total`` for two counts, rounded half up to four decimal places; 0 if ``total`` is 0."""
    ten_thousandths = f"(2000000BD * {count} + {total}) DIV (2 * {total})"
    return f"CAST(IF({total} = 0, 0, {ten_thousandths}) * 0.0001BD AS {AMOUNT_TYPE})"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def amount_difference(
    amount: str, quantity: str, price: str, discount: str, tax: str
) -> str:
    """Compute ``amount - (quantity * price - discount + tax)`` to nine decimal places; null on overflow.

    Typical values are cast to narrower decimal types so that Spark preserves the full scale. Larger values fall back
    to computing the integer and fractional parts separately.
    """

    def build_difference(
        quantity_expr: str,
        cast_price: Callable[[str], str],
        cast_amount: Callable[[str], str],
    ) -> str:
        expected = f"try_multiply({quantity_expr}, {cast_price(price)}) - {cast_amount(discount)} + {cast_amount(tax)}"
        return f"({cast_amount(amount)} - ({expected}))"

    narrow_diff = build_difference(
        _make_decimal_cast(10, 0)(quantity),
        _make_decimal_cast(24, 9),
        _make_decimal_cast(35, 9),
    )
    integer_diff = _make_decimal_cast(28, 0)(
        build_difference(quantity, _integer_part, _integer_part)
    )
    return f"coalesce({narrow_diff}, {integer_diff} + {build_difference(quantity, _fractional_part, _fractional_part)})"


def _make_decimal_cast(precision: int, scale: int) -> Callable[[str], str]:
    return lambda number: f"try_cast({number} AS DECIMAL({precision},{scale}))"


def _integer_part(amount: str) -> str:
    return f"CAST({amount} - {_fractional_part(amount)} AS DECIMAL(29,0))"


def _fractional_part(amount: str) -> str:
    return f"({amount} % 1)"
