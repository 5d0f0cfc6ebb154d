import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from tests.building import make_df
from tests.comparing import collect_dicts
from tillhouse.functions import keys, masking, money, parsing, text, times

HIGH_PRECISION_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a SQL expression per input (a value of ``x`` or a tuple matching the schema)."""

    def evaluate_expression(expression, inputs, schema="x string"):
        column_names = [column.split()[0] for column in schema.split(", ")]
        rows = [
            dict(zip(column_names, row if isinstance(row, tuple) else (row,)))
            for row in inputs
        ]
        return [
            row["result"]
            for row in collect_dicts(
                make_df(spark, rows, schema).selectExpr(f"{expression} AS result")
            )
        ]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_evaluates_to(expression, expected, schema="x string"):
        assert dict(zip(expected, evaluate(expression, expected, schema))) == expected

    return assert_evaluates_to


def test_is_blank_matches_null_empty_and_unicode_whitespace(check):
    blank = [None, "", " ", "\t\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE} "]
    non_blank = ["a", " a", "~", "é", "\x1f", "\N{ZERO WIDTH SPACE}"]
    check(
        text.is_blank("x"), dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False)
    )


def test_is_one_of_ignores_case_and_surrounding_whitespace(check):
    check(
        text.is_one_of("x", ["UPI"]),
        {"UPI": True, "\tupi ": True, "U PI": False, "": False, None: False},
    )


def test_parse_integer(check):
    invalid = [None, "", "2.0", "1e2", "two", "١٢", "2 2", str(2**63), "+"]
    valid = {
        "2": 2,
        "+2": 2,
        "-0": 0,
        "\N{NO-BREAK SPACE}7\n": 7,
        str(-(2**63)): -(2**63),
        "0" * 30 + "5": 5,
    }
    check(parsing.parse_integer("x"), valid | dict.fromkeys(invalid))


def test_parse_amount(check):
    valid = {
        " 12.5\t": "12.5",
        ".5": "0.5",
        "5.": "5",
        "-1E+2": "-100",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "1." + "4" * 60: "1.444444444",
        "9" * 29: "9" * 29,
        "0e50": "0",
        "1e-400": "0",
        "1e-999999999": "0",
    }
    invalid = [
        None,
        "",
        ".",
        "1,249.00",
        "NaN",
        "Infinity",
        "1e",
        "1d",
        "0x10",
        "١٢",
        "1" + "0" * 29,
        "1e999999999",
    ]
    check(
        parsing.parse_amount("x"),
        {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_date(check):
    valid = {
        "2026-3-1": date(2026, 3, 1),
        "\t2024-02-29 ": date(2024, 2, 29),
        "0001-01-01": date.min,
    }
    invalid = [
        None,
        "2026",
        "2026-03",
        "2026-02-30",
        "2026-03-01 10:00:00",
        "20260301",
        "26-03-01",
        "0000-01-01",
    ]
    check(parsing.parse_date("x"), valid | dict.fromkeys(invalid))


def test_mean_to_cents_avoids_double_rounding(check):
    cases = [
        ("0.014999999", 3),
        ("0.015", 3),
        ("-0.015", 3),
        ("49999999.999999999", 10**10),
        ("1" * 28, 7),
    ]
    expected = {
        (Decimal(total), count): HIGH_PRECISION_CONTEXT.quantize(
            HIGH_PRECISION_CONTEXT.divide(Decimal(total), count), Decimal("0.01")
        )
        for total, count in cases
    }
    check(money.mean_to_cents("total", "n"), expected, "total decimal(38,9), n bigint")


def test_percentage(check):
    expected = {
        (0, 0): "0",
        (1, 3): "33.3333",
        (2, 3): "66.6667",
        (1, 2_000_000): "0.0001",
        (10**17, 10**18): "10",
    }
    check(
        money.percentage("a", "b"),
        {pair: Decimal(value) for pair, value in expected.items()},
        "a bigint, b bigint",
    )


def test_amount_difference_preserves_nine_decimal_places(check):
    cases = [
        ("21.010000001", 2, "10", "0", "1"),
        ("0", 10**18, "0.000000001", "-0.5", "0"),
        ("1e27", 3, "3e26", "1e-9", "0"),
    ]
    expected = {}
    for amount, quantity, *price_components in cases:
        price, discount, tax = map(Decimal, price_components)
        amount_due = HIGH_PRECISION_CONTEXT.add(
            HIGH_PRECISION_CONTEXT.fma(quantity, price, -discount), tax
        )
        expected[Decimal(amount), quantity, price, discount, tax] = (
            HIGH_PRECISION_CONTEXT.subtract(Decimal(amount), amount_due)
        )
    schema = (
        "a decimal(38,9), q bigint, p decimal(38,9), d decimal(38,9), t decimal(38,9)"
    )
    check(money.amount_difference(*"aqpdt"), expected, schema)


def test_masks_names_and_emails(check):
    # All names and email addresses are synthetic.
    check(
        masking.mask_name("x"),
        {
            "Ada": "A***",
            " Ada": " ***",
            "\N{GRINNING FACE}x": "\N{GRINNING FACE}***",
            "\t": None,
        },
    )
    masked = {
        "ada@post.example": "a***@post.example",
        "a@b@c": "a***@c",
        "@a@b": "@***@b",
        "a\nb@c": "a***@c",
    }
    check(
        masking.mask_email("x"),
        masked
        | {"@post": "@post", "ada": "INVALID_EMAIL", "": "INVALID_EMAIL", None: None},
    )


def test_record_hash_detects_values_shifted_between_columns(evaluate):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    assert len(
        set(evaluate(keys.record_hash(["a", "b"]), rows, "a string, b string"))
    ) == len(rows)


def test_time_functions_use_utc_regardless_of_session_timezone(check):
    end_of_day = datetime(2026, 3, 1, 23, 59, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC)
    check(
        times.utc_day("x"),
        {end_of_day: end_of_day.date(), before_epoch: before_epoch.date()},
        "x timestamp",
    )
    non_utc_time = end_of_day.astimezone(timezone(timedelta(hours=5)))
    check(
        f"x = {times.timestamp_literal(non_utc_time)} AND {times.utc_day('x')} = {times.date_literal(non_utc_time)}",
        {end_of_day: True},
        "x timestamp",
    )
