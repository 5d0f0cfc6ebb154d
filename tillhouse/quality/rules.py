"""Row-level validation rules per source. Failure reasons, quarantine tables, counts and statuses derive from them."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from tillhouse.functions.parsing import is_positive
from tillhouse.functions.text import is_blank, is_email, is_not_blank, is_one_of
from tillhouse.registry import CUSTOMERS, MASTERS, PRODUCTS, SALES, STORES, Source

# Allowed values for the domain checks.
LOAD_TYPES = ("FULL", "DELTA")
REGIONS = ("NORTH", "SOUTH", "EAST", "WEST")
PAYMENT_METHODS = ("UPI", "CARD", "CASH", "NETBANKING")


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    ``broken_when`` is the Spark SQL failure condition; a null result passes. It may reference the raw and parsed
    columns, ``duplicate_rank``, ``_today`` and, for each master in the rule set, ``_known_<master key column>``.
    """

    code: str
    check_type: str
    column: str
    broken_when: str
    description: str


@dataclass(frozen=True)
class RuleSet:
    """A source's rules in reporting order, with the required parsed columns (alias to raw column) and master tables."""

    source: Source
    parsed: Mapping[str, str]
    rules: tuple[Rule, ...]
    masters: tuple[Source, ...] = ()

    def without_duplicate_check(self) -> "RuleSet":
        """Return a copy of this rule set without the duplicate checks, which compare across rows."""
        return replace(
            self,
            rules=tuple(
                rule for rule in self.rules if rule.check_type != "DUPLICATE_CHECK"
            ),
        )


def _required(code: str, column: str, check_type: str = "MANDATORY_CHECK") -> Rule:
    return Rule(
        code,
        check_type,
        column,
        is_blank(column),
        f"{column} must hold more than white space",
    )


def _unique(code: str, column: str) -> Rule:
    return Rule(
        code,
        "DUPLICATE_CHECK",
        column,
        "duplicate_rank > 1",
        f"only the latest row of each {column} counts",
    )


def _positive(code: str, column: str, parsed_column: str) -> Rule:
    return Rule(
        code,
        "BUSINESS_RULE_CHECK",
        column,
        f"NOT {is_positive(parsed_column)}",
        f"{column} must be above zero",
    )


def _one_of(
    code: str,
    column: str,
    allowed_values: tuple[str, ...],
    *,
    unless_blank: bool = False,
) -> Rule:
    is_disallowed = f"NOT {is_one_of(column, allowed_values)}"
    failure_condition = (
        f"{is_disallowed} AND {is_not_blank(column)}" if unless_blank else is_disallowed
    )
    return Rule(
        code,
        "DOMAIN_CHECK",
        column,
        failure_condition,
        f"{column} must be one of {', '.join(allowed_values)}",
    )


def _valid_non_future_date(code: str, column: str, parsed_column: str) -> Rule:
    failure_condition = f"NOT coalesce({parsed_column} <= _today, FALSE)"
    return Rule(
        code,
        "DATE_CHECK",
        column,
        failure_condition,
        f"{column} must be a real day, today at the latest",
    )


def _foreign_key(code: str, master: Source, *, blank_may_match: bool = False) -> Rule:
    is_unmatched = f"NOT _known_{master.key}"
    failure_condition = (
        is_unmatched if blank_may_match else f"{is_unmatched} OR {is_blank(master.key)}"
    )
    return Rule(
        code,
        "FK_CHECK",
        master.key,
        failure_condition,
        f"{master.key} must occur among the {master.name}",
    )


_DATE_AND_LOAD_RULES = (
    Rule(
        "INVALID_CREATED_DATE",
        "DATE_CHECK",
        "created_date",
        "created_date_dt IS NULL",
        "created_date must be a day",
    ),
    Rule(
        "FUTURE_CREATED_DATE",
        "DATE_CHECK",
        "created_date",
        "created_date_dt > _today",
        "created_date must be past",
    ),
    _required("NULL_OR_BLANK_LOAD_TYPE", "load_type", "NULL_CHECK"),
    _one_of("INVALID_LOAD_TYPE", "load_type", LOAD_TYPES, unless_blank=True),
    _required("NULL_SOURCE_FILE_NAME", "source_file_name", "METADATA_CHECK"),
    _required("NULL_BATCH_ID", "batch_id", "METADATA_CHECK"),
    Rule(
        "NULL_LOAD_TIMESTAMP",
        "METADATA_CHECK",
        "load_timestamp",
        "load_timestamp IS NULL",
        "a load must be timed",
    ),
)

CUSTOMER_RULES = RuleSet(
    CUSTOMERS,
    parsed={"created_date_dt": "created_date"},
    rules=(
        _required("NULL_OR_BLANK_CUSTOMER_ID", "customer_id", "NULL_CHECK"),
        _unique("DUPLICATE_CUSTOMER_ID", "customer_id"),
        _required("NULL_OR_BLANK_CUSTOMER_NAME", "customer_name"),
        _required("NULL_OR_BLANK_EMAIL", "email"),
        Rule(
            "INVALID_EMAIL_FORMAT",
            "FORMAT_CHECK",
            "email",
            f"{is_not_blank('email')} AND NOT {is_email('email')}",
            "email must have the form name@domain.tld",
        ),
        _required("NULL_OR_BLANK_CITY", "city"),
        _required("NULL_OR_BLANK_STATE", "state"),
        *_DATE_AND_LOAD_RULES,
    ),
)

PRODUCT_RULES = RuleSet(
    PRODUCTS,
    parsed={"price_num": "price", "created_date_dt": "created_date"},
    rules=(
        _required("NULL_OR_BLANK_PRODUCT_ID", "product_id", "NULL_CHECK"),
        _unique("DUPLICATE_PRODUCT_ID", "product_id"),
        _required("NULL_OR_BLANK_PRODUCT_NAME", "product_name"),
        _required("NULL_OR_BLANK_CATEGORY", "category"),
        _required("NULL_OR_BLANK_BRAND", "brand"),
        Rule(
            "INVALID_PRICE",
            "TYPE_CHECK",
            "price",
            "price_num IS NULL",
            "price must be a number",
        ),
        Rule(
            "PRICE_LESS_THAN_EQUAL_ZERO",
            "BUSINESS_RULE_CHECK",
            "price",
            "price_num <= 0",
            "price must be above zero",
        ),
        *_DATE_AND_LOAD_RULES,
    ),
)

STORE_RULES = RuleSet(
    STORES,
    parsed={"created_date_dt": "created_date"},
    rules=(
        _required("NULL_OR_BLANK_STORE_ID", "store_id", "NULL_CHECK"),
        _unique("DUPLICATE_STORE_ID", "store_id"),
        _required("NULL_OR_BLANK_STORE_NAME", "store_name"),
        _one_of("INVALID_REGION", "region", REGIONS),
        _valid_non_future_date(
            "FUTURE_CREATED_DATE", "created_date", "created_date_dt"
        ),
    ),
)

_ORDER_RULES = (
    _unique("DUPLICATE_ORDER_ID", "order_id"),
    _positive("INVALID_QUANTITY", "quantity", "quantity_int"),
    _positive("INVALID_SALE_AMOUNT", "sale_amount", "sale_amount_num"),
)
_FOREIGN_KEYS = {
    "INVALID_CUSTOMER_FK": CUSTOMERS,
    "INVALID_PRODUCT_FK": PRODUCTS,
    "INVALID_STORE_FK": STORES,
}

SALES_RULES = RuleSet(
    SALES,
    parsed={
        "quantity_int": "quantity",
        "sale_amount_num": "sale_amount",
        "sale_date_dt": "sale_date",
    },
    rules=(
        _required("INVALID_ORDER_ID", "order_id", "NULL_CHECK"),
        *_ORDER_RULES,
        _valid_non_future_date("INVALID_SALE_DATE", "sale_date", "sale_date_dt"),
        _one_of("INVALID_PAYMENT_METHOD", "payment_method", PAYMENT_METHODS),
        *(_foreign_key(code, master) for code, master in _FOREIGN_KEYS.items()),
    ),
    masters=MASTERS,
)

# Basic checks used to audit the full sales table across runs.
SALES_AUDIT_RULES = replace(
    SALES_RULES,
    rules=(
        *_ORDER_RULES,
        *(
            _foreign_key(code, master, blank_may_match=True)
            for code, master in _FOREIGN_KEYS.items()
        ),
    ),
)

RULES = {
    rule_set.source: rule_set
    for rule_set in (CUSTOMER_RULES, PRODUCT_RULES, STORE_RULES, SALES_RULES)
}
