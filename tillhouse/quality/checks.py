"""Validate raw rows against a data quality rule set."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from tillhouse.functions.parsing import parse_column
from tillhouse.functions.sql import literal, with_columns
from tillhouse.functions.times import date_literal
from tillhouse.operators.census import KeyCensus
from tillhouse.operators.frames import filter_without_pushdown
from tillhouse.operators.ranking import (
    first_per_group_in_place,
    first_per_group,
    numbered,
    numbered_in_place,
)
from tillhouse.quality.rules import RULES, RuleSet
from tillhouse.registry import SALES, Source
from tillhouse.sources.warehouse import Tables

IS_VALID = "dq_reason = ''"
IS_INVALID = "dq_reason <> ''"

# The codes in ``dq_reason`` without the trailing separator.
REASON_CODES = "trim(TRAILING '|' FROM dq_reason)"

RECENCY_COLUMNS = ("load_timestamp", "source_file_name")


def read_raw_rows(
    tables: Tables, source: Source, run_id: str | None = None
) -> DataFrame:
    """Read the raw rows of one run, or of all runs. Legacy rows loaded without a run id are excluded."""
    rows = tables.read(source.raw_table)
    return rows.filter(
        "pipeline_run_id IS NOT NULL"
        if run_id is None
        else rows.pipeline_run_id == run_id
    )


def validate_rows(
    tables: Tables,
    source: Source,
    now: datetime,
    run_id: str | None = None,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Return every raw row of one run, or of all runs, with its parsed columns, ``duplicate_rank`` and ``dq_reason``.

    Rank 1 is the latest record for an id within its run. Ranking precedes validation, so an invalid latest row does
    not promote an older duplicate. ``in_place`` uses an extra scan to shuffle only the rows that have duplicates.
    """
    rows = read_raw_rows(tables, source, run_id)
    dedup_keys = [source.key, "pipeline_run_id"]
    order_by = latest_first(source, rows.columns)
    return with_rank_and_dq_reasons(
        rows, dedup_keys, order_by, RULES[source], tables, now, in_place=in_place
    )


def get_latest_rows(
    tables: Tables, source: Source, run_id: str | None = None
) -> DataFrame:
    """Return the latest raw row per id and run (rank 1 in ``validate_rows``), valid or not."""
    rows = read_raw_rows(tables, source, run_id)
    return first_per_group(
        rows, [source.key, "pipeline_run_id"], latest_first(source, rows.columns)
    )


def validate_latest_rows(
    tables: Tables, source: Source, now: datetime, run_id: str | None = None
) -> DataFrame:
    """Return the latest rows with parsed columns and ``dq_reason``, for jobs that do not need duplicates ranked."""
    rows = read_raw_rows(tables, source, run_id)
    rules = RULES[source].without_duplicate_check()
    latest = deduplicate_deliveries(
        rows, source, latest_first(source, rows.columns), "pipeline_run_id", stage=False
    )
    return _apply_rules(
        latest, rules, KeyCensus(rows, _read_masters(rules, tables)), now
    )


def get_valid_rows(
    tables: Tables, source: Source, now: datetime, run_id: str | None = None
) -> DataFrame:
    """Return the rows that pass ``validate_rows``."""
    return filter_without_pushdown(
        validate_latest_rows(tables, source, now, run_id), IS_VALID
    )


def get_invalid_rows(tables: Tables, source: Source, now: datetime) -> DataFrame:
    """Return the rows from all runs that fail ``validate_rows``."""
    return filter_without_pushdown(validate_rows(tables, source, now), IS_INVALID)


def with_dq_reasons(
    rows: DataFrame, rule_set: RuleSet, tables: Tables, now: datetime
) -> DataFrame:
    """Add the parsed columns and ``dq_reason``: each violated rule's code followed by ``|``, empty for a valid row.

    A foreign key may match any raw row of its master table, regardless of that row's run or validity. The input is
    scanned twice: first only the key columns, then all columns.
    """
    return _apply_rules(
        rows, rule_set, KeyCensus(rows, _read_masters(rule_set, tables)), now
    )


def with_rank_and_dq_reasons(
    rows: DataFrame,
    dedup_keys: Sequence[str],
    order_by: Sequence[Column],
    rule_set: RuleSet,
    tables: Tables,
    now: datetime,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Like ``with_dq_reasons``, but also add ``duplicate_rank`` per ``dedup_keys`` group in the same two passes."""
    key_profile = KeyCensus(rows, _read_masters(rule_set, tables), dedup_keys)
    add_row_number = numbered_in_place if in_place else numbered
    return _apply_rules(
        add_row_number(
            rows, dedup_keys, order_by, "duplicate_rank", census=key_profile
        ),
        rule_set,
        key_profile,
        now,
    )


def violates_rule(code: str) -> str:
    """Return a SQL condition that checks whether ``dq_reason`` contains this exact code."""
    return f"contains('|' || dq_reason, {literal(f'|{code}|')})"


def latest_first(source: Source, columns: Sequence[str]) -> list[Column]:
    """Return the latest-first sort order for duplicates. A file's rows share a load time, so content breaks ties."""
    return [
        *map(desc_nulls_last, RECENCY_COLUMNS),
        *map(asc_nulls_last, tie_breakers(source, columns)),
    ]


def tie_breakers(source: Source, columns: Sequence[str]) -> list[str]:
    """Return the raw columns that break ties between rows with the same id, run, load time and file."""
    return [
        column
        for column in columns
        if column not in (source.key, "pipeline_run_id", *RECENCY_COLUMNS)
    ]


def deduplicate_deliveries(
    rows: DataFrame,
    source: Source,
    order_by: Sequence[Column],
    *extra_keys: str,
    stage: bool = True,
) -> DataFrame:
    """Keep the first row per id and ``extra_keys``. Master data is often redelivered, but most orders arrive once."""
    keys = [source.key, *extra_keys]
    return (
        first_per_group_in_place(rows, keys, order_by, stage=stage)
        if source == SALES
        else first_per_group(rows, keys, order_by)
    )


def _read_masters(rule_set: RuleSet, tables: Tables) -> dict[str, DataFrame]:
    return {master.key: tables.read(master.raw_table) for master in rule_set.masters}


def _apply_rules(
    rows: DataFrame, rule_set: RuleSet, key_profile: KeyCensus, now: datetime
) -> DataFrame:
    flags = {f"_known_{master.key}": master.key for master in rule_set.masters}
    for flag, key in flags.items():
        rows = key_profile.with_flag(rows, key, flag)
    parsed = with_columns(
        rows,
        _today=date_literal(now),
        **{name: parse_column(raw) for name, raw in rule_set.parsed.items()},
    )
    code_exprs = ", ".join(
        f"IF({rule.broken_when}, {literal(rule.code + '|')}, '')"
        for rule in rule_set.rules
    )
    return with_columns(parsed, dq_reason=f"concat({code_exprs})").drop(
        "_today", *flags
    )
