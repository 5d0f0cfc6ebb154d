"""Upserts and keyed replacement on Parquet tables, and incremental refresh of derived tables."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from tillhouse.functions.sql import alias_columns, quoted, with_columns
from tillhouse.operators.bundle_tasks import LEGACY, PLACE, TASK, Step, add_up, inherit
from tillhouse.operators.bundles import shuffle_in_bundles
from tillhouse.operators.frames import constant_frame, union_all
from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.locations import (
    LOCATION,
    with_row_location,
    exclude_by_location,
)
from tillhouse.session import get_parallelism
from tillhouse.sources.scratch import materialize, releasing_scratch, staged
from tillhouse.sources.table import WRITE_ID, Partitions, Table, TableState

# Number of sales rows that one task can sort in memory.
_ROWS_PER_TASK = 400_000
# A task that only sorts, without also holding bundles, can fit this multiple of _ROWS_PER_TASK.
_MAX_SHARES_IN_PLACE = 3
# Below this row count, shuffling is cheaper than writing a separate small file.
_MIN_ROWS_IN_PLACE = 5_000
# Rows that need a shuffle are staged, which is only worthwhile up to this fraction of all rows.
_MAX_SCATTERED_FRACTION = 0.25
# A batch is small if the table has at least this many times as many rows.
_SMALL_BATCH_RATIO = 10

_FILE_COLUMN = {"_file": f"{LOCATION}.file"}


@dataclass(frozen=True)
class MergeRule:
    """How to merge incoming and stored rows that match on ``key``. Unmatched rows are inserted; none are deleted.

    ``replace_when`` is a condition on the incoming columns and on ``stored.<column>`` for the columns in ``compare``.
    The columns in ``keep`` retain their stored value when a row is replaced. ``spare_adopted`` lets an unconditional
    bulk merge add a small batch to adopted data without rewriting that data.
    """

    key: str
    replace_when: str = "TRUE"
    compare: tuple[str, ...] = ()
    keep: tuple[str, ...] = ()
    spare_adopted: bool = False


def merge(table: Table, incoming: DataFrame, rule: MergeRule) -> None:
    """Upsert rows that have distinct, non-null keys."""
    table.publish(draft_merge(table, incoming, rule))


def draft_merge(
    table: Table, incoming: DataFrame, rule: MergeRule, *, stage: bool = True
) -> TableState:
    """Write the result of ``merge`` without publishing it.

    The first merge into adopted data rewrites all of it in the table's layout. Later merges write only inserted and
    updated rows, plus a list of the replaced rows. They read ``incoming`` twice, so they stage it first; pass
    ``stage=False`` if it is just a scan.
    """
    base = table.state()
    if not base.has_files:
        return table.draft(incoming, replacing=None, base=base)
    if base.adopted:
        return table.draft(
            upsert(table.rows_of(base), incoming, rule), replacing=None, base=base
        )
    staging = staged(incoming) if stage else nullcontext(incoming)
    stored = table.rows_of(base, with_write_id=True)
    with staging as batch, staged(
        _find_matches(stored, [WRITE_ID, table.spec.partition_by], batch, rule)
    ) as matches:
        retired = matches.filter("_replaced").select(rule.key, "stored.*")
        return table.draft_retiring(
            _get_rows_to_upsert(batch, matches, rule), retired, rule.key, base
        )


@releasing_scratch()
def draft_bulk_merge(
    table: Table,
    incoming: DataFrame,
    rule: MergeRule,
    *,
    stage: bool = True,
    derived: Mapping[str, str] | None = None,
) -> TableState:
    """Like ``draft_merge``, for a partitioned table and a batch that may be far too large to broadcast.

    This takes more steps, but joins only the columns the rule needs. Full rows are shuffled once, and only if written.
    With a conditional rule, ``incoming`` goes through ``with_row_location`` regardless of ``stage``. ``derived`` maps
    incoming columns that depend on other columns to their expressions, so they are recomputed instead of shuffled.
    """
    base = table.state()
    partition_column = table.spec.partition_by
    is_conditional = rule.replace_when != "TRUE"
    batch = with_row_location(incoming) if stage or is_conditional else incoming
    if not base.has_files:
        rows = _prepare_for_write(
            batch.drop(LOCATION), None, partition_column, rule, derived or {}
        )
        return table.draft(rows, replacing=None, base=base, arranged=True)
    can_skip_rewrite = rule.spare_adopted and not is_conditional
    needs_rewrite = base.adopted and not (
        can_skip_rewrite
        and batch.count() * _SMALL_BATCH_RATIO <= table.rows_of(base).count()
    )
    if needs_rewrite:
        stored = with_row_location(table.rows_of(base), stage=False)
        location_columns = [LOCATION]
    else:
        stored = table.rows_of(base, with_write_id=True)
        location_columns = [WRITE_ID, partition_column]
    extra_columns = (
        [partition_column, LOCATION] if is_conditional else [partition_column]
    )
    # Rows that fail the replace condition only need their location.
    null_unless_replaced = {
        name: f"IF(_replaced, {name}, NULL)"
        for name in (rule.key, "stored", partition_column)
    }
    matches = materialize(
        with_columns(
            _find_matches(stored, location_columns, batch, rule, *extra_columns),
            **null_unless_replaced,
        )
    )
    replaced = matches.filter("_replaced")
    upserts = (
        exclude_by_location(batch, matches, unless="_replaced")
        if is_conditional
        else batch.drop(LOCATION)
    )
    if needs_rewrite:
        rows = union_all(
            [
                exclude_by_location(stored, replaced.select(f"stored.{LOCATION}")),
                upserts,
            ]
        )
        return table.draft(
            _prepare_for_write(rows, replaced, partition_column, rule, {}),
            replacing=None,
            base=base,
            arranged=True,
        )
    rows = _prepare_for_write(upserts, replaced, partition_column, rule, derived or {})
    retired = replaced.select(rule.key, "stored.*")
    return table.draft_retiring(rows, retired, rule.key, base, arranged=True)


def find_dense_file_partitions(
    rows: DataFrame, partition_column: str
) -> DataFrame | None:
    """Return the (file, partition) pairs with enough rows for the reading task to write them without a shuffle.

    ``rows`` must come from ``with_row_location``. Returns None if too many rows fall outside these pairs, as when the
    files mix all partitions or are read in splits too large to sort.
    """
    counts = rows.groupBy(
        *alias_columns(**{TASK: "spark_partition_id()"}, **_FILE_COLUMN),
        partition_column,
    ).count()
    task_loads = with_columns(counts, load=f"sum(count) OVER (PARTITION BY {TASK})")
    is_dense = f"avg(count) >= {_MIN_ROWS_IN_PLACE} AND max(load) <= {_MAX_SHARES_IN_PLACE * _ROWS_PER_TASK}"
    stats = materialize(
        task_loads.groupBy(*_FILE_COLUMN, partition_column).agg(
            *alias_columns(size="sum(count)", crowded=is_dense)
        )
    )
    (is_mostly_dense,) = stats.selectExpr(
        f"sum(IF(crowded, 0, size)) <= {_MAX_SCATTERED_FRACTION} * sum(size)"
    ).first()
    return (
        stats.filter("crowded").select(*_FILE_COLUMN, partition_column)
        if is_mostly_dense
        else None
    )


def split_by_locality(
    rows: DataFrame, dense_partitions: DataFrame, condition: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those in ``dense_partitions`` that meet the condition, and the rest, which are materialized.

    ``rows`` must come from ``with_row_location``, and ``dense_partitions`` from ``find_dense_file_partitions``.
    """
    # Small enough to broadcast: each entry represents thousands of rows.
    dense_flags = with_columns(dense_partitions, _crowded="TRUE").hint("broadcast")
    flagged = join_null_safe(
        with_columns(rows, **_FILE_COLUMN),
        dense_flags,
        dense_partitions.columns,
        "left",
    )
    local_rows, rows_to_shuffle = (
        flagged.filter(f"(_crowded AND {condition}) {predicate}").drop(
            *_FILE_COLUMN, "_crowded"
        )
        for predicate in ("IS TRUE", "IS NOT TRUE")
    )
    return local_rows, materialize(rows_to_shuffle)


def draft_initial_load(
    table: Table,
    local_rows: DataFrame,
    rows_to_shuffle: DataFrame,
    key: str,
    derived: Mapping[str, str],
) -> TableState:
    """Like ``draft_bulk_merge``, for an empty table. ``local_rows`` are written without a shuffle."""
    repartitioned = _prepare_for_write(
        rows_to_shuffle, None, table.spec.partition_by, MergeRule(key), derived
    )
    return table.draft(
        union_all([local_rows, repartitioned]), replacing=(), arranged=True
    )


def upsert(stored: DataFrame, incoming: DataFrame, rule: MergeRule) -> DataFrame:
    """Return all rows after an upsert, using one join. A column missing from one side is null in that side's rows."""
    joined = incoming.withColumn("_offered", lit(True)).join(
        stored.selectExpr(rule.key, "struct(*) AS stored"), rule.key, "full"
    )
    flagged = with_columns(
        joined, _taken=f"_offered AND (stored IS NULL OR ({rule.replace_when}))"
    )

    def build_merge_expr(name: str) -> str:
        new = quoted(name) if name in incoming.columns else "NULL"
        old = f"stored.{quoted(name)}" if name in stored.columns else "NULL"
        return f"IF({'stored IS NULL' if name in rule.keep else '_taken'}, {new}, {old}) AS {quoted(name)}"

    return flagged.selectExpr(
        *map(build_merge_expr, dict.fromkeys([*stored.columns, *incoming.columns]))
    )


def replace_rows(
    table: Table, rows: DataFrame, scope: DataFrame, partitions: Partitions = None
) -> None:
    """Atomically delete the stored rows that match a row of ``scope`` on all its columns, and insert ``rows``.

    The scope is passed separately so that matching rows are deleted even when they have no replacement. ``partitions``
    lists the partitions that may contain such rows; no others are read or rewritten.
    """
    base = table.state()
    retained = table.rows_of(base, partitions).join(scope, scope.columns, "left_anti")
    table.publish(
        table.draft(
            union_all([rows, retained]) if base.has_files else rows, partitions, base
        )
    )


def append_missing(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append only the rows whose keys are not yet in the table, so the call is idempotent."""
    base = table.state()
    missing = rows.join(table.read(version=base.version), list(keys), "left_anti")
    table.publish(table.draft(missing.hint("rebalance"), replacing=(), base=base))


def refresh_partitions(
    target: Table,
    origin: Table,
    transform: Callable[[DataFrame], DataFrame],
    *,
    arranged: bool = False,
    through: Table | None = None,
) -> Partitions:
    """Incrementally refresh a table derived partition by partition from ``origin``; return the refreshed partitions.

    The target records the origin version it was computed from. Regardless of intervening merges, restores or crashes,
    exactly the partitions changed since that version are recomputed, and any that are now empty are dropped.
    Set ``arranged`` to skip the shuffle if the output is already laid out for writing, as with a row-wise transform.
    ``through`` is an intermediate table refreshed from ``origin``; if given, ``transform`` receives its rows instead.
    """
    source = through or origin
    base = target.state()
    source_state = source.state()
    version = (
        source_state.notes.get("origin_version", 0) if through else source_state.version
    )
    changed = origin.changed_between(base.notes.get("origin_version", 0), version)
    if changed is None or changed:
        rows = transform(source.read(changed, source_state.version))
        draft = target.draft(rows, replacing=changed, base=base, arranged=arranged)
        target.publish(draft.noting(origin_version=version))
    return changed


def refresh_aggregates(
    target: Table, origin: Table, group_keys: Sequence[str], measures: Mapping[str, str]
) -> None:
    """Like ``refresh_partitions``, for counts and sums without nulls. The first measure must be the row count.

    Rows added and retired since the last refresh are applied as signed deltas, so no day is re-aggregated. Merges must
    list every grouped or summed column in ``compare``, as only those are recorded for a retired row.
    """

    def aggregate(rows: DataFrame, sign: str = "+") -> DataFrame:
        return rows.groupBy(*group_keys).agg(
            *alias_columns(**{name: f"{sign}{expr}" for name, expr in measures.items()})
        )

    base = target.state()
    version = origin.state().version
    previous_version = base.notes.get("origin_version", 0)
    if (row_changes := origin.turnover(previous_version, version)) is None:
        refresh_partitions(target, origin, aggregate)
    elif changed := origin.changed_between(previous_version, version):
        partial_sums = union_all(
            [
                target.rows_of(base, changed),
                aggregate(row_changes[0]),
                aggregate(row_changes[1], "-"),
            ]
        )
        totals = partial_sums.groupBy(*group_keys).agg(
            *alias_columns(**{name: f"sum({name})" for name in measures})
        )
        draft = target.draft(
            totals.filter(f"{next(iter(measures))} > 0"), replacing=changed, base=base
        )
        target.publish(draft.noting(origin_version=version))


def aggregate_for_write(
    rows: DataFrame, partition_column: str, key: str, **measures: str
) -> DataFrame:
    """Sum by partition and key, and repartition for writing in the same shuffle. Intended for groups of a few rows."""
    sum_step = partial(add_up, list(measures))
    return _repartition_for_write(
        rows.select(partition_column, key, *alias_columns(**measures)),
        partition_column,
        key,
        before=sum_step,
        after=sum_step,
    )


def _find_matches(
    rows: DataFrame,
    location_columns: Sequence[str | None],
    batch: DataFrame,
    rule: MergeRule,
    *extra_columns: str,
) -> DataFrame:
    """Return each matching key, the location and values of its ``stored`` row, and whether that row is replaced.

    A key can move to another partition, so the whole table is scanned, pruned to the columns the merge needs.
    """
    required_columns = dict.fromkeys(
        filter(None, [*location_columns, *rule.compare, *rule.keep])
    )
    stored = rows.select(
        rule.key, struct(*map(quoted, required_columns)).alias("stored")
    )
    replaced_expr = f"coalesce({rule.replace_when}, FALSE) AS _replaced"
    return batch.join(stored, rule.key).selectExpr(
        rule.key, "stored", replaced_expr, *extra_columns
    )


def _prepare_for_write(
    rows: DataFrame,
    replaced: DataFrame | None,
    partition_column: str,
    rule: MergeRule,
    derived: Mapping[str, str],
) -> DataFrame:
    """Repartition rows for writing. Stored values of ``keep`` columns are matched to their rows in the same shuffle."""
    shuffle_keys = (partition_column, rule.key)
    pruned = rows.drop(*derived)
    if replaced is None or not rule.keep:
        repartitioned = _repartition_for_write(pruned, *shuffle_keys)
        keep_exprs = {}
    else:
        stored_values = replaced.select(
            *shuffle_keys,
            struct(*(f"stored.{name}" for name in rule.keep)).alias(LEGACY),
        )
        repartitioned = _repartition_for_write(
            union_all([pruned, stored_values]),
            *shuffle_keys,
            after=partial(inherit, rule.key),
        )
        keep_exprs = {
            name: f"IF({LEGACY} IS NULL, {name}, {LEGACY}.{name})" for name in rule.keep
        }
    column_exprs = (
        {name: quoted(name) for name in rows.columns} | keep_exprs | dict(derived)
    )
    return repartitioned.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    )


def _repartition_for_write(
    rows: DataFrame,
    partition_column: str,
    key: str,
    before: Step | None = None,
    after: Step | None = None,
) -> DataFrame:
    """Distribute rows evenly with ``shuffle_in_bundles``, so each task gets few table partitions and no key is split.

    Range partitioning would do the same, but its sampling needs an extra scan of all columns.
    """
    partition_ranges, total_rows = [], 0
    for value, row_count in rows.groupBy(partition_column).count().collect():
        partition_ranges.append((value, total_rows, row_count))
        total_rows += row_count
    num_tasks = max(
        get_parallelism(rows.sparkSession), -(-total_rows // _ROWS_PER_TASK)
    )
    schema = f"{partition_column} {dict(rows.dtypes)[partition_column]}, {PLACE} bigint, _size bigint"
    with_ranges = join_null_safe(
        rows,
        constant_frame(rows.sparkSession, partition_ranges, schema).hint("broadcast"),
        [partition_column],
    )
    task_expr = f"int(({PLACE} + pmod(xxhash64({key}), _size)) * {num_tasks} DIV {total_rows or 1})"
    return shuffle_in_bundles(
        with_columns(with_ranges, **{TASK: task_expr}).drop("_size"),
        num_tasks,
        before,
        after,
    )


def _get_rows_to_upsert(
    batch: DataFrame, matches: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the incoming rows to insert or update, with the stored values of ``keep`` columns preserved."""
    upserts = batch.join(matches, rule.key, "left").filter("_replaced IS NOT FALSE")
    keep_exprs = {name: f"IF(_replaced, stored.{name}, {name})" for name in rule.keep}
    return with_columns(upserts, **keep_exprs).selectExpr(*map(quoted, batch.columns))
