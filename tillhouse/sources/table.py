"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place makes it unreadable during the write and loses the data if the job fails. Instead,
Spark writes every change to a new folder, and a small JSON manifest, committed last, lists the folders that make up the
table. Readers see either the old state or the new one. Unaffected partitions keep their folders.

Merges use merge-on-read to avoid rewriting a date partition for a few updates. A merge appends the new rows and writes
a small delete file listing the rows they replace. Reads exclude those rows with an anti-join until ``folded`` compacts
the affected partitions.
"""

import json
import threading
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructField, StructType

from tillhouse.errors import SchemaConflict
from tillhouse.functions.sql import any_of, literals, quoted
from tillhouse.operators.frames import empty_frame, union_all
from tillhouse.session import run_concurrently, scale_shuffle_partitions
from tillhouse.sources.catalog import TableSpec
from tillhouse.sources.folders import Folder, Journal, OwnFolder
from tillhouse.sources.parquet import parquet_reader, parquet_writer

# Partition values as strings. A ``None`` element is the null partition, which holds all rows of an unpartitioned
# table. ``None`` in place of the collection selects every partition.
Partitions = Collection[str | None] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Identifies the write that stored a row and is derived from the folder name. Source column names cannot contain a
# hyphen, so it never collides with one.
WRITE_ID = "write-id"
# The write ID assigned to adopted rows.
_ADOPTED_WRITE_ID = "adopted"


@dataclass(frozen=True)
class TableState:
    """The manifest of one table version. Version 0 is the table before the first commit.

    ``adopted`` is the path of external Parquet data that predates the table, and ``superseded`` lists the partitions
    of that data that have been overwritten. ``retired`` maps each delete file, which identifies rows by ``key``, to the
    folders it applies to; partitions of adopted data appear there as virtual folders. ``notes`` holds metadata that
    must be committed atomically with the data, such as the last streaming batch applied.
    """

    version: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    superseded: list[str | None] = field(default_factory=list)
    key: str | None = None
    retired: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def has_files(self) -> bool:
        return bool(self.folders or self.adopted)

    @property
    def partition_column(self) -> str | None:
        """The partition column, inferred from the folder names."""
        return next(
            (
                name.partition("/")[2].partition("=")[0]
                for name in self.folders
                if "/" in name
            ),
            None,
        )

    @property
    def thinned(self) -> set[str]:
        """The folders that contain logically deleted rows."""
        return {name for folders in self.retired.values() for name in folders}

    def next(self, **changes: Any) -> "TableState":
        """Return the next version with the given changes applied."""
        return replace(self, version=self.version + 1, **changes)

    def noting(self, **metadata: Any) -> "TableState":
        """Return a copy at the same version with ``metadata`` merged into ``notes``."""
        return replace(self, notes={**self.notes, **metadata})


class Table:
    """A warehouse table that supports a single writer and any number of concurrent readers."""

    def __init__(self, spec: TableSpec, folder: Folder):
        self.spec = spec
        self.spark = folder.spark
        self._data = folder / "data"
        self._lists = folder / "retired"
        self._own_writes: dict[str, OwnFolder] = {}
        # Writes that cannot be part of an interrupted run's pending commit.
        self._settled_writes: set[str] = set()
        self._partition_column = spec.partition_by or "NULL"
        self._versions = Journal(folder / "versions")
        # Committed states and folders are immutable, so manifests and file listings are safe to cache.
        self._published = lru_cache(maxsize=8)(self._load_state)
        self._all_rows = lru_cache(maxsize=2)(
            lambda version: self.rows_of(self.state(version))
        )
        self._listing = threading.Lock()
        self._scan = lru_cache(maxsize=8)(self._list_and_scan)
        self._adopted_scan = lru_cache(maxsize=2)(self._list_and_scan_adopted)
        self._first_schema = lru_cache(maxsize=2)(self._adopted_or_declared_schema)

    def state(self, version: int | None = None) -> TableState:
        """Return the table state at ``version``, defaulting to the latest."""
        return self._published(
            self._versions.latest_number() if version is None else version
        )

    def exists(self) -> bool:
        return self.state().version > 0

    def read(
        self, partitions: Partitions = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot at ``version`` (the latest by default), isolated from later writes.

        A table that was never written is empty. With ``partitions``, all others are pruned before files are listed.
        """
        state = self.state(version)
        if partitions is not None:
            return self.rows_of(state, partitions)
        with self._listing:
            return self._all_rows(state.version)

    def rows_of(
        self,
        state: TableState,
        partitions: Partitions = None,
        *,
        with_write_id: bool = False,
    ) -> DataFrame:
        """Like ``read``, but for any table state, committed or not."""
        schema = self._schema(state)
        folders = {
            name
            for name in state.folders
            if partitions is None or _parse_partition_value(name) in partitions
        }

        def apply_deletes(df: DataFrame, data_folders: set[str]) -> DataFrame:
            delete_files = [
                name
                for name, targets in state.retired.items()
                if data_folders.intersection(targets)
            ]
            return (
                df.join(
                    self._listed(schema, delete_files),
                    [state.key, WRITE_ID],
                    "left_anti",
                )
                if delete_files
                else df
            )

        dfs = []
        if folders_without_deletes := folders - state.thinned:
            dfs.append(self._scan(schema.json(), frozenset(folders_without_deletes)))
        if folders_with_deletes := folders & state.thinned:
            dfs.append(
                apply_deletes(
                    self._scan(schema.json(), frozenset(folders_with_deletes)),
                    folders_with_deletes,
                )
            )
        if state.adopted:
            if partitions is None:
                partition_filter = ~self.in_partitions(state.superseded)
            else:
                partition_filter = self.in_partitions(
                    set(partitions) - set(state.superseded)
                )
            adopted_df = self._adopted_scan(schema.json(), state.adopted).filter(
                partition_filter
            )
            dfs.append(
                apply_deletes(
                    adopted_df,
                    {
                        name
                        for name in state.thinned
                        if _parse_write_id(name) == _ADOPTED_WRITE_ID
                    },
                )
            )
        columns = [*schema.names, WRITE_ID] if with_write_id else schema.names
        dfs = [df.selectExpr(*map(quoted, columns)) for df in dfs]
        return union_all(dfs) if dfs else empty_frame(self.spark, schema)

    @property
    def partition_name(self) -> Column:
        """A row's partition value as a string. Spark writes empty strings to the null partition."""
        return expr(f"nullif(CAST({self._partition_column} AS STRING), '')")

    def in_partitions(self, partitions: Collection[str | None]) -> Column:
        """Return a predicate that matches rows in the given partitions and never evaluates to null."""
        column = self._partition_column
        conditions = ["FALSE"]
        if values := [value for value in partitions if value is not None]:
            conditions.append(
                f"{column} IS NOT NULL AND {column} IN ({literals(values)})"
            )
        if None in partitions:
            conditions.append(f"{column} IS NULL OR CAST({column} AS STRING) = ''")
        return expr(any_of(conditions))

    def changed_between(self, old_version: int, new_version: int) -> Partitions:
        """Return the partitions whose files differ between two versions."""
        old = self.state(old_version)
        new = self.state(new_version)
        if old.adopted != new.adopted:
            return None
        deletes = [
            {(name, folder) for name in state.retired for folder in state.retired[name]}
            for state in (old, new)
        ]
        changed_folders = set(old.folders) ^ set(new.folders) | {
            folder for _, folder in deletes[0] ^ deletes[1]
        }
        return set(map(_parse_partition_value, changed_folders)) | (
            set(old.superseded) ^ set(new.superseded)
        )

    def turnover(
        self, old_version: int, new_version: int
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the rows added and the rows deleted between two versions.

        Deleted rows have values only for the columns stored in their delete files. Returns ``None`` if any data was
        rewritten or restored in between.
        """
        old = self.state(old_version)
        new = self.state(new_version)
        same_adopted_rows = (old.adopted, old.superseded) == (
            new.adopted,
            new.superseded,
        )
        if not same_adopted_rows or not {*old.folders, *old.retired} <= {
            *new.folders,
            *new.retired,
        }:
            return None
        schema = self._schema(new)
        added_df = self.rows_of(
            replace(
                new, folders=sorted(set(new.folders) - set(old.folders)), adopted=None
            )
        )
        delete_files = new.retired.keys() - old.retired.keys()
        in_old_version = col(quoted(WRITE_ID)).isin(
            [_ADOPTED_WRITE_ID, *set(map(_parse_write_id, old.folders))]
        )
        return added_df, (
            self._listed(schema, delete_files).filter(in_old_version).drop(WRITE_ID)
            if delete_files
            else added_df.filter("FALSE")
        )

    def draft(
        self,
        df: DataFrame,
        replacing: Partitions,
        base: TableState | None = None,
        *,
        arranged: bool = False,
    ) -> TableState:
        """Stage a write that overwrites the ``replacing`` partitions of ``base`` and appends to the rest.

        The returned state is invisible to readers until it is committed with ``publish``. New columns are added to the
        schema. Set ``arranged`` to skip the shuffle when each task already holds only a few table partitions.
        """
        base = base or self.state()
        schema = _merge_schemas(
            self._schema(base), df.schema, self.spec.name
        ).jsonValue()
        new_folders = self._write(df, arranged)
        if replacing is None:
            return base.next(
                schema=schema,
                folders=new_folders,
                adopted=None,
                superseded=[],
                retired={},
            )

        def exclude_replaced(folders: list[str]) -> list[str]:
            return [
                name
                for name in folders
                if _parse_partition_value(name) not in replacing
            ]

        superseded = (
            sorted({*base.superseded, *replacing}, key=str) if base.adopted else []
        )
        deletes = {
            name: exclude_replaced(folders)
            for name, folders in base.retired.items()
            if exclude_replaced(folders)
        }
        return base.next(
            schema=schema,
            folders=exclude_replaced(base.folders) + new_folders,
            superseded=superseded,
            retired=deletes,
        )

    def draft_retiring(
        self,
        df: DataFrame,
        deletes_df: DataFrame,
        key: str,
        base: TableState,
        *,
        arranged: bool = False,
    ) -> TableState:
        """Stage a merge-on-read upsert that appends ``df`` and marks the rows in ``deletes_df`` as deleted.

        Deleted rows are identified by key, partition and ``WRITE_ID``. See ``draft``.
        """
        delete_folder = self._new_folder(self._lists, "rows")
        staged_state, delete_targets, _ = run_concurrently(
            self.spark,
            lambda: self.draft(df, replacing=(), base=base, arranged=arranged),
            lambda: set(
                map(
                    tuple,
                    deletes_df.select(quoted(WRITE_ID), self.partition_name)
                    .distinct()
                    .collect(),
                )
            ),
            lambda: parquet_writer(deletes_df.hint("rebalance")).save(
                delete_folder.path
            ),
        )
        folders = [
            name
            for name in base.folders
            if (_parse_write_id(name), _parse_partition_value(name)) in delete_targets
        ]
        folders += sorted(
            self._adopted_folder(partition)
            for write_id, partition in delete_targets
            if write_id == _ADOPTED_WRITE_ID
        )
        if not folders:
            self._own_writes.pop(delete_folder.name).remove()
            return staged_state
        return replace(
            staged_state,
            key=key,
            retired={**staged_state.retired, delete_folder.name: folders},
        )

    def folded(self, state: TableState) -> TableState:
        """Compact the partitions that contain deleted rows and return an equivalent, uncommitted state.

        Adopted data is not partitioned, so a table that has any is rewritten in full into its own layout.
        """
        partitions = (
            None if state.adopted else set(map(_parse_partition_value, state.thinned))
        )
        is_partitioned = bool(self.spec.partition_by) and not state.adopted
        staged_state = self.draft(
            self.rows_of(state, partitions), partitions, state, arranged=is_partitioned
        )
        self._settled_writes.update(map(_parse_write_dir, staged_state.folders))
        return staged_state

    def publish(self, state: TableState) -> None:
        """Commit a staged state. Raises ``ConcurrentWrite`` if the table has changed since its base version."""
        self._versions.add(state.version, asdict(state))
        self._settled_writes.update(map(_parse_write_dir, state.folders), state.retired)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        self.publish(self.draft(df, replacing=None))

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self.publish(self.draft(df, replacing=()))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        state = self.state()
        if state.version == 0:
            self.publish(state.next(schema=self._schema(state).jsonValue()))

    def add_columns(self, columns_ddl: str) -> None:
        """Add any columns in ``columns_ddl`` that are missing from the schema. They are null in existing rows."""
        state = self.state()
        schema = self._schema(state)
        merged_schema = _merge_schemas(
            schema, StructType.fromDDL(columns_ddl), self.spec.name
        )
        if len(merged_schema) > len(schema):
            self.publish(state.next(schema=merged_schema.jsonValue()))

    def adopt(self, path: str) -> None:
        """Initialize the table from existing Parquet data without copying it. The data is never modified or deleted."""
        self.publish(TableState(version=1, adopted=path))

    def restore(self, target_state: TableState) -> None:
        """Roll back to an earlier state by committing it as a new version."""
        self.publish(replace(target_state, version=self.state().version + 1))

    def unused_folders(self, states_to_keep: Collection[TableState]) -> list[str]:
        """Return the paths of folders not referenced by the current state or any of ``states_to_keep``."""
        referenced = self._needed(states_to_keep)
        data_folders = (
            name
            for write_dir in self._data.names()
            for name in self._partition_folders(write_dir) or [write_dir]
        )
        parent_by_name = dict.fromkeys(data_folders, self._data) | dict.fromkeys(
            self._lists.names(), self._lists
        )
        return [
            (parent / name).path
            for name, parent in parent_by_name.items()
            if name not in referenced
        ]

    def free_own_folders(self, states_to_keep: Collection[TableState]) -> None:
        """Delete unreferenced folders written by this instance, except staged writes that may still be committed."""
        referenced = self._needed(states_to_keep)
        for write_dir in self._own_writes.keys() & self._settled_writes:
            folder = self._own_writes[write_dir]
            if write_dir not in map(_parse_write_dir, referenced):
                self._own_writes.pop(write_dir).remove()
            elif write_dir not in referenced:
                folder.remove_all_but(
                    {
                        name.partition("/")[2]
                        for name in referenced
                        if _parse_write_dir(name) == write_dir
                    }
                )

    def rows_on_storage(self) -> DataFrame:
        """Read all data files managed by the table, including those that no state references."""
        schema = self._schema(self.state())
        if not self._data.exists():
            return empty_frame(self.spark, schema)
        return parquet_reader(self.spark, schema).load(
            self._data.path, recursiveFileLookup=True
        )

    def _needed(self, states_to_keep: Collection[TableState]) -> set[str]:
        return {
            name
            for state in (self.state(), *states_to_keep)
            for name in (*state.folders, *state.retired)
        }

    def _load_state(self, version: int) -> TableState:
        return TableState(**self._versions.read(version))

    def _schema(self, state: TableState) -> StructType:
        return (
            StructType.fromJson(state.schema)
            if state.schema
            else self._first_schema(state.adopted)
        )

    def _adopted_or_declared_schema(self, adopted_path: str | None) -> StructType:
        return (
            self.spark.read.parquet(adopted_path).schema
            if adopted_path
            else StructType.fromDDL(self.spec.columns)
        )

    def _list_and_scan(self, schema_json: str, folders: frozenset[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json)).add(WRITE_ID, "string")
        paths = [(self._data / name).path for name in sorted(folders)]
        return parquet_reader(self.spark, schema).load(paths, basePath=self._data.path)

    def _listed(self, schema: StructType, delete_files: Iterable[str]) -> DataFrame:
        paths = [(self._lists / name).path for name in delete_files]
        return parquet_reader(
            self.spark, StructType(list(schema)).add(WRITE_ID, "string")
        ).load(paths)

    def _list_and_scan_adopted(self, schema_json: str, path: str) -> DataFrame:
        scale_shuffle_partitions(self.spark, Folder(self.spark, path).size())
        df = parquet_reader(
            self.spark, StructType.fromJson(json.loads(schema_json))
        ).load(path)
        return df.withColumn(WRITE_ID, lit(_ADOPTED_WRITE_ID))

    def _adopted_folder(self, partition: str | None) -> str:
        return f"{WRITE_ID}={_ADOPTED_WRITE_ID}/{self.spec.partition_by}={quote(partition or _NULL_PARTITION, safe='')}"

    def _write(self, df: DataFrame, arranged: bool) -> list[str]:
        partition_column = self.spec.partition_by
        cluster_columns = self.spec.cluster_by
        if partition_column and not arranged:
            # Rebalancing writes one file per small partition and splits large partitions across tasks as needed.
            df = df.hint(
                "rebalance",
                partition_column,
                *(cluster_columns if self.spec.spread else ()),
            )
        elif cluster_columns and not arranged:
            df = df.repartitionByRange(*cluster_columns)
        if sort_columns := [
            column for column in (partition_column, *cluster_columns) if column
        ]:
            df = df.sortWithinPartitions(*sort_columns)
        folder = self._new_folder(self._data, f"{WRITE_ID}=w")
        parquet_writer(df, self.spec.diverse).save(
            folder.path, partitionBy=partition_column
        )
        return (
            self._partition_folders(folder.name) if partition_column else [folder.name]
        )

    def _new_folder(self, parent: Folder, prefix: str) -> OwnFolder:
        folder = parent.new_child(prefix)
        self._own_writes[folder.name] = folder
        return folder

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in (self._data / write_dir).names()
            if "=" in name
        ]


def _parse_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_write_id(folder: str) -> str:
    return _parse_write_dir(folder).partition("=")[2]


def _parse_partition_value(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else unquote(value)


def _merge_schemas(
    schema: StructType, incoming_schema: StructType, table_name: str
) -> StructType:
    """Append the new columns of ``incoming_schema`` to ``schema``. Raises ``SchemaConflict`` on a type mismatch."""
    existing_types = {column.name: column.dataType.simpleString() for column in schema}
    for column in incoming_schema:
        incoming_type = column.dataType.simpleString()
        if incoming_type != existing_types.get(column.name, incoming_type):
            raise SchemaConflict(
                f"{table_name}.{column.name} is {existing_types[column.name]}, not {incoming_type}"
            )
    new_fields = (
        StructField(column.name, column.dataType)
        for column in incoming_schema
        if column.name not in existing_types
    )
    return StructType([*schema, *new_fields])
