"""Table sources for jobs: a warehouse, or a read-only Parquet extract of one."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import (
    map_concurrently,
    scale_shuffle_partitions,
    apply_session_defaults,
)
from tillhouse.sources.catalog import TABLES, TableSpec
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table


class Tables(Protocol):
    """Read-only interface for accessing tables by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class Extract:
    """A read-only folder of tables stored as ``<table name>.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_session_defaults(spark)
        self._folder = Folder(spark, path)
        self._tables: dict[str, DataFrame] = {}

    def names(self) -> list[str]:
        """Return the names of the catalog tables present in the extract."""
        file_names = self._folder.names()
        return [name for name in TABLES if f"{name}.parquet" in file_names]

    def path_of(self, name: str) -> str:
        return (self._folder / f"{name}.parquet").path

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. The file listing is cached after the first read."""
        if name not in self._tables:
            scale_shuffle_partitions(
                self.spark, Folder(self.spark, self.path_of(name)).size()
            )
            self._tables[name] = self.spark.read.schema(TABLES[name].columns).parquet(
                self.path_of(name)
            )
        return self._tables[name]

    def incoming_files(self) -> DataFrame:
        """Read the incoming files, which an extract stores as one row per file with its path and full text."""
        return self.spark.read.schema("object_path string, content string").parquet(
            self.path_of("incoming_files")
        )


class Warehouse:
    """A retailer's tables, stored under a single root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_session_defaults(spark)
        self.folder = Folder(spark, root)
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str | None = None) -> "Warehouse":
        """Create a warehouse in a scratch folder, optionally initialized from the extract in ``data_dir``."""
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse").path)
        if data_dir is not None:
            warehouse.adopt(Extract(spark, data_dir))
        return warehouse

    def adopt(self, extract: Extract) -> None:
        """Initialize each missing table from the extract's table of the same name."""

        def adopt_table(name: str) -> None:
            if not self.table(name).exists():
                self.table(name).adopt(extract.path_of(name))

        map_concurrently(self.spark, adopt_table, extract.names())

    def table(self, name_or_spec: str | TableSpec) -> Table:
        """Return a catalog table by name, or a job-defined table by its spec."""
        spec = TABLES[name_or_spec] if isinstance(name_or_spec, str) else name_or_spec
        if spec.name not in self._tables:
            self._tables[spec.name] = Table(spec, self.folder / "tables" / spec.name)
        return self._tables[spec.name]

    def stored_tables(self) -> list[Table]:
        """Return all tables on storage, for maintenance. Specs of job-defined tables are inferred from their files."""
        tables_folder = self.folder / "tables"

        def infer_table(name: str) -> Table:
            partition_column = (
                Table(TableSpec(name, columns=""), tables_folder / name)
                .state()
                .partition_column
            )
            return Table(TableSpec(name, "", partition_column), tables_folder / name)

        return [
            self.table(name) if name in TABLES else infer_table(name)
            for name in tables_folder.names()
        ]

    def read(self, name: str | TableSpec) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()
