"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TillhouseError
from tillhouse.session import is_local
from tillhouse.sources.folders import Folder, OwnFolder
from tillhouse.sources.parquet import parquet_reader, parquet_writer

_folders_to_release: ContextVar[list[OwnFolder]] = ContextVar("scratch folders")


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """A new folder under ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise TillhouseError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        sc.setCheckpointDir(checkpoint_dir)
    return Folder(spark, checkpoint_dir).new_child(prefix)


def materialize(df: DataFrame, **write_options: Any) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Intended for results that are returned to the caller.

    This truncates the lineage and gives Spark accurate size statistics, so it broadcasts the result only if it is
    small. The files are kept until the enclosing ``releasing_scratch`` block exits, if there is one.
    """
    return _write_and_read_back(
        df, _create_releasable_folder(df.sparkSession), write_options
    )


def materialize_by_partition(df: DataFrame, by: str) -> dict[str, DataFrame]:
    """Like ``materialize``, but return one DataFrame per value of ``by``, each with its own size statistics.

    The column must have low cardinality and values that need no escaping in a path.
    """
    folder = _create_releasable_folder(df.sparkSession)
    parquet_writer(df.hint("rebalance", by)).save(folder.path, partitionBy=by)
    reader = parquet_reader(df.sparkSession, df.drop(by).schema)
    return {
        name.partition("=")[2]: reader.load((folder / name).path)
        for name in folder.names()
        if "=" in name
    }


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the files materialized in the block on exit. Intended for jobs that persist their results elsewhere."""
    folders: list[OwnFolder] = []
    token = _folders_to_release.set(folders)
    try:
        yield
    finally:
        _folders_to_release.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def staged(df: DataFrame, **write_options: Any) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of the block and delete its files on exit."""
    folder = create_scratch_folder(df.sparkSession, "rows")
    try:
        yield _write_and_read_back(df, folder, write_options)
    finally:
        folder.remove()


def _create_releasable_folder(spark: SparkSession) -> OwnFolder:
    folder = create_scratch_folder(spark, "rows")
    _folders_to_release.get([]).append(folder)
    return folder


def _write_and_read_back(
    df: DataFrame, folder: Folder, write_options: dict[str, Any]
) -> DataFrame:
    parquet_writer(df).save(folder.path, **write_options)
    return parquet_reader(df.sparkSession, df.schema).load(folder.path)
