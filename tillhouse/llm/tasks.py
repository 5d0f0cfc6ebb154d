"""Helpers for running this package's NumPy code in Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import get_value_lengths, slice_by_size
from tillhouse.llm.corpus import with_struct_fields
from tillhouse.session import apply_session_defaults
from tillhouse.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Spark's default batch sizes suit small rows. With documents, several batches of tens of megabytes would be in memory.
_DEFAULT_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

_initialised_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset config keys, and ship the package to the executors once per SparkContext."""
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.sparkContext not in _initialised_contexts:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files("tillhouse"), "tillhouse")
        folder = create_scratch_folder(spark, "code")
        folder.create_file(f"{folder.name}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").uri)
        _initialised_contexts.add(spark.sparkContext)
    return apply_session_defaults(spark)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema_ddl: str
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``, casting its output batches to ``schema_ddl``."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = pa.schema(to_arrow_type(schema))

    def map_partition(batches: Batches) -> Batches:
        return (
            batch.cast(arrow_schema)
            for batch in _evict_unused_state(func(filter(len, batches)))
        )

    return df.mapInArrow(map_partition, schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``compute`` to slices of ``source``, the only data sent to Python."""
    prepare_session(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    result_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            values[row_slice]
            for values in batches
            for row_slice in slice_by_size(get_value_lengths(values))
        )
        for results in _evict_unused_state(map(compute, chunks)):
            yield pa.StructArray.from_arrays(results, schema.names).cast(result_type)

    return with_struct_fields(df, compute_udf(source))


@lru_cache(maxsize=1)
def worker_state(factory: Callable[[Any], Any], source: Hashable) -> Any:
    """Return ``factory(source)``, cached across tasks. Each worker caches at most one value to bound its memory use."""
    return factory(source)


def _evict_unused_state(results: Iterator[Any]) -> Iterator[Any]:
    """Evict cached state once a task yields a result without having used it, since workers are reused across stages."""
    initial_cache_info = worker_state.cache_info()
    for result in results:
        if worker_state.cache_info() == initial_cache_info:
            worker_state.cache_clear()
        yield result


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, path: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
