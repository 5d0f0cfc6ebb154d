"""Reader and writer configuration for the Parquet files that the library manages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# On local or mounted storage, Hadoop writes a checksum sidecar for each file and spawns several processes to set their
# permissions. Parquet pages have their own checksums, so those are verified instead, on all storage types.
WITHOUT_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_READ_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


def parquet_writer(
    df: DataFrame, high_cardinality_columns: Iterable[str] = ()
) -> DataFrameWriter:
    """Return a writer that fails if the path exists and skips dictionary encoding for ``high_cardinality_columns``."""
    encoding_options = {
        f"parquet.enable.dictionary#{column}": "false"
        for column in high_cardinality_columns
    }
    return df.write.format("parquet").options(
        compression="zstd", **encoding_options, **WITHOUT_CHECKSUMS
    )


def parquet_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader with the given schema. Columns missing from a file are read as null."""
    return spark.read.format("parquet").schema(schema).options(**_READ_OPTIONS)
