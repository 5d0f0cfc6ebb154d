"""Read and write a tokenised corpus as a folder of Arrow files (see ``shards``), sorted by ascending ``doc_id``.

Each task attempt writes to unique file names. The Parquet table ``manifest``, which Spark commits last, lists the
valid files. A lost executor can therefore leave orphaned files, but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tillhouse.llm.arrays import sizes_to_offsets, get_value_lengths, split_text_batches
from tillhouse.llm.corpus import doc_id, steps, valid_utf8_text
from tillhouse.llm.shards import ShardLayout, read_shard, write_shard
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.llm.tokenizing import IdColumns, text_encoder
from tillhouse.sources.folders import Folder
from tillhouse.sources.parquet import parquet_writer

EncodedBatches = Iterator[tuple[pa.Array, pa.Array]]

_FILES_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint, n_sequences bigint, batch_offsets array<bigint>"
_TOKENS_PER_BATCH = 1 << 19


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    file_tokens: int = 1 << 28,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to the new shared folder ``path``. Return the manifest.

    The manifest has one row per ``file``, with ``shard`` defining the order. Each row holds the file's counts, its
    ``batch_offsets``, and its global offsets ``first_token`` and ``first_sequence``. A file rolls over shortly after
    reaching ``file_tokens`` tokens. Token ids are stored as uint16 if the vocabulary fits, otherwise as uint32.

    A null or empty text produces only the end id. Null document ids sort first. Rows with the same id are ordered by
    the ``xxhash64`` of their text, so even a heavily skewed id is spread across tasks. Empty input produces an empty
    manifest. Raises ``FileExistsError`` if the folder is not empty.
    """
    if end_id < 0 or sequence_length < 1:
        raise ValueError(
            "end_id must not be negative, and sequence_length must be positive"
        )
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(path)
    folder.create()
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "uint16" if max_token_id < 1 << 16 else "uint32"
    layout = ShardLayout(
        sequence_length, max(1, _TOKENS_PER_BATCH // sequence_length), id_type, end_id
    )
    encode = text_encoder(spark, tokenizer_path)

    sorted_texts = _sort_texts(
        documents.select(doc_id(), valid_utf8_text().alias("text"))
    )
    write = partial(
        _write_shards,
        folder=folder.uri.rstrip("/"),
        layout=layout,
        encode=encode,
        file_tokens=file_tokens,
    )
    with steps(documents) as step:
        files = step(
            map_batches(
                sorted_texts.withColumn("task", spark_partition_id()),
                write,
                _FILES_SCHEMA,
            )
        )
        parquet_writer(files.join(_with_file_offsets(files), "shard")).save(
            (folder / "manifest").path
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a completed ``write_token_files`` output folder."""
    return spark.read.parquet((Folder(spark, path) / "manifest").path)


def read_token_files(
    spark: SparkSession, path: str, id_columns: IdColumns = IdColumns()
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (its global token offset) and its token ``ids``."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        read_manifest(spark, path)
        .select("file", "first_token")
        .repartition(n_partitions, "file")
    )
    read = partial(
        _read_shards, folder=Folder(spark, path).uri.rstrip("/"), id_columns=id_columns
    )
    return map_batches(files, read, id_columns.after("doc_id bigint, start bigint"))


def _sort_texts(texts: DataFrame) -> DataFrame:
    """Sort by ``doc_id`` and text hash. The input partition id breaks ties so duplicate rows can span partitions."""
    keyed = texts.withColumns({"hash": xxhash64("text"), "split": spark_partition_id()})
    partitioned = keyed.repartitionByRange("doc_id", "hash", "split")
    return partitioned.sortWithinPartitions("doc_id", "hash").select("doc_id", "text")


def _with_file_offsets(files: DataFrame) -> DataFrame:
    """Compute global token and sequence offsets. The unpartitioned window holds only three numbers per file."""
    window = Window.orderBy("shard")
    return files.select(
        "shard",
        (F.sum("n_tokens").over(window) - col("n_tokens")).alias("first_token"),
        (F.sum("n_sequences").over(window) - col("n_sequences")).alias(
            "first_sequence"
        ),
    )


def _write_shards(
    batches: Batches,
    folder: str,
    layout: ShardLayout,
    encode: Callable[[pa.Array], pa.Array],
    file_tokens: int,
) -> Batches:
    def encode_next_shard(text_batches: Batches) -> EncodedBatches:
        n_tokens = 0
        for batch in text_batches:
            ids = encode(batch["text"])
            yield batch["doc_id"], ids
            n_tokens += len(ids.values) + len(ids)
            if n_tokens >= file_tokens:
                return

    text_batches = split_text_batches(batches)
    for file_index, first_batch in enumerate(text_batches):
        partition_id = first_batch["task"][0].as_py()
        name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.arrows"
        metadata = write_shard(
            f"{folder}/{name}",
            layout,
            encode_next_shard(chain([first_batch], text_batches)),
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": partition_id << 32 | file_index,
                    "file": name,
                    **metadata._asdict(),
                }
            ]
        )


def _read_shards(files: Batches, folder: str, id_columns: IdColumns) -> Batches:
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        position = file["first_token"]
        for doc_ids, ids in read_shard(f"{folder}/{file['file']}"):
            offsets = position + sizes_to_offsets(get_value_lengths(ids))
            yield id_columns.added_to(
                pa.record_batch({"doc_id": doc_ids, "start": offsets[:-1]}), ids
            )
            position = offsets[-1]
