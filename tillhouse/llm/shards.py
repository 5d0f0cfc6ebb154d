"""Read and write token shards: Arrow IPC streams with one fixed-length sequence per row.

``input_ids`` and ``attention_mask`` are fixed-size lists, so a trainer can memory-map each batch as a matrix.
Documents are packed contiguously, and only the last sequence of a shard is padded. The end id can also occur inside a
document, so each sequence stores the ``doc_ids`` of the documents ending in it and their end offsets, ``doc_ends``.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs

from tillhouse.llm.arrays import sizes_to_offsets, to_list_array, get_value_lengths


class ShardLayout(NamedTuple):
    """Shard format. ``id_type`` is a NumPy dtype name. All batches except the last have ``batch_sequences`` rows."""

    sequence_length: int
    batch_sequences: int
    id_type: str
    end_id: int

    @property
    def schema(self) -> pa.Schema:
        return pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(np.dtype(self.id_type)), self.sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            },
            metadata={"batch_sequences": str(self.batch_sequences)},
        )


class ShardMetadata(NamedTuple):
    """A shard's document, token and sequence counts, and the byte offset of each record batch."""

    n_documents: int
    n_tokens: int
    n_sequences: int
    batch_offsets: list[int]


def write_shard(
    uri: str, layout: ShardLayout, documents: Iterator[tuple[pa.Array, pa.Array]]
) -> ShardMetadata:
    """Write batches of (document ids, token id lists) to a shard, appending the end id to each document."""
    batch_tokens = layout.sequence_length * layout.batch_sequences
    ids = np.zeros(0, layout.id_type)
    doc_ids = pa.array([], pa.int64())
    ends = np.zeros(0, np.int64)
    n_documents = n_tokens = 0
    offsets = [layout.schema.serialize().size]
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_output_stream(path) as file, pa.ipc.new_stream(
        file, layout.schema
    ) as stream:
        for new_doc_ids, encoded in documents:
            sizes = get_value_lengths(encoded)
            terminated_ids = np.insert(
                encoded.flatten().to_numpy(), sizes_to_offsets(sizes)[1:], layout.end_id
            )
            ends = np.concatenate([ends, len(ids) + sizes_to_offsets(sizes + 1)[1:]])
            ids = np.concatenate([ids, terminated_ids.astype(layout.id_type)])
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
            n_documents, n_tokens = n_documents + len(sizes), n_tokens + len(
                terminated_ids
            )
            while len(ids) >= batch_tokens:
                n_ends = int(np.searchsorted(ends, batch_tokens, "right"))
                stream.write_batch(
                    _build_sequence_batch(
                        layout, ids[:batch_tokens], doc_ids[:n_ends], ends[:n_ends]
                    )
                )
                offsets.append(file.tell())
                ids, doc_ids, ends = (
                    ids[batch_tokens:],
                    doc_ids[n_ends:],
                    ends[n_ends:] - batch_tokens,
                )
        if len(ids):
            stream.write_batch(_build_sequence_batch(layout, ids, doc_ids, ends))
            offsets.append(file.tell())
    return ShardMetadata(
        n_documents, n_tokens, -(-n_tokens // layout.sequence_length), offsets[:-1]
    )


def read_shard(uri: str) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield batches of (document ids, token id lists) in stored order. Each list includes the end id."""
    pending_ids: list[np.ndarray] = []
    with _open_input_file(uri) as file:
        for batch in pa.ipc.open_stream(file):
            ids = batch["input_ids"].flatten().to_numpy()
            row_starts = np.arange(len(batch)) * batch["input_ids"].type.list_size
            ends = (
                np.repeat(row_starts, get_value_lengths(batch["doc_ends"]))
                + batch["doc_ends"].flatten().to_numpy()
            )
            if len(ends):
                complete = np.concatenate([*pending_ids, ids[: ends[-1]]]).astype(
                    np.int32
                )
                yield batch["doc_ids"].flatten(), to_list_array(
                    complete, np.append(0, ends + len(complete) - ends[-1])
                )
                pending_ids, ids = [], ids[ends[-1] :]
            pending_ids.append(ids)


class Shard:
    """Random-access reader for a shard's sequences. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str, batch_offsets: Sequence[int]):
        self._file = _open_input_file(uri)
        self._offsets = batch_offsets
        self._schema = pa.ipc.read_schema(pa.ipc.read_message(self._file))
        self._batch_sequences = int(self._schema.metadata[b"batch_sequences"])

    def __enter__(self) -> "Shard":
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask (false on padding) of the sequence at this zero-based index."""
        if number < 0:
            raise IndexError(number)
        batch_index, row = divmod(number, self._batch_sequences)
        self._file.seek(self._offsets[batch_index])
        batch = pa.ipc.read_record_batch(pa.ipc.read_message(self._file), self._schema)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _build_sequence_batch(
    layout: ShardLayout, ids: np.ndarray, doc_ids: pa.Array, ends: np.ndarray
) -> pa.RecordBatch:
    length = layout.sequence_length
    padding = (0, -len(ids) % length)
    padded = np.pad(ids, padding, constant_values=layout.end_id)
    mask = np.pad(np.ones(len(ids), bool), padding)
    offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length), "right")
    matrices = [
        pa.FixedSizeListArray.from_arrays(values, length) for values in (padded, mask)
    ]
    doc_ends = ((ends - 1) % length + 1).astype(np.int32)
    return pa.record_batch(
        [*matrices, to_list_array(doc_ids, offsets), to_list_array(doc_ends, offsets)],
        schema=layout.schema,
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's s3a and s3n schemes to s3."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else file_system.open_input_file(path)
