"""Map-side and reduce-side functions for the bundled shuffle.

This module is pickled by value with the tasks, so executors need PyArrow but not this library.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

Batches = Iterable[pa.RecordBatch]
Step = Callable[[pa.Table], pa.Table]

# Columns for a row's destination task and its numeric partition id, which is set even for a null partition value.
TASK, PLACE = "_task", "_place"
LEGACY = "_legacy"

_BUFFER_BYTES = 64 << 20
_BATCH_ROWS = 10_000


def pack(transform: Step | None, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Buffer the input rows and yield one compressed bundle per buffer and destination task."""
    for table in _buffer_batches(batches):
        table = (transform(table) if transform else table).sort_by(TASK)
        for task_id, start, size in zip(
            *np.unique(table[TASK].to_numpy(), return_index=True, return_counts=True)
        ):
            bundle = _compress_rows(table.slice(start, size))
            yield pa.record_batch(
                {TASK: pa.array([task_id], pa.int32()), "bundle": [bundle]}
            )


def unpack(transform: Step | None, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Decompress a task's bundles. Rows are streamed unless a ``transform`` requires them all in memory."""
    bundles = (
        pa.BufferReader(bundle.as_buffer())
        for batch in batches
        for bundle in batch["bundle"]
    )
    tables = (pq.ParquetFile(bundle).read(use_threads=False) for bundle in bundles)
    if transform and (tables := list(tables)):
        tables = [transform(pa.concat_tables(tables))]
    for table in tables:
        yield from table.drop_columns([TASK, PLACE]).to_batches(_BATCH_ROWS)


def inherit(key: str, rows: pa.Table) -> pa.Table:
    """Return the rows with a null ``LEGACY``, filling it by a left join to the other rows on key and partition."""
    indexed = rows.select([key, PLACE]).append_column(
        "_row", pa.array(np.arange(len(rows)))
    )
    targets = indexed.filter(rows[LEGACY].is_null())
    sources = indexed.filter(rows[LEGACY].is_valid())
    joined = targets.join(
        sources, [key, PLACE], right_suffix="_given", use_threads=False
    )
    fill_values = rows[LEGACY].take(joined["_row_given"])
    return rows.take(joined["_row"]).set_column(
        rows.column_names.index(LEGACY), LEGACY, fill_values
    )


def add_up(sum_cols: Sequence[str], rows: pa.Table) -> pa.Table:
    """Sum integer and decimal columns, grouping by all others. As in Spark, nulls are skipped and overflow raises."""
    group_cols = [name for name in rows.column_names if name not in sum_cols]
    widened = rows.select(group_cols)
    for name in sum_cols:
        # Arrow sums overflow silently but casts are checked, so sum in a wider type and cast back.
        widened = widened.append_column(
            name,
            rows[name].cast(pa.decimal256(76, getattr(rows[name].type, "scale", 0))),
        )
    sums = widened.group_by(group_cols, use_threads=False).aggregate(
        [(name, "sum") for name in sum_cols]
    )
    columns = {
        name: sums[f"{name}_sum" if name in sum_cols else name]
        for name in rows.column_names
    }
    return pa.table(columns).cast(rows.schema)


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows, sink, compression="zstd", write_statistics=False, store_schema=False
    )
    return sink.getvalue().to_pybytes()
