"""Pack examples into training sequences under multiple capacity limits.

This is vector bin packing by the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011):
sequences are filled one at a time, each step adding the piece whose demand vector has the largest dot product with the
remaining capacity. Each task packs its own examples in pools, so tokens are never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    coalesce_batches,
    to_list_array,
    get_value_lengths,
    slice_by_size,
    split_text_batches,
)
from tillhouse.llm.corpus import doc_id, valid_utf8_text
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.llm.tokenizing import IdColumns, text_encoder

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
# The pool size bounds both a task's memory and the number of candidate pieces scanned per placement.
_POOL_BYTES = 24 << 20
_POOL_EXAMPLES = 8192


class SequenceLimits(NamedTuple):
    """Per-sequence limits on tokens, segments (pieces of examples), and tokens that count towards the loss."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    id_columns: IdColumns = IdColumns(),
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece with its position in a sequence.

    An example consists of its optional prompt tokens (excluded from the loss), its ``text`` tokens and ``end_id``, so a
    null or empty text still has one token. An example is split only if it exceeds the limits, into the fewest pieces.

    The columns are ``doc_id``, the piece's ``start`` in its example, its ``length``, its ``loss_tokens`` (counted from
    the end), the example's ``doc_tokens``, ``sequence_id``, the ``offset`` in that sequence, and the piece's ``ids``.
    Sequence ids are unique but not consecutive. Duplicate rows are each packed. Ties go to the smaller id, and a
    retried task produces the same packing regardless of input row order.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be positive")
    prompt = valid_utf8_text(prompt_column) if prompt_column else lit("")
    df = examples.select(
        doc_id(), prompt.alias("prompt"), valid_utf8_text().alias("text")
    )
    df = df.sortWithinPartitions(*df.columns).withColumn("task", spark_partition_id())
    tokenize = partial(
        _tokenize_batch,
        encode=text_encoder(examples.sparkSession, tokenizer_path),
        end_id=end_id,
    )
    pack = partial(_pack_batches, limits=limits, id_columns=id_columns)
    return map_batches(
        df,
        lambda batches: pack(map(tokenize, split_text_batches(batches))),
        id_columns.after(_PIECES_SCHEMA),
    )


def build_packed_sequences(
    pieces: DataFrame, pad_id: int, tokens: int = SequenceLimits().tokens
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``input_ids``, ``segment_ids`` (1-based; 0 is padding) and ``loss_mask``.

    A sequence is padded to ``tokens``, unless its length is a power of two, which is treated as its own batch shape.
    """
    piece = struct("offset", "ids", col("loss_tokens").cast("int").alias("loss"))
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").cast("int").alias("length"),
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(tokens - col("length"))

    def concat_and_pad(
        piece_fn: Callable[[Column, Column], Column], pad_value: int | bool
    ) -> Column:
        return concat(
            flatten(transform("pieces", piece_fn)),
            array_repeat(lit(pad_value), pad_length),
        )

    def build_loss_mask(piece: Column, _: Column) -> Column:
        prompt_mask = array_repeat(lit(False), size(piece["ids"]) - piece["loss"])
        return concat(prompt_mask, array_repeat(lit(True), piece["loss"]))

    return grouped.select(
        "sequence_id",
        concat_and_pad(lambda piece, _: piece["ids"], pad_id).alias("input_ids"),
        concat_and_pad(
            lambda piece, index: array_repeat(index + 1, size(piece["ids"])), 0
        ).alias("segment_ids"),
        concat_and_pad(build_loss_mask, False).alias("loss_mask"),
    )


def place_by_dot_product(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Given a demand vector per piece, return the piece indices in placement order and the sequence assigned to each.

    Resources are weighted by their mean demand relative to capacity, so scarcer resources count for more.
    """
    capacity = np.array(limits)
    relative_demands = demands / capacity
    weighted_demands = (
        relative_demands * relative_demands.mean(axis=0) / capacity
    ).T.copy()
    # Once a piece is placed, its token demand is set above the limit so that it cannot be selected again.
    pending_demands = demands.T.copy()
    order, sequence_ids = np.zeros((2, len(demands)), np.int64)
    sequence_id, remaining = 0, capacity
    for i in range(len(demands)):
        fits = (pending_demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            sequence_id, remaining = sequence_id + 1, capacity
            fits = pending_demands[0] <= limits.tokens
        best_idx = (remaining @ weighted_demands * fits).argmax()
        order[i], sequence_ids[i], remaining = (
            best_idx,
            sequence_id,
            remaining - demands[best_idx],
        )
        pending_demands[0, best_idx] = limits.tokens + 1
    return order, sequence_ids


def _tokenize_batch(
    batch: pa.RecordBatch, encode: Callable[[pa.Array], pa.Array], end_id: int
) -> pa.RecordBatch:
    prompt_ids = encode(batch["prompt"])
    text_ids = encode(batch["text"])
    n_rows = len(batch)
    parts = pa.concat_arrays(
        [prompt_ids, text_ids, pa.array([[end_id]] * n_rows, text_ids.type)]
    )
    interleaved = parts.take(np.arange(3 * n_rows).reshape(3, n_rows).T.ravel())
    ids = to_list_array(interleaved.values, interleaved.offsets.to_numpy()[::3])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "task": batch["task"],
            "prompt": get_value_lengths(prompt_ids),
            "ids": ids,
        }
    )


def _pack_batches(
    batches: Batches, limits: SequenceLimits, id_columns: IdColumns
) -> Batches:
    n_sequences = 0
    for batch in coalesce_batches(batches, _POOL_BYTES):
        for pool_start in range(0, len(batch), _POOL_EXAMPLES):
            pool = batch[pool_start : pool_start + _POOL_EXAMPLES]
            token_counts = get_value_lengths(pool["ids"])
            splits = _split_examples(
                token_counts.tolist(), pool["prompt"].to_pylist(), limits
            )
            example_idx, start, length, loss_tokens = np.array(list(splits)).T
            order, sequence_ids = _assign_sequences(
                np.column_stack([length, np.ones_like(length), loss_tokens]), limits
            )
            offsets = sizes_to_offsets(length[order])[:-1]
            pieces = {
                "doc_id": pool["doc_id"].take(example_idx),
                "start": start,
                "length": length,
                "loss_tokens": loss_tokens,
            }
            packed = pa.record_batch(
                pieces | {"doc_tokens": token_counts[example_idx]}
            ).take(order)
            packed = packed.append_column(
                "sequence_id",
                pa.array((pool["task"][0].as_py() << 32) + n_sequences + sequence_ids),
            )
            packed = packed.append_column(
                "offset",
                pa.array(
                    offsets - offsets[mark_run_starts(sequence_ids)][sequence_ids]
                ),
            )
            ids = to_list_array(pool["ids"].flatten(), sizes_to_offsets(length))
            for chunk in slice_by_size(4 * length[order]):
                yield id_columns.added_to(packed[chunk], ids.take(order[chunk]))
            n_sequences += int(sequence_ids[-1]) + 1


def _split_examples(
    tokens: list[int], prompt_lengths: list[int], limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Split examples to fit the limits, yielding each piece's example index, start, length and loss token count."""
    for example_idx, (n_tokens, prompt_length) in enumerate(
        zip(tokens, prompt_lengths)
    ):
        start = 0
        while start < n_tokens:
            remaining_prompt = max(prompt_length - start, 0)
            length = min(
                n_tokens - start, limits.tokens, remaining_prompt + limits.loss_tokens
            )
            yield example_idx, start, length, max(length - remaining_prompt, 0)
            start += length


def _assign_sequences(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each full-length piece its own sequence, and pack only the rest with ``place_by_dot_product``."""
    full_idx = np.flatnonzero(demands[:, 0] == limits.tokens)
    short_idx = np.flatnonzero(demands[:, 0] < limits.tokens)
    order, sequence_ids = (
        place_by_dot_product(demands[short_idx], limits)
        if len(short_idx)
        else (short_idx, short_idx)
    )
    return np.concatenate([full_idx, short_idx[order]]), np.concatenate(
        [np.arange(len(full_idx)), len(full_idx) + sequence_ids]
    )
