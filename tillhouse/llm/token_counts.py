"""Map-side SentencePiece token counting with a two-tier lookup.

The first tier is a compact broadcast hash table of token counts for frequent pre-tokens. Misses are encoded through a
per-worker cache. Neither tier affects the resulting counts, and counting does not shuffle pre-tokens.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    coalesce_batches,
    to_list_array,
    get_value_lengths,
    split_text_batches,
)
from tillhouse.llm.corpus import sized_for, valid_utf8_text
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    with_computed_columns,
    worker_state,
)
from tillhouse.llm.tokenizing import broadcast_file
from tillhouse.llm.words import KEY_BYTES, WordCache, WordTable

_SUMMARY_SCHEMA = "pretokens array<binary>, counts array<bigint>"
_MERGE_BATCH_BYTES = 8 << 20
_MERGE_FAN_IN = 8


class _TokenCounter:
    """Per-worker token counter that reuses its model and word cache across tasks."""

    def __init__(self, proto: bytes):
        self.model = PieceModel(proto)
        self._cache = WordCache(self.model.encode_by_library)

    def count(self, texts: pa.Array, table: WordTable) -> np.ndarray:
        pretokens, offsets = self.model.pretokens(texts)
        token_counts = table.get(pretokens)
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = self._cache.counts(pretokens.take(misses))
        return np.diff(sizes_to_offsets(token_counts)[offsets])


def build_token_count_table(
    documents: DataFrame, model_path: str, entries: int = 1 << 16
) -> WordTable:
    """Build a token count lookup table for up to ``entries`` frequent pre-tokens in the corpus (3 MB by default).

    Each task keeps a top-k summary of that size, and the summaries are merged by tree aggregation. The table gives
    correct counts for any corpus under the same model, so it can be saved and reused.
    """
    proto = broadcast_file(documents.sparkSession, model_path)

    def summarise(batches: Batches) -> Batches:
        splits = (
            worker_state(_TokenCounter, proto.value).model.pretokens(batch["text"])
            for batch in split_text_batches(batches)
        )
        return _summarise_top_k(
            (_count_pretokens(pretokens.values) for pretokens in splits), entries
        )

    summaries = map_batches(
        documents.select(valid_utf8_text().alias("text")), summarise, _SUMMARY_SCHEMA
    )
    with sized_for(documents) as n_partitions:
        n_tasks = max(2, n_partitions)
        while n_tasks > 1:
            n_tasks = -(-n_tasks // _MERGE_FAN_IN)
            summaries = map_batches(
                summaries.repartition(n_tasks),
                partial(_merge_summaries, entries=entries),
                _SUMMARY_SCHEMA,
            )
        top_pretokens = summaries.toArrow()["pretokens"].combine_chunks().flatten()
    table = WordTable(entries)
    table.put(
        top_pretokens,
        get_value_lengths(PieceModel(proto.value).encode_by_library(top_pretokens)),
    )
    return table


def with_token_counts(
    documents: DataFrame, model_path: str, table: WordTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, matching the SentencePiece library's token count without BOS or EOS tokens.

    Null and empty texts have zero tokens. If ``table`` is omitted, it is first built from ``documents``.
    """
    spark = documents.sparkSession
    proto = broadcast_file(spark, model_path)
    broadcast_table = spark.sparkContext.broadcast(
        table or build_token_count_table(documents, model_path)
    )

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [
            worker_state(_TokenCounter, proto.value).count(texts, broadcast_table.value)
        ]

    return with_computed_columns(
        documents, valid_utf8_text(), count_tokens, "n_tokens bigint"
    )


def _count_pretokens(pretokens: pa.Array) -> pa.RecordBatch:
    distinct, counts = pc.value_counts(pretokens).flatten()
    return pa.record_batch({"pretoken": distinct, "count": counts}).filter(
        get_value_lengths(distinct) <= KEY_BYTES
    )


def _merge_summaries(summaries: Batches, entries: int) -> Batches:
    counts = (
        pa.record_batch([column.flatten() for column in batch], ["pretoken", "count"])
        for batch in summaries
    )
    return _summarise_top_k(counts, entries)


def _summarise_top_k(counts: Batches, entries: int) -> Batches:
    """Sum pre-token counts, keeping only the top ``entries`` after each merge, and yield them as a single row."""
    top_k: list[pa.RecordBatch] = []
    for batch in coalesce_batches(counts, _MERGE_BATCH_BYTES):
        by_pretoken = pa.Table.from_batches([*top_k, batch]).group_by(
            "pretoken", use_threads=False
        )
        totals = by_pretoken.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        top_indices = np.argsort(-totals["count"].to_numpy(), kind="stable")[:entries]
        top_k = totals.take(top_indices).combine_chunks().to_batches()
    for batch in top_k:
        yield pa.record_batch(
            [to_list_array(column, np.array([0, len(batch)])) for column in batch],
            ["pretokens", "counts"],
        )
