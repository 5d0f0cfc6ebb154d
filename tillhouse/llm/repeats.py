"""Exact substring deduplication of a corpus, using a bucketed suffix array.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A corpus's suffix array
is too large for one task, but only suffixes with the same anchor can begin with the same window. A text that has an
exact copy is duplicated in full, so only one representative needs to be searched. For the remaining texts:

1. Shuffle only the anchors to find those that occur more than once. Suffixes with a unique anchor need no sorting.
2. Extract the runs of suffixes with a duplicate anchor. Identical runs are combined map-side before the shuffle.
3. Split skewed buckets by increasingly long substrings of their windows, until each sub-bucket fits in a task.
4. Sort each bucket's suffixes (``suffix_sort``). Adjacent suffixes that match over a whole window are duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    encode,
    expr,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tillhouse.llm.anchors import AnchorRuns, find_anchor_runs
from tillhouse.llm.arrays import (
    mark_run_starts,
    flatten_bytes,
    coalesce_batches,
    get_element_indices,
    get_value_lengths,
    slice_by_size,
    split_text_batches,
)
from tillhouse.llm.corpus import (
    ROW_KEY_TYPE,
    to_keyed_structs,
    evaluate_once,
    row_key,
    steps,
    text_or_empty,
)
from tillhouse.llm.suffix_sort import sort_suffixes
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_ANCHORS_SCHEMA = (
    "anchor bigint, row_hash bigint, seen_twice boolean, seen_first boolean"
)
_SPANS_SCHEMA = f"key {ROW_KEY_TYPE}, start bigint, stop bigint"
# ``lead`` is the offset of the anchor from the run's start. A run with null ``text`` is a confirmed duplicate.
_RUNS_SCHEMA = f"{_SPANS_SCHEMA}, bucket bigint, lead bigint, text binary"

_COMBINE_BATCH_BYTES = 16 << 20
_SORT_BATCH_BYTES = 256 << 10
_PARTS_PER_SPLIT = 6

# Matches a truncated UTF-8 character at the start or end of a byte string.
_PARTIAL_UTF8_PATTERN = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def find_duplicate_spans(
    documents: DataFrame, min_bytes: int = 200, bucket_runs: int = 1024
) -> DataFrame:
    """Find the maximal byte spans covered by substrings of length ``min_bytes`` that occur more than once.

    Returns one row per span: ``doc_id``, ``start``, ``stop`` (exclusive, both in UTF-8 bytes) and the document ``key``.
    Occurrences may be in the same document and may overlap, but never cross documents. All occurrences are reported,
    including the first, so there is no tie-breaking, and duplicate rows match each other. Null texts and texts shorter
    than ``min_bytes`` have no spans.

    ``bucket_runs`` bounds the memory used by each sort. It never changes the result.
    """
    if min_bytes < 1 or bucket_runs < 1:
        raise ValueError("min_bytes and bucket_runs must be positive")
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    with steps(documents) as materialize_step:
        full_text_spans = _duplicate_text_spans(texts, min_bytes, materialize_step)
        redundant_keys = full_text_spans.filter("is_spare").selectExpr(
            "key.row_hash", "key AS spare"
        )
        same_hash = col("key.row_hash") == col("row_hash")
        # A range predicate compares the full key without partitioning by it, so both joins can share a shuffle of the texts.
        unique_texts = texts.join(
            redundant_keys, same_hash & expr("key BETWEEN spare AND spare"), "left_anti"
        )
        candidates = texts.join(
            _find_duplicate_anchors(unique_texts, min_bytes), same_hash
        )
        runs = map_batches(
            candidates,
            lambda batches: _combine_duplicate_runs(_extract_runs(batches, min_bytes)),
            _RUNS_SCHEMA,
        )
        confirmed_spans, unsorted_runs = _split_skewed_buckets(
            runs, min_bytes, bucket_runs, materialize_step
        )
        bucketed_runs = unsorted_runs.repartition("bucket").sortWithinPartitions(
            "bucket"
        )
        bucket_spans = map_batches(
            bucketed_runs,
            partial(_find_duplicates_in_buckets, width=min_bytes),
            _SPANS_SCHEMA,
        )
        return materialize(
            _merge_overlapping_spans(
                union_all(
                    [full_text_spans.drop("is_spare"), confirmed_spans, bucket_spans]
                )
            )
        )


def remove_duplicate_spans(
    documents: DataFrame, min_bytes: int = 200, bucket_runs: int = 1024
) -> DataFrame:
    """Add each document's sorted ``spans`` from ``find_duplicate_spans``, and its text with those spans removed.

    ``kept_bytes`` holds exactly the remaining bytes. ``kept_text`` also drops characters split by a span boundary.
    """
    span = struct("start", "stop")
    spans = (
        find_duplicate_spans(documents, min_bytes, bucket_runs)
        .groupBy("key")
        .agg(collect_list(span).alias("spans"))
    )
    joined = (
        to_keyed_structs(documents)
        .join(spans, "key", "left")
        .withColumn("spans", sort_array(coalesce("spans", array())))
    )
    text = coalesce(col("document.text").cast("string"), lit(""))
    document = col("document").withField("spans", col("spans"))
    document = document.withField(
        "kept_bytes", _text_outside_spans(text, lambda part: part).cast("binary")
    )
    document = document.withField(
        "kept_text", _text_outside_spans(text, _trim_partial_utf8)
    )
    return joined.select(document.alias("cut")).select("cut.*")


def _duplicate_text_spans(
    texts: DataFrame, width: int, materialize_step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a full-text span for each text of at least ``width`` bytes that has an exact duplicate.

    ``is_spare`` is true for all but one representative key in each group of duplicates.
    """
    digests = texts.selectExpr(
        "key", "bigint(length(text)) AS stop", "unhex(sha2(text, 256)) AS digest"
    )
    digests = materialize_step(digests.filter(col("stop") >= width))
    groups = digests.groupBy("digest").agg(
        F.min("key.row_hash").alias("witness"), count("*").alias("copies")
    )
    duplicates = lookup_join(digests, groups.filter("copies > 1"), ["digest"], "inner")
    return materialize_step(
        duplicates.selectExpr(
            "key", "0L AS start", "stop", "key.row_hash <> witness AS is_spare"
        )
    )


def _find_duplicate_anchors(texts: DataFrame, width: int) -> DataFrame:
    """Return, per ``row_hash``, the text's ``anchors`` that occur more than once in the corpus."""
    anchors = map_batches(
        texts, partial(_extract_anchors, width=width), _ANCHORS_SCHEMA
    )
    # Only a task's first row for an anchor is needed to match other tasks; the rest are salted to avoid skew.
    anchor_window = Window.partitionBy(
        "anchor", when(~col("seen_first"), col("row_hash"))
    )
    duplicates = anchors.withColumn("met", count("*").over(anchor_window)).filter(
        "seen_twice OR met > 1"
    )
    # Collect a set, because a duplicate row emits its anchors from every task that reads it.
    return duplicates.groupBy("row_hash").agg(collect_set("anchor").alias("anchors"))


def _split_skewed_buckets(
    runs: DataFrame,
    width: int,
    bucket_runs: int,
    materialize_step: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Split oversized buckets. Return the duplicate spans confirmed so far and the runs still to be sorted."""
    confirmed_spans, unsorted_runs = [], []
    windows = width
    while True:
        runs = materialize_step(runs)
        confirmed_spans.append(
            runs.filter("text IS NULL").select("key", "start", "stop")
        )
        runs = runs.filter("text IS NOT NULL")
        skewed_buckets = materialize_step(
            runs.groupBy("bucket").count().filter(col("count") > bucket_runs)
        )
        # A bucket of single-window runs holds one distinct string, which each task has emitted only once.
        if windows == 1 or skewed_buckets.isEmpty():
            return union_all(confirmed_spans), union_all([*unsorted_runs, runs])
        unsorted_runs.append(runs.join(skewed_buckets, "bucket", "left_anti"))
        windows = -(-windows // _PARTS_PER_SPLIT)
        skewed_runs = runs.join(skewed_buckets, "bucket", "left_semi").hint(
            "rebalance", "text"
        )
        runs = map_batches(
            skewed_runs,
            partial(_split_runs, width=width, windows=windows),
            _RUNS_SCHEMA,
        )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    # Spark sorts much faster when the leading sort key is numeric rather than a struct.
    spans = spans.withColumn("row_hash", col("key.row_hash"))
    doc_window = Window.partitionBy("row_hash", "key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("after_gap", col("start") > prev_max_stop)
    with_group_ids = with_gap_flags.withColumn(
        "number", count_if("after_gap").over(doc_window)
    )
    grouped = with_group_ids.groupBy("row_hash", "key", "number")
    merged = grouped.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.select("key.doc_id", "start", "stop", "key")


def _text_outside_spans(text: Column, trim: Callable[[Column], Column]) -> Column:
    starts = array_prepend(col("spans.stop"), 0)
    stops = array_append(col("spans.start"), octet_length(text).cast("long"))

    def extract_segments(data: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: trim(data.substr(start + 1, stop - start)).cast(
                "string"
            ),
        )

    return when(size("spans") == 0, text).otherwise(
        array_join(evaluate_once(text.cast("binary"), extract_segments), "")
    )


def _trim_partial_utf8(part: Column) -> Column:
    return encode(
        regexp_replace(decode(part, "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""),
        "ISO-8859-1",
    )


def _extract_anchors(batches: Batches, width: int) -> Batches:
    """Yield each text's distinct anchors, flagging those that this task has seen more than once."""

    def find_occurrences(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = find_anchor_runs(*flatten_bytes(batch["text"]), width)
        return pa.record_batch(
            {
                "anchor": runs.anchor,
                "row_hash": batch["key"].field("row_hash").take(runs.row),
            }
        )

    for batch in coalesce_batches(
        map(find_occurrences, split_text_batches(batches)), _COMBINE_BATCH_BYTES
    ):
        batch = batch.sort_by("anchor")
        is_first = mark_run_starts(batch["anchor"].to_numpy())
        is_duplicate = ~(is_first & np.append(is_first[1:], True))
        flagged = batch.append_column(
            "seen_twice", pa.array(is_duplicate)
        ).append_column("seen_first", pa.array(is_first))
        yield flagged.filter(is_first | mark_run_starts(batch["row_hash"].to_numpy()))


def _extract_runs(batches: Batches, width: int) -> Batches:
    """Yield the runs whose anchor is listed in the batch's ``anchors`` column."""
    for batch in split_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        runs = find_anchor_runs(data, offsets, width)
        matching_idx = np.flatnonzero(
            np.isin(runs.anchor, batch["anchors"].flatten().to_numpy())
        )
        content = data.tobytes()
        for part in slice_by_size((runs.stop - runs.start)[matching_idx]):
            row_idx, start, stop, anchor_pos, anchor = AnchorRuns(
                *(column[matching_idx[part]] for column in runs)
            )
            span_columns = {
                "key": batch["key"].take(row_idx),
                "start": start - offsets[row_idx],
                "stop": stop - offsets[row_idx],
            }
            text = pa.array(_substrings(content, start, stop))
            yield pa.record_batch(
                span_columns
                | {"bucket": anchor, "lead": anchor_pos - start, "text": text}
            )


def _split_runs(batches: Batches, width: int, windows: int) -> Batches:
    """Split runs into parts of at most ``windows`` windows, at fixed distances from the anchor.

    Each part is rebucketed by a hash of the bytes common to all windows in its distance range, so equal windows still
    share a bucket.
    """

    def split_batch(runs: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(runs["text"])
        content = data.tobytes()
        max_lead = runs["lead"].to_numpy()
        min_lead = max_lead - (np.diff(offsets) - width)
        run_idx, part_idx = get_element_indices(
            max_lead // windows - min_lead // windows + 1
        )
        lead_floor = (max_lead[run_idx] // windows - part_idx) * windows
        lead = np.minimum(lead_floor + windows - 1, max_lead[run_idx])
        anchor_pos = (offsets[:-1] + max_lead)[run_idx]
        start = anchor_pos - lead
        stop = anchor_pos - np.maximum(lead_floor, min_lead[run_idx]) + width
        common_substrings = _substrings(
            content,
            anchor_pos - lead_floor,
            anchor_pos - lead_floor + width - windows + 1,
        )
        bucket = np.fromiter(
            map(xxhash.xxh64_intdigest, common_substrings, lead_floor.tolist()),
            np.uint64,
        ).view(np.int64)
        shift = (runs["start"].to_numpy() - offsets[:-1])[run_idx]
        span_columns = {
            "key": runs["key"].take(run_idx),
            "start": start + shift,
            "stop": stop + shift,
        }
        return pa.record_batch(
            span_columns
            | {
                "bucket": bucket,
                "lead": lead,
                "text": _substrings(content, start, stop),
            }
        )

    return _combine_duplicate_runs(map(split_batch, split_text_batches(batches)))


def _combine_duplicate_runs(batches: Batches) -> Batches:
    """Deduplicate runs map-side, yielding each distinct run plus the spans of all duplicates with null ``text``."""
    for runs in coalesce_batches(batches, _COMBINE_BATCH_BYTES):
        distinct_runs, duplicate_spans = _deduplicate_runs(runs)
        yield from split_text_batches([distinct_runs])
        null_columns = [
            pa.nulls(len(duplicate_spans), column.type)
            for column in runs.columns[duplicate_spans.num_columns :]
        ]
        yield pa.record_batch(
            [*duplicate_spans.columns, *null_columns], schema=runs.schema
        )


def _find_duplicates_in_buckets(batches: Batches, width: int) -> Batches:
    """Yield the spans of duplicate windows. The input runs must be sorted by bucket."""
    for runs in _align_batches_to_buckets(batches):
        runs, duplicate_spans = _deduplicate_runs(runs)
        yield duplicate_spans
        is_bucket_start = mark_run_starts(runs["bucket"].to_numpy())
        runs = runs.filter(~(is_bucket_start & np.append(is_bucket_start[1:], True)))
        chunks = (
            runs[part]
            for part in slice_by_size(
                get_value_lengths(runs["text"]), _SORT_BATCH_BYTES
            )
        )
        yield from (
            _find_duplicate_windows(batch, width)
            for batch in _align_batches_to_buckets(chunks)
        )


def _find_duplicate_windows(runs: pa.RecordBatch, width: int) -> pa.RecordBatch:
    data, run_offsets = flatten_bytes(runs["text"])
    run_idx, window_offsets = get_element_indices(np.diff(run_offsets) - width + 1)
    # Equal windows are the same distance from their anchors, so buckets can be subdivided by that distance.
    buckets = (
        np.cumsum(mark_run_starts(runs["bucket"].to_numpy())) * width
        + runs["lead"].to_numpy()
    )[run_idx] - window_offsets
    bucket_order = np.argsort(buckets)
    suffixes, repeated = sort_suffixes(
        data,
        (run_offsets[run_idx] + window_offsets)[bucket_order],
        buckets[bucket_order],
        width,
    )

    duplicate_mask = np.zeros(len(data), bool)
    duplicate_mask[suffixes[repeated]] = True
    is_duplicate = duplicate_mask[run_offsets[run_idx] + window_offsets]
    start = (
        runs["start"].to_numpy()[run_idx[is_duplicate]] + window_offsets[is_duplicate]
    )
    return _merge_consecutive_spans(
        runs["key"], run_idx[is_duplicate], start, start + width
    )


def _deduplicate_runs(runs: pa.RecordBatch) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the first run for each distinct text, in input order, and the spans of all runs with duplicated text."""
    text_codes = runs["text"].dictionary_encode().indices.to_numpy()
    duplicate_idx = np.flatnonzero(np.bincount(text_codes)[text_codes] > 1)
    spans = _merge_consecutive_spans(
        runs["key"],
        duplicate_idx,
        runs["start"].to_numpy()[duplicate_idx],
        runs["stop"].to_numpy()[duplicate_idx],
    )
    return runs.filter(mark_run_starts(np.maximum.accumulate(text_codes))), spans


def _merge_consecutive_spans(
    keys: pa.Array, row_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.RecordBatch:
    """Build spans for the documents ``keys[row_idx]``, merging each into the previous span if it starts within it."""
    is_new_span = mark_run_starts(keys.field("row_hash").to_numpy()[row_idx])
    is_new_span[1:] |= (start[1:] < start[:-1]) | (start[1:] > stop[:-1])
    first_idx = np.flatnonzero(is_new_span)
    spans = {
        "key": keys.take(row_idx[first_idx]),
        "start": start[first_idx],
        "stop": np.maximum.reduceat(stop, first_idx),
    }
    return pa.record_batch(spans)


def _align_batches_to_buckets(batches: Iterator[pa.RecordBatch]) -> Batches:
    """Rebatch runs so that no bucket is split, carrying each batch's last bucket over to the next batch."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        runs = pa.concat_batches([*carryover, batch])
        last_bucket_start = int(
            np.flatnonzero(mark_run_starts(runs["bucket"].to_numpy()))[-1]
        )
        if last_bucket_start:
            yield runs[:last_bucket_start]
        carryover = [runs[last_bucket_start:]]
    yield from carryover


def _substrings(content: bytes, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [content[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())]
