import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    read_document_rows,
)
from tests.traffic import measure_shuffle_bytes
from tillhouse.llm import queries
from tillhouse.llm.anchors import find_anchor_runs
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.repeats import find_duplicate_spans, remove_duplicate_spans
from tillhouse.llm.suffix_sort import MODULUS, HashedText, sort_suffixes


def reference_substring_dedup(rows, width):
    """Count every sliding window and yield (doc_id, original bytes, removed spans, remaining bytes) per row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[hash(text[start : start + width])] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, text, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_dedup_matches_reference(spark, rows, width, **options):
    actual = collect_dicts(
        remove_duplicate_spans(
            make_documents_df(spark, rows, ["spans", "row_hash", "anchors"]),
            width,
            **options,
        )
    )
    assert_same_rows(
        [
            (
                row["doc_id"],
                [tuple(span.values()) for span in row["spans"]],
                row["kept_bytes"],
            )
            for row in actual
        ],
        [
            (doc_id, spans, kept_bytes)
            for doc_id, _, spans, kept_bytes in reference_substring_dedup(rows, width)
        ],
    )


def test_suffix_array_dedup_query_matches_reference(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, spans, kept_bytes in reference_substring_dedup(
            read_document_rows(sample_dir), 200
        )
    ]
    assert_same_rows(
        collect_tuples(queries.suffix_array_dedup(spark, sample_dir)), expected
    )


def test_dedup_handles_edge_cases_and_minimum_length_boundary(spark):
    at_threshold = prose(50)[:200]
    too_short = prose(51)[:199]
    text_to_split = prose(52)[:300]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"4{too_short}5",
        too_short,
        text_to_split,
        text_to_split[:150],
        text_to_split[150:],
    ]
    assert_dedup_matches_reference(
        spark,
        make_edge_case_rows()
        + list(enumerate([*texts, "z" * 200, "y" * 201, "k" * 90_000], 200)),
        200,
    )


@pytest.mark.parametrize("width, bucket_runs", [(1, 1024), (7, 2), (12, 1024)])
def test_dedup_handles_binary_alphabet_with_many_near_matches(
    spark, width, bucket_runs
):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 9 * width))))
        for doc_id in range(width * 3)
    ]
    assert_dedup_matches_reference(
        spark, [*rows, (999, "c")], width, bucket_runs=bucket_runs
    )


def test_splitting_skewed_buckets_misses_no_duplicates(spark):
    passage = prose(1000)[:420]
    line = prose(1001)[:197]
    rows = [
        (n, f"{prose(n, 9)}{passage}{prose(n + 300, 40)}{line}{prose(n + 600, 9)}")
        for n in range(150)
    ]
    assert_dedup_matches_reference(spark, rows, 200, bucket_runs=4)


def test_removes_exact_duplicate_texts_and_their_spans_in_other_documents(spark):
    text, short_text = prose(7, 200), prose(8)[:199]
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, f"#{text[50:400]}#"),
        (4, short_text),
        (5, short_text),
    ]
    assert_dedup_matches_reference(spark, rows, 200)


def test_suffixes_of_exact_duplicates_across_partitions_are_not_shuffled(spark):
    rng = random.Random(0)
    texts = [rng.randbytes(10_000).hex() for _ in range(40)]
    documents_df = make_documents_df(spark, list(enumerate(texts * 3)))
    assert measure_shuffle_bytes(
        spark, lambda: find_duplicate_spans(documents_df)
    ) < 2 * 3 * sum(map(len, texts))


def test_kept_text_has_no_partial_utf8_characters(spark):
    shared = prose(3)[:250]
    deduped_df = remove_duplicate_spans(
        make_documents_df(
            spark, [(1, f"xé{shared}😀y"), (2, f"zĩ{shared}😁�"), (3, None)]
        )
    )
    assert collect_tuples(deduped_df, "doc_id", "kept_text") == [
        (1, "xy"),
        (2, "z�"),
        (3, ""),
    ]


def test_empty_input_returns_no_spans(spark):
    assert find_duplicate_spans(make_documents_df(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=9, max_size=40),
    st.sampled_from([MODULUS, 251]),
)
def test_suffix_sort_handles_frequent_hash_collisions(values, modulus):
    content, depth = bytes(values), 6
    starts = np.arange(len(content) - depth + 1)
    buckets = starts // 13
    suffixes, is_duplicate = sort_suffixes(
        np.frombuffer(content, np.uint8), starts, buckets, depth, modulus
    )
    actual = [
        (bucket, content[start : start + depth])
        for bucket, start in zip(buckets, suffixes)
    ]
    assert actual == sorted(
        (bucket, content[start : start + depth])
        for bucket, start in zip(buckets, starts)
    )
    assert is_duplicate.tolist() == [actual.count(entry) > 1 for entry in actual]


def test_common_extension_matches_bytewise_comparison():
    content = (b"abaababaab" * 9 + b"c") * 3
    left_starts, right_starts = np.divmod(np.arange(200 * 200), 200)
    actual = HashedText(
        np.frombuffer(content, np.uint8), 70, base=123_456_789
    ).common_extension(left_starts, right_starts)
    expected = [
        len(os.path.commonprefix([content[a : a + 70], content[b : b + 70]]))
        for a, b in zip(left_starts, right_starts)
    ]
    assert actual.tolist() == expected


def test_each_window_belongs_to_one_run_with_content_defined_anchor():
    texts = [
        text.encode()
        for text in (prose(1, 7000), "", "short", "x" + prose(1, 7000), "a" * 300)
    ]
    content = b"".join(texts)
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    anchors, starts = {}, []
    for _, start, stop, anchor_pos, anchor in zip(
        *find_anchor_runs(np.frombuffer(content, np.uint8), offsets, 50)
    ):
        for pos in range(start, stop - 49):
            assert anchors.setdefault(
                content[pos : pos + 50], (anchor, anchor_pos - pos)
            ) == (anchor, anchor_pos - pos)
            starts.append(pos)
    assert starts == [
        pos
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for pos in range(doc_start, doc_end - 49)
    ]
