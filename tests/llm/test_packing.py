import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import desc
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.texts import (
    fail_first_attempt,
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    prose,
    read_document_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import (
    SequenceLimits,
    pack_examples,
    build_packed_sequences,
    place_by_dot_product,
)
from tillhouse.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_and_check_sequences(limits, chunks):
    """Group chunks by sequence ID, asserting that each sequence is contiguous and within all limits."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequences[chunk["sequence_id"]].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, total_tokens = accumulate(
            (chunk["length"] for chunk in sequence_chunks), initial=0
        )
        assert [chunk["offset"] for chunk in sequence_chunks] == offsets
        assert total_tokens <= limits.tokens and len(sequence_chunks) <= limits.segments
        assert (
            sum(chunk["loss_tokens"] for chunk in sequence_chunks) <= limits.loss_tokens
        )
    return sequences


def reference_chunks(rows, encode, chunk_size):
    for doc_id, text in rows:
        ids = [*encode(text), 1]
        yield from (
            (doc_id, start, len(ids), ids[start : start + chunk_size])
            for start in range(0, len(ids), chunk_size)
        )


def test_query_packs_every_token_once_with_minimal_padding(spark, sample_dir, encode):
    packed_df = queries.packing(spark, sample_dir)
    chunks = collect_dicts(packed_df)
    assert_same_rows(
        [
            [
                chunk[name]
                for name in ("doc_id", "start", "doc_tokens", "length", "ids_crc32")
            ]
            for chunk in chunks
        ],
        [
            (*metadata, len(ids), zlib.crc32(np.array(ids, "<u4")))
            for *metadata, ids in reference_chunks(
                read_document_rows(sample_dir), encode, 2048
            )
        ],
    )
    assert sum(chunk["length"] for chunk in chunks) > 0.99 * 2048 * len(
        group_and_check_sequences(SequenceLimits(), chunks)
    )
    assert "Exchange" not in get_executed_plan(packed_df)


def test_packs_edge_case_rows_without_losing_tokens(spark, path, encode):
    limits = SequenceLimits(64, 4, 64)
    packed_df = pack_examples(
        make_documents_df(
            spark, make_edge_case_rows(), ["task", "prompt", "ids", "offset"]
        ),
        path,
        1,
        limits,
    )
    assert_same_rows(
        collect_tuples(packed_df, "doc_id", "start", "doc_tokens", "ids"),
        reference_chunks(make_edge_case_rows(), encode, 64),
    )
    assert group_and_check_sequences(limits, collect_dicts(packed_df))


def test_instruction_packing_respects_all_limits_and_masks_prompts(spark, path, encode):
    # Synthetic prompts and responses.
    rows = [
        (n, prose(n, n % 70) if n % 9 else None, prose(-n, n * 7 % 40))
        for n in range(200)
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    )
    limits = SequenceLimits(96, 3, 40)
    packed_df = pack_examples(examples_df, path, 1, limits, prompt_column="question")
    tokens_by_doc = {
        n: [(i, False) for i in encode(prompt)]
        + [(i, True) for i in [*encode(text), 1]]
        for n, prompt, text in rows
    }
    sequences = group_and_check_sequences(limits, collect_dicts(packed_df))
    assert sum(
        chunk["length"] for chunks in sequences.values() for chunk in chunks
    ) == sum(map(len, tokens_by_doc.values()))

    sequence_rows = collect_dicts(
        build_packed_sequences(packed_df, pad_id=-1, tokens=96)
    )
    assert len(sequence_rows) == len(sequences)
    for row in sequence_rows:
        expected = [
            (*token, segment_id)
            for segment_id, chunk in enumerate(sequences[row["sequence_id"]], 1)
            for token in tokens_by_doc[chunk["doc_id"]][chunk["start"] :][
                : chunk["length"]
            ]
        ]
        padding = (
            []
            if len(expected).bit_count() == 1
            else [(-1, False, 0)] * (96 - len(expected))
        )
        assert (
            list(zip(row["input_ids"], row["loss_mask"], row["segment_ids"]))
            == expected + padding
        )


def test_dot_product_heuristic_pairs_complementary_examples():
    prompt_heavy = [70, 1, 10]
    response_heavy = [30, 1, 30]
    order, sequence_ids = place_by_dot_product(
        np.array([prompt_heavy] * 5 + [response_heavy] * 5), SequenceLimits(100, 4, 40)
    )
    assert [sorted(order[sequence_ids == sequence_id]) for sequence_id in range(5)] == [
        [n, n + 5] for n in range(5)
    ]


def test_packing_multiple_pools_per_task_is_order_independent(spark, path):
    examples_df = spark.range(0, 9000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a ', int(id % 50)) AS text"
    )
    packed_df = pack_examples(examples_df, path, 1)
    assert collect_tuples(packed_df) == collect_tuples(
        pack_examples(examples_df.sortWithinPartitions(desc("doc_id")), path, 1)
    )
    assert group_and_check_sequences(SequenceLimits(), collect_dicts(packed_df))


def test_packing_is_deterministic_across_task_retries(spark, path):
    examples_df = make_documents_df(
        spark, [(doc_id, prose(doc_id)) for doc_id in range(60)]
    ).select("doc_id", "text")
    assert collect_tuples(
        pack_examples(fail_first_attempt(examples_df), path, 1)
    ) == collect_tuples(pack_examples(examples_df, path, 1))


def test_empty_input_returns_no_sequences(spark, path):
    assert (
        build_packed_sequences(
            pack_examples(make_documents_df(spark, []), path, 1), pad_id=0
        ).count()
        == 0
    )
