import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_document_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    with_decoded_text,
    with_piece_ids,
)
from tillhouse.llm.token_counts import build_token_count_table, with_token_counts
from tillhouse.llm.tokenizing import tokenizer_path
from tillhouse.llm.words import KEY_BYTES, WordTable


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def encoder(path):
    return PieceEncoder(Path(path).read_bytes())


def test_round_trip_query_matches_sentencepiece(spark, sample_dir, library):
    actual = collect_tuples(
        queries.sentencepiece_round_trip(spark, sample_dir),
        "doc_id",
        "ids",
        "round_trip",
    )
    assert_same_rows(
        actual,
        [
            (doc_id, library.encode(text), True)
            for doc_id, text in read_document_rows(sample_dir)
        ],
    )


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark, path, library):
    rows = collect_dicts(
        with_decoded_text(
            with_piece_ids(
                make_documents_df(spark, make_edge_case_rows(), ["ids", "decoded"]),
                path,
            ),
            path,
        )
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aelnrst  .-=*\r\n▁é", max_size=80), min_size=1))
def test_viterbi_encoding_matches_bpe_merges(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encodes_full_vocabulary_and_random_piece_sequences(encoder, library):
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(library.get_piece_size())))
    texts = pieces + [
        "".join(rng.choices(pieces, k=4)).replace("▁", "") for _ in range(5000)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_model_selects_most_likely_segmentation():
    # Build a synthetic model proto with an <unk> piece and a few arbitrarily scored pieces.
    def serialize_piece(piece, score, piece_type):
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    scores = {"▁": -2.1, "a": -3.3, "b": -3.7, "c": -4.9}
    scores |= {"ab": -4.25, "bc": -3.06, "▁a": -5.8, "abc": -9.5, "ca": -1.13}
    proto = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    )
    processor = SentencePieceProcessor(model_proto=proto)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aabbcc  xé", k=rng.randint(0, 30))) for _ in range(500)
    ]
    ids = PieceEncoder(proto).encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert PieceDecoder(proto).decode(ids).to_pylist() == [
        processor.decode(row) for row in ids.to_pylist()
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(path, library):
    rng = random.Random(3)
    decoder = PieceDecoder(Path(path).read_bytes())
    rows = [
        [rng.randrange(rng.choice([4, 280, 32_000])) for _ in range(rng.randint(0, 6))]
        for _ in range(2000)
    ]
    assert decoder.decode(pa.array(rows)).to_pylist() == [
        library.decode(row) for row in rows
    ]
    assert decoder.decode(pa.array([None, [None], [-1], [32_000]])).to_pylist() == [
        "",
        *[library.decode([0])] * 3,
    ]


def test_token_count_query_matches_sentencepiece(spark, sample_dir, library):
    counts_df = queries.token_counts(spark, sample_dir)
    sizes = [
        (doc_id, len(text.encode()), len(library.encode(text)))
        for doc_id, text in read_document_rows(sample_dir)
    ]
    assert_same_rows(
        collect_tuples(counts_df), [(*row, row[2] > 4096) for row in sizes]
    )
    assert "Exchange" not in get_executed_plan(counts_df)


@pytest.mark.parametrize("entries", [3, 1 << 16])
def test_edge_case_token_counts_are_independent_of_lookup_table_size(
    spark, path, library, entries
):
    documents_df = make_documents_df(spark, make_edge_case_rows(), ["n_tokens"])
    table = build_token_count_table(documents_df, path, entries)
    assert table.get(pa.array([b" the", b" never"])).tolist() == [1, 0]
    expected = [
        (doc_id, len(library.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        collect_tuples(
            with_token_counts(documents_df, path, table), "doc_id", "n_tokens"
        ),
        expected,
    )


def test_word_table_matches_only_exact_keys():
    keys = [b"%d" % number for number in range(3000)] + [b"x" * KEY_BYTES, b"\x00"]
    token_counts = np.arange(len(keys)) % 15 + 1
    table = WordTable(len(keys))
    table.put(pa.array(keys), token_counts)
    assert table.get(pa.array(keys)).tolist() == token_counts.tolist()
    assert not table.get(
        pa.array([b"x" * (KEY_BYTES + 1), b"x" * 14, b"1\x00", b"\x00\x00", b"3000"])
    ).any()


def test_empty_input_returns_no_rows(spark, path):
    empty_df = make_documents_df(spark, [])
    assert with_token_counts(empty_df, path).count() == 0
    assert with_decoded_text(with_piece_ids(empty_df, path), path).count() == 0
