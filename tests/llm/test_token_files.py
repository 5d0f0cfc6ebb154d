import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.texts import make_documents_df, make_edge_case_rows, read_document_rows
from tillhouse.llm import queries
from tillhouse.llm.shards import ShardLayout, Shard, read_shard, write_shard
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.BYTE_TOKENIZER)


def place(row):
    doc_id, text = row
    return (
        doc_id is not None,
        doc_id,
        int.from_bytes(xxhash.xxh64_digest((text or "").encode(), 42), signed=True),
    )


def reference_tokenize(rows, path, end_id=0):
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(rows, key=place):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, ids
        start += len(ids)


def test_token_files_query_matches_reference_tokenizer(spark, sample_dir, path):
    expected = reference_tokenize(read_document_rows(sample_dir), path)
    digests = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
    assert_same_rows(collect_tuples(queries.token_files(spark, sample_dir)), digests)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_cases_round_trip_as_documents_and_sequences(
    spark, tmp_path, path, end_id
):
    documents_df = make_documents_df(
        spark, make_edge_case_rows(), ["task", "ids", "start"]
    )
    manifest = collect_dicts(
        write_token_files(
            documents_df, str(tmp_path), path, end_id, sequence_length=50
        ).orderBy("shard")
    )
    # Simulate a lost executor leaving an orphan file that is not listed in the manifest.
    shutil.copy(
        tmp_path / manifest[0]["file"], tmp_path / "tokens-000000-0000-lost.arrows"
    )
    expected = list(reference_tokenize(make_edge_case_rows(), path, end_id))
    assert_same_rows(collect_tuples(read_token_files(spark, str(tmp_path))), expected)

    token_stream, n_sequences = [], 0
    for entry in manifest:
        assert (entry["first_token"], entry["first_sequence"]) == (
            len(token_stream),
            n_sequences,
        )
        with Shard(
            (tmp_path / entry["file"]).as_uri(), entry["batch_offsets"]
        ) as shard:
            for ids, mask in map(shard.__getitem__, range(entry["n_sequences"])):
                assert len(ids) == 50
                token_stream += ids[np.array(mask)].tolist()
        n_sequences += entry["n_sequences"]
    assert token_stream == [token for _, _, ids in expected for token in ids]


def test_task_rolls_over_to_new_file_at_token_limit(spark, tmp_path, path, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    documents_df = spark.range(50, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' information', 10000) AS text"
    )
    assert (
        write_token_files(
            documents_df, str(tmp_path), path, 0, file_tokens=1000
        ).count()
        > 1
    )
    stored_df = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "start", "size(ids)"
    )
    assert collect_tuples(stored_df) == [
        (doc_id, doc_id * 10_001, 10_001) for doc_id in range(50)
    ]


@pytest.mark.parametrize("text", ["concat('text ', id)", "'one text'"])
def test_null_id_rows_are_balanced_across_tasks(spark, tmp_path, path, configure, text):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents_df = spark.range(4000, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", f"{text} AS text"
    )
    shard_sizes = [
        size
        for (size,) in collect_tuples(
            write_token_files(documents_df, str(tmp_path), path, 0), "n_documents"
        )
    ]
    assert sum(shard_sizes) == 4000 and max(shard_sizes) <= 1500


def test_documents_can_span_batches_and_sequence_reads_are_zero_copy(tmp_path):
    documents = [[], [0, 0], list(range(1, 21)), [], [5] * 6, [7]]
    uri = (tmp_path / "shard.arrows").as_uri()
    metadata = write_shard(
        uri,
        ShardLayout(4, 2, "uint16", 0),
        iter([(pa.array(range(6)), pa.array(documents))]),
    )
    assert metadata[:3] == (6, 35, 9)
    assert [ids for _, batch in read_shard(uri) for ids in batch.to_pylist()] == [
        [*ids, 0] for ids in documents
    ]
    assert pa.ipc.open_stream(tmp_path / "shard.arrows").schema.field(
        "input_ids"
    ).type == pa.list_(pa.uint16(), 4)

    with Shard(uri, metadata.batch_offsets) as shard:
        (last_sequence, mask), (third_sequence, _) = shard[8], shard[2]
        assert (last_sequence.tolist(), mask.to_pylist()) == (
            [0, 7, 0, 0],
            [True, True, True, False],
        )
        assert third_sequence.tolist() == [5, 6, 7, 8] and np.shares_memory(
            third_sequence, shard[2][0]
        )
        with pytest.raises(IndexError):
            shard[9]


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    spark, tmp_path, path
):
    assert (
        write_token_files(make_documents_df(spark, []), str(tmp_path), path, 0).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, [(1, "text")]), str(tmp_path), path, 0
        )
