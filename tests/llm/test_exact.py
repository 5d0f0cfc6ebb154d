import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_matches_sql, assert_same_rows, collect_tuples
from tests.llm.texts import make_documents_df, make_edge_case_rows, prose
from tillhouse.llm import queries
from tillhouse.llm.corpus import row_key, with_group_stats
from tillhouse.llm.exact import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.expected_sql import EXACT_DUPLICATES


def reference_exact_dedup(rows):
    normalized_texts = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows
    ]
    for (doc_id, _), normalized_text in zip(rows, normalized_texts):
        group_ids = [
            other_id
            for (other_id, _), text in zip(rows, normalized_texts)
            if text == normalized_text
        ]
        canonical_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(
            group_ids
        ), doc_id == canonical_id, hashlib.sha256(normalized_text.encode()).hexdigest()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), EXACT_DUPLICATES, sample_dir
    )


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_groups_edge_case_rows_by_content_despite_hash_collisions(spark, hash_bytes):
    rows = make_edge_case_rows() + [(200 + n, prose(n % 150, 5)) for n in range(300)]
    actual_df = find_exact_duplicates(
        make_documents_df(spark, rows, ["hash", "content", "kept"]), hash_bytes
    )
    assert_same_rows(collect_tuples(actual_df.drop("key")), reference_exact_dedup(rows))


def test_dedup_keeps_one_full_row_per_text(spark):
    rows = [
        (3, "a b"),
        (1, "a \n b"),
        (1, "a \n b"),
        (2, None),
        (4, ""),
        (None, "a b"),
        (None, "c"),
        (3, "d"),
    ]
    documents_df = make_documents_df(spark, rows)
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_same_rows(
        collect_tuples(deduped_df, "doc_id", "text"),
        [(1, "a \n b"), (2, None), (None, "c"), (3, "d")],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_skewed_group_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "string(IF(id % 10 = 0, id, -1)) AS text"
    )
    group_stats_df = with_group_stats(
        skewed_df.select(row_key().alias("key"), "text"), "text"
    )
    partition_stats = (
        group_stats_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("group_size"))
        .collect()
    )
    assert max(size for _, _, size in partition_stats) == 18_000
    assert max(count for _, count, _ in partition_stats) < 3_500
