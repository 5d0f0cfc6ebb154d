import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.texts import make_documents_df
from tillhouse.llm.corpus import filter_by_keys, row_key, sized_for, steps
from tillhouse.sources.scratch import staged

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize(("splits", "expected"), [(2, 4), (24, 24)])
def test_shuffle_partitions_only_scale_up_with_corpus_size(
    spark, configure, splits, expected
):
    configure(
        {
            SHUFFLE_PARTITIONS_KEY: "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    documents_df = spark.range(2000, numPartitions=splits).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    with steps(documents_df) as step:
        partition_ids_df = step(
            documents_df.repartition("text").select(spark_partition_id().alias("task"))
        )
        assert partition_ids_df.distinct().count() == expected
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "4"


def test_restores_shuffle_partitions_after_failure(spark, configure):
    configure({SHUFFLE_PARTITIONS_KEY: "4"})
    with pytest.raises(OSError), sized_for(spark.range(24, numPartitions=24)):
        raise OSError
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "4"


def test_empty_input_leaves_shuffle_partitions_unchanged(spark):
    with sized_for(make_documents_df(spark, [])) as num_partitions:
        assert num_partitions == int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) == 8


def test_filter_by_keys_shuffles_documents_once(spark, broadcast_up_to, capsys):
    broadcast_up_to("-1")
    documents_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, None)],
        "doc_id bigint, text string",
    )
    with staged(
        documents_df.filter("NOT doc_id <=> 2").select(row_key().alias("key"))
    ) as keys_df:
        filtered_df = filter_by_keys(documents_df, keys_df)
        filtered_df.explain()
        # Expect one shuffle for the documents and one for the keys.
        assert capsys.readouterr().out.count("Exchange") == 2
        assert sorted(map(tuple, filtered_df.collect()), key=str) == [
            (1, "a"),
            (1, "b"),
            (None, None),
        ]
