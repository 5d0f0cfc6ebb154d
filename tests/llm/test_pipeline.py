from pyspark.sql.functions import expr, length

import corpus_pipeline
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.texts import make_documents_df, make_edge_case_rows, prose


def run_stages(spark, df, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, str(folder)).write.parquet(f"{folder}/{name}")
        df = results[name] = spark.read.parquet(f"{folder}/{name}")
    return results


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_texts = {
        doc_id: prose(doc_id, 3000 if doc_id == 1001 else 150)
        for doc_id in range(1000, 1060)
    }
    passage = prose(77, 60)
    dirty_texts = {
        2000: prose(1, 150, "fi"),
        2001: clean_texts[1000].replace(" ", "  "),
        2002: clean_texts[1001] + " the end",
        2003: f"{prose(78)}<{passage}>{prose(79)}",
        2004: f"{prose(80)}[{passage}]",
        2005: passage,
    }
    rows = [*make_edge_case_rows(), *clean_texts.items(), *dirty_texts.items()]
    documents_df = make_documents_df(
        spark, rows, ["score", "rejected", "spans", "kept_text"]
    ).withColumns(
        {
            "lang": expr("IF(doc_id BETWEEN 1000 AND 1050, 'en', NULL)"),
            "n_chars": length("text").cast("long"),
        }
    )
    *filtered_dfs, packed_df = run_stages(spark, documents_df, tmp_path).values()

    assert all(df.dtypes == documents_df.dtypes for df in filtered_dfs)
    texts_by_stage = [dict(collect_tuples(df, "doc_id", "text")) for df in filtered_dfs]
    assert all(clean_texts.items() <= texts.items() for texts in texts_by_stage)
    assert [sorted(dirty_texts.keys() - texts.keys()) for texts in texts_by_stage] == [
        [2000],
        [2000, 2001],
        [2000, 2001, 2002],
        [2000, 2001, 2002, 2005],
    ]
    assert (texts_by_stage[-1][2003], texts_by_stage[-1][2004]) == (
        f"{prose(78)}<>{prose(79)}",
        f"{prose(80)}[]",
    )
    assert texts_by_stage[-1][100] == prose(20)
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "mine"
        for row in collect_dicts(filtered_dfs[-1])
    )
    assert collect_tuples(packed_df.filter("start = 0"), "doc_id") == collect_tuples(
        filtered_dfs[-1], "doc_id"
    )


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    make_documents_df(spark, [], ["lang"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_packs_most_documents_without_duplicates(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    texts = collect_tuples(
        documents_df.join(
            corpus_pipeline.run(spark, sample_dir), "doc_id", "left_semi"
        ),
        "text",
    )
    assert 0.8 * documents_df.count() < len(texts) == len(set(texts))
