import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.comparing import collect_dicts, collect_tuples
from tests.llm.texts import make_documents_df, make_edge_case_rows, prose
from tillhouse.llm import queries
from tillhouse.llm.language import fit_language_model


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 5 + 3 * n, lang), lang) for lang in ("en", "de") for n in range(80)
    ]
    rows += [
        (None, prose(1), "en"),
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, prose(1, 99, "fi"), None),
    ]
    return fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), 3, 50
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    rows = collect_dicts(
        queries.language_id(spark, sample_dir).join(
            queries.read_documents(spark, sample_dir), "doc_id"
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.01


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"en", "de"} and 3 < len(model.languages) <= 6
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-3)


def test_rejects_unknown_languages_but_accepts_short_known_texts(spark, model):
    known_texts = [
        prose(500 + word_count, word_count, lang)
        for lang in ("en", "de")
        for word_count in (3, 30, 3000)
    ]
    unknown_texts = [prose(1, 100, "fi"), "Это совсем другой язык", "qxz wvk jjj zzqx"]
    predictions_df = model.with_languages(
        make_documents_df(spark, list(enumerate(known_texts + unknown_texts)))
    )
    rows = collect_tuples(predictions_df, "doc_id", "lang_pred", "rejected")
    assert [row[1:] for row in rows[:6]] == [("en", False)] * 3 + [("de", False)] * 3
    assert all(
        language in ("en", "de") and rejected for _, language, rejected in rows[6:]
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = collect_dicts(
        model.with_languages(
            make_documents_df(spark, make_edge_case_rows(), ["score", "Lang_Pred"])
        )
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        assert row["lang_pred"] != "und" or (row["score"], row["rejected"]) == (0, True)


def test_breaks_language_ties_alphabetically(spark):
    documents_df = make_documents_df(
        spark, [(1, "same words"), (2, "same words")]
    ).withColumn("lang", expr("char(122 - doc_id)"))
    assert collect_tuples(
        fit_language_model(documents_df).with_languages(documents_df), "lang_pred"
    ) == [("x",), ("x",)]


def test_predicts_undetermined_without_training_data(spark):
    empty_df = make_documents_df(spark, [], ["lang"])
    model = fit_language_model(empty_df)
    assert model.with_languages(empty_df).count() == 0
    assert collect_tuples(
        model.with_languages(make_documents_df(spark, [(1, "text")])),
        "lang_pred",
        "rejected",
    ) == [("und", True)]
