import numpy as np
from pyspark.sql.functions import lit

from tests.comparing import collect_dicts, collect_tuples
from tests.llm.texts import make_documents_df, make_edge_case_rows, prose
from tillhouse.llm import queries
from tillhouse.llm.additive import fit_additive
from tillhouse.llm.classifier import fit_quality_classifier


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scored_df = spark.createDataFrame(
        queries.quality_classifier(spark, sample_dir).toArrow()
    )
    held_out = collect_dicts(scored_df.join(labels_df, "doc_id").filter("held_out"))
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == quality
                    for row in held_out
                    if row["quality"] == quality
                ]
            )
            > 0.9
        )

    flipped_df = labels_df.join(scored_df, "doc_id").selectExpr(
        "doc_id", "IF(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_documents(spark, sample_dir).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_tuples(
        queries.quality_classifier(spark, str(tmp_path))
    ) == collect_tuples(scored_df)


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive(features[:3000], labels[:3000], pairs=1)
    assert pairwise_model.terms[-1].features == (1, 3)
    assert compute_accuracy(pairwise_model) > 0.95
    assert compute_accuracy(fit_additive(features[:3000], labels[:3000], pairs=0)) < 0.6


def test_learns_non_monotonic_shape_function():
    features = np.column_stack([np.linspace(0, 1, 500), np.zeros(500)])
    model = fit_additive(features, (np.abs(features[:, 0] - 0.5) < 0.2).astype(int))
    assert model.probabilities(
        np.array([[-5, 1], [0.5, 0], [0.9, -1]])
    ).round().tolist() == [0, 1, 0]


def test_scores_every_document_with_edge_case_rows_and_labels(spark):
    # Corrupt every other document to create low-quality examples.
    labeled_docs = [
        (200 + n, prose(n) if n % 2 else prose(n).replace(" ", " ### "))
        for n in range(60)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id, _ in labeled_docs] + [
        (201, 1),
        (1, None),
        (None, 0),
        (2, 7),
        (9999, 0),
    ]
    documents_df = make_documents_df(
        spark, make_edge_case_rows() + labeled_docs, ["score", "quality", "features"]
    )
    labels_df = spark.createDataFrame(
        label_rows, "doc_id long, quality int"
    ).withColumn("text", lit("mine"))
    scores = collect_tuples(
        fit_quality_classifier(documents_df, labels_df, 40).with_scores(documents_df),
        "doc_id",
        "score",
    )
    assert len(scores) == len(make_edge_case_rows()) + 60 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        round(score) == doc_id % 2 for doc_id, score in scores if (doc_id or 0) >= 200
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    classifier = fit_quality_classifier(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert collect_tuples(
        classifier.with_scores(make_documents_df(spark, [(1, None), (2, "text")])),
        "score",
    ) == [(0.5,), (0.5,)]
    assert classifier.with_scores(make_documents_df(spark, [])).count() == 0
