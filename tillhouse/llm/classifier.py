"""Text quality classification using an additive model with pairwise interactions over text metrics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, struct

from tillhouse.llm.additive import AdditiveModel, fit_additive
from tillhouse.llm.corpus import (
    doc_id,
    hash_uniform,
    evaluate_once,
    sample_fraction,
    text_or_empty,
    with_struct_fields,
)
from tillhouse.llm.measures import text_metrics
from tillhouse.llm.tasks import with_computed_columns

FEATURES = (
    "n_words",
    "mean_word_length",
    "symbols_per_word",
    "capital_ratio",
    "digit_ratio",
    "stop_word_ratio",
    "repeat_word_ratio",
    "words_per_line",
    "dup_line_ratio",
    "bullet_line_ratio",
    "cut_line_ratio",
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. The terms of ``model`` index into ``FEATURES`` and total a few kilobytes."""

    model: AdditiveModel

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add ``features`` and ``score``, the probability that the text is high quality. Empty texts also get both."""
        features_df = with_struct_fields(
            documents, struct(_build_feature_column().alias("features"))
        )
        return with_computed_columns(
            features_df, col("features"), self._scores, "score double"
        )

    def _scores(self, features: pa.Array) -> list[np.ndarray]:
        return [self.model.probabilities(_to_feature_matrix(features))]


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityClassifier:
    """Train on documents that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Other label values and unmatched labels are ignored; a document labelled twice counts twice. At most
    ``max_examples`` are sampled by a hash of the id, and only their features are collected to the driver. With no
    training examples, every text scores 0.5.
    """
    sample_key = hash_uniform("doc_id")
    valid_labels = labels.select(doc_id(), col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.join(documents.select(doc_id()), "doc_id", "left_semi")
    # Sample first so that each task does not send its own top ``max_examples`` rows to the task applying the limit.
    sampled_labels = valid_labels.filter(
        sample_key < sample_fraction(max_examples, valid_labels.count())
    )
    training_labels = sampled_labels.orderBy(sample_key, "quality").limit(max_examples)
    labelled_df = documents.select(doc_id(), "text").join(
        broadcast(training_labels), "doc_id"
    )
    examples = labelled_df.select(
        sample_key.alias("draw"), "quality", _build_feature_column().alias("features")
    )
    sample = examples.orderBy(*examples.columns).limit(max_examples).toArrow()
    return QualityClassifier(
        fit_additive(
            _to_feature_matrix(sample["features"].combine_chunks()),
            sample["quality"].to_numpy(),
        )
    )


def _build_feature_column() -> Column:
    return evaluate_once(
        text_metrics(text_or_empty()),
        lambda metrics: array(*(metrics[name].cast("double") for name in FEATURES)),
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
