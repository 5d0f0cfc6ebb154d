"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalised TF-IDF vector of hashed character bigrams and trigrams. Spherical k-means fits a few
centroids per language, and the highest cosine similarity determines the prediction. Short texts are far from every
centroid, so the rejection threshold is learned per language and per log2 length bucket.
"""

from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, percentile

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    mark_run_starts,
    to_list_array,
    get_value_lengths,
    split_text_batches,
)
from tillhouse.llm.corpus import doc_id, hash_uniform, sample_fraction, valid_utf8_text
from tillhouse.llm.tasks import Batches, map_batches, with_computed_columns

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LENGTH_CLASSES = 34
# Each centroid takes 128 KB, so this keeps the broadcast model within 128 MB.
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_MIN_CLUSTER_FRACTION = 0.05


class _Vectors(NamedTuple):
    """Sparse vectors in CSR format, one per text."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the entries of each vector."""
        sums = np.zeros(len(self.bounds) - 1, values.dtype)
        is_nonempty = np.diff(self.bounds) > 0
        sums[is_nonempty] = np.add.reduceat(values, self.bounds[:-1][is_nonempty])
        return sums

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to L2-normalised TF-IDF vectors."""
        weights = self.values.astype(np.float32) * idf[self.features]
        return self._replace(
            values=weights
            / np.repeat(np.sqrt(self.totals(weights**2)), np.diff(self.bounds))
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per vector and one column per centroid."""
        row_slices = (slice(*offsets) for offsets in pairwise(self.bounds.tolist()))
        return np.stack(
            [
                self.values[row_slice]
                @ centroids.take(self.features[row_slice], axis=0)
                for row_slice in row_slices
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Each entry in ``languages`` has one column in ``centroids`` and one row in ``radii``, indexed by length class.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    radii: np.ndarray

    def with_languages(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity), ``rejected`` and ``length_class`` (log2 n-gram count).

        A text outside its predicted language's radius is rejected but keeps the prediction. Null texts, texts with no
        letters, and all texts scored by an empty model are labelled ``und``, score 0 and are rejected.
        Ties go to the language that sorts first.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        schema = "lang_pred string, score double, rejected boolean, length_class int"
        return with_computed_columns(
            documents,
            valid_utf8_text(),
            lambda texts: broadcast_model.value.classify(texts),
            schema,
        )

    def classify(self, texts: pa.Array) -> list:
        """Compute the four ``with_languages`` output columns for a batch of texts."""
        counts = _ngram_counts(texts)
        num_ngrams = counts.totals(counts.values)
        length_class = np.log2(np.maximum(num_ngrams, 1)).astype(np.int32)
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
                length_class,
            ]
        similarities = counts.weighted(self.idf).cosines(self.centroids)
        nearest = similarities.argmax(axis=1)
        score = similarities.max(axis=1).clip(0, 1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(num_ngrams > 0, nearest, len(self.languages))
        )
        return [
            predictions,
            score,
            (num_ngrams == 0) | (1 - score > self.radii[nearest, length_class]),
            length_class,
        ]


def fit_language_model(
    documents: DataFrame,
    num_centroids: int = 4,
    examples_per_language: int = 2000,
    min_similarity_ratio: float = 0.4,
) -> LanguageModel:
    """Train on the ``text`` of documents with a non-null ``lang``.

    Document frequencies and radii use all labelled documents. Each language gets at most ``num_centroids`` clusters,
    fitted on up to ``examples_per_language`` texts sampled by hash. The model rejects texts whose cosine similarity is
    below ``min_similarity_ratio`` times the 10th percentile for their language and length class.
    """
    labelled_df = documents.filter(
        col("lang").isNotNull() & valid_utf8_text().rlike(r"\p{L}")
    )
    labelled_df = labelled_df.select(
        doc_id(), col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    max_languages = _MAX_CENTROIDS // num_centroids
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model with {num_centroids} centroids per language holds at most {max_languages} languages"
        )
    if not doc_counts:
        return LanguageModel(
            np.ones(_NUM_FEATURES),
            (),
            np.zeros((_NUM_FEATURES, 0)),
            np.zeros((0, _LENGTH_CLASSES)),
        )

    idf = _inverse_document_frequencies(labelled_df, sum(doc_counts.values()))
    examples = _sample_vectors(labelled_df, doc_counts, examples_per_language, idf)
    centroids_df = examples.groupBy("lang").applyInArrow(
        lambda group: _spherical_kmeans(group, num_centroids),
        "lang string, number bigint, centroid array<float>",
    )
    centroid_table = centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .T.copy()
    )
    model = LanguageModel(
        idf,
        tuple(centroid_table["lang"].to_pylist()),
        centroids,
        np.ones((len(centroid_table), _LENGTH_CLASSES)),
    )
    return replace(
        model, radii=1 - min_similarity_ratio * _cosine_thresholds(model, labelled_df)
    )


def _inverse_document_frequencies(labelled_df: DataFrame, num_docs: int) -> np.ndarray:
    subtotals = map_batches(
        labelled_df.select("text"), _document_frequencies, "feature int, texts bigint"
    )
    totals = subtotals.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_vectors(
    labelled_df: DataFrame,
    doc_counts: dict[str, int],
    max_examples: int,
    idf: np.ndarray,
) -> DataFrame:
    """Return TF-IDF vectors for at most ``max_examples`` texts per language, sampling before the shuffle."""
    fraction_entries = (
        lit(item)
        for lang, count in doc_counts.items()
        for item in (lang, sample_fraction(max_examples, count))
    )
    sampled_df = labelled_df.withColumn("draw", hash_uniform("doc_id", "text"))
    sampled_df = sampled_df.filter(
        col("draw") < create_map(*fraction_entries)[col("lang")]
    )
    schema = "features array<int>, weights array<float>"
    vectors = with_computed_columns(
        sampled_df, col("text"), partial(_unit_vectors, idf=idf), schema
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return vectors.select(
        "lang", "features", "weights", row_number.alias("place")
    ).filter(col("place") <= max_examples)


def _cosine_thresholds(model: LanguageModel, labelled_df: DataFrame) -> np.ndarray:
    """Return the 10th percentile cosine similarity for each centroid's language, by length class."""
    correct_predictions = model.with_languages(labelled_df).filter("lang_pred = lang")
    # The percentile is exact; rounding limits the distinct values so each group's aggregation state stays small.
    deciles = (
        correct_predictions.groupBy("lang", "length_class")
        .agg(percentile(F.round("score", 2), 0.1))
        .collect()
    )
    length_classes = np.arange(_LENGTH_CLASSES)
    thresholds = np.zeros(model.radii.shape)
    for row, language in enumerate(model.languages):
        if observed := sorted(
            (length_class, decile)
            for lang, length_class, decile in deciles
            if lang == language
        ):
            # Below the shortest observed length class, similarity scales with the square root of the length.
            thresholds[row] = np.interp(length_classes, *zip(*observed)) * np.sqrt(
                2.0 ** np.minimum(length_classes - observed[0][0], 0)
            )
    return thresholds


def _document_frequencies(batches: Batches) -> Batches:
    doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
    for batch in split_text_batches(batches):
        doc_freqs += np.bincount(
            _ngram_counts(batch["text"]).features, minlength=_NUM_FEATURES
        )
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _unit_vectors(texts: pa.Array, idf: np.ndarray) -> list[pa.Array]:
    vectors = _ngram_counts(texts).weighted(idf)
    return [
        to_list_array(vectors.features, vectors.bounds),
        to_list_array(vectors.values, vectors.bounds),
    ]


def _spherical_kmeans(examples: pa.Table, k: int) -> pa.Table:
    """Run spherical k-means, dropping small outlier clusters that would cause other outliers to be accepted."""
    features, weights = (
        examples.sort_by("place")[name].combine_chunks()
        for name in ("features", "weights")
    )
    sizes = get_value_lengths(features)
    vectors = _Vectors(
        sizes_to_offsets(sizes),
        features.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )
    assignments = np.arange(len(sizes)) % k
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sizes = np.bincount(assignments, minlength=k)
        sums = np.bincount(
            np.repeat(assignments * _NUM_FEATURES, sizes) + vectors.features,
            vectors.values,
            k * _NUM_FEATURES,
        )
        sums = sums.reshape(k, _NUM_FEATURES)[
            cluster_sizes
            >= min(_MIN_CLUSTER_FRACTION * len(sizes), cluster_sizes.max())
        ]
        centroids = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-9)
        ).astype(np.float32)
        assignments = vectors.cosines(centroids.T.copy()).argmax(axis=1)
    language = pa.repeat(examples["lang"][0], len(centroids))
    return pa.table(
        {
            "lang": language,
            "number": np.arange(len(centroids)),
            "centroid": list(centroids),
        }
    )


def _ngram_counts(texts: pa.Array) -> _Vectors:
    """Count hashed letter bigrams and trigrams in each text, treating word boundaries as characters."""
    padded = [f" {text}  " for text in texts.to_pylist()]
    letters = _build_lowercase_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], [len(text) for text in padded])[:-2]
    first = letters[:-2]
    second = letters[1:-1]
    third = letters[2:]
    bigram_hashes = ((first + 1) * _HASH_MULTIPLIER + second) * _HASH_MULTIPLIER
    trigram_hashes = (bigram_hashes + third + 1) * _HASH_MULTIPLIER
    hashes_and_masks = (
        (bigram_hashes, (first | second) > 0),
        (trigram_hashes, second > 0),
    )
    keys = np.concatenate(
        [
            (hashes >> (32 - _FEATURE_BITS) | key_prefixes)[in_word]
            for hashes, in_word in hashes_and_masks
        ]
    )
    keys.sort()
    run_starts = np.flatnonzero(mark_run_starts(keys))
    distinct_keys = keys[run_starts]
    features = (distinct_keys & (_NUM_FEATURES - 1)).astype(np.int32)
    return _Vectors(
        np.searchsorted(distinct_keys, row_prefixes),
        features,
        np.diff(run_starts, append=len(keys)),
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = np.arange(0x110000, dtype=np.uint32).view("U1")
    is_letter = np.char.isalpha(characters)
    table = np.zeros(len(characters), np.uint32)
    table[is_letter] = np.char.lower(characters[is_letter]).astype("U1").view(np.uint32)
    return table
