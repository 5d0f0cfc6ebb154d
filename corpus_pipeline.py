"""Turn raw documents into packed training sequences: filter by language, deduplicate documents and spans, and pack.

Each stage is a function ``(spark, docs, sf_dir)`` applied to the previous stage's output. All but the last preserve
their input columns. See ``tillhouse.llm`` for how nulls, duplicate rows and empty tables are handled.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tillhouse.llm.corpus import sized_for
from tillhouse.llm.exact import drop_exact_duplicates
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.queries import pack_documents, read_documents
from tillhouse.llm.repeats import remove_duplicate_spans
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.sources.scratch import materialize, releasing_scratch, staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labeled documents and drop documents that match no known language."""
    predictions_df = fit_language_model(docs).with_languages(_with_original_row(docs))
    return predictions_df.filter("NOT rejected").select("original.*")


def keep_one_of_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the smallest ID."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 200 bytes, recompute ``n_chars``, and drop documents emptied as a result."""
    unchanged = size("spans") == 0
    deduped_df = remove_duplicate_spans(_with_original_row(docs), min_bytes=200).filter(
        unchanged | (col("kept_text") != "")
    )
    row = col("original").withField(
        "text", when(unchanged, col("text")).otherwise(col("kept_text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(unchanged, row["n_chars"]).otherwise(length("kept_text"))
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_exact_copies),
    ("simhash_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and deleted once the next is materialized.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as checkpoints:
        for _, stage in filter_stages:
            with checkpoints.pop_all(), releasing_scratch(), sized_for(docs):
                docs = checkpoints.enter_context(staged(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``original``, so added columns cannot overwrite its fields."""
    return docs.select("doc_id", "text", struct("*").alias("original"))
