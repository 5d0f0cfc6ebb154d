"""Queries that run each operator with production settings on the ``documents`` table of an extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.classifier import fit_quality_classifier
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.exact import find_exact_duplicates
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.packing import pack_examples
from tillhouse.llm.pieces import with_round_trip
from tillhouse.llm.repeats import remove_duplicate_spans
from tillhouse.llm.rules import BASE_THRESHOLDS, apply_quality_rules
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.tasks import prepare_session
from tillhouse.llm.token_counts import with_token_counts
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import IdColumns, tokenizer_path
from tillhouse.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract's ``documents`` table."""
    return prepare_session(spark).read.parquet(f"{data_dir}/documents.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents; the rest are ``held_out``."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(documents.filter(~held_out)).with_languages(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results; ``base_failed`` flags it as too short or too repetitive."""
    base_rules = lit([threshold.rule for threshold in BASE_THRESHOLDS])
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", "|").alias("broken_rules"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component (Hamming distance <= 2)."""
    components = find_near_duplicates(read_documents(spark, data_dir))
    return components.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the context length."""
    counts = with_token_counts(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, and whether decoding them reproduces the original text."""
    return with_round_trip(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces = pack_documents(
        read_documents(spark, data_dir), tokenizer_dir, with_ids=False
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pack documents without prompts, so all tokens count towards the loss, and add a checksum of each piece's ids."""
    tokenizer = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = pack_examples(
        documents,
        tokenizer,
        end_id=1,
        id_columns=IdColumns(as_array=with_ids, as_bytes=True),
    )
    return pieces.withColumn("ids_crc32", crc32("id_bytes")).drop("id_bytes")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 200 bytes or more; return per-document removal counts and a digest of what remains."""
    return remove_duplicate_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to Arrow files of token ids, then read them back and return a summary row per document."""
    output_dir = create_scratch_folder(spark, "tokens").path
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=0,
    )
    stored_tokens = read_token_files(
        spark, output_dir, IdColumns(as_array=False, as_bytes=True)
    )
    return stored_tokens.selectExpr(
        "doc_id",
        "start",
        "length(id_bytes) DIV 4 AS n_tokens",
        "crc32(id_bytes) AS ids_crc32",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the documents; the rest are ``held_out``."""
    documents = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored = fit_quality_classifier(documents, labels).with_scores(documents)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("key")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _n_bytes() -> Column:
    return octet_length(text_or_empty()).cast("long").alias("n_bytes")
