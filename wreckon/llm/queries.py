"""Report queries that run each operator on a directory of tables and summarize its output."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm import spans
from wreckon.llm.decontamination import decontaminate
from wreckon.llm.documents import read_text_table, text_bytes
from wreckon.llm.language import fit_language_identifier, identify_languages
from wreckon.llm.licenses import read_licenses, scan_licenses, standard_licenses
from wreckon.llm.mixing import mix_sources, compute_temperature_weights
from wreckon.llm.near_duplicates import near_duplicate_groups
from wreckon.llm.passages import remove_repeated_passages
from wreckon.llm.pii import detect_pii
from wreckon.llm.pii_rules import PII_KINDS
from wreckon.llm.repetition import judge_repetition
from wreckon.llm.token_counts import count_tokens


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir).select("doc_id", "text")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, filter result and coverage metrics."""
    metrics = judge_repetition(_read_texts(spark, data_dir)).drop("text")
    coverage_cols = [name for name in metrics.columns if name.endswith("_coverage")]
    return metrics.select(
        *metrics.drop(*coverage_cols, "broken_limits").columns, *coverage_cols
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document as repeated 400-byte passages, and a hash of the rest."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        spans.total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a hash of the matched item IDs."""
    benchmark = read_text_table(spark, data_dir, "benchmark")
    return decontaminate(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's regex match counts, a hash of those matches and all its PII spans."""

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("rule_spans", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(column: str) -> Column:
        formatted = F.transform(
            column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detect_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(serialize_spans("rule_spans"), 256).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (5-word shingles, similarity threshold 0.75)."""
    return near_duplicate_groups(_read_texts(spark, data_dir))


def license_report(
    spark: SparkSession, data_dir: str, license_dir: str | None = None
) -> DataFrame:
    """Report the license each document matches in full, and any whose text or notice it contains.

    Any `<license_id>.txt` files in `license_dir` are added to the standard licenses.
    """
    licenses = standard_licenses(spark)
    if license_dir is not None:
        licenses = licenses.union(read_licenses(spark, license_dir))
    return scan_licenses(_read_texts(spark, data_dir), licenses)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_text_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-length schedule, weighting each source by the square root of its size."""
    docs = read_text_table(spark, data_dir).select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds `limit` tokens.

    `tokenizer_file` defaults to `$TOKENIZER_DIR/word_bpe_49k.json`.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return count_tokens(_read_texts(spark, data_dir), path).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
