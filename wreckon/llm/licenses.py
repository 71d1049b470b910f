"""License detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: case, punctuation, whitespace, list markers,
copyright lines and spelling variants are ignored. Everything else must match exactly, so a license
with one word changed, or a sentence that only mentions a license, does not match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.documents import ROW_KEY, row_key
from wreckon.llm.license_texts import iter_known_texts

# Substrings that are equivalent in license text, mapped to their canonical form.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"\n[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|©|[\[<]|\d{4})|©|\(c\)\h*+\d{4})"
_COPYRIGHT_LINE = _COPYRIGHT + r"[^\n]*?(?=all rights reserved|\n|\z)"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)]\h"
_NOTICE_OPENING = (
    r"(?:this\h+\p{L}+\h+is\h+)?(?:licensed|released|distributed|published|available)"
    r"\s+under\s+(?:the\s+terms\s+of\s+)?(?:(?:the|an?)\s+)?"
)
_MAX_BROADCAST_DIGESTS = 200_000


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return common licenses, file headers and one-line notices as `license_id` and `text`."""
    return spark.createDataFrame(
        list(iter_known_texts()), "license_id string, text string"
    )


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read one license per `<license_id>.txt` file, as in the SPDX license list."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(path, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known `licenses`.

    Returns `doc_id`, the full text's `digest`, the `license_id` matching the full text (the first
    in sort order if several match), and a sorted `licenses` array of full-text and segment matches.
    Null texts and texts with only punctuation and copyright lines have no digest and no licenses.
    Rows are deduplicated by ID and text. Only digests are shuffled, one per text.

    `licenses` has `license_id` and `text` columns and defaults to `standard_licenses`. Its digests
    are counted eagerly and broadcast, falling back to a shuffle join if there are too many.
    """
    licenses = standard_licenses(docs.sparkSession) if licenses is None else licenses
    full_text = F.replace(_canonicalize_lines(F.col("text")), F.lit("\n"))
    lookup = (
        licenses.select("license_id", _digest(full_text).alias("part"))
        .dropna()
        .distinct()
    )
    if lookup.count() <= _MAX_BROADCAST_DIGESTS:
        lookup = F.broadcast(lookup)

    canonical_docs = docs.select(
        "doc_id", *row_key(), _canonicalize_lines(F.col("text")).alias("lines")
    )
    segments = canonical_docs.select(
        "doc_id",
        *ROW_KEY,
        F.posexplode(_split_segments(F.col("lines"))).alias("at", "part"),
    )
    joined = segments.withColumn("part", _digest(F.col("part"))).join(
        lookup, "part", "left"
    )
    is_full_text = F.col("at") == 0
    return (
        joined.filter(is_full_text | F.col("license_id").isNotNull())
        .groupBy("doc_id", *ROW_KEY)
        .agg(
            F.min(F.when(is_full_text, F.col("part"))).alias("digest"),
            F.min(F.when(is_full_text, F.col("license_id"))).alias("license_id"),
            F.sort_array(F.collect_set("license_id")).alias("licenses"),
        )
        .drop(*ROW_KEY)
    )


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize text, keeping only letters, digits and line breaks."""
    text = F.concat(F.lit("\n"), F.lower(F.coalesce(text.cast("string"), F.lit(""))))
    for variant, canonical in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    text = F.regexp_replace(
        text, f"{_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", "\n"
    )
    text = F.regexp_replace(text, _LINE_PREFIX + _NOTICE_OPENING, "\nlicensed under ")
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[^a-z\n\p{L}\p{N}]+", "")


def _split_segments(lines: Column) -> Column:
    """Return an array of the full text, its paragraphs (if more than one) and its lines."""
    splits = F.split(
        F.replace(F.replace(lines, F.lit("\n\n"), F.lit(" ")), F.lit("\n")), " "
    )
    paragraphs = F.when(lines.contains("\n\n"), splits).otherwise(F.array())
    return F.concat(
        F.array(F.replace(lines, F.lit("\n"))), paragraphs, F.split(lines, "\n")
    )


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.nullif(canonical_text, F.lit("")), 256)
