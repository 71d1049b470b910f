"""Topic discovery for free-text property damage notes.

Most notes are a standard phrase with typos or added remarks, so frequent phrases are used as
topics and each note is assigned to the topic with the highest coverage. Texts are compared by
character trigrams. No predefined vocabulary or topic count is required.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.text import char_ngrams, words_only
from wreckon.operators.counting import count_rows_by
from wreckon.operators.joins import build_lookup
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize

NO_TOPIC = "(other)"

_NGRAM_SIZE = 3
# Minimum n-gram Jaccard similarity to treat a phrase as a misspelling of a more frequent one.
_MISSPELLING_SIMILARITY = 0.55
# Minimum fraction of a topic's n-grams that a note must contain to match it.
_MIN_COVERAGE = 0.5


def assign_topics(damages: DataFrame, min_support: float = 0.003) -> DataFrame:
    """Return each distinct note with its `topic`, or `NO_TOPIC` if none matches.

    A topic's phrase must make up at least `min_support` of the notes, which bounds the topic count.
    """
    notes = damages.dropna(subset="damaged_property").distinct()
    notes = materialize(notes.withColumn("wording", words_only("damaged_property")))
    phrases = count_rows_by(notes.filter(F.col("wording") != ""), ["wording"], "uses")
    phrases = materialize(phrases.withColumn("id", F.md5("wording")))

    candidates = phrases.filter(F.col("uses") >= min_support * notes.count())
    variants = _score_topic_matches(candidates, candidates).filter(_is_variant())
    topics = materialize(candidates.join(variants, "wording", "left_anti"))

    best_topic = F.max(F.struct("coverage", "similarity", "topic"))["topic"].alias(
        "topic"
    )
    topic_lookup = build_lookup(
        _score_topic_matches(phrases, topics), ["wording"], best_topic
    )
    return (
        notes.join(topic_lookup, "wording", "left")
        .fillna({"topic": NO_TOPIC})
        .drop("wording")
    )


def _is_variant() -> Column:
    """Check whether a phrase is a more frequent one with extra text, one typo or a misspelling."""
    is_single_typo = F.greatest("runs", "topic_runs") - F.col("shared") <= _NGRAM_SIZE
    is_misspelling = F.col("similarity") >= _MISSPELLING_SIMILARITY
    return (F.col("topic_uses") > F.col("uses")) & (
        (F.col("coverage") == 1) | is_single_typo | is_misspelling
    )


def _score_topic_matches(phrases: DataFrame, topics: DataFrame) -> DataFrame:
    """Return `coverage` and `similarity` for the phrase-topic pairs that meet `_MIN_COVERAGE`.

    Exploded n-grams are keyed by a hash of the text to avoid copying long texts into every row.
    """
    topic_metadata = topics.select("id", "wording", "uses").toDF(
        "topic_id", "topic", "topic_uses"
    )
    topic_ngrams = _explode_ngrams(topics).toDF("topic_id", "topic_runs", "run")
    overlap = F.count("*")
    return (
        _explode_ngrams(phrases)
        .join(topic_ngrams, "run")
        .groupBy("id", "runs", "topic_id", "topic_runs")
        .agg(
            overlap.alias("shared"),
            (overlap / F.col("topic_runs")).alias("coverage"),
            (overlap / (F.col("runs") + F.col("topic_runs") - overlap)).alias(
                "similarity"
            ),
        )
        .filter(F.col("coverage") >= _MIN_COVERAGE)
        .join(topic_metadata, "topic_id")
        .join(phrases, "id")
    )


def _explode_ngrams(phrases: DataFrame) -> DataFrame:
    with_ngrams = phrases.withColumn("listed", char_ngrams("wording", _NGRAM_SIZE))
    return with_ngrams.select(
        "id", F.size("listed").alias("runs"), F.explode("listed").alias("run")
    )


def damage_text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct crashes, notes and spellings for each property damage topic."""
    return (
        assign_topics(read_table(spark, data_dir, "damages"))
        .groupBy("topic")
        .agg(
            F.count_distinct("crash_id").alias("crashes"),
            F.count("*").alias("notes"),
            F.count_distinct("damaged_property").alias("spellings"),
        )
    )
