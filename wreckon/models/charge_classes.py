"""Offence classification for charge texts, trained on records labelled by clerks."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.aggregates import any_row
from wreckon.functions.text import char_ngrams, words_only
from wreckon.models.training import is_held_out
from wreckon.operators.counting import count_rows_by
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize

_NGRAM_SIZE = 4
_NUM_FEATURES = 2**16
_SMOOTHING = 0.05


def classify_charges(charges: DataFrame) -> DataFrame:
    """Return each distinct charge text with its `predicted_class` (null if no training labels).

    The model is naive Bayes over character n-grams, which tolerates typos and abbreviations and
    trains in one pass. Each distinct (text, class) pair is one example, weighted by the square
    root of its row count so that a few boilerplate phrases don't dominate.
    """
    training_label = F.when(~is_held_out(), F.col("offense_class"))
    deduplicated = (
        charges.dropna(subset="charge")
        .distinct()
        .withColumn("taught_class", training_label)
    )
    examples = materialize(
        count_rows_by(deduplicated, ["charge", "taught_class"], "rows")
    )
    has_label = F.col("taught_class").isNotNull()
    texts = examples.groupBy("charge").agg(any_row(has_label).alias("seen_in_training"))
    train_df = examples.filter(has_label).withColumn("weight", F.sqrt("rows"))
    if train_df.isEmpty():
        return texts.withColumn("predicted_class", F.lit(None).cast("string"))

    stages = [
        StringIndexer(inputCol="taught_class", outputCol="label"),
        HashingTF(inputCol="runs", outputCol="features", numFeatures=_NUM_FEATURES),
        NaiveBayes(weightCol="weight", smoothing=_SMOOTHING),
    ]
    model = Pipeline(stages=stages).fit(_with_char_ngrams(train_df))
    predicted_label = F.lit(model.stages[0].labels)[F.col("prediction").cast("int")]
    scored = model.transform(_with_char_ngrams(texts))
    return scored.select(*texts.columns, predicted_label.alias("predicted_class"))


def _with_char_ngrams(texts: DataFrame) -> DataFrame:
    normalized = texts.withColumn("words", words_only("charge"))
    return normalized.withColumn("runs", char_ngrams("words", _NGRAM_SIZE))


def charge_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each charge text's offence class, including speeding charges that omit 'speed'."""
    return classify_charges(read_table(spark, data_dir, "charges"))
