"""Distribution drift detection for well-formed delivered files, e.g. after a sender changes codes.

Each file's code frequencies are compared with the other files in its feed. A code's `surprise` is
the log-likelihood ratio for its proportion differing in that file, which accounts for file size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.aggregates import max_by_weight, sum_where
from wreckon.operators.counting import count_rows_by
from wreckon.operators.joins import build_lookup
from wreckon.sources.deliveries import check_lines, named_values
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize

_FEED_COLUMN_KEY = ["feed", "column_name"]
_FILE_COLUMN_KEY = ["feed", "file_name", "column_name"]
_FEED_CODE_KEY = [*_FEED_COLUMN_KEY, "value"]


def detect_code_drift(
    lines: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Score drift from the rest of the feed per file and code column, using valid lines only.

    `excess_code` is the most significantly overrepresented code, and `drift` is its log-likelihood
    ratio minus the log of the file's distinct code count. `new_codes` counts codes unique to the
    file. These are pooled and compared with the rate of such codes in other files, because typos
    produce new codes constantly in some columns and never in others.

    Without real drift, a column is `flagged` in a fraction of files below `false_positive_rate`.
    """
    column = F.col("column_name")
    values = named_values(check_lines(lines).filter(F.col("reason").isNull()))
    codes = values.filter(column.endswith("_id") & (column != "crash_id"))
    counts = count_rows_by(codes, [*_FILE_COLUMN_KEY, "value"], "uses")
    feed_counts = build_lookup(counts, _FEED_CODE_KEY, F.sum("uses").alias("feed_uses"))
    counts = materialize(
        counts.join(feed_counts, _FEED_CODE_KEY).withColumn(
            "new", F.expr("uses = feed_uses")
        )
    )

    def compute_totals(keys: list[str], prefix: str) -> DataFrame:
        new_code_lines = sum_where("uses", F.col("new")).alias(f"{prefix}_new")
        return build_lookup(
            counts, keys, F.sum("uses").alias(f"{prefix}_lines"), new_code_lines
        )

    count_in_file = F.when(F.col("new"), F.col("good_new")).otherwise(F.col("uses"))
    count_in_feed = F.when(F.col("new"), F.col("feed_new")).otherwise(
        F.col("feed_uses")
    )
    drift = F.greatest(F.max("surprise") - F.log(F.count("*")), F.lit(0))
    return (
        counts.join(compute_totals(_FEED_COLUMN_KEY, "feed"), _FEED_COLUMN_KEY)
        .join(compute_totals(_FILE_COLUMN_KEY, "good"), _FILE_COLUMN_KEY)
        .withColumn(
            "surprise",
            _log_likelihood_gain(
                count_in_file, F.col("good_lines"), count_in_feed, F.col("feed_lines")
            ),
        )
        .withColumn(
            "part", F.round(F.col("surprise") * F.col("uses") / count_in_file, 6)
        )
        .groupBy(*_FILE_COLUMN_KEY, "good_lines")
        .agg(
            drift.alias("drift"),
            (drift > -F.log(F.lit(false_positive_rate))).alias("flagged"),
            F.when(F.max("part") > 0, max_by_weight("value", "part")).alias(
                "excess_code"
            ),
            F.count_if("new").alias("new_codes"),
        )
    )


def _log_likelihood_gain(
    count_in_file: Column, file_lines: Column, count_in_feed: Column, feed_lines: Column
) -> Column:
    """Return the log-likelihood gain from a file-specific proportion; 0 unless overrepresented."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcome_counts = (successes, trials - successes)
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in outcome_counts
        )

    gain = (
        log_likelihood(count_in_file, file_lines)
        + log_likelihood(count_in_feed - count_in_file, feed_lines - file_lines)
        - log_likelihood(count_in_feed, feed_lines)
    )
    return F.when(
        count_in_file / file_lines > count_in_feed / feed_lines, gain
    ).otherwise(0)


def delivery_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivered files whose code distribution differs significantly from the other files'."""
    return detect_code_drift(read_table(spark, data_dir, "delivery_lines"))
