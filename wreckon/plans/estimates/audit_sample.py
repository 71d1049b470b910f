"""A stratified sample of crashes for manual audit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.functions.aggregates import any_row
from wreckon.operators.sampling import stratified_sample
from wreckon.sources.parquet import read_table

# Sample one in N crashes, where N depends on the crash's most severe outcome.
SAMPLING_INTERVALS = {"fatal": 1, "injury": 5, "other": 20}


def sample_crashes(
    persons: DataFrame,
    sampling_intervals: Mapping[str, int] = SAMPLING_INTERVALS,
    seed: int = 0,
) -> DataFrame:
    """Sample crashes by `stratum`. Each row's `weight` is the number of crashes it represents."""
    stratum = (
        F.when(any_row(crash.is_killed()), "fatal")
        .when(any_row(crash.is_injured()), "injury")
        .otherwise("other")
    )
    crashes = (
        persons.dropna(subset="crash_id")
        .groupBy("crash_id")
        .agg(stratum.alias("stratum"))
    )
    return stratified_sample(crashes, "crash_id", "stratum", sampling_intervals, seed)


def stratified_crash_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of all fatal crashes, 20% of injury crashes and 5% of the rest."""
    return sample_crashes(read_table(spark, data_dir, "primary_person"))
