"""Monthly crash counts per county, partitioned by month and refreshed for late-arriving reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock
from wreckon.operators.counting import union_by_name
from wreckon.plans.timelines.trends import crashes_per_month
from wreckon.sources.parquet import read_table, write_parquet
from wreckon.sources.scratch import materialize, resolve_output_folder

_SCHEMA = "county string, crashes bigint, crash_month date"


def _count_by_month_partition(crashes: DataFrame) -> DataFrame:
    """Count crashes per county and month, rebalanced by month to avoid small files."""
    return crashes_per_month(crashes).hint("rebalance", "crash_month")


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored monthly counts."""
    return spark.read.schema(_SCHEMA).parquet(path)


def build_counts(crashes: DataFrame, path: str) -> None:
    """Rebuild the counts from `crashes`, overwriting the whole table."""
    write_parquet(_count_by_month_partition(crashes), path, ["crash_month"])


def refresh_counts(
    crashes: DataFrame, path: str, reported_since: datetime
) -> list[date]:
    """Overwrite the month partitions that received a report at or after `reported_since`.

    Each affected month is fully recomputed, so the refresh is idempotent. Returns the affected
    months, with at most one entry per calendar month.
    """
    month = clock.month_of("crash_ts")
    new_reports = crashes.filter(
        F.col("reported_ts") >= clock.timestamp_literal(reported_since)
    )
    months = sorted(new_reports.agg(F.collect_set(month)).first()[0])
    if months:
        # A plain lower bound allows predicate pushdown to skip the row groups of older months.
        recent_crashes = crashes.filter(
            F.col("crash_ts") >= clock.timestamp_literal(months[0])
        )
        counts = _count_by_month_partition(recent_crashes.filter(month.isin(months)))
        writer = counts.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path, mode="overwrite", partitionBy="crash_month")
    return months


def late_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Build monthly counts as of a cut-off, refresh them with late reports, and compare the two."""
    crashes = read_table(spark, data_dir, "crashes")
    path = resolve_output_folder(spark, output_dir, "monthly_crashes")
    build_counts(
        crashes.filter(F.col("reported_ts") < clock.timestamp_literal(cut_off)), path
    )
    counts_before = materialize(read_counts(spark, path))
    months = refresh_counts(crashes, path, reported_since=cut_off)

    snapshots = {
        "crashes_before": counts_before,
        "crashes_after": read_counts(spark, path),
    }
    return (
        union_by_name(
            df.withColumnRenamed("crashes", name) for name, df in snapshots.items()
        )
        .groupBy("crash_month", "county")
        .agg(*[F.sum(name).alias(name) for name in snapshots])
        .fillna(0)
        .withColumn("month_rewritten", F.col("crash_month").isin(months))
    )
