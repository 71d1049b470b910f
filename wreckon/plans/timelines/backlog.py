"""Nowcasts of crashes not yet reported. Reporting lag otherwise makes recent months look safer."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.functions import clock
from wreckon.functions.aggregates import sum_where
from wreckon.operators.counting import count_distinct_by, union_by_name
from wreckon.schemas import CRASH_KEY
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize


def nowcast_crashes(crashes: DataFrame, last_month: date | None = None) -> DataFrame:
    """Estimate final monthly crash counts per county from reports as of the end of `last_month`.

    `reported` is the count received by then, and `completeness` its estimated share of the total.
    `expected` adds the county's historical share of the month's outstanding reports (Bornhuetter
    and Ferguson, 1972), so a county with none yet also gets an estimate. `eventual` is the total in
    the table, for comparison; it is the only measure available for later and undated crashes.

    `last_month` defaults to the earlier of the latest crash month and the latest report month.
    """
    months = {name: clock.month_of(f"{name}_ts") for name in ("crash", "reported")}
    with_months = crashes.withColumns(
        {f"{name}_month": month for name, month in months.items()}
    )
    keys = ["county", "crash_month", "reported_month"]
    counts = materialize(count_distinct_by(with_months, keys, CRASH_KEY, "crashes"))
    if last_month is None:
        (last_month,) = counts.agg(
            F.least(F.max("crash_month"), F.max("reported_month"))
        ).first()
    as_of_month = F.trunc(F.lit(last_month).cast("date"), "month")

    def months_since_crash(month: Column) -> Column:
        return F.months_between(month, "crash_month").cast("int")

    delay = F.greatest(months_since_crash(F.col("reported_month")), F.lit(0))
    delay_counts = _fill_missing_months(counts, as_of_month).withColumns(
        {"age": months_since_crash(as_of_month), "delay": delay}
    )
    is_reported = F.col("delay") <= F.col("age")
    total_reported = delay_counts.agg(sum_where("crashes", is_reported)).scalar()
    share = F.try_divide(
        F.sum("reported").over(Window.partitionBy("county")), total_reported
    )
    return (
        delay_counts.groupBy("county", "crash_month", "age")
        .agg(
            sum_where("crashes", is_reported).alias("reported"),
            F.sum("crashes").alias("eventual"),
        )
        .withColumn("share", F.coalesce(share, F.lit(0)))
        .join(_estimate_completeness(delay_counts.filter(is_reported)), "age", "left")
        .withColumn("expected", F.col("reported") + F.col("share") * F.col("missing"))
        .select(
            "county", "crash_month", "reported", "completeness", "expected", "eventual"
        )
    )


def _fill_missing_months(counts: DataFrame, as_of_month: Column) -> DataFrame:
    """Add a zero-count row per county for `as_of_month` and every earlier month with crashes."""
    earlier = counts.filter(F.col("crash_month") < as_of_month)
    months = earlier.agg(
        F.array_append(F.collect_set("crash_month"), as_of_month)
    ).scalar()
    grid = counts.select("county").distinct().withColumn("months", months)
    zero_counts = grid.select(
        "county", F.explode("months").alias("crash_month"), F.lit(0).alias("crashes")
    )
    return union_by_name([counts, zero_counts])


def _estimate_completeness(counts: DataFrame) -> DataFrame:
    """Estimate `completeness` and the number of `missing` reports for each `age` in months.

    Uses the chain-ladder method: the development factor for an age is estimated from the months
    that have reached it, and a more recent month is projected using all later factors. A month
    with no reports is forward-filled with the previous estimated total. The unpartitioned windows
    hold only one row per month.
    """
    delay_counts = counts.groupBy("age", "delay").agg(F.sum("crashes").alias("crashes"))
    previous_total = sum_where("crashes", F.col("delay") < F.col("step"))
    factors = (
        delay_counts.withColumn("step", F.explode(F.sequence("delay", "age")))
        .groupBy("step")
        .agg(
            F.log(F.try_divide(F.sum("crashes"), previous_total)).alias("log_growth"),
            sum_where("crashes", F.col("age") == F.col("step")).alias("so_far"),
        )
    )
    oldest_first = Window.orderBy(F.desc("step"))
    remaining_log_growth = F.sum("log_growth").over(
        oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    completeness = F.col("completeness")
    estimated_total = F.last(F.nullif("so_far", F.lit(0)) / completeness, True).over(
        oldest_first
    )
    return factors.withColumn(
        "completeness", F.exp(-F.coalesce(remaining_log_growth, F.lit(0)))
    ).select(
        F.col("step").alias("age"),
        completeness,
        (F.coalesce(estimated_total, F.lit(0)) * (1 - completeness)).alias("missing"),
    )


def report_backlog_nowcast(
    spark: SparkSession, data_dir: str, last_month: date | None = None
) -> DataFrame:
    """Return monthly crash counts per county, adjusted for reporting lag."""
    return nowcast_crashes(read_table(spark, data_dir, "crashes"), last_month)
