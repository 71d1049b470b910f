from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import create_df, collect_rows
from wreckon.functions import clock


def test_elapsed_micros_ignores_dst_transitions(spark):
    spring_forward = (datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 3, 30))
    fall_back = (datetime(2023, 11, 5, 0, 30), datetime(2023, 11, 5, 2, 30))
    intervals_df = create_df(
        spark, [spring_forward, fall_back], "start timestamp_ntz, end timestamp_ntz"
    )
    assert (
        collect_rows(intervals_df.select(clock.elapsed_micros("start", "end")))
        == [(2 * clock.HOUR,)] * 2
    )


def test_floor_div_rounds_down_and_is_exact_beyond_double_precision(spark):
    amounts = [-11, -10, -1, 0, 9, 10, 2**62 + 9]
    df = create_df(spark, zip(amounts), "amount long")
    result = df.select("amount", clock.floor_div(F.col("amount"), 10))
    assert collect_rows(result) == [(amount, amount // 10) for amount in amounts]


def test_last_microsecond_before_epoch_truncates_to_correct_day_and_month(spark):
    pre_epoch_ts = clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999_999))
    df = spark.range(1).withColumn("ts", pre_epoch_ts)
    result = df.select(
        clock.to_epoch_micros("ts"), clock.day_of("ts"), clock.month_of("ts")
    )
    assert collect_rows(result) == [(-1, date(1969, 12, 31), date(1969, 12, 1))]
