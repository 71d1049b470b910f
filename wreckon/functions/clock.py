"""Date and time arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Many Spark datetime functions interpret these values in the session time zone, which shifts times
around daylight saving transitions. These helpers are independent of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.expr(
        f"(`{column}` - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND"
    )


def elapsed_micros(start_col: str, end_col: str) -> Column:
    """Return the microseconds from `start_col` to `end_col`, negative if `end_col` is earlier."""
    return to_epoch_micros(end_col) - to_epoch_micros(start_col)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide `dividend` by `divisor`, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(column), "month")
