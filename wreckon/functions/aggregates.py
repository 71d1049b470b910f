"""Aggregate expressions. Each keeps one value per group, allowing map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_row(condition: Column) -> Column:
    """Return whether `condition` is true for any row in the group. Never null."""
    return F.count_if(condition) > 0


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the non-null value with the highest weight, breaking ties by the smallest value."""
    candidate = F.struct(-F.col(weight_col), F.col(value_col).alias("value"))
    return F.min(F.when(F.col(value_col).isNotNull(), candidate))["value"]


def sum_where(column: str, condition: Column) -> Column:
    """Sum `column` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
