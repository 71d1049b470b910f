"""Data profiling for string columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.codes import NOT_AVAILABLE, UNKNOWN
from wreckon.functions.aggregates import max_by_weight, sum_where
from wreckon.operators.counting import union_by_name
from wreckon.schemas import FEED_SCHEMAS
from wreckon.sources.parquet import read_table


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact statistics for every string column, scanning each table once."""
    value = F.col("value")
    frequencies = (
        union_by_name(
            _unpivot_text_columns(df).withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return frequencies.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_where("rows", value.isNull()).alias("null_count"),
        sum_where("rows", value.isin(NOT_AVAILABLE, UNKNOWN)).alias("sentinels"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        max_by_weight("value", "rows").alias("top_value"),
        F.max(F.when(value.isNull(), 0).otherwise(F.col("rows"))).alias("top_count"),
    )


def _unpivot_text_columns(table: DataFrame) -> DataFrame:
    """Unpivot string columns, adding a zero-count row per column so empty tables still appear."""
    columns = [name for name, data_type in table.dtypes if data_type == "string"]
    unpivoted = table.unpivot([], columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    column_names = table.sparkSession.tvf.explode(F.lit(columns)).toDF("column_name")
    return union_by_name([unpivoted, column_names.withColumn("rows", F.lit(0))])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, placeholders, cardinality and the mode of each input string column."""
    return profile_text_columns(
        {name: read_table(spark, data_dir, name) for name in FEED_SCHEMAS}
    )
