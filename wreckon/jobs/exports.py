"""Table exports for downstream teams and tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.operators.counting import union_by_name
from wreckon.operators.sieve import deduplicate
from wreckon.schemas import CRASH_KEY, FEED_SCHEMAS, TABLE_SCHEMAS, UNIT_KEY
from wreckon.sources.csv import read_csv, write_csv
from wreckon.sources.parquet import read_table, read_tables, write_parquet
from wreckon.sources.scratch import resolve_output_folder

_SUMMARY_COUNTS = (
    "unit_count",
    "person_rows",
    "injured",
    "killed",
    "charge_rows",
    "damage_rows",
)
_SUMMARY_FLAGS = ("alcohol", "speeding")


def charges_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export deduplicated charges to CSV and return the data read back from the files.

    Unless `files` limits it, the file count scales with the table and no extra shuffle is needed.
    """
    path = resolve_output_folder(spark, output_dir, "charges_csv")
    write_csv(deduplicate(read_table(spark, data_dir, "charges")), path, files=files)
    return read_csv(spark, path, TABLE_SCHEMAS["charges"])


def summarize_crashes(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    damages: DataFrame,
    crashes: DataFrame,
) -> DataFrame:
    """Return one row per crash found in any input table, with counts and flags from all of them.

    The detail tables are unioned and aggregated together to avoid join fan-out.
    """

    def build_flags(
        df: DataFrame, indicator_col: str, **conditions: Column
    ) -> DataFrame:
        flag_exprs = [condition.alias(name) for name, condition in conditions.items()]
        return deduplicate(df).select(
            "crash_id", F.lit(True).alias(indicator_col), *flag_exprs
        )

    person_conditions = {
        "injured": crash.is_injured(),
        "killed": crash.is_killed(),
        "alcohol": crash.tested_positive(),
    }
    detail_dfs = [
        build_flags(
            units.select(*UNIT_KEY),
            "unit_rows",
            unit_count=F.col("unit_nbr").isNotNull(),
        ),
        build_flags(persons, "person_rows", **person_conditions),
        build_flags(charges, "charge_rows", speeding=crash.is_speeding_charge()),
        build_flags(damages, "damage_rows"),
    ]
    count_exprs = [
        F.count_if(name).alias(name) for name in _SUMMARY_COUNTS + _SUMMARY_FLAGS
    ]
    totals_df = (
        union_by_name(detail_dfs)
        .dropna(subset=CRASH_KEY)
        .groupBy("crash_id")
        .agg(*count_exprs)
    )
    return (
        crashes.select("crash_id", "crash_ts", "county")
        .dropDuplicates(CRASH_KEY)
        .join(totals_df, CRASH_KEY, "full")
        .fillna(0)
        .withColumns({name: F.col(name) > 0 for name in _SUMMARY_FLAGS})
    )


def crash_summary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide summary table with one row per crash for downstream reports."""
    summary_df = summarize_crashes(
        *read_tables(spark, data_dir, *FEED_SCHEMAS, "crashes")
    )
    return write_parquet(
        summary_df, resolve_output_folder(spark, output_dir, "crash_summary")
    )
