"""Entry points that run each crash report analysis individually on the Parquet tables.

The eight queries write their sheet as CSV to `<output_dir>/<query name>`, overwriting existing
output, and return the reported columns.
"""

from pyspark.sql import DataFrame, SparkSession

from wreckon.plans.report.layout import (
    HEADLINE_ANALYSES,
    SHEETS,
    analyze,
    get_input_tables,
    count_result_rows,
)
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize, resolve_output_folder


def _run_analyses(
    spark: SparkSession, data_dir: str, *analysis_ids: int
) -> dict[int, DataFrame]:
    tables = {
        name: read_table(spark, data_dir, name)
        for name in get_input_tables(analysis_ids)
    }
    return analyze(tables, analysis_ids)


def _publish(
    analysis_id: int, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    sheet = SHEETS[analysis_id]
    path = resolve_output_folder(spark, output_dir, sheet.name)
    result = materialize(_run_analyses(spark, data_dir, analysis_id)[analysis_id])
    sheet.write(result, path)
    return result.select(*sheet.columns)


def male_fatality_crashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analysis 1: report the crashes with a male fatality."""
    return _publish(1, spark, data_dir, output_dir)


def two_wheeler_vins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analysis 2: report the VINs of two-wheelers involved in crashes."""
    return _publish(2, spark, data_dir, output_dir)


def top_state_female_crashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analysis 3: report the licence state with the most crashes involving women."""
    return _publish(3, spark, data_dir, output_dir)


def injury_makes_rank_5_to_15(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analysis 4: report the makes ranked 5 to 15 by crashes that injured or killed an occupant."""
    return _publish(4, spark, data_dir, output_dir)


def top_ethnicity_per_body_style(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analysis 5: report the ethnicities with the most crashes per body style."""
    return _publish(5, spark, data_dir, output_dir)


def top_alcohol_zips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analysis 6: report the top five home zips by alcohol-related car crashes."""
    return _publish(6, spark, data_dir, output_dir)


def insured_heavy_damage_crashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analysis 7: report crashes with a heavily damaged insured car and a no-property-damage record."""
    return _publish(7, spark, data_dir, output_dir)


def top_speeding_makes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analysis 8: report the top five makes by licensed speeders, in the top colours and states."""
    return _publish(8, spark, data_dir, output_dir)


def headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of analyses 1, 2 and 7 as a single row."""
    return count_result_rows(_run_analyses(spark, data_dir, *HEADLINE_ANALYSES))
