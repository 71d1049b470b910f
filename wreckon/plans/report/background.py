"""Supporting lists, counts and stricter variants that explain the report's results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.codes import NO_DAMAGE_KEYWORD, SPEEDING_KEYWORD
from wreckon.functions import crash
from wreckon.functions.aggregates import any_row
from wreckon.functions.predicates import contains_keyword
from wreckon.operators.counting import count_distinct_where, count_rows_by
from wreckon.operators.joins import distinct_after_join, build_lookup
from wreckon.operators.ranking import flag_in_top_k, with_dense_rank
from wreckon.plans.report import analyses
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.parquet import read_table, read_tables
from wreckon.sources.scratch import materialize


def top_plate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 plate states that analysis 8 filters on, with their car crash counts."""
    return analyses.leading_plate_states(read_table(spark, data_dir, "units"))


def top_vehicle_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten colours that analysis 8 filters on, with their unit row counts."""
    return analyses.top_colors(read_table(spark, data_dir, "units").distinct())


def texts_with_keyword(df: DataFrame, column: str, keyword: str) -> DataFrame:
    """Count distinct rows for each value of `column` that contains `keyword`."""
    matches = df.filter(contains_keyword(column, keyword)).distinct()
    texts = matches.select(
        F.lit(keyword).alias("keyword"), F.col(column).alias("matched_text")
    )
    return count_rows_by(texts, ["keyword", "matched_text"], "row_count")


def keyword_text_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the texts matching the speeding and no-damage keywords, to check for false positives."""
    charges, damages = read_tables(spark, data_dir, "charges", "damages")
    speeding = texts_with_keyword(charges, "charge", SPEEDING_KEYWORD)
    return speeding.union(
        texts_with_keyword(damages, "damaged_property", NO_DAMAGE_KEYWORD)
    )


def score_makes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Count total, injury and fatal crashes per make, and rank makes by injury crashes.

    Only injuries and deaths of the make's own occupants count.
    """
    injuries = build_lookup(
        persons.filter(crash.is_injured()),
        UNIT_KEY,
        any_row(crash.is_killed()).alias("fatal"),
    )
    valid_units = units.filter(crash.has_make() & F.col("crash_id").isNotNull())
    measures = {
        "crashes": F.lit(True),
        "injury_crashes": F.col("fatal").isNotNull(),
        "fatal_crashes": F.col("fatal"),
    }
    joined = valid_units.join(injuries, UNIT_KEY, "left")
    counts = materialize(
        count_distinct_where(joined, ["veh_make_id"], CRASH_KEY, measures)
    )
    with_rates = counts.withColumn(
        "injury_rate", F.col("injury_crashes") / F.col("crashes")
    )
    return with_dense_rank(with_rates, "injury_crashes", "injury_rank")


def injury_make_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return injury rates for all makes considered in analysis 4, to separate risk from volume."""
    return score_makes(*read_tables(spark, data_dir, "primary_person", "units"))


def speeding_funnel(
    persons: DataFrame, units: DataFrame, charges: DataFrame
) -> DataFrame:
    """Count speeding units per make, and those remaining after each successive filter."""
    vehicles = units.select(
        *UNIT_KEY, "veh_make_id", "veh_color_id", "veh_lic_state_id"
    )
    charged_units = analyses.speeding_units(persons, charges)
    speeders = distinct_after_join(vehicles.join(charged_units, UNIT_KEY))
    colors = analyses.top_colors(units.distinct())
    states = analyses.leading_plate_states(units)
    speeders = flag_in_top_k(speeders, colors, "veh_color_id", "common_color")
    speeders = flag_in_top_k(speeders, states, "veh_lic_state_id", "leading_state")
    stages = {
        "speeding_units": F.lit(True),
        "licensed_units": F.expr("licensed"),
        "color_units": F.expr("licensed AND common_color"),
        "state_units": F.expr("licensed AND common_color AND leading_state"),
    }
    return count_distinct_where(speeders, ["veh_make_id"], UNIT_KEY, stages)


def speeding_make_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the speeding vehicles per make that pass each filter of analysis 8."""
    return speeding_funnel(
        *read_tables(spark, data_dir, "primary_person", "units", "charges")
    )


def insured_wrecks_without_loss(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Return crashes with a heavily damaged insured unit and no recorded property damage."""
    loss_flags = damages.groupBy("crash_id").agg(
        any_row(~crash.indicates_no_damage()).alias("names_loss")
    )
    return (
        analyses.crashes_with_insured_wreck(units)
        .join(loss_flags, CRASH_KEY, "left")
        .filter("names_loss IS NOT TRUE")
        .select("crash_id", F.col("names_loss").isNotNull().alias("has_damage_rows"))
    )


def heavy_damage_without_property_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict variant of analysis 7: damage rows are optional, but none may report a loss."""
    return insured_wrecks_without_loss(
        *read_tables(spark, data_dir, "units", "damages")
    )
