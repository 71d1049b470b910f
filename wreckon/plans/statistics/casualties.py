"""Casualty statistics by demographics, body style and place of residence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon import codes
from wreckon.functions import crash
from wreckon.operators.counting import count_distinct_by, count_rows_by, union_by_name
from wreckon.operators.joins import flag_matches
from wreckon.operators.sieve import deduplicate
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.parquet import read_table, read_tables

_SEVERITY_COLUMNS = {
    "killed": codes.KILLED,
    "incapacitating": codes.INCAPACITATING,
    "non_incapacitating": codes.NON_INCAPACITATING,
    "possible": codes.POSSIBLE_INJURY,
    "not_injured": codes.NOT_INJURED,
}


def severities_by_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Count persons per body style, pivoted by severity; other severities count as `unclear`.

    A person whose unit is recorded under several styles is counted once for each style.
    """
    severity = F.col("prsn_injry_sev_id")
    aggs = {
        name: F.count_if(severity == code) for name, code in _SEVERITY_COLUMNS.items()
    }
    aggs["unclear"] = F.count("*") - F.count_if(
        severity.isin(*_SEVERITY_COLUMNS.values())
    )
    aggs["persons"] = F.count("*")
    per_unit = (
        persons.distinct()
        .groupBy(*UNIT_KEY)
        .agg(*[aggs[name].alias(name) for name in aggs])
    )
    styles = units.select(*UNIT_KEY, "veh_body_styl_id").distinct()
    totals = [F.sum(name).alias(name) for name in aggs]
    return styles.join(per_unit, UNIT_KEY).groupBy("veh_body_styl_id").agg(*totals)


def severity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate body style against occupant injury severity."""
    return severities_by_style(*read_tables(spark, data_dir, "primary_person", "units"))


def cube_casualties(persons: DataFrame) -> DataFrame:
    """Count persons and distinct crashes by licence state, gender and severity, with all subtotals.

    `total_level` is a grouping id with bits 4, 2 and 1 set for the rolled-up columns, in that
    order. It distinguishes a subtotal from a null in the data.

    Crashes with the same set of dimension combinations contribute equally at every level, so only
    one representative (`example`) is expanded across the levels, weighted by their count.
    """
    dimensions = ["drvr_lic_state_id", "prsn_gndr_id", "prsn_injry_sev_id"]
    crash_groups = (
        persons.dropna(subset=CRASH_KEY)
        .groupBy("crash_id")
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .agg(F.min("crash_id").alias("example"), F.count("*").alias("crashes"))
        .select("example", "crashes", F.inline("cells"))
    )
    masked_dimensions = {
        name: F.when(F.col("total_level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in zip(dimensions, (4, 2, 1))
    }
    return (
        union_by_name(
            [count_rows_by(deduplicate(persons), dimensions, "persons"), crash_groups]
        )
        .withColumn("total_level", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .withColumns(masked_dimensions)
        .groupBy("total_level", *dimensions, "example")
        .agg(F.sum("persons").alias("persons"), F.max("crashes").alias("crashes"))
        .groupBy("total_level", *dimensions)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("persons", "crashes")
            ]
        )
    )


def casualty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of person and crash counts over licence state, gender and severity."""
    return cube_casualties(read_table(spark, data_dir, "primary_person"))


def injury_rates_by_opponent(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Compute each side's injury rate in crashes of exactly two units with one body style each."""
    styles = (
        units.select(*UNIT_KEY, "veh_body_styl_id").dropna(subset=UNIT_KEY).distinct()
    )
    unit = F.struct("unit_nbr", F.col("veh_body_styl_id").alias("style"), "hurt")
    collisions = (
        flag_matches(styles, persons.filter(crash.is_injured()), UNIT_KEY, "hurt")
        .groupBy("crash_id")
        .agg(
            F.count("*").alias("entries"),
            F.min(unit).alias("a"),
            F.max(unit).alias("b"),
        )
        .filter("entries = 2 AND a.unit_nbr != b.unit_nbr")
    )
    ordered_pairs = [
        F.struct(F.col(own).alias("own"), F.col(other).alias("other"))
        for own, other in [("a", "b"), ("b", "a")]
    ]
    return (
        collisions.select(F.inline(F.array(*ordered_pairs)))
        .groupBy(
            F.col("own.style").alias("own_style"),
            F.col("other.style").alias("other_style"),
        )
        .agg(F.count("*").alias("cases"), F.count_if("own.hurt").alias("injury_cases"))
        .withColumn("injury_rate", F.col("injury_cases") / F.col("cases"))
    )


def two_vehicle_injury_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupant injury rates for each pair of body styles in two-vehicle collisions."""
    return injury_rates_by_opponent(
        *read_tables(spark, data_dir, "primary_person", "units")
    )


def alcohol_rates(persons: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Return each county's population and its residents' alcohol-positive crash count and rate."""
    positives = persons.filter(crash.tested_positive())
    with_county = positives.join(
        zip_areas, F.substring("drvr_zip", 1, 5) == F.col("zip_code")
    )
    crash_counts = count_distinct_by(
        with_county, ["county"], CRASH_KEY, "alcohol_crashes"
    )
    counties = zip_areas.groupBy("county").agg(F.sum("population").alias("population"))
    rate = F.col("alcohol_crashes") * 100_000 / F.col("population")
    return (
        counties.join(crash_counts, "county", "left")
        .fillna(0)
        .withColumn("per_100k", F.when(F.col("population") > 0, rate))
    )


def county_alcohol_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alcohol-involved crashes per 100,000 residents by county of residence."""
    return alcohol_rates(*read_tables(spark, data_dir, "primary_person", "zip_areas"))
