"""Row-level listings that join persons, units, charges and property damage records.

Inputs are deduplicated before joining, so duplicates cannot cause join fan-out. Rows that
differ only in a column omitted from the output are all retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.operators.counting import count_rows_by, union_by_name
from wreckon.operators.joins import distinct_after_join
from wreckon.operators.tiling import tiled_full_join, tiled_join
from wreckon.plans.report.analyses import units_with_injury
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.parquet import read_table, read_tables


def distinct_unit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct unit rows, each with its occurrence count in `copies`."""
    units = read_table(spark, data_dir, "units")
    return count_rows_by(units, units.columns, "copies")


def join_persons_and_units(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Full outer join persons and units on the unit key; `side` identifies unmatched rows."""
    person_columns = ["prsn_nbr", "prsn_injry_sev_id", "prsn_ethnicity_id"]
    unit_columns = ["vin", "veh_body_styl_id"]
    screen = union_by_name([persons, units])
    joined = tiled_full_join(persons.distinct(), units.distinct(), UNIT_KEY, screen)
    unmatched_side = F.when(~F.col("has_right"), "person_only").when(
        ~F.col("has_left"), "unit_only"
    )
    return joined.select(
        *UNIT_KEY,
        unmatched_side.otherwise("both").alias("side"),
        *person_columns,
        *unit_columns
    )


def person_unit_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List persons with their vehicles, including unmatched persons and unmatched vehicles."""
    return join_persons_and_units(
        *read_tables(spark, data_dir, "primary_person", "units")
    )


def join_wrecks_and_notes(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Join heavily damaged unit rows to property damage records on the crash key."""
    damaged_units = units.filter(crash.is_heavily_damaged())
    pairs = tiled_join(
        [damaged_units.distinct(), damages.distinct()],
        CRASH_KEY,
        union_by_name([damaged_units, damages]),
    )
    return pairs.select(*UNIT_KEY, "vin", "fin_resp_type_id", "damaged_property")


def unit_damage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List heavily damaged vehicles with their crash's property damage, for claims handlers."""
    return join_wrecks_and_notes(*read_tables(spark, data_dir, "units", "damages"))


def join_charge_details(
    persons: DataFrame, units: DataFrame, charges: DataFrame
) -> DataFrame:
    """Return every combination of charge, person and unit rows that share a unit key."""
    inputs = [persons, units, charges]
    joined = tiled_join(
        [df.distinct() for df in inputs], UNIT_KEY, screen=union_by_name(inputs)
    )
    return joined.select(
        *UNIT_KEY, "prsn_nbr", "drvr_lic_type_id", "vin", "veh_make_id", "charge"
    )


def charged_person_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List charges with the occupants and vehicle details of the charged unit."""
    return join_charge_details(
        *read_tables(spark, data_dir, "primary_person", "units", "charges")
    )


def units_with_injured_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct vehicles in which an occupant was injured or killed."""
    injury_units = units_with_injury(
        *read_tables(spark, data_dir, "primary_person", "units")
    )
    return distinct_after_join(injury_units.select(*UNIT_KEY, "vin", "veh_make_id"))
