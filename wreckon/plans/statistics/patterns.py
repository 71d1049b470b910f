"""Co-occurrence analyses: charge pairs per vehicle and frequent itemsets of injury factors."""

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.functions.text import tidy_text
from wreckon.operators.counting import count_rows_by
from wreckon.operators.joins import distinct_after_join, semi_join
from wreckon.operators.overlap import overlapping_pairs
from wreckon.schemas import UNIT_KEY
from wreckon.sources.parquet import read_table, read_tables
from wreckon.sources.scratch import materialize

_VEHICLE_FACTORS = ("veh_body_styl_id", "contrib_factr_id", "veh_dmag_scl_1_id")
_PERSON_FACTORS = (
    "prsn_gndr_id",
    "prsn_alc_rslt_id",
    "prsn_rest_id",
    "drvr_lic_type_id",
)


def find_cooccurring_charges(charges: DataFrame, min_units: int = 3) -> DataFrame:
    """Find pairs of normalized charges that co-occur on at least `min_units` units, with lift.

    Lift is the ratio of a pair's observed frequency to that expected if charges were independent.
    """
    unit_charges = materialize(
        charges.dropna(subset=UNIT_KEY)
        .select(tidy_text("charge").alias("item"), F.struct(*UNIT_KEY).alias("group"))
        .filter(F.col("item") != "")
        .distinct()
    )
    total_units = unit_charges.select(F.count_distinct("group")).scalar()
    units_per_charge = count_rows_by(unit_charges, ["item"], "units")
    marginal_product = F.col("units_a").cast("double") * F.col("units_b")
    return (
        overlapping_pairs(unit_charges, min_units)
        .toDF("charge_a", "charge_b", "units_both")
        .join(units_per_charge.toDF("charge_a", "units_a"), "charge_a")
        .join(units_per_charge.toDF("charge_b", "units_b"), "charge_b")
        .withColumn(
            "lift", F.col("units_both").cast("double") * total_units / marginal_product
        )
        .select("charge_a", "charge_b", "units_both", "lift")
    )


def charge_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of offences that are frequently charged together, with their lift."""
    return find_cooccurring_charges(read_table(spark, data_dir, "charges"))


def mine_injury_patterns(
    persons: DataFrame, units: DataFrame, min_percent: int = 2
) -> DataFrame:
    """Mine the factor itemsets shared by at least `min_percent` of the units with an injury.

    Infrequent items are dropped before baskets are collected, so basket size is bounded by the
    number of frequent items, regardless of how many rows a unit has.
    """
    injured = persons.filter(crash.is_injured())
    vehicles = units.select(*UNIT_KEY, *_VEHICLE_FACTORS)
    vehicles = materialize(semi_join(vehicles, injured, UNIT_KEY))
    total_cases = vehicles.select(*UNIT_KEY).distinct().count()
    min_cases = -(-total_cases * min_percent // 100)

    vehicle_items = _explode_items(vehicles, _VEHICLE_FACTORS)
    person_items = _explode_items(
        semi_join(injured, vehicles, UNIT_KEY), _PERSON_FACTORS
    )
    items = materialize(distinct_after_join(vehicle_items.union(person_items).dropna()))
    frequent = materialize(
        count_rows_by(items, ["item"], "cases").filter(F.col("cases") >= min_cases)
    )
    filtered = items.join(frequent, "item", "left_semi")
    baskets = materialize(
        filtered.groupBy(*UNIT_KEY).agg(F.collect_list("item").alias("items"))
    )
    # FP-growth takes support as a fraction of the baskets and rounds the count up. Subtract 0.5
    # so that floating-point error cannot shift the threshold.
    min_support = min(max(min_cases - 0.5, 0) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.select(
        F.array_join(F.sort_array("items"), " & ").alias("item_set"),
        F.size("items").alias("item_count"),
        F.col("freq").alias("cases"),
        (F.col("freq") / total_cases).alias("support"),
    )


def _explode_items(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into one 'column=value' `item` per column; unknown values become null."""
    items = [
        F.when(crash.is_known(name), F.concat(F.lit(f"{name}="), name))
        for name in columns
    ]
    return df.select(*UNIT_KEY, F.explode(F.array(*items)).alias("item"))


def frequent_injury_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of vehicle and occupant factors in injury cases."""
    return mine_injury_patterns(
        *read_tables(spark, data_dir, "primary_person", "units")
    )
