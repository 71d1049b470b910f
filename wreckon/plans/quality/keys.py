"""Key integrity audits: orphan keys, conflicting unit records and duplicate crash reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock
from wreckon.functions.aggregates import sum_where
from wreckon.functions.predicates import all_present
from wreckon.functions.vin import identifies_vehicle
from wreckon.operators.counting import count_rows_per_frame, count_rows_by
from wreckon.operators.joins import distinct_after_join
from wreckon.operators.proximity import nearby_pairs
from wreckon.operators.sieve import deduplicate
from wreckon.plans.timelines.histories import timed_vin_crashes
from wreckon.schemas import CRASH_KEY, FEED_SCHEMAS, UNIT_KEY, VEHICLE_FIELDS
from wreckon.sources.parquet import read_table, read_tables
from wreckon.sources.scratch import materialize

# The (child, parent) table pairs that the analyses join on the unit key and on the crash key.
_UNIT_FOREIGN_KEYS = (
    ("primary_person", "units"),
    ("units", "primary_person"),
    ("charges", "units"),
    ("charges", "primary_person"),
)
_CRASH_FOREIGN_KEYS = (("damages", "units"), ("units", "crashes"))


def count_orphans(
    tables: Mapping[str, DataFrame],
    relationships: Sequence[tuple[str, str]],
    keys: Sequence[str],
) -> DataFrame:
    """Count distinct child rows with a null or unmatched key for each (child, parent) pair.

    All pairs share one aggregation of row counts per key and table, so no joins are needed.
    """
    table_names = sorted({name for pair in relationships for name in pair})
    children = {
        name: deduplicate(tables[name])
        for name in {child for child, _ in relationships}
    }
    rows_per_key = count_rows_per_frame(
        {name: children.get(name, tables[name]) for name in table_names}, keys
    )
    has_key = all_present(keys)

    def build_audit(child: str, parent: str) -> Column:
        is_orphan = has_key & (F.col(child) > 0) & (F.col(parent) == 0)
        return F.struct(
            F.lit(child).alias("child_table"),
            F.lit(parent).alias("parent_table"),
            F.coalesce(F.sum(child), F.lit(0)).alias("child_rows"),
            sum_where(child, ~has_key).alias("null_key_rows"),
            sum_where(child, is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    audits = rows_per_key.agg(
        F.array(*[build_audit(*pair) for pair in relationships]).alias("audits")
    )
    return audits.select(F.inline("audits"))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each join between the tables drops due to null or unmatched keys."""
    tables = {name: read_table(spark, data_dir, name) for name in FEED_SCHEMAS}
    tables["crashes"] = read_table(spark, data_dir, "crashes").select(*CRASH_KEY)
    unit_key_audit = count_orphans(tables, _UNIT_FOREIGN_KEYS, UNIT_KEY)
    return unit_key_audit.union(count_orphans(tables, _CRASH_FOREIGN_KEYS, CRASH_KEY))


def find_conflicting_units(units: DataFrame) -> DataFrame:
    """Find units with multiple distinct rows, and list the vehicle fields that differ.

    The few duplicate keys are found from the key columns alone, and only their rows are compared.
    """

    def name_if_differing(field: str) -> Column:
        partly_null = F.count(field).between(1, F.count("*") - 1)
        return F.when(partly_null | (F.min(field) != F.max(field)), F.lit(field))

    rows_per_key = count_rows_by(units.dropna(subset=UNIT_KEY), UNIT_KEY, "rows")
    duplicate_keys = materialize(rows_per_key.filter(F.col("rows") > 1))
    differing_columns = F.concat_ws(",", *map(name_if_differing, VEHICLE_FIELDS))
    return (
        distinct_after_join(units.join(duplicate_keys, UNIT_KEY, "left_semi"))
        .groupBy(*UNIT_KEY)
        .agg(
            F.count("*").alias("versions"), differing_columns.alias("differing_columns")
        )
        .filter(F.col("versions") > 1)
    )


def conflicting_unit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units with conflicting rows that remain after dropping exact duplicates."""
    return find_conflicting_units(read_table(spark, data_dir, "units"))


def find_duplicate_crashes(
    units: DataFrame, crashes: DataFrame, max_gap_micros: int = clock.HOUR
) -> DataFrame:
    """Find pairs of crashes that share a vehicle and are at most `max_gap_micros` apart."""
    vin_crashes = timed_vin_crashes(units.filter(identifies_vehicle()), crashes)
    events = materialize(
        vin_crashes.select(
            "vin", "crash_id", clock.to_epoch_micros("crash_ts").alias("time")
        )
    )
    gap_seconds = clock.floor_div(
        F.abs(F.col("this.time") - F.col("other.time")), clock.SECOND
    )
    return (
        nearby_pairs(
            events, events, ["vin"], {"time": (-max_gap_micros, max_gap_micros)}
        )
        .filter("this.crash_id < other.crash_id")
        .groupBy(
            F.col("this.crash_id").alias("crash_id_a"),
            F.col("other.crash_id").alias("crash_id_b"),
        )
        .agg(
            F.count("*").alias("shared_vehicles"),
            F.max(gap_seconds).alias("seconds_apart"),
        )
    )


def duplicate_crash_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate reports: crashes involving the same vehicle within an hour."""
    return find_duplicate_crashes(*read_tables(spark, data_dir, "units", "crashes"))
