"""Process unit amendments, which can arrive late, duplicated and out of order.

An amendment either contains the unit's full new row or deletes the unit. The effective amendment
is the latest by event time, regardless of arrival time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock, crash
from wreckon.operators.counting import count_distinct_where, has_hot_key, union_by_name
from wreckon.operators.joins import flag_matches, semi_join
from wreckon.operators.ranking import last_per_key, with_dense_rank
from wreckon.operators.sequences import with_position_and_previous
from wreckon.operators.sketches import median_time
from wreckon.plans.report.analyses import units_with_injury
from wreckon.schemas import (
    AMENDMENT_ORDER,
    CRASH_KEY,
    TABLE_SCHEMAS,
    UNIT_KEY,
    VEHICLE_FIELDS,
)
from wreckon.sources.parquet import read_table, read_tables, write_parquet
from wreckon.sources.scratch import materialize, resolve_output_folder
from wreckon.sources.stored import KeyedTable


def get_effective_amendments(amendments: DataFrame) -> DataFrame:
    """Return the latest amendment for each amended unit."""
    return last_per_key(amendments, UNIT_KEY, AMENDMENT_ORDER)


class UnitStore:
    """Units table maintained by upserting amendments.

    A batch writes only the affected units. Each row retains its amendment, and deletes are kept as
    tombstones, so an older, late-arriving amendment cannot overwrite or restore a unit.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = KeyedTable(
            spark, table_dir, TABLE_SCHEMAS["unit_amendments"], UNIT_KEY
        )

    def start_from(self, units: DataFrame) -> None:
        """Initialize the store with deduplicated `units`. No-op if it is already initialized."""
        if self._table.last_batch() is None:
            self._table.create(union_by_name([self._table.read(), units.distinct()]))

    def apply(self, amendments: DataFrame) -> None:
        """Atomically merge one batch of amendments into the table."""
        last_batch_id = self._table.last_batch()
        if last_batch_id is None:
            raise ValueError("the store has no units to amend; call start_from first")
        applied_df = semi_join(
            self._table.read().dropna(subset="amendment_id"), amendments, UNIT_KEY
        )
        self._table.upsert(
            get_effective_amendments(amendments.unionByName(applied_df)),
            last_batch_id + 1,
        )

    def compact(self) -> None:
        """Rewrite the table as a full snapshot so that reads are a plain scan."""
        self._table.compact()

    def units(self) -> DataFrame:
        """Return the current units, excluding deleted ones."""
        return (
            self._table.read()
            .filter(~crash.is_deletion())
            .select(*TABLE_SCHEMAS["units"].names)
        )


def units_merge_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all amendments in two batches split by arrival time and return the stored units."""
    units, amendments = read_tables(spark, data_dir, "units", "unit_amendments")
    store = UnitStore(spark, resolve_output_folder(spark, output_dir, "unit_store"))
    store.start_from(units)
    median_ts = median_time(amendments, "received_ts")
    if median_ts is not None:
        in_first_batch = F.col("received_ts") <= clock.timestamp_literal(median_ts)
        store.apply(amendments.filter(in_first_batch))
        store.apply(amendments.filter(~in_first_batch))
    return store.units()


def unit_versions(amendments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per amendment that changed its unit.

    A version is valid from its `amended_ts` until the next change. Amendments with the same
    timestamp are deduplicated to the effective one. A delete closes the current validity interval
    without opening a new one.
    """
    is_skewed = has_hot_key(amendments, UNIT_KEY)
    tracked_cols = ["change_type", *VEHICLE_FIELDS]
    deduped_df = last_per_key(amendments, [*UNIT_KEY, "amended_ts"], AMENDMENT_ORDER)
    changes_df = (
        with_position_and_previous(
            deduped_df, UNIT_KEY, ["amended_ts"], tracked_cols, is_skewed
        )
        .filter(~F.col("previous").eqNullSafe(F.struct(*tracked_cols)))
        .drop("position", "previous")
    )
    newest_first_df = with_position_and_previous(
        changes_df, UNIT_KEY, [F.desc("amended_ts")], ["amended_ts"], is_skewed
    )
    return newest_first_df.filter(~crash.is_deletion()).select(
        "amendment_id",
        *UNIT_KEY,
        *VEHICLE_FIELDS,
        F.col("amended_ts").alias("valid_from"),
        F.col("previous.amended_ts").alias("valid_to"),
    )


def unit_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each amended unit version with its validity interval, for auditing past reports."""
    versions_df = unit_versions(read_table(spark, data_dir, "unit_amendments"))
    stored_df = write_parquet(
        versions_df, resolve_output_folder(spark, output_dir, "unit_versions")
    )
    return stored_df.select(
        "amendment_id", *UNIT_KEY, "vin", "veh_make_id", "valid_from", "valid_to"
    )


def compute_rank_changes(
    persons: DataFrame, units: DataFrame, amendments: DataFrame
) -> DataFrame:
    """Compute each make's injury crash count and rank before and after the amendments.

    Rows are flagged with the snapshots they belong to, so both are counted in a single pass.
    """
    unit_makes = units.select(*UNIT_KEY, "veh_make_id").distinct()
    original_df = flag_matches(unit_makes, amendments, UNIT_KEY, "amended")
    original_df = original_df.withColumns(
        {"before": F.lit(True), "after": ~F.col("amended")}
    )
    amended_df = get_effective_amendments(amendments).withColumn(
        "after", ~crash.is_deletion()
    )
    combined_df = union_by_name([original_df, amended_df.filter("after")]).filter(
        crash.has_make()
    )

    snapshots = ["before", "after"]
    measures = {f"crashes_{snapshot}": F.col(snapshot) for snapshot in snapshots}
    injury_units = units_with_injury(persons, combined_df)
    make_counts = materialize(
        count_distinct_where(injury_units, ["veh_make_id"], CRASH_KEY, measures)
    )
    for snapshot in snapshots:
        count_col = f"crashes_{snapshot}"
        rank_col = f"rank_{snapshot}"
        make_counts = with_dense_rank(make_counts, count_col, rank_col)
        make_counts = make_counts.withColumn(
            rank_col, F.when(F.col(count_col) > 0, F.col(rank_col))
        )
    return make_counts


def make_rank_shift_after_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each make's rank by injury crashes before and after amendments."""
    return compute_rank_changes(
        *read_tables(spark, data_dir, "primary_person", "units", "unit_amendments")
    )
