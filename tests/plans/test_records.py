"""Tests that listings distribute a skewed key across all tasks, even with identical output rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, table, values
from wreckon.plain_sql import load_statement
from wreckon.plans.listings.records import join_charge_details, join_persons_and_units
from wreckon.plans.timelines.histories import vin_histories
from wreckon.sources.parquet import read_tables

TASKS, PERSONS = 16, 60_000
UNIT = {"crash_id": 1, "unit_nbr": 1}


def make_row_variants(spark, table_name: str, key: dict, column: str, count: int):
    return table(spark, table_name, [key]).withColumn(
        column, F.explode(F.sequence(F.lit(1), F.lit(count)))
    )


@pytest.mark.parametrize(
    ("with_charges", "key", "rows_per_person"),
    [(True, UNIT, 6), (False, UNIT, 3), (False, {}, 1)],
)
def test_skewed_join_partitions_stay_below_twice_mean_size(
    spark, configure, with_charges, key, rows_per_person
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(TASKS),
        }
    )
    persons_df = make_row_variants(spark, "primary_person", key, "prsn_age", PERSONS)
    units_df = make_row_variants(spark, "units", UNIT, "veh_mod_year", 3)
    charges_df = table(
        spark,
        "charges",
        [UNIT | {"offense_class": offense_class} for offense_class in "AB"],
    )
    if with_charges:
        joined_df = join_charge_details(persons_df, units_df, charges_df)
    else:
        joined_df = join_persons_and_units(persons_df, units_df)
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) // PERSONS == rows_per_person
    assert max(partition_sizes) < 2 * sum(partition_sizes) / TASKS


def test_vin_histories_match_sql_with_skewed_vins(spark, odd_dir):
    result_df = vin_histories(
        *read_tables(spark, odd_dir, "units", "crashes"), crowd=10
    )
    assert_matches_sql(result_df, odd_dir, load_statement("vin_crash_history"))
