"""Tests that the analyses shuffle less data on stored inputs and return the same results."""

import pytest
from pyspark.sql import functions as F

from tests.shuffles import NO_BROADCASTS, ROWS, measure_shuffle_ratio, make_wide_rows
from tests.support import collect_rows, write_tables
from wreckon.plans.report.analyses import top_ethnicities
from wreckon.plans.report.layout import analyze
from wreckon.schemas import FEED_SCHEMAS
from wreckon.sources.parquet import read_table, read_tables


@pytest.mark.parametrize("listed", ["false", "crash_id % 2 = 0", "true"])
def test_top_ethnicities_are_independent_of_skewed_key_list(spark, odd_dir, listed):
    persons_df, units_df = read_tables(spark, odd_dir, "primary_person", "units")
    skewed_keys_df = units_df.select("crash_id").filter(listed).distinct()
    expected = collect_rows(top_ethnicities(persons_df, units_df))
    assert (
        expected
        and collect_rows(top_ethnicities(persons_df, units_df, crowded=skewed_keys_df))
        == expected
    )


def test_persons_and_units_are_shuffled_once(spark, configure):
    configure(NO_BROADCASTS)
    keys_df = spark.range(50_000).select(F.xxhash64("id").alias("crash_id"))
    keys_df = keys_df.withColumn("unit_nbr", F.lit(1))
    tables = {
        "primary_person": keys_df.withColumn("prsn_ethnicity_id", F.lit("GROUP A")),
        "units": keys_df.withColumn("veh_body_styl_id", F.lit("VAN")),
    }
    union_df = tables["primary_person"].union(tables["units"])
    _, baseline_ratio = measure_shuffle_ratio(
        spark, lambda: union_df.repartition("crash_id")
    )
    rows, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: analyze(tables, [5], stored=True)[5]
    )
    assert rows == [("VAN", "GROUP A", 50_000)]
    assert shuffle_ratio < 1.25 * baseline_ratio


def test_units_are_filtered_to_speeding_candidates_before_shuffle(
    spark, tmp_path, configure
):
    configure(NO_BROADCASTS)
    van = {"unit_nbr": 1, "veh_body_styl_id": "VAN"}
    units = make_wide_rows(
        "veh_make_id", **van, veh_color_id="RED", veh_lic_state_id="AA"
    )
    speeding_unit_key = {"crash_id": ROWS - 1, "unit_nbr": 1}
    records = {
        "units": units,
        "primary_person": [speeding_unit_key | {"drvr_lic_type_id": "DRIVER LICENSE"}],
        "charges": [speeding_unit_key | {"charge": "SPEEDING"}],
    }
    data_dir = write_tables(tmp_path, records)
    tables = {name: read_table(spark, data_dir, name) for name in FEED_SCHEMAS}
    makes_df = analyze(tables, [8], has_repeats=False, stored=True)[8]
    rows, shuffle_ratio = measure_shuffle_ratio(spark, lambda: makes_df)
    assert rows == [(units[ROWS - 1]["veh_make_id"], 1, 1)]
    assert shuffle_ratio < 0.3
