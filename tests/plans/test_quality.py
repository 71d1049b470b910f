"""Tests for the data quality audits, using injected faults with known expected results."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, table
from wreckon.plans.quality.cleaning import compute_cleaning_diff
from wreckon.plans.quality.drift import detect_code_drift
from wreckon.schemas import FEED_SCHEMAS
from wreckon.sources.parquet import read_table


def test_clean_files_are_not_flagged(spark, large_sample_dir):
    assert (
        detect_code_drift(read_table(spark, large_sample_dir, "delivery_lines"))
        .filter("flagged")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("column", "old", "new"),
    [("prsn_alc_rslt_id", "Positive", "POS"), ("prsn_injry_sev_id", "KILLED", "FATAL")],
)
def test_drift_ranks_recoded_file_first_and_reports_new_code(
    spark, large_sample_dir, column, old, new
):
    lines_df = read_table(spark, large_sample_dir, "delivery_lines")
    counts_df = (
        lines_df.filter(F.col("line_text").contains(f",{old},"))
        .groupBy("file_name")
        .count()
    )
    sorted_counts = collect_rows(counts_df, "count", "file_name")
    _, median_file = sorted_counts[len(sorted_counts) // 2]
    recoded_text = F.replace(
        "line_text",
        F.lit(old),
        F.when(F.col("file_name") == median_file, new).otherwise(old),
    )
    top_row = (
        detect_code_drift(lines_df.withColumn("line_text", recoded_text))
        .orderBy(F.desc("drift"))
        .first()
    )
    assert (top_row.file_name, top_row.column_name, top_row.excess_code) == (
        median_file,
        column,
        new,
    )
    assert top_row.flagged


def test_cleaning_diff_reports_gained_and_lost_rows(spark):
    male_fatality = {"prsn_injry_sev_id": "KILLED", "prsn_gndr_id": "MALE"}
    motorcycle = {"veh_body_styl_id": "MOTORCYCLE"}
    records = {
        "primary_person": [
            male_fatality | {"crash_id": 1},
            male_fatality | {"crash_id": 2, "prsn_gndr_id": "male "},
        ],
        "units": [
            motorcycle | {"vin": vin}
            for vin in ("1HGCM82633A004352", "1hgcm82633a004352", "CUT")
        ],
    }
    diff_df = compute_cleaning_diff(
        {name: table(spark, name, records.get(name, [])) for name in FEED_SCHEMAS}
    )
    assert collect_rows(diff_df, "analysis", "value_1", "change") == [
        (1, "2", "gained"),
        (2, "1hgcm82633a004352", "lost"),
        (2, "CUT", "lost"),
    ]
