"""Tests for yearly and as-of report editions and bootstrap ranking confidence."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    list_data_files,
    snapshot_files,
    create_df,
    collect_rows,
    write_tables,
)
from wreckon.plans.report import confidence, editions
from wreckon.plans.report.layout import SHEETS, analyze
from wreckon.schemas import FEED_SCHEMAS
from wreckon.sources.parquet import read_table


def read_output_lines(output_dir) -> list[str]:
    """Return the header followed by the data rows of all files, in order."""
    files = [path.read_text().splitlines() for path in list_data_files(output_dir)]
    return [files[0][0], *(line for lines in files for line in lines[1:])]


def test_yearly_report_writes_all_sheets_and_overwrites_previous_output(
    spark, odd_dir, tmp_path
):
    report_df = editions.crash_report_by_year(spark, odd_dir, str(tmp_path))
    zip_rows = report_df.filter("analysis = 6 AND crash_year = 2024").collect()
    header, *lines = read_output_lines(
        tmp_path / "report_by_year/top_alcohol_zips/edition=2024"
    )
    assert header == "DRVR_ZIP,crash_count"
    counts = [int(line.split(",")[1]) for line in lines]
    assert counts and counts == sorted(
        (int(row.value_2) for row in zip_rows), reverse=True
    )

    damages_only_dir = write_tables(
        tmp_path / "in", {"damages": [{"damaged_property": "FENCE"}]}
    )
    assert editions.crash_report_by_year(
        spark, damages_only_dir, str(tmp_path)
    ).isEmpty()
    for sheet in SHEETS.values():
        (partition_dir,) = list_data_files(tmp_path / "report_by_year" / sheet.name)
        assert (partition_dir.name, read_output_lines(partition_dir)) == (
            "edition=undated",
            [",".join(sheet.header)],
        )


def test_as_of_report_ignores_late_data_and_preserves_other_partitions(
    spark, odd_dir, tmp_path
):
    as_of_date = date(2023, 12, 31)
    arrival_cols = {
        "crashes": "reported_ts",
        "charges": "filed_ts",
        "unit_amendments": "received_ts",
    }
    as_of_tables = {
        name: [
            r
            for r in records
            if not r.get(arrival_cols.get(name))
            or r[arrival_cols[name]].date() <= as_of_date
        ]
        for name, records in generate_edge_case_tables().items()
    }
    editions_df = editions.crash_report_as_of(
        spark, odd_dir, str(tmp_path), [as_of_date, date(2025, 1, 1)]
    )
    expected = collect_rows(editions_df.filter(F.col("as_of_date") == as_of_date))
    other_partition_dir = tmp_path / "report_as_of/two_wheeler_vins/edition=2025-01-01"
    files_before = snapshot_files(other_partition_dir)
    as_of_df = editions.crash_report_as_of(
        spark, write_tables(tmp_path / "in", as_of_tables), str(tmp_path), as_of_date
    )
    assert expected and collect_rows(as_of_df) == expected
    assert files_before and snapshot_files(other_partition_dir) == files_before


def test_observed_counts_and_listed_candidates_match_report(spark, any_dir):
    results = analyze({name: read_table(spark, any_dir, name) for name in FEED_SCHEMAS})
    columns = {
        3: ["NULL", "drvr_lic_state_id", "count"],
        4: ["NULL", "veh_make_id", "crash_count"],
        5: ["veh_body_styl_id", "prsn_ethnicity_id", "crash_count"],
        6: ["NULL", "drvr_zip", "crash_count"],
        8: ["NULL", "veh_make_id", "unit_count"],
    }
    expected = [
        row
        for n in columns
        for row in collect_rows(results[n].selectExpr(str(n), *columns[n]))
    ]
    listed_df = confidence.ranking_confidence(spark, any_dir).filter("listed")
    assert (
        collect_rows(listed_df, "analysis", "body_style", "candidate", "observed")
        == expected
    )


def test_inclusion_rates_match_simulation_with_consistent_crash_weights(spark):
    state_rows = [(3, None, "A", n, 1) for n in range(12)] + [
        (3, None, "B", -n, 1) for n in range(1, 10)
    ]
    tied_rows = [
        (5, "VAN", name, crash_id, 1) for name in "AB" for crash_id in (None, 1)
    ]
    schema = (
        "analysis int, body_style string, candidate string, crash_id long, count long"
    )
    crashes_df = create_df(spark, state_rows + tied_rows, schema)
    actual = collect_rows(
        confidence.bootstrap_inclusion_rates(crashes_df, resamples=1_990)
    )
    a, b = np.random.default_rng(0).poisson([[12], [9]], (2, 100_000))
    expected = [np.mean(a >= b), np.mean(a < b), 1 - np.exp(-2), 1 - np.exp(-2)]
    assert [row[-1] for row in actual] == pytest.approx(expected, abs=0.03)
    assert (
        collect_rows(
            confidence.bootstrap_inclusion_rates(
                crashes_df.repartition(5), resamples=1_990
            )
        )
        == actual
    )
