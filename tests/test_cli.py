import json
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, list_data_files, values
from wreckon import cli
from wreckon.catalog import QUERIES
from wreckon.jobs.config import ReportConfig
from wreckon.plain_sql import load_statement


def test_every_query_is_listed_with_a_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_prints_result_without_output_folder(spark, odd_dir, capsys):
    cli.main(["query", "top_vehicle_colors", "--data", odd_dir], spark)
    assert "veh_color_id" in capsys.readouterr().out


def test_query_writes_files_and_result_to_output_folder(spark, odd_dir, tmp_path):
    name = "top_alcohol_zips"
    cli.main(["query", name, "--data", odd_dir, "--output", str(tmp_path)], spark)
    result_df = spark.read.parquet(str(tmp_path / f"{name}.parquet"))
    assert_matches_sql(result_df, odd_dir, load_statement(name))
    assert (
        list_data_files(tmp_path / name)[0]
        .read_text()
        .startswith("DRVR_ZIP,crash_count\n")
    )


def test_set_option_overrides_query_parameters(spark, odd_dir, tmp_path):
    command = [
        "query",
        "report_backlog_nowcast",
        "--data",
        odd_dir,
        "--output",
        str(tmp_path),
    ]
    cli.main([*command, "--set", "last_month=2023-12-01"], spark)
    result_df = spark.read.parquet(
        str(tmp_path / "report_backlog_nowcast.parquet")
    ).dropna()
    assert str(max(values(result_df, "crash_month"))) == "2023-12-01"
    with pytest.raises(ValueError, match="no parameter year"):
        cli.main([*command, "--set", "year=2023"], spark)


def test_trigger_interval_is_rejected_for_batch_queries(spark, odd_dir):
    with pytest.raises(ValueError, match="are for streams"):
        cli.main(
            ["query", "casualty_cube", "--data", odd_dir, "--every", "1 minute"], spark
        )


def test_example_config_defines_all_outputs():
    config_path = Path(__file__).parent.parent / "examples" / "report.json"
    assert len(ReportConfig.from_dict(json.loads(config_path.read_text())).outputs) == 8
