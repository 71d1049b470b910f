"""CLI tests for the report job, using synthetic crashes and hand-computed expected results."""

import json
import logging
from pathlib import Path

import pytest

from tests.shuffles import ROWS, TEXT_BYTES, make_wide_rows
from tests.support import list_data_files, snapshot_files, collect_rows
from wreckon import cli
from wreckon.jobs import report
from wreckon.jobs.config import ReportConfig
from wreckon.plans.report.answers import headline_counts
from wreckon.plans.report.layout import SHEETS, Sheet
from wreckon.schemas import FEED_SCHEMAS

INPUT_CSV = {
    "primary_person": """\
101,1,KILLED,MALE,North,GROUP C,Positive,07801,DRIVER LICENSE
101,1,KILLED,MALE,North,GROUP C,Positive,07801,DRIVER LICENSE
101,2,KILLED,MALE,North,GROUP B,Negative,07801,DRIVER LICENSE
102,1,KILLED,FEMALE,North,GROUP A,Positive,20002,DRIVER LICENSE
103,1,POSSIBLE INJURY,FEMALE,NA,GROUP A,positive,20002,OCCUPATIONAL
104,1,NOT INJURED,FEMALE,North,GROUP C,Positive,,DRIVER LICENSE
104,1,NOT INJURED,FEMALE,North,GROUP B,Negative,07801,UNLICENSED
105,1,INCAPACITATING INJURY,MALE,,GROUP C,Positive,20002,COMMERCIAL DRIVER LIC.
106,9,KILLED,MALE,South,GROUP C,Positive,30003,DRIVER LICENSE
107,1,,MALE,,,,,
111,1,NOT INJURED,MALE,North,GROUP C,Negative,07801,DRIVER LICENSE
""",
    "units": """\
101,1,"PASSENGER CAR, 4-DOOR",V1,ZEPHYR,DAMAGED 5,DAMAGED 1,POLICY,AA,WHI
101,2,MOTORCYCLE,V2,YONDER,DAMAGED 2,NA,NA,AA,BLK
102,1,"PASSENGER CAR, 4-DOOR",V3,ZEPHYR,NA,DAMAGED 7 HIGHEST,BOND,AA,WHI
103,1,VAN,V4,FALCON,DAMAGED 6,NA,NA,AA,NA
104,1,SPORT UTILITY VEHICLE,V5,FALCON,DAMAGED 4,NA,POLICY,BB,WHI
105,1,VAN,V6,NA,DAMAGED 7 HIGHEST,NA,,BB,BLK
108,1,POLICE MOTORCYCLE,V2,YONDER,NA,NA,NA,AA,BLK
109,1,MOTORCYCLE,,BOLT,NA,NA,NA,,NA
110,1,UNKNOWN,V8,KITE,NA,NA,NA,NA,BLU
111,1,VAN,V9,KITE,NA,NA,NA,,RED
""",
    "charges": """\
101,1,SPEEDING
101,1,UNSAFE SPEED
102,1,"over the limit,
""speeding"" \\"
104,1,NO SEAT BELT
105,1,SPEEDING
""",
    "damages": """\
101,No Damage
101,FENCE
102,FENCE
102,
102,""
103,NO DAMAGE
105,NO DAMAGE
""",
}

EXPECTED_OUTPUTS = {
    1: ["CRASH_ID", "101", "106"],
    2: ["VIN", "V2"],
    3: ["DRVR_LIC_STATE_ID,count", "North,2"],
    4: ["VEH_MAKE_ID"],
    5: [
        "VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID",
        "MOTORCYCLE,",
        "MOTORCYCLE,GROUP B",
        '"PASSENGER CAR, 4-DOOR",GROUP A',
        '"PASSENGER CAR, 4-DOOR",GROUP C',
        "POLICE MOTORCYCLE,",
        "SPORT UTILITY VEHICLE,GROUP B",
        "SPORT UTILITY VEHICLE,GROUP C",
        "VAN,GROUP C",
    ],
    6: ["DRVR_ZIP,crash_count", "20002,2", "07801,1"],
    7: ["CRASH_ID", "101"],
    8: ["VEH_MAKE_ID", "ZEPHYR", "NA"],
}


@pytest.fixture
def settings(tmp_path) -> dict:
    (tmp_path / "in").mkdir()
    for name, lines in INPUT_CSV.items():
        (tmp_path / "in" / name).write_text(
            ",".join(FEED_SCHEMAS[name].names).upper() + "\n" + lines
        )
    return {
        "INPUT_FILE_PATH": {
            f"{name.upper()}_DATA_PATH": f"{tmp_path}/in/{name}" for name in INPUT_CSV
        },
        "OUTPUT_FILE_PATH": {
            f"ANALYSIS_{analysis_id}": f"{tmp_path}/out/{analysis_id}"
            for analysis_id in SHEETS
        },
    }


def run_command(spark, base_dir: Path, settings: dict, *args: str) -> None:
    config_path = base_dir / "config.json"
    config_path.write_text(json.dumps(settings))
    cli.main([*args, "--config", str(config_path)], spark)


def read_outputs(base_dir: Path) -> dict[int, list[str]]:
    """Read the lines of each output, which must be a single file. Sort unordered outputs."""
    outputs = {}
    for output_dir in (base_dir / "out").iterdir():
        (file,) = list_data_files(output_dir)
        header, *lines = file.read_text().splitlines()
        analysis_id = int(output_dir.name)
        outputs[analysis_id] = [
            header,
            *(lines if SHEETS[analysis_id].order_by else sorted(lines)),
        ]
    return outputs


def test_job_writes_all_outputs_and_logs_stages(spark, tmp_path, settings, caplog):
    caplog.set_level(logging.INFO, "wreckon")
    run_command(spark, tmp_path, settings, "report")
    assert read_outputs(tmp_path) == EXPECTED_OUTPUTS
    assert "male_fatality_crashes: 2" in caplog.messages
    for stage in ("extract", "transform", "load"):
        assert caplog.text.index(f"{stage} started") < caplog.text.index(
            f"{stage} finished"
        )


def test_rerun_cleans_up_partial_output_after_failure(
    spark, tmp_path, settings, monkeypatch
):
    inputs_before = snapshot_files(tmp_path / "in")
    original_write = Sheet.write

    def fail_after_third_output(sheet, result, path, files):
        if int(Path(path).name) > 3:
            Path(path, "_temporary").mkdir(parents=True)
            Path(path, "part-00007.csv").write_text("half a li")
            raise OSError("stopped")
        original_write(sheet, result, path, files)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Sheet, "write", fail_after_third_output)
        run_command(spark, tmp_path, settings, "report")

    run_command(spark, tmp_path, settings, "report")
    assert read_outputs(tmp_path) == EXPECTED_OUTPUTS
    assert not list(tmp_path.rglob("_temporary"))
    assert snapshot_files(tmp_path / "in") == inputs_before


def test_runs_and_shows_only_selected_analyses(spark, tmp_path, settings, capsys):
    del settings["OUTPUT_FILE_PATH"]["ANALYSIS_1"]
    (tmp_path / "in" / "charges").write_text("not needed, so never read")
    run_command(spark, tmp_path, settings, "report", "--only", "2", "6", "--show")
    assert read_outputs(tmp_path) == {2: EXPECTED_OUTPUTS[2], 6: EXPECTED_OUTPUTS[6]}
    assert "07801" in capsys.readouterr().out


def test_extract_reconciles_row_counts(spark, settings):
    audit_df = report.extract(spark, ReportConfig.from_dict(settings)).account()
    assert collect_rows(
        audit_df, "table_name", "rows_read", "rows_kept", "crashes"
    ) == [
        ("charges", 5, 5, 4),
        ("damages", 7, 6, 4),
        ("primary_person", 11, 10, 8),
        ("units", 10, 10, 9),
    ]
    assert ("damages", 3 * 9 + 2 * 5) in collect_rows(
        audit_df, "table_name", "text_chars"
    )


def test_malformed_records_fail_job_unless_quarantine_is_configured(
    spark, tmp_path, settings
):
    # Intentionally malformed records.
    bad_records = [
        "x1,1,SPEED",
        "x1,1,SPEED",
        '3.0,1,"A\nB"',
        "101,one,SPEED",
        "101,1,SPEED,extra",
    ]
    with (tmp_path / "in" / "charges").open("a") as charges_file:
        charges_file.write("\n".join(bad_records))
    with pytest.raises(ValueError, match="(?s)in/charges: bad .*QUARANTINE_PATH"):
        run_command(spark, tmp_path, settings, "report")
    assert not (tmp_path / "out").exists()

    settings["QUARANTINE_PATH"] = str(tmp_path / "bad")
    audit_df = report.extract(
        spark, ReportConfig.from_dict(settings), names=["charges"]
    ).account()
    assert collect_rows(audit_df.drop("text_chars")) == [
        ("charges", 10, 1, 3, 2, 1, 5, 0, 4, 0)
    ]
    run_command(spark, tmp_path, settings, "report")
    assert read_outputs(tmp_path) == EXPECTED_OUTPUTS
    quarantined_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/bad/charges.parquet"), "record", "copies"
    )
    assert quarantined_rows == sorted(
        (record, bad_records.count(record)) for record in set(bad_records)
    )


def test_extracted_tables_are_readable_by_downstream_queries(spark, tmp_path, settings):
    data_dir = str(tmp_path / "tables")
    run_command(spark, tmp_path, settings, "extract", "--output", data_dir)
    assert collect_rows(headline_counts(spark, data_dir)) == [(2, 1, 1)]


def test_deduplication_considers_extra_columns(spark, tmp_path, settings):
    lines = "OWNER NO.,DAMAGED_PROPERTY,CRASH_ID\n1,FENCE,9\n1,FENCE,9\n2,FENCE,9\n"
    (tmp_path / "in" / "damages").write_text(lines)
    damages = report.extract(spark, ReportConfig.from_dict(settings)).tables["damages"]
    assert collect_rows(damages, "crash_id", "damaged_property") == [(9, "FENCE")] * 2


def test_missing_column_fails_job_before_any_write(spark, tmp_path, settings):
    (tmp_path / "in" / "damages").write_text("CRASH_ID\n101\n")
    with pytest.raises(
        ValueError, match="DAMAGES_DATA_PATH: the header lacks DAMAGED_PROPERTY"
    ):
        run_command(spark, tmp_path, settings, "report")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("section", "key", "path", "complaint"),
    [
        ("INPUT_FILE_PATH", "UNITS_DATA_PATH", "", "non-empty path"),
        ("INPUT_FILE_PATH", "UNITS_DATA_PATH", None, "non-empty path"),
        ("INPUT_FILE_PATH", "UNITS_DATA_PATH", "absent", "nothing found"),
        ("OUTPUT_FILE_PATH", "ANALYSIS_8", "", "non-empty path"),
        (
            "OUTPUT_FILE_PATH",
            "ANALYSIS_8",
            "out/../in",
            "overlaps PRIMARY_PERSON_DATA_PATH",
        ),
        ("OUTPUT_FILE_PATH", "ANALYSIS_8", "out/1/", "overlaps ANALYSIS_1"),
    ],
)
def test_invalid_path_error_includes_config_key(
    spark, tmp_path, settings, section, key, path, complaint
):
    settings[section][key] = path and f"{tmp_path}/{path}"
    with pytest.raises((ValueError, FileNotFoundError), match=f"{key}.*{complaint}"):
        run_command(spark, tmp_path, settings, "report")


@pytest.mark.parametrize(
    ("key", "value"),
    [("FILES_PER_OUTPUT", 0), ("QUARANTINE_PATH", ""), ("INPUT_FILE_PATH", [])],
)
def test_invalid_setting_error_includes_config_key(settings, key, value):
    with pytest.raises(ValueError, match=key):
        ReportConfig.from_dict(settings | {key: value})


def test_load_rejects_missing_result_before_any_write(spark, tmp_path):
    output_paths = {1: str(tmp_path / "1"), 2: str(tmp_path / "2")}
    with pytest.raises(ValueError, match="no result to write to ANALYSIS_2"):
        report.load(spark, {1: spark.range(1).toDF("crash_id")}, output_paths)
    assert not list_data_files(tmp_path)


def test_extract_materializes_input_only_once(spark, tmp_path, settings):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    lines = [f"{row['crash_id']},1,{row['charge']}" for row in make_wide_rows("charge")]
    (tmp_path / "in" / "charges").write_text(
        "\n".join(["CRASH_ID,UNIT_NBR,CHARGE", *lines])
    )
    files_before = list_checkpoint_files()
    audit_df = report.extract(
        spark, ReportConfig.from_dict(settings), names=["charges"]
    ).account()
    actual = collect_rows(audit_df, "rows_read", "rows_kept", "crashes", "text_chars")
    assert actual == [(ROWS + 1, ROWS, ROWS, ROWS * TEXT_BYTES)]
    assert (
        sum(path.stat().st_size for path in list_checkpoint_files() - files_before)
        < ROWS * TEXT_BYTES
    )
