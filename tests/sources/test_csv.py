from datetime import datetime
from itertools import cycle, product

import pytest
from pyspark.sql.types import StructType

from tests.support import list_data_files, create_df, collect_rows, values
from wreckon.sources.csv import REJECT, UNREADABLE, parse_csv, read_csv, write_csv

# Intentionally garbled: all short combinations of characters that CSV dialects treat specially.
SPECIAL_CHAR_STRINGS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in product('",\\\n\r #é\0', repeat=size)
]
NOTES_SCHEMA = "id long, text string"


@pytest.mark.parametrize("columns", [("text", "ts"), ("ts", "text"), ("text",)])
def test_strings_and_timestamps_round_trip(spark, tmp_path, columns):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30, 0, 123_456)
    texts = [*SPECIAL_CHAR_STRINGS, "NA", "null", "007", "x\n" * 20_000, None]
    records = product(texts, [dst_gap_ts, None])
    df = create_df(spark, records, "text string, ts timestamp_ntz").select(*columns)
    write_csv(df, str(tmp_path), files=3, trim=False)
    assert collect_rows(read_csv(spark, str(tmp_path), df.schema)) == collect_rows(df)


def test_write_trims_by_default_without_deduplicating(spark, tmp_path):
    df = create_df(
        spark, zip(["\t a  b\n", "a  b", " ", "", None, "\u00a0"]), "text string"
    )
    write_csv(df, str(tmp_path))
    actual = values(read_csv(spark, str(tmp_path), df.schema), "text")
    assert actual == [None, None, None, "a  b", "a  b", "\u00a0"]


@pytest.mark.parametrize("files", [1, 3, None])
def test_write_adds_headers_preserves_order_and_overwrites_existing_files(
    spark, tmp_path, files
):
    (tmp_path / "stale.csv").write_text("id\n-1\n")
    write_csv(spark.range(99, -1, -1), str(tmp_path), files=files, order_by=["id"])
    contents = [path.read_text().split() for path in list_data_files(tmp_path)]
    assert files in (None, len(contents))
    assert {lines[0] for lines in contents} == {"id"}
    assert [int(line) for lines in contents for line in lines[1:]] == list(range(100))


@pytest.mark.parametrize("files", [1, None])
def test_empty_table_is_written_with_header(spark, tmp_path, files):
    write_csv(spark.range(0), str(tmp_path), files=files)
    assert [path.read_text() for path in list_data_files(tmp_path)] == ["id\n"]


def test_spreadsheet_export_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(
        "\ufeffZIP,Remark,ID,\r\n07801,NA,1,\r\n07801,NA,1,\r\n,x,,\r\n".encode()
    )
    schema = StructType.fromDDL("id long, zip string")
    result_df = read_csv(spark, str(path), schema, drop_repeats=True)
    assert collect_rows(result_df, "id", "zip", "Remark") == [
        (None, None, "x"),
        (1, "07801", "NA"),
    ]


@pytest.mark.parametrize(
    "text", ['a ""b""', 'a\n\n3,b\r\n""c""\r', "line\n" * 700], ids=len
)
def test_parallel_read_handles_records_across_split_boundaries(
    spark, tmp_path, configure, text
):
    configure({"spark.sql.files.maxPartitionBytes": "997"})
    row_ids = range(20_000 // len(text))
    line_endings = cycle(["\n", "\r\n"])
    content = "id,text\n" + "".join(
        f'{row_id},"{text}"{next(line_endings)}' for row_id in row_ids
    )
    (tmp_path / "large.csv").write_bytes(content.encode())
    assert spark.read.text(str(tmp_path), lineSep="\n").rdd.getNumPartitions() > 10
    result_df = read_csv(spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA))
    assert collect_rows(result_df) == [
        (row_id, text.replace('""', '"')) for row_id in row_ids
    ]


@pytest.mark.parametrize("header", ["ID,TEXT\r\n", "ID,TEXT\n"])
@pytest.mark.parametrize("last", ["POLE", '"PO\nLE"'])
def test_every_record_is_parsed_or_rejected(spark, tmp_path, header, last):
    # Intentionally malformed records, with mixed LF and CRLF line endings.
    expected_rejects = {
        "  ": "field_count",
        "4,GATE,extra": "field_count",
        "5": "field_count",
        "ID,TEXT": "id",
    }
    expected_rejects |= {
        "x1,A": "id",
        "3.0,A": "id",
        " 7,A": "id",
        f"{'9' * 19},A": "id",
        '6,a""b': "quoting",
    }
    content = (
        f"{header}1,FENCE\n+2,GATE\r\n\r\n\n"
        + "\r\n".join(expected_rejects)
        + f"\n3,{last}"
    )
    (tmp_path / "mixed.csv").write_bytes(content.encode())
    parsed_rows = parse_csv(
        spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA)
    ).collect()
    valid_rows = sorted((row.id, row.text) for row in parsed_rows if not row[REJECT])
    assert valid_rows == [(1, "FENCE"), (2, "GATE"), (3, last.strip('"'))]
    rejects = [row[REJECT] for row in parsed_rows if row[REJECT]]
    assert sorted((reject.record, reject.reason) for reject in rejects) == sorted(
        expected_rejects.items()
    )
    assert all(reject.file.endswith("mixed.csv") for reject in rejects)


@pytest.mark.parametrize(
    ("lines", "problem"),
    [
        ('1,"FENCE\n2,GATE\n3,POLE\n', "a quote is not closed"),
        ('1,12" PIPE\n2,GATE\n3,6" POLE\n', "a quote is not closed"),
        ("1,FENCE\nx2,GATE\n", "bad id in the record 'x2,GATE'"),
    ],
)
def test_strict_read_of_malformed_file_raises_with_file_name(
    spark, tmp_path, lines, problem
):
    (tmp_path / "broken.csv").write_text(f"id,text\n{lines}")
    with pytest.raises(Exception, match=f"broken.csv: {problem}"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA)).count()


def test_lenient_column_preserves_unparseable_text(spark, tmp_path):
    (tmp_path / "ages.csv").write_text("id,text\nNA,a\n1,b\n")
    parsed_df = parse_csv(
        spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA), lenient=["id"]
    )
    assert collect_rows(parsed_df, "id", UNREADABLE, REJECT) == [
        (None, "id=NA", None),
        (1, None, None),
    ]


def test_headerless_csv_round_trips_with_inferred_schema(spark, tmp_path):
    df = create_df(spark, [(1, 0.5, "x")], "a int, b double, c string")
    write_csv(df, str(tmp_path), header=False)
    assert collect_rows(read_csv(spark, str(tmp_path), header=False)) == [(1, 0.5, "x")]


def test_read_fails_when_column_order_differs_between_files(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match=r"[12].csv: the header differs"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a int, b int")).collect()


def test_missing_arguments_are_rejected(spark, tmp_path):
    for path in ("", " ", None):
        with pytest.raises(ValueError, match="non-empty path"):
            read_csv(spark, path)
        with pytest.raises(ValueError, match="non-empty path"):
            write_csv(spark.range(1), path)
    with pytest.raises(ValueError, match="no table"):
        write_csv(None, str(tmp_path))
    with pytest.raises(ValueError, match="at least 1"):
        write_csv(spark.range(1), str(tmp_path), files=0)
