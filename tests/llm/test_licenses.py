import textwrap

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, collect_rows
from wreckon.llm.license_texts import (
    FULL_TEXTS,
    ALL_RIGHTS_RESERVED,
    load_long_license_texts,
    iter_known_texts,
)
from wreckon.llm.licenses import read_licenses, scan_licenses
from wreckon.llm.queries import license_report

NOTICES = {
    "All rights reserved.": ALL_RIGHTS_RESERVED,
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
}


def collect_license_matches(spark, texts: list, licenses=None) -> list[tuple]:
    result = scan_licenses(make_documents(spark, texts), licenses)
    return [(row.license_id, row.licenses) for row in collect_by_id(result)]


def test_each_known_text_matches_its_license_id(spark):
    ids, texts = zip(*iter_known_texts())
    assert (
        tuple(license_id for license_id, _ in collect_license_matches(spark, texts))
        == ids
    )


def test_matching_ignores_formatting_but_not_wording(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit, 50), " * ").replace("\n", "\r\n")
    bulleted = bsd.replace("1.", "(a)").replace("2.", "-").replace("holder", "owner")
    # The copyright holders are fictional.
    texts = [
        f"MIT Licence\n\nCopyright (c) 2021 Example Ltd.\n\n{mit.upper()}",
        f"/* © 1999-2004 Nobody\n{commented}\n */",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        f"Copyright 2010 Example Inc. All rights reserved.\n{bulleted}",
        mit.replace("free of charge", "for a fee"),
        "It is not true that this is released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    expected = [("MIT", ["MIT"])] * 3 + [
        ("BSD-3-Clause", ["BSD-3-Clause", ALL_RIGHTS_RESERVED])
    ]
    assert collect_license_matches(spark, texts) == expected + [(None, [])] * 3


def test_detects_license_paragraphs_and_lines_in_long_text(spark):
    text = f"{generate_text(1, 100_000)}\n\n{FULL_TEXTS['GPL-3.0-or-later']}\n \nAvailable under CC-BY 4.0"
    expected = [(None, ["CC-BY-4.0", "GPL-3.0-or-later"])] + [(None, [])] * len(
        EDGE_CASE_TEXTS
    )
    assert collect_license_matches(spark, [text, *EDGE_CASE_TEXTS]) == expected


def test_custom_licenses_with_duplicate_and_empty_texts(spark, tmp_path):
    for name, text in {
        "B": "Use it\nfreely.",
        "A": "USE IT FREELY",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    matches = collect_license_matches(
        spark, ["use it freely!", ""], read_licenses(spark, str(tmp_path))
    )
    assert matches == [("A", ["A", "B"]), (None, [])]


def test_long_licenses_match_on_full_text(spark):
    long_texts = load_long_license_texts()
    ids = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "GPL-3.0-only",
        "LGPL-2.1-only",
        "MPL-2.0",
        "Unlicense",
    ]
    texts = [textwrap.indent(long_texts[license_id], "# ") for license_id in ids]
    texts += [
        long_texts["Apache-2.0"].split("APPENDIX")[0],
        long_texts["MPL-2.0"].replace("not ", ""),
    ]
    assert [license_id for license_id, _ in collect_license_matches(spark, texts)] == [
        *ids,
        "Apache-2.0",
        None,
    ]


def test_report_combines_custom_and_standard_licenses(spark, tmp_path):
    # The custom license is fictional.
    license_dir = tmp_path / "licenses"
    license_dir.mkdir()
    (license_dir / "Own.txt").write_text("Use it freely.")
    docs = make_documents(spark, ["use it freely", FULL_TEXTS["MIT"]])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report = license_report(spark, str(tmp_path), str(license_dir))
    assert [row.license_id for row in collect_by_id(report)] == ["Own", "MIT"]


def test_scan_deduplicates_identical_rows(spark):
    records = [(1, "All rights reserved")] * 2 + [(1, "other"), (None, None)]
    result = scan_licenses(create_df(spark, records, "doc_id long, text string"))
    assert collect_rows(result, "doc_id", "license_id") == [
        (None, None),
        (1, None),
        (1, ALL_RIGHTS_RESERVED),
    ]


def test_report_matches_notices_in_sample_data(spark, sample_dir):
    expected = [
        sorted(
            {
                NOTICES[line]
                for line in (doc["text"] or "").split("\n")
                if line in NOTICES
            }
        )
        for doc in read_sample_rows(sample_dir)
    ]
    assert any(expected)
    assert [
        row.licenses for row in collect_by_id(license_report(spark, sample_dir))
    ] == expected
