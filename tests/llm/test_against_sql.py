"""Compare reports that have a plain SQL equivalent against DuckDB on sample and edge-case texts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_matches_sql
from wreckon.llm import queries
from wreckon.plain_sql import load_statement

REPORTS = [
    queries.repetition_report,
    queries.contamination_report,
    queries.near_duplicate_report,
]


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_sql(spark, sample_dir, tmp_path, report):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 60),
        generate_text(1, 70),
    ]
    tables = {"documents": ("doc_id", texts), "benchmark": ("item_id", texts[::3])}
    for name, (id_col, text_values) in tables.items():
        table = pa.table({id_col: range(len(text_values)), "text": text_values})
        pq.write_table(table, tmp_path / f"{name}.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        assert_matches_sql(
            report(spark, data_dir), data_dir, load_statement(report.__name__)
        )
