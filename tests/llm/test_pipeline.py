import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from wreckon.llm.documents import read_text_table
from wreckon.sources.scratch import materialize

QUESTION = generate_text(500, 25)
# The email address is synthetic.
INJECTED_TEXTS = {
    100: generate_text(1, 100) + " tail",
    101: f"{generate_text(101, 60)} {QUESTION} {generate_text(102, 60)}",
    102: QUESTION,
    103: f"{generate_text(103, 40)} kalo@example.org {generate_text(104, 40)}",
    104: generate_text(105, 60_000),
    None: generate_text(106, 50),
}


def write_corpus(output_dir, records: list) -> str:
    """Write the benchmark and documents, adding document columns that conflict with stage outputs."""
    column_types = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    column_types |= {
        "n_chars": "int64",
        "kept": "string",
        "n_words": "string",
        "masked_text": "string",
    }
    rows = [
        dict(
            zip(
                column_types,
                (i, text, None, source, len(text or ""), "own", "own", "own"),
            )
        )
        for i, text, source in records
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(column_types)),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), output_dir / "benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {i: generate_text(i, 100) for i in range(1, 40)}
    texts = clean_texts | INJECTED_TEXTS | dict(enumerate(EDGE_CASE_TEXTS, 200))
    records = [
        (i, text, "web" if i in clean_texts else None) for i, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, [*records, records[1]])

    docs = read_text_table(spark, data_dir)
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        outputs[name] = docs.collect()
        assert (
            docs.dtypes[: len(input_dtypes) if name == "mixing" else None]
            == input_dtypes
        )
        assert all(
            row.n_chars == len(row.text) and row[5:8] == ("own",) * 3
            for row in outputs[name]
        )

    def get_stage_texts(name: str) -> dict:
        return {row.doc_id: row.text for row in outputs[name]}

    expected = clean_texts | INJECTED_TEXTS
    assert get_stage_texts("quality_rules") == expected
    del expected[100]
    assert get_stage_texts("near_dedup") == expected and len(
        outputs["near_dedup"]
    ) == len(expected)
    del expected[102]
    expected[101] = expected[101].replace(QUESTION, "")
    assert get_stage_texts("decontamination") == expected
    expected[103] = expected[103].replace("kalo@example.org", "[EMAIL]")
    assert get_stage_texts("pii") == expected
    assert sorted(row.position for row in outputs["mixing"]) == list(range(44))
    assert sum(row.source == "web" for row in outputs["mixing"]) == pytest.approx(
        44 * 0.757, abs=4
    )


def test_empty_corpus_returns_empty_stream(spark, tmp_path):
    stream = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert stream.isEmpty() and stream.columns[-3:] == ["epoch", "slot", "position"]
