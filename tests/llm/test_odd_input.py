"""Test every document operator with empty input, nulls, duplicate rows and column name conflicts."""

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import create_df
from wreckon.llm.decontamination import decontaminate
from wreckon.llm.language import fit_language_identifier, identify_languages
from wreckon.llm.licenses import scan_licenses
from wreckon.llm.mixing import mix_sources, compute_temperature_weights
from wreckon.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wreckon.llm.passages import remove_repeated_passages
from wreckon.llm.pii import detect_pii, fit_tagger
from wreckon.llm.pii_examples import generate_synthetic_examples
from wreckon.llm.repetition import judge_repetition
from wreckon.llm.tagger_training import TrainingConfig
from wreckon.llm.token_counts import count_tokens
from wreckon.session import run_concurrently

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
RECORDS = [(i, text, "aa", "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
RECORDS += [(None, None, None, None), *[(20, generate_text(1, 90), None, None)] * 2]
RECORDS += [(None, generate_text(2, 90), "bb", "web")]
INTERNAL_COLUMNS = """row_id row_hash document start end node digest component first count size rank slice
    part lines at spare name draw number block use latest row n_scored a.b""".split()


def make_benchmark(docs):
    return create_df(
        docs.sparkSession, [(1, "one two"), (2, "line")], "item_id long, text string"
    )


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


OPERATORS = {
    "repetition": judge_repetition,
    "passages": remove_repeated_passages,
    "decontamination": lambda docs: decontaminate(
        docs, make_benchmark(docs), block_bytes=1
    ),
    "pii": lambda docs: detect_pii(
        docs,
        fit_tagger(generate_synthetic_examples(docs, 50), plan=TrainingConfig(steps=3)),
    ),
    "near_groups": near_duplicate_groups,
    "near_dedup": drop_near_duplicates,
    "licenses": scan_licenses,
    "language": lambda docs: identify_languages(
        docs, fit_language_identifier(docs)
    ).drop("cross_entropy", "score"),
    "mixing": lambda docs: mix_sources(docs, compute_temperature_weights(docs)),
    "tokens": lambda docs: count_tokens(docs, tokenizer_file()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_conflicting_columns(spark, name):
    operator = OPERATORS[name]
    docs = create_df(spark, RECORDS, DOCUMENT_SCHEMA)
    empty_df = operator(create_df(spark, [], DOCUMENT_SCHEMA))
    assert empty_df.isEmpty()
    conflicting_cols = [
        column
        for column in (*empty_df.columns, *INTERNAL_COLUMNS)
        if column not in docs.columns
    ]
    inputs = [
        docs,
        docs.withColumns(
            dict.fromkeys(conflicting_cols, F.create_map(F.lit(1), F.lit("x")))
        ),
    ]

    def run_operator(index: int) -> list[str]:
        return sorted(
            map(repr, operator(inputs[index]).select(empty_df.columns).collect())
        )

    expected, actual = run_concurrently(spark, run_operator, range(2)).values()
    assert expected and expected == actual
