"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One  two\tTHREE",
    "naïve Ünïcode 東京 🙂 é İ ß x   \x85 \x1c \x00 end",
    "line\n\nline\nline \n \n \nline\r\n",
    "#*$%&|<> ### ...",
    "a" * 3000,
    "ab " * 700,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha ne vo pli gar"
) -> str:
    """Generate lines of random words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        + rng.choice(" " * 14 + "\n")
        for _ in range(n_words)
    ).strip()


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts, using each text's index as its `doc_id`."""
    return create_df(spark, enumerate(texts), "doc_id long, text string").repartition(3)


def collect_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
