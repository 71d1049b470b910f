"""Build a training stream from raw documents using five `wreckon.llm` stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns, including any extra ones, and update `n_chars` when
they modify the text. Nulls in other columns pass through, and empty input produces empty
output.

    python corpus_pipeline.py --data tables --output stream
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.llm.decontamination import decontaminate
from wreckon.llm.documents import read_text_table
from wreckon.llm.mixing import mix_sources, compute_temperature_weights
from wreckon.llm.near_duplicates import drop_near_duplicates
from wreckon.llm.pii import detect_pii
from wreckon.llm.repetition import judge_repetition
from wreckon.session import start_session
from wreckon.sources.scratch import materialize


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the repetition rules, including null, empty and very short texts."""
    return _unpack_columns(judge_repetition(_pack_columns(docs)).filter("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the `benchmark` table and drop fully contaminated documents."""
    decontaminated_df = decontaminate(
        _pack_columns(docs), read_text_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(
        decontaminated_df.filter("n_hit = 0 OR n_hit < n_words"), docs, "clean_text"
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, keeping every document. Null text stays null."""
    return _unpack_columns(detect_pii(_pack_columns(docs)), docs, "masked_text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same document count, weighting each source by the square root of its size.

    Large sources are downsampled and small ones upsampled. Adds `epoch`, `slot` and `position`.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("quality_rules", drop_repetitive),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_text_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so operator outputs cannot overwrite them."""
    passthrough_cols = [
        docs[_quote_identifier(name)] for name in docs.columns if name != "text"
    ]
    return docs.select("text", F.struct(*passthrough_cols).alias("others"))


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Restore the columns of `docs`, taking the document text from `text_col`."""
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col(text_col)
    }
    if "n_chars" in columns:
        is_unchanged = F.col(text_col).eqNullSafe(F.col("text"))
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length(text_col)
        )
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def main() -> None:
    """Run the pipeline and write the stream to a new directory as Parquet, sorted by position."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the stream")
    args = parser.parse_args()
    with start_session("wreckon-corpus") as spark:
        run(spark, args.data).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
