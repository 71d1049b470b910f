"""Export each crash as a nested JSON document for systems that process whole cases.

The tables are unioned and aggregated rather than joined, which avoids join fan-out. Each document
is a single line and must fit in the writer's and reader's memory. An oversized crash, such as one
with a placeholder ID, is split across several lines, each with a `part` number.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wreckon.operators.counting import union_by_name
from wreckon.operators.joins import distinct_after_join, build_lookup, semi_join
from wreckon.operators.sequences import with_position_and_previous
from wreckon.operators.sieve import deduplicate
from wreckon.schemas import FEED_SCHEMAS, TABLE_SCHEMAS, UNIT_KEY
from wreckon.session import run_concurrently
from wreckon.sources.parquet import read_table, table_path, write_parquet
from wreckon.sources.scratch import materialize, resolve_output_folder

# Target rows per JSON line, about 75 MB at typical row sizes.
ROWS_PER_PART = 250_000

# Target rows per aggregation task, small enough to sort in memory.
_ROWS_PER_TASK = 100_000

_UNIT_TABLES = {
    "units": "unit_rows",
    "primary_person": "person_rows",
    "charges": "charge_rows",
}
_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def build_case_documents(
    tables: Mapping[str, DataFrame], part_rows: int = ROWS_PER_PART
) -> DataFrame:
    """Build one row per `crash_id` with a nullable `crash` struct, `damages` and sorted `entries`.

    Each entry has a `unit_nbr` (nulls first) and arrays of `units`, `primary_person` and `charges`.
    Duplicate rows and rows with a null crash ID are dropped.

    A crash with more than `part_rows` rows is split by row hash into documents of about that size.
    The zero-based `part` column is added only if a crash is split, and is null for unsplit crashes.
    """

    def pack_rows(name: str) -> DataFrame:
        key_cols = [column for column in UNIT_KEY if column in tables[name].columns]
        payload = F.struct(*tables[name].drop(*key_cols).columns).alias(name)
        return tables[name].select(
            *key_cols, F.lit(name in _UNIT_TABLES).alias("is_entry"), payload
        )

    df = union_by_name(map(pack_rows, tables)).dropna(subset="crash_id")
    document_key = ["crash_id"]
    row_hash = F.xxhash64(*df.columns)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, df.count() // _ROWS_PER_TASK + 1)
    oversized_df = _find_oversized_crashes(df, row_hash, part_rows)
    df = deduplicate(df)
    if not oversized_df.isEmpty():
        df = df.join(oversized_df, document_key, "left").withColumn(
            "part", F.pmod(row_hash, "parts")
        )
        document_key = [*document_key, "part"]

    collect_exprs = [F.sort_array(F.collect_list(name)).alias(name) for name in tables]
    entry = F.when(F.col("is_entry"), F.struct("unit_nbr", *_UNIT_TABLES))
    # Both aggregations reuse this partitioning, so they need only one shuffle.
    return (
        df.repartition(num_partitions, *document_key)
        .groupBy(*document_key, "unit_nbr", "is_entry")
        .agg(*collect_exprs)
        .groupBy(*document_key)
        .agg(
            F.get(F.flatten(F.collect_list("crashes")), 0).alias("crash"),
            F.flatten(F.collect_list("damages")).alias("damages"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
    )


def _find_oversized_crashes(
    df: DataFrame, row_hash: Column, part_rows: int
) -> DataFrame:
    """Find crashes that need multiple `parts`, deduplicating only those over `part_rows` rows."""

    def find_multipart_crashes(rows_df: DataFrame) -> DataFrame:
        num_parts = F.ceil(F.count("*") / part_rows).alias("parts")
        return materialize(
            rows_df.groupBy("crash_id").agg(num_parts).filter("parts > 1")
        )

    if (candidates_df := find_multipart_crashes(df)).isEmpty():
        return candidates_df
    hashes_df = df.select("crash_id", row_hash.alias("lot"))
    return find_multipart_crashes(
        distinct_after_join(semi_join(hashes_df, candidates_df, ["crash_id"]))
    )


def describe_entries(documents: DataFrame) -> DataFrame:
    """Return size metrics per entry. A crash with no entries gets one row with `entry_nbr` 0."""
    if "part" not in documents.columns:
        return _compute_entry_sizes(documents)
    part_sizes = materialize(_compute_entry_sizes(documents.filter("part IS NOT NULL")))
    return _compute_entry_sizes(documents.filter("part IS NULL")).unionByName(
        _merge_part_sizes(part_sizes)
    )


def _merge_part_sizes(part_sizes: DataFrame) -> DataFrame:
    """Aggregate per-part size metrics as if each crash were a single document."""
    sum_exprs = [
        F.sum(name).alias(name) for name in [*_UNIT_TABLES.values(), "text_chars"]
    ]
    entry_totals = part_sizes.filter("entry_nbr > 0").groupBy(*UNIT_KEY).agg(*sum_exprs)
    numbered_df = with_position_and_previous(
        entry_totals, ["crash_id"], ["unit_nbr"], ["unit_nbr"]
    )
    numbered_df = numbered_df.withColumn("entry_nbr", F.col("position").cast("int"))
    no_entries_df = (
        part_sizes.filter("entry_nbr = 0").drop("crash_ts", "damage_rows").distinct()
    )
    crash_lookup = build_lookup(
        part_sizes.filter("entry_nbr <= 1"),
        ["crash_id"],
        F.max("crash_ts").alias("crash_ts"),
        F.sum("damage_rows").alias("damage_rows"),
        F.max("entry_nbr").alias("first_nbr"),
    )
    joined_df = union_by_name([numbered_df, no_entries_df]).join(
        crash_lookup, "crash_id"
    )
    return joined_df.filter("entry_nbr >= first_nbr").select(part_sizes.columns)


def _compute_entry_sizes(documents: DataFrame) -> DataFrame:
    def count_chars(name: str) -> Column:
        string_cols = [
            field.name
            for field in TABLE_SCHEMAS[name]
            if field.dataType == StringType()
        ]
        return F.length(
            F.concat_ws("", *[F.col("entry")[name][column] for column in string_cols])
        ).cast("long")

    def count_elements(array_col: Column) -> Column:
        return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")

    return documents.select(
        "*", F.posexplode_outer("entries").alias("index", "entry")
    ).select(
        "crash_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("entry_nbr"),
        "entry.unit_nbr",
        *[
            count_elements(F.col("entry")[name]).alias(count_col)
            for name, count_col in _UNIT_TABLES.items()
        ],
        sum(map(count_chars, _UNIT_TABLES)).alias("text_chars"),
        "crash.crash_ts",
        count_elements(F.col("damages")).alias("damage_rows"),
    )


def crash_document_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    part_rows: int = ROWS_PER_PART,
    compression: str | None = None,
) -> DataFrame:
    """Write one JSON line per crash, quarantine rows with no crash ID, and return size metrics.

    Field names repeat in every row, so a `compression` codec such as 'gzip' saves most of the
    space. By default, files are uncompressed in `output_dir` and gzipped in the scratch directory.
    """
    compression = compression or ("gzip" if output_dir is None else "none")
    tables = {
        name: read_table(spark, data_dir, name) for name in [*FEED_SCHEMAS, "crashes"]
    }
    quarantine_dir = resolve_output_folder(spark, output_dir, "rows_without_crash")

    def quarantine_null_keys(name: str) -> None:
        write_parquet(
            tables[name].filter("crash_id IS NULL").distinct(),
            table_path(quarantine_dir, name),
        )

    run_concurrently(spark, quarantine_null_keys, FEED_SCHEMAS)
    documents = build_case_documents(tables, part_rows)
    path = resolve_output_folder(spark, output_dir, "crash_documents")
    documents.write.options(**_JSON_OPTIONS).json(
        path, mode="overwrite", compression=compression
    )
    return describe_entries(
        spark.read.options(**_JSON_OPTIONS).json(
            path, documents.schema, mode="FAILFAST"
        )
    )
