"""The crash report ETL job: reads four CSV inputs and writes eight CSV output folders.

The inputs are parsed once. All results are computed before any output is written, and each
output folder is then fully overwritten. To recover from a failure, rerun the job.
"""

import logging
import time
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.aggregates import sum_where
from wreckon.jobs.config import INPUT_KEYS, OUTPUT_KEYS, QUARANTINE_KEY, ReportConfig
from wreckon.operators.counting import (
    count_distinct_by,
    count_distinct_ids,
    union_by_name,
)
from wreckon.operators.sieve import count_copies
from wreckon.plans.report.layout import (
    HEADLINE_ANALYSES,
    SHEETS,
    analyze,
    get_input_tables,
)
from wreckon.schemas import FEED_SCHEMAS, TABLE_SCHEMAS, UNIT_KEY
from wreckon.session import run_concurrently
from wreckon.sources.csv import REJECT, UNREADABLE, reject_message, parse_csv
from wreckon.sources.parquet import table_path, write_parquet
from wreckon.sources.paths import require_path
from wreckon.sources.scratch import materialize, materialize_compressed

log = logging.getLogger(__name__)

_COPIES_COLUMN = "_copies"
_METRIC_COLUMNS = (
    "rows_read",
    "wrong_field_rows",
    "bad_id_rows",
    "bad_ids",
    "other_bad_rows",
    "rows_kept",
    "repeated_rows",
    "crashes",
    "text_chars",
    "partly_read_rows",
)


@dataclass(frozen=True)
class Extract:
    """The inputs by table name. `parsed` holds every record, valid or rejected.

    Only `parsed` is materialized. `counted` derives its distinct records with occurrence counts.
    """

    parsed: Mapping[str, DataFrame]
    counted: Mapping[str, DataFrame]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The typed, deduplicated tables without rejected records."""
        return {
            name: _filter_valid_rows(records) for name, records in self.counted.items()
        }

    def account(self) -> DataFrame:
        """Compute per-table metrics for reconciliation with the source.

        `rows_read` is the sum of `rows_kept`, `repeated_rows` and the three reject categories:
        `wrong_field_rows`, `bad_id_rows` (with `bad_ids` distinct values) and `other_bad_rows`.
        `crashes`, `text_chars` and `partly_read_rows` describe the rows kept.
        """
        reason = F.col(REJECT)["reason"]
        is_valid = reason.isNull()

        def compute_totals(records: DataFrame) -> DataFrame:
            dtypes = _filter_valid_rows(records).dtypes
            string_columns = [
                f"`{column}`" for column, dtype in dtypes if dtype == "string"
            ]
            return records.agg(
                F.sum(_COPIES_COLUMN).alias("rows_read"),
                sum_where(_COPIES_COLUMN, reason == "field_count").alias(
                    "wrong_field_rows"
                ),
                sum_where(_COPIES_COLUMN, reason == "crash_id").alias("bad_id_rows"),
                sum_where(
                    _COPIES_COLUMN, ~reason.isin("field_count", "crash_id")
                ).alias("other_bad_rows"),
                F.count_if(is_valid).alias("rows_kept"),
                (sum_where(_COPIES_COLUMN, is_valid) - F.count_if(is_valid)).alias(
                    "repeated_rows"
                ),
                F.sum(F.length(F.concat_ws("", *string_columns))).alias("text_chars"),
                F.count(UNREADABLE).alias("partly_read_rows"),
            )

        def compute_table_metrics(name: str) -> DataFrame:
            # Duplicates don't affect distinct counts, so each scans just one materialized column.
            parsed = self.parsed[name]
            bad_ids = parsed.filter(reason == "crash_id").select(f"{REJECT}.value")
            metric_dfs = [
                compute_totals(self.counted[name]),
                count_distinct_by(bad_ids, [], ["value"], "bad_ids"),
                count_distinct_ids(parsed, "crash_id", "crashes"),
            ]
            agg_exprs = [F.max(metric).alias(metric) for metric in _METRIC_COLUMNS]
            return union_by_name(metric_dfs).agg(
                F.lit(name).alias("table_name"), *agg_exprs
            )

        return union_by_name(map(compute_table_metrics, self.counted)).fillna(0)


def _filter_valid_rows(counted: DataFrame) -> DataFrame:
    return counted.filter(F.col(REJECT)["reason"].isNull()).drop(
        REJECT, UNREADABLE, _COPIES_COLUMN
    )


def extract(
    spark: SparkSession,
    config: ReportConfig,
    data_dir: str | None = None,
    names: Collection[str] = FEED_SCHEMAS,
) -> Extract:
    """Parse and deduplicate the inputs in `names`. If `data_dir` is set, overwrite its tables.

    A record is rejected for invalid quoting, a wrong field count or an invalid key. Each input's
    rejects overwrite its Parquet table in the quarantine folder: `file`, `reason`, the offending
    `value`, the raw `record` and its `copies`. Without that folder, any reject fails the job.

    Unparseable non-key numbers and timestamps, such as an age of 'NA', become null. Deduplication
    still compares their raw text, as well as any columns that the report doesn't need.
    """
    folders = {"table": data_dir, QUARANTINE_KEY: config.quarantine}
    output_dirs = {
        kind: folder for kind, folder in folders.items() if folder is not None
    }
    targets = {
        f"{kind} {name}": table_path(output_dirs[kind], name)
        for kind in output_dirs
        for name in names
    }
    config.check_paths(spark, targets)

    def load_table(name: str) -> tuple[DataFrame, DataFrame]:
        non_key_columns = set(TABLE_SCHEMAS[name].names) - set(UNIT_KEY)
        records = parse_csv(
            spark, config.inputs[name], TABLE_SCHEMAS[name], lenient=non_key_columns
        )
        missing = [
            column.upper()
            for column in FEED_SCHEMAS[name].names
            if column not in records.columns
        ]
        if missing:
            raise ValueError(
                f"{INPUT_KEYS[name]}: the header lacks {', '.join(missing)}"
            )
        parsed = materialize_compressed(records)
        counted = count_copies(parsed, _COPIES_COLUMN)
        _quarantine_rejects(
            counted.filter(F.col(REJECT)["reason"].isNotNull()), name, config.quarantine
        )
        return parsed, counted

    loaded = run_concurrently(spark, load_table, names)
    extracted = Extract(
        parsed={name: parsed for name, (parsed, _) in loaded.items()},
        counted={name: counted for name, (_, counted) in loaded.items()},
    )
    if data_dir is not None:
        tables = extracted.tables
        run_concurrently(
            spark,
            lambda name: write_parquet(tables[name], targets[f"table {name}"]),
            names,
        )
    return extracted


def _quarantine_rejects(
    invalid_rows: DataFrame, name: str, quarantine_dir: str | None
) -> None:
    example = invalid_rows.select(reject_message()).first()
    if quarantine_dir is not None:
        rejects = invalid_rows.select(
            f"{REJECT}.*", F.col(_COPIES_COLUMN).alias("copies")
        )
        quarantined = write_parquet(rejects, table_path(quarantine_dir, name))
        if example:
            (count,) = quarantined.agg(F.sum("copies")).first()
            log.warning(
                "%d records of %s were set aside, such as %s", count, name, example[0]
            )
    elif example:
        raise ValueError(
            f"{example[0]}; give a {QUARANTINE_KEY} to set such records aside"
        )


def transform(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    analyses: Collection[int] = SHEETS,
) -> dict[int, DataFrame]:
    """Compute the selected `analyses` from already deduplicated input tables."""
    plans = analyze(tables, analyses, has_repeats=False, stored=True)
    return run_concurrently(spark, lambda number: materialize(plans[number]), plans)


def load(
    spark: SparkSession,
    results: Mapping[int, DataFrame],
    output_paths: Mapping[int, str],
    files_per_output: int | None = None,
) -> None:
    """Overwrite each output folder with the matching analysis result, as CSV with a header."""
    for number, path in output_paths.items():
        require_path(path, OUTPUT_KEYS[number])
        if results.get(number) is None:
            raise ValueError(f"there is no result to write to {OUTPUT_KEYS[number]}")

    def write_result(number: int) -> None:
        SHEETS[number].write(results[number], output_paths[number], files_per_output)
        log.info("wrote analysis %d to %s", number, output_paths[number])

    run_concurrently(spark, write_result, output_paths)


def run(spark: SparkSession, config: ReportConfig) -> dict[int, DataFrame]:
    """Run the extract, transform and load stages and return the results by analysis number."""
    with _timed_stage("extract"):
        full_tables = extract(
            spark, config, names=get_input_tables(config.outputs)
        ).tables
        # The analyses scan each table several times, so materialize just the columns they need.
        tables = run_concurrently(
            spark,
            lambda name: materialize_compressed(
                full_tables[name].select(FEED_SCHEMAS[name].names)
            ),
            full_tables,
        )
    with _timed_stage("transform"):
        results = transform(spark, tables, config.outputs)
        for number in sorted(results.keys() & HEADLINE_ANALYSES):
            log.info("%s: %d", SHEETS[number].name, results[number].count())
    with _timed_stage("load"):
        load(spark, results, config.outputs, config.files_per_output)
    return results


@contextmanager
def _timed_stage(name: str) -> Iterator[None]:
    log.info("%s started", name)
    start = time.monotonic()
    yield
    log.info("%s finished in %.1f s", name, time.monotonic() - start)
