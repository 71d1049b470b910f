"""Splittable CSV record reader for files of any size, including those with multiline records.

A record ends at LF or CRLF, unless an odd number of quotes precedes the line ending in its file.
Empty lines between records are skipped.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wreckon.functions.csv_lines import is_well_quoted
from wreckon.operators.sieve import split_by_bloom_filter
from wreckon.sources.scratch import materialize, materialize_compressed

# A longer record is assumed to have an unclosed quote and fails the read.
MAX_RECORD_BYTES = 64 * 2**20

_SPLIT_KEY = ["file", "split"]


def read_records(
    spark: SparkSession, path: str, header: bool = True
) -> tuple[list[str], DataFrame]:
    """Return the first line's fields and a DataFrame of data records (`file`, `record`).

    With `header`, the read fails unless all files have the same header, ignoring case. A multiline
    record with malformed quoting also fails the read, since the next record boundary is unknown.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("record"),
    )
    first_row = lines.filter("split = 0").select(_strip_carriage_return()).first()
    first_line = first_row[0] if first_row else ""
    names = next(csv.reader([first_line.replace("\r", " ")]))

    lines = lines.withColumn("place", F.monotonically_increasing_id())
    is_header = F.lit(header) & (_strip_carriage_return() == first_line)
    if _can_parse_by_line(lines, is_header, header):
        records = lines.filter(~is_header)
    else:
        records = _merge_multiline_records(lines, names if header else None)
    return names, records.select(
        "file", _strip_carriage_return().alias("record")
    ).filter("record != ''")


def _strip_carriage_return() -> Column:
    record = F.col("record")
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def _has_odd_quotes() -> Column:
    return (
        F.octet_length("record") - F.octet_length(F.replace("record", F.lit('"')))
    ) % 2 == 1


def _can_parse_by_line(lines: DataFrame, is_header: Column, header: bool) -> bool:
    """Return whether lines can be parsed without regard to their order.

    This requires that no record spans lines and that headers are identifiable by text alone.
    """
    line_id = F.when(F.col("split") == 0, F.col("place"))
    is_parseable = F.count_if(_has_odd_quotes()) == 0
    if header:
        header_is_first = F.min(F.when(is_header, line_id)).eqNullSafe(F.min(line_id))
        is_parseable &= (F.count_if(is_header) == 1) & header_is_first
    return (
        lines.groupBy("file")
        .agg(is_parseable.alias("plain"))
        .filter("NOT plain")
        .isEmpty()
    )


def _merge_multiline_records(lines: DataFrame, names: list[str] | None) -> DataFrame:
    """Merge lines into complete records, without sorting or shuffling single-line records."""
    # Materialize because line IDs are nondeterministic and could change on another scan.
    lines = materialize_compressed(lines)
    line_index = materialize(_index_first_and_partial_lines(lines))
    unmatched, candidates = split_by_bloom_filter(lines, line_index, ["place"])
    joined = candidates.join(line_index, [*_SPLIT_KEY, "place"], "left")
    if names is not None:
        starts_file = F.col("starts_file").eqNullSafe(True)
        unquoted = F.replace(_strip_carriage_return(), F.lit('"'))
        header_matches = F.lower(unquoted) == F.lower(
            F.lit(",".join(names).replace('"', ""))
        )
        error = _raise_file_error("the header differs from that of another file")
        joined = joined.filter(
            F.when(~starts_file, True).when(header_matches, False).otherwise(error)
        )

    single_line = unmatched.union(
        joined.filter("number IS NULL").select(unmatched.columns)
    )
    return single_line.select("file", "record").union(
        _assemble_records(joined.filter("number IS NOT NULL"))
    )


def _index_first_and_partial_lines(lines: DataFrame) -> DataFrame:
    """Index the lines that start a file (`starts_file`) or belong to multiline record `number`."""
    positions = _find_line_blocks(lines).withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    prior_toggles = F.col("before") + F.bit_count(
        F.expr("odd_lines & ~shiftleft(-1L, bit)")
    )
    is_multiline = (prior_toggles % 2 == 1) | (F.getbit("odd_lines", "bit") == 1)
    line_id = F.col("block") * 64 + F.col("bit")
    return positions.select(
        *_SPLIT_KEY,
        line_id.alias("place"),
        line_id.eqNullSafe(F.col("start")).alias("starts_file"),
        F.when(is_multiline, F.shiftright(prior_toggles, 1)).alias("number"),
    ).filter("starts_file OR number IS NOT NULL")


def _find_line_blocks(lines: DataFrame) -> DataFrame:
    """Find the 64-line blocks that contain the `start` of a file or part of a multiline record.

    `odd_lines` is a bitmask of lines with an odd number of quotes, which toggle the quote state.
    `before` counts the toggles preceding the block: a prefix sum within its split, plus the total
    from earlier splits.
    """
    blocks = materialize(
        lines.withColumn("odd", _has_odd_quotes().cast("long"))
        .groupBy(*_SPLIT_KEY, F.shiftright("place", 6).alias("block"))
        .agg(
            F.bit_or(F.expr("shiftleft(odd, int(place % 64))")).alias("odd_lines"),
            F.sum("odd").alias("turns"),
            F.min("place").alias("first"),
        )
    )

    def count_prior_toggles(window: WindowSpec) -> Column:
        return F.sum("turns").over(window) - F.col("turns")

    file_window = Window.partitionBy("file").orderBy("split")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("block")
    splits = blocks.groupBy(*_SPLIT_KEY).agg(F.sum("turns").alias("turns"))
    splits = splits.select(
        *_SPLIT_KEY, count_prior_toggles(file_window).alias("earlier")
    )
    is_first_block = (F.col("split") == 0) & (F.row_number().over(split_window) == 1)
    return (
        blocks.join(splits, _SPLIT_KEY)
        .withColumn("before", F.col("earlier") + count_prior_toggles(split_window))
        .withColumn("start", F.when(is_first_block, F.col("first")))
        .filter("turns > 0 OR before % 2 = 1 OR start IS NOT NULL")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines into one record per file and `number`, checking size before collecting."""
    size = F.sum(F.octet_length("record") + 1).over(
        Window.partitionBy("file", "number")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "record")))
    quote_error = _raise_file_error("a quote is not closed")
    return (
        lines.withColumn("size", size)
        .filter(F.when(F.col("size") <= MAX_RECORD_BYTES, True).otherwise(quote_error))
        .groupBy("file", "number")
        .agg(F.array_join(sorted_lines["record"], "\n").alias("record"))
        .withColumn("content", _strip_carriage_return())
        .select(
            "file",
            F.when(is_well_quoted("content"), F.col("record")).otherwise(quote_error),
        )
    )


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat("file", F.lit(f": {message}")))
