"""Spark column expressions for arrays of zero-based, half-open (`start`, `end`) spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _bind_values(func: Callable[[Column], Column], **values: Column) -> Column:
    """Apply `func` to a struct of `values`, evaluating them once per row, not per array element."""
    bindings = F.struct(*(value.alias(name) for name, value in values.items()))
    return F.transform(F.array(bindings), func)[0]


def coalesce_spans(spans: Column) -> Column:
    """Return `spans`, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    return _bind_values(
        merge, starts=F.sort_array(spans["start"]), ends=F.sort_array(spans["end"])
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def contents(data: Column, spans: Column) -> Column:
    """Extract the bytes of `data` in each span, reading large values once rather than per span."""

    def extract_slices(row: Column) -> Column:
        substr = row["data"].substr
        return F.transform(
            row["spans"], lambda s: substr(s["start"] + 1, s["end"] - s["start"])
        )

    return _bind_values(extract_slices, data=data, spans=spans)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in `spans` from `data`. The spans must already be merged."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data).cast("long"))
    gaps = contents(data, F.arrays_zip(starts, ends).cast(SPANS_TYPE))
    remaining_bytes = F.array_join(gaps.cast("array<string>"), "").cast("binary")
    return F.when(F.size(spans) > 0, remaining_bytes).otherwise(data)
