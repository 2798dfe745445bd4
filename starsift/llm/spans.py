"""Text spans, represented as arrays of zero-based, half-open ``(start, end)`` intervals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from starsift.llm.arrays import list_array
from starsift.llm.tasks import batch_udf

SPANS = "array<struct<start: bigint, end: bigint>>"


def span_lists(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group spans into ``num_rows`` Arrow lists by ``row_indices``, which must be sorted."""
    fields = [pa.array(positions, pa.int64()) for positions in (starts, ends)]
    spans = pa.StructArray.from_arrays(fields, ["start", "end"])
    return list_array(spans, np.searchsorted(row_indices, np.arange(num_rows + 1)))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in sorted order."""

    def merge_sorted(endpoints: Column) -> Column:
        # With starts and ends sorted independently, a start past the previous end marks a gap.
        starts = endpoints["start"]
        ends = endpoints["end"]
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    # Pass the sorted arrays as a lambda argument so the sorts run once, not once per element.
    sorted_endpoints = struct(
        *(sort_array(spans[name]).alias(name) for name in ("start", "end"))
    )
    return transform(array(sorted_endpoints), merge_sorted)[0]


def total_length(spans: Column) -> Column:
    """Return the total length covered by the spans, assuming they don't overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def remove_byte_spans(spark: SparkSession, data: Column, spans: Column) -> Column:
    """Remove the merged spans from ``data`` and concatenate the remaining bytes."""
    return _remove_spans(spark, data, spans, b"".join, "binary")


def remove_text_spans(spark: SparkSession, text: Column, spans: Column) -> Column:
    """Remove the merged byte spans from ``text``, including any partially covered characters."""

    def decode_and_join(parts: list[bytes]) -> str:
        return "".join(part.decode(errors="ignore") for part in parts)

    return _remove_spans(spark, text, spans, decode_and_join, "string")


def _remove_spans(
    spark: SparkSession, value: Column, spans: Column, join_parts, return_type: str
) -> Column:
    def remove_from_row(data: bytes | None, row_spans: list[dict]):
        if data is None:
            return None
        starts = [0, *(span["end"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(data)]
        return join_parts([data[start:end] for start, end in zip(starts, ends)])

    def remove_from_batch(values: pa.Array, batch_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_row, values.to_pylist(), batch_spans.to_pylist()),
            return_type,
        )

    # Only values with spans are sent to the Python UDF; the rest stay in the JVM.
    udf_input = when(size(spans) > 0, value.cast("binary"))
    return coalesce(
        batch_udf(spark, remove_from_batch, return_type)(udf_input, spans), value
    )
