"""Top-N selection, sorting and ranking that avoid shuffling a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from starsift.operators.joins import lookup
from starsift.sources.scratch import materialize

Order = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``position`` column.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows
    for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Key comparison is null-safe."""
    # Put the hash first so the sort compares integers rather than long, similar strings.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*key_cols), *key_cols).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def sort_with_salt(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally, salting the sort key so that many tied rows can span several partitions.

    The salt is the input partition ID. Unlike a random salt, it is deterministic across task
    retries.
    """
    return (
        df.withColumn("_from", spark_partition_id())
        .orderBy(*order_by, "_from")
        .drop("_from")
    )


def add_row_index(df: DataFrame, order_by: Order, index_col: str) -> DataFrame:
    """Add a global 0-based row index in the given order, computed in parallel."""
    return add_row_index_to_sorted(sort_with_salt(df, order_by), index_col)


def add_row_index_to_sorted(df: DataFrame, index_col: str) -> DataFrame:
    """Add a global 0-based row index to a DataFrame that is already range-partitioned and sorted.

    Rows are numbered within each partition, then offset by the row count of preceding partitions.
    A sort samples its partition boundaries, so the input is materialized before it is counted.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    with_ids = materialize(df.withColumns(position_cols))
    # Only one row per shuffle partition is collected and broadcast.
    partition_stats = sorted(
        with_ids.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    start_indices = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=0
    )
    offsets = pa.Table.from_pylist(
        [
            {"_range": partition_id, "_shift": start_index - first_id}
            for (partition_id, first_id, _), start_index in zip(
                partition_stats, start_indices
            )
        ],
        pa.schema({"_range": pa.int32(), "_shift": pa.int64()}),
    )
    with_offsets = with_ids.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    )
    return with_offsets.select(
        *df.columns, (col("_id") + col("_shift")).alias(index_col)
    )


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Rank the distinct values in each group in descending order.

    Returns ``ahead`` (rows with a higher value), ``tied`` (rows with this value) and
    ``group_size``, from which exact ranks and quantiles can be derived. ``bucket`` is a coarse
    bucketing expression that increases with the value. Counts are accumulated within buckets and
    then across buckets, so no window partition holds a whole group.
    """
    bucket_window = Window.partitionBy(*group_cols, "_band")
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("tied"))
        .withColumn("_band", bucket)
    )

    group_window = Window.partitionBy(*group_cols)
    bucket_size = F.sum("tied")
    bucket_offsets = value_counts.groupBy(*group_cols, "_band").agg(
        (
            F.sum(bucket_size).over(group_window.orderBy(desc("_band"))) - bucket_size
        ).alias("_above"),
        F.sum(bucket_size).over(group_window).alias("group_size"),
    )

    ahead_in_bucket = F.sum("tied").over(bucket_window.orderBy(desc(value_col))) - col(
        "tied"
    )
    with_offsets = lookup(
        value_counts.withColumn("_ahead", ahead_in_bucket),
        bucket_offsets,
        [*group_cols, "_band"],
    )
    rows_ahead = col("_above") + col("_ahead")
    return with_offsets.select(
        *group_cols, value_col, rows_ahead.alias("ahead"), "tied", "group_size"
    )
