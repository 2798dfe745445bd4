"""Join helpers for skewed keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from starsift.session import get_shuffle_partitions
from starsift.sources.scratch import materialize

# The minimum support that DataFrame.freqItems accepts.
_MIN_HOT_KEY_SHARE = 1e-4
# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4


def lookup(
    rows: DataFrame,
    per_key: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing hot keys to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle and nothing downstream relies on their partitioning. An input just aggregated by
    the join key would reuse its partitioning, leaving the hot key in a single task. Adding the
    key's hash to the join condition forces a separate shuffle of each input. Spark still decides
    whether ``per_key`` is small enough to broadcast instead.
    """
    types = _common_key_types(rows, per_key, key)
    hashes_match = _hash_join_key(key, types) == _hash_join_key(
        _right_key_names(key), types
    )
    return join_on(rows, per_key, key, how, nulls_match, hashes_match)


def join_on(
    rows: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    *extra_conditions: Column,
) -> DataFrame:
    """Join on a key, optionally with null-safe equality. Use when neither side is skewed."""
    right_keys = _right_key_names(key)
    key_conditions = [
        col(left).eqNullSafe(col(right)) if nulls_match else col(left) == col(right)
        for left, right in zip(key, right_keys)
    ]
    renamed = right_df.withColumnsRenamed(dict(zip(key, right_keys)))
    return rows.join(renamed, [*extra_conditions, *key_conditions], how).drop(
        *right_keys
    )


def salted_lookup(
    rows: DataFrame,
    per_key: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run ``lookup`` on raw table rows, which may be wide or duplicated, salting any hot keys.

    Shuffling these rows dominates the cost, so unless ``per_key`` is already estimated to fit in a
    broadcast, it is materialized to get its actual size. If it is still too large, a scan of the
    key columns finds the keys that would fill a shuffle partition on their own, and their rows are
    salted by source partition ID. AQE alone underestimates skew from duplicates, because it
    measures bytes and duplicates compress to almost nothing.
    """
    if not fits_broadcast(per_key):
        per_key = materialize(per_key)
    if fits_broadcast(per_key):
        return lookup(rows, per_key, key, how, nulls_match)

    num_salts = _salt_count(
        rows, _hash_join_key(key, _common_key_types(rows, per_key, key))
    )
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = per_key.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return lookup(salted, replicated, [*key, "_salt"], how, nulls_match).drop("_salt")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _right_key_names(key: Sequence[str]) -> list[str]:
    return [f"_other_{name}" for name in key]


def _salt_count(rows: DataFrame, key_hash: Column) -> Column:
    """Return the number of salts for each row's key: scaled by frequency if hot, otherwise 1."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hashes = rows.select(key_hash.alias("hash"))
    # Collects at most one value per shuffle partition. Exact counts rule out false positives.
    candidates = hashes.freqItems(
        ["hash"], max(1 / num_partitions, _MIN_HOT_KEY_SHARE)
    ).first()[0]
    candidate_hash = when(col("hash").isin(candidates), col("hash"))
    counts = dict(hashes.groupBy(candidate_hash).count().collect())
    total = sum(counts.values())

    hashes_by_salt_count = defaultdict(list)
    for value in candidates:
        if partitions_filled := counts[value] * num_partitions // total:
            hashes_by_salt_count[
                _SALTS_PER_PARTITION << partitions_filled.bit_length()
            ].append(value)
    cases = (
        when(key_hash.isin(values), count)
        for count, values in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))


def _common_key_types(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str]
) -> list[DataType]:
    """Return the common join key types, since equal values of different types hash differently."""
    return [
        field.dataType for field in rows.select(*key).union(per_key.select(*key)).schema
    ]


def _hash_join_key(names: Sequence[str], types: Sequence[DataType]) -> Column:
    return xxhash64(
        *(col(name).cast(data_type) for name, data_type in zip(names, types))
    )
