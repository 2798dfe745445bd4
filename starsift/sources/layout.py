"""Partitioning and clustering of warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, spark_partition_id, xxhash64

from starsift.functions.dates import period_start

GRAINS = ("day", "month", "year")
# The partition column, and its value for rows with a null date.
PARTITION = "part"
UNDATED = "undated"

DEFAULT_GRAIN = "month"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Layout:
    """A table layout, optionally partitioned by one column's period (``grain``) or hash (``buckets``).

    Files are sorted by the ``cluster`` columns, so filters on them skip most Parquet pages. With a
    ``key``, which must include the partitioning column, appends act as upserts: new rows supersede
    earlier rows with the same key, so an update writes only the changed keys.
    """

    column: str | None = None
    grain: str | None = None
    buckets: int | None = None
    cluster: Sequence[str] = ()
    key: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.column and not self.buckets and self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")
        if self.column and self.key and self.column not in self.key:
            raise ValueError(f"The key must include {self.column}")

    def partition(self) -> Column:
        """Return an expression for a row's partition value, which is never null."""
        if self.buckets:
            return pmod(xxhash64(self.column), lit(self.buckets)).cast("string")
        return coalesce(
            period_start(self.column, self.grain).cast("string"), lit(UNDATED)
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the partition column if the layout is partitioned."""
        return df.withColumn(PARTITION, self.partition()) if self.column else df

    def group(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition value, letting adaptive execution split large partitions.

        Unlike ``gather``, this needs no sampling pass, so the input is evaluated only once.
        """
        return self.mark(df).hint("rebalance", PARTITION) if self.column else df

    def gather(self, df: DataFrame) -> DataFrame:
        """Range-partition rows evenly across tasks by partition value and cluster columns.

        Small partitions share a task and get one file each. A large one spans several tasks,
        even if its rows are identical, and its files hold disjoint ranges. Partitions are
        ordered by hash; otherwise one task would write the long tail of old, sparse periods.
        """
        if not self.column:
            return df
        with_partition = self.mark(df).withColumn("_from", spark_partition_id())
        range_keys = [xxhash64(PARTITION), *self.cluster, "_from"]
        return with_partition.repartitionByRange(*range_keys).drop("_from")


UNPARTITIONED = Layout()


def by_publication_date(grain: str = DEFAULT_GRAIN) -> Layout:
    """Return the review table layout. The review key includes the date, so merges can prune."""
    return Layout("date_published", grain=grain, cluster=("domain", "star_rating"))


def by_merchant(buckets: int, *sort_columns: str) -> Layout:
    """Return the layout for tables that are read or replaced one merchant at a time."""
    return Layout(
        "domain", buckets=buckets, cluster=("domain", *sort_columns), key=("domain",)
    )
