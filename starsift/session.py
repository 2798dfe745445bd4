"""Spark session creation and default configuration."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has statistics, so date filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs run many similar plans; these two settings reduce codegen and plan-building overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session, or reuse the one configured by ``spark-submit``."""
    conf = {**_SESSION_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("starsift").config(map=conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's runtime defaults without overriding explicit session settings."""
    # External JSON may contain duplicate keys; the last value is used.
    set_if_unset(spark, "spark.sql.variant.allowDuplicateKeys", "true")
    if is_local_mode(spark):
        # Spark's defaults would launch hundreds of near-empty tasks.
        for key in _SHUFFLE_PARTITIONS, _LISTING_PARALLELISM_KEY:
            set_if_unset(spark, key, str(spark.sparkContext.defaultParallelism))


def configure_rocksdb_state_store(spark: SparkSession) -> None:
    """Default to RocksDB so that state that grows with the merchant count stays off-heap."""
    for key, value in _STATE_STORE_SETTINGS.items():
        set_if_unset(spark, key, value)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, a proxy for the data volume the session is tuned for."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a runtime config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
