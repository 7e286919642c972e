"""Spark sessions and the settings that the jobs depend on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Split skewed join partitions at a lower threshold, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Decimal and window operations are expensive per byte, so let even small shuffles use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Sales data expands to about ten times its compressed size in memory, so use smaller partitions than the default.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # By default Spark starts one task per listed file or folder, which costs far more than the listing itself.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Rows may hold entire documents, so cap the byte size of Arrow batches sent to Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # The streams accept arbitrarily late receipts, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply `DEFAULT_SETTINGS` to the session without overriding explicitly set values."""
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def default_for_now(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session config value for the duration of the block, unless it is already set."""
    was_unset = spark.conf.get(name, None) is None
    if was_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if `local_cores` is given, otherwise on the master set by `spark-submit`."""
    builder = (
        SparkSession.builder.appName("tillwise")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Without this, Spark reports only average block sizes above 2,000 partitions and cannot detect skew.
        .config("spark.shuffle.accurateBlockSkewedFactor", "5")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return apply_defaults(builder.config(map=dict(settings or {})).getOrCreate())
