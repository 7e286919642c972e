"""Read and write a table's Parquet files according to its layout."""

from __future__ import annotations

from hashlib import sha256
from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.filesystem import Folder
from tillwise.plans.skew import create_key_sample
from tillwise.plans.staging import CODEC
from tillwise.plans.statistics import KeyCounts
from tillwise.sources.layouts import Layout
from tillwise.sources.named_tables import quote_literal

_DRAWN, _BUCKET = "_drawn", "_bucket"

_catalog_lock = Lock()


class RetainedRows(NamedTuple):
    """Existing rows to rewrite: `scattered` rows were shuffled by a join; `in_place` rows keep their partitioning."""

    scattered: DataFrame
    in_place: DataFrame | None = None


def write_files(
    rows: DataFrame,
    path: str,
    layout: Layout,
    kept: RetainedRows | None = None,
    previous_counts: KeyCounts | None = None,
    in_full_tasks: bool = False,
) -> tuple[int, KeyCounts]:
    """Write new `rows` and retained rows (`kept`) to a new directory; return the row count and the table's key counts.

    Key counts for the new rows are collected during the write and added to `previous_counts`. If `in_full_tasks` is
    set, the input is already evenly partitioned and is written without a shuffle, unless the layout is bucketed.
    """
    sample = create_key_sample(rows.sparkSession, layout.weighed)
    observation = Observation()
    rows = rows.withColumn(_DRAWN, sample.draw)
    if kept is not None:
        rows = rows.unionByName(kept.scattered.withColumn(_DRAWN, lit(False)))
    if layout.buckets or not in_full_tasks:
        rows = _gathered(rows, layout)
    if kept is not None and kept.in_place is not None:
        rows = rows.unionByName(kept.in_place.withColumn(_DRAWN, lit(False)))
    if layout.key and not layout.buckets:
        rows = rows.sortWithinPartitions(*layout.partitions, layout.key)
    metrics = [count(lit(1)).alias("written"), *sample.aggregates(col(_DRAWN))]
    writer = (
        rows.observe(observation, *metrics)
        .drop(_DRAWN)
        .write.partitionBy(layout.partitions)
    )
    writer = writer.options(
        compression=CODEC,
        **(_bloom_filter_options(layout.key) if layout.is_unique else {}),
    )
    if layout.buckets:
        # Spark only supports bucketing with saveAsTable. The table is external, so dropping it keeps its files.
        name = f"default.tillwise_draft_{uuid4().hex}"
        writer.bucketBy(layout.buckets, layout.key).sortBy(layout.key).saveAsTable(
            name, "parquet", path=path
        )
        rows.sparkSession.sql(f"DROP TABLE {name}")
    else:
        writer.parquet(path)
    observed_metrics = observation.get
    counts = sample.counts(observed_metrics)
    return observed_metrics["written"], (
        previous_counts.plus(counts, sample.capacity) if previous_counts else counts
    )


def read_table_files(
    spark: SparkSession, path: str, schema: StructType, layout: Layout
) -> DataFrame:
    """Read the Parquet files at `path`, including the partition column."""
    return spark.read.schema(_add_partition_fields(schema, layout)).parquet(path)


def read_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, layout: Layout, version: str
) -> DataFrame:
    """Read the files at `path` through an external table, since Spark only gets bucketing metadata from the catalog."""
    location = Folder(spark, path).qualified()
    name = f"default.tillwise_buckets_{sha256(location.encode()).hexdigest()[:24]}"
    with _catalog_lock:
        if (
            not spark.catalog.tableExists(name)
            or spark.catalog.getTable(name).description != version
        ):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(
                f"CREATE TABLE {name} ({_add_partition_fields(schema, layout).toNullable().toDDL()}) USING parquet "
                f"PARTITIONED BY ({layout.partition}) CLUSTERED BY ({layout.key}) INTO {layout.buckets} BUCKETS "
                f"LOCATION {quote_literal(location)}"
            )
            spark.catalog.recoverPartitions(name)
            spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
            spark.sql(f"COMMENT ON TABLE {name} IS {quote_literal(version)}")
        spark.catalog.refreshTable(name)
        return spark.table(name)


def _gathered(rows: DataFrame, layout: Layout) -> DataFrame:
    """Colocate rows by output file. Rebalancing splits a large month, or a bucket with a hot key, across tasks."""
    if layout.buckets:
        bucketed_df = rows.withColumn(
            _BUCKET, pmod(F.hash(layout.key), lit(layout.buckets))
        )
        return bucketed_df.hint("rebalance", *layout.partitions, _BUCKET).drop(_BUCKET)
    return rows.hint("rebalance", layout.partition) if layout.partition else rows


def _bloom_filter_options(key: str) -> dict[str, object]:
    """Size row groups so a 1 MB Bloom filter can rule out 1,000 IDs at once; smaller row groups get smaller filters."""
    return {
        "parquet.block.row.count.limit": 200_000,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": "0.00001",
        f"parquet.bloom.filter.candidates.number#{key}": 8,
    }


def _add_partition_fields(schema: StructType, layout: Layout) -> StructType:
    return StructType(
        [*schema, *(StructField(name, StringType()) for name in layout.partitions)]
    )
