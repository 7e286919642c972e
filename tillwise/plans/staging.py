"""Intermediate results, written as Parquet to the shared folder named by `spark.checkpoint.dir`.

A staged result outlives any executor, is read back one column at a time, and has a measured size,
so Spark broadcasts it only when it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwise.filesystem import Folder, TempFolder
from tillwise.session import default_for_now

# Compression codec for staged and stored tables.
CODEC = "zstd"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TempFolder] = {}
_scoped_folder: ContextVar[TempFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_scoped_caches: ContextVar[list[DataFrame] | None] = ContextVar(
    "scoped_caches", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def get_application_folder(spark: SparkSession) -> TempFolder:
    """Return this application's temporary folder within the shared folder."""
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TempFolder(spark, cache_key[1])
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, cleaned up when the staging scope or the application ends."""
    folder = _scoped_folder.get() or get_application_folder(spark)
    return folder.path(f"{label}-{uuid4().hex[:12]}")


def get_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return a job's output folder. Without a path, output is temporary and does not outlive the application."""
    return Folder(spark, path or new_scratch_path(spark, "output"))


def stage(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Eagerly materialise `df` as Parquet and read it back to truncate its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, partitionBy=partition_by, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)


def cache_in_scope(df: DataFrame) -> DataFrame:
    """Eagerly cache `df` until the current `staging_scope` ends, without writing a table.

    Intended for data that a single scan of a stored table can recompute, so recovering from executor loss is cheap.
    Falls back to staging outside a scope.
    """
    if (cached_dfs := _scoped_caches.get()) is None:
        return stage(df, "held")
    cached_dfs.append(df)
    df.persist().count()
    # Return a new plan, since the plan of `df` may have been optimised before the cached size was known.
    return df.select("*")


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up data staged or cached in the block, so it does not accumulate in long-running streams."""
    folder = TempFolder(spark, get_shared_folder(spark))
    cached_dfs = []
    folder_token = _scoped_folder.set(folder)
    caches_token = _scoped_caches.set(cached_dfs)
    try:
        yield
    finally:
        _scoped_folder.reset(folder_token)
        _scoped_caches.reset(caches_token)
        for df in cached_dfs:
            df.unpersist()
        folder.discard()


def stage_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `compute` and clean up its intermediate staged tables and shuffle files."""
    path = new_scratch_path(spark, label)
    with staging_scope(spark), default_for_now(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df = compute()
        df.write.parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)
