"""Incremental file ingestion into a warehouse's `import_lines` table. Each file version is ingested once.

A delivery is identified by its path, size and modification time. A file overwritten in place therefore counts as a
new version even if its content is the same, and an unchanged file is never reopened.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    regexp_extract,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from tillwise.filesystem import Folder
from tillwise.plans.frames import anti_join, with_fixed_splits
from tillwise.plans.ordered import with_global_row_number
from tillwise.plans.staging import stage, stage_and_clean_up
from tillwise.plans.statistics import TableStats, with_stats
from tillwise.schema import SCHEMAS
from tillwise.session import default_for_now
from tillwise.sources.files import DELIMITERS, text_lines
from tillwise.sources.layouts import DELIVERY_COLUMN
from tillwise.sources.quoted_lines import SPLIT
from tillwise.sources.tables import open_tables
from tillwise.sources.warehouse import Append, Warehouse

# One row per file version: table_name, path, file_version, the `file_name` of its lines, its metadata fingerprint
# (`state`), its ingestion batch (`delivery`), its `line_count`, and the reason it was rejected (`refusal`), if any.
RECEIVED_FILES = "received_files"
FILE_KEY = ["table_name", "file_name"]

# Two distant stray quotes would merge everything between them into one record, so by default a multiline
# delivery is rejected if any record exceeds this size.
MAX_RECORD_BYTES = 2**26
REASON_RECORD_TOO_LONG = "record_too_long"

_PATH_KEY = ["table_name", "path"]
_DIRECTIVE_PATTERN = r"(?s)\Asep=(.*?)(?: sequence=(-?\d+))?\z"
# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33
_LAST_LINE_ID = "last_line_id"

# Minimum and maximum lines per stored file. Parsing is far more expensive than their byte size suggests.
LINES_PER_FILE_RANGE = (10_000, 500_000)
# With the default file open cost of 4 MB, Spark would start a task for every few small deliveries.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes", "128k"


def list_delivery_files(
    spark: SparkSession, path: str, table: str, delimiter: str
) -> DataFrame:
    """List the files matching a path or glob pattern, treating each as a delivery for `table`."""
    metadata = {
        "path": col("part"),
        "table_name": lit(table),
        "field_delimiter": lit(delimiter),
    }
    return _list_nonempty_files(spark, path).withColumns(metadata)


def list_inbox_files(spark: SparkSession, inbox: str, delimiter: str) -> DataFrame:
    """List the deliveries at `<inbox>/<table>/<name>`. A delivery may be a folder of part files.

    The table folder may also use Hive-style partition naming, such as `table=cards`.
    """
    root = Folder(spark, inbox).qualified()
    segments = split(substr("part", lit(len(root) + 2)), "/")
    path = concat_ws("/", lit(root), F.slice(segments, 1, 2))
    metadata = {
        "path": path,
        "table_name": substring_index(segments[0], "=", -1),
        "field_delimiter": when(path.endswith(".tsv"), DELIMITERS["tsv"]).otherwise(
            delimiter
        ),
    }
    return (
        _list_nonempty_files(spark, root, recursiveFileLookup=True)
        .filter(size(segments) > 1)
        .withColumns(metadata)
    )


def ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    multiline: bool,
    max_record_bytes: int | None,
) -> DataFrame:
    """Append the lines of new or changed deliveries in `files` as a new partition of `import_lines`.

    Files are read twice, to summarise their splits and to store their lines; no intermediate copy is written.
    Returns each new delivery with its line count and rejection reason, if any.
    """
    spark = warehouse.spark

    def ingest() -> DataFrame:
        listing = stage(files, "listing")
        new_versions = stage(_find_new_file_versions(warehouse, listing), "deliveries")
        parts = stage(listing.join(new_versions, _PATH_KEY), "parts")
        # Safe to collect: Spark has just listed these same files on the driver.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.part)
            for row in parts.select("part").collect()
        ]
        lines = text_lines(
            spark, paths, multiline=multiline, max_record_bytes=max_record_bytes
        )
        lines = lines if multiline else with_fixed_splits(lines)
        splits = stage(_summarize_splits(lines, parts), "splits")

        rejection_reason = when(bool_or("too_long"), REASON_RECORD_TOO_LONG).alias(
            "refusal"
        )
        file_summaries = splits.groupBy(FILE_KEY).agg(
            F.sum("line_count").alias("line_count"), rejection_reason
        )
        if paths:
            accepted_splits = anti_join(splits, splits.filter("too_long"), *FILE_KEY)
            _commit_lines(
                warehouse,
                lines,
                accepted_splits,
                new_versions.join(file_summaries, FILE_KEY, "left"),
            )
        return file_summaries

    with default_for_now(spark, *_OPEN_COST_SETTING):
        return stage_and_clean_up(spark, "received", ingest)


def read_pending_lines(
    spark: SparkSession, data_dir: str, loaded_files: DataFrame | None = None
) -> DataFrame:
    """Read the delivered lines, excluding `loaded_files` and files superseded by a later version.

    Delivery partitions with no pending files are pruned.
    """
    warehouse = Warehouse(spark, data_dir)
    excluded = loaded_files
    if RECEIVED_FILES not in warehouse:
        lines = open_tables(spark, data_dir).import_lines
    else:
        received = warehouse.read(RECEIVED_FILES)
        next_versions = received.withColumn("file_version", col("file_version") - 1)
        superseded = received.join(
            next_versions, [*_PATH_KEY, "file_version"], "left_semi"
        ).select(FILE_KEY)
        excluded = (
            superseded
            if loaded_files is None
            else superseded.union(loaded_files.select(FILE_KEY))
        )
        pending = anti_join(
            received.filter(col("refusal").isNull()), excluded, *FILE_KEY
        )
        delivery_ids = [
            "0",
            *(
                str(number)
                for (number,) in pending.select(DELIVERY_COLUMN).distinct().collect()
            ),
        ]
        lines = warehouse.read("import_lines", col(DELIVERY_COLUMN).isin(delivery_ids))
    return lines if excluded is None else lines.join(excluded, FILE_KEY, "left_anti")


def _list_nonempty_files(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Return one row per non-empty file, without reading file contents."""
    return spark.read.load(path, "binaryFile", **options).select(
        col("path").alias("part"),
        col("_metadata.file_path").alias("file_path"),
        xxhash64("path", "length", "modificationTime").alias("part_state"),
    )


def _find_new_file_versions(warehouse: Warehouse, listing: DataFrame) -> DataFrame:
    """Return the file versions to add to `RECEIVED_FILES`. From version 2 on, `file_name` is `<path>#<version>`."""

    def with_version(df: DataFrame, version: Column) -> DataFrame:
        name = when(version > 1, concat_ws("#", "path", version)).otherwise(col("path"))
        return df.select(
            *_PATH_KEY, version.alias("file_version"), name.alias("file_name"), "state"
        )

    current = listing.groupBy(*_PATH_KEY).agg(bit_xor("part_state").alias("state"))
    received = warehouse.read_or_empty(RECEIVED_FILES, with_version(current, lit(1)))
    latest = received.groupBy(*_PATH_KEY).agg(
        F.max(struct("file_version", "state")).alias("latest")
    )
    changed = current.join(latest, _PATH_KEY, "left").filter(
        ~col("state").eqNullSafe(col("latest.state"))
    )
    return with_version(changed, coalesce("latest.file_version", lit(0)) + 1)


def _summarize_splits(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Return one row per split with its file metadata, `arrival` sort key and record count.

    A first line such as `sep=;` or `sep=; sequence=17` is a directive, not a record: it sets the file's delimiter
    and sequence number. Files without a sequence number sort first, by path; the rest follow in sequence order.
    """
    text = col("line_text")
    file_window = Window.partitionBy("file_path")
    directive = when(
        (col("split_start") == 0) & text.startswith("sep="), struct("split_row", text)
    )
    splits = lines.groupBy(SPLIT).agg(
        F.count("*").alias("line_count"),
        bool_or(text.isNull()).alias("too_long"),
        min_by(directive, "split_row").alias("declaration"),
    )
    splits = splits.withColumn(
        "head", F.max("declaration.line_text").over(file_window)
    ).join(parts, "file_path")
    delimiter, sequence = (
        regexp_extract("head", _DIRECTIVE_PATTERN, group) for group in (1, 2)
    )
    directive_columns = {
        "line_count": col("line_count") - col("declaration").isNotNull().cast("int"),
        "field_delimiter": coalesce(delimiter, "field_delimiter"),
        "arrival": struct(sequence.try_cast("long").alias("sequence"), "path"),
    }
    return splits.withColumns(directive_columns)


def _commit_lines(
    warehouse: Warehouse, lines: DataFrame, splits: DataFrame, deliveries: DataFrame
) -> None:
    """Commit the lines of `splits`. Only the splits are sorted and numbered; each is assigned a range of line IDs."""
    last_id = (
        warehouse.mark(_LAST_LINE_ID)
        or warehouse.read("import_lines").agg(F.max("line_id")).first()[0]
        or 0
    )
    numbered = stage(
        with_global_row_number(splits, ["arrival", *SPLIT], "split_number"),
        "numbered-splits",
    )
    line_id = (
        last_id
        + col("split_number") * _ROWS_PER_TASK
        + col("split_row") % _ROWS_PER_TASK
    )
    records = lines.join(numbered, SPLIT).filter(
        ~col("split_row").eqNullSafe(col("declaration.split_row"))
    )
    delivery = lit(
        warehouse.state(RECEIVED_FILES).revision + 1
        if RECEIVED_FILES in warehouse
        else 1
    ).alias(DELIVERY_COLUMN)
    records = records.withColumn("line_id", line_id).select(
        *SCHEMAS["import_lines"].names, delivery
    )
    split_count, line_count = numbered.agg(F.count("*"), F.sum("line_count")).first()
    warehouse.commit(
        Append("import_lines", _repartition_for_parsing(records, line_count or 0)),
        Append(RECEIVED_FILES, deliveries.select("*", delivery)),
        marks={_LAST_LINE_ID: last_id + (split_count + 1) * _ROWS_PER_TASK},
    )


def _repartition_for_parsing(lines: DataFrame, count: int) -> DataFrame:
    """Repartition blocks of lines, aiming for one file per core, so each table's lines can be parsed in parallel."""
    max_files, min_files = (
        math.ceil(count / lines_per_file) for lines_per_file in LINES_PER_FILE_RANGE
    )
    num_files = max(
        min(lines.sparkSession.sparkContext.defaultParallelism, max_files), min_files, 1
    )
    df = lines.repartition(num_files, shiftright("line_id", 8)).sortWithinPartitions(
        DELIVERY_COLUMN, "table_name", "line_id"
    )
    return with_stats(df, TableStats(in_full_tasks=True))
