"""Update the retail chain's stored tables, partitioning receipt lines by their header's month and logging every change.

The change log is the `table_changes` table, committed atomically with the changes it records. Each row has its commit's
`change_id`, the `table_name`, and that table's column values `before` or `after` the change, as indicated by `image`.
A receipt, customer or price is logged with all its rows. Overwriting a table or erasing rows from it logs a single
`reset` entry.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.types import StructField, StructType

from tillwise.functions.times import timestamp_literal
from tillwise.plans.bitmaps import label_by_bitmap
from tillwise.plans.frames import (
    run_concurrently,
    semi_join,
    create_empty_df,
    source_bytes,
    union_all,
)
from tillwise.plans.ordered import get_partition_count_args
from tillwise.plans.pruning import should_prune, semi_join_batch
from tillwise.plans.skew import lookup_join, without_keys
from tillwise.plans.staging import stage, staging_scope
from tillwise.plans.statistics import TableStats, get_stats, with_stats
from tillwise.schema import (
    ANALYSIS_DATE,
    CARD_TRANSACTIONS,
    CHECKS,
    ID,
    SCHEMAS,
    STORED_TABLES,
    TEXT,
)
from tillwise.sources.layouts import (
    LAYOUTS,
    MONTH_COLUMN,
    UNDATED_PARTITION,
    month_partition,
)
from tillwise.sources.tables import Tables, open_tables
from tillwise.sources.warehouse import Append, Change, Merge, Replace, Warehouse

CHANGE_LOG = "table_changes"
BEFORE, AFTER, RESET = "before", "after", "reset"

_LOGGED_COLUMNS = {
    column.name: column.dataType
    for spec in STORED_TABLES.values()
    for column in spec.schema
}
_CHANGE_COLUMNS = {
    "change_id": ID,
    "table_name": TEXT,
    "image": TEXT,
    **_LOGGED_COLUMNS,
}
CHANGE_SCHEMA = StructType([StructField(*column) for column in _CHANGE_COLUMNS.items()])

HEADERS = CARD_TRANSACTIONS.name
LINES = CHECKS.name

# Tables of at least this size are written without a shuffle. Smaller ones are rebalanced to produce fewer files.
LARGE_TABLE_BYTES = 8 * 2**20


class StoredTables:
    """The `source` tables as stored in `warehouse`.

    `replacing`, `appending`, `restating` and `erasing` only build changes, so callers can combine them in one commit.
    """

    def __init__(self, source: Tables, warehouse: Warehouse):
        self.tables = source.overlaid_by(warehouse)
        self.warehouse = warehouse

    def seed(self, names: Collection[str] = STORED_TABLES) -> None:
        """Copy the named tables that are missing from the warehouse. Seeding lines also seeds their headers."""
        names = {*names, HEADERS} if LINES in names else set(names)
        with staging_scope(self.warehouse.spark):
            missing = {
                name: self.tables[name]
                for name in sorted(names)
                if name not in self.warehouse
            }
            self.warehouse.commit(
                *self.replacing(missing), marks=self.tables.origin_marks(missing)
            )

    def bucket_receipts(self, buckets: int) -> None:
        """Rewrite headers and lines into the given number of buckets by transaction ID."""
        layouts = {
            name: LAYOUTS[name]._replace(buckets=buckets) for name in (HEADERS, LINES)
        }
        with staging_scope(self.warehouse.spark):
            changes = self.replacing({name: self.tables[name] for name in layouts})
            self.warehouse.commit(
                *(
                    replace(change, layout=layouts.get(change.table))
                    for change in changes
                )
            )

    def set_analysis_date(self, as_of: datetime | None) -> None:
        """Overwrite the analysis date table with the single value `as_of`."""
        df = (
            self.warehouse.spark.range(1, numPartitions=1)
            .select(timestamp_literal(as_of))
            .toDF(*ANALYSIS_DATE.columns)
        )
        self.warehouse.commit(*self.replacing({ANALYSIS_DATE.name: df}))

    def replacing(self, tables: Mapping[str, DataFrame]) -> list[Change]:
        """Build changes that overwrite the given tables. Headers and lines should be cheap to scan repeatedly."""
        if not tables:
            return []
        dfs = dict(tables)
        if HEADERS in dfs and LINES not in dfs and LINES in self.warehouse:
            dfs[LINES] = self.tables.checks
        if LINES in dfs:
            headers = dfs[HEADERS] if HEADERS in dfs else self.tables[HEADERS]
            dfs[LINES] = _add_month_partitions_bulk(dfs[LINES], headers)
        dfs |= {
            name: _mark_evenly_partitioned(df)
            for name, df in dfs.items()
            if name != LINES and _is_large(df)
        }
        return [*(Replace(*item) for item in dfs.items()), self._logged_resets(tables)]

    def appending(self, tables: Mapping[str, DataFrame]) -> list[Change]:
        """Build changes that append rows to stored tables. The inputs should be cheap to scan repeatedly."""
        changes: list[Change] = [
            Append(name, df) for name, df in tables.items() if name != LINES
        ]
        if LINES in self.warehouse and tables.keys() & {HEADERS, LINES}:
            empty_dfs = {
                name: create_empty_df(self.warehouse.spark, SCHEMAS[name])
                for name in (HEADERS, LINES)
            }
            changes.append(
                self._appended_lines(
                    *(
                        tables.get(name, empty_df)
                        for name, empty_df in empty_dfs.items()
                    )
                )
            )
        images = [
            df.withColumns({"table_name": lit(name), "image": lit(AFTER)})
            for name, df in tables.items()
        ]
        return [*changes, self._logged(images)]

    def restating(
        self, tables: Mapping[str, DataFrame], keys: DataFrame
    ) -> list[Change]:
        """Build changes that replace all stored rows matching `keys`. Lines must be passed with their headers."""
        dfs = (
            {**tables, LINES: _add_month_partitions(tables[LINES], tables[HEADERS])}
            if LINES in tables
            else tables
        )
        spark = self.warehouse.spark
        warehouse = self.warehouse
        diffs = run_concurrently(
            spark, lambda name: TableDiff(warehouse, name, dfs[name], keys), dfs
        )
        images = [
            diff.images.withColumn("table_name", lit(diff.table)) for diff in diffs
        ]
        return [*(diff.merge for diff in diffs), self._logged(images)]

    def erasing(
        self, keys: Mapping[str, DataFrame], logged_keys: Mapping[str, DataFrame]
    ) -> list[Change]:
        """Build changes that delete each table's rows matching `keys` and its log entries matching `logged_keys`."""
        log_df = self.warehouse.read(CHANGE_LOG)
        table_col = col("table_name")
        images = [
            (log_df.filter(table_col == name), keys_df)
            for name, keys_df in logged_keys.items()
        ]
        log_change: Change = self._logged_resets(keys)
        if not union_all(
            semi_join(df, keys_df, *keys_df.columns) for df, keys_df in images
        ).isEmpty():
            retained = (without_keys(df, keys_df) for df, keys_df in images)
            log_change = Replace(
                CHANGE_LOG,
                union_all(
                    [
                        log_change.rows,
                        log_df.filter(~table_col.isin(*logged_keys)),
                        *retained,
                    ]
                ),
            )
        return [
            *(
                self.warehouse.withdrawal(name, keys_df)
                for name, keys_df in keys.items()
            ),
            log_change,
        ]

    def _appended_lines(self, headers: DataFrame, lines: DataFrame) -> Merge:
        """Build a merge that assigns new lines, and stored lines with a late-arriving header, to the header's month."""
        undated_df = self.warehouse.read(
            LINES, col(MONTH_COLUMN) == UNDATED_PARTITION, with_partition=True
        )
        matched_df = stage(
            semi_join(
                undated_df,
                headers.dropna(subset="transaction_datetime"),
                "transaction_id",
            ),
            "lines",
        )
        known_headers = semi_join_batch(
            self.tables.card_transactions, lines, "transaction_id"
        ).unionByName(headers)
        partitioned_df = _add_month_partitions(
            lines.unionByName(matched_df.drop(MONTH_COLUMN)), known_headers
        )
        return Merge(
            LINES, partitioned_df, matched_df.select("transaction_id", MONTH_COLUMN)
        )

    def _logged_resets(self, tables: Iterable[str]) -> Append:
        name_col = explode(lit(list(tables))).alias("table_name")
        df = self.warehouse.spark.range(1, numPartitions=1)
        return self._logged([df.select(name_col, lit(RESET).alias("image"))])

    def _logged(self, images: Iterable[DataFrame]) -> Append:
        def conform_to_log_schema(df: DataFrame) -> DataFrame:
            df = df.withColumn("change_id", lit(get_last_change_id(self.warehouse) + 1))
            existing_columns = set(df.columns)
            values = {
                name: col(name) if name in existing_columns else lit(None)
                for name in _CHANGE_COLUMNS
            }
            return df.select(
                *(
                    values[name].cast(data_type).alias(name)
                    for name, data_type in _CHANGE_COLUMNS.items()
                )
            )

        return Append(CHANGE_LOG, union_all(map(conform_to_log_schema, images)))


class TableDiff:
    """The net changes from replacing a stored table's rows matching `keys` with `updates_df`.

    `images` holds the `before` and `after` rows, including the partition column, only for keys whose rows differ.
    Reapplying the same updates therefore rewrites nothing.
    """

    def __init__(
        self, warehouse: Warehouse, table: str, updates_df: DataFrame, keys: DataFrame
    ):
        stored_df = semi_join_batch(
            warehouse.read(table, with_partition=True), keys, *keys.columns
        )
        image_dfs = {
            BEFORE: stored_df,
            AFTER: warehouse.state(table).layout.placed(updates_df),
        }
        images = stage(
            union_all(
                df.withColumn("image", lit(image)) for image, df in image_dfs.items()
            ),
            "restated",
        )
        self.table, self._key = table, keys.columns
        self._partitions = warehouse.state(table).layout.partitions
        self.images = stage(_filter_changed_keys(images, self._key), "differences")

    @property
    def merge(self) -> Merge:
        before_df, after_df = (
            self.images.filter(col("image") == image).drop("image")
            for image in (BEFORE, AFTER)
        )
        return Merge(
            self.table, after_df, before_df.select(*self._key, *self._partitions)
        )


def get_last_change_id(warehouse: Warehouse) -> int:
    """Return the `change_id` of the latest change to the stored tables, or 0 if there is none."""
    return warehouse.state(CHANGE_LOG).revision if CHANGE_LOG in warehouse else 0


def open_stored_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> StoredTables:
    """Open the tables in `data_dir` for a job that stores them in `output_dir`."""
    return StoredTables(open_tables(spark, data_dir), Warehouse(spark, output_dir))


def create_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Initialize a warehouse in `data_dir` with the eight stored tables and `import_lines`.

    Each missing table is seeded from `<name>.parquet` in that directory if present, and otherwise created empty.
    """
    warehouse, tables = Warehouse(spark, data_dir), open_tables(spark, data_dir)
    missing = [
        name
        for name in [*STORED_TABLES, "import_lines"]
        if tables.version(name) is None
    ]
    tables = tables.replacing(
        **{name: create_empty_df(spark, SCHEMAS[name]) for name in missing}
    )
    StoredTables(tables, warehouse).seed()
    warehouse.seed({"import_lines": tables.import_lines})
    return warehouse


def _filter_changed_keys(images: DataFrame, key: list[str]) -> DataFrame:
    """Return the images of keys whose before and after rows differ.

    Different checksums prove that a key's rows changed. Equal ones may be collisions, so those rows are fully compared.
    """
    columns = images.drop("image").columns

    def sum_net_change(weight: Column) -> Column:
        return F.sum(when(col("image") == AFTER, weight).otherwise(-weight)).alias(
            "surplus"
        )

    def find_changed_keys(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(columns)
            .agg(sum_net_change(lit(1)))
            .filter("surplus != 0")
            .select(key)
        )

    if len(key) > 1 or not should_prune(images, key[0]):
        return semi_join(images, find_changed_keys(images), *key)
    checksums = stage(
        images.groupBy(key).agg(sum_net_change(F.hash(*columns).cast("long"))),
        "checksums",
    )
    changed_keys, ambiguous_keys = (
        checksums.filter(predicate).select(key)
        for predicate in ("surplus != 0", "surplus = 0")
    )
    changed_keys = stage(
        changed_keys.union(
            find_changed_keys(semi_join_batch(images, ambiguous_keys, *key))
        ),
        "differing",
    )
    return semi_join_batch(images, changed_keys, *key)


def _is_large(df: DataFrame) -> bool:
    return source_bytes(df) >= LARGE_TABLE_BYTES


def _mark_evenly_partitioned(df: DataFrame) -> DataFrame:
    return with_stats(df.select("*"), TableStats(in_full_tasks=True))


def _add_month_partitions_bulk(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add month partitions to a full table. If large, shuffle only lines whose month differs from neighbouring IDs'."""
    partition_args = get_partition_count_args(lines)
    if not _is_large(lines):
        return _add_month_partitions(lines, headers, *partition_args)
    matched_df, unmatched_df = label_by_bitmap(
        lines,
        headers,
        "transaction_id",
        month_partition("min(transaction_datetime)"),
        partition_args,
    )
    joined_df = _add_month_partitions(
        with_stats(unmatched_df, get_stats(lines)), headers, *partition_args
    )
    return _mark_evenly_partitioned(
        matched_df.select(joined_df.columns).union(
            joined_df.hint("rebalance", MONTH_COLUMN)
        )
    )


def _add_month_partitions(
    lines: DataFrame, headers: DataFrame, num_partitions: int = 0
) -> DataFrame:
    """Add the header's month partition to each line, using the earliest month for duplicate headers."""
    headers = (
        headers.repartition(num_partitions, "transaction_id")
        if num_partitions
        else headers
    )
    times_df = headers.groupBy("transaction_id").agg(
        F.min("transaction_datetime").alias("transaction_datetime")
    )
    return lookup_join(
        lines, times_df, "transaction_id", "left", num_partitions
    ).select(*CHECKS.columns, month_partition())
