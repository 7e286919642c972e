"""A directory of plain Parquet tables with atomic multi-table commits.

`<root>/<table>` always holds only the table's current rows, so any Parquet reader can use it. Spark first stages a
change as new files or whole new partitions. A small numbered manifest then records the commit, and the directories are
renamed into place. If the job is interrupted in between, the next job to open the warehouse completes the renames.

Files from earlier runs are never deleted. Replaced data stays under `_replaced/`, and output from interrupted jobs
under `_drafts/`, until the storage retention policy removes it. Only one application may write to a warehouse at a
time, though its jobs and streams may write to different tables concurrently.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import sha256
from threading import RLock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillwise.filesystem import generate_timestamped_id
from tillwise.plans.bitmaps import IdBitmap
from tillwise.plans.frames import run_concurrently, create_empty_df, anti_join
from tillwise.plans.pruning import should_prune, prefilter_by_batch, semi_join_batch
from tillwise.plans.skew import find_hot_keys, without_keys
from tillwise.plans.staging import get_output_folder, stage
from tillwise.plans.statistics import KeyCounts, TableStats, get_stats, with_stats
from tillwise.sources.layouts import (
    LAYOUTS,
    MONTH_COLUMN,
    UNDATED_PARTITION,
    Layout,
    partition_by_shard,
)
from tillwise.sources.table_files import (
    RetainedRows,
    read_bucketed_table,
    read_table_files,
    write_files,
)

# Config key for how long to wait for another application's renames before treating its commit as abandoned.
COMMIT_GRACE_SECONDS_CONF = "spark.tillwise.commit.graceSeconds"
_DEFAULT_GRACE_SECONDS = 120

_WHOLE_TABLE = ""

# Keyed by warehouse path: this process's lock, and the number of the last commit it started.
_locks: dict[str, RLock] = {}
_own_commits: dict[str, int] = {}


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`. If `layout` is omitted, use the table's current layout or else its default."""

    table: str
    rows: DataFrame
    layout: Layout | None = None


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table as new files. `layout` applies only if the table is new."""

    table: str
    rows: DataFrame
    layout: Layout | None = None


@dataclass(frozen=True)
class Merge:
    """Delete the table's rows that match `keys` and insert `rows`.

    Only partitions with deleted rows are rewritten. If `keys` includes the partition column, it identifies them.
    `layout` applies only if the table is new, and defaults to sharding by the first key column. With `whole_keys`, the
    caller guarantees that `keys` lists each key with every partition that contains it.
    """

    table: str
    rows: DataFrame
    keys: DataFrame
    layout: Layout | None = None
    whole_keys: bool = False


Change = Replace | Append | Merge


class TableState(NamedTuple):
    """A table's manifest entry. `version` identifies its latest change, and `revision` counts its changes."""

    schema: StructType
    layout: Layout
    key_counts: KeyCounts
    version: str
    revision: int

    def to_json(self) -> dict:
        return {
            **self._asdict(),
            "schema": self.schema.jsonValue(),
            "layout": self.layout._asdict(),
        }

    @classmethod
    def from_json(cls, entry: dict) -> TableState:
        parts = (
            StructType.fromJson(entry["schema"]),
            Layout(**entry["layout"]),
            KeyCounts(*entry["key_counts"]),
        )
        return cls(*parts, entry["version"], entry["revision"])


class _PendingChange(NamedTuple):
    """A staged, uncommitted change: the resulting table state and the table directories it replaces."""

    table: str
    state: TableState
    replaces: list[str]


class Warehouse:
    """The tables under `root`. Without a root, they are stored in the shared directory until the application ends."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = get_output_folder(spark, root)
        self._lock = _locks.setdefault(self.folder.qualified(), RLock())
        self._read_once = lru_cache(maxsize=1)(self.folder.read_text)
        self._last_commit = int(
            (self.folder.last_name("_commits/*.json") or "0").removesuffix(".json")
        )
        self._is_new = not self.folder.exists("")
        # Snapshot directories holding replaced data, one list per commit made by this instance.
        self._snapshots: list[list[str]] = []

    def __contains__(self, table: str) -> bool:
        return table in self._manifest()["tables"]

    def state(self, table: str) -> TableState:
        entry = self._manifest()["tables"].get(table)
        if entry is None:
            raise KeyError(f"no table {table!r} in {self.folder.path('')}")
        return TableState.from_json(entry)

    def location(self, table: str) -> str:
        """Return the table's directory path, which never changes."""
        return f"{self.folder.qualified()}/{table}"

    def mark(self, name: str) -> int | str | None:
        """Return the latest committed value of the marker `name`, which lets a restarted job resume."""
        return self._manifest()["marks"].get(name)

    def latest_commit(self) -> str:
        """Return the latest commit ID, which is unique across warehouses."""
        return self._manifest().get("ticket", "")

    def changed_since(self, commit_id: str) -> list[set[str]] | None:
        """Return the tables changed by each later commit, newest first, or None if `commit_id` is not found here."""
        self._manifest()
        changed_tables = []
        for commit_number in range(self._last_commit, 0, -1):
            manifest = json.loads(
                self.folder.read_text(_commit_file_path(commit_number))
            )
            if manifest["ticket"] == commit_id:
                return changed_tables
            changed_tables.append(set(manifest["replaces"]))
        return None

    def read(
        self,
        table: str,
        partition_filter: Column | None = None,
        *,
        with_partition: bool = False,
    ) -> DataFrame:
        """Read all partitions, or those matching `partition_filter`. The result is valid until one is replaced."""
        with self._lock:
            schema, layout, key_counts, version, _ = self.state(table)
            read_args = self.spark, self.location(table), schema, layout
            df = (
                read_bucketed_table(*read_args, version)
                if layout.buckets
                else read_table_files(*read_args)
            )
        df = df if partition_filter is None else df.filter(partition_filter)
        stats = TableStats(
            layout.weighed, lambda: key_counts, layout.key if layout.buckets else None
        )
        return with_stats(df if with_partition else df.select(schema.names), stats)

    def read_or_empty(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `template_df` if it does not exist yet."""
        return self.read(table) if table in self else template_df.limit(0)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored table."""
        self.commit(Replace(table, df))
        return self.read(table)

    def withdrawal(self, table: str, keys: DataFrame) -> Merge:
        """Build a merge that deletes all rows matching `keys`, however many rows each key has."""
        stored_df = self.read(table, with_partition=True)
        key_columns = keys.columns
        key_partitions = (
            prefilter_by_batch(stored_df, keys, *key_columns)
            .select(*key_columns, *self.state(table).layout.partitions)
            .distinct()
        )
        return Merge(
            table,
            stored_df.limit(0),
            stage(key_partitions.join(keys.distinct(), key_columns), "withdrawn"),
            whole_keys=True,
        )

    def build(
        self, table: str, inputs: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Materialize and return the table, skipping `compute` if it was already built from the same `inputs`."""
        if not self.is_built(table, inputs):
            self.commit(
                Replace(table, compute()), marks=build_lineage_markers(table, inputs)
            )
        return self.read(table)

    def is_built(self, table: str, inputs: str) -> bool:
        """Return whether the table's latest change was committed with the lineage markers for `inputs`."""
        return all(
            self.mark(name) == value
            for name, value in build_lineage_markers(table, inputs).items()
        )

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the initial data for tables that are missing from the warehouse."""
        self.commit(
            *(Replace(table, df) for table, df in tables.items() if table not in self)
        )

    def commit(
        self, *changes: Change, marks: Mapping[str, int | str] | None = None
    ) -> None:
        """Stage the changes, at most one per table, then commit them atomically with the markers in `marks`.

        Tables are updated in the order given. An append or merge that inserts and deletes nothing is not recorded.
        """
        if len({change.table for change in changes}) < len(changes):
            raise ValueError("a commit takes at most one change per table")
        commit_id = generate_timestamped_id()
        pending_changes = list(
            filter(
                None,
                run_concurrently(self.spark, partial(self._write, commit_id), changes),
            )
        )
        if not pending_changes and not marks:
            return
        with self._lock:
            manifest = self._manifest()
            for table, state, _ in pending_changes:
                if (
                    manifest["tables"].get(table, {}).get("revision", 0)
                    != state.revision - 1
                ):
                    raise RuntimeError(
                        f"another job changed table {table!r} meanwhile; run this one again"
                    )
                manifest["tables"][table] = state.to_json()
            stale_suffixes = tuple(
                table_marker_name("", change.table) for change in pending_changes
            )
            manifest["marks"] = {
                name: value
                for name, value in manifest["marks"].items()
                if not name.endswith(stale_suffixes)
            }
            manifest["marks"].update(marks or {})
            manifest.update(
                ticket=commit_id,
                replaces={change.table: change.replaces for change in pending_changes},
            )
            commit_number = _own_commits[self.folder.qualified()] = (
                self._last_commit + 1
            )
            self.folder.create_text(
                _commit_file_path(commit_number, "pending"), json.dumps(manifest)
            )
            self._finish(commit_number)
            self._snapshots.append(
                [
                    _snapshot_path(change.table, commit_id)
                    for change in pending_changes
                    if change.replaces
                ]
            )

    def discard_own_snapshots(self) -> bool:
        """Delete snapshots only if this instance created the warehouse and made every commit; return whether it did."""
        with self._lock:
            self._manifest()
            if not self._is_new or len(self._snapshots) != self._last_commit:
                return False
            for snapshot_dirs in self._snapshots:
                while snapshot_dirs:
                    self.folder.remove_own(snapshot_dirs.pop())
            return True

    def _write(self, commit_id: str, change: Change) -> _PendingChange | None:
        old_state = self.state(change.table) if change.table in self else None
        if (
            old_state is None
            and self.folder.exists(change.table)
            and self.folder.names(change.table)
        ):
            raise FileExistsError(
                f"{self.location(change.table)} holds files that are not this warehouse's"
            )
        is_full_write = old_state is None or isinstance(change, Replace)
        layout = (
            self._new_layout(change, old_state) if is_full_write else old_state.layout
        )
        df = layout.placed(change.rows)
        schema = StructType(
            [column for column in df.schema if column.name != layout.partition]
        )

        if is_full_write:
            retained = None
            previous_counts = None
            replaced_dirs = [_WHOLE_TABLE] if old_state else []
        elif _get_column_types(schema) != _get_column_types(old_state.schema):
            raise ValueError(
                f"rows of {_get_column_types(schema)} do not fit table {change.table!r} of {_get_column_types(old_state.schema)}"
            )
        else:
            schema = old_state.schema
            previous_counts = old_state.key_counts
            retained, replaced_dirs = (
                self._kept_by(change, layout)
                if isinstance(change, Merge)
                else (None, [])
            )

        path = self.location(f"_drafts/{commit_id}/{change.table}")
        df = df.select(*schema.names, *layout.partitions)
        rows_written, key_counts = write_files(
            df,
            path,
            layout,
            retained,
            previous_counts,
            get_stats(change.rows).in_full_tasks,
        )
        if not (rows_written or replaced_dirs or is_full_write):
            return None
        if not rows_written and layout.partition:
            # Write an empty file so that plain Parquet readers can still infer the schema.
            placeholder_partition = (
                UNDATED_PARTITION if layout.partition == MONTH_COLUMN else 0
            )
            create_empty_df(self.spark, schema).write.parquet(
                f"{path}/{layout.partition}={placeholder_partition}"
            )
        new_state = TableState(
            schema,
            layout,
            key_counts,
            commit_id,
            old_state.revision + 1 if old_state else 1,
        )
        return _PendingChange(change.table, new_state, replaced_dirs)

    def _new_layout(self, change: Change, old_state: TableState | None) -> Layout:
        default = (
            partition_by_shard(change.keys.columns[0])
            if isinstance(change, Merge)
            else Layout()
        )
        layout = change.layout or (
            old_state.layout if old_state else LAYOUTS.get(change.table, default)
        )
        return layout.for_new_table(self.spark)

    def _kept_by(
        self, merge: Merge, layout: Layout
    ) -> tuple[RetainedRows | None, list[str]]:
        """Return the retained rows and directory names of the partitions that a merge deletes from."""
        stored_df = self.read(merge.table, with_partition=True)
        key_columns = merge.keys.columns
        deleted_df = (
            merge.keys
            if layout.partition in key_columns
            else semi_join_batch(stored_df, merge.keys, *key_columns)
        )
        if not layout.partition:
            retained = RetainedRows(anti_join(stored_df, merge.keys, *key_columns))
            return (None, []) if deleted_df.isEmpty() else (retained, [_WHOLE_TABLE])
        affected_partitions = [
            value
            for (value,) in deleted_df.select(layout.partition).distinct().collect()
        ]
        if not affected_partitions:
            return None, []
        hot_keys = (
            find_hot_keys(stored_df, key_columns[0])
            if key_columns[0] in layout.weighed
            else {}
        )
        candidates_df = stored_df.filter(
            col(layout.partition).isin(affected_partitions)
        )
        unshuffled_df = None
        if should_prune(stored_df, key_columns[0]):
            can_delete_by_id = len(key_columns) == 1 or (
                merge.whole_keys and key_columns[1:] == layout.partitions
            )
            candidates_df, unshuffled_df = IdBitmap(merge.keys, key_columns[0]).split(
                candidates_df, drop_certain=can_delete_by_id
            )
        retained = RetainedRows(
            without_keys(candidates_df, merge.keys, hot_keys), unshuffled_df
        )
        partition_dirs = {
            f"{layout.partition}={value}" for value in affected_partitions
        }
        return retained, sorted(
            partition_dirs.intersection(self.folder.names(merge.table))
        )

    def _manifest(self) -> dict:
        with self._lock:
            while self.folder.exists(_commit_file_path(self._last_commit + 1)):
                self._last_commit += 1
            if self.folder.exists(_commit_file_path(self._last_commit + 1, "pending")):
                if self._is_abandoned(self._last_commit + 1):
                    self._finish(self._last_commit + 1)
                return self._manifest()
            if self._last_commit == 0:
                return {"tables": {}, "marks": {}}
            return json.loads(self._read_once(_commit_file_path(self._last_commit)))

    def _is_abandoned(self, commit_number: int) -> bool:
        """Return whether a pending commit is abandoned. For another application's, wait up to the grace period."""
        grace_seconds = float(
            self.spark.conf.get(COMMIT_GRACE_SECONDS_CONF, str(_DEFAULT_GRACE_SECONDS))
        )
        deadline = time.monotonic() + (
            0
            if _own_commits.get(self.folder.qualified()) == commit_number
            else grace_seconds
        )
        while (
            not (is_committed := self.folder.exists(_commit_file_path(commit_number)))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        return not is_committed

    def _finish(self, commit_number: int) -> None:
        """Finalize a commit by renaming its directories into place. Each step is idempotent."""
        manifest = json.loads(
            self.folder.read_text(_commit_file_path(commit_number, "pending"))
        )
        commit_id = manifest["ticket"]
        for table, replaced_dirs in manifest["replaces"].items():
            for name in replaced_dirs:
                if not self.folder.exists(
                    snapshot_dir := f"{_snapshot_path(table, commit_id)}/{name}"
                ):
                    self.folder.move(f"{table}/{name}", snapshot_dir)
            self.folder.move_into(f"_drafts/{commit_id}/{table}", table)
        self.folder.move(
            _commit_file_path(commit_number, "pending"),
            _commit_file_path(commit_number),
        )
        self._last_commit = commit_number


def table_marker_name(marker_type: str, table: str) -> str:
    """Return the name of a marker scoped to the table's current version. The table's next change clears it."""
    return f"{marker_type}@{table}"


def build_lineage_markers(table: str, inputs: str) -> dict[str, str]:
    """Return markers that record a hash of the inputs a table was computed from."""
    return {table_marker_name("inputs", table): sha256(inputs.encode()).hexdigest()}


def _snapshot_path(table: str, commit_id: str) -> str:
    return f"_replaced/{table}/{commit_id}"


def _commit_file_path(commit_number: int, extension: str = "json") -> str:
    return f"_commits/{commit_number:010d}.{extension}"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
