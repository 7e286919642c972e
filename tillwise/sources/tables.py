"""Look up the retail chain's tables by name."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.skew import create_key_sample
from tillwise.plans.statistics import KeyCounts, TableStats, get_or_compute, with_stats
from tillwise.schema import SCHEMAS
from tillwise.session import apply_defaults
from tillwise.sources.layouts import LAYOUTS, MONTH_COLUMN, Layout
from tillwise.sources.warehouse import Warehouse, table_marker_name

EXCLUDED_CARDS = "excluded_cards"


class TableVersion(NamedTuple):
    """A table's version IDs: `exact` changes on every update, `origin` on every update except a till feed merge."""

    exact: str
    origin: str


def _table_property(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The table `{name}`.")


class Tables:
    """Lazy access to the stored tables, import lines and till feeds.

    `open_table` takes a table name, so `Tables(spark.table)` reads from the session catalog. `version` returns None
    if a table is missing or its changes cannot be tracked, and `location` returns None if it is not a Parquet file
    or directory. `open_months` reads at least the month partitions that match a predicate.
    `get_warehouse` returns the warehouse that contains a table, if any.
    """

    personal_data = _table_property("personal_data")
    cards = _table_property("cards")
    sku_group = _table_property("sku_group")
    product_matrix = _table_property("product_matrix")
    trade_points = _table_property("trade_points")
    card_transactions = _table_property("card_transactions")
    checks = _table_property("checks")
    date_formation_analysis = _table_property("date_formation_analysis")
    import_lines = _table_property("import_lines")
    transaction_feed = _table_property("transaction_feed")
    check_feed = _table_property("check_feed")

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        version: Callable[[str], TableVersion | None] = lambda name: None,
        location: Callable[[str], str | None] = lambda name: None,
        open_months: Callable[[str, Column], DataFrame] | None = None,
        get_warehouse: Callable[[str], Warehouse | None] = lambda name: None,
    ):
        self._open_table = open_table
        self._open_months = open_months or (lambda name, month_filter: open_table(name))
        self.version = version
        self.location = location
        self.holder = get_warehouse

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @cached_property
    def now(self) -> datetime | None:
        """The latest stored analysis date. The system clock is never used."""
        return self.date_formation_analysis.agg(F.max("analysis_formation")).first()[0]

    @property
    def counted_cards(self) -> DataFrame:
        """The cards whose receipts count for segments and offers: all but those in the optional `excluded_cards`."""
        if self.version(EXCLUDED_CARDS) is None:
            return self.cards
        return self.cards.join(self[EXCLUDED_CARDS], "customer_card_id", "left_anti")

    def origin_marks(self, names: Iterable[str]) -> dict[str, str]:
        """Return markers that preserve the tables' origin versions when committed with a copy or a till feed merge."""
        return {
            table_marker_name("origin", name): version.origin
            for name in names
            if (version := self.version(name))
        }

    def in_months(self, month_filter: Column) -> Tables:
        """Return tables with sales partitions pruned by `month_filter` where possible. Other months may remain."""
        return Tables(
            lambda name: self._open_months(name, month_filter),
            self._versions_but("card_transactions", "checks"),
        )

    def overlaid_by(self, warehouse: Warehouse) -> Tables:
        """Return tables that are read from `warehouse` if present there when opened, falling back to this source."""

        def get_version(name: str) -> TableVersion | None:
            if name not in warehouse:
                return self.version(name)
            exact = warehouse.state(name).version
            return TableVersion(
                exact, warehouse.mark(table_marker_name("origin", name)) or exact
            )

        def open_months(name: str, month_filter: Column) -> DataFrame:
            if name not in warehouse:
                return self._open_months(name, month_filter)
            return warehouse.read(
                name,
                (
                    month_filter
                    if warehouse.state(name).layout.partition == MONTH_COLUMN
                    else None
                ),
            )

        return Tables(
            lambda name: warehouse.read(name) if name in warehouse else self[name],
            get_version,
            lambda name: (
                warehouse.location(name) if name in warehouse else self.location(name)
            ),
            open_months,
            lambda name: warehouse if name in warehouse else self.holder(name),
        )

    def replacing(self, **tables: DataFrame) -> Tables:
        """Return these tables with the named ones overridden by the given DataFrames."""
        return Tables(
            lambda name: tables[name] if name in tables else self[name],
            self._versions_but(*tables),
        )

    def _versions_but(
        self, *changed_tables: str
    ) -> Callable[[str], TableVersion | None]:
        return lambda name: None if name in changed_tables else self.version(name)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in `data_dir`, preferring warehouse tables and falling back to `<name>.parquet`."""
    warehouse = Warehouse(apply_defaults(spark), data_dir)
    folder = warehouse.folder

    def scan_file(name: str) -> DataFrame:
        reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
        return reader.parquet(folder.path(f"{name}.parquet"))

    def read_with_stats(name: str) -> DataFrame:
        """Read a file with lazy key counts. None were recorded on write, so scan once per version and process."""
        df = scan_file(name)
        stats_columns = LAYOUTS.get(name, Layout()).weighed

        def get_key_counts() -> KeyCounts:
            sample = create_key_sample(spark, stats_columns)
            return get_or_compute(
                (get_file_version(name), sample), lambda: sample.scan(scan_file(name))
            )

        return with_stats(df, TableStats(stats_columns, get_key_counts))

    def get_file_version(name: str) -> TableVersion | None:
        if not folder.exists(f"{name}.parquet"):
            return None
        fingerprint = folder.fingerprint(f"{name}.parquet")
        return TableVersion(fingerprint, fingerprint)

    return Tables(
        read_with_stats,
        get_file_version,
        lambda name: f"{folder.qualified()}/{name}.parquet",
    ).overlaid_by(warehouse)
