"""The four data marts that feed offers, reports and models."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import cached_property, partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.change_log import LogPosition
from tillwise.functions.times import timestamp_literal
from tillwise.operators.ageing import (
    AS_OF,
    CUSTOMER_AGEING_EXPRESSIONS,
    GROUP_AGEING_EXPRESSIONS,
    with_ageing_measures,
)
from tillwise.operators.groups import (
    GROUP_COLUMNS,
    purchase_gaps,
    compute_time_independent_group_measures,
)
from tillwise.operators.history import (
    HISTORY_COLUMNS,
    PERIOD_COLUMNS,
    build_customer_visits,
    build_history_from_tables,
    build_priced_lines,
    compute_purchase_periods,
)
from tillwise.operators.segments import CUSTOMER_COLUMNS, rank_customers
from tillwise.operators.visits import customer_metrics, hot_customers
from tillwise.plans.frames import run_concurrently, semi_join
from tillwise.plans.ordered import get_partition_count_args
from tillwise.plans.skew import HotKeys, SkewSettings, find_hot_keys
from tillwise.plans.staging import stage, staging_scope
from tillwise.plans.statistics import (
    TableStats,
    filter_with_stats,
    get_or_compute,
    with_stats,
)
from tillwise.schema import SCHEMAS
from tillwise.sources.layouts import MONTH_COLUMN, Layout, month_partition_overlaps
from tillwise.sources.named_tables import (
    create_database,
    parquet_path_identifier,
    publish_view,
    quote_identifier,
    view_points_to,
)
from tillwise.sources.tables import EXCLUDED_CARDS, Tables, TableVersion, open_tables
from tillwise.sources.warehouse import Change, Replace, Warehouse

# The published columns of each mart, in build order. Stored marts have extra columns for downstream jobs.
MART_COLUMNS = {
    "purchase_history": HISTORY_COLUMNS,
    "periods": PERIOD_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "groups": GROUP_COLUMNS,
}

# Marts within a chain are built sequentially; the chains are independent of each other.
BUILD_CHAINS = [["purchase_history", "periods", "groups"], ["customers"]]

# Measures derived at read time. A mart is stored without them, alongside its analysis date.
_AGEING_EXPRESSIONS = {
    "customers": CUSTOMER_AGEING_EXPRESSIONS,
    "groups": GROUP_AGEING_EXPRESSIONS,
}

_SALES_TABLES = [
    "cards",
    "card_transactions",
    "checks",
    "product_matrix",
    "trade_points",
]
_MART_INPUT_TABLES = {
    "purchase_history": _SALES_TABLES,
    "periods": [*_SALES_TABLES, "sku_group"],
    "customers": ["cards", "card_transactions"],
    "groups": [*_SALES_TABLES, "sku_group"],
}

# Warehouse metadata key listing the databases where the marts' source tables have been published.
_PUBLISHED_TABLES = "published_tables"


class Marts:
    """The marts derived from `tables`. Each is read from `warehouse` if stored there, and computed otherwise.

    A stored mart records the version of its source tables, and a mart is never built on an upstream mart
    with a different version. The stored customers and groups marts also keep their own analysis date.
    """

    def __init__(self, tables: Tables, warehouse: Warehouse):
        self.tables = tables
        self.warehouse = warehouse
        self._staged_history: DataFrame | None = None

    @property
    def visits(self) -> DataFrame:
        """Receipt headers with their customer."""
        return build_customer_visits(
            self.tables.card_transactions, self.tables.counted_cards
        )

    @property
    def priced_lines(self) -> DataFrame:
        """Receipt lines with their customer, group and prices."""
        return build_priced_lines(
            self.visits,
            self.tables.checks,
            self.tables.product_matrix,
            self.tables.trade_points,
        )

    @property
    def history(self) -> DataFrame:
        """The purchase history for a single pass. Unless it is stored, filters are pushed down to the receipts."""
        return self._stored_or(
            "purchase_history", lambda: self._staged_history or self._compute_history()
        )

    @property
    def history_table(self) -> DataFrame:
        """The purchase history for several passes; unless it is stored, it is staged on first use."""
        if self._staged_history is None and "purchase_history" not in self.warehouse:
            # This sort order compresses better, both on disk and in later shuffles.
            sorted_history = self._compute_history(whole=True).sortWithinPartitions(
                "customer_id", "transaction_id"
            )
            self._staged_history = stage(sorted_history, "history")
        return self.history

    def history_between(self, start: date | None, end: date | None) -> DataFrame:
        """Return a superset of the history from `start` to `end`, pruning stored history or receipts by month."""
        month_filter = month_partition_overlaps(start, end)
        if "purchase_history" in self.warehouse:
            return self.warehouse.read("purchase_history", month_filter)
        return Marts(self.tables.in_months(month_filter), self.warehouse).history

    @property
    def periods(self) -> DataFrame:
        return self._stored_or("periods", self._compute_periods)

    @property
    def groups(self) -> DataFrame:
        return self._aged("groups", self._stored_or("groups", self._compute_groups))

    @property
    def corrected_groups(self) -> DataFrame:
        return self._aged("groups", self._compute_groups(corrected=True))

    @property
    def purchase_gaps(self) -> DataFrame:
        history, hot_keys = self._history_by_customer()
        return purchase_gaps(history, self.tables.sku_group, hot=hot_keys)

    @property
    def customers(self) -> DataFrame:
        return self._aged(
            "customers", self._stored_or("customers", self._compute_customers)
        )

    @property
    def customer_metrics(self) -> DataFrame:
        """The customers mart metrics that need no ranking, i.e. all but churn, levels and segment."""
        return self._stored_or("customers", self._compute_metrics)

    @property
    def customer_ids(self) -> DataFrame:
        """The ids in the customers mart: every customer with a transaction."""
        return self._stored_or("customers", self._compute_customer_ids).select(
            "customer_id"
        )

    @cached_property
    def hot_customers(self) -> HotKeys:
        """Skewed customer keys with too many receipts for one task, computed once per source table version."""
        cache_key = self.inputs_version("customers").exact, SkewSettings.of(
            self.warehouse.spark
        )
        return get_or_compute(
            cache_key,
            lambda: hot_customers(
                self.tables.card_transactions, self.tables.counted_cards
            ),
        )

    @cached_property
    def hot_stores(self) -> HotKeys:
        """Skewed store keys with so many receipts that their customers may not fit in one task."""
        return find_hot_keys(self.tables.card_transactions, "transaction_store_id")

    def of_customers(self, customers: DataFrame) -> Marts:
        """Return marts with at least these customers' history and groups, and only theirs if no mart is stored."""
        if any(name in self.warehouse for name in MART_COLUMNS):
            return self
        customer_cards = stage(
            semi_join(self.tables.cards, customers, "customer_id"), "cards"
        )
        return Marts(self.tables.replacing(cards=customer_cards), self.warehouse)

    def as_of(self, day: date | None) -> Marts:
        """Return point-in-time marts as of the start of `day`, using only earlier transactions."""
        spark = self.warehouse.spark
        cutoff = timestamp_literal(day)
        tables = self.tables.replacing(
            card_transactions=filter_with_stats(
                self.tables.card_transactions, col("transaction_datetime") < cutoff
            ),
            date_formation_analysis=spark.range(1).select(
                cutoff.alias("analysis_formation")
            ),
        )
        return Marts(tables, Warehouse(spark))

    def inputs_version(self, name: str) -> TableVersion:
        """Return the combined version of a mart's source tables. If any is unknown, it matches no other version."""
        versions = [
            self.tables.version(table) or TableVersion(uuid4().hex, uuid4().hex)
            for table in _MART_INPUT_TABLES[name]
        ]
        versions.append(self.tables.version(EXCLUDED_CARDS) or TableVersion("", ""))
        return TableVersion(
            *(
                sha256(" ".join(parts).encode()).hexdigest()
                for parts in zip(*versions, strict=True)
            )
        )

    def stored_version(self, name: str) -> TableVersion:
        """Return the `inputs_version` recorded for the stored mart. Both fields are empty if there is none."""
        exact, _, origin = (self.warehouse.mark(f"built:{name}") or "").partition(" ")
        return TableVersion(exact, origin)

    def is_current(self, name: str) -> bool:
        """Return whether the stored mart was built from the exact current version of its source tables."""
        return self.stored_version(name).exact == self.inputs_version(name).exact

    def log_position(self, name: str) -> LogPosition | None:
        """Return the change log position at which the stored mart was last in sync with its sources, if known."""
        position = json.loads(self.warehouse.mark(f"position:{name}") or "null")
        return position and LogPosition(*position)

    def current_dates(self, name: str) -> dict[str, datetime | None]:
        """Return the `dates` to commit so that a mart is read as of the source tables' analysis date."""
        return {name: self.tables.now} if name in _AGEING_EXPRESSIONS else {}

    def date_of(self, name: str) -> datetime | None:
        """Return the analysis date of `customers` or `groups`: its own if stored, otherwise the source tables'."""
        if name not in self.warehouse:
            return self.tables.now
        iso_timestamp = self.warehouse.mark(_as_of_table_name(name))
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def stored(self, name: str) -> DataFrame:
        """Read the published columns of a stored mart."""
        return self._aged(name, self.warehouse.read(name)).select(MART_COLUMNS[name])

    def store(
        self, name: str, *, keep_current: bool = False, layout: Layout | None = None
    ) -> DataFrame:
        """Compute one mart, commit it as the stored snapshot, and return its published columns."""
        dates = self.current_dates(name)
        if not (keep_current and self.is_current(name)):
            can_reuse_warehouse = (
                "purchase_history" not in self.warehouse
                or self.is_current("purchase_history")
            )
            source_marts = Marts(
                self.tables,
                (
                    self.warehouse
                    if can_reuse_warehouse
                    else Warehouse(self.warehouse.spark)
                ),
            )
            compute = {
                "purchase_history": partial(source_marts._compute_history, whole=True),
                "periods": source_marts._compute_periods,
                "customers": source_marts._compute_customers,
                "groups": source_marts._compute_groups,
            }[name]
            versions = {name: self.inputs_version(name)}
            with staging_scope(self.warehouse.spark):
                self.commit(
                    Replace(name, compute(), layout), versions=versions, dates=dates
                )
        elif dates and self.date_of(name) != dates[name]:
            self.commit(dates=dates)
        return self.stored(name)

    def store_all(self, *, keep_current: bool = False) -> None:
        """Store all four marts in dependency order."""

        def store_chain(names: list[str]) -> None:
            for name in names:
                self.store(name, keep_current=keep_current)

        run_concurrently(self.warehouse.spark, store_chain, BUILD_CHAINS)

    def move_date(self, as_of: datetime | None) -> None:
        """Set the analysis date of the stored customers and groups marts without reading or writing their rows."""
        self.commit(
            dates={
                name: as_of for name in _AGEING_EXPRESSIONS if name in self.warehouse
            }
        )

    def commit(
        self,
        *changes: Change,
        versions: Mapping[str, TableVersion] | None = None,
        dates: Mapping[str, datetime | None] | None = None,
    ) -> None:
        """Commit changes to marts, recording the `inputs_version` they now reflect and their analysis dates."""
        spark, dates = self.warehouse.spark, dates or {}
        marks = {
            f"built:{name}": " ".join(version)
            for name, version in (versions or {}).items()
        }
        for name, version in (versions or {}).items():
            marks[f"position:{name}"] = json.dumps(self._position_of(name, version))
        marks |= {
            _as_of_table_name(name): as_of.isoformat() if as_of else ""
            for name, as_of in dates.items()
        }
        single_row = spark.range(1, numPartitions=1)
        date_changes = [
            Replace(
                _as_of_table_name(name),
                single_row.select(timestamp_literal(as_of).alias(AS_OF)),
            )
            for name, as_of in dates.items()
        ]
        self.warehouse.commit(*changes, *date_changes, marks=marks)
        # Mart views stay valid. Source views need a refresh, as this build may have used tables at a new location.
        for database in (
            (self.warehouse.mark(_PUBLISHED_TABLES) or "").split() if versions else ()
        ):
            if view_points_to(
                spark, database, "groups", self.warehouse.location("groups")
            ):
                self._publish_tables(database)

    def publish(
        self, database: str | None = None, *, with_tables: bool = False
    ) -> None:
        """Register the stored marts as views that reflect later commits, for every session sharing the catalog.

        Besides the four mart views, `monthly_history` exposes the history with `sales_month` for partition pruning,
        and `group_measures` exposes the groups with `purchase_count`. `with_tables` also publishes the source tables
        that the marts were last built from, plus `counted_cards` for the cards that are not excluded. Once
        a database has these source views, later calls keep them.
        """
        spark = self.warehouse.spark
        database = database or spark.catalog.currentDatabase()
        create_database(spark, database, self.warehouse.location("_catalog"))
        views = {
            **{name: (name, columns) for name, columns in MART_COLUMNS.items()},
            "monthly_history": ("purchase_history", [MONTH_COLUMN, *HISTORY_COLUMNS]),
            "group_measures": ("groups", [*GROUP_COLUMNS, "purchase_count"]),
        }
        for view, (name, columns) in views.items():
            if name in self.warehouse:
                publish_view(spark, database, view, self._view_query(name, columns))
        if with_tables or spark.catalog.tableExists(
            quote_identifier(database, "counted_cards")
        ):
            databases = {
                database,
                *(self.warehouse.mark(_PUBLISHED_TABLES) or "").split(),
            }
            self.warehouse.commit(
                marks={_PUBLISHED_TABLES: " ".join(sorted(databases))}
            )
            self._publish_tables(database)

    def _position_of(self, name: str, version: TableVersion) -> LogPosition | None:
        """Return the current change log position, or None if `version` is out of sync with the source tables."""
        position = LogPosition.current(self.tables, get_upstream_tables(name))
        return (
            position
            if position and version.exact == self.inputs_version(name).exact
            else None
        )

    def _view_query(self, name: str, columns: list[str]) -> str:
        source = parquet_path_identifier(self.warehouse.location(name))
        ageing_exprs = _AGEING_EXPRESSIONS.get(name, {})
        if ageing_exprs:
            as_of_table = parquet_path_identifier(
                self.warehouse.location(_as_of_table_name(name))
            )
            source = f"(SELECT *, (SELECT {AS_OF} FROM {as_of_table}) AS {AS_OF} FROM {source})"
        return f"SELECT {', '.join(f'{ageing_exprs.get(column, column)} AS {column}' for column in columns)} FROM {source}"

    def _publish_tables(self, database: str) -> None:
        def get_table_identifier(name: str) -> str:
            return parquet_path_identifier(self.tables.location(name))

        queries = {
            name: f"SELECT {', '.join(SCHEMAS[name].names)} FROM {get_table_identifier(name)}"
            for name in _MART_INPUT_TABLES["groups"]
        }
        queries["counted_cards"] = queries["cards"]
        if self.tables.version(EXCLUDED_CARDS):
            queries[
                "counted_cards"
            ] += f" ANTI JOIN {get_table_identifier(EXCLUDED_CARDS)} USING (customer_card_id)"
        for view, query in queries.items():
            publish_view(self.warehouse.spark, database, view, query)

    def _history_by_customer(self) -> tuple[DataFrame, HotKeys]:
        """Return the purchase history and its hot customer keys, which are processed separately.

        A small history without hot keys needs only one pass. A large one is staged regardless, so that pricing
        runs in balanced tasks and the staged size determines the downstream partition count.
        """
        if "purchase_history" in self.warehouse:
            history = self.history
            return history, find_hot_keys(
                history, "customer_id", *get_partition_count_args(history)
            )
        needs_staging = self.hot_customers or get_partition_count_args(
            self.tables.checks
        )
        return self.history_table if needs_staging else self.history, self.hot_customers

    def _aged(self, name: str, df: DataFrame) -> DataFrame:
        return (
            with_ageing_measures(df, _AGEING_EXPRESSIONS[name], self.date_of(name))
            if name in _AGEING_EXPRESSIONS
            else df
        )

    def _stored_or(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return self.warehouse.read(name) if name in self.warehouse else compute()

    def _compute_history(self, whole: bool = False) -> DataFrame:
        tables = self.tables
        receipt_tables = tables.card_transactions, tables.counted_cards, tables.checks
        return build_history_from_tables(
            *receipt_tables, tables.product_matrix, tables.trade_points, whole=whole
        )

    def _compute_periods(self) -> DataFrame:
        history = self.history
        return _distribute_pairs_for_write(
            history, compute_purchase_periods(history, self.tables.sku_group)
        )

    def _compute_groups(self, corrected: bool = False) -> DataFrame:
        history, hot_keys = self._history_by_customer()
        groups = compute_time_independent_group_measures(
            history, self.tables.sku_group, corrected=corrected, hot=hot_keys
        )
        return _distribute_pairs_for_write(history, groups)

    def _compute_customer_ids(self) -> DataFrame:
        used_cards = semi_join(
            self.tables.counted_cards, self.tables.card_transactions, "customer_card_id"
        )
        return used_cards.select("customer_id").distinct()

    def _compute_metrics(self) -> DataFrame:
        return customer_metrics(
            self.tables.card_transactions,
            self.tables.counted_cards,
            hot=self.hot_customers,
        )

    def _compute_customers(self) -> DataFrame:
        return rank_customers(stage(self._compute_metrics(), "customer-metrics"))


def get_upstream_tables(mart: str) -> list[str]:
    """Return the source tables that a mart depends on."""
    return [*_MART_INPUT_TABLES[mart], EXCLUDED_CARDS]


def open_marts(
    spark: SparkSession, data_dir: str, marts_dir: str | None = None
) -> Marts:
    """Open the marts for the tables in `data_dir`, using the snapshots stored in `marts_dir` if given."""
    marts = open_output_marts(spark, data_dir, marts_dir)
    if marts_dir and not any(name in marts.warehouse for name in MART_COLUMNS):
        raise FileNotFoundError(f"no mart is stored in {marts_dir}")
    return marts


def open_output_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Marts:
    """Open the marts for the tables in `data_dir`, for a job that writes them to `output_dir`."""
    return Marts(open_tables(spark, data_dir), Warehouse(spark, output_dir))


def _distribute_pairs_for_write(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Flag a large history's customer-group pairs as evenly partitioned by customer, so the write skips a shuffle."""
    return with_stats(
        pairs, TableStats(in_full_tasks=bool(get_partition_count_args(history)))
    )


def _as_of_table_name(mart: str) -> str:
    return f"{mart}_{AS_OF}"
