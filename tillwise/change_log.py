"""Read the `table_changes` log to find changes since a result was built and the receipts they affect."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, explode, xxhash64

from tillwise.operators.history import build_customer_visits
from tillwise.plans.bitmaps import IdBitmap
from tillwise.plans.frames import can_broadcast, semi_join, union_all
from tillwise.plans.pruning import prune_by_ids, prefilter_by_batch, semi_join_batch
from tillwise.plans.staging import stage
from tillwise.schema import STORE_SKU
from tillwise.sources.stored import (
    CHANGE_LOG,
    HEADERS,
    LINES,
    RESET,
    get_last_change_id,
)
from tillwise.sources.tables import Tables

_RECEIPT_COLUMNS = [
    "transaction_id",
    "customer_card_id",
    "transaction_datetime",
    "transaction_store_id",
]


class LogPosition(NamedTuple):
    """A change log position for a set of tables. `unlogged` hashes the versions of tables the log does not cover."""

    commit: str
    change_id: int
    unlogged: str

    @classmethod
    def current(
        cls, tables: Tables, table_names: Collection[str]
    ) -> LogPosition | None:
        """Return the current log position, or None if the tables have no change log."""
        source = tables.holder(CHANGE_LOG)
        if source is None:
            return None
        unlogged_versions = [
            (name, tables.version(name))
            for name in table_names
            if tables.holder(name) is not source
        ]
        return cls(
            source.latest_commit(),
            get_last_change_id(source),
            sha256(json.dumps(unlogged_versions).encode()).hexdigest(),
        )


@dataclass(frozen=True)
class LoggedChanges:
    """A batch of change log `rows`, with the `changed` table names and the current `tables`."""

    tables: Tables
    rows: DataFrame
    changed: frozenset[str]

    @classmethod
    def since(
        cls, start: LogPosition, tables: Tables, table_names: Collection[str]
    ) -> LoggedChanges | None:
        """Return all changes to `table_names` after `start`, or None if the row-level history is incomplete.

        The history is incomplete if a table was overwritten, had rows erased, or changed in an unlogged commit.
        """
        current_position = LogPosition.current(tables, table_names)
        if current_position is None or current_position.unlogged != start.unlogged:
            return None
        commits = tables.holder(CHANGE_LOG).changed_since(start.commit)
        if commits is None or any(
            CHANGE_LOG not in changed and changed.intersection(table_names)
            for changed in commits
        ):
            return None
        changes_df = tables[CHANGE_LOG].filter(
            (col("change_id") > start.change_id) & col("table_name").isin(*table_names)
        )
        reset_by_table = dict(
            changes_df.groupBy("table_name")
            .agg(bool_or(col("image") == RESET))
            .collect()
        )
        return (
            None
            if any(reset_by_table.values())
            else cls(tables, changes_df, frozenset(reset_by_table))
        )

    def touched_visits(
        self, repriced_cache: dict[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return the visits affected by changes to receipts, cards, line items, prices, products or groups.

        Both the before and after images of a receipt are included, each joined to every previous and current holder
        of its card. Finding repriced receipts is expensive, so `repriced_cache` stores them for other calls over the
        same log range.
        """
        tables = self.tables
        headers_df = self.tables.card_transactions

        def get_changes(table_name: str) -> DataFrame:
            return self.rows.filter(col("table_name") == table_name)

        def find_receipts_with_products(products_df: DataFrame) -> DataFrame:
            return semi_join(
                headers_df,
                semi_join_batch(tables.checks, products_df, "sku_id"),
                "transaction_id",
            )

        def find_repriced_receipts(prices_df: DataFrame) -> DataFrame:
            sales_df = IdBitmap(prices_df, "sku_id").possible(
                prune_by_ids(tables.checks, prices_df, "sku_id")
            )
            baskets_df = sales_df.groupBy("transaction_id").agg(
                collect_set("sku_id").alias("sku_id")
            )
            store_baskets_df = baskets_df.join(
                prefilter_by_batch(headers_df, prices_df, "transaction_store_id"),
                "transaction_id",
            )
            candidates_df = store_baskets_df.withColumn("sku_id", explode("sku_id"))
            if not can_broadcast(prices_df):
                store_sku_hash = xxhash64(*STORE_SKU).alias("listing")
                candidates_df = IdBitmap(
                    prices_df.select(store_sku_hash), "listing"
                ).possible(candidates_df.select("*", store_sku_hash))
            return (
                semi_join(candidates_df, prices_df, *STORE_SKU)
                .select(_RECEIPT_COLUMNS)
                .distinct()
            )

        def find_repriced_receipts_cached(prices_df: DataFrame) -> DataFrame:
            version = tables.version("trade_points").exact
            if version not in repriced_cache:
                repriced_cache[version] = stage(
                    find_repriced_receipts(prices_df), "repriced-receipts"
                )
            return repriced_cache[version]

        receipt_lookups = {
            "cards": lambda cards_df: semi_join_batch(
                headers_df, cards_df, "customer_card_id"
            ),
            LINES: lambda lines_df: semi_join_batch(
                headers_df, lines_df, "transaction_id"
            ),
            "trade_points": (
                find_repriced_receipts
                if repriced_cache is None
                else find_repriced_receipts_cached
            ),
            "product_matrix": find_receipts_with_products,
            "sku_group": lambda groups_df: find_receipts_with_products(
                semi_join(tables.product_matrix, groups_df, "group_id")
            ),
        }
        receipts = [
            get_changes(HEADERS),
            *(
                lookup(get_changes(name))
                for name, lookup in receipt_lookups.items()
                if name in self.changed
            ),
        ]
        receipts = stage(
            union_all(df.select(_RECEIPT_COLUMNS) for df in receipts),
            "touched-receipts",
        )
        cards_df = semi_join_batch(tables.cards, receipts, "customer_card_id")
        return build_customer_visits(
            receipts,
            cards_df.union(get_changes("cards").select(cards_df.columns)).distinct(),
        )
