"""Upserts of incoming records into a table, with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tillwise.operators.records import loaded
from tillwise.plans.frames import with_match_flag
from tillwise.schema import PERSONAL_DATA, STORE_SKU, TableSpec


def get_latest_changes(
    records: DataFrame, spec: TableSpec, key_columns: Sequence[str]
) -> DataFrame:
    """Return the latest valid record per key by arrival order, projected to the table's columns."""
    latest = (
        loaded(records)
        .groupBy(*key_columns)
        .agg(max_by(struct(*spec.columns), "line_id").alias("row"))
    )
    return latest.select("row.*")


def upsert_customers(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert customers and mark each as `inserted`, `updated` or `unchanged`. Nulls also overwrite existing values."""
    row = struct(*PERSONAL_DATA.columns)
    old, new = col("old"), col("new")
    joined = existing.select("customer_id", row.alias("old")).join(
        changes.select("customer_id", row.alias("new")), "customer_id", "full"
    )
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return joined.select(
        coalesce(new, old).alias("row"), change_kind.alias("change_kind")
    ).select("row.*", "change_kind")


def upsert_prices(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the price list.

    Each changed store-product pair has one row, marked `replaced` or `inserted`. All other rows are marked `kept`.
    """
    unchanged = existing.join(changes, STORE_SKU, "left_anti").withColumn(
        "change_kind", lit("kept")
    )
    matched_keys = (
        existing.join(changes, STORE_SKU, "left_semi").select(STORE_SKU).distinct()
    )
    change_kind = when(col("was_listed"), "replaced").otherwise("inserted")
    upserted = with_match_flag(changes, matched_keys, "was_listed").withColumn(
        "change_kind", change_kind
    )
    return unchanged.unionByName(upserted.drop("was_listed"))
