"""Sessionization of receipts into shopping trips per customer and store, based on an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillwise.functions.numbers import sum_money
from tillwise.functions.times import time_bucket

TRIP_PARTITION_KEY = ["customer_id", "transaction_store_id"]
TRIP_KEY = [*TRIP_PARTITION_KEY, "trip_start"]


def build_partial_trips(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate dated visits into time buckets of length `gap`. Visits in one bucket belong to the same trip."""
    timestamp = col("transaction_datetime")
    receipts = visits.filter(timestamp.isNotNull()).withColumns(
        {
            "trip_start": timestamp,
            "trip_end": timestamp,
            "transaction_count": lit(1),
            "trip_summ": col("transaction_summ"),
        }
    )
    return _aggregate_trips(receipts, time_bucket(timestamp, gap))


def merge_trips(partial_trips: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial and existing trips that overlap or are within `gap` of each other.

    A customer has at most one partial trip and one existing trip per store and time bucket, so window
    partition size is bounded by the number of buckets rather than the number of receipts.
    """
    trip_window = Window.partitionBy(*TRIP_PARTITION_KEY).orderBy(
        "trip_start", "trip_end"
    )
    max_previous_end = F.max("trip_end").over(
        trip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = partial_trips.withColumn(
        "starts_trip", col("trip_start") - max_previous_end > gap
    ).withColumn("trip_number", count_if("starts_trip").over(trip_window))
    return _aggregate_trips(numbered, col("trip_number"))


def _aggregate_trips(partial_trips: DataFrame, grouping_key: Column) -> DataFrame:
    return (
        partial_trips.groupBy(*TRIP_PARTITION_KEY, grouping_key.alias("together"))
        .agg(
            F.min("trip_start").alias("trip_start"),
            F.max("trip_end").alias("trip_end"),
            F.sum("transaction_count").alias("transaction_count"),
            sum_money("trip_summ").alias("trip_summ"),
        )
        .drop("together")
    )
