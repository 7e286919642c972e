"""Physical layout of the stored tables: partitioning, sort order and bucketing.

Sales are partitioned by month, so corrections rewrite only the affected months and date ranges prune the rest.
Customer and store tables have no time column and are hash-partitioned into a fixed number of shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

MONTH_COLUMN = "sales_month"
# Month partition for rows with no timestamp and for receipt lines with no header.
UNDATED_PARTITION = "undated"
# The ingestion batch that added the lines to a warehouse; 0 for its initial data.
DELIVERY_COLUMN = "delivery"

# Config key for the number of shards in a new table.
SHARDS_CONF = "spark.tillwise.shards"
_DEFAULT_SHARDS = 8

# Each bucket is one task, whose sorts and windows need about 80 times the receipt lines' compressed size in memory.
_TARGET_BUCKET_BYTES = 8 * 2**20
# The upper bound is Spark's maximum bucket count.
_BUCKET_COUNT_RANGE = (8, 100_000)


class Layout(NamedTuple):
    """A table's physical layout, preserved across all later writes.

    The table is partitioned by the `partition` column, which is derived from the SQL expression `rule` if the input
    lacks it. Files are sorted by `key` and have a Bloom filter on it if `is_unique` is set. If `buckets` is set, the
    key is hashed into that many buckets and each file holds only one. Every write counts the most frequent values
    of the columns in `weighed`.
    """

    partition: str | None = None
    rule: str | None = None
    key: str | None = None
    is_unique: bool = False
    weighed: Sequence[str] = ()
    buckets: int | None = None

    @property
    def partitions(self) -> list[str]:
        return [self.partition] if self.partition else []

    def for_new_table(self, spark: SparkSession) -> Layout:
        """Return the layout with the session's shard count substituted into `rule`."""
        num_shards = int(spark.conf.get(SHARDS_CONF, str(_DEFAULT_SHARDS)))
        return self._replace(
            rule=self.rule and self.rule.replace("{shards}", str(num_shards))
        )

    def placed(self, df: DataFrame) -> DataFrame:
        """Return `df` with the partition column, if any, as a string, deriving it from `rule` if missing."""
        if not self.partition:
            return df
        if self.partition not in df.columns and not self.rule:
            raise ValueError(
                f"rows of {', '.join(df.columns)} must bring their {self.partition}"
            )
        value = col(self.partition) if self.partition in df.columns else expr(self.rule)
        return df.withColumn(self.partition, value.cast("string"))


def partition_by_month(time_col: str, key: str | None = None) -> Layout:
    """Return a layout partitioned by the month of `time_col`."""
    return Layout(
        MONTH_COLUMN,
        f"coalesce(left(CAST(CAST({time_col} AS DATE) AS STRING), 7), '{UNDATED_PARTITION}')",
        key or time_col,
    )


def partition_by_shard(key: str) -> Layout:
    """Return a layout partitioned into shards by the hash of the `key` column."""
    return Layout("shard", f"pmod(xxhash64({key}), {{shards}})", key)


def choose_bucket_count(table_bytes: int) -> int:
    """Choose a bucket count for a table of the given size."""
    min_buckets, max_buckets = _BUCKET_COUNT_RANGE
    return min(max(table_bytes // _TARGET_BUCKET_BYTES, min_buckets), max_buckets)


def month_partition(time_col: str = "transaction_datetime") -> Column:
    """Return the month partition value for `time_col`: `yyyy-MM`, or `undated` if it is null."""
    return expr(partition_by_month(time_col).rule).alias(MONTH_COLUMN)


def month_partition_overlaps(start: date | None, end: date | None) -> Column:
    """Return a predicate for partitions overlapping `start` to `end`, inclusive. It is false if either is None."""
    if start is None or end is None:
        return lit(False)
    return col(MONTH_COLUMN).between(start.isoformat()[:7], end.isoformat()[:7])


LAYOUTS = {
    "personal_data": partition_by_shard("customer_id")._replace(is_unique=True),
    "cards": Layout(key="customer_card_id", is_unique=True),
    "sku_group": Layout(key="group_id", is_unique=True),
    "product_matrix": Layout(key="sku_id", is_unique=True),
    "trade_points": partition_by_shard("transaction_store_id"),
    "card_transactions": partition_by_month(
        "transaction_datetime", "transaction_id"
    )._replace(is_unique=True, weighed=["customer_card_id", "transaction_store_id"]),
    "checks": Layout(
        MONTH_COLUMN, key="transaction_id", weighed=["transaction_id", "sku_id"]
    ),
    "import_lines": Layout(DELIVERY_COLUMN, "0"),
    "transaction_feed": Layout(weighed=["customer_card_id"]),
    "check_feed": Layout(weighed=["message_id", "sku_id"]),
    "purchase_history": partition_by_month(
        "transaction_datetime", "customer_id"
    )._replace(weighed=["customer_id"]),
    "periods": partition_by_shard("customer_id"),
    "groups": partition_by_shard("customer_id"),
}
