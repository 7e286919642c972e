"""Jobs that build the data marts and expose their intermediate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tillwise.functions.times import subtract_days
from tillwise.marts import MART_COLUMNS, Marts, open_output_marts, open_marts
from tillwise.models.misuse import compute_misuse_scores
from tillwise.operators import margins
from tillwise.operators.groups import GROUP_MEASURES
from tillwise.operators.history import CUSTOMER_GROUP_KEY
from tillwise.operators.visits import (
    RECENT_VISIT_COUNT,
    get_latest_visits,
    compute_store_shares,
)
from tillwise.plans.frames import estimate_size_bytes, count_nulls, union_all
from tillwise.sources.layouts import LAYOUTS, choose_bucket_count
from tillwise.sources.stored import StoredTables, open_stored_tables
from tillwise.sources.tables import EXCLUDED_CARDS, open_tables
from tillwise.sources.warehouse import Warehouse

SEGMENT_GROUP_REPORT_SQL = """
WITH members AS (
    SELECT customer_id, coalesce(customer_segment, 0) AS customer_segment FROM customers
), purchases AS (
    SELECT customer_id, group_id, count(*) AS transactions, sum(group_summ_paid) AS paid
    FROM purchase_history
    GROUP BY customer_id, group_id
), cells AS (
    SELECT customer_segment, group_id, count(*) AS customer_count, sum(transactions) AS transaction_count,
           sum(paid) AS summ_paid, avg(group_frequency) AS mean_frequency, avg(group_affinity_index) AS mean_affinity
    FROM groups
    JOIN purchases USING (customer_id, group_id)
    JOIN periods USING (customer_id, group_id)
    JOIN members USING (customer_id)
    GROUP BY customer_segment, group_id
)
SELECT customer_segment, group_id, customer_count, customer_count / segment_size AS customer_share,
       transaction_count, summ_paid, mean_frequency, mean_affinity
FROM cells
JOIN (SELECT customer_segment, count(*) AS segment_size FROM members GROUP BY customer_segment) USING (customer_segment)
"""


def materialize_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Write all four marts, register them in the catalog, and return summary statistics for each snapshot."""
    marts = open_output_marts(spark, data_dir, output_dir)
    marts.store_all()
    marts.publish(database)
    return union_all(
        marts.stored(name).agg(
            lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_nulls(columns).alias("null_fields"),
        )
        for name, columns in MART_COLUMNS.items()
    )


def catalog_segment_group_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Register the marts in the catalog, then query them by name from a new session to report purchases by segment."""
    materialize_marts(spark, data_dir, output_dir, database=database)
    report_session = spark.newSession()
    report_session.catalog.setCurrentDatabase(
        database or spark.catalog.currentDatabase()
    )
    return report_session.sql(SEGMENT_GROUP_REPORT_SQL)


def exclude_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    card_ids: Sequence[int] = (),
    misuse_threshold: float | None = None,
) -> DataFrame:
    """Exclude cards from all marts, segments and offers subsequently built from `data_dir`.

    Overwrites any existing exclusion list with `card_ids` and, if `misuse_threshold` is set, every card that
    `card_misuse_scores` flags at that threshold.
    """
    tables = open_tables(spark, data_dir)
    excluded_cards = tables.cards.filter(
        col("customer_card_id").isin(list(card_ids))
    ).select("customer_card_id")
    if misuse_threshold is not None:
        scores = compute_misuse_scores(
            tables.cards, tables.card_transactions, tables.checks, misuse_threshold
        )
        excluded_cards = excluded_cards.union(
            scores.filter("flagged").select("customer_card_id")
        ).distinct()
    warehouse = Warehouse(spark, data_dir)
    warehouse.commit(
        *StoredTables(tables, warehouse).replacing({EXCLUDED_CARDS: excluded_cards})
    )
    return warehouse.read(EXCLUDED_CARDS)


def purchase_history_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `purchase_history` mart: cost, gross and paid amounts per customer, transaction and group."""
    return open_output_marts(spark, data_dir, output_dir).store("purchase_history")


def periods_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `periods` mart: purchase dates, purchase frequency and minimum discount per customer and group.

    Reuses the purchase history in `output_dir` if it is up to date with the source tables.
    """
    return open_output_marts(spark, data_dir, output_dir).store("periods")


def customers_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `customers` mart: average check, visit frequency, churn, segment and primary store."""
    return open_output_marts(spark, data_dir, output_dir).store("customers")


def groups_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `groups` mart: affinity, churn, stability, margin and discount usage per customer and group.

    Reuses the purchase history in `output_dir` if it is up to date with the source tables.
    """
    return open_output_marts(spark, data_dir, output_dir).store("groups")


def bucketed_groups_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket receipts by transaction and purchase history by customer, then write the `groups` mart from them.

    Later builds in `output_dir` join lines to headers and compute customer-group metrics without a shuffle.
    Imports, merges and rebuilds preserve the bucketing. Bucketed stages run one task per bucket, and each monthly
    partition has one file per bucket. The default is one bucket per 8 MB of receipt lines, with a minimum of eight.
    """
    stored_tables = open_stored_tables(spark, data_dir, output_dir)
    buckets = buckets or choose_bucket_count(
        estimate_size_bytes(stored_tables.tables.checks)
    )
    stored_tables.bucket_receipts(buckets)
    marts = Marts(stored_tables.tables, stored_tables.warehouse)
    marts.store(
        "purchase_history", layout=LAYOUTS["purchase_history"]._replace(buckets=buckets)
    )
    return marts.store("groups")


def groups_mart_corrected(
    spark: SparkSession, data_dir: str, *, marts_dir: str | None = None
) -> DataFrame:
    """Return the corrected group metrics, which count transactions, sum margins and treat each group separately."""
    groups = open_marts(spark, data_dir, marts_dir).corrected_groups
    return groups.select(
        *CUSTOMER_GROUP_KEY, "group_purchase", "group_frequency", *GROUP_MEASURES
    )


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each receipt line with its customer, its product group and the selling store's prices."""
    return open_marts(spark, data_dir).priced_lines


def customer_recent_stores(
    spark: SparkSession, data_dir: str, *, count: int = RECENT_VISIT_COUNT
) -> DataFrame:
    """List the stores of each customer's `count` latest transactions."""
    latest_visits = get_latest_visits(open_marts(spark, data_dir).visits, count)
    return latest_visits.select(
        "customer_id",
        "visit_rank",
        "transaction_id",
        "transaction_datetime",
        "transaction_store_id",
    )


def customer_store_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's stores by their share of the customer's transactions."""
    return compute_store_shares(open_marts(spark, data_dir).visits)


def group_purchase_gaps(
    spark: SparkSession, data_dir: str, *, marts_dir: str | None = None
) -> DataFrame:
    """Compute purchase intervals per customer and group, with each one's deviation from the typical interval."""
    return open_marts(spark, data_dir, marts_dir).purchase_gaps


def group_margin_by_period(
    spark: SparkSession, data_dir: str, *, days: int = 100, marts_dir: str | None = None
) -> DataFrame:
    """Report the all-time margin of customer-group pairs with a purchase in the last `days` days."""
    marts = open_marts(spark, data_dir, marts_dir)
    return margins.compute_recent_pair_margins(
        marts.history, marts.tables.sku_group, marts.tables.now, days
    )


def group_margin_by_count(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 4,
    days: int = 100,
    marts_dir: str | None = None,
) -> DataFrame:
    """Report the all-time margin of customer-group pairs that are active as of the customer's latest transactions."""
    marts = open_marts(spark, data_dir, marts_dir)
    tables = marts.tables
    history = marts.history_table
    return margins.compute_current_pair_margins(
        history, marts.visits, tables.sku_group, tables.now, count, days
    )


def group_margin_recent_days(
    spark: SparkSession, data_dir: str, *, days: int = 100, marts_dir: str | None = None
) -> DataFrame:
    """Sum the margin earned per customer and group in the last `days` days."""
    marts = open_marts(spark, data_dir, marts_dir)
    analysis_time = marts.tables.now
    return margins.compute_earned_margins_by_days(
        marts.history_between(subtract_days(analysis_time, days), analysis_time),
        analysis_time,
        days,
    )


def group_margin_recent_transactions(
    spark: SparkSession, data_dir: str, *, count: int = 4, marts_dir: str | None = None
) -> DataFrame:
    """Sum the margin earned per customer and group in the customer's `count` latest transactions."""
    marts = open_marts(spark, data_dir, marts_dir)
    return margins.compute_earned_margins_by_transactions(
        marts.history, marts.visits, count
    )
