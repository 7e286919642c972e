"""Jobs that summarize customer segments and track them over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwise.functions.times import subtract_days, timestamp_literal
from tillwise.marts import open_output_marts, open_marts
from tillwise.offers import STANDARD_REWARD_RULES, with_rewards
from tillwise.operators.reports import summarize_segments
from tillwise.operators.rewards import RewardRules, build_churn_report
from tillwise.operators.segments import (
    get_month_starts,
    segment_customers,
    count_segment_transitions,
    compute_snapshot_metrics,
)
from tillwise.plans.frames import run_concurrently, create_empty_df, union_all
from tillwise.plans.staging import get_output_folder, staging_scope
from tillwise.sources.tables import open_tables

_SNAPSHOT_SCHEMA = (
    "snapshot_date date, customer_id bigint, customer_churn_rate double, customer_segment int, "
    "customer_primary_store bigint"
)


def segment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    reward: RewardRules = STANDARD_REWARD_RULES,
    marts_dir: str | None = None,
) -> DataFrame:
    """Summarize each segment's size, revenue and number of reward-eligible customers."""
    marts = open_marts(spark, data_dir, marts_dir)
    return summarize_segments(with_rewards(marts.customers, marts, reward))


def segment_migration(
    spark: SparkSession, data_dir: str, *, days: int = 100
) -> DataFrame:
    """Count customer transitions between segments over the last `days` days; -1 denotes new customers."""
    tables = open_tables(spark, data_dir)
    return count_segment_transitions(
        tables.card_transactions, tables.counted_cards, tables.now, days
    )


def churn_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days_ahead: Sequence[int] = (0, 30, 90),
    reward: RewardRules = STANDARD_REWARD_RULES,
    database: str = "outlook",
) -> DataFrame:
    """Forecast each customer's churn, segment and reward, assuming no further visits.

    The customers and groups marts are written to `output_dir` unless already up to date, and published in `database`.
    Their analysis date is then set to each horizon in turn and finally restored, without rewriting either mart.
    `lapsed_groups` counts a customer's groups that exceed the reward's churn limit.
    """
    marts = open_output_marts(spark, data_dir, output_dir)
    run_concurrently(
        spark,
        lambda name: marts.store(name, keep_current=True),
        ["customers", "groups"],
    )
    marts.publish(database)
    analysis_date = marts.tables.now

    def forecast_churn(horizon_days: int) -> DataFrame:
        marts.move_date(subtract_days(analysis_date, -horizon_days))
        return build_churn_report(marts.customers, marts.groups, reward).select(
            lit(horizon_days).alias("days_ahead"), "*"
        )

    try:
        return union_all(map(forecast_churn, days_ahead))
    finally:
        marts.move_date(analysis_date)


def segment_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 12,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill point-in-time snapshots of every customer's segment as of the start of each recent month.

    Snapshots are written to the Parquet table `<output_dir>/segment_history`, partitioned by `snapshot_date`. Each
    partition is published independently. Existing partitions are skipped unless listed in `redo`, and the rest are
    computed in a single pass over the transactions.
    """
    tables = open_tables(spark, data_dir)
    output_folder = get_output_folder(spark, output_dir)
    partition_paths = {
        day: f"segment_history/snapshot_date={day}"
        for day in get_month_starts(tables.now, months)
    }
    schema = StructType.fromDDL(_SNAPSHOT_SCHEMA)

    def write_snapshot(snapshot: tuple[date, DataFrame]) -> None:
        day, metrics_df = snapshot
        output_folder.publish(
            partition_paths[day],
            segment_customers(metrics_df, day).select(schema.names[1:]).write.parquet,
        )

    if pending_dates := [
        day
        for day, path in partition_paths.items()
        if day in redo or not output_folder.exists(path)
    ]:
        as_of_filters = [
            col("transaction_datetime") < timestamp_literal(day)
            for day in pending_dates
        ]
        with staging_scope(spark):
            metrics_dfs = compute_snapshot_metrics(
                tables.card_transactions, tables.counted_cards, as_of_filters
            )
            run_concurrently(
                spark, write_snapshot, zip(pending_dates, metrics_dfs, strict=True)
            )
    if not partition_paths:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option(
        "basePath", output_folder.path("segment_history")
    )
    return reader.parquet(*map(output_folder.path, partition_paths.values())).select(
        schema.names
    )
