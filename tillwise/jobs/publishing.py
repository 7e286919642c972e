"""Jobs that expose the marts by name, and rewards and offers as functions, to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillwise.marts import Marts, open_marts
from tillwise.offers import to_common_offer_schema
from tillwise.plans.frames import union_all
from tillwise.plans.staging import stage
from tillwise.sources.stored import open_stored_tables
from tillwise.sql_functions import SCALAR_FUNCTIONS, TABLE_FUNCTIONS, publish_functions

# SQL function calls for the standard campaigns, plus stricter variants of three of them.
STANDARD_CALLS = {
    "reward": "reward_determination(3, 70, 30)",
    "reward_2": "reward_determination(churn_limit => 1, share_limit => 50, margin_share => 10)",
    "check_by_period": "offers_average_check(1, '05.02.2021 21.04.2022', NULL, 1.5, 4, 61, 25)",
    "check_by_count": "offers_average_check(2, NULL, 100, 1.15, 3, 70, 30)",
    "visits": "offers_visit_frequency(DATE '2022-09-01', DATE '2022-09-30', 3, 1500, 99, 15)",
    "visits_2": "offers_visit_frequency(DATE '2022-09-01', DATE '2022-09-30', 3, 1, 50, 10)",
    "cross_sell": "offers_cross_sell(3, 1500, 1, 150, 150)",
    "cross_sell_2": "offers_cross_sell(10, 1500, 1, 150, 0.5)",
}


def publish_offer_functions(
    spark: SparkSession, data_dir: str, *, marts_dir: str, database: str | None = None
) -> DataFrame:
    """Register the reward and offer SQL functions over the stored marts and return their names.

    The functions are available to every session that shares the catalog. This only needs to run once, as all published
    names and functions pick up later mart rebuilds and refreshes automatically. Spark resolves table functions only in
    the current database, so callers in another database must `USE` this one first.
    """
    publish_functions(open_marts(spark, data_dir, marts_dir), database)
    return spark.range(1).select(
        explode(lit([*TABLE_FUNCTIONS, *SCALAR_FUNCTIONS])).alias("function_name")
    )


def sql_offer_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Store and publish the tables, marts and functions, then query the standard campaigns from a new SQL session.

    A new `output_dir` is first seeded from `data_dir`. Returns the rows of every call, tagged with `call_name`.
    """
    stored_tables = open_stored_tables(spark, data_dir, output_dir)
    stored_tables.seed()
    marts = Marts(stored_tables.tables, stored_tables.warehouse)
    marts.store_all(keep_current=True)
    publish_functions(marts, database)

    sql_session = spark.newSession()
    sql_session.catalog.setCurrentDatabase(database or spark.catalog.currentDatabase())

    def run_call(call_name: str) -> DataFrame:
        offers_df = to_common_offer_schema(
            sql_session.sql(f"SELECT * FROM {STANDARD_CALLS[call_name]}")
        )
        return stage(
            offers_df.select(lit(call_name).alias("call_name"), "*"), call_name
        )

    return union_all(map(run_call, STANDARD_CALLS))
