"""Register stored tables as views in the Spark catalog.

Each view reads the table's directory, which Spark lists again for every query. All sessions that share the
catalog therefore see each change as soon as it is committed, without a refresh.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession

_VIEW_COMMENT = "Published by tillwise"

_lock = Lock()


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database in the catalog if it does not exist."""
    with _lock:
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE {quote_identifier(database)} LOCATION {quote_literal(location)}"
            )


def publish_view(spark: SparkSession, database: str, name: str, query: str) -> None:
    """Create a view or atomically replace its query. Raise ValueError if tillwise does not own the existing table.

    The view lasts as long as the catalog: permanently with a metastore, otherwise until the application ends.
    """
    view = quote_identifier(database, name)
    with _lock:
        if not spark.catalog.tableExists(view):
            spark.sql(
                f"CREATE VIEW {view} COMMENT {quote_literal(_VIEW_COMMENT)} AS {query}"
            )
        elif spark.catalog.getTable(view).description == _VIEW_COMMENT:
            spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            raise ValueError(
                f"the catalog has another table named {view}; publish to a different database"
            )


def view_points_to(
    spark: SparkSession, database: str, name: str, location: str
) -> bool:
    """Return whether the view exists and reads the files at `location`."""
    view = quote_identifier(database, name)
    if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(
        view
    ):
        return False
    return (
        parquet_path_identifier(location)
        in spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
    )


def parquet_path_identifier(location: str) -> str:
    """Return the SQL identifier for the Parquet files at `location`."""
    return f"parquet.{quote_identifier(location)}"


def quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
