"""Helpers for building test input from plain tuples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.schema import SCHEMAS
from tillwise.sources.tables import open_tables


def create_arrow_table(schema: StructType, rows: Sequence[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table. Decimals may be numbers or strings, and timestamps may be ISO strings."""

    def coerce(value: object, data_type: DataType) -> object:
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
            return datetime.fromisoformat(value)
        return value

    records = [
        {
            c.name: coerce(value, c.dataType)
            for c, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Sequence[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write the given tables to a data directory, creating all other tables empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_rows(data_dir: str | Path, name: str, rows: Sequence[Sequence]) -> None:
    """Atomically add a Parquet file to a table, so that a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / ".arriving"
    pq.write_table(create_arrow_table(SCHEMAS[name], rows), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def snapshot_to_parquet(
    spark: SparkSession, make_data_dir: Callable[..., str], data_dir: str
) -> str:
    """Snapshot the current tables to a new data directory for DuckDB to read."""
    tables = open_tables(spark, data_dir)
    return make_data_dir(
        **{name: tables[name].collect() for name in SCHEMAS if tables.version(name)}
    )


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
    ]


def build_delivered_lines(
    *files: tuple[str, str, Sequence[str | None]], first_id: int = 1
) -> list[tuple]:
    """Build `import_lines` rows from CSV files, each given as (table, file name, lines)."""
    lines = [(name, table, ",", text) for table, name, texts in files for text in texts]
    return [(line_id, *line) for line_id, line in enumerate(lines, first_id)]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_data_files(root_dir: str | Path) -> set[str]:
    """Return the relative paths of the Parquet files under a directory, skipping hidden paths as readers do."""
    paths = (
        path.relative_to(root_dir)
        for path in Path(root_dir).rglob("*.parquet")
        if path.is_file()
    )
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def get_parent_dirs(files: set[str]) -> set[str]:
    return {str(Path(file).parent) for file in files}
