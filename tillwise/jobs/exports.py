"""Jobs that export the stored tables as delimited text that can be re-imported losslessly.

Each export is a directory of part files at `<output_dir>/<table>.<format>`. Once complete, a new export
replaces the previous one, which is archived under `<output_dir>/_replaced`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwise.functions.delimited import split_fields
from tillwise.operators.records import field_measures
from tillwise.plans.frames import run_concurrently, union_all
from tillwise.plans.staging import get_output_folder
from tillwise.schema import CARD_TRANSACTIONS, TableSpec, table_spec, get_table_specs
from tillwise.sources.files import DELIMITERS, export_table, read_lines, read_table
from tillwise.sources.tables import open_tables


def export_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Export the stored tables as CSV and TSV, and return summary statistics for the written files.

    `tables` limits the export to a subset of the eight tables.
    """
    source_tables = open_tables(spark, data_dir)
    folder = get_output_folder(spark, output_dir)

    def export_with_stats(spec_and_format: tuple[TableSpec, str]) -> DataFrame:
        spec, file_format = spec_and_format
        name = f"{spec.name}.{file_format}"
        delimiter = DELIMITERS[file_format]
        export_table(folder, name, source_tables[spec.name], spec, delimiter)
        return _compute_export_stats(
            read_table(spark, folder.path(name), spec, delimiter), spec, file_format
        )

    return union_all(
        run_concurrently(
            spark, export_with_stats, product(get_table_specs(tables), DELIMITERS)
        )
    )


def export_delimited(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "personal_data",
    delimiter: str = "|",
    extension: str = "csv",
) -> DataFrame:
    """Export one table as `<table>.<extension>` with the given delimiter, and return the records as written."""
    spec = table_spec(table)
    folder = get_output_folder(spark, output_dir)
    name = f"{table}.{extension}"
    export_table(folder, name, open_tables(spark, data_dir)[table], spec, delimiter)
    return read_lines(spark, folder.path(name), spec, delimiter).select("line_text")


def export_transactions_delimited(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delimiter: str = ";",
) -> DataFrame:
    """Export the receipt headers, and return each written line with the transaction ID from its first field."""
    lines = export_delimited(
        spark, data_dir, output_dir, table=CARD_TRANSACTIONS.name, delimiter=delimiter
    )
    first_field = split_fields(col("line_text"), lit(delimiter))[0]
    return lines.select(first_field.cast("long").alias("transaction_id"), "line_text")


def _compute_export_stats(
    df: DataFrame, spec: TableSpec, file_format: str
) -> DataFrame:
    return df.agg(
        lit(spec.name).alias("table_name"),
        lit(file_format).alias("file_format"),
        count("*").alias("row_count"),
        *(metric.alias(name) for name, metric in field_measures(spec).items()),
    )
