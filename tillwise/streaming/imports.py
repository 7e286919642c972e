"""Streaming ingestion of receipt lines from incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.operators.records import checked_records, loaded, set_aside
from tillwise.schema import CHECKS
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Append, Change, Warehouse
from tillwise.streaming.runner import TableStream


def stream_imported_checks(
    lines: DataFrame, tables: Tables, warehouse: Warehouse
) -> TableStream:
    """Append valid `checks` lines to `imported_checks` and rejected lines to `imported_checks_quarantine`."""
    table = "imported_checks"

    def build_changes(batch: DataFrame) -> list[Change]:
        records = checked_records(batch, CHECKS, tables)
        return [
            Append(table, loaded(records).select("file_name", *CHECKS.columns)),
            Append(f"{table}_quarantine", set_aside(records)),
        ]

    return TableStream(warehouse, table, lines, build_changes)
