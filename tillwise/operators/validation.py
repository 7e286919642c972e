"""Bulk validation of table constraints over stored rows, incoming records or both.

Every check reports violations as (table_name, rule, column_name, value, row_count), one row per
offending value. All well-formed import lines are checked, even if they violate another rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tillwise.functions.delimited import parse_value
from tillwise.functions.text_rules import TEXT_RULES, matches_text_rule
from tillwise.plans.frames import anti_join, union_all
from tillwise.schema import ANALYSIS_DATE, STORED_TABLES, TableSpec
from tillwise.sources.deliveries import parse_lines, get_field_text
from tillwise.sources.tables import Tables

ColumnsByTable = Sequence[tuple[TableSpec, Sequence[str]]]


def find_text_violations(
    tables: Tables | None, lines: DataFrame | None, rule: str
) -> DataFrame:
    """Find values that violate the given text format rule. Nulls always pass."""
    columns = [
        (
            spec,
            [
                column
                for column, column_rule in spec.text_rules.items()
                if column_rule == rule
            ],
        )
        for spec in STORED_TABLES.values()
    ]
    values = _unpivot_columns(tables, lines, columns)
    return _format_violations(
        _count_values(values.filter(~matches_text_rule(col("value"), rule))), rule
    )


def find_null_violations(tables: Tables | None, lines: DataFrame | None) -> DataFrame:
    """Find id columns that contain nulls."""
    values = _unpivot_columns(
        tables, lines, [(spec, spec.id_columns) for spec in STORED_TABLES.values()]
    )
    return _format_violations(
        _count_values(values.filter(col("value").isNull())), "not_null"
    )


def find_primary_key_violations(
    tables: Tables | None, lines: DataFrame | None
) -> DataFrame:
    """Find duplicate non-null primary keys."""
    columns = [
        (spec, [spec.primary_key])
        for spec in STORED_TABLES.values()
        if spec.primary_key
    ]
    key_counts = _count_values(
        _unpivot_columns(tables, lines, columns).filter(col("value").isNotNull())
    )
    return _format_violations(key_counts.filter(col("row_count") > 1), "primary_key")


def find_foreign_key_violations(
    tables: Tables | None, lines: DataFrame | None
) -> DataFrame:
    """Find non-null foreign keys with no parent row. Keys are aggregated before the join to avoid skew."""
    child_specs = [spec for spec in STORED_TABLES.values() if spec.parent]
    parent_specs = [
        STORED_TABLES[name]
        for name in dict.fromkeys(spec.parent for spec in child_specs)
    ]
    foreign_keys = _unpivot_columns(
        tables, lines, [(spec, [spec.foreign_key]) for spec in child_specs]
    )
    parent_keys = _unpivot_columns(
        tables, lines, [(spec, [spec.primary_key]) for spec in parent_specs]
    )
    orphans = anti_join(
        _count_values(foreign_keys.filter(col("value").isNotNull())),
        parent_keys,
        "column_name",
        "value",
    )
    return _format_violations(orphans, "foreign_key")


def find_analysis_date_violations(tables: Tables) -> DataFrame:
    """Report one violation with the count of non-null analysis dates, unless that count is exactly one."""
    (column,) = ANALYSIS_DATE.columns
    date_summary = tables.date_formation_analysis.agg(
        F.max(column).alias("value"), count(column).alias("row_count")
    )
    labelled_summary = date_summary.withColumns(
        {"table_name": lit(ANALYSIS_DATE.name), "column_name": lit(column)}
    )
    return _format_violations(
        labelled_summary.filter(col("row_count") != 1), "single_date"
    )


def find_all_violations(tables: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Run every constraint check and union the violations into one report."""
    return union_all(
        [
            *(find_text_violations(tables, lines, rule) for rule in TEXT_RULES),
            find_null_violations(tables, lines),
            find_primary_key_violations(tables, lines),
            find_foreign_key_violations(tables, lines),
            find_analysis_date_violations(tables),
        ]
    )


def _unpivot_columns(
    tables: Tables | None, lines: DataFrame | None, columns: ColumnsByTable
) -> DataFrame:
    """Unpivot columns of the same type into (table_name, column_name, value), scanning each source once."""
    columns = [(spec, names) for spec, names in columns if names]
    sources = [] if lines is None else [_unpivot_import_lines(lines, columns)]
    if tables is not None:
        sources += [
            tables[spec.name].unpivot(
                lit(spec.name).alias("table_name"), names, "column_name", "value"
            )
            for spec, names in columns
        ]
    return union_all(sources)


def _unpivot_import_lines(lines: DataFrame, columns: ColumnsByTable) -> DataFrame:
    def build_field_struct(spec: TableSpec, name: str) -> Column:
        value = parse_value(
            get_field_text(spec.columns.index(name)), spec.schema[name].dataType
        )
        return struct(lit(name).alias("column_name"), value.alias("value"))

    table_name = col("table_name")
    specs = [spec for spec, _ in columns]
    field_arrays = [
        when(
            table_name == spec.name,
            array(*(build_field_struct(spec, name) for name in names)),
        )
        for spec, names in columns
    ]
    parsed = parse_lines(
        lines.filter(table_name.isin([spec.name for spec in specs])), specs
    )
    return parsed.filter(col("reason").isNull()).select(
        table_name, inline(coalesce(*field_arrays))
    )


def _count_values(values: DataFrame) -> DataFrame:
    return values.groupBy("table_name", "column_name", "value").agg(
        count("*").alias("row_count")
    )


def _format_violations(value_counts: DataFrame, rule: str) -> DataFrame:
    return value_counts.select(
        "table_name",
        lit(rule).alias("rule"),
        "column_name",
        col("value").cast("string"),
        "row_count",
    )
