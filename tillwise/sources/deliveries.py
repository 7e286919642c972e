"""Parsing of delivered lines into records for the stored tables.

Each line carries its table name and delimiter, so a single scan can parse any mix of files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, length, size, when

from tillwise.functions.delimited import (
    has_unclosed_quote,
    is_parseable,
    split_fields,
    parse_value,
)
from tillwise.plans.frames import any_of, with_column_no_inline
from tillwise.schema import TEXT, TableSpec

# Reason codes for malformed lines.
REASON_UNREADABLE = "unreadable"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_VALUE = "bad_value"


def parse_lines(
    lines: DataFrame, specs: Sequence[TableSpec], *, fractional_seconds: bool = False
) -> DataFrame:
    """Split each line into `fields`, and set `reason` if it is not a well-formed record for its table.

    The reason is `unreadable` (no text, a table not in `specs`, or a delimiter that is not a single
    character), `field_count` (too few or too many fields, or an unclosed quote), or `bad_value` (an ID,
    number or timestamp that its column type cannot represent exactly).
    """
    table = col("table_name")
    text = col("line_text")
    delimiter = col("field_delimiter")
    is_readable = (
        (text != "")
        & (length(delimiter) == 1)
        & table.isin([spec.name for spec in specs])
    )
    expected_field_count = coalesce(
        *(when(table == spec.name, len(spec.columns)) for spec in specs)
    )

    tables_by_field = defaultdict(list)
    for spec in specs:
        for position, column in enumerate(spec.schema):
            if column.dataType != TEXT:
                tables_by_field[position, column.dataType].append(spec.name)
    has_bad_value = any_of(
        table.isin(names)
        & ~is_parseable(get_field_text(position), data_type, fractional_seconds)
        for (position, data_type), names in tables_by_field.items()
    )

    reason = (
        when(col("fields").isNull(), REASON_UNREADABLE)
        .when(
            (size("fields") != expected_field_count) | has_unclosed_quote(text),
            REASON_FIELD_COUNT,
        )
        .when(has_bad_value, REASON_BAD_VALUE)
    )
    with_fields = with_column_no_inline(
        lines, "fields", when(is_readable, split_fields(text, delimiter))
    )
    return with_column_no_inline(with_fields, "reason", reason)


def get_field_text(position: int) -> Column:
    """Return the text of a parsed line's field at the zero-based `position`."""
    return get("fields", position)


def parse_table_records(
    lines: DataFrame, spec: TableSpec, *, fractional_seconds: bool = False
) -> DataFrame:
    """Parse one table's lines into typed columns. Malformed lines get a `reason` and null values."""
    parsed = parse_lines(
        lines.filter(col("table_name") == spec.name),
        [spec],
        fractional_seconds=fractional_seconds,
    )
    typed_columns = {
        column.name: when(
            col("reason").isNull(),
            parse_value(get_field_text(position), column.dataType),
        )
        for position, column in enumerate(spec.schema)
    }
    return parsed.withColumns(typed_columns).drop("fields")
