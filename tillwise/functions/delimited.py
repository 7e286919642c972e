"""Parse and format the delimited text used for deliveries and exports.

Fields follow the table's column order. Double-quoted fields may contain delimiters and line breaks,
and a literal quote is escaped by doubling it. An unquoted NULL represents null, numbers use plain
notation with a decimal point, and timestamps use `dd.MM.yyyy H:mm:ss`.

Spark's CSV source is too permissive for monetary values: it reads `324,90` as 32490, rounds excess
decimal places and cannot distinguish the string "NULL" from null. It also supports only one
delimiter per scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StructType

from tillwise.functions.text_rules import is_full_match
from tillwise.schema import ID, TEXT, TIME

NULL_TOKEN = "NULL"
QUOTE = '"'

# These delimiters are not regex metacharacters, so most lines can be parsed with a plain split.
_COMMON_DELIMITERS = "\t,;"
_NUMBER_AND_TIME_CHARACTERS = "0123456789-.: "
_TIME_PATTERN = r"\d\d\.\d\d\.(?!0000)\d{4} \d\d?:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})?"


def validate_delimiter(delimiter: str) -> str:
    """Return `delimiter`, or raise if files written with it could not be read back."""
    if len(delimiter) != 1 or delimiter in f"{QUOTE}\r\n{NULL_TOKEN}":
        raise ValueError(
            f"the delimiter must be one character other than a quote, a line break or a letter of "
            f"{NULL_TOKEN}; got {delimiter!r}"
        )
    return delimiter


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields, mapping unquoted NULL to null. An unclosed quote extends to the end of the line."""
    escaped_delimiter = concat(lit(r"\x{"), F.hex(F.ascii(delimiter)), lit("}"))
    field_pattern = concat(
        escaped_delimiter, lit('((?:"[^"]*+"?+|[^"'), escaped_delimiter, lit("]++)*+)")
    )
    fields = transform(
        regexp_extract_all(concat(delimiter, line), field_pattern, 1), _unquote
    )
    use_fast_path = (
        delimiter.isin(*_COMMON_DELIMITERS)
        & ~line.contains(QUOTE)
        & ~line.contains(NULL_TOKEN)
    )
    return when(use_fast_path, split(line, delimiter)).otherwise(fields)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, i.e. contains an odd number of quotes."""
    return (octet_length(line) - octet_length(replace(line, lit(QUOTE)))) % 2 == 1


def is_parseable(
    text: Column, data_type: DataType, fractional_seconds: bool = False
) -> Column:
    """Check whether `text` parses losslessly as the given numeric or timestamp type. Return null for null input."""
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        return is_full_match(
            text, rf"-?0*\d{{1,{integer_digits}}}(?:\.\d{{1,{data_type.scale}}}+0*+)?"
        )
    pattern = (
        r"-?\d++"
        if data_type == ID
        else _TIME_PATTERN + (_FRACTION_PATTERN if fractional_seconds else "")
    )
    return when(
        text.isNotNull(),
        is_full_match(text, pattern) & parse_value(text, data_type).isNotNull(),
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast text accepted by `is_parseable` to `data_type`."""
    if data_type == TIME:
        text = regexp_replace(text, r"^(\d+)\.(\d+)\.(\d+)", "$3-$2-$1")
    return text.try_cast(data_type)


def format_value(
    value: Column, data_type: DataType, fractional_seconds: bool = False
) -> Column:
    """Format a value as unquoted text. Decimals have no exponent or trailing zeros, and timestamps are day-first."""
    text = value.try_cast("string")
    if isinstance(data_type, DecimalType):
        return rtrim(rtrim(text, lit("0")), lit("."))
    if data_type == TIME:
        day_first_date = concat_ws(
            ".", text.substr(9, 2), text.substr(6, 2), text.substr(1, 4)
        )
        return concat(day_first_date, text.substr(11, 16 if fractional_seconds else 9))
    return text


def format_line(
    schema: StructType, delimiter: str, fractional_seconds: bool = False
) -> Column:
    """Serialize a row of `schema` as a delimited record, without the line terminator."""
    validate_delimiter(delimiter)
    fields = []
    for column in schema:
        text = format_value(col(column.name), column.dataType, fractional_seconds)
        if column.dataType == TEXT or delimiter in _NUMBER_AND_TIME_CHARACTERS:
            text = _quote_if_needed(text, delimiter)
        fields.append(coalesce(text, lit(NULL_TOKEN)))
    return concat_ws(delimiter, *fields)


def _unquote(field: Column) -> Column:
    """Strip the quotes around each quoted section and unescape doubled quotes. Map unquoted NULL to null."""
    unquoted = regexp_replace(field, '"([^"]*+)"?+(?=("?))', "$1$2")
    return when(field.contains(QUOTE), unquoted).when(field != NULL_TOKEN, field)


def _quote_if_needed(text: Column, delimiter: str) -> Column:
    needs_quoting = text.rlike(rf'["\r\n\x{{{ord(delimiter):x}}}]') | (
        text == NULL_TOKEN
    )
    quoted = concat(lit(QUOTE), replace(text, lit(QUOTE), lit(QUOTE * 2)), lit(QUOTE))
    return when(needs_quoting, quoted).otherwise(text)
