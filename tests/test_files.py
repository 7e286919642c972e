"""Tests for parsing and exporting delimited files. All malformed and edge-case text is synthetic."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.builders import create_df, settings
from tests.compare import assert_rows_equal
from tillwise.functions.delimited import format_line
from tillwise.functions.text_rules import matches_text_rule
from tillwise.jobs.exports import export_all, export_delimited
from tillwise.schema import (
    CARD_TRANSACTIONS,
    CARDS,
    PRODUCT_MATRIX,
    SCHEMAS,
    get_table_specs,
)
from tillwise.sources.deliveries import parse_lines, parse_table_records

REJECT_REASON_CASES = [
    ("cards", ",", "1,2", None),
    ("cards", ",", '"1",NULL', None),
    ("cards", ",", "-9223372036854775808,007", None),
    ("cards", ",", "9223372036854775808,1", "bad_value"),
    ("cards", ",", "1, 2", "bad_value"),
    ("cards", ",", "1,2\n", "bad_value"),
    ("cards", ",", "1,null", "bad_value"),
    ("cards", ",", "1,2.0", "bad_value"),
    ("cards", ",", "1,٢", "bad_value"),
    ("cards", ",", "1,", "bad_value"),
    ("cards", ",", "1,2,", "field_count"),
    ("cards", ",", '"1,2', "field_count"),
    ("cards", ",", '1,"2', "field_count"),
    ("sku_group", ",", '1,"a""b', "field_count"),
    ("cards", ";", "x,y", "field_count"),
    ("cards", ",", "", "unreadable"),
    ("cards", ",", None, "unreadable"),
    ("cards", ",,", "1,,2", "unreadable"),
    ("Cards", ",", "1,2", "unreadable"),
    (
        "trade_points",
        ";",
        "1;1;99999999999.9999999999999;1.50000000000000000000000000000000000000000",
        None,
    ),
    ("trade_points", ";", "1;1;100000000000;1", "bad_value"),
    ("trade_points", ";", "1;1;0.00000000000001;1", "bad_value"),
    ("trade_points", ";", "1;1;324,90;1", "bad_value"),
    ("trade_points", ";", "1;1;1e3;1", "bad_value"),
    ("checks", "|", "1|1|0.0000000001|1|1|0", "bad_value"),
    ("date_formation_analysis", ",", "29.02.2020 0:00:00", None),
    ("date_formation_analysis", ",", "NULL", None),
    ("date_formation_analysis", ",", "29.02.2021 0:00:00", "bad_value"),
    ("date_formation_analysis", ",", "01.01.2021 24:00:00", "bad_value"),
    ("date_formation_analysis", ",", "01.01.2021 23:59:60", "bad_value"),
    ("date_formation_analysis", ",", "01.01.2021 23:59:59.5", "bad_value"),
    ("date_formation_analysis", ",", "1.01.2021 10:00:00", "bad_value"),
]


def test_malformed_lines_get_first_matching_reject_reason(spark):
    lines = [
        (line_number, "file", *case[:3])
        for line_number, case in enumerate(REJECT_REASON_CASES)
    ]
    parsed_df = parse_lines(
        create_df(spark, SCHEMAS["import_lines"], lines), get_table_specs()
    )
    assert_rows_equal(
        parsed_df.select("table_name", "field_delimiter", "line_text", "reason"),
        REJECT_REASON_CASES,
    )


def test_parses_quoted_and_unquoted_fields(spark):
    long_text = 'a,"b' * 50_000
    cases = [
        (",", '1,"a,b",2', "a,b"),
        (",", '1,"say ""hi""",2', 'say "hi"'),
        (",", '1,"""",2', '"'),
        (",", "1, padded\\ ,2", " padded\\ "),
        (",", "1,,2", ""),
        (",", "1,NULL,2", None),
        (",", '1,"NULL",2', "NULL"),
        ("^", "1^$1 Чай^2", "$1 Чай"),
        ("🍞", "1🍞a,b🍞2", "a,b"),
        (",", '1,"' + long_text.replace('"', '""') + '",2', long_text),
    ]
    lines = [
        (line_number, "file", "product_matrix", *case[:2])
        for line_number, case in enumerate(cases)
    ]
    records_df = parse_table_records(
        create_df(spark, SCHEMAS["import_lines"], lines), PRODUCT_MATRIX
    )
    assert_rows_equal(
        records_df.select("field_delimiter", "line_text", "sku_name", "group_id"),
        [(*case, 2) for case in cases],
    )


@pytest.mark.parametrize(
    ("rule", "kept", "broken"),
    [
        (
            "name",
            ["A", "Ёж", "Anna-maria de ля"],
            ["", "anna", "Anna-Maria", "Anna\n", "Zoë"],
        ),
        (
            "email",
            ["A.b_c%d+e-f@x-1.Example"],
            ["a@b.c", "a b@shop.test", "я@shop.test", "a@shop.test\n"],
        ),
        (
            "phone",
            ["+70000000001"],
            ["80000000001", "+7000000000", "+700000000011", "+7000000000١"],
        ),
        ("label", ["", 'Чай "N1"', "a\tb\r\n[\\]^_`{|}~&"], ["Baker's", "№", "a b"]),
    ],
)
def test_text_validation_rules(spark, rule, kept, broken):
    texts_df = create_df(
        spark, "text string", [(text,) for text in [*kept, *broken, None]]
    )
    expected = [(text, text in kept) for text in kept + broken] + [(None, None)]
    assert_rows_equal(
        texts_df.select("text", matches_text_rule(col("text"), rule)), expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_formats_plain_decimals_and_whole_second_timestamps(spark, ansi):
    rows = [
        (7, 31, Decimal("249.90"), datetime(2021, 2, 3, 9, 5, 0, 999_999), 4),
        (8, 31, 0, datetime(2022, 3, 13, 2, 30), 4),
        (9, 31, Decimal("-1E-13"), None, 4),
        (10, 31, 100, None, 4),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        lines_df = create_df(spark, CARD_TRANSACTIONS.schema, rows).select(
            format_line(CARD_TRANSACTIONS.schema, ";")
        )
        assert [line for (line,) in lines_df.collect()] == [
            "7;31;249.9;03.02.2021 09:05:00;4",
            "8;31;0;13.03.2022 02:30:00;4",
            "9;31;-0.0000000000001;NULL;4",
            "10;31;100;NULL;4",
        ]


@pytest.mark.parametrize("delimiter", ["", ",,", '"', "\n", "L"])
def test_rejects_ambiguous_delimiters(delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        format_line(CARDS.schema, delimiter)


def test_export_replaces_and_archives_previous_export(spark, chain, output_dir):
    export_all(spark, chain(cards=[(1, 1), (2, 1)]), output_dir, tables=["cards"])
    metrics_df = export_all(spark, chain(cards=[(3, 4)]), output_dir, tables=["cards"])
    assert_rows_equal(
        metrics_df, [("cards", "csv", 1, 0, 0), ("cards", "tsv", 1, 0, 0)]
    )
    assert_rows_equal(spark.read.text(f"{output_dir}/cards.tsv"), [("3\t4",)])
    assert_rows_equal(
        spark.read.text(f"{output_dir}/_replaced/cards.tsv/*"), [("1\t1",), ("2\t1",)]
    )


def test_export_does_not_overwrite_unmanaged_files(spark, chain, output_dir):
    unmanaged_file = Path(output_dir, "cards.csv")
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("precious")
    with pytest.raises(FileExistsError, match="did not publish"):
        export_delimited(spark, chain(), output_dir, table="cards")
    assert unmanaged_file.read_text() == "precious"
