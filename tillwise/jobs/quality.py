"""Data quality jobs: constraint checks on stored and incoming data, and audits for issues that constraints miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.audits import (
    find_price_problems,
    find_receipt_problems,
    aggregate_store_sales,
)
from tillwise.operators.validation import (
    find_all_violations,
    find_foreign_key_violations,
    find_null_violations,
    find_primary_key_violations,
    find_text_violations,
)
from tillwise.sources.tables import open_tables


def validate_all(
    spark: SparkSession, data_dir: str, *, delivered: bool = True
) -> DataFrame:
    """Report all constraint violations and check that there is exactly one analysis date.

    With `delivered=False` only the stored tables are checked.
    """
    tables = open_tables(spark, data_dir)
    return find_all_violations(tables, tables.import_lines if delivered else None)


def validate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored and incoming names and surnames that are not one uppercase letter followed by lowercase ones."""
    tables = open_tables(spark, data_dir)
    return find_text_violations(tables, tables.import_lines, "name")


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored and incoming emails that are not plain ASCII addresses."""
    tables = open_tables(spark, data_dir)
    return find_text_violations(tables, tables.import_lines, "email")


def validate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored and incoming phone numbers that are not +7 followed by ten digits."""
    tables = open_tables(spark, data_dir)
    return find_text_violations(tables, tables.import_lines, "phone")


def validate_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored and incoming group and product names that contain a disallowed character."""
    tables = open_tables(spark, data_dir)
    return find_text_violations(tables, tables.import_lines, "label")


def validate_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null ID columns in incoming records."""
    return find_null_violations(None, open_tables(spark, data_dir).import_lines)


def validate_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary keys that would be duplicated if the incoming records were appended."""
    tables = open_tables(spark, data_dir)
    return find_primary_key_violations(tables, tables.import_lines)


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer, card, group and product foreign keys with no parent in the stored or incoming data."""
    tables = open_tables(spark, data_dir)
    return find_foreign_key_violations(tables, tables.import_lines)


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose header does not reconcile with their line items."""
    tables = open_tables(spark, data_dir)
    return find_receipt_problems(tables.card_transactions, tables.checks)


def price_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate price list entries, and the sales that the marts drop or duplicate as a result."""
    tables = open_tables(spark, data_dir)
    return find_price_problems(
        tables.trade_points,
        aggregate_store_sales(tables.card_transactions, tables.checks),
    )
