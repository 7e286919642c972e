"""The data model: schemas and constraints for the eight stored tables, and schemas for their inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(24, 13)
QUANTITY = DecimalType(18, 9)
MONEY_TOTAL = DecimalType(38, 13)

# Lookup key for prices. The price lists do not enforce its uniqueness.
STORE_SKU = ["transaction_store_id", "sku_id"]


@dataclass(frozen=True)
class TableSpec:
    """Definition of a stored table: its columns in file order and its constraints.

    `parent` names the table referenced by this table's foreign key, which has the same name as the parent's
    primary key. `text_rules` maps a column to a validation rule in `tillwise.functions.text_rules`.
    """

    name: str
    schema: StructType
    primary_key: str | None = None
    parent: str | None = None
    text_rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_columns(self) -> list[str]:
        """The ID columns, which must not be null."""
        return [column for column in self.columns if column.endswith("_id")]

    @property
    def foreign_key(self) -> str | None:
        return STORED_TABLES[self.parent].primary_key if self.parent else None

    @property
    def has_text(self) -> bool:
        return any(column.dataType == TEXT for column in self.schema)

    @property
    def depth(self) -> int:
        """The number of ancestor tables. Tables are loaded in order of depth."""
        return STORED_TABLES[self.parent].depth + 1 if self.parent else 0


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_HEADER_FIELDS = {
    "customer_card_id": ID,
    "transaction_summ": MONEY,
    "transaction_datetime": TIME,
    "transaction_store_id": ID,
}
_LINE_FIELDS = {
    "sku_id": ID,
    "sku_amount": QUANTITY,
    "sku_summ": MONEY,
    "sku_summ_paid": MONEY,
    "sku_discount": MONEY,
}

PERSONAL_DATA = TableSpec(
    "personal_data",
    _build_schema(
        customer_id=ID,
        customer_name=TEXT,
        customer_surname=TEXT,
        customer_primary_email=TEXT,
        customer_primary_phone=TEXT,
    ),
    primary_key="customer_id",
    text_rules={
        "customer_name": "name",
        "customer_surname": "name",
        "customer_primary_email": "email",
        "customer_primary_phone": "phone",
    },
)
CARDS = TableSpec(
    "cards",
    _build_schema(customer_card_id=ID, customer_id=ID),
    primary_key="customer_card_id",
    parent="personal_data",
)
SKU_GROUP = TableSpec(
    "sku_group",
    _build_schema(group_id=ID, group_name=TEXT),
    primary_key="group_id",
    text_rules={"group_name": "label"},
)
PRODUCT_MATRIX = TableSpec(
    "product_matrix",
    _build_schema(sku_id=ID, sku_name=TEXT, group_id=ID),
    primary_key="sku_id",
    parent="sku_group",
    text_rules={"sku_name": "label"},
)
TRADE_POINTS = TableSpec(
    "trade_points",
    _build_schema(
        transaction_store_id=ID,
        sku_id=ID,
        sku_purchase_price=MONEY,
        sku_retail_price=MONEY,
    ),
    parent="product_matrix",
)
CARD_TRANSACTIONS = TableSpec(
    "card_transactions",
    _build_schema(transaction_id=ID, **_HEADER_FIELDS),
    primary_key="transaction_id",
    parent="cards",
)
CHECKS = TableSpec(
    "checks", _build_schema(transaction_id=ID, **_LINE_FIELDS), parent="product_matrix"
)
ANALYSIS_DATE = TableSpec(
    "date_formation_analysis", _build_schema(analysis_formation=TIME)
)

STORED_TABLES = {
    spec.name: spec
    for spec in (
        PERSONAL_DATA,
        CARDS,
        SKU_GROUP,
        PRODUCT_MATRIX,
        TRADE_POINTS,
        CARD_TRANSACTIONS,
        CHECKS,
        ANALYSIS_DATE,
    )
}

SCHEMAS = {
    **{name: spec.schema for name, spec in STORED_TABLES.items()},
    "import_lines": _build_schema(
        line_id=ID,
        file_name=TEXT,
        table_name=TEXT,
        field_delimiter=TEXT,
        line_text=TEXT,
    ),
    "transaction_feed": _build_schema(
        message_id=ID,
        transaction_id=ID,
        revision=IntegerType(),
        voided=BooleanType(),
        **_HEADER_FIELDS,
        received_at=TIME,
    ),
    "check_feed": _build_schema(
        message_id=ID, line_no=IntegerType(), **_LINE_FIELDS, received_at=TIME
    ),
    "past_offers": _build_schema(
        offer_id=ID,
        customer_id=ID,
        group_id=ID,
        offer_discount_depth=IntegerType(),
        valid_from=TIME,
        valid_until=TIME,
        in_control=BooleanType(),
    ),
    "web_orders": _build_schema(
        order_id=ID, customer_id=ID, group_id=ID, order_summ=MONEY, ordered_at=TIME
    ),
    "card_audits": _build_schema(
        audit_id=ID, customer_card_id=ID, verdict=TEXT, closed_at=TIME
    ),
}


def table_spec(name: str) -> TableSpec:
    """Look up a stored table by name."""
    if name not in STORED_TABLES:
        raise ValueError(
            f"unknown table {name!r}; expected one of {', '.join(STORED_TABLES)}"
        )
    return STORED_TABLES[name]


def get_table_specs(names: Iterable[str] | None = None) -> list[TableSpec]:
    """Return the specs of the named tables (all eight by default), with parents before their children."""
    unique_names = dict.fromkeys(STORED_TABLES if names is None else names)
    return sorted(map(table_spec, unique_names), key=lambda spec: spec.depth)
