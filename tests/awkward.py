"""Generate a small random retail dataset with many ties, nulls, duplicates and boundary values.

All names, contact details and malformed lines are synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tillwise.schema import STORED_TABLES

NOW = datetime(2022, 8, 31, 15, 30)

_BOUNDARY_TIMESTAMPS = [
    None,
    datetime(2021, 2, 5),
    datetime(2022, 3, 1),
    datetime(
        2022, 3, 13, 2, 30
    ),  # Falls in the DST gap of the test session's time zone.
    datetime(2022, 4, 21),
    datetime(2022, 4, 21, 12),
    datetime(2022, 7, 1, 9, 5, 0, 250_000),
    NOW - timedelta(days=100),
    NOW,
    NOW + timedelta(hours=3),
]
_NAMES = [
    "Anna",
    "Ёлка",
    "Jean-luc de la",
    "Anna-Maria",
    "anna",
    "",
    "Anna\n",
    "NULL",
    None,
]
_EMAILS = [
    "a@shop.test",
    " A@shop.test",
    "b.c+d@x-y.example",
    "ё@shop.test",
    "Ё@shop.test",
    "a@b",
    "",
    None,
]
_PHONES = [
    "+70000000000",
    "+70000000001",
    "+70000000002 ",
    "+70000000002",
    "80000000003",
    "",
    None,
]
_LABELS = [
    "Tea",
    " Чай 3,2% ",
    'Say "hi"; a|b\\c',
    "two\nlines",
    "a\r\n\nb\t",
    "Baker's",
    "«x» 🍞",
    "",
    "NULL",
    None,
]
_DELIMITERS = ["\t", "\t", "\t", ",", ",", ";", "|", ".", " ", "\\", "]", "¦"]
_CUSTOMERS = [*range(1, 37), -5, 2**62]
_SKUS = range(1, 19)
_STORES = [1, 1, 1, 2, 2, 3, 4, 5]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all tables with skew: card 1, store 1, SKU 1 and one bulk receipt each have about a third of rows."""
    random = Random(seed)
    headers = [
        (txn_id, *_random_header(random, _random_past_timestamp(random)))
        for txn_id in random.sample(range(1, 900), 600)
    ]
    receipt_ids = [txn_id for txn_id, *_ in headers if random.random() < 0.95] + [
        950,
        951,
    ]
    checks = [
        (txn_id, *_random_receipt_line(random))
        for txn_id in receipt_ids
        for _ in range(random.choice([1, 1, 2, 3, 6]))
    ]
    bulk_txn_id = next(
        txn_id
        for txn_id, card, _, timestamp, store in headers
        if (card, store) == (1, 1) and timestamp
    )
    checks += [
        (bulk_txn_id, *_random_receipt_line(random)) for _ in range(len(checks) // 2)
    ]
    prices = [
        (store, sku, *_random_prices(random))
        for store in range(1, 5)
        for sku in _SKUS
        if random.random() < 0.9
    ]
    messages = _random_feed_messages(random, [txn_id for txn_id, *_ in headers])
    feed_lines = [
        (
            message_id,
            line_no,
            *_random_receipt_line(random),
            received_at
            + timedelta(seconds=random.choice([0, -5, 9, 3600, -3600, 3601])),
        )
        for message_id, *_, received_at in [*messages, (999, NOW)]
        for line_no in range(1, random.choice([1, 2, 2, 4]))
    ]
    return {
        "personal_data": [
            (customer, *_random_personal_data(random))
            for customer in [*_CUSTOMERS[:-1], 77]
        ],
        "cards": [
            (1, 1),
            *((card, random.choice(_CUSTOMERS)) for card in range(2, 60)),
        ],
        "sku_group": [(group, random.choice(_LABELS)) for group in range(1, 9)],
        "product_matrix": [
            (sku, random.choice(_LABELS), random.choice([1, 2, 3, 3, 4, 5, 7, 99]))
            for sku in _SKUS
        ],
        "trade_points": _with_duplicates(random, prices)
        + [(*row[:2], *_random_prices(random)) for row in prices[::9]],
        "card_transactions": headers,
        "checks": _with_duplicates(random, checks),
        "date_formation_analysis": [(NOW,), (None,), (NOW - timedelta(days=3),)],
        "import_lines": _random_delivered_lines(random),
        "transaction_feed": _with_duplicates(random, messages),
        "check_feed": _with_duplicates(random, feed_lines),
    }


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    return rows + random.sample(rows, len(rows) // 10)


def _maybe_null(random: Random, value: object) -> object:
    return None if random.random() < 0.05 else value


def _random_past_timestamp(random: Random) -> datetime | None:
    if random.random() < 0.2:
        return random.choice(_BOUNDARY_TIMESTAMPS)
    return NOW - timedelta(
        days=16 * random.randrange(40), minutes=random.choice([0, 0, 60, 120, 121])
    )


def _random_header(random: Random, timestamp: datetime | None) -> tuple:
    card = (
        1
        if random.random() < 0.35
        else min(random.randrange(2, 64), random.randrange(2, 90))
    )
    amount = random.choice(
        ["100", "100", "150", "100.1", "200.2", "-300.3", "0", "1234.5678901234567"]
    )
    return card, _maybe_null(random, Decimal(amount)), timestamp, random.choice(_STORES)


def _random_receipt_line(random: Random) -> tuple:
    sku = 1 if random.random() < 0.3 else random.choice([*_SKUS, 40])
    quantity = Decimal(random.choice(["1", "1", "1", "2", "0.333", "-1", "0"]))
    gross = quantity * Decimal(random.choice(["100", "100", "33.3"]))
    discount = gross * Decimal(
        random.choice(["0", "0", "0", "0.05", "0.15", "0.1501", "0.35"])
    )
    discount += random.choice([0] * 30 + [1])
    return sku, *(
        _maybe_null(random, value)
        for value in (quantity, gross, gross - discount, discount)
    )


def _random_prices(random: Random) -> tuple:
    purchase_price = Decimal(
        random.choice(["10", "20", "33.3", "50", "12.3456789012345", "120"])
    )
    return _maybe_null(random, purchase_price), _maybe_null(
        random, Decimal(random.choice([100, 100, 110, 60, 0]))
    )


def _random_personal_data(random: Random) -> tuple:
    user_number = random.randrange(100, 125)
    email = random.choice([random.choice(_EMAILS), f"user{user_number}@shop.test"])
    phone = random.choice(
        [random.choice(_PHONES), f"+70000000{random.randrange(100, 125)}"]
    )
    return random.choice(_NAMES), random.choice(_NAMES), email, phone


def _random_feed_messages(random: Random, existing_txn_ids: list[int]) -> list[tuple]:
    messages = []
    for message_id in random.sample(range(1, 400), 260):
        txn_id = (
            random.choice(existing_txn_ids)
            if random.random() < 0.1
            else random.randrange(1000, 1220)
        )
        sold_at = datetime(2022, 9, 1) + timedelta(
            days=random.choice([0, 3, 9, 20, 29, 30]), hours=random.choice([0, 23])
        )
        card, amount, timestamp, store = _random_header(
            random, _maybe_null(random, sold_at)
        )
        values = (
            _maybe_null(random, card),
            amount,
            timestamp,
            _maybe_null(random, store),
        )
        received_at = sold_at + timedelta(
            seconds=random.choice([10, 10, 86_400, 86_401])
        )
        revision = random.choice([1, 1, 1, 2, 3])
        voided = random.random() < 0.12
        messages.append((message_id, txn_id, revision, voided, *values, received_at))
    return messages


def _random_record(random: Random, table: str) -> list:
    """Generate a record with IDs from small ranges, causing key collisions and foreign key references across files."""

    def random_foreign_key() -> int:
        return random.choice([1, 2, 3, random.randrange(100, 110)])

    key = random.randrange(100, 110) if random.random() < 0.95 else 2
    label = random.choice(
        [label for label in _LABELS if label is None or "\n" not in label] + ["Tea"] * 9
    )
    person = (
        _random_personal_data(random)
        if random.random() < 0.15
        else (random.choice(_NAMES[:3]), None, "a@shop.test", None)
    )
    return {
        "personal_data": [key, *person],
        "cards": [key, random_foreign_key()],
        "sku_group": [key, label],
        "product_matrix": [key, label, random_foreign_key()],
        "trade_points": [
            random.choice(_STORES),
            random_foreign_key(),
            *_random_prices(random),
        ],
        "card_transactions": [
            key + 2000 * (key > 2),
            random_foreign_key(),
            *_random_header(random, _random_past_timestamp(random))[1:],
        ],
        "checks": [key, random_foreign_key(), *_random_receipt_line(random)[1:]],
        "date_formation_analysis": [_random_past_timestamp(random)],
    }[table]


def _format_field(value: object, delimiter: str) -> str:
    if value is None:
        return "NULL"
    text = (
        f"{value:%d.%m.%Y} {value.hour}:{value:%M:%S}"
        if isinstance(value, datetime)
        else str(value)
    )
    return (
        '"' + text.replace('"', '""') + '"'
        if delimiter in text or '"' in text or text == "NULL"
        else text
    )


def _random_delivered_lines(random: Random) -> list[tuple]:
    lines = [
        ("stray.csv", "Cards", ",", "1,1"),
        ("wide.csv", "cards", "||", "1||1"),
        ("bare.csv", "cards", "", "1"),
    ]
    for table in STORED_TABLES:
        for file_index in range(24):
            delimiter = random.choice(_DELIMITERS)
            for _ in range(random.choice([1, 2, 2, 3])):
                fields = [
                    _format_field(value, delimiter)
                    for value in _random_record(random, table)
                ]
                if random.random() < 0.1:
                    fields[random.randrange(len(fields))] = random.choice(
                        [
                            "NULL",
                            "1e3",
                            "007",
                            '"5"',
                            '"5',
                            "9" * 20,
                            "31.02.2022 1:00:00",
                            f"1{delimiter}2",
                        ]
                    )
                text = (
                    random.choice([None, ""])
                    if random.random() < 0.01
                    else delimiter.join(fields)
                )
                lines.append((f"file-{file_index}", table, delimiter, text))
    random.shuffle(lines)
    return [(3 * position, *line) for position, line in enumerate(lines)]
