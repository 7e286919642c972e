"""Format validation rules for names, contact details and labels."""

from __future__ import annotations

from pyspark.sql import Column

# Maps each rule to the Java regular expression that the entire value must match.
TEXT_RULES = {
    "name": r"[A-ZА-ЯЁ][a-zа-яё\- ]*",
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"\+7[0-9]{10}",
    "label": r"[A-Za-zА-Яа-яЁё0-9\s\p{Punct}&&[^']]*",
}

# Entered by cashiers when a customer does not provide a phone number.
PLACEHOLDER_PHONE = "+70000000000"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of `text` matches `pattern`. Unlike `$`, the anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_text_rule(text: Column, rule: str) -> Column:
    """Return whether `text` matches the named rule in `TEXT_RULES`. Null yields null (neither valid nor invalid)."""
    return is_full_match(text, TEXT_RULES[rule])
