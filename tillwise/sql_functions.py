"""Expose rewards, targets and offers to SQL users as functions in the Spark catalog.

Each file in `sql/` defines one function over the published views and may embed another function's query by name. A
call is planned like any other query, with its arguments substituted, and reads the current state of the marts.
"""

from __future__ import annotations

import re
from importlib.resources import files
from string import Template

from tillwise.functions.numbers import DISCOUNT_STEP_PERCENT, FLOAT_TOLERANCE
from tillwise.marts import Marts
from tillwise.plans.frames import run_concurrently
from tillwise.sources.named_tables import quote_identifier, quote_literal

SCALAR_FUNCTIONS = ("discount_depth", "reward_max_discount")
# In dependency order: each function follows those whose queries it embeds.
TABLE_FUNCTIONS = (
    "best_rewards",
    "reward_best_group",
    "reward_determination",
    "transaction_date_bounds",
    "target_check",
    "offers_average_check",
    "target_visits",
    "offers_visit_frequency",
    "favourite_groups",
    "store_picks",
    "cross_sell_groups",
    "cross_sell_best_sku",
    "cross_sell_sku_share",
    "offers_cross_sell",
)

_OWNERSHIP_MARKER = "Published by tillwise."
_NUM_STORE_SALTS = 64
_FUNCTION_DEFINITION_PATTERN = re.compile(
    r"(?P<comment>(?:--[^\n]*\n)+)(?P<header>.*?)\nRETURN\s(?P<body>.*)", re.DOTALL
)


def publish_functions(marts: Marts, database: str | None = None) -> None:
    """Publish the stored marts, the tables offers need, and the functions. Only tillwise-owned objects are replaced."""
    spark = marts.warehouse.spark
    database = database or spark.catalog.currentDatabase()
    marts.publish(database, with_tables=True)

    substitutions = {
        "database": quote_identifier(database),
        "discount_step": DISCOUNT_STEP_PERCENT,
        "noise": f"{FLOAT_TOLERANCE}D",
        "salts": _NUM_STORE_SALTS,
    }
    definitions = {}
    for name in (*SCALAR_FUNCTIONS, *TABLE_FUNCTIONS):
        sql_text = files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
        comment, signature, body = _FUNCTION_DEFINITION_PATTERN.fullmatch(
            sql_text
        ).groups()
        substitutions[name] = Template(body).substitute(substitutions)
        description = " ".join([*comment.replace("--", "").split(), _OWNERSHIP_MARKER])
        definitions[name] = (
            f"{signature} COMMENT {quote_literal(description)} RETURN {substitutions[name]}"
        )

    def create_function(name: str) -> None:
        qualified_name = quote_identifier(database, name)
        if spark.catalog.functionExists(qualified_name):
            description_rows = spark.sql(
                f"DESCRIBE FUNCTION EXTENDED {qualified_name}"
            ).collect()
            if not any(_OWNERSHIP_MARKER in line for (line,) in description_rows):
                raise ValueError(
                    f"the catalog has another function named {qualified_name}; publish to a different database"
                )
        spark.sql(f"CREATE OR REPLACE FUNCTION {qualified_name} {definitions[name]}")

    for names in (SCALAR_FUNCTIONS, TABLE_FUNCTIONS):
        run_concurrently(spark, create_function, names)
