"""Reference SQL, in DuckDB's dialect, defining each job's expected output for its default parameters.

The queries favour clarity over scalability, using range joins and unpartitioned windows. The tests
compare every job with its reference query. A file in `sql/` may select from another one by name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the contents of every file in `sql/`, keyed by file name without the extension."""
    entries = files(__package__).joinpath("sql").iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def build_definition_query(name: str) -> str:
    """Build a self-contained query over the base tables for statement `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table
        for table in _TABLE_NAME_PATTERN.findall(statements()[name])
        if table in statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for table in dependencies
                    for cte_name in _resolve_dependencies(table)
                ),
                name,
            ]
        )
    )
