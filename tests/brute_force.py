"""Row-by-row reference implementations of the jobs that cannot be expressed in plain SQL."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from tests.compare import Database
from tillwise.jobs.definitions import build_definition_query
from tillwise.schema import STORED_TABLES


class _DeliveredLine(NamedTuple):
    line_id: int
    table: str
    file: str
    malformed: bool
    null_id: bool
    bad_text: bool
    key: int | None
    parent_key: int | None


def load_by_record(database: Database) -> list[tuple]:
    keys, outcomes = get_stored_keys(database), []
    for line in get_lines_in_dependency_order(database):
        outcomes.append((line.line_id, line.table, _get_load_outcome(line, keys)))
        if outcomes[-1][2] == "loaded":
            keys[line.table].add(line.key)
    return outcomes


def load_by_file(database: Database) -> list[tuple]:
    keys = get_stored_keys(database)
    lines_by_file = defaultdict(list)
    outcomes = []
    for line in get_lines_in_dependency_order(database):
        lines_by_file[line.table, line.file].append(line)
    for (table, file_name), lines in lines_by_file.items():
        accepted = try_append_file(lines, keys)
        outcomes.append((table, file_name, len(lines), accepted, len(lines) * accepted))
    return outcomes


def try_append_file(lines: list[_DeliveredLine], keys: dict[str, set]) -> bool:
    """Return whether the file passes validation, adding its primary keys to `keys` if it does."""
    file_keys = [line.key for line in lines if line.key is not None]
    accepted = all(_get_load_outcome(line, keys) == "loaded" for line in lines) and len(
        file_keys
    ) == len(set(file_keys))
    if accepted:
        keys[lines[0].table].update(file_keys)
    return accepted


def connected_components(
    nodes: Iterable, edges: Iterable[Sequence]
) -> dict[object, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return components


def page_rank(edges: Sequence[tuple[int, int, int]], steps: int) -> list[tuple]:
    degree = Counter(source for source, _, _ in edges)
    out_weight = Counter()
    for source, _, weight in edges:
        out_weight[source] += weight
    scores = {node: 1 / len(degree) for node in degree}
    for _ in range(steps):
        previous, scores = scores, {node: 0.15 / len(degree) for node in degree}
        for source, target, weight in edges:
            scores[target] += 0.85 * previous[source] * weight / out_weight[source]
    return [(node, degree[node], score) for node, score in scores.items()]


def frequent_itemsets(baskets: Sequence[Iterable[int]], min_count: int) -> list[tuple]:
    baskets_by_item = defaultdict(set)
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            baskets_by_item[item].add(basket_id)
    itemsets = []
    stack = [([], set(range(len(baskets))))]
    while stack:
        items, basket_ids = stack.pop()
        for item in baskets_by_item:
            if (not items or item > items[-1]) and len(
                common_ids := basket_ids & baskets_by_item[item]
            ) >= min_count:
                itemsets.append(
                    ([*items, item], len(common_ids), len(common_ids) / len(baskets))
                )
                stack.append(([*items, item], common_ids))
    return itemsets


def allocate(
    candidates: Iterable[tuple[int, int, float, float]], quota: int
) -> dict[int, tuple[int, float]]:
    """Greedily accept (customer, group, affinity, depth) by descending affinity: one per customer, `quota` per group."""
    rewards, group_counts = {}, Counter()
    for customer, group, _, depth in sorted(
        candidates, key=lambda row: (-row[2], row[0], row[1])
    ):
        if customer not in rewards and group_counts[group] < quota:
            rewards[customer] = group, depth
            group_counts[group] += 1
    return rewards


def get_lines_in_dependency_order(database: Database) -> list[_DeliveredLine]:
    rows = database.query(
        f"""SELECT line_id, line.table_name, line.file_name, record.line_id IS NULL, null_id, bad_text, own_key,
                   parent_key
            FROM import_lines AS line LEFT JOIN ({build_definition_query("delivered_records")}) AS record USING (line_id)"""
    )
    depth = {name: spec.depth for name, spec in STORED_TABLES.items()}
    return sorted(
        map(_DeliveredLine._make, rows),
        key=lambda line: (depth.get(line.table, 0), line.line_id),
    )


def get_stored_keys(database: Database) -> dict[str, set]:
    keys = defaultdict(set)
    for name, spec in STORED_TABLES.items():
        if spec.primary_key:
            keys[name] = {
                key
                for (key,) in database.query(f"SELECT {spec.primary_key} FROM {name}")
            }
    return keys


def _get_load_outcome(line: _DeliveredLine, keys: dict[str, set]) -> str:
    if line.malformed:
        return "malformed"
    if line.null_id:
        return "null_id"
    if line.bad_text:
        return "bad_text"
    if (parent := STORED_TABLES[line.table].parent) and line.parent_key not in keys[
        parent
    ]:
        return "missing_parent"
    return (
        "repeated_key"
        if line.key is not None and line.key in keys[line.table]
        else "loaded"
    )
