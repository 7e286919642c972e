"""Decision lists: ordered threshold rules, learned by sequential covering and applied as one CASE expression.

Each rule is grown on two thirds of the uncovered examples by adding the condition with the highest information gain
until there are no false positives. The remaining third is a holdout set, used to prune trailing conditions and to
check that the rule's precision exceeds 50%. Learning stops at the first rule that fails this check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, struct, when


class Condition(NamedTuple):
    """The predicate `statistic > threshold` if `above` is true, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """A keep/drop decision for rows that satisfy all conditions."""

    conditions: tuple[Condition, ...]
    keep: bool

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


class DecisionList(NamedTuple):
    """An ordered list of rules. The first matching rule determines whether a row is kept."""

    rules: tuple[Rule, ...] = ()
    keep_otherwise: bool = True

    def verdict(self) -> Column:
        """Return a struct column of `kept` and the matching `rule`, which is null when the default applies.

        The input must have a column named after each statistic.
        """
        cases = when(lit(False), make_verdict(self.keep_otherwise, None))
        for rule in self.rules:
            predicate = reduce(
                and_,
                (
                    condition.holds(col(condition.statistic))
                    for condition in rule.conditions
                ),
            )
            cases = cases.when(predicate, make_verdict(rule.keep, str(rule)))
        return cases.otherwise(make_verdict(self.keep_otherwise, None))

    def sql(self) -> str:
        """Return the keep predicate as a SQL expression that can be reviewed, stored or used without this library."""
        default = str(self.keep_otherwise).lower()
        cases = "".join(
            f"\n  WHEN {rule} THEN {str(rule.keep).lower()}" for rule in self.rules
        )
        return f"CASE{cases}\n  ELSE {default}\nEND" if cases else default


def make_verdict(keep: bool, rule: str | None) -> Column:
    """Build a literal (kept, rule) struct in the format of `DecisionList.verdict`."""
    return struct(lit(keep).alias("kept"), lit(rule).cast("string").alias("rule"))


def learn_decision_list(
    statistics: Sequence[str],
    values: np.ndarray,
    labels: np.ndarray,
    min_support: int = 3,
) -> DecisionList:
    """Learn a decision list from `values[example, statistic]` and boolean `labels`, where true means keep.

    Examples must be in random order. Each rule predicts the minority class of the remaining examples and covers at
    least `min_support` examples of that class. If the classes are tied or there are no examples, the default is keep.
    """
    rules = []
    while True:
        majority_label = bool(2 * labels.sum() >= len(labels))
        columns = dict(zip(statistics, values.T, strict=True))
        is_target = labels != majority_label
        holdout_mask = (
            np.where(is_target, is_target.cumsum(), (~is_target).cumsum()) % 3 == 0
        )
        conditions = _prune_rule(
            _grow(columns, is_target, ~holdout_mask), columns, is_target, holdout_mask
        )
        covered = _coverage_mask(conditions, columns, np.ones(len(labels), bool))
        if not conditions or (covered & is_target).sum() < min_support:
            return DecisionList(tuple(rules), majority_label)
        rules.append(Rule(_drop_redundant_conditions(conditions), not majority_label))
        values = values[~covered]
        labels = labels[~covered]


def find_best_condition(
    columns: dict[str, np.ndarray], is_target: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL information gain, or None if no gain is positive.

    The gain is the number of target examples covered times the bits gained per example.
    """
    best, best_gain = None, 0.0
    for statistic, column in columns.items():
        order = np.argsort(column, kind="stable")
        values = column[order]
        sizes = np.flatnonzero(values[1:] > values[:-1]) + 1
        hits = is_target[order].cumsum()[sizes - 1]
        for above, (true_pos, size) in enumerate(
            [(hits, sizes), (is_target.sum() - hits, len(is_target) - sizes)]
        ):
            gains = true_pos * np.log2(
                np.maximum(true_pos, 1) / size / is_target.mean()
            )
            if gains.max(initial=0) > best_gain:
                split = sizes[gains.argmax()]
                best_gain = gains.max()
                best = Condition(
                    statistic,
                    bool(above),
                    _pick_round_threshold(values[split - 1], values[split]),
                )
    return best


def _grow(
    columns: dict[str, np.ndarray], is_target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while 0 < is_target[covered].sum() < covered.sum():
        condition = find_best_condition(
            {name: column[covered] for name, column in columns.items()},
            is_target[covered],
        )
        if condition is None:
            break
        conditions.append(condition)
        covered = _coverage_mask([condition], columns, covered)
    return conditions


def _prune_rule(
    conditions: list[Condition],
    columns: dict[str, np.ndarray],
    is_target: np.ndarray,
    mask: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix that maximizes true positives minus false positives, or [] if none scores above 0."""
    scores = [0]
    for condition in conditions:
        mask = _coverage_mask([condition], columns, mask)
        scores.append(2 * is_target[mask].sum() - mask.sum())
    return conditions[: np.argmax(scores)]


def _coverage_mask(
    conditions: Sequence[Condition], columns: dict[str, np.ndarray], mask: np.ndarray
) -> np.ndarray:
    return reduce(
        and_,
        (condition.holds(columns[condition.statistic]) for condition in conditions),
        mask,
    )


def _drop_redundant_conditions(
    conditions: Sequence[Condition],
) -> tuple[Condition, ...]:
    """Keep the last condition for each statistic and direction, since it implies the earlier ones."""
    return tuple(
        {
            (condition.statistic, condition.above): condition
            for condition in conditions
        }.values()
    )


def _pick_round_threshold(low: float, high: float) -> float:
    """Return a value with few significant digits in the middle half of the interval, falling back to `low`."""
    mid = low + (high - low) / 2
    candidates = (float(f"{mid:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - mid) < (high - low) / 4 and value < high
        ),
        float(low),
    )
