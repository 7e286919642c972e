"""Customer and group measures that depend on the analysis date.

They are not stored in the marts but computed at read time from the first and last purchase timestamps, so changing
the date requires no rewrite. They are defined in SQL so that DataFrames and the published views share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.functions.times import SECONDS_PER_DAY, timestamp_literal

# Temporary column that holds the analysis date while the measures are computed.
AS_OF = "as_of"

# Inclusive lower bounds of the churn rate for the Medium and High segments.
CHURN_CUTOFFS = (2, 5)

# Segment labels in ascending order.
LEVEL_LABELS = ("Low", "Medium", "High")
FREQUENCY_LABELS = ("Rarely", "Occasionally", "Often")


def _seconds_between_sql(start: str, end: str) -> str:
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def _level_index_sql(column: str, labels: Sequence[str]) -> str:
    return f"(find_in_set({column}, '{','.join(labels)}') - 1)"


_INACTIVE_SECONDS_SQL = _seconds_between_sql("last_visit", AS_OF)
_CHURN_RATE_SQL = f"try_divide({_INACTIVE_SECONDS_SQL} * visit_times, {_seconds_between_sql('first_visit', 'last_visit')})"
_CHURN_LEVEL_SQL = f"IF({_CHURN_RATE_SQL} >= 0, {' + '.join(f'INT({_CHURN_RATE_SQL} >= {cutoff})' for cutoff in CHURN_CUTOFFS)}, NULL)"
_CHECK_LEVEL_SQL = _level_index_sql("customer_average_check_segment", LEVEL_LABELS)
_FREQUENCY_LEVEL_SQL = _level_index_sql("customer_frequency_segment", FREQUENCY_LABELS)
_PURCHASE_SPAN_SECONDS_SQL = f"{_seconds_between_sql('first_group_purchase_date', 'last_group_purchase_date')} + {SECONDS_PER_DAY}"

# Churn rate is the time since the last visit or purchase, divided by the average interval between them.
CUSTOMER_AGEING_EXPRESSIONS = {
    "customer_inactive_period": f"{_INACTIVE_SECONDS_SQL} / {SECONDS_PER_DAY}",
    "customer_churn_rate": _CHURN_RATE_SQL,
    "customer_churn_segment": f"elt({_CHURN_LEVEL_SQL} + 1, {', '.join(map(repr, LEVEL_LABELS))})",
    "customer_segment": f"9 * {_CHECK_LEVEL_SQL} + 3 * {_FREQUENCY_LEVEL_SQL} + {_CHURN_LEVEL_SQL} + 1",
}
GROUP_AGEING_EXPRESSIONS = {
    "group_churn_rate": f"{_seconds_between_sql('last_group_purchase_date', AS_OF)} * group_purchase / ({_PURCHASE_SPAN_SECONDS_SQL})"
}


def with_ageing_measures(
    df: DataFrame, expressions: Mapping[str, str], as_of: date | None
) -> DataFrame:
    """Add the measures defined by `expressions`, evaluated at `as_of`. They are null if `as_of` is None."""
    measures = {name: expr(expression) for name, expression in expressions.items()}
    return (
        df.withColumn(AS_OF, timestamp_literal(as_of)).withColumns(measures).drop(AS_OF)
    )
