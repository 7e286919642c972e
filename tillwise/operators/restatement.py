"""Restatement of monthly totals after corrections, voids and new sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tillwise.functions.numbers import sum_money
from tillwise.operators.history import CUSTOMER_GROUP_KEY
from tillwise.plans.frames import union_all
from tillwise.sources.layouts import MONTH_COLUMN

_ROW_KEY = [MONTH_COLUMN, *CUSTOMER_GROUP_KEY, "transaction_id"]
_COMPARED_COLUMNS = ["transaction_datetime", "group_summ", "group_summ_paid"]
_CHANGE_COUNT_COLUMNS = ["rows_added", "rows_removed", "rows_changed"]


def compute_monthly_deltas(
    history: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Return change counts and totals for each month present before or after applying the `removed` and `added` rows.

    Only those rows are diffed individually. The history itself is only aggregated, and the new totals are derived
    from exact deltas. A total is null if it has no non-null amounts.
    """
    old, new = col("old"), col("new")
    joined = removed.select(*_ROW_KEY, struct(*_COMPARED_COLUMNS).alias("old")).join(
        added.select(*_ROW_KEY, struct(*_COMPARED_COLUMNS).alias("new")),
        _ROW_KEY,
        "full",
    )
    change_conditions = zip(
        _CHANGE_COUNT_COLUMNS, (old.isNull(), new.isNull(), old != new), strict=True
    )
    change_counts = joined.groupBy(MONTH_COLUMN).agg(
        *(count_if(condition).alias(name) for name, condition in change_conditions)
    )

    def to_ledger_entries(df: DataFrame, sign: int, is_stored: bool) -> DataFrame:
        signed_amounts = [
            (col(name) if sign > 0 else -col(name)).alias(name)
            for name in ("group_summ_paid", "margin")
        ]
        return df.select(
            MONTH_COLUMN,
            lit(sign).alias("sign"),
            lit(is_stored).alias("is_stored"),
            *signed_amounts,
        )

    def stored_amount(column_name: str) -> Column:
        return when(col("is_stored"), col(column_name))

    def null_if_no_amounts_remain(column_name: str, total: Column) -> Column:
        return when(F.sum(when(col(column_name).isNotNull(), col("sign"))) > 0, total)

    ledger = union_all(
        [
            to_ledger_entries(history, 1, True),
            to_ledger_entries(removed, -1, False),
            to_ledger_entries(added, 1, False),
        ]
    )
    totals = ledger.groupBy(MONTH_COLUMN).agg(
        F.sum("sign").alias("row_count"),
        sum_money(stored_amount("group_summ_paid")).alias("paid_before"),
        null_if_no_amounts_remain(
            "group_summ_paid", sum_money("group_summ_paid")
        ).alias("paid_after"),
        F.sum(stored_amount("margin")).cast("double").alias("margin_before"),
        null_if_no_amounts_remain("margin", F.sum("margin").cast("double")).alias(
            "margin_after"
        ),
    )
    return (
        totals.join(change_counts, MONTH_COLUMN, "left")
        .fillna(0, _CHANGE_COUNT_COLUMNS)
        .select(MONTH_COLUMN, *_CHANGE_COUNT_COLUMNS, *totals.columns[1:])
    )
