"""End-to-end tests on a two-customer retail dataset, with all expected values calculated by hand."""

from datetime import date, datetime

import pytest

from tests.builders import write_tables
from tests.compare import assert_rows_equal
from tillwise.jobs import marts, offers
from tillwise.operators.cross_sell import CrossSellRules
from tillwise.operators.rewards import RewardRules
from tillwise.operators.targets import (
    METHOD_BY_COUNT,
    METHOD_BY_PERIOD,
    CheckGoal,
    VisitGoal,
)

CROSS_SELL = CrossSellRules(
    group_count=2,
    churn_limit=100,
    stability_limit=1,
    sku_share_limit=10,
    margin_share=30,
)


def january(day):
    return datetime(2022, 1, day)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a folder with the source tables and materialized marts. Store 2 has no price for rye bread."""
    folder = write_tables(
        tmp_path_factory.mktemp("shop"),
        cards=[(1, 1), (2, 1), (3, 2)],
        sku_group=[(1, "Tea"), (2, "Bread")],
        product_matrix=[(11, "Green", 1), (12, "Black", 1), (21, "Rye", 2)],
        trade_points=[
            (1, 11, 60, 100),
            (1, 12, 30, 50),
            (1, 21, 19, 20),
            (2, 11, 70, 100),
            (2, 12, 10, 50),
        ],
        card_transactions=[
            (1, 1, 120, january(1), 1),
            (2, 2, 100, january(11), 1),
            (3, 1, 20, january(16), 2),
            (4, 1, 200, january(21), 1),
            (5, 3, 50, january(5), 2),
            (6, 3, 100, january(7), 2),
        ],
        checks=[
            (1, 11, 1, 100, 90, 10),
            (1, 21, 1, 20, 20, 0),
            (2, 11, 1, 100, 90, 10),
            (3, 21, 1, 20, 20, 0),
            (4, 11, 1, 100, 100, 0),
            (4, 12, 2, 100, 93, 7),
            (5, 12, 1, 50, 50, 0),
            (6, 11, 1, 100, 80, 20),
        ],
        date_formation_analysis=[(january(31),)],
    )
    marts.materialize_marts(spark, folder, folder)
    return folder


def test_purchase_history_drops_unpriced_receipt(spark, shop):
    assert_rows_equal(
        spark.sql("SELECT * EXCEPT (transaction_datetime) FROM purchase_history"),
        [
            (1, 1, 1, 60, 100, 90),
            (1, 1, 2, 19, 20, 20),
            (1, 2, 1, 60, 100, 90),
            (1, 4, 1, 120, 200, 193),
            (2, 5, 1, 10, 50, 50),
            (2, 6, 1, 70, 100, 80),
        ],
    )


def test_customers_mart(spark, shop):
    assert_rows_equal(
        spark.sql("SELECT * FROM customers"),
        [
            (1, 110, "High", 5, "Rarely", 10, 2, "Medium", 20, 1),
            (2, 75, "Low", 1, "Often", 24, 24, "High", 9, 2),
        ],
    )


def test_periods_mart_counts_line_items(spark, shop):
    assert_rows_equal(
        spark.sql("SELECT * FROM periods"),
        [
            (1, 1, january(1), january(21), 4, 5.25, 0.07),
            (1, 2, january(1), january(1), 1, 1, 0),
            (2, 1, january(5), january(7), 2, 1.5, 0.2),
        ],
    )


def test_groups_mart(spark, shop):
    assert_rows_equal(
        spark.sql("SELECT * FROM groups"),
        [
            (1, 1, 4 / 3, 40 / 21, 19 / 21, 266 / 3, 1, 0.07, 131 / 140),
            (1, 2, 1, 30, 1, 1, 0, 0, None),
            (2, 1, 1, 16, 1 / 3, 50, 0.5, 0.2, 0.8),
        ],
    )


def test_corrected_groups_count_transactions_and_sum_margins(spark, shop):
    tea_df = marts.groups_mart_corrected(spark, shop, marts_dir=shop).filter(
        "customer_id = 1 AND group_id = 1"
    )
    assert_rows_equal(tea_df, [(1, 1, 3, 7, 1, 10 / 7, 3 / 7, 133, 1, 0.07, 373 / 400)])


def test_margin_windows_filter_customer_groups_but_keep_all_time_margin(spark, shop):
    assert_rows_equal(
        marts.group_margin_by_period(spark, shop, days=15, marts_dir=shop),
        [(1, 1, 266 / 3)],
    )
    assert_rows_equal(
        marts.group_margin_by_count(spark, shop, count=1, marts_dir=shop),
        [(1, 1, 266 / 3), (2, 1, 50)],
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        pytest.param(
            RewardRules(100, 70, 50), [(1, 1, 10), (2, None, None)], id="favourite"
        ),
        pytest.param(
            RewardRules(100, 70, 30),
            [(1, 2, 0), (2, None, None)],
            id="falls back to the next group",
        ),
        pytest.param(
            RewardRules(16, 70, 81),
            [(1, 1, 10), (2, 1, 20)],
            id="churn at its limit passes",
        ),
        pytest.param(
            RewardRules(16, 70, 80),
            [(1, 1, 10), (2, None, None)],
            id="depth at its cap fails",
        ),
        pytest.param(
            RewardRules(16, 0.5, 81),
            [(1, None, None), (2, None, None)],
            id="share at its limit fails",
        ),
    ],
)
def test_rewards(spark, shop, rules, expected):
    assert_rows_equal(
        offers.reward_determination(spark, shop, reward=rules, marts_dir=shop), expected
    )


@pytest.mark.parametrize(
    ("banned", "expected"),
    [
        (None, [(1, 1, 4 / 3), (2, 1, 1)]),
        ([], [(1, 1, 4 / 3), (2, 1, 1)]),
        ([1], [(1, 2, 1), (2, None, None)]),
    ],
)
def test_banned_groups(spark, shop, banned, expected):
    assert_rows_equal(
        offers.reward_best_group(spark, shop, banned_groups=banned, marts_dir=shop),
        expected,
    )


@pytest.mark.parametrize(
    ("goal", "corrected", "expected"),
    [
        (
            CheckGoal(METHOD_BY_PERIOD, 1.5, period="05.01.2022 16.01.2022"),
            False,
            [(1, 90), (2, 112.5)],
        ),
        (CheckGoal(METHOD_BY_PERIOD, 1, period="31.12.2021 01.12.2021"), False, []),
        (CheckGoal(METHOD_BY_COUNT, 1.5, transactions=2), False, [(1, 165)]),
        (CheckGoal(METHOD_BY_COUNT, 1.5, transactions=2), True, [(1, 165), (2, 112.5)]),
        (CheckGoal(METHOD_BY_COUNT, 1, transactions=5000), True, [(1, 110), (2, 75)]),
    ],
)
def test_target_checks_are_sorted_by_customer(spark, shop, goal, corrected, expected):
    assert (
        offers.target_check(spark, shop, goal=goal, corrected=corrected).collect()
        == expected
    )


@pytest.mark.parametrize(
    ("goal", "corrected", "message"),
    [
        (
            CheckGoal(METHOD_BY_PERIOD, 1, period="16.01.2022 05.01.2022"),
            False,
            "must start before",
        ),
        (
            CheckGoal(METHOD_BY_PERIOD, 1, period="05.01.2022 05.01.2022"),
            False,
            "must start before",
        ),
        (
            CheckGoal(METHOD_BY_PERIOD, 1, period="31.12.2021 01.12.2021"),
            True,
            "must start before",
        ),
        (CheckGoal(METHOD_BY_PERIOD, 1, period="2022-01-05"), False, "two dates"),
        (CheckGoal(METHOD_BY_COUNT, 1, transactions=-1), False, "cannot be negative"),
        (CheckGoal(3, 1), False, "unknown method"),
    ],
)
def test_rejects_invalid_goals(spark, shop, goal, corrected, message):
    with pytest.raises(ValueError, match=message):
        offers.offers_average_check(
            spark, shop, goal=goal, corrected=corrected, marts_dir=shop
        )


def test_target_visits(spark, shop):
    goal = VisitGoal(date(2022, 2, 1), date(2022, 2, 28), added_visits=3)
    targets_df = offers.target_visits(spark, shop, goal=goal, marts_dir=shop)
    assert_rows_equal(
        targets_df.select("customer_id", "required_transactions_count"),
        [(1, 8), (2, 30)],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (offers.cross_sell_groups, [(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1)]),
        (offers.cross_sell_best_sku, [(1, 1, 12, 40), (2, 1, 12, 40)]),
        (offers.cross_sell_sku_share, [(1, 1, 12, 1, 5, 0), (2, 1, 12, 1, 2, 0)]),
        (offers.offers_cross_sell, [(1, "Black", 0.1), (2, "Black", 0.2)]),
    ],
)
def test_cross_selling_steps(spark, shop, job, expected):
    assert_rows_equal(job(spark, shop, rules=CROSS_SELL, marts_dir=shop), expected)


@pytest.mark.parametrize(("margin_share", "offer_count"), [(0.25, 2), (0.2499, 0)])
def test_cross_selling_margin_threshold_is_inclusive(
    spark, shop, margin_share, offer_count
):
    rules = CROSS_SELL._replace(margin_share=margin_share)
    assert (
        offers.offers_cross_sell(spark, shop, rules=rules, marts_dir=shop).count()
        == offer_count
    )


def test_corrected_cross_selling_excludes_always_purchased_sku(spark, shop):
    rules = CROSS_SELL._replace(sku_share_limit=100)
    result_df = offers.offers_cross_sell_corrected(
        spark, shop, rules=rules, marts_dir=shop
    )
    assert_rows_equal(result_df, [(2, 1, 12, "Black", 50, 20)])
