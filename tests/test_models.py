"""Validate models against holdout outcomes, brute-force results, or known effects in synthetic data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.awkward import NOW
from tests.builders import create_df, read_rows
from tests.compare import Database, assert_rows_equal
from tillwise.functions.times import timestamp_literal
from tillwise.jobs import predictions
from tillwise.marts import open_marts
from tillwise.models import lookalikes
from tillwise.models.clusters import cluster_customers
from tillwise.models.demand import forecast_weekly_demand
from tillwise.models.lookalikes import find_nearest_customers
from tillwise.models.outlook import predict_churn, predict_spend
from tillwise.models.recommendations import (
    NUM_FACTORS,
    rank_new_products,
    recommend_skus,
)

TRAIN_CUTOFF = NOW - timedelta(days=100)
FIRST_TEST_WEEK = date(2022, 8, 1)

OUTCOMES_SQL = f"""
SELECT customer_id,
       epoch(TIMESTAMP '{TRAIN_CUTOFF}' - max(transaction_datetime) FILTER (past)) AS idle,
       count(*) FILTER (NOT past) = 0 AS churned,
       coalesce(sum(transaction_summ) FILTER (NOT past), 0) AS spend,
       coalesce(sum(transaction_summ) FILTER (past AND transaction_datetime > '{TRAIN_CUTOFF - timedelta(days=100)}'), 0)
FROM (SELECT *, transaction_datetime <= '{TRAIN_CUTOFF}' AS past FROM card_transactions JOIN cards USING (customer_card_id))
WHERE transaction_datetime <= '{NOW}'
GROUP BY customer_id HAVING bool_or(past) ORDER BY customer_id
"""
PURCHASES_SQL = f"""
SELECT DISTINCT customer_id, sku_id, transaction_datetime <= '{TRAIN_CUTOFF}'
FROM checks JOIN card_transactions USING (transaction_id) JOIN cards USING (customer_card_id)
WHERE sku_amount > 0 AND transaction_datetime <= '{NOW}'
"""
WEEKLY_DEMAND_SQL = """
SELECT group_id, date_trunc('week', transaction_datetime)::DATE, count(*)
FROM checks JOIN product_matrix USING (sku_id) JOIN card_transactions USING (transaction_id)
WHERE transaction_datetime IS NOT NULL GROUP BY ALL
"""


def roc_auc(scores, labels):
    positive_ranks = pd.Series(scores).rank()[list(labels)]
    num_positives = sum(labels)
    return (
        (positive_ranks.sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def purchase_matrix(data_dir):
    rows = Database(data_dir).defined(
        "periods_mart", "customer_id, group_id, group_purchase"
    )
    return pd.DataFrame(rows).pivot(index=0, columns=1, values=2).fillna(0)


def test_churn_is_calibrated_and_auc_is_at_least_recency_baseline(spark, sample_dir):
    expected_ids, recency, churned, _, _ = zip(
        *Database(sample_dir).query(OUTCOMES_SQL), strict=True
    )
    ids, labels, probabilities = zip(
        *sorted(predictions.churn_prediction(spark, sample_dir).collect()), strict=True
    )
    assert (ids, labels) == (expected_ids, churned)
    assert roc_auc(probabilities, churned) >= roc_auc(recency, churned)
    assert np.mean((np.array(probabilities) - churned) ** 2) < 0.7 * np.var(churned)


def test_churn_falls_back_to_recency_when_history_is_too_short(spark, chain):
    data_dir = chain(
        cards=[(1, 1), (2, 2)],
        card_transactions=[
            (1, 1, 10, TRAIN_CUTOFF, 1),
            (2, 2, 10, TRAIN_CUTOFF - timedelta(days=25), 1),
            (3, 1, 10, NOW, 1),
        ],
        date_formation_analysis=[(NOW,)],
    )
    with pytest.warns(UserWarning, match="a fixed rule replaces the model"):
        assert_rows_equal(
            predictions.churn_prediction(spark, data_dir),
            [(1, False, 0.0), (2, True, 0.2)],
        )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (predictions.churn_prediction, ["customer_id", "churn_probability"]),
        (predictions.customer_spend_forecast, ["customer_id", "predicted_spend"]),
        (
            predictions.sku_recommendations,
            ["customer_id", "offer_rank", "sku_id", "score"],
        ),
        (
            predictions.group_demand_forecast,
            ["group_id", "week_start", "predicted_lines"],
        ),
    ],
)
def test_forecast_without_holdout_omits_outcome_columns(
    spark, awkward_dir, side_by_side, job, columns
):
    def check(job, columns):
        forecast = job(spark, awkward_dir, holdout=False).toPandas()
        assert list(forecast.columns) == columns
        assert len(forecast) > 0 and forecast.notna().all(axis=None)

    side_by_side(check)


def test_spend_forecast_beats_last_period_baseline(spark, sample_dir):
    expected_ids, _, _, spend, prior_spend = zip(
        *Database(sample_dir).query(OUTCOMES_SQL), strict=True
    )
    ids, actual, forecast = zip(
        *sorted(predictions.customer_spend_forecast(spark, sample_dir).collect()),
        strict=True,
    )
    assert (ids, actual) == (expected_ids, spend)
    spend = np.array(spend, dtype=float)
    prior_spend = np.array(prior_spend, dtype=float)
    assert np.abs(spend - forecast).mean() < np.abs(spend - prior_spend).mean()


@pytest.mark.parametrize(
    ("predict", "outcome"), [(predict_churn, 2), (predict_spend, 3)]
)
def test_receipts_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_dir, predict, outcome
):
    visits = open_marts(spark, awkward_dir).visits
    with_future = predict(visits, TRAIN_CUTOFF, 100).collect()
    past_only = predict(
        visits.filter(col("transaction_datetime") <= timestamp_literal(TRAIN_CUTOFF)),
        TRAIN_CUTOFF,
        100,
    ).collect()
    assert_rows_equal(
        [row[:2] for row in with_future],
        [(row[0], row[outcome]) for row in Database(awkward_dir).query(OUTCOMES_SQL)],
    )
    assert_rows_equal(
        [row[::2] for row in with_future], [row[::2] for row in past_only]
    )
    assert all(0 <= row[2] < np.inf for row in with_future)


def test_recommendations_exclude_purchased_skus_and_beat_bestseller_baseline(
    spark, data_dir
):
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for customer, sku, is_train in Database(data_dir).query(PURCHASES_SQL):
        (train_skus if is_train else holdout_skus)[customer].add(sku)
    buyer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    bestsellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    recommendations = defaultdict(list)
    for row in sorted(predictions.sku_recommendations(spark, data_dir).collect()):
        assert row.purchased_later == (row.sku_id in holdout_skus[row.customer_id])
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() <= train_skus.keys()
    hits = bestseller_hits = 0
    for customer, skus in train_skus.items():
        rows, candidates = recommendations[customer], [
            sku for sku in bestsellers if sku not in skus
        ]
        assert [row.offer_rank for row in rows] == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert len({row.sku_id for row in rows} & set(candidates)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += sum(row.purchased_later for row in rows)
        bestseller_hits += len(holdout_skus[customer] & set(candidates[:5]))
    assert bestseller_hits < 100 or hits > 1.1 * bestseller_hits
    top_scores = [rows[0].score for rows in recommendations.values() if rows]
    assert len(set(top_scores)) > 0.8 * len(top_scores)


def test_top_candidates_with_fallback_search_match_dense_scoring(spark):
    rng = np.random.default_rng(5)
    item_factors = rng.dirichlet(np.full(400, 0.3), NUM_FACTORS).T
    user_factors = rng.dirichlet(np.full(NUM_FACTORS, 0.3), 60)
    scores = (user_factors @ item_factors.T).astype(np.float32)
    order = np.argsort(-scores, kind="stable")
    owned = [order[customer, : 1 + customer**2 // 9].tolist() for customer in range(60)]
    customers = spark.createDataFrame(
        pa.table(
            {"customer_id": range(60), "owned": owned, "blend": user_factors.tolist()}
        )
    )
    products = spark.createDataFrame(
        pa.table({"sku_id": range(400), "chances": item_factors.tolist()})
    )
    expected = [
        (customer, sku, rank)
        for customer in range(60)
        for rank, sku in enumerate(order[customer, len(owned[customer]) :][:5], 1)
    ]
    assert_rows_equal(
        rank_new_products(customers, products, 5, leaders=20).drop("score"), expected
    )


def test_purchases_after_cutoff_do_not_leak_into_recommendations(spark, awkward_dir):
    marts = open_marts(spark, awkward_dir)
    with_future, past_only = (
        recommend_skus(marts.visits, marts.tables.checks, TRAIN_CUTOFF, end, 5)
        for end in (NOW, TRAIN_CUTOFF)
    )
    assert_rows_equal(
        with_future.drop("purchased_later"), past_only.drop("purchased_later")
    )


def test_demand_forecast_covers_all_groups_and_beats_recent_mean_baseline(
    spark, data_dir
):
    demand = Counter(
        {
            (group, week): lines
            for group, week, lines in Database(data_dir).query(WEEKLY_DEMAND_SQL)
        }
    )
    groups = {group for group, week in demand if week < FIRST_TEST_WEEK}
    weeks = [FIRST_TEST_WEEK + timedelta(weeks=offset) for offset in range(-8, 4)]
    rows = predictions.group_demand_forecast(spark, data_dir).collect()
    actual_demand = [
        (group, week, demand[group, week]) for group in groups for week in weeks[8:]
    ]
    assert_rows_equal([row[:3] for row in rows], actual_demand)
    assert all(0 <= row.predicted_lines < np.inf for row in rows)
    if sum(row.actual_lines for row in rows) >= 1_000:
        recent_mean = {
            group: sum(demand[group, week] for week in weeks[:8]) / 8
            for group in groups
        }
        error = sum(abs(row.actual_lines - row.predicted_lines) for row in rows)
        assert error < sum(
            abs(row.actual_lines - recent_mean[row.group_id]) for row in rows
        )


def test_demand_and_spend_models_train_on_oldest_weeks(spark, sample_dir):
    marts = open_marts(spark, sample_dir)
    is_recent = col("transaction_datetime") >= timestamp_literal(date(2020, 11, 1))
    tables = marts.tables

    def predict_total_demand(receipts):
        forecast = forecast_weekly_demand(
            receipts, tables.checks, tables.product_matrix, FIRST_TEST_WEEK, 4
        )
        return forecast.agg(F.sum("predicted_lines")).first()[0]

    def predict_spend_for_even_ids(visits):
        return (
            predict_spend(visits, TRAIN_CUTOFF, 100)
            .filter("customer_id % 2 = 0")
            .agg(F.sum("predicted_spend"))
            .first()[0]
        )

    assert predict_total_demand(
        tables.card_transactions.filter(is_recent)
    ) != pytest.approx(predict_total_demand(tables.card_transactions))
    filtered_visits = marts.visits.filter(is_recent | (col("customer_id") % 2 == 0))
    assert predict_spend_for_even_ids(filtered_visits) != pytest.approx(
        predict_spend_for_even_ids(marts.visits)
    )


def test_discount_response_requires_distinct_discounts_and_fit_requires_distinct_quantities(
    spark, chain
):
    data_dir = chain(
        product_matrix=[(1, None, 1), (2, None, 2)],
        checks=[
            (1, 1, 1, 100, 90, 10),
            (1, 1, 2, 33.3, 29.97, 3.33),
            (1, 2, 1, 100, 100, 0),
            (1, 2, 1, 100, 50, 50),
        ],
    )
    assert_rows_equal(
        predictions.discount_response(spark, data_dir),
        [(1, 2, None, None, None), (2, 2, 0, 0, None)],
    )


def assert_centroid_distances(result, matrix):
    """Check the reported distances and return the fraction of customers assigned to their nearest centroid."""
    assignments = result.toPandas().set_index("customer_id").sort_index()
    assert list(assignments.index) == list(matrix.index) and list(
        assignments.line_count
    ) == list(matrix.sum(axis=1))
    group_shares = matrix.div(matrix.sum(axis=1), axis=0)
    centroids = group_shares.groupby(assignments.cluster_id).mean()
    assigned_distances = np.linalg.norm(
        group_shares - centroids.loc[assignments.cluster_id].values, axis=1
    )
    assert np.allclose(assignments.distance, assigned_distances, atol=1e-7)
    min_distances = np.linalg.norm(
        group_shares.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    return np.mean(assignments.distance <= min_distances + 1e-7)


def test_clustering_recovers_six_distinct_customer_profiles(spark):
    rng = Random(9)
    periods = [
        (
            customer,
            group,
            rng.randrange(20, 30) if group == customer % 6 else rng.randrange(1, 3),
        )
        for customer in range(600)
        for group in range(8)
    ]
    result = cluster_customers(
        create_df(
            spark, "customer_id long, group_id long, group_purchase long", periods
        ),
        6,
        seed=1,
    )
    profile_clusters = (
        result.select(col("customer_id") % 6, "cluster_id").distinct().collect()
    )
    assert sorted(cluster for _, cluster in profile_clusters) == list(range(6))


def test_clustering_uses_one_dimension_per_group_at_high_cardinality(spark):
    rng = Random(4)
    periods = [
        (customer, group, rng.randrange(1, 4) + 6 * (group < 10))
        for customer in range(400)
        for group in {*rng.sample(range(10), 2), *rng.sample(range(10, 3_000), 12)}
    ]
    matrix = pd.DataFrame(periods).pivot(index=0, columns=1, values=2).fillna(0)
    assert matrix.shape[1] > 2_000
    result = cluster_customers(
        create_df(
            spark, "customer_id long, group_id long, group_purchase long", periods
        ),
        6,
        seed=1,
    )
    assert assert_centroid_distances(result, matrix) >= 0.98


@pytest.mark.parametrize("customers", [500, 20_000])
def test_lookalikes_reach_target_similarity_on_small_and_large_inputs(spark, customers):
    rng = np.random.default_rng(3)
    matrix = rng.multinomial(30, rng.dirichlet(np.full(80, 0.04), customers))
    customer_ids, group_ids = matrix.nonzero()
    periods = pa.table(
        {
            "customer_id": customer_ids,
            "group_id": group_ids,
            "group_purchase": matrix[customer_ids, group_ids],
        }
    )
    neighbours = find_nearest_customers(
        spark.createDataFrame(periods), 5, target=0.98, block_size=64
    ).filter("customer_id < 500")
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert (
        neighbours.agg(F.sum("similarity")).first()[0]
        >= 0.975 * np.sort(unit_vectors[:500] @ unit_vectors.T)[:, -6:-1].sum()
    )


def test_lookalikes_have_high_recall_when_similarities_are_nearly_equal(spark):
    matrix = np.random.default_rng(3).multinomial(600, np.full(12, 1 / 12), 400)
    customer_ids, group_ids = matrix.nonzero()
    periods = pa.table(
        {
            "customer_id": customer_ids,
            "group_id": group_ids,
            "group_purchase": matrix[customer_ids, group_ids],
        }
    )
    rows = find_nearest_customers(
        spark.createDataFrame(periods), 5, block_size=64
    ).collect()
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    fifth_best = np.sort(unit_vectors @ unit_vectors.T)[:, -6]
    assert sum(
        row.similarity >= fifth_best[row.customer_id] - 1e-12 for row in rows
    ) >= 0.9 * 5 * len(matrix)


def test_lookalikes_fall_back_to_exact_search_after_max_passes(spark, monkeypatch):
    monkeypatch.setattr(lookalikes, "_MAX_PASSES", 1)
    monkeypatch.setattr(lookalikes, "_EXACT_BLOCK", 70)
    matrix = np.random.default_rng(3).multinomial(600, np.full(12, 1 / 12), 200)
    customer_ids, group_ids = matrix.nonzero()
    periods = pa.table(
        {
            "customer_id": customer_ids,
            "group_id": group_ids,
            "group_purchase": matrix[customer_ids, group_ids],
        }
    )
    rows = sorted(
        find_nearest_customers(
            spark.createDataFrame(periods), 5, block_size=8
        ).collect()
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert np.allclose(
        [row.similarity for row in rows],
        np.sort(unit_vectors @ unit_vectors.T)[:, -2:-7:-1].ravel(),
    )


@pytest.mark.parametrize("customers", [1, 2, 1_025])
def test_identical_customers_get_lookalikes_without_self_matches(spark, customers):
    periods = spark.range(customers).selectExpr(
        "id AS customer_id", "1L AS group_id", "3L AS group_purchase"
    )
    neighbours = find_nearest_customers(periods, 5).select("customer_id", "similarity")
    assert_rows_equal(
        neighbours,
        [
            (customer, 1.0)
            for customer in range(customers)
            for _ in range(min(5, customers - 1))
        ],
    )


def test_uplift_identifies_discount_responsive_customers(spark, chain):
    """Small spenders return sooner after a discount. Big spenders get more discounts but do not respond to them."""
    rng, headers, lines = Random(8), [], []
    for customer in range(300):
        is_small_spender = customer % 2 == 0
        visit_time = NOW - timedelta(days=600)
        while visit_time < NOW:
            gross = 100 if is_small_spender else 1_000
            discount = gross // 5 * (rng.random() < (0.3 if is_small_spender else 0.7))
            lines.append((len(headers), 1, 1, gross, gross - discount, discount))
            headers.append((len(headers), customer, gross, visit_time, 1))
            returns_soon = rng.random() < (
                0.2 if is_small_spender and not discount else 0.7
            )
            visit_time += timedelta(days=10 if returns_soon else 50)
    data_dir = chain(
        cards=[(customer, customer) for customer in range(300)],
        product_matrix=[(1, "Tea", 1)],
        trade_points=[(1, 1, 50, 100)],
        card_transactions=headers,
        checks=lines,
        date_formation_analysis=[(NOW,)],
    )
    uplift = (
        predictions.offer_uplift(spark, data_dir)
        .toPandas()
        .sort_values("customer_id")
        .uplift.to_numpy()
    )
    assert uplift[0::2].mean() == pytest.approx(0.5, abs=0.07)
    assert uplift[1::2].mean() == pytest.approx(0.0, abs=0.07)
    assert uplift[0::2].min() > uplift[1::2].max()


def test_uplift_returns_valid_probabilities_for_edge_cases(spark, awkward_dir):
    scores = predictions.offer_uplift(spark, awkward_dir).toPandas()
    assert scores.customer_id.is_unique and len(scores) > 20
    assert (
        scores.return_probability.between(0, 1).all()
        and scores.discounted_probability.between(0, 1).all()
    )


def test_injected_card_misuse_is_flagged_with_expected_signal(spark, sample_dir, chain):
    weeks = [NOW - timedelta(weeks=offset) for offset in range(20)]
    receipts_by_signal = {
        "staff_use": [
            (10, day - timedelta(hours=hour), 2) for day in weeks for hour in range(6)
        ],
        "shared_use": [(10, day, store) for day in weeks for store in (2, 3)],
        "roaming": [(10, NOW - timedelta(days=store), store) for store in range(1, 16)],
        "returns": [(-10, day, 2) for day in weeks],
    }
    signal_by_card = {-i: signal for i, signal in enumerate(receipts_by_signal, 1)}
    receipts = [
        (card, *receipt)
        for card, signal in signal_by_card.items()
        for receipt in receipts_by_signal[signal]
    ]
    receipts_with_ids = [(-i, *receipt) for i, receipt in enumerate(receipts, 1)]
    data_dir = chain(
        cards=read_rows(sample_dir, "cards")
        + [(card, card) for card in signal_by_card],
        card_transactions=read_rows(sample_dir, "card_transactions")
        + receipts_with_ids,
    )
    rows = predictions.card_misuse_scores(spark, data_dir).collect()
    flagged = {row.customer_card_id: row.main_signal for row in rows if row.flagged}
    assert flagged.items() >= {**signal_by_card, 1: "staff_use"}.items()
    assert len(flagged) < 0.02 * len(rows)


def test_every_used_card_gets_a_misuse_score(spark, awkward_dir):
    used_cards_sql = "SELECT customer_card_id, count(*) FROM card_transactions JOIN cards USING (customer_card_id) GROUP BY 1"
    scored = predictions.card_misuse_scores(spark, awkward_dir).filter(
        "misuse_score >= 0"
    )
    assert_rows_equal(
        scored.select("customer_card_id", "receipt_count"),
        Database(awkward_dir).query(used_cards_sql),
    )


def test_offers_with_higher_predicted_uplift_have_higher_observed_lift(
    spark, sample_dir
):
    offers = predictions.past_offer_uplift(spark, sample_dir).toPandas()
    converted_sql = """SELECT DISTINCT offer_id FROM past_offers JOIN web_orders USING (customer_id, group_id)
                    WHERE ordered_at BETWEEN valid_from AND valid_until"""
    assert offers.ordered.equals(
        offers.offer_id.isin(
            [offer for (offer,) in Database(sample_dir).query(converted_sql)]
        )
    )

    def measure_lift(cohort):
        return (
            cohort[~cohort.in_control].ordered.mean()
            - cohort[cohort.in_control].ordered.mean()
        )

    is_high_uplift = offers.uplift > offers.uplift.median()
    assert (
        measure_lift(offers[is_high_uplift])
        > measure_lift(offers[~is_high_uplift]) + 0.1
    )
    assert offers.uplift.mean() == pytest.approx(measure_lift(offers), abs=0.05)


def test_audit_priorities_predict_holdout_verdicts(spark, sample_dir):
    cards = predictions.card_audit_priorities(spark, sample_dir).toPandas()
    assert (
        cards.customer_card_id.is_unique
        and cards.misuse_probability.between(0, 1).all()
    )
    holdout = cards[cards.later_verdict.notna() & cards.known_verdict.isna()]
    assert (
        roc_auc(
            list(holdout.misuse_probability), list(holdout.later_verdict != "clean")
        )
        > 0.7
    )
