import math
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.builders import create_df
from tillwise.plans.quantiles import RankQuery, estimate_values, exact_values
from tillwise.plans.staging import stage

RANKS = [1, 2, 700, 1_301, 1_999, 2_000]


@pytest.fixture(scope="module")
def values():
    rng = Random(3)
    tied_values = [0.0, -0.0, math.inf, -math.inf]
    return [
        rng.choice(tied_values) if rng.random() < 0.3 else rng.gauss(0, 1)
        for _ in range(2_000)
    ]


@pytest.fixture(scope="module")
def rows(spark, values):
    return stage(
        create_df(
            spark, "x double", [(value,) for value in [*values, None]]
        ).repartition(3),
        "values",
    )


@pytest.mark.parametrize("accuracy", [10, 10_000], ids=["several passes", "one pass"])
def test_selection_is_exact_regardless_of_sketch_accuracy(rows, values, accuracy):
    queries = [RankQuery(col("x"), rank, len(values)) for rank in RANKS]
    assert exact_values(rows, queries, accuracy) == [
        sorted(values)[rank - 1] for rank in RANKS
    ]


def test_estimate_is_within_rank_error_bound(rows, values):
    (estimate,) = estimate_values(
        rows, [RankQuery(col("x"), 1_500, len(values))], accuracy=100
    )
    assert sorted(values)[1_500 - 21] <= estimate <= sorted(values)[1_500 + 19]
