"""Tests that bitmap semi joins and anti joins return exact results without a shuffle."""

import pytest

from tests.builders import create_df, settings
from tests.compare import assert_rows_equal
from tillwise.plans import pruning
from tillwise.plans.staging import stage

# IDs that differ by this stride map to the same bit.
COLLISION_STRIDE = 2**26
IDS = [
    *range(-70, 70),
    COLLISION_STRIDE + 1,
    COLLISION_STRIDE + 2,
    2 * COLLISION_STRIDE + 1,
    -(2**63),
    2**63 - 1,
    None,
]
ROWS = list(enumerate(IDS * 2))
BATCHES = [[1, 1, 63, -64, None], [1, COLLISION_STRIDE + 2, 69, -(2**63)], []]


@pytest.fixture
def stored(spark, pruned_lookups):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield stage(create_df(spark, "number long, id long", ROWS), "rows")


def create_ids_df(spark, ids):
    return create_df(spark, "id long", [(value,) for value in ids])


@pytest.mark.parametrize("ids", BATCHES)
def test_semi_join_returns_only_matching_rows(spark, stored, ids):
    expected = [row for row in ROWS if row[1] is not None and row[1] in ids]
    assert_rows_equal(
        pruning.semi_join_batch(stored, create_ids_df(spark, ids), "id"),
        [row[::-1] for row in expected],
    )
    assert_rows_equal(
        pruning.semi_join_batch_for_reuse(stored, create_ids_df(spark, ids), "id"),
        expected,
    )


def test_semi_join_avoids_shuffle_without_bitmap_word_collisions(spark, stored, capsys):
    pruning.semi_join_batch(stored, create_ids_df(spark, BATCHES[0]), "id").explain()
    assert "hashpartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("ids", BATCHES)
def test_anti_join_returns_unmatched_rows_without_shuffle(spark, stored, ids, capsys):
    unmatched_df = pruning.anti_join_batch(stored, create_ids_df(spark, ids), "id")
    unmatched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(
        unmatched_df, [row for row in ROWS if row[1] is None or row[1] not in ids]
    )
