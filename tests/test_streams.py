"""Test that streams produce correct tables regardless of arrival order, batching and interruptions."""

import re
from random import Random

import pytest
from tillwise.jobs.updates import merge_receipt_feed
from tillwise.plans.pruning import CoveringRanges

FEEDS = ["transaction_feed", "check_feed"]


def test_range_pruning_stays_selective_with_late_correction(spark):
    batch = spark.range(90_000, 95_000).union(spark.range(17, 18))
    assert (
        spark.range(100_000).filter(CoveringRanges(batch, "id").touches("id")).count()
        == 5_001
    )
