"""Test streaming jobs on out-of-order micro-batches, with a restart and a replayed batch mid-stream."""

import hashlib
import logging
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from forumlens.functions.tokens import word_tokens
from forumlens.operators.spacing import throttle_snapshots
from forumlens.sources.tables import Tables
from forumlens.streaming import features, mentions
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def test_throttle_snapshots_is_exact_for_hot_key(spark, as_if_large):
    minutes = sorted(random.Random(0).sample(range(6_000), 2_500))
    expected = []
    for minute in minutes:
        if not expected or minute >= expected[-1] + 180:
            expected.append(minute)
    snapshots_df = spark.createDataFrame(
        [*(("hot", minute) for minute in minutes), ("once", 7)],
        "post_id string, minute long",
    )
    snapshots_df = snapshots_df.selectExpr(
        "*", "timestamp_seconds(60 * minute) AS fetched_at"
    )
    with as_if_large():
        throttled_df = throttle_snapshots(snapshots_df, timedelta(hours=3))
        assert_same_rows(
            throttled_df.drop("fetched_at"),
            [*(("hot", minute) for minute in expected), ("once", 7)],
        )
