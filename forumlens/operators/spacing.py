"""Throttling that enforces a minimum interval between the snapshots of each post."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    count,
    count_if,
    explode,
    expr,
    timestamp_micros,
    unix_micros,
)

from forumlens.operators.ranking import top_k
from forumlens.operators.skew import join_lookup
from forumlens.runtime import materialize, write_with_metrics

# Maximum number of snapshots scanned per post in each iteration.
_SCAN_BATCH_SIZE = 1_000


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, avoiding interval arithmetic that depends on the session time zone."""
    return duration // timedelta(microseconds=1)


def throttle_snapshots(
    snapshots: DataFrame, min_interval: timedelta, history: DataFrame | None = None
) -> DataFrame:
    """Keep each post's first snapshot and every later one at least ``min_interval`` after the last one retained.

    ``snapshots`` has one row per ``post_id`` and ``fetched_at``. ``history`` has those two columns for the snapshots
    retained by earlier batches. Dropped snapshots do not reset the interval.

    Each decision depends on the previous one, so a post's timestamps are scanned in order, a bounded number per
    iteration. Only posts with more to scan enter the next iteration, and the scan shuffles only ids and timestamps.
    """
    gap_micros = to_micros(min_interval)
    retained_dfs = []
    pending = _select_fetch_times(snapshots)
    if history is not None:
        latest = (
            _select_fetch_times(history)
            .groupBy("post_id")
            .agg(F.max("at").alias("last"))
        )
        pending = (
            join_lookup(pending, latest, "post_id", "left")
            .filter(f"last IS NULL OR at - last >= {gap_micros}")
            .drop("last")
        )
    throttle_expr = (
        "aggregate(sort_array(collect_list(at)), cast(array() AS array<bigint>), "
        f"(so_far, at) -> if(at - try_element_at(so_far, -1) < {gap_micros}, so_far, array_append(so_far, at))) AS kept"
    )
    while True:
        batch = top_k(pending, _SCAN_BATCH_SIZE, ["at"], per=["post_id"]).groupBy(
            "post_id"
        )
        throttled = batch.agg(
            expr(throttle_expr), (count("*") == _SCAN_BATCH_SIZE).alias("has_more")
        )
        throttled, pending_metrics = write_with_metrics(
            materialize, throttled, n_posts=count_if("has_more")
        )
        retained_dfs.append(throttled.select("post_id", explode("kept").alias("at")))
        if not pending_metrics.n_posts:
            break
        latest = throttled.filter("has_more").select(
            "post_id", array_max("kept").alias("last")
        )
        pending = materialize(
            join_lookup(pending, latest, "post_id")
            .filter(f"at - last >= {gap_micros}")
            .drop("last")
        )
    retained_keys = reduce(DataFrame.union, retained_dfs).select(
        "post_id", timestamp_micros("at").alias("fetched_at")
    )
    return snapshots.join(retained_keys, retained_keys.columns, "left_semi").select(
        *snapshots.columns
    )


def _select_fetch_times(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("post_id", unix_micros("fetched_at").alias("at"))
