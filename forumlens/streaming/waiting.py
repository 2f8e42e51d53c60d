"""Bounded state for a stream that deduplicates a post's snapshots within a time window after storing one.

The watermark is the latest stored arrival time minus the allowed lateness. A post is evicted once its deduplication
window ends before the watermark, since it can no longer affect on-time rows. Spark's built-in streaming state would
drop rows that arrive behind the watermark, including new posts. Here those few late rows are checked against the post
store instead, so the watermark affects the cost of processing a row but never whether it is stored.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros

from forumlens.operators.spacing import to_micros
from forumlens.sources.store import Part, Store, Version
from forumlens.streaming.runner import stored_matches

_SNAPSHOT_KEY = ("post_id", "fetched_at")
_STATE_SCHEMA = "post_id string, fetched_at timestamp, horizon bigint"
# The last part written by this process, keyed by state table path.
_LAST_WRITTEN_PARTS: dict[str, Part] = {}


class _StateTable(Store):
    """A table read only by its own stream. Publishing deletes the previous part if this process wrote it."""

    def _publish(self, version: Version) -> None:
        super()._publish(version)
        if previous_part := _LAST_WRITTEN_PARTS.get(self.path):
            self._discard(previous_part)
        (_LAST_WRITTEN_PARTS[self.path],) = version.parts


class PendingPosts:
    """Tracks each post's latest stored snapshot, if after the ``horizon``, in a table next to the post store."""

    def __init__(
        self, posts: Store, dedup_window: timedelta, allowed_lateness: timedelta
    ):
        self.table = _StateTable(posts.spark, f"{posts.path}-waiting", _STATE_SCHEMA)
        self._posts = posts
        self._wait = to_micros(dedup_window)
        self._delay = to_micros(allowed_lateness)
        state_row = self.table.exists() and self.table.read().first()
        self._horizon = state_row.horizon if state_row else None

    def stored_before(self, snapshots_df: DataFrame) -> DataFrame | None:
        """Return stored snapshot keys, including all whose window could cover a row of the cached ``snapshots_df``."""
        if not self._posts.exists():
            return None
        state_df = self.table.read().select(*_SNAPSHOT_KEY)
        late_df = snapshots_df
        if self._horizon is not None:
            late_df = snapshots_df.filter(
                unix_micros("fetched_at") < self._horizon + self._wait
            )
        if late_df.isEmpty():
            return state_df
        return state_df.union(
            stored_matches(late_df, self._posts, ["post_id"]).select(*_SNAPSHOT_KEY)
        )

    def remember(self, inserted_df: DataFrame) -> None:
        """Add newly stored snapshots to the state and evict expired entries. This operation is idempotent."""
        keys_df = self._posts.read().select(*_SNAPSHOT_KEY)
        if self._horizon is not None:
            keys_df = (
                self.table.read()
                .select(*_SNAPSHOT_KEY)
                .union(inserted_df.select(*_SNAPSHOT_KEY))
            )
        watermark = unix_micros(F.max("fetched_at")) - self._delay
        horizon = keys_df.agg(
            greatest(watermark - self._wait, lit(self._horizon).cast("bigint"))
        ).scalar()
        latest_df = (
            keys_df.groupBy("post_id")
            .agg(F.max("fetched_at").alias("fetched_at"))
            .withColumn("horizon", horizon)
        )
        self.table.replace(
            latest_df.filter("unix_micros(fetched_at) > horizon"), bucket_by=None
        )
