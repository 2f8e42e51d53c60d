"""A Parquet table that supports safe appends, upserts and overwrites without a transactional table format."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, expr, row_number
from pyspark.sql.types import StructType

from forumlens.errors import ConfigurationError, MissingInputError, MissingKeyError
from forumlens.operators import merging
from forumlens.operators.conforming import conform
from forumlens.runtime import (
    estimate_size_bytes,
    is_broadcastable,
    materialize,
    scratch_scope,
    write_with_metrics,
)
from forumlens.schemas import require_columns
from forumlens.sources.buckets import BucketSpec, source_folder_name, in_buckets
from forumlens.sources.files import Location
from forumlens.sources.key_filters import (
    MAX_IN_LIST_KEYS,
    bloom_filter_options,
    build_key_in_filter,
)

# Number of parts of the same type and tier that triggers compaction.
COMPACTION_THRESHOLD = 24
# Base rows are rewritten once their updates reach this fraction of the row count.
_REWRITE_FRACTION = 0.25
# A table is rebucketed once its size requires this multiple of the current bucket count.
_REBUCKET_FACTOR = 4
# A stream replays only its last batch, so older labels can be dropped.
_MAX_RETAINED_LABELS = 64
_PART_PREFIX = "rows-"


class Part(NamedTuple):
    """A data folder and its non-empty ``buckets``. ``tier`` is its compaction level.

    An update part supersedes rows with the same keys in earlier parts. A base part supersedes entire buckets
    with the same IDs.
    """

    name: str
    n_rows: int = 0
    buckets: Sequence[int] = ()
    is_update: bool = False
    tier: int = 0


class Version(NamedTuple):
    """A commit log entry. ``key`` is the table's unique key, and ``labels`` maps recent write labels to part names."""

    number: int
    schema: StructType
    parts: list[Part]
    labels: dict[str, str]
    n_rows: int = 0
    key: str | None = None
    layout: BucketSpec | None = None

    @property
    def base(self) -> list[Part]:
        return [part for part in self.parts if not part.is_update]

    @property
    def updates(self) -> list[Part]:
        return [part for part in self.parts if part.is_update]

    def replaced_buckets(self, part: Part) -> set[int]:
        """Return the buckets of ``part`` that a later compaction has rewritten."""
        later_parts = self.base[self.parts.index(part) + 1 :]
        return set(part.buckets) & {
            bucket for later_part in later_parts for bucket in later_part.buckets
        }


class UpsertStats(NamedTuple):
    """Counts of inserted, updated and unchanged rows in an upserted batch."""

    n_new: int
    n_changed: int
    n_same: int


class Store:
    """A table stored as immutable parts, with a commit log whose latest entry lists the active ones.

    Committed parts are never modified or deleted, so an interrupted run leaves the previous version readable. A write
    may pass a ``label`` as an idempotency key: repeating it is a no-op, which lets a stream replay a batch. Concurrent
    writers are not supported.

    The log stores the table schema, initialized from ``schema`` if given. Appends and upserts are aligned to it
    with ``conform`` before they are written, so an incompatible batch leaves the table unchanged.

    With ``sorted_by``, appended parts are sorted by that column and have Bloom filters on it, and every ``fold_at`` parts
    in a tier are compacted into one. Frequent small appends then leave few files, most of which a lookup can skip.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        sorted_by: str | None = None,
        fold_at: int = COMPACTION_THRESHOLD,
    ):
        if fold_at < 2:
            raise ConfigurationError("A fold needs at least two parts.")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.sorted_by = sorted_by
        self.fold_at = fold_at
        self._folder = Location(spark, path)

    def exists(self) -> bool:
        return self._entry(1).is_file()

    def read(self) -> DataFrame:
        """Read the current version. Columns missing from a part are null."""
        return self._read(self._current())

    def count(self) -> int:
        """Return the row count recorded in the log at write time, without triggering a Spark job."""
        return self._current().n_rows

    def labels(self) -> list[str]:
        """Return the labels of the most recent labelled writes, oldest first."""
        return list(self._current().labels)

    def append(self, df: DataFrame, label: str = "") -> DataFrame | None:
        """Append rows and return them as stored. An empty batch is a no-op and returns ``None``."""
        version = self._current()
        if version.key:
            raise ConfigurationError(
                f"{self.path} has one row per {version.key}; upsert into it instead."
            )
        if label in version.labels:
            return self._scan([Part(version.labels[label])], version.schema)
        df, schema = conform(df, version.schema)
        version = version._replace(schema=schema, layout=None)
        part = self._write(
            df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df, version
        )
        if not part.n_rows:
            self._discard(part)
            return None
        version = version._replace(
            parts=[*version.parts, part], n_rows=version.n_rows + part.n_rows
        )
        if self.sorted_by:
            version = self._with_tiers_folded(
                version, lambda parts: self._scan(parts, schema).orderBy(self.sorted_by)
            )
        self._publish(_with_label(version, label, part))
        return self._scan([part], schema)

    def replace(self, df: DataFrame, bucket_by: str | None = "post_id") -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from this store, and return it as stored.

        If ``df`` has the ``bucket_by`` column, it is bucketed by that column for later upserts. Pass ``None`` to
        skip the shuffle for an append-only table.
        """
        df, schema = conform(df, self._declared_schema())
        version = self._current()._replace(schema=schema, key=None)
        version = self._with_table(
            version, df, [bucket_by] if bucket_by in df.columns else []
        )
        self._publish(version)
        return self._scan(version.parts, schema)

    def upsert(self, updates: DataFrame, key: str = "post_id") -> DataFrame:
        """Run ``upsert_with_tally`` and return the updated table."""
        self.upsert_with_tally(updates, key)
        return self.read()

    def upsert_with_tally(
        self, updates: DataFrame, key: str = "post_id"
    ) -> UpsertStats:
        """Upsert with the semantics of ``merging.upsert`` and return row counts. ``key`` must be non-null and unique.

        The table is bucketed by ``key``, so only the batch is shuffled. A small batch uses a key lookup, a
        larger one reads the buckets containing its keys, and only new or changed rows are written. A batch with no
        changes stores no data. A batch of at least a quarter of the table's size triggers a full rewrite, as does the
        first upsert into an unbucketed table.
        """
        previous = self._current()
        if previous.key not in (None, key):
            raise ConfigurationError(
                f"{self.path} has one row per {previous.key}, not per {key}."
            )
        updates, schema = conform(updates, previous.schema, fixed=[key])
        require_columns(updates, key)
        if previous.parts and not previous.key:
            merging.require_unique(require_columns(self._read(previous), key), key)
        with scratch_scope():
            batch, metrics = write_with_metrics(
                materialize, updates, n_rows=F.count("*"), n_keys=F.count(key)
            )
            if metrics.n_keys < metrics.n_rows:
                raise MissingKeyError(
                    f"{metrics.n_rows - metrics.n_keys} rows of the batch have no {key}."
                )
            merging.require_unique(batch, key)
            version, stats = self._with_batch(
                previous._replace(schema=schema, key=key), batch, metrics.n_rows
            )
        part = version.parts[-1]
        if stats.n_new or stats.n_changed or not previous.number:
            version = self._with_updates_folded(version)
            self._publish(version)
        elif (version := previous._replace(schema=schema)) != previous:
            self._publish(version)
        if part not in version.parts:
            self._discard(part)
        return stats

    def fold(self) -> None:
        """Compact pending updates into the base so that reads are a plain scan. Only updated buckets are rewritten.

        Upserts do this automatically once the updates reach a quarter of the rows in the affected buckets.
        """
        version = self._current()
        if version.key and version.updates:
            self._publish(self._with_buckets_rewritten(version))

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded parts. They can be archived once no reader uses them."""
        current = self._current()
        in_use = {
            *(part.name for part in current.parts),
            *list(current.labels.values())[-1:],
        }
        history = [self._version(number) for number in range(1, current.number)]
        referenced = {
            name
            for old in history
            for name in (*(part.name for part in old.parts), *old.labels.values())
        }
        return [f"{self.path}/{name}" for name in sorted(referenced - in_use)]

    def _read(
        self, version: Version, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read a version, optionally pruned to ``buckets``."""
        if not version.number and self.schema is None:
            raise MissingInputError(f"There is no store at {self.path}.")
        if version.updates and not version.key:
            raise ConfigurationError(
                f"{self.path} holds a stream's unmerged updates; export it first."
            )
        if not version.layout:
            return self._scan(version.parts, version.schema)
        *update_layers, base = self._layers(version, buckets)
        if not update_layers:
            return base
        # A per-bucket hash join on the updated keys avoids sorting the base rows.
        updated_keys = update_layers[0].select(version.key).hint("shuffle_hash")
        return update_layers[0].unionByName(
            base.join(updated_keys, version.key, "left_anti")
        )

    def _layers(
        self, version: Version, buckets: Collection[int] | None = None
    ) -> list[DataFrame]:
        """Return the deduplicated updates, if there are any, followed by the base rows."""
        base = self._scan_buckets(version.base, version, buckets)
        for part in version.base:
            if replaced := version.replaced_buckets(part):
                base = base.filter(
                    (source_folder_name(base) != part.name)
                    | ~in_buckets(base, replaced)
                )
        return (
            [self._newest(version.updates, version, buckets), base]
            if version.updates
            else [base]
        )

    def _newest(
        self,
        update_parts: Sequence[Part],
        version: Version,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the latest row per key across ``update_parts``. Part names sort in write order."""
        df = self._scan_buckets(update_parts, version, buckets)
        if len(update_parts) == 1:
            return df
        row_num = row_number().over(
            Window.partitionBy(version.key).orderBy(desc("_part"))
        )
        return (
            df.withColumn("_part", source_folder_name(df))
            .withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_part", "_age")
        )

    def _with_table(
        self, version: Version, df: DataFrame, bucket_by: Sequence[str]
    ) -> Version:
        """Write ``df`` and return a version with it as the only part. If bucketed, its size sets the bucket count."""
        version = version._replace(layout=None)
        with scratch_scope():
            if bucket_by:
                sized_df = df if is_broadcastable(df) else materialize(df)
                version = version._replace(
                    layout=BucketSpec.for_size(
                        self.spark, bucket_by, estimate_size_bytes(sized_df)
                    )
                )
                df = version.layout.gathered(sized_df)
            part = self._write(df, version)
        return version._replace(parts=[part], n_rows=part.n_rows)

    def _with_batch(
        self, version: Version, batch: DataFrame, n_batch_rows: int
    ) -> tuple[Version, UpsertStats]:
        """Write the changed rows or the fully merged table as one part, and return the new version and upsert stats."""
        key = version.key
        layout = version.layout
        stored_df = self._scan(version.parts, version.schema)
        target_layout = BucketSpec.for_size(
            self.spark,
            [key],
            estimate_size_bytes(stored_df) + estimate_size_bytes(batch),
        )
        if (
            layout
            and layout.key == key
            and target_layout.n_buckets < _REBUCKET_FACTOR * layout.n_buckets
        ):
            is_update = n_batch_rows < _REWRITE_FRACTION * version.n_rows
            layers = (
                self._layers_around(version, batch, n_batch_rows)
                if is_update
                else self._layers(version)
            )
        else:
            table = self._read(version) if version.parts else stored_df
            layout = target_layout
            layers = [table.repartition(target_layout.n_buckets, key)]
            is_update = False
        version = version._replace(layout=layout)
        part, counts = write_with_metrics(
            lambda df: self._write(df.drop("_status"), version),
            merging.overlaid(
                layers,
                batch.repartition(layout.n_buckets, key),
                key,
                only_changes=is_update,
            ),
            new=expr("count_if(_status = 'new')"),
            changed=expr("count_if(_status = 'changed')"),
        )
        parts = [*version.parts, part._replace(is_update=True)] if is_update else [part]
        stats = UpsertStats(
            counts.new, counts.changed, n_batch_rows - counts.new - counts.changed
        )
        return version._replace(parts=parts, n_rows=version.n_rows + counts.new), stats

    def _layers_around(
        self, version: Version, batch: DataFrame, n_batch_rows: int
    ) -> list[DataFrame]:
        """Return the layers filtered to the batch's keys if they fit in an IN list, or else pruned to their buckets."""
        if n_batch_rows > MAX_IN_LIST_KEYS:
            return self._layers(version, version.layout.occupied_by(batch))
        key_filter = build_key_in_filter(batch, version.key)
        return [layer.filter(key_filter) for layer in self._layers(version)]

    def _with_updates_folded(self, version: Version) -> Version:
        if not version.updates:
            return version
        n_affected_rows = (
            version.n_rows * len(_updated_buckets(version)) / version.layout.n_buckets
        )
        if _total_rows(version.updates) >= _REWRITE_FRACTION * n_affected_rows:
            return self._with_buckets_rewritten(version)
        return self._with_tiers_folded(version, partial(self._newest, version=version))

    def _with_buckets_rewritten(self, version: Version) -> Version:
        compacted = self._write(self._read(version, _updated_buckets(version)), version)
        version = version._replace(parts=[*version.base, compacted])
        active_parts = [
            part
            for part in version.parts
            if len(version.replaced_buckets(part)) < len(part.buckets)
        ]
        return version._replace(parts=active_parts)

    def _with_tiers_folded(
        self, version: Version, combine: Callable[[list[Part]], DataFrame]
    ) -> Version:
        """Compact the latest part's tier into one part of the next tier once it has ``fold_at`` parts, cascading upward."""
        older_parts, latest, n_others = (
            version.parts[:-1],
            version.parts[-1],
            self.fold_at - 1,
        )
        tier = latest.tier
        while [(part.is_update, part.tier) for part in older_parts[-n_others:]] == [
            (latest.is_update, tier)
        ] * n_others:
            older_parts, tier = older_parts[:-n_others], tier + 1
        if tier == latest.tier:
            return version
        compacted = self._write(combine(version.parts[len(older_parts) :]), version)
        return version._replace(
            parts=[
                *older_parts,
                compacted._replace(is_update=latest.is_update, tier=tier),
            ]
        )

    def _scan(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part.name}" for part in parts)
        )

    def _scan_buckets(
        self,
        parts: Sequence[Part],
        version: Version,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        parts_glob = "{" + ",".join(part.name for part in parts) + "}"
        df = version.layout.read(
            self.spark, f"{self.path}/{parts_glob}", version.schema
        )
        return (
            df
            if buckets is None or len(buckets) == version.layout.n_buckets
            else df.filter(in_buckets(df, buckets))
        )

    def _write(self, df: DataFrame, version: Version) -> Part:
        """Write an uncommitted part. Names are unique, so orphaned parts from interrupted runs are ignored."""
        if not version.number and any(
            not name.startswith((_PART_PREFIX, "_", "."))
            for name in self._folder.names()
        ):
            raise ConfigurationError(
                f"{self.path} holds other files, whose rows a store there would hide."
            )
        name = f"{_PART_PREFIX}{version.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        layout = version.layout
        path, n_rows = f"{self.path}/{name}", F.count("*")
        if layout:
            write = partial(layout.write, path=path, **bloom_filter_options(layout.key))
            buckets = collect_set(layout.bucket_of(*layout.columns))
            _, metrics = write_with_metrics(write, df, n_rows=n_rows, buckets=buckets)
            return Part(name, metrics.n_rows, sorted(metrics.buckets))
        options = bloom_filter_options(self.sorted_by) if self.sorted_by else {}
        _, metrics = write_with_metrics(
            lambda observed: observed.write.options(**options).parquet(path),
            df,
            n_rows=n_rows,
        )
        return Part(name, metrics.n_rows)

    def _discard(self, part: Part) -> None:
        """Delete a part that the current write created but will not commit."""
        (self._folder / part.name).remove()

    def _declared_schema(self) -> StructType:
        return StructType.fromDDL(self.schema) if self.schema else StructType()

    def _entry(self, number: int) -> Location:
        return self._folder / f"_log/{number:08d}"

    def _version(self, number: int) -> Version:
        entry = json.loads(self._entry(number).read_bytes())
        if "schema" not in entry:
            raise ConfigurationError(
                f"The log of {self.path} has no schema. Export it with the release that wrote it."
            )
        return Version(**entry)._replace(
            schema=StructType.fromJson(entry["schema"]),
            parts=[Part(*part) for part in entry["parts"]],
            layout=entry["layout"] and BucketSpec(*entry["layout"]),
        )

    def _current(self) -> Version:
        """Find the latest version by exponential search, which relies on log entries being numbered without gaps."""
        upper_bound = 1
        while self._entry(upper_bound).is_file():
            upper_bound *= 2
        if upper_bound == 1:
            return Version(0, self._declared_schema(), [], {})
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._entry(n).is_file(),
        )
        return self._version(first_missing - 1)

    def _publish(self, version: Version) -> None:
        """Commit a modified copy of the current version as the next log entry."""
        entry = version._asdict() | {
            "number": version.number + 1,
            "schema": version.schema.jsonValue(),
        }
        if not self._entry(entry["number"]).create_whole(json.dumps(entry).encode()):
            raise ConfigurationError(
                f"Another writer has changed {self.path} meanwhile; run one at a time."
            )


class MergeOnReadStore(Store):
    """A keyed table that accepts frequent small updates without a read or rewrite for each one.

    ``merge`` reduces rows to one per ``key``, and must give the same result however the rows are split into
    batches, e.g. a sum or the latest row. Updates are stored as they arrive and merged on read. Every
    ``max_parts`` update parts in a tier are compacted into one. The base is rewritten only when a batch arrives and
    the pending updates have already reached a quarter of its size.

    All parts are bucketed identically on the full key, so reads and compactions need no shuffle, and a frequent value
    in one key column causes no bucket skew. The table is rebucketed only when it outgrows its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = COMPACTION_THRESHOLD,
        key: Sequence[str] = ("post_id",),
    ):
        super().__init__(spark, path, schema, fold_at=max_parts)
        self.merge = merge
        self.key = key

    def read(self) -> DataFrame:
        """Read the current version. Only buckets with pending updates are merged; the rest are scanned directly."""
        version = self._current()
        if not version.updates:
            return self._read(version)
        if not version.layout:
            return self.merge(self._scan(version.parts, version.schema))
        df = self._scan_buckets(version.parts, version)
        updated_buckets = _updated_buckets(version)
        if len(updated_buckets) == version.layout.n_buckets:
            return self.merge(df)
        has_updates = in_buckets(df, updated_buckets)
        return self.merge(df.filter(has_updates)).unionByName(df.filter(~has_updates))

    def count(self) -> int:
        """Return the number of distinct keys, which requires reading and merging the table."""
        return self.read().count()

    def merge_in(self, updates: DataFrame, label: str) -> None:
        """Write ``updates``, which must have one row per key. This is a no-op if ``label`` is already committed."""
        version = self._current()
        if label in version.labels:
            return
        updates, schema = conform(updates, version.schema, fixed=self.key)
        version = version._replace(schema=schema)
        if not version.number:
            version = self._with_table(version, updates, self.key)
            self._publish(_with_label(version, label, version.parts[-1]))
            return
        part = self._write(
            version.layout.gathered(updates) if version.layout else updates, version
        )
        part = part._replace(is_update=True)
        if part.n_rows:
            version = self._with_updates_folded(
                version._replace(parts=[*version.parts, part])
            )
            self._publish(_with_label(version, label, version.parts[-1]))
        if part not in version.parts:
            self._discard(part)

    def _with_updates_folded(self, version: Version) -> Version:
        def merge_parts(parts: Sequence[Part]) -> DataFrame:
            return self.merge(self._scan_buckets(parts, version))

        rewrite_threshold = _REWRITE_FRACTION * _total_rows(version.base)
        pending_parts = version.updates[:-1]
        if not version.layout or (
            _total_rows(version.updates) >= rewrite_threshold
            and self._is_outgrown(version)
        ):
            return self._with_table(
                version, self.merge(self._scan(version.parts, version.schema)), self.key
            )
        if pending_parts and _total_rows(pending_parts) >= rewrite_threshold:
            base_part = self._write(merge_parts(version.parts), version)
            return version._replace(parts=[base_part], n_rows=base_part.n_rows)
        return self._with_tiers_folded(version, merge_parts)

    def _is_outgrown(self, version: Version) -> bool:
        target_layout = BucketSpec.for_size(
            self.spark,
            self.key,
            estimate_size_bytes(self._scan(version.parts, version.schema)),
        )
        return target_layout.n_buckets >= _REBUCKET_FACTOR * version.layout.n_buckets


def _total_rows(parts: Sequence[Part]) -> int:
    return sum(part.n_rows for part in parts)


def _updated_buckets(version: Version) -> set[int]:
    return {bucket for part in version.updates for bucket in part.buckets}


def _with_label(version: Version, label: str, part: Part) -> Version:
    retained_labels = [*version.labels.items(), (label, part.name)][
        -_MAX_RETAINED_LABELS:
    ]
    return version._replace(labels=dict(retained_labels)) if label else version
