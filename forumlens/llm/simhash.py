"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and a vantage-point tree (Yianilos 1993).

The upper levels of the tree are built from a bounded sample and partition the distinct fingerprints into shards
that overlap at their boundaries. Each shard's task builds the lower levels and compares fingerprints within each
leaf. Sampling only affects shard balance: the resulting pairs are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import column, pack_columns, unpack_columns, sanitize_text
from forumlens.llm.components import assign_component_ids
from forumlens.llm.kernels.batches import iter_text_batches
from forumlens.llm.kernels.forest import to_star_edges
from forumlens.llm.kernels.hamming import (
    Tree,
    route_to_shards,
    build_vp_tree,
    find_near_pairs,
    simhashes,
)
from forumlens.llm.pinned import BucketedRows
from forumlens.llm.tiles import draw_sample, group_into_tiles
from forumlens.operators.skew import join_lookup
from forumlens.runtime import is_broadcastable, materialize
from forumlens.schemas import require_columns

SHARD_ROWS = 250_000
# Maximum number of fingerprints collected to build the upper levels, and the sample size per shard.
MAX_SAMPLE = 1_000_000
_SAMPLE_PER_SHARD = 64
# Minimum shard size that justifies an extra task on an otherwise idle core.
_MIN_SHARD_ROWS = 2_000
# Number of pairs a task buffers before compacting them to one edge per fingerprint.
_MAX_BUFFERED_PAIRS = 1_000_000


def simhash(text: str, shingle_size: int = 3, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a long.

    Lowercases A-Z, splits on ASCII whitespace, and hashes each shingle of ``shingle_size`` words with XXH64.
    Shorter texts form a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_size < 1:
        raise ConfigurationError("A shingle needs at least one word.")

    @arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches, 1 << 19):
            yield pa.array(
                simhashes(texts.to_pylist(), shingle_size, seed).view(np.int64)
            )

    return fingerprint(sanitize_text(text).cast("binary"))


def simhash_components(
    documents: DataFrame,
    max_distance: int = 2,
    shingle_size: int = 3,
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return one row per document with its ``key``, ``fingerprint`` and ``component_id``.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest key in the connected component, including the document's own. Texts are scanned once and never
    shuffled, and fingerprints are deduplicated before the search.

    Null and blank texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved, and
    empty input produces empty output. Rows with null keys are matched as usual; a component with only null keys
    has a null id. Other columns are not read.
    """
    if not 0 <= max_distance <= 64:
        raise ConfigurationError("max_distance must lie between 0 and 64.")
    require_columns(documents, key, text)
    fingerprints = materialize(
        documents.select(
            column(key).alias("id"), simhash(text, shingle_size).alias("node")
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("smallest_id"), count("*").alias("copies")
        )
    )
    components = assign_component_ids(
        nodes, find_hamming_edges(nodes.select("node"), max_distance, shard_rows)
    )
    # Most documents are singleton components and can be left out of the lookup table.
    lookup = components.filter(
        "copies > 1 OR component_id IS DISTINCT FROM smallest_id"
    ).select("node", "component_id")
    return join_lookup(fingerprints, materialize(lookup), "node", "left").select(
        col("id").alias(key),
        col("node").alias("fingerprint"),
        coalesce("component_id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    max_distance: int = 2,
    shingle_size: int = 3,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_components`` component: the one with the smallest key, with all columns.

    Null keys sort last. Ties are broken by text hash, then by row hash.
    """
    require_columns(documents, key, text)
    sort_key = struct(
        column(key).isNull().alias("unkeyed"),
        column(key).alias("key"),
        xxhash64(sanitize_text(text)).alias("hash"),
    )
    rows = pack_columns(documents, id=sort_key, text=column(text))
    labelled = simhash_components(rows, max_distance, shingle_size, key="id")
    id_stats = labelled.groupBy("id").agg(
        bool_and(col("id") == col("component_id")).alias("stays"), count("*")
    )
    duplicate_ids = materialize(
        id_stats.toDF("id", "stays", "n_rows")
        .filter("NOT stays OR n_rows > 1")
        .drop("n_rows")
    )
    result = _exclude_ids(rows.drop("text"), duplicate_ids).select("row")
    tied_ids = materialize(duplicate_ids.filter("stays"))
    if tied_ids.count():
        deduped = (
            join_lookup(rows, tied_ids, "id")
            .groupBy("id")
            .agg(min_by("row", xxhash64(to_json("row"))))
        )
        result = result.union(deduped.drop("id"))
    return unpack_columns(result)


def _exclude_ids(rows: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``excluded_ids`` on ``id``. If there are too many to broadcast, only ids are shuffled."""
    if is_broadcastable(excluded_ids):
        return rows.join(broadcast(excluded_ids), "id", "left_anti")
    bucketed = BucketedRows(rows)
    joined_ids = join_lookup(
        bucketed.rows.select("row_id", "id"), excluded_ids, "id", "left"
    )
    return bucketed.join(materialize(joined_ids.filter("stays IS NULL").drop("id")))


def find_hamming_edges(
    nodes: DataFrame, radius: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return edges over the distinct longs in ``node`` with the same connectivity as all pairs within ``radius`` bits."""
    tree_bc = nodes.sparkSession.sparkContext.broadcast(
        _build_partition_tree(nodes, radius, shard_rows)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["node"].to_numpy().view(np.uint64)
            shards, members, bands = zip(
                *route_to_shards(
                    tree_bc.value, hashes, np.zeros(len(hashes), np.int64), radius
                )
            )
            cells = np.repeat(shards, [len(shard_members) for shard_members in members])
            columns = [
                cells,
                np.concatenate(members).view(np.int64),
                np.concatenate(bands),
            ]
            yield pa.record_batch(columns, names=["cell", "node", "bands"])

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        hashes, bands, side = (
            tile[name].to_numpy() for name in ("node", "bands", "side")
        )
        buffer, n_buffered = [(np.empty(0, np.uint64),) * 2], 0
        for pairs in find_near_pairs(
            hashes.view(np.uint64), bands, side, radius, int(bands.max()).bit_length()
        ):
            buffer.append(pairs)
            if (n_buffered := n_buffered + len(pairs[0])) > _MAX_BUFFERED_PAIRS:
                buffer, n_buffered = [
                    to_star_edges(*map(np.concatenate, zip(*buffer)))
                ], 0
        edges = to_star_edges(
            *(np.concatenate(endpoints).view(np.int64) for endpoints in zip(*buffer))
        )
        return pa.table(list(edges), names=["node", "reaches"])

    members = nodes.mapInArrow(
        assign_shards, "cell long, node long, bands long"
    ).withColumn("guest", lit(False))
    return group_into_tiles(members, 2 * shard_rows).applyInArrow(
        find_tile_edges, "node long, reaches long"
    )


def _build_partition_tree(nodes: DataFrame, radius: int, shard_rows: int) -> Tree:
    n_nodes = nodes.count()
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_nodes / shard_rows), min(cores, n_nodes // _MIN_SHARD_ROWS), 1
    )
    sample = (
        draw_sample(nodes, "node", min(n_shards * _SAMPLE_PER_SHARD, MAX_SAMPLE))
        .to_numpy()
        .view(np.uint64)
    )
    return build_vp_tree(sample, math.ceil(len(sample) / n_shards), radius)
