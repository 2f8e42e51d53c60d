"""Find near-duplicate embeddings with an exact metric range join.

On the unit sphere, a cosine similarity of at least ``c`` means a distance of at most ``sqrt(2 - 2c)``. Pivots partition
the sphere into Voronoi cells, vectors within half that distance of a neighbouring cell are replicated to it, and each
cell is joined independently (Das Sarma, He and Chaudhuri, "ClusterJoin", 2014). Every link is found exactly once.

Identical vectors are deduplicated before the join, and a dense core around a pivot is linked by counting its members
instead of comparing them. Large cells are split into tiles, and each tile emits one row per vector rather than per pair,
so the work per task is bounded. Vectors that pivots neither separate nor group into a core are still compared pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import column, pack_columns, unpack_columns
from forumlens.llm.components import assign_component_ids
from forumlens.llm.kernels.batches import slice_by_size
from forumlens.llm.kernels.pivots import (
    PROBE_ROWS,
    CELL_ASSIGNMENT_SCHEMA,
    PivotPartitioning,
    Pivots,
    link_tile,
    normalize_rows,
)
from forumlens.llm.tiles import draw_sample, group_into_tiles
from forumlens.operators.skew import join_lookup
from forumlens.runtime import materialize
from forumlens.schemas import require_columns

# Maximum pivots per partitioning, and the number of extra rows sampled when choosing them.
MAX_PIVOTS = 2_048
_EXTRA_SAMPLE_ROWS = 1_024
# A group with more than 1/N of all vectors gets its own pivots. The remaining groups share one partitioning.
_MAX_DEDICATED_PARTITIONINGS = 5
_SHARED_PARTITIONING_ID = -1
# Maximum number of vector components emitted at once when assigning a slice of rows to cells.
_PLACED_VALUES = 8_000_000


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = "label",
    cell_rows: int = 1_024,
    block_rows: int = 4_096,
) -> DataFrame:
    """Link rows with the same ``within`` value and a cosine similarity of at least ``min_cosine``, and add:

    - ``n_links``: the number of other rows directly linked to the row;
    - ``component_id``: the smallest ``key`` in the row's connected component, including its own;
    - ``kept``: whether ``component_id`` is the row's own key.

    A group gets at most one pivot per ``cell_rows`` distinct vectors, and fewer if sampling shows that replication across
    cell boundaries would cost more than it saves. A task compares about two blocks of ``block_rows`` at a time.
    Neither parameter affects the result. With ``within=None`` all rows form one group.

    Every input row is returned once, and empty input returns an empty result. A row has no links if its group
    is null or its vector is null, empty, zero, or has a null or non-finite component. Vectors of different dimensions
    are never linked. Duplicate rows are linked to each other. A row with a null key is linked as usual but never kept.
    Other columns pass through, unless their names collide with an output column.
    """
    if not -1 <= min_cosine <= 1:
        raise ConfigurationError("min_cosine must lie between -1 and 1.")
    require_columns(embeddings, key, vector, *([within] if within else []))
    values = column(vector)
    group = column(within) if within else lit(0)
    is_finite = forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = coalesce(
        group.isNotNull() & is_finite & exists(values, lambda value: value != 0),
        lit(False),
    )
    packed = pack_columns(
        embeddings,
        id=column(key),
        vector=values,
        group=struct(group.alias("name"), size(values).alias("width")),
        usable=is_valid,
    )
    # Hash the group and vector to 128 bits, so results can be joined back on a compact key.
    hash_parts = (
        xxhash64(lit(part), "usable", "group", "vector").alias(part)
        for part in ("high", "low")
    )
    packed = packed.withColumn("digest", struct(*hash_parts))

    nodes = materialize(
        packed.filter("usable")
        .groupBy("digest", "group", "vector")
        .agg(F.min("id").alias("smallest_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    cell_members = _assign_cells(
        nodes, math.sqrt(2 - 2 * min_cosine), cell_rows, block_rows
    )
    tiles = group_into_tiles(cell_members.drop("core"), block_rows)
    tile_links = tiles.applyInArrow(
        lambda tile: link_tile(tile, min_cosine),
        "node long, n_links long, reaches long",
    )
    links = materialize(tile_links.union(_link_cores(cell_members)))

    components = assign_component_ids(
        nodes.drop("group", "vector"), links.select("node", "reaches")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = coalesce("n_links", lit(0))
    duplicates = components.join(link_counts, "node", "left").withColumn(
        "n_links", n_links + col("copies") - 1
    )
    duplicates = materialize(
        duplicates.filter("n_links > 0").select("digest", "component_id", "n_links")
    )
    labelled = join_lookup(
        packed.select("row", "id", "digest"), duplicates, "digest", "left"
    )
    labelled = labelled.withColumns(
        {"n_links": n_links, "component_id": coalesce("component_id", "id")}
    )
    labelled = labelled.withColumn(
        "kept", coalesce(col("id") == col("component_id"), lit(False))
    )
    return unpack_columns(labelled, "n_links", "component_id", "kept")


def _link_cores(cell_members: DataFrame) -> DataFrame:
    """For each core vector, return the number of other rows in its core and the core's smallest node."""
    cores = materialize(cell_members.filter("core").select("cell", "node", "copies"))
    core_stats = materialize(
        cores.groupBy("cell").agg(
            F.sum("copies").alias("n_rows"), F.min("node").alias("reaches")
        )
    )
    return join_lookup(cores, core_stats, "cell").selectExpr(
        "node", "n_rows - copies AS n_links", "reaches"
    )


def _build_partitionings(
    vectors: DataFrame, groups: DataFrame, radius: float, cell_rows: int
) -> dict[int, tuple]:
    """Build each ``PivotPartitioning`` from a sample of its vectors, as a plain tuple that tasks can always unpickle."""
    partitionings = {}
    for partitioning_id, max_group_size in (
        groups.groupBy("division").max("n_vectors").collect()
    ):
        n_pivots = min(math.ceil(max_group_size / cell_rows), MAX_PIVOTS)
        sample = draw_sample(
            vectors.filter(col("division") == partitioning_id),
            "vector",
            n_pivots + _EXTRA_SAMPLE_ROWS + PROBE_ROWS,
        )
        unit_vectors = [
            normalize_rows(sample[i : i + 1])[0] for i in range(len(sample))
        ]
        partitionings[partitioning_id] = tuple(
            PivotPartitioning.measured(unit_vectors, n_pivots, radius)
        )
    return partitionings


def _assign_cells(
    nodes: DataFrame, radius: float, cell_rows: int, block_rows: int
) -> DataFrame:
    """Return one row for each vector's home cell and one for each cell it is replicated to."""
    is_large = count("*") > max(nodes.count() / _MAX_DEDICATED_PARTITIONINGS, cell_rows)
    partitioning_col = (
        when(is_large, F.min("node"))
        .otherwise(_SHARED_PARTITIONING_ID)
        .alias("division")
    )
    groups = materialize(
        nodes.groupBy("group").agg(count("*").alias("n_vectors"), partitioning_col)
    )
    vectors = join_lookup(
        nodes.select("group", "node", "copies", "vector"), groups, "group"
    )
    partitionings_bc = nodes.sparkSession.sparkContext.broadcast(
        _build_partitionings(vectors, groups, radius, cell_rows)
    )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["vector"]).to_numpy()
            partitioning_ids = batch["division"].to_numpy()
            for dim, partitioning_id in set(
                zip(dims.tolist(), partitioning_ids.tolist())
            ):
                partitioning = PivotPartitioning(
                    *partitionings_bc.value[partitioning_id]
                )
                pivots = Pivots(partitioning.points, dim, radius)
                sub_batch = batch.filter(
                    (dims == dim) & (partitioning_ids == partitioning_id)
                )
                n_cells = partitioning.cell_counts(
                    sub_batch["n_vectors"].to_numpy(), cell_rows, block_rows
                )
                for span in slice_by_size(n_cells * dim, _PLACED_VALUES):
                    row_indices, assignments = pivots.place(
                        normalize_rows(sub_batch["vector"][span]), n_cells[span]
                    )
                    assigned = sub_batch[span].take(row_indices)
                    yield pa.record_batch(
                        [*assigned.columns, *assignments.values()],
                        [*assigned.column_names, *assignments],
                    )

    schema = StructType([*vectors.schema, *StructType.fromDDL(CELL_ASSIGNMENT_SCHEMA)])
    cell = struct("group", "pivot").alias("cell")
    return vectors.mapInArrow(assign_batches, schema).select(
        cell, "node", "guest", "core", "home", "visits", "copies", "vector"
    )
