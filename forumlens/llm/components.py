"""Connected components of the near-duplicate graph.

Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). In the small-star step, each task also contracts all of its local edges, which avoids most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from forumlens.llm.kernels.forest import to_star_edges
from forumlens.operators.skew import join_lookup
from forumlens.runtime import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edges`` must have two non-null long columns. Edge direction, duplicates and self-loops are ignored.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    ).filter("node != parent")
    edges = materialize(edges)
    while n_edges := edges.count():
        edges = materialize(_contract_edges(edges, math.ceil(n_edges / links_per_task)))
        unconverged = materialize(_find_unconverged_nodes(edges))
        if not unconverged.count():
            break
        with_grandparents = join_lookup(
            edges, unconverged.toDF("parent", "grandparent"), "parent", "left"
        )
        edges = materialize(
            with_grandparents.select(
                "node", coalesce("grandparent", "parent").alias("parent")
            )
        )
    return edges.toDF("node", "root")


def _contract_edges(edges: DataFrame, n_tasks: int) -> DataFrame:
    """Co-locate and contract each node's edges to smaller nodes. A node has at most one per task of the previous step."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            table = pa.Table.from_batches(buffered_batches)
            yield pa.record_batch(
                list(to_star_edges(table[0].to_numpy(), table[1].to_numpy())),
                names=table.column_names,
            )

    return edges.repartition(n_tasks, "node").mapInArrow(
        contract_partition, "node long, parent long"
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and children, each with its smallest parent."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("parent").alias("parent"), count("*").alias("n_roles")
    )
    return node_stats.filter("parent IS NOT NULL AND n_roles > 1").drop("n_roles")


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's minimum ``smallest_id``, to a table of ``node`` and ``smallest_id``."""
    with_roots = join_lookup(nodes, connected_components(edges), "node", "left")
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "node")))
    component_ids = with_roots.groupBy("root").agg(
        F.min("smallest_id").alias("component_id"), count("*").alias("n_nodes")
    )
    labelled = join_lookup(
        with_roots,
        materialize(component_ids.filter("n_nodes > 1").drop("n_nodes")),
        "root",
        "left",
    )
    return labelled.select(
        *nodes.columns, coalesce("component_id", "smallest_id").alias("component_id")
    )
