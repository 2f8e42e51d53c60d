"""Test SimHash and embedding deduplication and connected components against brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import collect_list, lit, struct

from forumlens.llm.components import connected_components
from forumlens.llm.embedding_dedup import embedding_duplicates
from forumlens.llm.kernels.hamming import (
    route_to_shards,
    build_vp_tree,
    find_near_pairs,
)
from forumlens.llm.kernels.pivots import Pivots, choose_pivots
from forumlens.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    simhash_components,
)
from forumlens.llm.tiles import group_into_tiles
from forumlens.runtime import materialize
from tests.llm import corpus
from tests.support import assert_same_rows


def reference_simhash(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(n_scattered, n_clustered):
    """Generate distinct fingerprints: scattered near-duplicate pairs and a dense cluster that a VP-tree splits poorly."""
    rng = random.Random(3)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    scattered = [rng.getrandbits(64) for _ in range(n_scattered)]
    cluster = [
        flip_random_bits(scattered[0], rng.randint(1, 3)) for _ in range(n_clustered)
    ]
    values = sorted(
        {
            *scattered,
            *cluster,
            *(flip_random_bits(value, rng.randint(1, 3)) for value in scattered),
        }
    )
    return np.array(rng.sample(values, len(values)), np.uint64)


def test_connected_components_resolves_long_chain_and_star_across_tasks(spark):
    chain = random.Random(0).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7_000, 7_000),
        (999, 500),
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=80
    )
    expected = {node: -60 for node in chain if node != -60} | {
        node: 500 for node in (999, *range(501, 600))
    }
    assert_same_rows(actual_df, list(expected.items()))


def test_tiles_are_bounded_and_cover_each_required_pair_once(spark):
    members_df = spark.range(130).selectExpr(
        "int(id < 120) AS cell", "id AS node", "id % 3 = 0 AS guest"
    )
    tile_rows = collect_list(struct("node", "side")).alias("rows")
    tiles = group_into_tiles(members_df, block_rows=20).agg(tile_rows).collect()
    pair_counts = Counter(
        (a, b)
        for tile in tiles
        for a, side_a in tile.rows
        for b, side_b in tile.rows
        if a < b and not side_a & side_b
    )
    required_pairs = [
        (a, b)
        for b in range(130)
        for a in range(b)
        if (a < 120) == (b < 120) and (a % 3 or b % 3)
    ]
    assert {pair_counts[pair] for pair in required_pairs} == {1}
    assert max(len(tile.rows) for tile in tiles) < 60


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_vp_tree_yields_each_near_pair_exactly_once(radius):
    fingerprints = make_clustered_fingerprints(1_200, 900)
    actual = []
    shards = list(
        route_to_shards(
            build_vp_tree(fingerprints[:200], 60, radius),
            fingerprints,
            np.zeros(len(fingerprints), np.int64),
            radius,
        )
    )
    for _, members, bands in shards:
        for left, right in find_near_pairs(
            members, bands, np.zeros_like(bands), radius, int(bands.max()).bit_length()
        ):
            actual += zip(
                np.minimum(left, right).tolist(), np.maximum(left, right).tolist()
            )
    left, right = np.nonzero(
        (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius)
        & (fingerprints[:, None] < fingerprints)
    )
    assert sorted(actual) == sorted(
        zip(fingerprints[left].tolist(), fingerprints[right].tolist())
    )
    assert len(shards) > 1


def test_small_shards_and_tiled_cluster_preserve_connectivity(spark):
    fingerprints = make_clustered_fingerprints(150, 200).view(np.int64).tolist()
    nodes_df = materialize(spark.createDataFrame(zip(fingerprints), "node long"))
    edges = {
        frozenset(edge)
        for edge in find_hamming_edges(nodes_df, radius=2, shard_rows=30).collect()
    }
    actual = corpus.connected_component_ids(
        fingerprints,
        lambda a, b: frozenset((fingerprints[a], fingerprints[b])) in edges,
    )
    assert actual == corpus.connected_component_ids(
        fingerprints,
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 2,
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    originals = [corpus.prose(rng, 1_500) for _ in range(6)]
    edited = [
        f"{text} {corpus.prose(rng, n_words)}"
        for text in originals
        for n_words in (1, 5, 20, 400)
    ]
    long_text = corpus.prose(rng, 20_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *originals,
        *edited,
        long_text,
        f"{long_text} {corpus.prose(rng, 20_000)}",
    ]
    texts += ["hot copy"] * 30
    rows = [(100 - i, text, "a") for i, text in enumerate(texts)]
    return [
        *rows,
        *rows[-2:],
        rows[3],
        (None, "hot copy", None),
        (None, "alone", None),
        (97, "a shared id", None),
    ]


@pytest.fixture(scope="module")
def prints(documents):
    return [reference_simhash(text) for _, text, _ in documents]


def test_simhash_components_match_brute_force(spark, documents, prints):
    ids = [doc_id for doc_id, *_ in documents]
    components = corpus.connected_component_ids(
        ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2
    )
    signed_fingerprints = np.array(prints, np.uint64).view(np.int64).tolist()
    df = corpus.with_clashing_columns(
        spark.createDataFrame(documents, corpus.DOCUMENTS_SCHEMA)
    )
    assert_same_rows(
        simhash_components(df), list(zip(ids, signed_fingerprints, components))
    )
    assert len(set(components)) < len(set(prints)) - 3


def test_drop_near_duplicates_keeps_one_row_per_component(
    spark, documents, prints, as_if_large
):
    sort_keys = [
        (doc_id is None, doc_id or 0, i) for i, (doc_id, *_) in enumerate(documents)
    ]
    representatives = set(
        corpus.connected_component_ids(
            sort_keys, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2
        )
    )
    df = corpus.with_clashing_columns(
        spark.createDataFrame(documents, corpus.DOCUMENTS_SCHEMA)
    )
    with as_if_large():
        deduplicated_df = materialize(drop_near_duplicates(df))
    assert deduplicated_df.columns == df.columns and corpus.clashing_values(
        deduplicated_df
    ) == {"mine"}
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        [documents[i] for *_, i in representatives],
    )


def unit_vectors(values):
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def count_comparisons(pivots, vectors):
    """Return pairwise comparison counts, pairwise shared-core counts and the total number of cell assignments."""
    rows, roles = Pivots(pivots, vectors.shape[1], 0.2).place(
        vectors, np.full(len(vectors), 32)
    )
    cells = roles["pivot"]
    is_guest = roles["guest"]
    is_core = roles["core"]
    hosts, members, cores, visits = np.zeros((4, len(vectors), 32))
    hosts[rows[~is_guest], cells[~is_guest]] = members[rows, cells] = cores[
        rows[is_core], cells[is_core]
    ] = 1
    visits[rows[roles["visits"].value_parent_indices()], roles["visits"].flatten()] = 1
    candidate_counts = members @ members.T - (members - hosts) @ (members - hosts).T
    deferred_counts = visits @ hosts.T
    return (
        candidate_counts
        - (candidate_counts > 1) * (deferred_counts + deferred_counts.T),
        cores @ cores.T,
        len(rows),
    )


@pytest.mark.parametrize("width", [3, 4])
def test_arbitrary_pivots_cover_each_neighbour_pair_once_with_bounded_replication(
    width,
):
    vectors = unit_vectors(np.random.default_rng(0).normal(size=(1_500, width)))
    comparisons, shared_cores, n_assignments = count_comparisons(
        [*vectors[:30], vectors[0], np.ones(7)], vectors
    )
    is_linked = vectors @ vectors.T >= 0.98
    assert (
        set((comparisons + shared_cores)[is_linked]) == {1}
        and shared_cores.any()
        and is_linked[shared_cores > 0].all()
    )
    assert n_assignments < 3 * len(vectors)


def test_large_dense_cluster_is_linked_without_pairwise_comparisons():
    rng = np.random.default_rng(1)
    vectors = unit_vectors(
        np.vstack([rng.normal(size=(1_000, 64)), 1 + 0.05 * rng.normal(size=(500, 64))])
    )
    comparisons, shared_cores, _ = count_comparisons(
        choose_pivots(list(vectors[::10]), 4, 0.2), vectors
    )
    assert shared_cores[1_000:, 1_000:].all() and not comparisons[1_000:, 1_000:].any()


def test_embedding_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    arc = [[np.cos(angle), np.sin(angle), 0, 0] for angle in np.arange(0, 2, 0.15)]
    vectors = np.float32(
        [*rng.normal(size=(240, 4)), *(1 + 0.1 * rng.normal(size=(120, 4))), *arc]
    ).tolist()
    rows = [
        (500 - i, vector, i % 2 if i < 240 else 0) for i, vector in enumerate(vectors)
    ]
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [float("nan")] * 4,
        [float("inf"), 1.0, 1.0, 1.0],
    ]
    rows += [
        (600 + i, vector, 0)
        for i, vector in enumerate(
            [*invalid, *invalid, [1.0] * 3, [2.0] * 3, [1e30] * 4]
        )
    ]
    rows += [
        (700, [1.0] * 4, None),
        (701, [1.0] * 4, None),
        (None, [1.0] * 4, 0),
        (None, None, 0),
        *rows[:3] * 2,
    ]

    def normalize(vector, label):
        values = np.array(vector or [0], float)
        is_valid = label is not None and np.isfinite(values).all() and values.any()
        return values / np.linalg.norm(values) if is_valid else ()

    normalized = [normalize(vector, label) for _, vector, label in rows]

    def is_linked(a, b):
        comparable = (
            a != b
            and rows[a][2] == rows[b][2]
            and len(normalized[a]) == len(normalized[b])
        )
        return comparable and np.dot(normalized[a], normalized[b]) >= 0.98

    ids = [vec_id for vec_id, *_ in rows]
    expected = [
        (
            ids[a],
            sum(bool(is_linked(a, b)) for b in range(len(rows))),
            component_id,
            ids[a] is not None and ids[a] == component_id,
        )
        for a, component_id in enumerate(corpus.connected_component_ids(ids, is_linked))
    ]
    df = corpus.with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    )
    actual_df = materialize(
        embedding_duplicates(
            df.withColumn("Kept", lit("old")), cell_rows=25, block_rows=40
        )
    )
    assert actual_df.columns == [*df.columns, "n_links", "component_id", "kept"]
    assert corpus.clashing_values(actual_df) == {"mine"}
    assert_same_rows(
        actual_df.select("vec_id", "n_links", "component_id", "kept"), expected
    )


def test_drop_near_duplicates_does_not_shuffle_text_even_without_broadcasts(
    spark, as_if_large
):
    rows = [(i, corpus.prose(random.Random(i // 2), 50), "a") for i in range(20)]
    with as_if_large():
        deduplicated_df = drop_near_duplicates(
            spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA).coalesce(2)
        )
        assert (
            corpus.count_text_shuffles(deduplicated_df) == 0
            and sorted(deduplicated_df.collect()) == rows[::2]
        )
