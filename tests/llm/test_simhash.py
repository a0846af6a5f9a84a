"""Compare vantage-point tree search and connected components with brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import collect_sorted_tuples
from wattshed.functions.frames import union_all
from wattshed.llm import simhash
from wattshed.llm.components import find_component_roots, build_star_edges
from wattshed.llm.simhash import drop_near_duplicates, build_hamming_edges
from wattshed.llm.vantage_tree import (
    EMPTY_POINTS,
    find_close_pairs,
    build_tree,
    route_to_leaves,
)
from wattshed.session import settled


def generate_clustered_points(seed: int) -> list[int]:
    """Generate random 64-bit points, chains of nearby points, one dense cluster and boundary values."""
    rng = random.Random(seed)
    points = {0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(800))}
    for point in sorted(points)[:300]:
        for _ in range(4):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            points.add(point)
    centre = rng.getrandbits(64)
    return sorted(points | {centre ^ rng.getrandbits(12) << 20 for _ in range(900)})


@pytest.mark.parametrize("reach", [0, 1, 2, 3])
def test_tree_search_matches_brute_force(reach):
    points = generate_clustered_points(reach)
    point_array = np.array(points, np.uint64)
    pairs = np.concatenate(
        list(
            find_close_pairs(
                build_tree(point_array, 16), point_array, EMPTY_POINTS, reach
            )
        )
    )
    assert {tuple(sorted(pair)) for pair in pairs.tolist()} == set(
        brute_force.find_hamming_pairs(points, reach)
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.unique(
        np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    )
    leaf_visits = route_to_leaves(build_tree(points, 64), points, EMPTY_POINTS, 2)
    num_comparisons = sum(
        len(leaf.points) * (len(local_points) + len(external_points))
        for leaf, local_points, external_points in leaf_visits
    )
    assert num_comparisons < 0.02 * len(points) ** 2


def test_edges_preserve_connectivity_across_shards(spark):
    points = generate_clustered_points(5)
    signed_points = dict(
        zip(points, np.array(points, np.uint64).view(np.int64).tolist())
    )
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(signed_points.values())})
    ).repartition(3)
    edges = collect_sorted_tuples(
        build_hamming_edges(fingerprints_df, max_distance=2, shard_size=100)
    )
    pairs = [
        (signed_points[a], signed_points[b])
        for a, b in brute_force.find_hamming_pairs(points, 2)
    ]
    assert brute_force.connected_components(
        signed_points.values(), edges
    ) == brute_force.connected_components(signed_points.values(), pairs)
    assert len(edges) < len(pairs)


def test_edges_are_independent_of_fingerprint_order(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK", 64)
    points = np.random.default_rng(0).permutation(
        np.array(generate_clustered_points(6), np.uint64).view(np.int64)
    )
    partition_dfs = [
        spark.createDataFrame(pa.table({"fingerprint": chunk})).coalesce(1)
        for chunk in np.array_split(points, 4)
    ]
    forward_result, reverse_result = (
        collect_sorted_tuples(
            build_hamming_edges(
                union_all(map(settled, ordered_dfs)), max_distance=2, shard_size=400
            )
        )
        for ordered_dfs in (partition_dfs, partition_dfs[::-1])
    )
    assert forward_result == reverse_result


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((1500, n) for n in range(1000, 2000)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)

    a, b = zip(*edges)
    assert (
        collect_sorted_tuples(
            find_component_roots(spark.createDataFrame(pa.table({"a": a, "b": b})))
        )
        == expected
    )
    assert list(map(tuple, build_star_edges(np.array(edges)).tolist())) == expected


def test_keeps_one_document_per_near_duplicate_group(spark):
    original = generate_prose(1, 3000)
    texts = [
        original + " appended",
        original,
        original.upper().replace(" ", "\t"),
        generate_prose(2),
        None,
        " ",
        generate_prose(2),
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, texts, ids=[4, 3, None, 9, 7, 8, 9])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id") == [(3,), (7,), (9,)]
