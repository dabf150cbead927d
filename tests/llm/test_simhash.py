"""Tests for SimHash fingerprints, vantage-point search and duplicate groups against an all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from leadloom.llm import queries
from leadloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from leadloom.llm.vantage import ShardTree, find_close_pairs, build_shard_trees
from leadloom.runtime import create_local_relation
from tests.helpers import assert_rows_equal, records, collect_sorted_tuples
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    split_at_white_space,
    with_clashing_columns,
)


def compute_simhash(text):
    words = split_at_white_space(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_duplicate_groups(rows):
    fingerprints = np.array([compute_simhash(text) for _, text in rows], np.uint64)
    adjacency, labels = np.bitwise_count(
        fingerprints[:, None] ^ fingerprints
    ) <= 4, np.arange(len(rows))
    while (
        (min_labels := np.where(adjacency, labels, len(rows)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    for (doc_id, _), fingerprint, label in zip(rows, fingerprints.tolist(), labels):
        member_ids = [
            rows[member][0]
            for member in np.flatnonzero(labels == label)
            if rows[member][0] is not None
        ]
        yield dict(
            doc_id=doc_id,
            fingerprint=f"{fingerprint:016x}",
            component_id=min(member_ids, default=None),
        )


def make_clustered_fingerprints(seed, num_clusters, cluster_size):
    rng = np.random.default_rng(seed)
    centres = rng.integers(0, 2**64, (num_clusters, 1), np.uint64)
    bit_flips = np.uint64(1) << rng.integers(
        0, 64, (3, num_clusters, cluster_size), np.uint64
    )
    return np.unique(centres ^ np.bitwise_xor.reduce(bit_flips))


def make_near_duplicate_chains(seed):
    """Return shuffled texts from chains of single-word edits, so duplicate groups are connected transitively."""
    rng, texts = random.Random(seed), []
    for _ in range(25):
        words = [f"W{rng.randrange(10_000)}" for _ in range(250)]
        for _ in range(rng.randint(1, 20)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10_000)}"
            texts += [" ".join(words)] * rng.randint(1, 2)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("reach", [0, 1, 4, 9])
def test_vp_tree_finds_each_close_pair_exactly_once(monkeypatch, reach):
    monkeypatch.setattr("leadloom.llm.vantage.LEAF_PAIRS", 200)
    points = make_clustered_fingerprints(reach, 20, 40)
    for left, right in ((points, None), (points[::3], points[1::3])):
        other = left if right is None else right
        rows, columns = np.nonzero(np.bitwise_count(left[:, None] ^ other) <= reach)
        expected = {
            tuple(sorted(pair))
            for pair in zip(left[rows], other[columns])
            if pair[0] != pair[1]
        }
        actual = [
            tuple(sorted(pair))
            for block in find_close_pairs(left, right, reach)
            for pair in zip(*block)
        ]
        assert sorted(actual) == sorted(expected)


def test_shard_pruning_preserves_all_close_pairs():
    points = make_clustered_fingerprints(0, 300, 5)
    tree = ShardTree.grow(points, 5)
    _, assignments = tree.shards_within(points, 0)
    probes = set(zip(*tree.shards_within(points, 4)))
    assert len(assignments) == len(points) and len(probes) < 0.6 * 32 * len(points)
    assert all(
        (a, assignments[b]) in probes
        for a, b in np.argwhere(np.bitwise_count(points[:, None] ^ points) <= 4)
    )


def test_shard_trees_limit_replication_and_split_dense_clusters():
    dense_cluster = make_clustered_fingerprints(1, 1, 1_500)
    points = np.concatenate([make_clustered_fingerprints(0, 1_000, 3), dense_cluster])
    uncovered_pairs, replica_count = (
        set(
            map(
                tuple,
                np.argwhere(np.bitwise_count(points[::5, None] ^ points) <= 4) * [5, 1],
            )
        ),
        0,
    )
    for tree in build_shard_trees(points, 8, 4):
        _, assignments = tree.shards_within(points, 0)
        probes = set(zip(*tree.shards_within(points, 4)))
        uncovered_pairs = {
            (a, b)
            for a, b in uncovered_pairs
            if (a, assignments[b]) not in probes or (b, assignments[a]) not in probes
        }
        replica_count += sum(
            point < len(points) - len(dense_cluster) for point, _ in probes
        )
        assert np.bincount(assignments).max() < len(dense_cluster) / 2
    assert (
        not uncovered_pairs
        and replica_count
        < len(
            ShardTree.grow(points, 8).shards_within(points[: -len(dense_cluster)], 4)[0]
        )
        / 2
    )


def test_dense_cluster_produces_linear_number_of_edges(spark):
    dense_cluster = sorted({1 << a | 1 << b for a in range(50) for b in range(50)})
    edges_df = find_spanning_edges(
        create_local_relation(
            spark, [(value,) for value in dense_cluster], "fingerprint long"
        ),
        4,
        400,
    )
    assert len(dense_cluster) - 1 <= edges_df.count() < 5 * len(dense_cluster)


@pytest.mark.parametrize("fingerprints_per_shard", [30, 100_000])
def test_duplicate_groups_match_brute_force(spark, as_if_large, fingerprints_per_shard):
    rows = [*enumerate(make_near_duplicate_chains(0)), *make_edge_case_rows(10_000)]
    docs = with_clashing_columns(
        documents(spark, rows), "fingerprint", "identity", "component_id"
    )
    actual = records(
        near_duplicate_groups(docs, fingerprints_per_shard=fingerprints_per_shard).drop(
            "keeper"
        )
    )
    assert_rows_equal(
        [row | {"fingerprint": f"{row['fingerprint'] % 2**64:016x}"} for row in actual],
        brute_force_duplicate_groups(rows),
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [(5, "a b c"), (2, "A  b\nc"), (2, "A  b\nc"), (None, "a b c")]
    rows += [(7, None), (8, " "), (None, "alone"), (2, "x")]
    docs = with_clashing_columns(documents(spark, rows), "keeper")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (2, "A  b\nc"),
        (2, "x"),
        (7, None),
    ]
    assert records(drop_near_duplicates(documents(spark, []))) == []


def test_sample_documents_match_brute_force(spark, data_dir, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    assert_rows_equal(
        queries.simhash_groups(spark, data_dir), brute_force_duplicate_groups(rows)
    )
