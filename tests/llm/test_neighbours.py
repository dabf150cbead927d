"""Tests for nearest-neighbour search against a brute-force inner product search."""

import math
from functools import partial

import numpy as np
import pytest

from leadloom.llm import neighbours, queries
from leadloom.llm.neighbours import (
    ForestSettings,
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
)
from leadloom.llm.regions import Regions
from leadloom.runtime import create_local_relation, stage
from tests.helpers import assert_rows_equal, records, collect_sorted_tuples
from tests.llm.corpora import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(rows, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        nearest = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        for rank, idx in enumerate(nearest, 1):
            yield dict(
                query_id=ids[query_idx],
                rank=rank,
                vec_id=ids[idx],
                score=float(scores[idx]),
            )


def compute_recall(actual, expected):
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in actual}
    score_pairs = [
        (scores.get((row["query_id"], row["vec_id"])), row["score"]) for row in expected
    ]
    assert len(actual) == len(score_pairs) and all(
        score is None or math.isclose(score, expected_score)
        for score, expected_score in score_pairs
    )
    return np.mean([score is not None for score, _ in score_pairs])


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_recall_across_multiple_shards_and_blocks(spark, spread_of_lengths):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4_000, 24)) * rng.lognormal(
        0, spread_of_lengths, (4_000, 1)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    vectors_df = create_local_relation(spark, rows, VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    expected = list(brute_force_knn(rows, 20))
    approx_df = find_nearest_neighbours(
        vectors_df,
        query_df,
        20,
        ForestSettings(trees=8, leaf_size=8),
        components_per_shard=4_000,
    )
    exact_df = find_exact_neighbours(vectors_df, query_df, 20)
    assert_rows_equal(exact_df, expected)
    assert (
        0.9
        <= compute_recall(records(approx_df), expected)
        == pytest.approx(recall(approx_df, exact_df))
    )


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(200, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (8_000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points = points.astype(np.float32)
    for query, scores in zip(
        points[::400],
        neighbours._forest_scores(ForestSettings(), points, points[::400], 21),
    ):
        candidates = np.flatnonzero(np.isfinite(scores))
        assert len(candidates) < 0.2 * len(points) and set(
            np.argsort(points @ query)[-21:]
        ) <= set(candidates)


def test_clustered_queries_probe_few_regions(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(160, 16)), 40, axis=0) + rng.normal(
        0, 0.1, (6_400, 16)
    )
    rows = list(
        enumerate(
            (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            .astype(np.float32)
            .tolist()
        )
    )
    vectors_df = create_local_relation(spark, rows, VECTOR_SCHEMA)
    settings = ForestSettings(trees=8, leaf_size=16)
    components = 6_400
    query_df = vectors_df.filter("vec_id % 20 = 0")
    assignments_df, probes_df = neighbours._partition_by_region(
        *map(neighbours._prepare_vectors, (vectors_df, query_df)),
        20,
        settings,
        components,
    )
    assert (
        assignments_df.count() == len(rows)
        and assignments_df.select("region").distinct().count() == 16
    )
    assert probes_df.count() < 3 * query_df.count()
    actual = records(
        find_nearest_neighbours(vectors_df, query_df, 20, settings, components)
    )
    assert compute_recall(actual, list(brute_force_knn(rows, 20))) >= 0.9


def test_oversized_regions_are_split_on_executors(spark, monkeypatch):
    monkeypatch.setattr(
        neighbours, "MAX_SAMPLED_COMPONENTS", 2 * 16 * neighbours.SAMPLED_PER_REGION
    )
    monkeypatch.setattr("leadloom.llm.subregions.MAX_DEPTH", 2)
    rng = np.random.default_rng(0)
    settings = ForestSettings(trees=8, leaf_size=16)
    components = 6_400
    vectors = np.repeat(rng.normal(size=(320, 16)), 40, axis=0) + rng.normal(
        0, 0.1, (12_800, 16)
    )
    rows = list(
        enumerate(
            (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            .astype(np.float32)
            .tolist()
        )
    )
    vectors_df = stage(
        neighbours._prepare_vectors(
            create_local_relation(
                spark, [*rows, (-20, [1.0]), (-1, [2.0])], VECTOR_SCHEMA
            )
        )
    )
    assignments_df, probes_df = neighbours._partition_by_region(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, settings, components
    )
    region_sizes = dict(collect_sorted_tuples(assignments_df.groupBy("region").count()))
    assert (
        sum(region_sizes.values()) == len(rows) + 2
        and max(region_sizes.values()) <= 2 * components / 16
    )
    assert (
        sum(
            region_sizes.get(region, 0)
            for (region,) in collect_sorted_tuples(probes_df, "region")
        )
        < 0.15 * len(rows) ** 2 / 20
    )
    result_df = neighbours._search(
        assignments_df,
        probes_df,
        20,
        partial(neighbours._forest_scores, settings),
        components,
    )
    match_1d, *matches_16d = sorted(records(result_df), key=lambda row: row["query_id"])
    assert (
        match_1d["vec_id"] == -1
        and compute_recall(matches_16d, list(brute_force_knn(rows, 20))) >= 0.9
    )


def test_region_assignment_is_independent_of_batching():
    vectors = (
        np.random.default_rng(0).normal(size=(300, 33))
        * np.geomspace(1e-300, 1e300, 300)[:, None]
    )
    regions = Regions.grow(vectors[:101], 4, seed=0)
    priorities = regions.priorities(vectors)
    assert (
        priorities
        == np.vstack([regions.priorities(vector[None]) for vector in vectors])
    ).all()
    assert not priorities[regions.homes(vectors)].any()


def test_probing_continues_past_empty_regions():
    regions = Regions.grow(
        np.repeat([[1.0, 0], [0, 1], [-1, 0]], [30, 2, 2], axis=0), 3, seed=0
    )
    query = np.array([[-1.0, 0]])
    assert regions.sampled[regions.visits(query, reach=0, wanted=21)[1]].max() >= 21
    assert len(regions.visits(query, reach=0, wanted=99)[1]) == 8


@pytest.mark.parametrize(
    "components_per_shard", [1_000, 4], ids=["one region", "several"]
)
def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(
    spark, components_per_shard
):
    rows = [
        (0, [1, 0]),
        (7, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (-4, [-1, 0]),
        (20, [1, 1, 1]),
        (21, [0, 0, 2]),
    ]
    rows += [
        (40, None),
        (60, []),
        (80, [0, 0]),
        (1, [None, 1]),
        (2, [math.nan, 1]),
        (5, [math.inf, 0]),
        (None, [9, 9]),
    ]
    rows += [(100, [1])]
    vectors_df = with_clashing_columns(
        create_local_relation(spark, rows, VECTOR_SCHEMA),
        "length",
        "region",
        "shard",
        "score",
    )
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        20,
        components_per_shard=components_per_shard,
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 3, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, -4, -1.0),
        (20, 1, 21, 2.0),
    ]


def test_empty_tables(spark):
    empty_df = create_local_relation(spark, [], VECTOR_SCHEMA)
    single_row_df = create_local_relation(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        records(find_nearest_neighbours(empty_df, single_row_df, 5))
        == records(find_nearest_neighbours(single_row_df, empty_df, 5))
        == []
    )
    multi_row_df = create_local_relation(
        spark, [(i, [i + 1.0]) for i in range(4)], VECTOR_SCHEMA
    )
    assert (
        records(
            find_nearest_neighbours(multi_row_df, empty_df, 5, components_per_shard=2)
        )
        == []
    )


def test_recall_on_sample_embeddings(spark, data_dir, sample):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in sample("embeddings")
        if row["embedding"]
    ]
    assert (
        compute_recall(
            records(queries.embedding_neighbours(spark, data_dir)),
            list(brute_force_knn(rows, 20)),
        )
        >= 0.9
    )
