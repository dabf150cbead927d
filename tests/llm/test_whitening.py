"""Tests for whitening against exact integer arithmetic and a singular value decomposition (SVD)."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm import queries
from leadloom.llm.quantising import Quantiser
from leadloom.llm.whitening import (
    bit_planes,
    compute_gram_matrix,
    exact_moments,
    fit_whitening,
    identity_error,
    whiten,
)
from leadloom.runtime import create_local_relation
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import get_executed_plan, with_clashing_columns

QUANTISER = Quantiser(64, 1_000_000)


def embeddings(spark, vectors):
    return create_local_relation(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def compute_reference_codes(vectors, quantiser=QUANTISER):
    dimensions = max(map(len, vectors))
    padded = [[*vector, *[0.0] * (dimensions - len(vector))] for vector in vectors]
    return np.array(
        [
            [math.floor(quantiser.scale * c) + quantiser.offset for c in row]
            for row in padded
        ],
        object,
    )


def compute_reference_deviations(codes):
    return ((len(codes) * codes - codes.sum(axis=0)) ** 2).sum(axis=1).tolist()


@settings(deadline=None, max_examples=60)
@given(st.integers(1, 140), st.integers(0, 5), st.integers(0, 62), st.integers(0, 99))
def test_popcount_gram_matrix_matches_matrix_product(rows, dimensions, bits, seed):
    values = np.random.default_rng(seed).integers(0, 2**bits, (rows, dimensions))
    assert (
        compute_gram_matrix(bit_planes(values))
        == values.astype(object).T @ values.astype(object)
    ).all()


@pytest.mark.parametrize("partitions", [1, 7])
def test_moments_are_exact_beyond_64_bit_precision(spark, partitions):
    vectors = (
        np.random.default_rng(0).normal(size=(300, 4)) * [1, 1e3, 1e9, 1e15]
    ).tolist()
    augmented = np.column_stack(
        [np.ones(300, object), compute_reference_codes(vectors) - QUANTISER.offset]
    )
    moments = exact_moments(
        embeddings(spark, vectors).repartition(partitions), QUANTISER
    )
    assert (moments == augmented.T @ augmented).all() and moments.max() > 2**110


def test_large_quantiser_offset_preserves_precision(spark):
    vectors_df = embeddings(
        spark, np.random.default_rng(1).normal(size=(200, 6)).tolist()
    )
    base_model, offset_model = (
        fit_whitening(vectors_df, Quantiser(64, offset), 6) for offset in (0, 2**60)
    )
    assert (base_model.components == offset_model.components).all() and (
        base_model.variances == offset_model.variances
    ).all()
    assert collect_sorted_tuples(
        whiten(vectors_df, base_model)
    ) == collect_sorted_tuples(whiten(vectors_df, offset_model))


def test_whitened_sample_embeddings_match_svd(spark, data_dir, sample):
    valid_rows = [row for row in sample("embeddings") if row["embedding"] is not None]
    valid_rows.sort(key=lambda row: row["vec_id"])
    codes = compute_reference_codes([row["embedding"] for row in valid_rows])
    centred = ((len(codes) * codes - codes.sum(axis=0)) / len(codes)).astype(float)
    left_vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)

    result_df = queries.whitened_embeddings(spark, data_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(valid_rows), 32)
        for name in table.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == [row["vec_id"] for row in valid_rows]
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(valid_rows)
    ).all()
    assert (actual["deviation"].T == compute_reference_deviations(codes)).all()
    expected = left_vectors[:, :32] * math.sqrt(len(valid_rows))
    assert actual["whitened"] == pytest.approx(
        expected * np.sign((expected * actual["whitened"]).sum(axis=0)), abs=1e-8
    )
    assert actual["explained"][0] == pytest.approx(
        singular_values[:32] ** 2 / (singular_values**2).sum(), rel=1e-10
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-10
    )


def test_identity_error_uses_empirical_covariance(spark):
    values = np.random.default_rng(2).normal(size=(400, 3))
    model = fit_whitening(embeddings(spark, values.tolist()), QUANTISER, 3)
    scaled_df = whiten(embeddings(spark, (2 * values + 1).tolist()), model)
    covariance = np.cov(
        [row["whitened"] for row in records(scaled_df)], rowvar=False, bias=True
    )
    assert identity_error(scaled_df) == pytest.approx(
        np.abs(covariance - np.eye(3)).max()
    )
    assert identity_error(scaled_df) > 2.9


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_vectors = [
        [1.0, 2.0, 5.0],
        [1.0, 2.0, 5.0],
        [0.5],
        [],
        [-3.0, 1.0, 0.25],
        [1e9, 0.0, 1.0],
    ]
    invalid_vectors = [
        None,
        [1.0, None, 2.0],
        [math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    vectors_df = with_clashing_columns(
        embeddings(spark, valid_vectors + invalid_vectors).repartition(5),
        "whitened",
        "deviation",
    )
    model = fit_whitening(vectors_df, QUANTISER, 2)
    result_df = whiten(vectors_df, model)
    assert (
        model.count == 6
        and list(model.sums)
        == compute_reference_codes(valid_vectors).sum(axis=0).tolist()
    )
    assert collect_sorted_tuples(result_df, "vec_id", "deviation") == list(
        enumerate(compute_reference_deviations(compute_reference_codes(valid_vectors)))
    )
    assert identity_error(result_df) < 1e-9 and {
        row["a.b c"] for row in records(result_df)
    } == {"extra"}


def test_values_outside_quantiser_range_saturate(spark):
    vectors_df = embeddings(spark, [[1e308, 0.0], [-1e308, 1.0], *[[0.0, 0.5]] * 10])
    result_df = whiten(vectors_df, fit_whitening(vectors_df, QUANTISER, 1))
    assert [
        deviation is None
        for _, deviation in collect_sorted_tuples(result_df, "vec_id", "deviation")
    ] == [True] * 2 + [False] * 10
    assert identity_error(result_df) < 1e-9


@pytest.mark.parametrize(
    "vectors, axes",
    [
        ([], 0),
        ([None], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[n, 2.0 * n, 7.0] for n in map(float, range(9))], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["empty", "null", "copies", "line", "equal variances"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, axes):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = records(queries.whitened_embeddings(spark, tmp_path))
    assert len(actual) == axes * len(vectors)
    assert all(
        row["identity_error"] < 1e-9 and row["explained"] == pytest.approx(1 / axes)
        for row in actual
    )
