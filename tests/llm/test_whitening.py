from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lastro.llm import queries
from lastro.llm.bit_planes import cross_products
from lastro.llm.whitening import fit_whitening, identity_error
from tests.builders import make_arrow_table, make_df, collect_sorted
from tests.llm.corpus import assert_clashing_columns_survive, with_clashing_columns

EMBEDDING_DDL = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [None] * 12,
    [math.nan] * 12,
    [-math.inf] * 12,
    [1e30] * 12,
    [0.5] * 13,
]


def generate_correlated_vectors(n: int, centre: float = 0.0) -> list[list[float]]:
    rng = np.random.default_rng(4)
    return (rng.normal(size=(n, 12)) @ rng.normal(size=(12, 12)) + centre).tolist()


def reference_whitening(vectors, n_components):
    """Return reference deviations, whitened vectors and explained variance ratios.

    Deviations use Python integers so that they are exact. Components are computed by SVD.
    """
    x = np.array(
        [[math.floor(1024 * c) + 100_000 for c in vector] for vector in vectors], object
    )
    scaled = len(x) * x - x.sum(axis=0)
    u, singular_values, _ = np.linalg.svd(
        (scaled / len(x)).astype(float), full_matrices=False
    )
    variance_ratios = singular_values[:n_components] ** 2 / (singular_values**2).sum()
    return (
        (scaled**2).sum(axis=1).tolist(),
        u[:, :n_components] * math.sqrt(len(x)),
        variance_ratios,
    )


def assert_close_up_to_sign(actual, expected):
    actual = np.array(actual)
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-8
    )


@settings(deadline=None)
@given(arrays(np.int64, st.tuples(st.integers(1, 140), st.integers(1, 4))))
def test_cross_products_are_exact_for_any_int64(values):
    exact_values = values.astype(object)
    assert (cross_products(values) == exact_values.T @ exact_values).all()


@pytest.mark.parametrize("centre", [0.0, -3e12])
def test_whitening_matches_reference_svd(spark, spread, centre):
    vectors = generate_correlated_vectors(200, centre)
    vectors += [vectors[0]] * 100
    df = make_df(
        spark, EMBEDDING_DDL, enumerate(vectors + INVALID_EMBEDDINGS)
    ).repartition(5)
    model = fit_whitening(df, 8)
    ids, deviations, whitened = zip(
        *collect_sorted(model.apply(df), "vec_id", "deviation", "whitened")
    )

    expected_deviations, expected_whitened, variance_ratios = reference_whitening(
        vectors, 8
    )
    assert (model.n, ids, list(deviations)) == (
        300,
        tuple(range(300)),
        expected_deviations,
    )
    assert_close_up_to_sign(whitened, expected_whitened)
    assert model.explained == pytest.approx(variance_ratios, rel=1e-10)
    assert identity_error(model.apply(df), 8) < 1e-10


def test_fit_is_bitwise_identical_across_partition_counts(spark, spread):
    df = make_df(spark, EMBEDDING_DDL, enumerate(generate_correlated_vectors(150)))
    expected, actual = (fit_whitening(df.repartition(n), 12) for n in (1, 7))
    assert (
        expected.components == actual.components
    ).all() and expected.explained == actual.explained


def test_covariance_error_is_computed_from_input_rows(spark):
    model = fit_whitening(make_df(spark, EMBEDDING_DDL, [(1, [-1.0]), (2, [1.0])]), 8)
    high_variance_df = model.apply(
        make_df(spark, EMBEDDING_DDL, [(1, [0.0]), (2, [4.0])])
    )
    assert collect_sorted(high_variance_df, "whitened") == [([0],), ([4],)]
    assert identity_error(high_variance_df, 1) == 3


def test_large_deviations_are_exact_and_null_on_overflow(spark):
    vectors = [[1e14, 1.0], [-1e14, 2.0], [3.0, -1e13]]
    df = make_df(spark, EMBEDDING_DDL, enumerate(vectors))
    actual = collect_sorted(fit_whitening(df, 2).apply(df), "vec_id", "deviation")
    assert actual == list(enumerate(reference_whitening(vectors, 2)[0]))
    df = make_df(spark, EMBEDDING_DDL, [(1, [2e15]), (2, [-2e15])] * 5)
    assert set(collect_sorted(fit_whitening(df, 1).apply(df), "deviation")) == {(None,)}


@pytest.mark.parametrize(
    ("vectors", "n", "rank"),
    [
        ([], 0, 0),
        (INVALID_EMBEDDINGS[:-1], 0, 0),
        (generate_correlated_vectors(1) * 3, 3, 0),
        (generate_correlated_vectors(4), 4, 3),
    ],
    ids=["empty", "unusable", "equal", "few"],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, n, rank):
    pq.write_table(
        make_arrow_table(EMBEDDING_DDL, enumerate(vectors)),
        tmp_path / "embeddings.parquet",
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    expected = [(vec_id, k + 1, n) for vec_id in range(n) for k in range(rank)]
    assert (
        collect_sorted(
            result_df.filter("identity_error < 1e-10"), "vec_id", "component", "n"
        )
        == expected
    )


def test_handles_tied_variances_null_ids_and_column_name_collisions(spark):
    rows = [
        (None, [1.0, 1.0]),
        (None, [1.0, -1.0]),
        (1, [-1.0, 1.0]),
        (1, [-1.0, -1.0]),
    ]
    df = with_clashing_columns(
        make_df(spark, EMBEDDING_DDL, rows), "vector", "WHITENED"
    )
    whitened_df = fit_whitening(df, 8).apply(df)
    assert identity_error(whitened_df, 2) < 1e-12
    assert collect_sorted(whitened_df, "vec_id", "vector") == [
        (n, "own vector") for n in (1, 1, None, None)
    ]
    assert_clashing_columns_survive(whitened_df.collect())


def test_query_matches_reference_svd_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected_deviations, expected_whitened, variance_ratios = reference_whitening(
        table["embedding"].to_pylist(), 8
    )
    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )

    def to_matrix(column):
        return actual[column].to_numpy().reshape(len(table), 8)

    assert_close_up_to_sign(to_matrix("whitened"), expected_whitened)
    assert (to_matrix("deviation").T == expected_deviations).all() and (
        to_matrix("n") == len(table)
    ).all()
    assert to_matrix("explained")[-1] == pytest.approx(variance_ratios, rel=1e-10)
    assert to_matrix("identity_error").max() < 1e-10
