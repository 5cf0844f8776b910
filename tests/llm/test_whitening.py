"""Test whitening against NumPy's eigensolver and exact integer arithmetic."""

import math

import numpy as np
import pytest

from dockhand.llm import whitening
from dockhand.llm.eigen import Tridiagonal, leading_eigenpairs
from dockhand.llm.queries import whitened_embeddings
from dockhand.llm.whitening import Whitening
from tests.llm.texts import with_conflicting_columns
from tests.support import to_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_matrix_with_eigenvalues(*eigvals: float) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigvals), len(eigvals)))
    )
    matrix = basis * eigvals @ basis.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "one entry": np.array([[3.0]]),
    "two entries": np.array([[2.0, 1.0], [1.0, 2.0]]),
    "zero": np.zeros((5, 5)),
    "identity": np.eye(6),
    "diagonal with ties": np.diag([1.0, 5.0, 5.0, 0.0, 5.0, 2.0]),
    "rank one": np.ones((7, 7)),
    "equal blocks": np.kron(np.eye(3), make_matrix_with_eigenvalues(3, 2, 1)),
    "equal leaders": make_matrix_with_eigenvalues(*[4] * 5, *np.linspace(0, 1, 40)),
    "nearly equal leaders": make_matrix_with_eigenvalues(
        *(1 + 10.0**-k for k in range(6, 17)), 0.5, 0
    ),
    "graded": make_matrix_with_eigenvalues(*10.0 ** -np.arange(30)) * 1e200,
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "random": np.cov(np.random.default_rng(2).normal(size=(200, 500))),
}


@pytest.mark.parametrize("name", MATRICES)
@pytest.mark.parametrize("count", [4, 50])
def test_leading_eigenpairs_are_accurate_and_orthonormal(name, count):
    matrix = MATRICES[name]
    eigvals, eigvecs = leading_eigenpairs(matrix, count)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    assert np.abs(eigvals - expected[:count]).max() <= 1e-14 * expected[0]
    assert np.abs(matrix @ eigvecs - eigvecs * eigvals).max() <= 1e-12 * expected[0]
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(eigvals))).max() <= 1e-12


def test_sturm_count_equals_number_of_smaller_eigenvalues():
    tridiagonal = Tridiagonal.of(make_matrix_with_eigenvalues(-0.3, 0.1, 0.1, 0.2, 0.4))
    assert tridiagonal.count_below(np.array([-1, 0, 0.15, 0.3, 1])).tolist() == [
        0,
        1,
        3,
        4,
        5,
    ]


def assert_matches_reference(result_df, rows: list[tuple]) -> None:
    quantized = [
        (vec_id, [math.floor(256 * entry) for entry in vector])
        for vec_id, vector in rows
    ]
    unique_vectors = np.array(sorted({tuple(vector) for _, vector in quantized}))
    count = len(unique_vectors)
    sums = unique_vectors.sum(axis=0).tolist()
    eigvals, eigvecs = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    actual = to_sorted_rows(result_df)
    assert [row[:4] for row in actual] == sorted(
        (
            vec_id,
            component,
            count,
            sum((count * x - s) ** 2 for x, s in zip(vector, sums)),
        )
        for vec_id, vector in quantized
        for component in range(1, 5)
    )
    centred = np.array(
        [vector for _, vector in sorted(quantized)]
    ) - unique_vectors.mean(axis=0)
    for component in range(1, 5):
        whitened, explained, error = np.array(
            [row[4:] for row in actual if row[1] == component]
        ).T
        expected = centred @ eigvecs[:, -component] / math.sqrt(eigvals[-component])
        assert whitened == pytest.approx(
            expected * np.sign(expected @ whitened), abs=1e-7
        )
        assert explained == pytest.approx(eigvals[-component] / eigvals.sum(), rel=1e-9)
        assert error.max() < 1e-9


def test_whitened_sample_matches_reference(spark, sample):
    rows = to_sorted_rows(
        spark.read.parquet(f"{sample}/embeddings.parquet"), "vec_id", "embedding"
    )
    assert_matches_reference(whitened_embeddings(spark, sample), rows)


def test_fit_ignores_duplicate_and_invalid_vectors_and_tolerates_large_mean(
    spark, table
):
    vectors = np.random.default_rng(3).normal(size=(300, 9)) * np.arange(1, 10) + 1e5
    vectors[::3] = vectors[0]
    rows = [*enumerate(vectors.tolist()), (7, vectors[7].tolist())]
    invalid_vectors = [
        None,
        *([entry, *[1.0] * 8] for entry in (None, math.nan, -math.inf)),
    ]
    embeddings_df = table(
        VECTOR_SCHEMA, *rows, *enumerate(invalid_vectors, 1000)
    ).repartition(5)
    result_df = whitened_embeddings(
        spark, {"embeddings": with_conflicting_columns(embeddings_df)}
    )
    assert_matches_reference(result_df, rows)


def test_whitening_handles_equal_variances(table):
    df = table(VECTOR_SCHEMA, *enumerate(np.vstack([np.eye(6), -np.eye(6)]).tolist()))
    model = Whitening.fit(df, "embedding", 5)
    assert model.explained == pytest.approx([1 / 6] * 5)
    assert model.identity_error(df, "embedding") < 1e-12


def test_pads_short_vectors_and_drops_zero_variance_components(spark, table):
    df = table(VECTOR_SCHEMA, (None, [0.0, 1 / 256]), (1, []), (2, []))
    actual = to_sorted_rows(whitened_embeddings(spark, {"embeddings": df}))
    expected = [
        (None, 1, 2, 1, 1, 1, 0),
        (1, 1, 2, 1, -1, 1, 0),
        (2, 1, 2, 1, -1, 1, 0),
    ]
    assert actual == [pytest.approx(row) for row in expected]


def test_deviation_is_null_on_overflow(spark, table):
    df = table(VECTOR_SCHEMA, (1, [1e30, 0.0]), (2, [2e16, 1.0]), (3, [-1e10, 0.0]))
    actual = to_sorted_rows(
        whitened_embeddings(spark, {"embeddings": df}), "vec_id", "deviation"
    )
    assert actual == [(1, None), (2, None), (3, None)]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 2])
def test_zero_variance_input_returns_no_components(spark, table, vectors):
    df = table(VECTOR_SCHEMA, *enumerate(vectors))
    assert whitened_embeddings(spark, {"embeddings": df}).collect() == []


def test_transform_projects_new_vectors_and_returns_null_for_invalid_ones(table):
    model = Whitening.fit(table(VECTOR_SCHEMA, (1, [1.0]), (2, [5.0])), "embedding", 3)
    new_df = table(
        VECTOR_SCHEMA, (1, [7.0]), (2, [3.0, 9.0]), (3, None), (4, [math.nan])
    )
    result_df = new_df.select("vec_id", model.transform("embedding").alias("whitened"))
    assert to_sorted_rows(result_df) == [
        (1, pytest.approx([2])),
        (2, [0]),
        (3, None),
        (4, None),
    ]


def test_fit_rejects_too_many_dimensions(table, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="more than 2 dimensions"):
        Whitening.fit(table(VECTOR_SCHEMA, (1, [1.0] * 5)), "embedding", 1)
