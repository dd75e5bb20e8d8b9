import math
from unittest import mock

import numpy as np

from searchlens.llm import embeddings
from searchlens.llm.lattice import ROOTS, LatticeHash, nearest_e8
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def measure_recall(
    lattice: LatticeHash, left_vectors: np.ndarray, right_vectors: np.ndarray
) -> float:
    left_cells, right_cells = (
        lattice.cells(vectors, np.zeros(len(left_vectors), np.int64), 0.2)
        for vectors in (left_vectors, right_vectors)
    )
    return (
        ((left_cells == right_cells[:, :, :1]) | (right_cells == left_cells[:, :, :1]))
        .any(axis=(1, 2))
        .mean()
    )


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2_000, 8))
    nearest = nearest_e8(points)
    assert len(ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and np.isin(
        (nearest % 1).sum(axis=1), (0, 4)
    ).all()
    assert ((points - nearest) @ ROOTS.T).max() <= 1


def test_pairs_at_threshold_collide_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(3_000, 64)))
    similar_vectors = make_vectors_at_cosine(rng, vectors, 0.98)
    assert (
        measure_recall(LatticeHash(), vectors, similar_vectors)
        > 0.99
        > measure_recall(LatticeHash(probes=0), vectors, similar_vectors)
    )
    assert measure_recall(LatticeHash(), vectors, np.roll(vectors, 1, axis=0)) < 0.01


def test_components_match_brute_force_with_skewed_cells_chains_and_duplicates(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(60, 32)))
    chain = [base_vectors[:20]]
    for _ in range(4):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.987))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[20:21], 300, axis=0), 0.998
    )
    vectors = np.concatenate(
        [
            base_vectors,
            *chain,
            dense_cluster,
            dense_cluster[:40],
            3 * base_vectors[30:40],
            make_vectors_at_cosine(rng, base_vectors[40:], 0.979),
        ]
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )

    vectors_df = make_df(
        spark,
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )
    with mock.patch.object(embeddings, "_LANE_VECTORS", 50):
        result = collect_sorted_rows(embeddings.embedding_components(vectors_df))
    assert result == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(labels))
    ]


def test_invalid_or_incompatible_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = (
        [(vector, 1) for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)]
    )
    singleton_rows = [(n, *row) for n, row in enumerate(singletons)]
    connected_rows = [
        (-3, [1.0, 2.0], 1),
        (-2, [1e300, 2e300], 1),
        (-1, [1e-300, 2e-300], 1),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            [
                *singleton_rows,
                *connected_rows,
                connected_rows[0],
                (None, [1.0, 2.0], 1),
            ],
            VECTORS_SCHEMA,
        )
    )
    expected = [(n, 2, -3, n == -3) for n, _, _ in connected_rows] + [
        (n, 0, n, True) for n, _, _ in singleton_rows
    ]
    assert collect_sorted_rows(embeddings.embedding_components(vectors_df)) == expected


def test_empty_input_returns_no_components(spark):
    assert embeddings.embedding_components(make_df(spark, [], VECTORS_SCHEMA)).isEmpty()
