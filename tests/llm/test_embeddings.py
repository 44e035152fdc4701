"""Tests for the grid order similarity join, checked against brute-force cosine similarity."""

import math

import numpy as np

from quarterline.llm import embeddings
from quarterline.llm.embeddings import embedding_components
from tests.llm.brute_force import find_connected_components

SCHEMA = "vec_id long, embedding array<float>"


def generate_random_vectors(n_vectors):
    return np.random.default_rng(1).normal(size=(n_vectors, 3)).astype(np.float32)


def test_edges_and_components_match_brute_force(spark):
    vectors = np.concatenate(
        [
            generate_random_vectors(1500),
            generate_random_vectors(40),
            np.tile(generate_random_vectors(1), (700, 1)),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.998) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    assert sorted(embedding_components(df, 0.998, block_vectors=100).collect()) == [
        (vec_id, adjacency[vec_id].sum(), roots[vec_id], vec_id == roots[vec_id])
        for vec_id in roots
    ]


def test_distant_blocks_are_skipped(spark):
    df = spark.createDataFrame(
        list(enumerate(generate_random_vectors(2000).tolist())), SCHEMA
    )
    ordered_df = embeddings._with_grid_order(df, np.eye(3), 0.1)
    assert (
        embeddings._find_candidate_block_pairs(ordered_df, 2000, 3, 20, 0.1).count()
        < 0.2 * 100 * 101 / 2
    )


def test_intervals_are_joined_recursively_within_a_task():
    unit_vectors = generate_random_vectors(3000) / np.linalg.norm(
        generate_random_vectors(3000).astype(float), axis=1, keepdims=True
    )
    unit_vectors = unit_vectors[np.argsort(unit_vectors[:, 0])]
    edge_batches = list(
        embeddings._join_intervals(
            unit_vectors, unit_vectors, slice(0, 3000), slice(0, 3000), 0.99
        )
    )
    expected = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.99, 1)).tolist()
    assert (
        len(edge_batches) < 20
        and sorted(np.hstack(edge_batches).T.tolist()) == expected
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    matching_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e37]),
        (22, [1e-44, -0.0]),
    ]
    unmatched_rows = [
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
        (25, [1.0] * 50_000),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid_vectors), *matching_rows, *unmatched_rows], SCHEMA
    )
    actual = embedding_components(
        df.selectExpr("*", "0 AS copies", "0 AS root")
    ).collect()
    assert sorted(actual) == [
        (
            (vec_id, 2, 20, vec_id == 20)
            if vec_id in (20, 21, 22)
            else (vec_id, 0, vec_id, True)
        )
        for vec_id in [*range(12), *range(20, 26)]
    ]


def test_high_dimensional_vectors_are_compared_on_all_dimensions(spark):
    prefix = [1.0] * 2_000
    vectors = [
        prefix + [1.0] * 30_000,
        prefix + [1.1] * 30_000,
        prefix + [-1.0] * 30_000,
    ]
    components_df = embedding_components(
        spark.createDataFrame(list(enumerate(vectors)), SCHEMA)
    )
    assert sorted(components_df.collect()) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(spark.createDataFrame([], SCHEMA)).collect() == []
