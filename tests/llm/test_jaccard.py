"""Tests for the metric-space Jaccard join, checked against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from quarterline.llm import jaccard
from quarterline.llm.jaccard import jaccard_components, near_duplicate_texts
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    as_documents,
    generate_text,
    collect_rows_by_key,
)


def groups(df):
    return {
        doc_id: (row.n_shingles, row.component_id)
        for doc_id, row in collect_rows_by_key(df).items()
    }


def generate_near_duplicates(seed, n_texts):
    """Generate chains of mutated copies, many just above or below the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 70).split(), generate_text(-seed - 1, 90).split()]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 2, 2, 3])):
            words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
        texts.append(words)
    rng.shuffle(texts)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}


@pytest.mark.parametrize("threshold", ["0.4", "0.75", "0.85"])
@pytest.mark.parametrize("n_pivots", [1, 3, 16])
def test_window_partitioning_misses_no_matches(threshold, n_pivots):
    for seed in range(6):
        texts = generate_near_duplicates(seed, 120)
        shingle_sets = jaccard._build_shingle_sets(pa.array(texts.values()), 5)
        members = jaccard._Members(
            np.zeros(120, int), np.arange(120), shingle_sets.lengths, shingle_sets
        )
        edges = jaccard._join_in_task(
            members.to_table(0), Fraction(threshold), n_pivots
        )
        roots = dict(zip(edges["doc_id"].to_pylist(), edges["region"].to_pylist()))
        expected = cluster_by_jaccard(texts, threshold)
        assert roots == {
            doc_id: root for doc_id, (_, root) in expected.items() if root != doc_id
        }


def test_split_and_tiled_regions_match_brute_force(spark):
    texts = generate_near_duplicates(7, 300)
    options = {
        "n_pivots": 3,
        "region_bytes": 12_000,
        "shard_bytes": 20_000,
        "levels": 2,
    }
    actual = groups(jaccard_components(as_documents(spark, texts.items()), **options))
    assert actual == cluster_by_jaccard(texts)


def test_documents_larger_than_a_region_are_joined(spark):
    texts = {
        1: generate_text(1, 3_000),
        2: generate_text(1, 2_900),
        3: generate_text(1, 2_000),
    }
    actual = groups(
        jaccard_components(as_documents(spark, texts.items()), region_bytes=4_000)
    )
    assert actual == cluster_by_jaccard(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d e f g h", 2: "a b c d e f g", 3: "a b c d e f"}
    actual = groups(jaccard_components(as_documents(spark, texts.items())))
    assert actual == {1: (4, 1), 2: (3, 1), 3: (2, 3)}


def test_edge_case_texts_match_brute_force(odd_documents):
    assert groups(jaccard_components(odd_documents)) == cluster_by_jaccard(
        EDGE_CASE_TEXTS
    )


def test_empty_input_returns_no_rows(no_documents):
    assert groups(jaccard_components(no_documents)) == {}


def test_near_duplicate_texts_finds_all_groups(spark, sample_dir, sample_texts):
    assert groups(near_duplicate_texts(spark, sample_dir)) == cluster_by_jaccard(
        sample_texts
    )
