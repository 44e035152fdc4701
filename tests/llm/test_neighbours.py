"""Tests that the per-task neighbour search finds the top documents and skips unnecessary work."""

import numpy as np
import pytest

from quarterline.llm import neighbours
from quarterline.llm.arrays import Ragged, find_run_starts, mix64


@pytest.mark.parametrize("n_seeds", [1, 255, 256, 700])
def test_scores_include_common_and_rare_terms(n_seeds, monkeypatch):
    monkeypatch.setattr(neighbours, "_HITS_AT_ONCE", 500)
    rng = np.random.default_rng(n_seeds)
    query_terms, doc_terms = (
        rng.random((n, 3000)) < 5 / np.arange(1, 3001) for n in (n_seeds, 40)
    )
    weights = (rng.random(doc_terms.shape) * doc_terms).astype(np.float32)

    def to_term_ids(term_matrix):
        return Ragged.of_lengths(
            np.nonzero(term_matrix)[1].astype(np.uint64), term_matrix.sum(axis=1)
        )

    scores = neighbours._Queries.of(to_term_ids(query_terms)).scores(
        to_term_ids(doc_terms), weights[doc_terms]
    )
    assert np.allclose(scores, weights @ query_terms.T, rtol=1e-5)


def test_ties_for_one_seed_do_not_trigger_sorting_for_other_seeds():
    top_k = neighbours._TopKBuffer(np.array([0, 1]), 4)
    for start in range(0, 1280, 128):
        docs = np.arange(start, start + 128)
        decreasing_scores = np.where(docs == 600, 5000, 2000 - docs)
        top_k.add(
            docs, np.column_stack([np.ones(128), decreasing_scores]).astype(np.float32)
        )
    assert top_k._filled[1] == 5
    scores = neighbours._decode_scores(np.sort(top_k.trimmed()))
    assert scores.tolist() == [[1, 1, 1, 1], [5000, 2000, 1999, 1998]]


def test_empty_top_k_buffer_returns_no_candidates():
    assert len(neighbours._TopKBuffer(np.arange(100), 4).trimmed()) == 0


def generate_multilingual_term_matrix(rng, n_texts):
    """Generate a boolean document-term matrix. Text i uses language i % 3 and a few loanwords."""
    term_probs = (
        np.tile(60 / np.arange(60, 1060), 3) * rng.uniform(0, 1, (n_texts, 1)) ** 0.5
    )
    is_foreign = np.arange(3000) // 1000 != np.arange(n_texts)[:, None] % 3
    return rng.random(term_probs.shape) < np.where(
        is_foreign, term_probs / 200, term_probs
    )


def to_word_hashes(term_matrix):
    return Ragged.of_lengths(mix64(np.nonzero(term_matrix)[1]), term_matrix.sum(axis=1))


def build_grouped_queries(query_terms):
    group_ids = neighbours._cluster_texts(to_word_hashes(query_terms))
    query_terms = query_terms[np.argsort(group_ids)]
    return (
        query_terms,
        neighbours._Queries.of(
            to_word_hashes(query_terms), find_run_starts(np.sort(group_ids))
        ).in_floats(),
    )


@pytest.mark.parametrize("n_seeds", [1, 4, 255, 256, 700])
def test_terms_are_scored_in_every_seed_group(n_seeds, monkeypatch):
    monkeypatch.setattr(neighbours, "_HITS_AT_ONCE", 500)
    rng = np.random.default_rng(n_seeds)
    query_terms = generate_multilingual_term_matrix(rng, n_seeds)
    doc_terms = generate_multilingual_term_matrix(rng, 60)
    query_terms[0] = doc_terms[7] = False
    weights = (rng.integers(1, 100, doc_terms.shape) * doc_terms).astype(np.float32)
    query_terms, queries = build_grouped_queries(query_terms)
    assert np.array_equal(
        queries.scores(to_word_hashes(doc_terms), weights[doc_terms]),
        weights @ query_terms.T,
    )


def test_matmul_is_limited_to_seeds_in_the_document_language():
    pair_counts = []

    class CountingArray(np.ndarray):
        def __rmatmul__(self, other):
            pair_counts.append(len(other) * self.shape[1])
            return other @ np.asarray(self)

    rng = np.random.default_rng(0)
    (_, queries), doc_terms = build_grouped_queries(
        generate_multilingual_term_matrix(rng, 600)
    ), generate_multilingual_term_matrix(rng, 90)
    groups = [
        group._replace(holds=group.holds.view(CountingArray))
        for group in queries.groups
    ]
    queries._replace(groups=groups).scores(
        to_word_hashes(doc_terms), np.ones(doc_terms.sum(), np.float32)
    )
    assert 0.25 < sum(pair_counts) / (600 * 90) < 0.4


@pytest.mark.parametrize("group_starts", [[0], [0, 1500]])
def test_short_documents_use_fewer_matrix_rows_without_dropping_terms(group_starts):
    row_counts = []

    class CountingArray(np.ndarray):
        def __rmatmul__(self, other):
            row_counts.extend([len(self)] * len(other))
            return other @ np.asarray(self)

    rng = np.random.default_rng(0)
    term_probs = 150 / np.arange(150, 1650)
    query_terms = rng.random((3000, len(term_probs))) < term_probs
    queries = neighbours._Queries.of(
        to_word_hashes(query_terms), group_starts
    ).in_floats()
    groups = [
        group._replace(holds=group.holds.view(CountingArray))
        for group in queries.groups
    ]

    def measure_mean_row_count(length_factor):
        row_counts.clear()
        doc_terms = rng.random((50, len(term_probs))) < term_probs * length_factor
        weights = (rng.integers(1, 100, doc_terms.shape) * doc_terms).astype(np.float32)
        scores = queries._replace(groups=groups).scores(
            to_word_hashes(doc_terms), weights[doc_terms]
        )
        assert np.array_equal(scores, weights @ query_terms.T)
        return np.mean(row_counts)

    assert measure_mean_row_count(0.05) < measure_mean_row_count(1) / 2


def test_batches_are_ordered_longest_first_and_respect_size_limits():
    n_words = np.random.default_rng(0).choice([0, 30, 20_000], 2000)
    batches = list(neighbours._batch_longest_first(np.arange(2000), n_words, 512))
    rows = np.concatenate(batches)
    assert sorted(rows) == list(range(2000)) and (np.diff(n_words[rows]) <= 0).all()
    assert max(map(len, batches)) == 512
    assert (
        max(n_words[batch[:-1]].sum() for batch in batches) < neighbours._WORDS_AT_ONCE
    )
    assert not list(neighbours._batch_longest_first(rows[:0], n_words[:0], 512))


def test_document_scores_the_same_alone_and_in_a_batch():
    rng = np.random.default_rng(0)
    queries = neighbours._Queries.of(
        to_word_hashes(rng.random((640, 1000)) < 0.3)
    ).in_floats()
    doc_terms = np.ones((2, 1000), bool)
    weights = rng.random(1000, np.float32)
    (single_doc_scores,) = queries.scores(to_word_hashes(doc_terms[:1]), weights)
    assert np.array_equal(
        single_doc_scores,
        queries.scores(to_word_hashes(doc_terms), np.tile(weights, 2))[1],
    )
