"""Tests for suffix sorting and repeat removal, checked against naive sorting and window counts."""

import random
from hashlib import sha256
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterline.llm import repeats
from quarterline.llm.repeats import remove_repeats, repeated_passages, strip_repeats
from quarterline.llm.suffix_array import sort_suffixes, compute_suffix_ranks
from tests.llm.brute_force import get_segments_outside_spans, find_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    as_documents,
    generate_text,
    collect_rows_by_key,
)


def build_naive_suffix_array(symbols):
    return sorted(range(len(symbols)), key=lambda start: symbols[start:])


def assert_repeats_removed(documents_df, texts, width, **options):
    rows = collect_rows_by_key(remove_repeats(documents_df, width, **options))
    spans = find_repeated_spans(texts, width)
    assert {
        doc_id: (row.n_bytes, row.spans, row.kept) for doc_id, row in rows.items()
    } == {
        doc_id: (
            len(text.encode()),
            spans[doc_id],
            b"".join(get_segments_outside_spans(text, spans[doc_id])),
        )
        for doc_id, text in texts.items()
    }


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 5))
def test_local_suffix_sort_matches_naive_sort(symbols, n_repeats):
    assert sort_suffixes(
        np.array(symbols * n_repeats, int)
    ).tolist() == build_naive_suffix_array(symbols * n_repeats)


@pytest.mark.parametrize("size, task_symbols", [(60, 60), (61, 45)])
def test_distributed_suffix_sort_matches_naive_sort(spark, size, task_symbols):
    symbols = (random.Random(size).choices([0, 1], k=25) * 3)[:size]
    symbols_df = spark.createDataFrame(
        list(enumerate(symbols)), "position long, symbol long"
    )
    position_by_rank = dict(
        compute_suffix_ranks(symbols_df, size, task_symbols)
        .select("rank", "position")
        .collect()
    )
    assert position_by_rank == dict(enumerate(build_naive_suffix_array(symbols)))


def generate_texts_with_repeats(width, n_texts):
    """Generate texts with excerpts of one source sized around `width`, plus self-repeating texts."""
    rng = random.Random(width)
    source = generate_text(3, 4 * width, vocabulary=50)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + width + rng.choice([-1, 0, 1, width])]

    texts = [f"{sample_excerpt()}<{n}>{sample_excerpt()}" for n in range(n_texts)]
    return dict(enumerate([*texts, "ab" * width, "z" * width, "y" * (width + 1)]))


@pytest.mark.parametrize("width", [5, 50, 200])
def test_repeated_spans_are_byte_exact(spark, width):
    texts = generate_texts_with_repeats(width, 150)
    assert_repeats_removed(
        as_documents(spark, texts.items()), texts, width, shard_bytes=900
    )


def test_passages_exceeding_task_size_produce_same_spans(spark):
    texts = {n: f"{n % 7}{n % 3} one line in every text {n % 5}{n}" for n in range(40)}
    assert_repeats_removed(
        as_documents(spark, texts.items()), texts, 26, task_bytes=900
    )


@pytest.fixture
def sort_across_tasks(monkeypatch):
    spy = Mock(wraps=repeats._compare_across_tasks)
    monkeypatch.setattr(repeats, "_compare_across_tasks", spy)
    return spy


def test_passage_shared_by_all_documents_avoids_distributed_sort(
    spark, sort_across_tasks
):
    texts = {
        n: f"{generate_text(n, 20)} {generate_text(-0.5, 80)} {generate_text(n + 0.5, 20)}"
        for n in range(8_000)
    }
    assert_repeats_removed(
        as_documents(spark, texts.items()), texts, 200, task_bytes=200_000
    )
    assert not sort_across_tasks.called


def test_oversized_partition_falls_back_to_distributed_sort(spark, sort_across_tasks):
    source = generate_text(5, 30)
    texts = {n: f"<{n}{source[7 * n : 7 * n + 45]}{n}>" for n in range(12)}
    assert_repeats_removed(
        as_documents(spark, texts.items()), texts, 26, task_bytes=400
    )
    assert sort_across_tasks.called


def test_removes_repeats_from_edge_case_texts(odd_documents):
    assert_repeats_removed(odd_documents, EDGE_CASE_TEXTS, 200)


def test_empty_input_returns_no_rows(no_documents):
    assert_repeats_removed(no_documents, {}, 200)


def test_strip_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    # In UTF-8, é and ĩ share their last byte, and ä and ö share their first byte.
    rows = [
        (1, "1é shared part ä1"),
        (2, "2ĩ shared part ö2"),
        (3, "shared part"),
        (4, None),
    ]
    documents_df = as_documents(spark, rows)
    stripped_df = strip_repeats(documents_df, 10)
    assert stripped_df.columns == documents_df.columns
    assert dict(stripped_df.select("doc_id", "text").collect()) == {
        1: "11",
        2: "22",
        4: None,
    }


def test_repeated_passages_hashes_remaining_bytes(spark, sample_dir, sample_texts):
    rows = collect_rows_by_key(repeated_passages(spark, sample_dir))
    spans = find_repeated_spans(sample_texts, 200)
    assert rows.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        n_bytes = len(text.encode())
        remaining = b"".join(get_segments_outside_spans(text, spans[doc_id]))
        expected = (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans[doc_id]),
            sha256(remaining).hexdigest(),
        )
        assert tuple(rows[doc_id]) == expected
