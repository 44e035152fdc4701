"""Tests for the quality classifier on held-out labels and its site priors on synthetic sites."""

import pytest
from pyspark.sql.functions import avg, col

from quarterline.llm.corpus import read_corpus_table
from quarterline.llm.quality import score_quality
from tests.llm.samples import EDGE_CASE_TEXTS, collect_rows_by_key

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_documents_are_classified_correctly(spark, large_dir):
    labels_df = read_corpus_table(spark, large_dir, "labels")
    documents_df = read_corpus_table(spark, large_dir, "documents")
    scores_df = score_quality(
        documents_df, labels_df.filter("doc_id % 2 = 0"), max_training_rows=1500
    )
    held_out_df = scores_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.03


def test_site_priors_separate_identical_texts_and_smooth_sparse_sites(spark):
    labels_by_site = {
        "https://www.good.example/news/": [1] * 57 + [0] * 3,
        "http://good.example/forum/": [1] * 5 + [0] * 25,
        "https://bad.example:8080/news/": [1] * 3 + [0] * 57,
        "https://fine.example/news/": [1] * 58 + [0] * 2,
        "https://tiny.example/news/": [0],
        "https://bad.example/new-section/": [],
    }
    rows = [
        (f"{site}page", label)
        for site, labels in labels_by_site.items()
        for label in [None, *labels]
    ]
    pages_df = spark.createDataFrame(
        [(doc_id, "the same words", *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, url string, quality int",
    )
    scores = collect_rows_by_key(score_quality(pages_df, pages_df, col("url")))
    good, forum, bad, _, tiny, new_section = (
        scores[doc_id] for doc_id, (_, label) in enumerate(rows) if label is None
    )
    assert good.kept and not (forum.kept or bad.kept or new_section.kept)
    assert good.host_prior == pytest.approx(forum.host_prior)
    assert new_section.path_prior == pytest.approx(new_section.host_prior)
    assert 3 * bad.path_prior < tiny.path_prior < tiny.text_score


def test_handles_edge_case_texts_and_labels(spark, odd_documents):
    labels = [
        (6, 1),
        (6, 1),
        (7, 1),
        (7, 0),
        (10, 0),
        (11, None),
        (9, 7),
        (None, 1),
        (99, 0),
        (0, 1),
    ]
    scores = collect_rows_by_key(
        score_quality(odd_documents, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    assert all(0 <= row.quality_score <= 1 for row in scores.values())
    assert scores[6].kept and not any(scores[doc_id].kept for doc_id in (-5, 0, 1, 10))


def test_keeps_all_non_blank_texts_without_labels(spark, odd_documents):
    scores = collect_rows_by_key(
        score_quality(odd_documents, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert {doc_id for doc_id, row in scores.items() if not row.kept} == {-5, 0, 1}


def test_empty_input_returns_no_rows(spark, no_documents):
    assert (
        score_quality(
            no_documents, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).collect()
        == []
    )
