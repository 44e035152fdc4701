"""Tests for streaming deduplication: duplicate groups, state recovery and hash collisions."""

import duckdb
from pyspark.sql.functions import length

from quarterline.llm import exact
from tests.llm.samples import EDGE_CASE_TEXTS, as_documents, collect_rows_by_key


def compute_expected_groups(texts):
    ids_by_text = {}
    for doc_id, text in texts.items():
        ids_by_text.setdefault(text.encode().lower(), []).append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    }


def groups(df):
    return {
        doc_id: (row.keep_id, row.group_size, row.kept)
        for doc_id, row in collect_rows_by_key(df).items()
    }


def test_deduplicates_edge_case_texts(odd_documents):
    assert groups(exact.deduplicate(odd_documents)) == compute_expected_groups(
        EDGE_CASE_TEXTS
    )


def test_empty_input_returns_no_rows(no_documents):
    assert groups(exact.deduplicate(no_documents)) == {}


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path
):
    source_dir = str(tmp_path / "new files")
    dedup_dir = str(tmp_path / "dedup")
    batches = [
        {5: "one", 6: "two", 7: "Three"},
        {1: "ONE", 8: "two", 9: "six", 2: "threE"},
    ]
    for texts in batches:
        as_documents(spark, texts.items()).write.mode("append").parquet(source_dir)
        query = exact.start_deduplication(
            spark,
            source_dir,
            dedup_dir,
            digest=lambda text: length(text).cast("string"),
        )
        query.awaitTermination()
    result_df = exact.read_duplicate_groups(spark, dedup_dir)
    assert groups(result_df) == compute_expected_groups(batches[0] | batches[1])
    assert collect_rows_by_key(result_df)[1].first_id == 5

    state_metrics = query.lastProgress.stateOperators[0]
    assert (state_metrics.numRowsTotal, state_metrics.numRowsRemoved) == (2, 0)
    assert any(name.startswith("rocksdb") for name in state_metrics.customMetrics)

    decisions_path = f"{dedup_dir}/decisions"
    spark.read.parquet(decisions_path).write.mode("append").parquet(decisions_path)
    assert groups(exact.read_duplicate_groups(spark, dedup_dir)) == groups(result_df)


def test_exact_duplicates_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = connection.sql(exact.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(exact.exact_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )
