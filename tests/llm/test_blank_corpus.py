"""Test the operators on a corpus in which every document has null or empty text."""

import pytest

from quarterline.llm.corpus import resolve_tokenizer_path
from quarterline.llm.jaccard import jaccard_components
from quarterline.llm.licenses import scan_licenses
from quarterline.llm.packing import pack_documents
from quarterline.llm.quality import score_quality
from quarterline.llm.repeats import remove_repeats
from tests.llm.samples import as_documents, collect_rows_by_key


def pack(documents):
    return pack_documents(
        documents, resolve_tokenizer_path("byte_bpe_50k.json"), window=2
    )


def score(documents):
    return score_quality(
        documents, documents.selectExpr("doc_id", "doc_id % 2 AS quality")
    )


@pytest.mark.parametrize(
    ("operator", "column", "value"),
    [
        (jaccard_components, "n_shingles", 0),
        (remove_repeats, "kept", b""),
        (scan_licenses, "license", None),
        (pack, "length", 1),
        (score, "kept", False),
    ],
)
def test_returns_one_row_per_blank_document(spark, operator, column, value):
    rows = collect_rows_by_key(
        operator(as_documents(spark, enumerate([None, "", None])))
    )
    assert {doc_id: row[column] for doc_id, row in rows.items()} == dict.fromkeys(
        range(3), value
    )
