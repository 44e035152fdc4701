"""Compare chunked BPE encoding with tiktoken's encoding of the full text."""

import random
from hashlib import sha256

import pytest
import tiktoken

from quarterline.llm import bpe
from quarterline.llm.corpus import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, as_documents, collect_rows_by_key

RANKS = bpe.read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
REFERENCE_ENCODING = tiktoken.Encoding(
    "own", pat_str=bpe.PRE_TOKEN_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def assert_round_trip(documents_df, texts, **chunk_options):
    encoded_df = bpe.encode_documents(documents_df, RANKS, **chunk_options)
    rows = collect_rows_by_key(
        bpe.decode_documents(encoded_df.withColumn("copy", encoded_df.ids), RANKS)
    )
    assert {doc_id: (row.copy, row.decoded) for doc_id, row in rows.items()} == {
        doc_id: (REFERENCE_ENCODING.encode_ordinary(text), text.encode())
        for doc_id, text in texts.items()
    }


def test_edge_case_texts_round_trip(odd_documents):
    assert_round_trip(odd_documents, EDGE_CASE_TEXTS, chunk_chars=500, overlap=40)


@pytest.mark.parametrize("chunk_chars, overlap", [(11, 11), (23, 12)])
def test_encoding_is_independent_of_chunk_boundaries(spark, chunk_chars, overlap):
    fragments = [
        *"'''   \n\nslre1!é中 \x1c",
        "'ll",
        "'re",
        " " * 30,
        "x" * 30,
        "'" * 30,
    ]
    texts = {
        n: "".join(random.Random(n).choices(fragments, k=n % 90)) for n in range(900)
    }
    chunk_options = {"chunk_chars": chunk_chars, "overlap": overlap}
    assert_round_trip(as_documents(spark, texts.items()), texts, **chunk_options)


def test_empty_input_returns_no_rows(no_documents):
    assert_round_trip(no_documents, {})


def test_decode_skips_null_token_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, 65])], "doc_id long, ids array<int>"
    )
    rows = collect_rows_by_key(bpe.decode_documents(encoded_df, RANKS))
    assert (rows[1].decoded, rows[2].decoded) == (b"", b"ab")


def test_round_trip_query_hashes_token_ids_and_bytes(spark, sample_dir, sample_texts):
    rows = collect_rows_by_key(bpe.bpe_round_trip(spark, sample_dir))
    assert rows.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        token_ids = REFERENCE_ENCODING.encode_ordinary(text)
        digests = (
            sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, token_ids)), text)
        )
        assert tuple(rows[doc_id]) == (doc_id, len(token_ids), *digests)
