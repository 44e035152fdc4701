"""Tests for chunked tokenization, the minimal perfect hash and token store round trips."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarterline.llm import token_store
from quarterline.llm.arrays import mix64
from quarterline.llm.corpus import resolve_tokenizer_path
from quarterline.llm.token_store import TokenStore, write_token_store
from quarterline.llm.tokens import TextEncoder
from tests.llm.brute_force import tokenize_texts
from tests.llm.samples import EDGE_CASE_TEXTS, collect_rows_by_key

TOKENIZER = "word_bpe_49k.json"


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(spark, name):
    fragments = [
        *"    \n\t..,,-:$'slAΣ1!é中́ \u0085 　\x1c",
        "'ll",
        "<|endoftext|>",
        "\x01 ~",
    ]
    texts = {
        n: "".join(random.Random(n).choices(fragments, k=n % 40)) for n in range(3000)
    }
    encoder = TextEncoder(spark, resolve_tokenizer_path(name), 1)
    token_ids = encoder.encode(pa.array(texts.values()))
    assert encoder._cuts_texts
    assert {
        doc_id: token_ids.row(doc_id).tolist() for doc_id in texts
    } == tokenize_texts(texts, name)


def test_encodes_full_texts_when_chunking_would_change_tokens(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    path = tmp_path / "t.json"
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(path))
    token_ids = TextEncoder(spark, str(path), 1).encode(pa.array(["one, two."]))
    assert token_ids.values.tolist() == [*tokenizer.encode("one, two.").ids, 1]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 7, 100_000])
def test_hash_is_minimal_and_perfect(n_keys):
    pilots, slots = token_store.build_perfect_hash(
        mix64(np.arange(n_keys) * 1024 - 5000)
    )
    assert len(pilots) == n_keys and np.array_equal(np.sort(slots), np.arange(n_keys))


def test_edge_case_texts_round_trip_by_doc_id(spark, odd_documents, tmp_path):
    write_token_store(odd_documents, str(tmp_path), resolve_tokenizer_path(TOKENIZER))
    store = TokenStore.open(tmp_path.as_uri())
    ids_by_doc = tokenize_texts(EDGE_CASE_TEXTS, TOKENIZER)
    assert {doc_id: store.get(doc_id).tolist() for doc_id in ids_by_doc} == ids_by_doc
    assert all(store.get(doc_id) is None for doc_id in range(100, 150))

    shard_paths = sorted(
        tmp_path.glob("ids-*.bin"), key=lambda path: int(path.stem[4:])
    )
    payload = np.frombuffer(b"".join(map(Path.read_bytes, shard_paths)), "<u2").tolist()
    assert payload == [
        token for token_ids in ids_by_doc.values() for token in token_ids
    ]
    rows = collect_rows_by_key(store.read(spark.range(-9, 150).toDF("doc_id")))
    assert rows.keys() == ids_by_doc.keys() - {2**62}
    for doc_id, row in rows.items():
        stored_ids = payload[row.start : row.start + row.n_tokens]
        assert (
            np.frombuffer(row.ids, "<u4").tolist() == stored_ids == ids_by_doc[doc_id]
        )

    with pytest.raises(FileExistsError):
        write_token_store(
            odd_documents, str(tmp_path), resolve_tokenizer_path(TOKENIZER)
        )


def test_empty_input_creates_empty_store(no_documents, odd_documents, tmp_path):
    store = write_token_store(
        no_documents, str(tmp_path), resolve_tokenizer_path(TOKENIZER)
    )
    assert store.get(1) is None and store.read(odd_documents).collect() == []


def test_stored_token_ids_returns_every_document(spark, sample_dir, sample_texts):
    expected, start = [], 0
    for doc_id, token_ids in sorted(tokenize_texts(sample_texts, TOKENIZER).items()):
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert sorted(token_store.stored_token_ids(spark, sample_dir).collect()) == expected
