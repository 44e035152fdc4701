"""Tests for sequence packing: each token packed once, full windows and BM25-ranked neighbours."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarterline.llm import packing
from quarterline.llm.corpus import resolve_tokenizer_path
from tests.llm.brute_force import tokenize_texts
from tests.llm.samples import EDGE_CASE_TEXTS, as_documents, generate_text

TOKENIZER = "byte_bpe_50k.json"


def group_by_sequence(pieces):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequences[piece.sequence_id].append(piece)
    return sequences


def assert_packed(pieces, texts, window):
    ids_by_doc = tokenize_texts(texts, TOKENIZER)
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : packed_counts[piece.doc_id]], "<u4"
        )
        assert piece.length > 0 and piece.ids_crc32 == zlib.crc32(token_ids)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for sequence in group_by_sequence(pieces).values():
        ends = np.cumsum([piece.length for piece in sequence]).tolist()
        assert [piece.offset for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= window


def pack_with_checksums(documents_df, window, **options):
    pieces_df = packing.pack_documents(
        documents_df, resolve_tokenizer_path(TOKENIZER), window, **options
    )
    return pieces_df.selectExpr("*", "crc32(ids) AS ids_crc32")


def test_edge_case_texts_are_packed_and_assembled(odd_documents):
    pieces_df = pack_with_checksums(odd_documents, 64, shard_bytes=50_000)
    rows = pieces_df.collect()
    assert_packed(rows, EDGE_CASE_TEXTS, 64)
    assert dict(
        packing.assemble_sequences(pieces_df).select("sequence_id", "ids").collect()
    ) == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in group_by_sequence(rows).items()
    }


def test_empty_input_returns_no_rows(no_documents):
    assert pack_with_checksums(no_documents, 64).collect() == []


def test_each_text_is_encoded_once_across_repeated_actions(spark, monkeypatch):
    n_encoded = spark.sparkContext.accumulator(0)

    class CountingEncoder(packing.TextEncoder):
        def encode(self, texts):
            n_encoded.add(len(texts))
            return super().encode(texts)

    monkeypatch.setattr(packing, "TextEncoder", CountingEncoder)
    texts = {doc_id: generate_text(doc_id, 30) for doc_id in range(20)}
    pieces_df = pack_with_checksums(as_documents(spark, texts.items()), 2048)
    for _ in range(2):
        assert_packed(pieces_df.collect(), texts, 2048)
        assert n_encoded.value == len(texts)


def test_token_ids_over_16_bits_are_not_truncated(spark):
    texts = {1: generate_text(1, 30)}
    (piece,) = pack_with_checksums(
        as_documents(spark, texts.items()), 2048, end_id=70_000
    ).collect()
    assert list(np.frombuffer(piece.ids, "<u4")) == [
        *tokenize_texts(texts, TOKENIZER)[1][:-1],
        70_000,
    ]


def test_each_window_uses_top_unused_neighbours_of_its_seed(spark):
    texts = {
        doc_id: generate_text(doc_id, 5 + doc_id % 23, vocabulary=60 + 20 * doc_id)
        for doc_id in range(90)
    }
    term_freqs = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freqs = Counter(word for counts in term_freqs.values() for word in counts)
    avg_doc_length = sum(map(len, texts.values())) / len(texts)

    def compute_bm25(seed_id, doc_id):
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[doc_id]) / avg_doc_length)
        return sum(
            math.log((len(texts) + 1) / (doc_freqs[word] + 0.5))
            * 2.2
            * tf
            / (tf + length_norm)
            for word, tf in term_freqs[doc_id].items()
            if word in term_freqs[seed_id]
        )

    unused_ids = set(texts)
    pieces = pack_with_checksums(as_documents(spark, texts.items()), 150).collect()
    for seed, *neighbours in group_by_sequence(pieces).values():
        unused_ids.discard(seed.doc_id)
        for piece in neighbours:
            best_score = max(compute_bm25(seed.doc_id, doc_id) for doc_id in unused_ids)
            assert (
                compute_bm25(seed.doc_id, piece.doc_id)
                == pytest.approx(best_score, rel=1e-5)
                == piece.score
            )
            unused_ids.remove(piece.doc_id)
    assert not unused_ids


def compute_bm25_recall(pieces, texts):
    """Return the fraction of neighbours that brute-force BM25 ranks first among unused documents."""
    term_freqs = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freqs = Counter(word for counts in term_freqs.values() for word in counts)
    avg_doc_length = sum(map(len, texts.values())) / len(texts)

    def compute_bm25(seed_id, doc_id):
        length_norm = 1.2 * (0.25 + 0.75 * len(texts[doc_id]) / avg_doc_length)
        return sum(
            math.log((len(texts) + 1) / (doc_freqs[word] + 0.5))
            * 2.2
            * tf
            / (tf + length_norm)
            for word, tf in term_freqs[doc_id].items()
            if word in term_freqs[seed_id]
        )

    unused_ids, unfinished_ids, hits = set(), set(texts), []
    for sequence in group_by_sequence(pieces).values():
        seed_id = sequence[0].doc_id
        for piece in sequence:
            unused_ids = unused_ids or set(unfinished_ids)
            if piece.offset:
                best_score = max(compute_bm25(seed_id, doc_id) for doc_id in unused_ids)
                assert piece.score == pytest.approx(
                    compute_bm25(seed_id, piece.doc_id), rel=1e-5
                )
                hits.append(piece.score >= best_score * (1 - 1e-5))
            unused_ids.discard(piece.doc_id)
            if piece.start + piece.length == piece.doc_tokens:
                unfinished_ids.remove(piece.doc_id)
    return sum(hits) / len(hits)


def test_top_neighbours_are_found_across_shards(spark):
    texts = {
        doc_id: generate_text(doc_id, 5 + doc_id % 23 if doc_id % 97 else 200)
        for doc_id in range(1500)
    }
    pieces = pack_with_checksums(
        as_documents(spark, texts.items()), 150, shard_bytes=20_000
    ).collect()
    assert_packed(pieces, texts, 150)
    assert compute_bm25_recall(pieces, texts) == 1
    assert len(group_by_sequence(pieces)) == math.ceil(
        sum(piece.length for piece in pieces) / 150
    )


def test_later_searches_skip_packed_documents_without_losing_recall(spark, monkeypatch):
    index_sizes = []
    original_search = packing.best_neighbours

    def spy_on_search(index_df, *args):
        index_sizes.append(index_df.count())
        return original_search(index_df, *args)

    monkeypatch.setattr(packing, "best_neighbours", spy_on_search)
    monkeypatch.setattr(packing, "_LEAST_SPARED", 1)
    monkeypatch.setattr("quarterline.llm.neighbours._MANY_PAIRS", 1)
    texts = {
        doc_id: generate_text(doc_id, 5 + doc_id % 23 if doc_id % 97 else 200)
        for doc_id in range(1100)
    }
    pieces = pack_with_checksums(
        as_documents(spark, texts.items()), 150, shard_bytes=20_000
    ).collect()
    assert_packed(pieces, texts, 150)
    assert compute_bm25_recall(pieces, texts) == 1
    assert index_sizes[0] == len(texts) and index_sizes[-1] < len(texts) / 2


@pytest.mark.parametrize("window", [1, 7, 64, 2048])
@pytest.mark.parametrize("n_docs", [1, 2, 1030, 3000])
def test_windows_are_filled_when_all_seeds_share_candidates(window, n_docs):
    doc_lengths = np.sort(
        np.random.default_rng(window).choice([1, 1, 5, 64, 300], n_docs)
    )

    def find_shortest_unused(unused_mask, seeds, top_k):
        docs = np.tile(np.flatnonzero(unused_mask)[:top_k], (len(seeds), 1))
        return docs, np.zeros(docs.shape)

    packer = packing._Packer(doc_lengths, doc_lengths, window, find_shortest_unused)
    doc_indices, _, piece_lengths, scores = map(np.array, zip(*packer.pieces()))
    offsets = (np.cumsum(piece_lengths) - piece_lengths) % window
    assert (
        np.array_equal(np.bincount(doc_indices, piece_lengths), doc_lengths)
        and piece_lengths.min() > 0
    )
    assert (offsets + piece_lengths).max() <= window and np.array_equal(
        np.isnan(scores), offsets == 0
    )


def test_duplicate_texts_are_distributed_across_shards(spark):
    documents_df = as_documents(
        spark, ((doc_id, generate_text(1, 50)) for doc_id in range(600))
    )
    pieces = (
        pack_with_checksums(documents_df, 2048, shard_bytes=30_000)
        .filter("start = 0")
        .collect()
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 100


def test_texts_with_same_vocabulary_are_colocated_ignoring_case_and_whitespace(spark):
    def build_text(doc_id):
        words = [f"subject{doc_id % 4}term{(doc_id + n) % 7}" for n in range(14)]
        return (
            "\n\t "[doc_id % 3].join(words).upper() if doc_id % 5 else " ".join(words)
        )

    documents_df = as_documents(
        spark, ((doc_id, build_text(doc_id)) for doc_id in range(400))
    )
    pieces = pack_with_checksums(documents_df, 2048, shard_bytes=20_000).collect()
    shard_subject_pairs = {
        (piece.sequence_id >> 32, piece.doc_id % 4) for piece in pieces
    }
    # A shard may mix subjects only at the three boundaries between the four subjects.
    assert (
        len(shard_subject_pairs) <= len({shard for shard, _ in shard_subject_pairs}) + 3
    )


def test_packed_pieces_requires_minimal_padding(spark, sample_dir, sample_texts):
    pieces = packing.packed_pieces(spark, sample_dir).collect()
    assert_packed(pieces, sample_texts, 2048)
    assert sum(piece.length for piece in pieces) > 0.995 * 2048 * len(
        group_by_sequence(pieces)
    )
