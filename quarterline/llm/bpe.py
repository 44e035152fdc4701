"""Byte-level BPE encoding and decoding.

Long texts are split into overlapping chunks that any task can pre-tokenise. A chunk that starts
inside a pre-token is initially misaligned, but agrees with the previous chunk from their first
shared boundary onwards. Chunks are aligned at those shared boundaries, and the pre-tokens between
them are encoded independently.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lag,
    lead,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
)

from quarterline.llm.arrays import SLICE_BYTES, Ragged, batch_by_size, slices
from quarterline.llm.corpus import (
    get_document_texts,
    read_corpus_table,
    resolve_tokenizer_path,
)
from quarterline.llm.steps import session_settings, materialise, repartition_for_compute

# The pre-tokenisation pattern used by the public 50k byte-level vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Spurious boundaries (absent from the full text) can only occur this close to a chunk's edge.
_BOUNDARY_MARGIN_CHARS = 3

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file with one Base64-encoded token and its ID per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token as token IDs by merging adjacent pairs by rank, leftmost first on ties.

    Merge candidates are kept in a heap, so a pre-token of any length takes O(n log n) steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = (
        (ranks.get(piece[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if not 0 < middle < end or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if (
            end < size
            and (rank := ranks.get(piece[start : token_ends[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, token_ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(token_ends) if end]


class _PreTokenCache(dict):
    """A cache of packed token IDs by pre-token, computed on first access."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", merge_pairs(piece.encode(), self.ranks)).tobytes()
        if len(self) < _MAX_CACHE_ENTRIES and len(piece) <= _MAX_CACHE_KEY_LENGTH:
            self[piece] = packed_ids
        return packed_ids


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split each text into chunks that overlap the next chunk by `overlap` characters."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_id": doc_id,
                        "at": start,
                        "text": text[start : start + chunk_chars + overlap],
                    }
                    for doc_id, text in zip(*batch.to_pydict().values())
                    for start in range(0, len(text), chunk_chars)
                ]
            )

    return repartition_for_compute(
        texts_df.mapInArrow(split_texts, "doc_id long, at long, text string"),
        "doc_id",
        "at",
    )


def _with_boundaries(chunks_df: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Add `head` and `tail`: the pre-token boundaries in each overlap, relative to its start.

    Boundaries after whitespace are excluded because the pattern uses a lookahead there.
    """

    def find_boundaries(text: str) -> dict[str, list[int]]:
        ends = np.fromiter(
            accumulate(map(len, regex.findall(PRE_TOKEN_PATTERN, text))), np.int64
        )
        safe_ends = ends[
            (ends > _BOUNDARY_MARGIN_CHARS)
            & (ends < len(text) - _BOUNDARY_MARGIN_CHARS)
        ]
        head = safe_ends[safe_ends < overlap].tolist()
        tail = safe_ends[safe_ends > chunk_chars].tolist()
        return {
            "head": [end for end in head if not text[end - 1].isspace()],
            "tail": [end - chunk_chars for end in tail if not text[end - 1].isspace()],
        }

    def pre_tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets_type = pa.list_(pa.int32())
        for batch in slices(batches):
            boundaries = list(map(find_boundaries, batch["text"].to_pylist()))
            overlaps = pa.array(
                boundaries, pa.struct({"head": offsets_type, "tail": offsets_type})
            )
            yield batch.append_column("overlaps", overlaps)

    schema = (
        f"{chunks_df.schema.toDDL()}, overlaps struct<head:array<int>,tail:array<int>>"
    )
    return chunks_df.mapInArrow(pre_tokenise, schema).select(
        *chunks_df.columns, "overlaps.*"
    )


def _align_chunks(chunks_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Trim the chunks to disjoint segments that start and end at pre-token boundaries.

    Chunks that share no boundary, because one pre-token spans their overlap, form one segment.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("at")
    head_boundary = array_min(array_intersect("head", lag("tail").over(doc_window)))
    tail_boundary = array_min(array_intersect("tail", lead("head").over(doc_window)))
    boundaries_df = chunks_df.select(
        "doc_id",
        "at",
        "text",
        head_boundary.alias("enter"),
        tail_boundary.alias("leave"),
    )
    start = coalesce("enter", lit(0))
    end = coalesce("leave", lit(0)) + chunk_chars
    trimmed_df = boundaries_df.select(
        "doc_id",
        count("enter").over(doc_window).alias("segment"),
        struct("at", substring("text", start + 1, end - start).alias("text")).alias(
            "part"
        ),
    )
    text = array_join(sort_array(collect_list("part"))["text"], "")
    return (
        repartition_for_compute(trimmed_df, "doc_id", "segment")
        .groupBy("doc_id", "segment")
        .agg(text.alias("text"))
    )


def encode_documents(
    documents_df: DataFrame,
    ranks: dict[bytes, int],
    chunk_chars: int = 32_768,
    overlap: int = 256,
) -> DataFrame:
    """Encode each document, returning its `doc_id` and token `ids` without special tokens.

    Token IDs do not depend on the chunk size. Text that fits in one chunk is never shuffled, null
    or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Null and duplicate
    document IDs, extra columns and empty input follow the conventions in `quarterline.llm`.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    # Workers reuse broadcast values across tasks, so the pre-token cache stored here persists too.
    tokeniser_bc = documents_df.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_piece = tokeniser_bc.value.setdefault(
            "pieces", _PreTokenCache(tokeniser_bc.value["ranks"])
        ).__getitem__
        pre_tokenise = regex.compile(PRE_TOKEN_PATTERN).findall
        for batch in slices(batches):
            packed_ids = [
                b"".join(map(encode_piece, pre_tokenise(text)))
                for text in batch["text"].to_pylist()
            ]
            token_ids = Ragged.of_binary(
                pa.array(packed_ids, pa.large_binary()), np.int32
            )
            yield batch.drop_columns("text").append_column("ids", token_ids.to_list())

    texts_df = get_document_texts(documents_df).withColumn(
        "text", make_valid_utf8("text")
    )
    is_long = octet_length("text") > chunk_chars
    chunks_df = _split_into_chunks(texts_df.filter(is_long), chunk_chars, overlap)
    segments_df = _align_chunks(
        _with_boundaries(chunks_df, chunk_chars, overlap), chunk_chars
    )
    sorted_segments = sort_array(collect_list(struct("segment", "ids")))
    return (
        segments_df.mapInArrow(encode, "doc_id long, segment long, ids array<int>")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(flatten(sorted_segments["ids"]).alias("ids"))
        .unionByName(
            texts_df.filter(~is_long).mapInArrow(encode, "doc_id long, ids array<int>")
        )
    )


def decode_documents(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace each row's `ids` with `decoded`, the concatenated bytes of its tokens.

    The result is binary because a token may end mid-character. Null arrays and null token IDs
    decode to empty bytes; an out-of-vocabulary ID raises an error.
    """
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(
        {i: token for token, i in ranks.items()}
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = pa.array(
            map(vocab_bc.value.get, range(max(vocab_bc.value) + 1)), pa.binary()
        )
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in batch_by_size(lengths):
                token_ids = batch["ids"][row_slice].flatten()
                tokens = vocab.take(token_ids)
                if tokens.null_count > token_ids.null_count:
                    raise ValueError("a token id is not in the vocabulary")
                token_bytes, token_offsets = Ragged.of_binary(tokens)
                row_offsets = token_offsets[np.append(0, np.cumsum(lengths[row_slice]))]
                decoded = Ragged(token_bytes, row_offsets).to_binary()
                yield batch[row_slice].append_column("decoded", decoded).drop_columns(
                    "ids"
                )

    input_df = encoded_df.drop("decoded")
    schema_df = input_df.withColumn("decoded", lit(None).cast("binary")).drop("ids")
    return input_df.mapInArrow(decode, schema_df.schema)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and digests of both results."""
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded_df = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), ranks
    )
    token_stats_df = encoded_df.withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), " "), 256),
        }
    )
    digests_df = decode_documents(token_stats_df, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )
    # Cap the Arrow batch size: each task feeds two Python workers, and each buffers a few batches.
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    ):
        return materialise(digests_df)
