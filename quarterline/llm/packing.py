"""Pack lexically related documents into the same training sequences.

A seed document queries the whole corpus with all of its terms, and the unused documents with the
highest BM25 scores fill its window. The neighbour that overflows the window is split, and its
remainder seeds a later window. Once the unused documents cannot fill a window, pending remainders
count as unused too, so only the final sequence has any padding.

Seeds are searched in batches and then packed sequentially. A seed whose candidates were consumed
by other seeds is retried, so each neighbour is the best one unused when its window was filled.
Packing runs on the driver, which stores only a few numbers per document and per piece.

The index is built in shards, ordered by topic: the MinHash of a document's terms. This order is
only used to break ties. Each text is tokenised once, and its pieces are sliced from the stored
token ids.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quarterline.llm.arrays import Ragged, gather_slices, find_run_starts, mix64, slices
from quarterline.llm.corpus import (
    get_document_texts,
    read_corpus_table,
    resolve_tokenizer_path,
)
from quarterline.llm.neighbours import best_neighbours, select_rows_by_position
from quarterline.llm.steps import (
    keep,
    session_settings,
    materialise,
    repartition_for_compute,
    temporary_steps,
)
from quarterline.llm.tallies import (
    SHARD_BYTES,
    FingerprintStats,
    apply_with_fingerprint_stats,
    estimate_row_bytes,
)
from quarterline.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from quarterline.llm.words import hash_words

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
_N_TOPICS = 1 << 16
# A posting's sort key reserves _DOC_BITS for the document, which is ample for the largest shard.
_DOC_BITS, _LARGEST_SHARD = 20, 128 << 20
_INDEX_SCHEMA = "place long, doc_id long, n_words long, words binary, weights binary"
# Index rows are wide, and fingerprints repeat too far apart for the default codec to compress.
# Small row groups limit stragglers, since a row group is the smallest unit a search task can read.
_INDEX_SETTINGS = {
    "parquet.block.row.count.limit": "1024",
    "parquet.page.size": str(4 << 20),
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Deserialise large piece lists on executors instead of embedding them in the query plan.
    "spark.sql.execution.arrow.localRelationThreshold": "1m",
}
# A corpus this small may be read by a single task, so it is repartitioned before tokenisation.
_SMALL_CORPUS_BYTES = 128 << 20
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "score double, ids binary"
)
_PLANNED_PIECE_DTYPE = np.dtype(
    [("doc", "i8"), ("start", "i8"), ("length", "i8"), ("score", "f4")]
)
# Memory limits for a single search. Seeds that do not fit are deferred to the next one.
_SEEDS = 1 << 13
_QUERY_WORDS = 1 << 22
_CANDIDATES = 1 << 21
# Fetch at least _DEPTH candidates per seed. Pools of up to _FEW documents are ranked in full.
_DEPTH, _FEW = 256, 1024
# Compact the index once it would shrink to this fraction and drop at least this many postings.
_SHRUNK_SHARE, _LEAST_SPARED = 0.4, 1 << 21

_NeighbourSearchFn = Callable[
    [np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]
]


class _Packer:
    """Assigns pieces to sequences, given document lengths and a neighbour search function."""

    def __init__(
        self,
        lengths: np.ndarray,
        n_words: np.ndarray,
        window: int,
        search: _NeighbourSearchFn,
    ):
        self._lengths = lengths
        self._n_words = n_words
        self._window = window
        self._search = search
        self._left = lengths.copy()
        self._unused = np.ones(len(lengths), bool)
        self._n_left = lengths.sum()

    def unfinished(self) -> np.ndarray:
        """Return a mask of documents with tokens left. Only these can be seeds or neighbours."""
        return self._left > 0

    def pieces(self) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document, start, length, score) for each piece, in sequence order."""
        while self._left.any():
            self._unused = self.unfinished()
            n_seeds = min(max(self._unused.sum() // 32, _FEW // 4), _SEEDS)
            min_depth = _DEPTH
            while True:
                previous_remaining = self._n_left
                yield from self._serve(*self._next_seeds(n_seeds, min_depth))
                if self._left[self._unused].sum() < self._window:
                    break
                if self._n_left == previous_remaining:
                    min_depth *= 2

    def _next_seeds(self, n_seeds: int, min_depth: int) -> tuple[np.ndarray, int]:
        """Return the next seeds (remainders first, then unused documents) and the search depth."""
        pool = np.flatnonzero(self._unused)
        remainders = np.flatnonzero(~self._unused & (self._left > 0))
        if len(pool) <= _FEW:
            seeds = np.append(remainders[: len(pool)], pool)
            depth = len(pool)
        else:
            n_new_seeds = np.clip(n_seeds - len(remainders), 0, len(pool))
            new_seeds = pool[
                np.linspace(0, len(pool), n_new_seeds, endpoint=False, dtype=int)
            ]
            seeds = np.append(remainders[:n_seeds], new_seeds)
            docs_per_window = math.ceil(self._window / self._left[pool].mean())
            depth = min(max(min_depth, 8 * docs_per_window), len(pool))
        max_seeds = np.searchsorted(np.cumsum(self._n_words[seeds]), _QUERY_WORDS)
        return seeds[: max(1, min(max_seeds, _CANDIDATES // depth))], depth

    def _serve(
        self, seeds: np.ndarray, depth: int
    ) -> Iterator[tuple[int, int, int, float]]:
        """Fill each seed's window, continuing with the split document if it is also in `seeds`."""
        candidates_by_seed = dict(
            zip(seeds.tolist(), zip(*self._search(self._unused, seeds, depth)))
        )
        for seed in seeds.tolist():
            while seed in candidates_by_seed and self._left[seed]:
                members = self._members(seed, *candidates_by_seed.pop(seed))
                yield from self._place(members)
                seed = members[-1][0] if members else None

    def _place(
        self, members: list[tuple[int, float]]
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield pieces for one shared window and any that its first or last member fills alone."""
        capacity = self._window
        for doc, score in members:
            self._unused[doc] = False
            if capacity < self._window:
                length = min(capacity, self._left[doc])
                yield self._cut(doc, length, score)
                capacity -= length
            while self._left[doc] >= self._window:
                yield self._cut(doc, self._window)
            if capacity == self._window and self._left[doc]:
                capacity -= self._left[doc]
                yield self._cut(doc, self._left[doc])

    def _members(
        self, seed: int, docs: np.ndarray, scores: np.ndarray
    ) -> list[tuple[int, float]]:
        """Return the seed and the neighbours that fill its last window, or [] if too few remain."""
        capacity = -self._left[seed] % self._window
        is_available = self._unused[docs] & (docs != seed)
        docs = docs[is_available]
        scores = scores[is_available]
        cumulative_tokens = np.append(0, np.cumsum(self._left[docs]))
        if (
            cumulative_tokens[-1] < capacity
            and self._left[seed] + cumulative_tokens[-1] < self._n_left
        ):
            return []
        n_selected = np.searchsorted(cumulative_tokens, capacity)
        return [
            (seed, math.nan),
            *zip(docs[:n_selected].tolist(), scores[:n_selected].tolist()),
        ]

    def _cut(
        self, doc: int, length: int, score: float = math.nan
    ) -> tuple[int, int, int, float]:
        start = self._lengths[doc] - self._left[doc]
        self._left[doc] -= length
        self._n_left -= length
        return doc, start, length, score


def _with_topics(texts: DataFrame, columns: list[str]) -> DataFrame:
    """Select `columns` and add a MinHash `topic` bucket. Texts with no words get topic 0."""

    def add_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = hash_words(batch["text"])
            topic = np.zeros(len(batch), np.int64)
            non_empty_idx = np.flatnonzero(words.lengths)
            topic[non_empty_idx] = (
                np.minimum.reduceat(words.values, words.offsets[non_empty_idx])
                % _N_TOPICS
            )
            yield batch.select(columns).append_column("topic", pa.array(topic))

    return texts.mapInArrow(
        add_topic, f"{texts.select(columns).schema.toDDL()}, topic long"
    )


def _build_postings(
    texts: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's term fingerprint, document and term frequency, grouped by term."""
    words = hash_words(texts)
    keys = words.values << _DOC_BITS | words.owners().view(np.uint64)
    keys, term_freq = np.unique(keys, return_counts=True)
    return (
        mix64(keys >> _DOC_BITS),
        keys.view(np.int64) & (1 << _DOC_BITS) - 1,
        term_freq,
    )


def _get_posting_fingerprints(rows: pa.Table) -> tuple[np.ndarray, None]:
    return _build_postings(rows["text"])[0], None


def _index_shard(
    rows: pa.Table, tally: FingerprintStats, n_docs: int, mean_bytes: float
) -> pa.Table:
    rows = rows.sort_by([("topic", "ascending"), ("doc_id", "ascending")])
    fingerprints, doc_idx, term_freq = _build_postings(rows["text"])
    term_starts = find_run_starts(fingerprints)
    term_ids = Ragged(doc_idx, np.append(term_starts, len(doc_idx))).owners()
    doc_freq = np.minimum(tally.look_up(fingerprints[term_starts])[0], n_docs)
    idf = np.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (1 - B + B * Ragged.of_binary(rows["text"]).lengths / mean_bytes)
    weights = idf[term_ids] * term_freq * (K1 + 1) / (term_freq + length_norm[doc_idx])
    # Drop terms that occur in only one document, as they cannot contribute to another's score.
    shared_idx = np.flatnonzero(doc_freq[term_ids] > 1)
    order = shared_idx[
        np.argsort(
            doc_idx[shared_idx].astype(np.min_scalar_type(len(rows))), kind="stable"
        )
    ]
    words = Ragged.of_lengths(
        fingerprints[order], np.bincount(doc_idx[shared_idx], minlength=len(rows))
    )
    return pa.table(
        {
            "place": rows["shard"][0].as_py() << 32 | np.arange(len(rows)),
            "doc_id": rows["doc_id"],
            "n_words": words.lengths,
            "words": words.to_binary(),
            "weights": Ragged(
                weights[order].astype(np.float32), words.offsets
            ).to_binary(),
        }
    )


def _build_bm25_index(texts: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return each document's terms with corpus-wide BM25 weights, and the number of shards."""
    size_columns = {
        "weight": estimate_row_bytes(),
        "bytes": octet_length("text"),
        "docs": lit(1),
    }
    topic_stats_df = materialise(
        _with_topics(texts.withColumns(size_columns), list(size_columns))
        .groupBy("topic")
        .agg(*(F.sum(name).alias(name) for name in size_columns))
    )
    totals = topic_stats_df.agg(F.sum("weight"), F.sum("bytes"), F.sum("docs")).first()
    estimated_bytes, text_bytes, n_docs = (total or 1 for total in totals)

    # Range-partition by cumulative topic size, so that a large topic spans multiple shards.
    topic_offset = F.sum("weight").over(Window.orderBy("topic")) - col("weight")
    topic_offsets_df = broadcast(
        topic_stats_df.select("topic", "weight", topic_offset.alias("before"))
    )
    doc_offset = col("before") + pmod(xxhash64("doc_id"), "weight")
    sharded_df = (
        _with_topics(texts, texts.columns)
        .join(topic_offsets_df, "topic", "left")
        .select(
            "doc_id", "text", "topic", floor(doc_offset / shard_bytes).alias("shard")
        )
    )
    n_shards = math.ceil(estimated_bytes / shard_bytes)
    index_shard = partial(_index_shard, n_docs=n_docs, mean_bytes=text_bytes / n_docs)
    return (
        materialise(
            apply_with_fingerprint_stats(
                sharded_df,
                n_shards,
                _get_posting_fingerprints,
                index_shard,
                _INDEX_SCHEMA,
            )
        ),
        n_shards,
    )


class _CompactingIndex:
    """An index that periodically drops fully packed documents so that searches scan less data."""

    def __init__(self, rows: DataFrame, places: np.ndarray, n_words: np.ndarray):
        self._rows = rows
        self._places = places
        self._n_words = n_words
        self._n_stored = n_words.sum()

    def holding(self, is_required: np.ndarray) -> DataFrame:
        """Return rows for at least the required documents. Others may be dropped permanently."""
        n_required = self._n_words[is_required].sum()
        if n_required <= min(
            self._n_stored * _SHRUNK_SHARE, self._n_stored - _LEAST_SPARED
        ):
            retained_df = select_rows_by_position(self._rows, self._places[is_required])
            self._rows, self._n_stored = (
                materialise(retained_df.select("place", "words", "weights")),
                n_required,
            )
        return self._rows


def _encode_texts(
    texts: DataFrame, encoder: TextEncoder, id_type: np.dtype
) -> DataFrame:
    """Tokenise each document into `ids` of dtype `id_type`, with the count in `doc_tokens`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encoder.encode(batch["text"])
            downcast_ids = Ragged(ids.values.astype(id_type), ids.offsets).to_binary()
            columns = {
                "doc_id": batch["doc_id"],
                "doc_tokens": ids.lengths,
                "ids": downcast_ids,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(encode, "doc_id long, doc_tokens long, ids binary")


def _plan_pieces(
    index: DataFrame, n_shards: int, encoded_df: DataFrame, window: int
) -> DataFrame:
    """Return the packing plan: one row per piece, without token ids."""
    doc_sizes_df = index.join(encoded_df, "doc_id").select(
        "place", "doc_id", "doc_tokens", "n_words"
    )
    positions, doc_ids, lengths, n_words = map(
        np.asarray, doc_sizes_df.toArrow().sort_by("place").columns
    )
    compacting_index = _CompactingIndex(index, positions, n_words)

    def search(
        unused: np.ndarray, seeds: np.ndarray, depth: int
    ) -> tuple[np.ndarray, ...]:
        index_df = compacting_index.holding(packer.unfinished())
        return best_neighbours(index_df, positions, unused, seeds, depth)

    packer = _Packer(lengths, n_words, window, search)
    pieces = np.fromiter(packer.pieces(), _PLANNED_PIECE_DTYPE)
    sequence, offset = np.divmod(np.cumsum(pieces["length"]) - pieces["length"], window)
    shard, sequence = np.divmod(sequence, sequence.max(initial=0) // n_shards + 1)
    plan_columns = {
        "doc_id": doc_ids[pieces["doc"]],
        "start": pieces["start"],
        "length": pieces["length"],
        "doc_tokens": lengths[pieces["doc"]],
        "sequence_id": shard << 32 | sequence,
        "offset": offset,
        "score": pa.array(
            pieces["score"].astype(float), mask=np.isnan(pieces["score"])
        ),
    }
    return index.sparkSession.createDataFrame(pa.table(plan_columns))


def _slice_token_ids(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ids"):
        ids, pieces = Ragged.of_binary(batch["ids"], id_type), batch["pieces"].flatten()
        ids = ids._replace(values=ids.values.astype(TOKEN_ID_DTYPE))
        doc_idx = np.repeat(
            np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy()
        )
        start, length = (pieces.field(name).to_numpy() for name in ("start", "length"))
        yield (
            pa.RecordBatch.from_struct_array(pieces)
            .add_column(0, "doc_id", batch["doc_id"].take(doc_idx))
            .append_column(
                "ids",
                gather_slices(
                    ids.values, ids.offsets[doc_idx] + start, length
                ).to_binary(),
            )
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    end_id: int = 1,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack every document's token ids, followed by `end_id`, into sequences of `window` tokens.

    Each output row is a piece: `length` tokens from `start` in a document of `doc_tokens` tokens,
    placed at `offset` in sequence `sequence_id`. Sequence ids are unique but not consecutive.
    `ids` stores the tokens as little-endian 32-bit integers. `score` is the piece's BM25 score
    against its sequence's seed, or null for the seed itself. Ties go to the next document after
    the seed in index order. The high 32 bits of `sequence_id` partition the sequences into as
    many shards as the index has.

    A null or empty text produces only `end_id`, and a long text spans as many windows as it needs.
    Null and duplicate ids, extra columns and empty tables follow the package-wide conventions.
    """
    if window < 1 or not 0 < shard_bytes <= _LARGEST_SHARD:
        raise ValueError(
            f"a window must hold a token, and a shard up to {_LARGEST_SHARD} bytes"
        )
    texts = get_document_texts(documents)
    encoder = TextEncoder(documents.sparkSession, tokenizer_path, end_id)
    id_type = np.min_scalar_type(encoder.largest_id)
    with temporary_steps(), session_settings(documents.sparkSession, _INDEX_SETTINGS):
        index, n_shards = _build_bm25_index(texts, shard_bytes)
        if n_shards * shard_bytes <= _SMALL_CORPUS_BYTES:
            texts = repartition_for_compute(texts, "doc_id")
        # Write token ids after indexing so they never share disk with the index's shuffle files.
        encoded_df = keep(_encode_texts(texts, encoder, id_type))
        plan_df = keep(_plan_pieces(index, n_shards, encoded_df, window))
    pieces = collect_list(struct(*plan_df.columns[1:])).alias("pieces")
    doc_pieces_df = plan_df.groupBy("doc_id").agg(pieces).hint("shuffle_hash")
    slice_ids = partial(_slice_token_ids, id_type=id_type)
    return encoded_df.join(doc_pieces_df, "doc_id").mapInArrow(slice_ids, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = array_join(col("pieces.ids").cast("array<string>"), "").cast("binary")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            ids.alias("ids"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece with a checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        documents, resolve_tokenizer_path("byte_bpe_50k.json")
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )
