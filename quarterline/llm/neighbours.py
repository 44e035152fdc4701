"""Batched top-k BM25 search for many seed documents over a corpus's unused documents.

An inverted index of the seeds' terms is broadcast to every task. Each task scores its partition
against all seeds and keeps a local top-k per seed, and a shuffle merges the results. The search is
exhaustive (no terms or documents are pruned), so its cost is O(seeds * documents).

Seeds with similar vocabularies, such as those in one language, are clustered into a group with a
dense matrix of its frequent terms, most frequent first. Each document is multiplied by as many
leading rows as is cost-effective, and its remaining terms are scored from posting lists. A long
document uses the whole matrix, while a short or foreign-language one uses few rows.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quarterline.llm.arrays import (
    Ragged,
    release_memory,
    find_run_starts,
    batch_by_size,
)
from quarterline.llm.steps import session_settings

_DOCS_AT_ONCE, _SEEDS_IN_ROW = 128, 64
_WORDS_AT_ONCE = 1 << 18
_HITS_AT_ONCE = 1 << 22
_SEEDS_AT_ONCE = 256
# Clustering is worthwhile from _MANY_PAIRS seed-document pairs upward. Clusters are merged when
# the cosine similarity of their centroids exceeds _ALIKE.
_MANY_PAIRS = 1 << 24
_GROUPS = 16
_ALIKE = 0.8
_TELLING_WORDS = 128
# Each pair is (n, maximum terms per matrix). A term is frequent if over 1/n of seeds contain it.
_COMMON_IN_ALL = (24, 768)
_COMMON_IN_GROUP = (8, 1536)
# Number of dense multiply-adds that cost as much as accumulating one posting. It is about half
# this on a CPU with 128-bit SIMD; wider vectors make dense multiplication cheaper.
_PRODUCTS_PER_HIT = 128
# Allowed matrix row counts per document. A single matrix of up to _FEW_CELLS is used in full.
_HEIGHTS = np.array([0, 96, 192, 320, 512, 768, 1088, 1536])
_FEW_CELLS = 1 << 21
# Small input splits balance the load across tasks. Shuffle files are removed after each search.
_SEARCH_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2m",
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# A candidate is packed into one sort key: inverted score bits, then forward distance from the seed.
_NO_CANDIDATE = np.iinfo(np.uint64).max


def _cluster_texts(words: Ragged) -> np.ndarray:
    """Cluster texts by k-means on a sample of frequent terms. This only affects performance."""
    sample_idx = np.flatnonzero(words.values.astype(np.uint8) < 64)
    term_ids, vocabulary = pd.factorize(words.values[sample_idx])
    feature_idx = _build_rank_lookup(
        _most_frequent_words(term_ids, vocabulary, 0, _TELLING_WORDS), len(vocabulary)
    )[term_ids]
    text_idx = np.searchsorted(words.offsets, sample_idx[feature_idx >= 0], "right") - 1
    features = np.zeros((len(words.lengths), _TELLING_WORDS), np.float32)
    features[text_idx, feature_idx[feature_idx >= 0]] = 1
    centroids = features[
        np.linspace(0, len(features), _GROUPS, endpoint=False, dtype=int)
    ]
    for _ in range(6):
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(1)
        merged_ids = (centroids @ centroids.T > _ALIKE).argmax(axis=1)
        cluster_ids = merged_ids[(features @ centroids.T).argmax(axis=1)]
        centroids = (cluster_ids == np.arange(_GROUPS)[:, None]) @ features
    return cluster_ids


def _most_frequent_words(
    term_ids: np.ndarray, vocabulary: np.ndarray, threshold: int, max_terms: int
) -> np.ndarray:
    """Return up to `max_terms` term ids with counts above `threshold`, most frequent first."""
    counts = np.bincount(term_ids)
    frequent_ids = np.flatnonzero(counts > threshold)
    return frequent_ids[
        np.lexsort([vocabulary[frequent_ids], -counts[frequent_ids]])[:max_terms]
    ]


def _build_rank_lookup(selected_ids: np.ndarray, n_ids: int) -> np.ndarray:
    """Map each id to its position in `selected_ids`, or -1 if it is absent."""
    ranks = np.full(n_ids, -1, np.int16)
    ranks[selected_ids] = np.arange(len(selected_ids))
    return ranks


def _build_posting_lists(
    list_ids: np.ndarray, seed: np.ndarray, n_lists: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the posting lists of seeds and their lengths. Overwrites `list_ids`.

    The lists are stored as binary values, which Arrow copies efficiently.
    """
    list_lengths = np.bincount(list_ids, minlength=n_lists).astype(seed.dtype)
    list_ids <<= 32
    list_ids |= seed
    list_ids.sort()
    return (
        Ragged.of_lengths(list_ids.astype(seed.dtype), list_lengths).to_binary(),
        list_lengths,
    )


class _SeedGroup(NamedTuple):
    """A contiguous range of seeds. Each frequent term has a row in `holds` and a posting list."""

    seeds: slice
    row_of: np.ndarray
    holds: np.ndarray
    first_list: int

    def heights(
        self,
        row_idx: np.ndarray,
        doc_idx: np.ndarray,
        list_lengths: np.ndarray,
        n_docs: int,
    ) -> np.ndarray:
        """Return each document's cheapest number of matrix rows to use instead of posting lists."""
        cutoffs = np.append(_HEIGHTS[_HEIGHTS < len(self.holds)], len(self.holds))
        buckets = np.arange(1, len(cutoffs)).repeat(np.diff(cutoffs))[row_idx]
        posting_counts = np.bincount(
            doc_idx * len(cutoffs) + buckets, list_lengths, n_docs * len(cutoffs)
        )
        saved_cost = (
            posting_counts.reshape(n_docs, -1).cumsum(axis=1) * _PRODUCTS_PER_HIT
        )
        return cutoffs[(saved_cost - cutoffs * self.holds.shape[1]).argmax(axis=1)]


class _Queries(NamedTuple):
    """Inverted index from terms to seeds, plus a dense matrix of each group's frequent terms.

    The posting list at a term's own id contains its seeds from all groups where the term is rare.
    `common_of` indexes the terms that are frequent in any group. `askers` stores the posting
    lists, using the same dtype as their lengths in `n_askers`.
    """

    vocabulary: pd.Index
    askers: pa.Array
    n_askers: np.ndarray
    common_of: np.ndarray
    groups: list[_SeedGroup]

    @classmethod
    def of(cls, words: Ragged, group_starts: Sequence[int] = (0,)) -> "_Queries":
        n_seeds = len(words.lengths)
        seed_idx = np.arange(n_seeds, dtype=np.min_scalar_type(n_seeds)).repeat(
            words.lengths
        )
        list_ids, vocabulary = pd.factorize(words.values)
        bounds = list(pairwise([*group_starts, n_seeds]))
        split_points = words.offsets[[*group_starts]][1:]
        postings = list(
            zip(np.split(list_ids, split_points), np.split(seed_idx, split_points))
        )
        threshold_divisor, max_terms = (
            _COMMON_IN_GROUP if len(bounds) > 1 else _COMMON_IN_ALL
        )
        frequent_by_group = [
            _most_frequent_words(
                term_ids, vocabulary, (stop - start) // threshold_divisor, max_terms
            )
            for (start, stop), (term_ids, _) in zip(bounds, postings)
        ]
        all_frequent_ids = np.unique(np.concatenate(frequent_by_group))
        groups = []
        n_lists = len(vocabulary)
        for (start, stop), (term_ids, group_seeds), frequent_ids in zip(
            bounds, postings, frequent_by_group
        ):
            term_to_row = _build_rank_lookup(frequent_ids, len(vocabulary))
            row_idx = term_to_row[term_ids]
            term_matrix = np.zeros((len(frequent_ids), stop - start), bool)
            posting_idx = np.flatnonzero(row_idx >= 0)
            term_matrix[row_idx[posting_idx], group_seeds[posting_idx] - start] = True
            groups.append(
                _SeedGroup(
                    slice(start, stop),
                    term_to_row[all_frequent_ids],
                    term_matrix,
                    n_lists,
                )
            )
            term_ids[posting_idx] = row_idx[posting_idx].astype(np.intp) + n_lists
            n_lists += len(frequent_ids)
        lists_and_lengths = _build_posting_lists(list_ids, seed_idx, n_lists)
        return cls(
            pd.Index(vocabulary),
            *lists_and_lengths,
            _build_rank_lookup(all_frequent_ids, len(vocabulary)),
            groups
        )

    def in_floats(self) -> "_Queries":
        """Cast the matrices to float32. They are broadcast as booleans and cast once per task."""
        groups = [
            group._replace(holds=group.holds.astype(np.float32))
            for group in self.groups
        ]
        return self._replace(groups=groups)

    def scores(self, words: Ragged, weights: np.ndarray) -> np.ndarray:
        """Return a document-by-seed score matrix, using each seed's distinct terms as its query.

        A document's matrix row cutoff depends only on its own terms, so duplicate texts sum
        their weights in the same order.
        """
        term_ids = self.vocabulary.get_indexer(words.values)
        n_docs = len(words.lengths)
        matched_idx = np.flatnonzero(term_ids >= 0)
        term_ids = term_ids[matched_idx]
        doc_idx = words.owners()[matched_idx]
        weights = weights[matched_idx]
        frequent_idx = np.flatnonzero(self.common_of[term_ids] >= 0)
        frequent_ranks = self.common_of[term_ids[frequent_idx]].astype(np.intp)
        scores = np.zeros((n_docs, self.groups[-1].seeds.stop), np.float32)
        list_lengths = self.n_askers[term_ids]
        rare_idx = np.flatnonzero(list_lengths)
        sparse_terms = [
            (
                term_ids[rare_idx],
                list_lengths[rare_idx],
                doc_idx[rare_idx],
                weights[rare_idx],
            )
        ]
        for group in self.groups:
            in_group_idx = np.flatnonzero(group.row_of[frequent_ranks] >= 0)
            row_idx = group.row_of[frequent_ranks[in_group_idx]].astype(np.intp)
            posting_idx = frequent_idx[in_group_idx]
            list_ids = group.first_list + row_idx
            group_docs = doc_idx[posting_idx]
            group_weights = weights[posting_idx]
            list_lengths = self.n_askers[list_ids]
            cutoffs = np.full(n_docs, len(group.holds))
            if len(self.groups) > 1 or group.holds.size > _FEW_CELLS:
                cutoffs = group.heights(row_idx, group_docs, list_lengths, n_docs)
            # The extra last column absorbs the weights for rows beyond every document's cutoff.
            dense_weights = np.zeros((n_docs, cutoffs.max() + 1), np.float32)
            dense_weights[group_docs, row_idx.clip(max=cutoffs.max())] = group_weights
            for cutoff in np.unique(cutoffs[cutoffs > 0]):
                batch_docs = np.flatnonzero(cutoffs == cutoff)
                # A single row would be multiplied as a vector and round differently from its
                # duplicates, so repeat it.
                batch_docs = (
                    batch_docs.repeat(2) if len(batch_docs) == 1 else batch_docs
                )
                scores[batch_docs, group.seeds] = (
                    dense_weights[batch_docs, :cutoff] @ group.holds[:cutoff]
                )
            sparse_idx = np.flatnonzero(row_idx >= cutoffs[group_docs])
            sparse_terms.append(
                (
                    list_ids[sparse_idx],
                    list_lengths[sparse_idx],
                    group_docs[sparse_idx],
                    group_weights[sparse_idx],
                )
            )
        self._add_lists(scores, *map(np.concatenate, zip(*sparse_terms)))
        return scores

    def _add_lists(
        self,
        scores: np.ndarray,
        list_ids: np.ndarray,
        list_lengths: np.ndarray,
        doc_idx: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each weight to the scores of its posting list's seeds, one document at a time."""
        order = np.argsort(doc_idx, kind="stable")
        list_ids = list_ids[order]
        list_lengths = list_lengths[order]
        doc_idx = doc_idx[order]
        weights = weights[order]
        for chunk in batch_by_size(list_lengths, _HITS_AT_ONCE):
            seeds, offsets = Ragged.of_binary(
                self.askers.take(list_ids[chunk]), self.n_askers.dtype
            )
            counts = np.diff(offsets)
            chunk_docs = doc_idx[chunk]
            chunk_weights = weights[chunk]
            for start, stop in pairwise(
                [*find_run_starts(chunk_docs).tolist(), len(chunk_docs)]
            ):
                seed_idx = seeds[offsets[start] : offsets[stop]].astype(np.intp)
                increments = chunk_weights[start:stop].repeat(counts[start:stop])
                np.add.at(scores[chunk_docs[start]], seed_idx, increments)


def _decode_scores(keys: np.ndarray) -> np.ndarray:
    return (~keys >> 32).astype(np.uint32).view(np.float32)


class _TopKBuffer:
    """Running top-k candidates per seed. Candidates are appended, then trimmed when a row fills."""

    def __init__(self, seeds: np.ndarray, depth: int):
        self._seeds, self._depth = seeds, depth
        self._keys = np.full(
            (len(seeds), depth + 2 * _DOCS_AT_ONCE), _NO_CANDIDATE, np.uint64
        )
        self._filled = np.zeros(len(seeds), int)
        self._floor = np.zeros(len(seeds), np.float32)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        self._trim(np.flatnonzero(self._filled + len(docs) > self._keys.shape[1]))
        for start in range(0, len(self._seeds), 2 * _SEEDS_AT_ONCE):
            seed_slice = slice(start, start + 2 * _SEEDS_AT_ONCE)
            self._append(seed_slice, docs, scores[:, seed_slice])

    def _append(self, seed_slice: slice, docs: np.ndarray, scores: np.ndarray) -> None:
        """For each seed in `seed_slice`, append the documents that meet its score threshold."""
        meets_threshold = scores >= self._floor[seed_slice]
        candidate_rows = np.flatnonzero(meets_threshold.any(axis=1))
        if not len(candidate_rows):
            return
        flat_idx = np.flatnonzero(meets_threshold[candidate_rows].T)
        seed_idx = flat_idx // len(candidate_rows)
        row_idx = candidate_rows[flat_idx - seed_idx * len(candidate_rows)]
        n_new = np.bincount(seed_idx, minlength=scores.shape[1])
        keys = (~scores[row_idx, seed_idx].view(np.uint32)).astype(np.uint64) << 32
        keys |= (docs[row_idx] - self._seeds[seed_slice][seed_idx]).astype(np.uint32)
        self._filled[seed_slice] += n_new
        write_offsets = (
            np.arange(len(n_new)) * self._keys.shape[1]
            + self._filled[seed_slice]
            - np.cumsum(n_new)
        )
        self._keys[seed_slice].ravel()[
            write_offsets[seed_idx] + np.arange(len(keys))
        ] = keys

    def _trim(self, full_rows: np.ndarray) -> None:
        for start in range(0, len(full_rows), _SEEDS_AT_ONCE):
            rows = full_rows[start : start + _SEEDS_AT_ONCE]
            keys = self._keys[rows]
            keys.partition(self._depth - 1, axis=1)
            self._keys[rows], self._filled[rows] = keys, self._depth
            self._floor[rows] = _decode_scores(keys[:, self._depth - 1])

    def trimmed(self) -> np.ndarray:
        """Return one row of top-k keys per seed, or no rows if no documents were added."""
        self._trim(np.flatnonzero(self._filled > self._depth))
        return self._keys[: None if self._filled.any() else 0, : self._depth]


def _batch_longest_first(
    rows: np.ndarray, n_words: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield batches limited by row and term count, longest documents first.

    Long documents tend to score high, which raises the top-k thresholds early.
    """
    order = np.argsort(-n_words, kind="stable")
    sizes = n_words[order].clip(_WORDS_AT_ONCE // batch_size)
    return (rows[order[chunk]] for chunk in batch_by_size(sizes, _WORDS_AT_ONCE))


def select_rows_by_position(index: DataFrame, places: np.ndarray) -> DataFrame:
    """Select the index rows at `places`, using a broadcast semi-join to avoid a shuffle."""
    positions_df = index.sparkSession.createDataFrame(pa.table({"place": places}))
    return index.join(broadcast(positions_df), "place", "left_semi")


def _build_seed_queries(
    index: DataFrame, places: np.ndarray, use_clustering: bool
) -> tuple[np.ndarray, _Queries]:
    """Return the permutation that sorts the seeds at `places` by group, and the sorted queries."""
    seed_table = (
        select_rows_by_position(index, places)
        .select("place", "words")
        .toArrow()
        .sort_by("place")
    )
    rows = np.searchsorted(seed_table["place"].to_numpy(), places)
    cluster_ids = np.zeros(len(places), int)
    if use_clustering:
        cluster_ids = _cluster_texts(Ragged.of_binary(seed_table["words"], np.uint64))[
            rows
        ]
    order = np.argsort(cluster_ids, kind="stable")
    words = Ragged.of_binary(seed_table["words"].take(rows[order]), np.uint64)
    del seed_table
    release_memory()
    return order, _Queries.of(words, find_run_starts(cluster_ids[order]))


def best_neighbours(
    index: DataFrame,
    places: np.ndarray,
    unused: np.ndarray,
    seeds: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `depth` unused documents and their scores, one row per seed, best first.

    `index` contains each document's `place`, `words` and `weights`. Documents are identified by
    their position in the sorted `places`, and at least `depth` must be unused. Ties go to the
    nearest document after the seed, so duplicate texts do not compete for the same neighbours.
    """
    spark = index.sparkSession
    partition_settings = {
        "spark.sql.files.maxPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    with session_settings(spark, partition_settings):
        order, seed_queries = _build_seed_queries(
            index, places[seeds], len(seeds) * unused.sum() >= _MANY_PAIRS
        )
    broadcast_state = spark.sparkContext.broadcast((seed_queries, places, unused))
    sorted_seeds = seeds[order]
    del seed_queries
    release_memory()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, positions, is_unused = broadcast_state.value
        queries = queries.in_floats()
        top_k = _TopKBuffer(sorted_seeds, depth)
        # Documents are spread across groups, and matrix multiplication needs many rows to be fast.
        batch_size = _DOCS_AT_ONCE * min(len(queries.groups), 4)
        release_memory()
        for batch in batches:
            docs = np.searchsorted(positions, batch["place"].to_numpy())
            unused_rows = np.flatnonzero(is_unused[docs])
            n_words = pc.binary_length(batch["words"]).to_numpy()[unused_rows] // 8
            for rows in _batch_longest_first(unused_rows, n_words, batch_size):
                words = Ragged.of_binary(batch["words"].take(rows), np.uint64)
                weights = Ragged.of_binary(
                    batch["weights"].take(rows), np.float32
                ).values
                scores = queries.scores(words, weights)
                for chunk_start in range(0, len(rows), _DOCS_AT_ONCE):
                    chunk = slice(chunk_start, chunk_start + _DOCS_AT_ONCE)
                    top_k.add(docs[rows[chunk]], scores[chunk])
        keys = top_k.trimmed()
        for start in range(0, len(keys), _SEEDS_IN_ROW):
            packed = keys[start : start + _SEEDS_IN_ROW].tobytes()
            yield pa.record_batch({"start": [start], "keys": [packed]})

    def merge_top_k(rows: pa.Table) -> pa.Table:
        partial_results = Ragged.of_binary(rows["keys"], np.uint64).values.reshape(
            len(rows), -1, depth
        )
        keys = np.sort(np.hstack(list(partial_results)))[:, :depth]
        return pa.table({"start": rows["start"][:1], "keys": [keys.tobytes()]})

    schema = "start long, keys binary"
    try:
        with session_settings(spark, _SEARCH_SETTINGS | partition_settings):
            merged = (
                index.select("place", "words", "weights")
                .mapInArrow(search_partition, schema)
                .groupBy("start")
                .applyInArrow(merge_top_k, schema)
                .toArrow()
            )
    finally:
        broadcast_state.destroy()
        release_memory()
    keys = Ragged.of_binary(merged.sort_by("start")["keys"], np.uint64).values.reshape(
        -1, depth
    )
    keys = keys[np.argsort(order)]
    return keys.astype(np.uint32) + seeds.astype(np.uint32)[:, None], _decode_scores(
        keys
    )
