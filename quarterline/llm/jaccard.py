"""Near-duplicate detection using an exact metric-space similarity join on word-shingle sets.

The Jaccard distance satisfies the triangle inequality. A region of documents is partitioned into
Voronoi cells around a few pivots, documents in a window around each cell are replicated into it,
and each cell is joined recursively until every document has been a pivot or has no candidate pairs
left. Regions too large for one task are split with shuffles; the rest are split within their task.
See Jacox and Samet, "Metric space similarity joins" (2008).

Unrelated texts are all at distance 1 from each other, so pivots cannot separate them. The initial
regions therefore come from prefix filtering: two sets that meet the threshold must share one of
their rarest shingles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quarterline.llm.arrays import (
    Ragged,
    find_connected_components,
    find_run_starts,
    mix64,
)
from quarterline.llm.corpus import get_document_texts, read_corpus_table
from quarterline.llm.steps import (
    keeps_only_result,
    materialise,
    repartition_for_compute,
)
from quarterline.llm.tallies import (
    SHARD_BYTES,
    FingerprintStats,
    apply_with_fingerprint_stats,
    count_shards,
)
from quarterline.llm.words import hash_words
from quarterline.operators.graphs import connected_components
from quarterline.operators.joins import lookup_join
from quarterline.operators.ordering import top_n_per_group

N_PIVOTS = 16
REGION_BYTES = 4 << 20

# A region is either a self-join of all its members or a join of its left and right sides.
_BOTH, _LEFT, _RIGHT = 0, 1, 2
# Marks a result row rather than a member: a link from its doc_id to the document id in `region`.
_LINK_SIDE = 3
_MEMBER_SCHEMA = "region long, side long, doc_id long, size long, shingles binary"


def _build_shingle_sets(texts: pa.ChunkedArray, n_words: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle fingerprints of each text."""
    words = hash_words(texts)
    hashes, doc_idx = words.values, words.owners()
    remaining_words = words.offsets[1:][doc_idx] - np.arange(len(doc_idx))
    shingles = hashes.copy()
    for step in range(1, n_words):
        shingles = mix64(shingles)
        shingles[:-step] += hashes[step:] * (remaining_words[:-step] > step)
    is_start = remaining_words >= np.minimum(words.lengths, n_words)[doc_idx]
    sets = Ragged.of_lengths(shingles[is_start], words.sums(is_start))
    for index in range(len(texts)):
        sets.row(index).sort()
    distinct_idx = find_run_starts(sets.values, doc_idx[is_start])
    return Ragged(
        sets.values[distinct_idx], np.searchsorted(distinct_idx, sets.offsets)
    )


def _profile_shingle_sets(
    rows: pa.Table, tally: FingerprintStats, n_words: int, threshold: Fraction
) -> pa.Table:
    """Return each set's size and, if it can have a match, its shared shingles and its prefix.

    The prefix holds the rarest shingles. A match lacks at most `size * (1 - threshold)` of a set's
    shingles, so under a global ordering, prefixes one longer than that both contain the pair's
    first common shingle.
    """
    sets = _build_shingle_sets(rows["text"], n_words)
    doc_freqs, _ = tally.look_up(sets.values)
    min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
    n_shared = sets.sums(doc_freqs > 1)
    prefix_lengths = np.where(
        n_shared > 0, np.maximum(n_shared - min_overlap + 1, 0), 0
    )
    keep_mask = (doc_freqs > 1) & (prefix_lengths > 0)[sets.owners()]
    shared = Ragged.of_lengths(sets.values[keep_mask], sets.sums(keep_mask))
    doc_idx = shared.owners()
    sorted_by_freq = shared.values[np.lexsort((doc_freqs[keep_mask], doc_idx))]
    prefixes = sorted_by_freq[
        np.arange(len(doc_idx)) - shared.offsets[doc_idx] < prefix_lengths[doc_idx]
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "size": sets.lengths,
            "shingles": shared.to_binary(),
            "rarest": Ragged.of_lengths(
                prefixes.view(np.int64), prefix_lengths
            ).to_list(),
        }
    )


def _assign_initial_regions(shingle_sets: DataFrame) -> DataFrame:
    """Assign all documents that share a prefix shingle to the same region.

    Any label per shingle would be correct. Propagating the minimum id from shingles to documents
    and back gives most shingles of a duplicate cluster the same label, which limits replication.
    """
    postings = shingle_sets.select("doc_id", explode("rarest").alias("shingle"))
    leader = when(count("*") > 1, F.min("doc_id")).alias("leader")
    leaders = postings.groupBy("shingle").agg(leader).dropna()
    postings = materialise(lookup_join(postings, leaders, ["shingle"], ["doc_id"]))
    min_leaders = postings.groupBy("doc_id").agg(F.min("leader").alias("home"))
    # Shingles with the same leader end up in the same region, so key by leader instead of shingle.
    doc_leaders = (
        postings.select("doc_id", "leader").distinct().join(min_leaders, "doc_id")
    )
    labels = doc_leaders.groupBy("leader").agg(F.min("home").alias("region"))
    regions = lookup_join(doc_leaders, labels, ["leader"], ["doc_id"]).select(
        "doc_id", "region"
    )
    return (
        regions.distinct()
        .join(shingle_sets, "doc_id")
        .select(
            "region",
            lit(_BOTH).cast("long").alias("side"),
            "doc_id",
            "size",
            "shingles",
        )
    )


class _Members(NamedTuple):
    """The documents in one region. Shingles unique to a document count only towards `size`."""

    side: np.ndarray
    doc_id: np.ndarray
    size: np.ndarray
    shingles: Ragged

    @classmethod
    def of(cls, rows: pa.Table) -> "_Members":
        numeric_columns = (rows[name].to_numpy() for name in ("side", "doc_id", "size"))
        return cls(*numeric_columns, Ragged.of_binary(rows["shingles"], np.uint64))

    def take(self, rows: np.ndarray) -> "_Members":
        return _Members(
            *(column[rows] for column in self[:3]), self.shingles.take(rows)
        )

    def has_pairs(self) -> bool:
        return len(self.side) > 1 and (self.side[0] == _BOTH or np.ptp(self.side) > 0)

    def to_table(self, region: np.ndarray) -> pa.Table:
        columns = {**self._asdict(), "shingles": self.shingles.to_binary()}
        return pa.table({"region": np.resize(region, len(self.side)), **columns})


def _build_spanning_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce the given links to a spanning forest with at most one link row per document."""
    nodes, roots = find_connected_components(left, right)
    nodes, roots = nodes[nodes != roots], roots[nodes != roots]
    empty_sets = Ragged.of_lengths(np.empty(0, np.uint64), np.zeros_like(nodes))
    return _Members(
        np.full_like(nodes, _LINK_SIDE), nodes, empty_sets.lengths, empty_sets
    ).to_table(roots)


def _compute_overlaps(
    members: _Members, pivots: _Members
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every (member, pivot) pair."""
    pivot_shingles, inverse = np.unique(pivots.shingles.values, return_inverse=True)
    incidence = np.zeros((len(pivot_shingles) + 1, len(pivots.side)), np.uint8)
    incidence[inverse, pivots.shingles.owners()] = 1
    shingle_idx = np.searchsorted(pivot_shingles, members.shingles.values)
    shingle_idx[
        pivot_shingles.take(shingle_idx, mode="clip") != members.shingles.values
    ] = len(pivot_shingles)
    intersection = np.add.reduceat(
        incidence[shingle_idx], members.shingles.offsets[:-1], dtype=np.int32
    )
    return (
        intersection.astype(np.int64),
        members.size[:, None] + pivots.size - intersection,
    )


def _meets_similarity(
    overlaps: tuple[np.ndarray, np.ndarray], min_similarity: Fraction
) -> np.ndarray:
    intersection, union = overlaps
    return intersection * min_similarity.denominator >= union * min_similarity.numerator


def _split_region(
    members: _Members, pivots: _Members, threshold: Fraction
) -> tuple[np.ndarray, list[_Members]]:
    """Return the member-to-pivot links and subregions covering all remaining candidate pairs.

    With r = 1 - threshold, each member is assigned to the cell of its nearest pivot within
    distance r. Members of a cell are connected through the pivot and need no pairwise comparison,
    which keeps the cost linear for very large duplicate clusters. They are compared only with the
    cell's window: members within 2r of the pivot that are not yet connected to it. The last
    subregion holds the members not assigned to any cell.
    """
    overlaps = _compute_overlaps(members, pivots)
    cells = np.arange(len(pivots.side))
    is_linked = _meets_similarity(overlaps, threshold)
    pivot_adjacency = _meets_similarity(
        _compute_overlaps(pivots, pivots), threshold
    ) | (cells[:, None] == cells)
    _, pivot_components = find_connected_components(*np.nonzero(pivot_adjacency))
    is_connected = is_linked @ (pivot_components[:, None] == pivot_components)
    nearest_pivot = np.where(is_linked, overlaps[0] / overlaps[1], 0).argmax(axis=1)
    assigned_cell = np.where(
        is_linked.any(axis=1) & (members.side != _RIGHT), nearest_pivot, len(cells)
    )
    assigned_cell[np.isin(members.doc_id, pivots.doc_id)] = -1
    # For each pair of cells, only the first needs the other's members in its window.
    in_window = (
        _meets_similarity(overlaps, 2 * threshold - 1)
        & ~is_connected
        & (assigned_cell[:, None] > cells)
    )
    in_window[members.side == _LEFT] = False

    subregions = []
    for cell in cells:
        rows = np.flatnonzero(in_window[:, cell] | (assigned_cell == cell))
        side = np.where(assigned_cell[rows] == cell, _RIGHT, _LEFT)
        subregions.append(members.take(rows)._replace(side=side))
    subregions.append(members.take(np.flatnonzero(assigned_cell == len(cells))))
    member_idx, pivot_idx = np.nonzero(is_linked)
    return np.stack([members.doc_id[member_idx], pivots.doc_id[pivot_idx]]), subregions


def _join_in_task(rows: pa.Table, threshold: Fraction, n_pivots: int) -> pa.Table:
    pending = [_Members.of(rows.sort_by("doc_id"))]
    links = []
    while pending:
        members = pending.pop()
        eligible_idx = np.flatnonzero(members.side != _RIGHT)
        pivots = members.take(
            eligible_idx[np.argsort(mix64(members.doc_id[eligible_idx]))[:n_pivots]]
        )
        if len(eligible_idx) <= n_pivots:
            member_idx, pivot_idx = np.nonzero(
                _meets_similarity(_compute_overlaps(members, pivots), threshold)
            )
            new_links, subregions = (
                np.stack([members.doc_id[member_idx], pivots.doc_id[pivot_idx]]),
                [],
            )
        else:
            new_links, subregions = _split_region(members, pivots, threshold)
        links.append(new_links)
        pending.extend(region for region in subregions if region.has_pairs())
    return _build_spanning_links(*np.hstack(links))


def _split_across_tasks(
    large_regions: DataFrame, threshold: Fraction, n_pivots: int
) -> DataFrame:
    """Split oversized regions in `shares` hash buckets, replicating the pivots to each bucket."""

    def split_bucket(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        links, subregions = _split_region(
            _Members.of(rows), _Members.of(pivots.sort_by("doc_id")), threshold
        )
        parent_hash = mix64(pivots["region"].to_numpy()[:1]).view(np.int64)
        tables = (
            region.to_table(parent_hash + cell)
            for cell, region in enumerate(subregions)
        )
        return pa.concat_tables([_build_spanning_links(*links), *tables])

    sort_keys = [xxhash64("region", "doc_id"), col("doc_id")]
    pivots = top_n_per_group(
        large_regions.filter(col("side") != _RIGHT), ["region"], sort_keys, n_pivots
    )
    replicated_pivots = pivots.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    bucketed = large_regions.withColumn("share", pmod(xxhash64("doc_id"), "shares"))
    cogrouped = bucketed.groupBy("region", "share").cogroup(
        materialise(replicated_pivots).groupBy("region", "share")
    )
    return cogrouped.applyInArrow(split_bucket, _MEMBER_SCHEMA)


def _tile_regions(large_regions: DataFrame) -> DataFrame:
    """Split regions that pivots do not shrink into tiles: pairs of task-sized hash buckets."""
    bucket = pmod(xxhash64("doc_id"), "shares")
    other_bucket = col("other")
    side = col("side")
    tile_side = (
        when(side != _BOTH, side)
        .when(bucket < other_bucket, _LEFT)
        .when(bucket > other_bucket, _RIGHT)
    )
    tile = when(side == _RIGHT, array(other_bucket, bucket)).otherwise(
        array(bucket, other_bucket)
    )
    return (
        large_regions.withColumn("other", explode(sequence(lit(0), col("shares") - 1)))
        .withColumn("side", tile_side.otherwise(_BOTH))
        .withColumn("region", xxhash64("region", tile))
        .drop("other")
    )


def _partition_regions(
    members: DataFrame,
    threshold: Fraction,
    n_pivots: int,
    region_bytes: int,
    levels: int,
) -> Iterator[DataFrame]:
    """Split regions recursively, yielding the links found and the regions that fit in one task."""
    members = materialise(members)
    yield members.filter(col("side") == _LINK_SIDE)
    members = members.filter(col("side") != _LINK_SIDE)
    region_sizes = members.groupBy("region").agg(
        ceil(F.sum(col("size") + 8) * 8 / region_bytes).alias("shares"),
        bool_or(col("side") != _LEFT).alias("has_right"),
        bool_or(col("side") != _RIGHT).alias("has_left"),
        count("*").alias("n"),
    )
    region_sizes = materialise(
        region_sizes.filter("has_left AND has_right AND n > 1").select(
            "region", "shares"
        )
    )
    yield lookup_join(
        members, region_sizes.filter("shares = 1"), ["region"], ["doc_id"]
    )
    if region_sizes.filter("shares > 1").isEmpty():
        return
    large_regions = lookup_join(
        members, region_sizes.filter("shares > 1"), ["region"], ["doc_id"]
    )
    if levels:
        subregions = _split_across_tasks(large_regions, threshold, n_pivots)
        yield from _partition_regions(
            subregions, threshold, n_pivots, region_bytes, levels - 1
        )
    else:
        yield _tile_regions(large_regions)


@keeps_only_result
def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    *,
    n_pivots: int = N_PIVOTS,
    region_bytes: int = REGION_BYTES,
    shard_bytes: int = SHARD_BYTES,
    levels: int = 4,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the minimum id in its component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    threshold. Shingles are compared by 64-bit fingerprints. A text shorter than `n_words` is a
    single shingle, and a null or wordless text matches nothing. Null and duplicate ids, extra
    columns and empty tables are handled as in the rest of this package.

    The keyword-only arguments affect only the execution plan. A region that is still too large
    after `levels` splits is joined tile by tile.
    """
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = get_document_texts(documents)
    n_shards = count_shards(texts, shard_bytes)
    profile_sets = partial(
        _profile_shingle_sets, n_words=n_words, threshold=min_similarity
    )
    shingle_sets = apply_with_fingerprint_stats(
        texts.withColumn("shard", pmod(xxhash64("doc_id"), lit(n_shards))),
        n_shards,
        lambda rows: (_build_shingle_sets(rows["text"], n_words).values, None),
        profile_sets,
        "doc_id long, size long, shingles binary, rarest array<long>",
    )
    shingle_sets = materialise(shingle_sets)

    members = _assign_initial_regions(shingle_sets)
    parts = _partition_regions(members, min_similarity, n_pivots, region_bytes, levels)
    rows = reduce(DataFrame.union, (part.select(*members.columns) for part in parts))
    is_link = col("side") == _LINK_SIDE
    links = (
        repartition_for_compute(rows.filter(~is_link), "region")
        .groupBy("region")
        .applyInArrow(
            lambda region: _join_in_task(region, min_similarity, n_pivots),
            _MEMBER_SCHEMA,
        )
        .union(rows.filter(is_link))
        .select(col("doc_id").alias("high"), col("region").alias("low"))
    )
    roots = connected_components(links).withColumnRenamed("node", "doc_id")
    return shingle_sets.join(roots, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents using five-word shingles and a Jaccard threshold of 0.75."""
    return jaccard_components(read_corpus_table(spark, data_dir, "documents"))
