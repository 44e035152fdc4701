"""Exact substring deduplication: remove every repeated passage from a corpus using suffix arrays.

A *window* is the `min_bytes` bytes starting at some offset in a text. It is repeated if its suffix
shares that prefix with an adjacent suffix in sorted order. A single corpus-wide suffix array would
shuffle hundreds of bytes per input byte, so suffixes are first partitioned into independent arrays:

1. Each window selects a *seed*, a long substring chosen only from its own content. Equal windows
   have equal seeds, so a window whose seed is unique in the corpus cannot be repeated.
2. The remaining windows are keyed by `home`, the location of their seed's first occurrence.
   Consecutive windows usually share a home and are shuffled as one passage. Identical passages
   are deduplicated.
3. The passages for a group of homes are concatenated into a string. Its suffixes are sorted with
   the difference-cover algorithm, in one task if they fit and distributed otherwise, and adjacent
   prefixes are compared.

Text quoted by thousands of documents skews its homes, because each copy has different surrounding
bytes. These passages get a second pass with the whole window as the seed, which trims the
surrounding bytes so that the quotations become identical and are deduplicated.

Hashes only determine partitioning. Window equality is decided by comparing bytes.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from quarterline.llm.arrays import (
    Ragged,
    gather_slices,
    sliding_byte_view,
    find_run_starts,
    mix64,
)
from quarterline.llm.corpus import (
    get_document_texts,
    deduplicate_by_id,
    read_corpus_table,
)
from quarterline.llm.steps import (
    keeps_only_result,
    materialise,
    repartition_for_compute,
)
from quarterline.llm.suffix_array import (
    MAX_SYMBOLS_PER_TASK,
    sort_suffixes,
    compute_suffix_ranks,
)
from quarterline.llm.tallies import (
    SHARD_BYTES,
    FingerprintStats,
    apply_with_fingerprint_stats,
    count_shards,
)
from quarterline.operators.joins import lookup_join
from quarterline.operators.ordering import rank_distinct_values

# A home covers 2 ** 12 bytes of text, or fewer if its copies would total more than 2 ** 19 bytes.
_HOME_BITS, _HOME_COPIES_BITS = 12, 19
_MAX_PASSAGE_LENGTH = 1 << 16
# The byte range [start, end) of a passage that is covered by repeated windows.
_SPAN_SCHEMA = "passage binary, start long, end long"


class _SearchConfig(NamedTuple):
    """Window size, number of candidate seed positions per window, and task and shard sizes."""

    min_bytes: int
    choices: int
    task_bytes: int
    shard_bytes: int


def _find_minimizers(content: np.ndarray, choices: int, n_windows: int) -> np.ndarray:
    """Return each window's minimizer: the position with the lowest hash in its first `choices`."""
    positions = np.arange(n_windows, dtype=np.uint32)
    if choices > 1:
        words = sliding_byte_view(content, "<u8")
        batch_size = 1 << 15
        for start in range(0, n_windows, batch_size):
            end = min(start + batch_size, n_windows) + choices - 1
            min_hashes = words[start:end] * 0x9E3779B97F4A7C15 >> 32 << 32
            min_hashes |= np.arange(start, end, dtype=np.uint64)
            for bit in range(choices.bit_length() - 1):
                min_hashes = np.minimum(
                    min_hashes[: -(1 << bit)], min_hashes[1 << bit :]
                )
            positions[start : start + batch_size] = min_hashes
    return positions


def _seeds(
    texts: Ragged, search: _SearchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and seed fingerprint of each run of windows that share a seed."""
    min_bytes = search.min_bytes
    choices = search.choices
    n_windows = max(0, len(texts.values) - min_bytes + 1)
    minimizers = _find_minimizers(texts.values, choices, n_windows)
    window_ends = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[
        np.concatenate([find_run_starts(minimizers), texts.offsets, window_ends])
    ] = True
    bounds = np.flatnonzero(is_boundary)
    within_text = (
        bounds[:-1]
        < window_ends[np.searchsorted(texts.offsets, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][within_text]
    ends = bounds[1:][within_text]

    width = 8 if min_bytes >= 16 else 1
    words = sliding_byte_view(texts.values, f"<u{width}")
    seed_starts = minimizers[starts].astype(np.int64)
    fingerprints = np.zeros(len(starts), np.uint64)
    last_word = min_bytes - choices + 1 - width
    for offset in *range(0, last_word, width), last_word:
        fingerprints = mix64(fingerprints + words[seed_starts + offset])
    return starts, ends, fingerprints


def _sort_blocks(blocks: pa.Table) -> pa.Table:
    """Sort a shard's blocks so that their order is deterministic across task retries."""
    return blocks.sort_by([("doc_id", "ascending"), ("at", "ascending")])


def _seed_fingerprints(
    blocks: pa.Table, search: _SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    starts, _, fingerprints = _seeds(
        Ragged.of_binary(_sort_blocks(blocks)["text"]), search
    )
    return fingerprints, starts


def _extract_shard_passages(
    blocks: pa.Table, tally: FingerprintStats, search: _SearchConfig
) -> pa.Table:
    """Extract a passage with its full content for each run of candidate windows sharing a home."""
    blocks = _sort_blocks(blocks)
    texts = Ragged.of_binary(blocks["text"])
    starts, ends, fingerprints = _seeds(texts, search)
    counts, origins = tally.look_up(fingerprints)
    starts, ends, origins, counts = (
        x[counts > 1] for x in (starts, ends, origins, counts)
    )
    bits = np.clip(_HOME_COPIES_BITS - np.log2(counts).astype(np.int64), 0, _HOME_BITS)
    home = origins >> bits << bits
    block_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    offset_in_block = starts - texts.offsets[block_idx]
    skipped = np.cumsum(starts - np.append(0, ends)[:-1])
    run_starts = find_run_starts(
        home, block_idx, skipped, offset_in_block // _MAX_PASSAGE_LENGTH
    )
    lengths = (
        np.maximum.reduceat(ends, run_starts)
        - starts[run_starts]
        + search.min_bytes
        - 1
    )
    return pa.table(
        {
            "doc_id": blocks["doc_id"].take(block_idx[run_starts]),
            "at": blocks["at"].to_numpy()[block_idx[run_starts]]
            + offset_in_block[run_starts],
            "home": home[run_starts],
            "content": gather_slices(
                texts.values, starts[run_starts], lengths
            ).to_binary(),
        }
    )


def _find_candidate_passages(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Assign each possibly repeated window to exactly one passage. Long texts span shards."""
    min_bytes = search.min_bytes
    shard_bytes = search.shard_bytes
    n_shards = count_shards(texts, shard_bytes)
    stride = max(1, shard_bytes // 4)
    last_window = octet_length("text").cast("long") - min_bytes
    blocks = (
        texts.filter(last_window >= 0)
        .withColumn("text", col("text").cast("binary"))
        .withColumn("at", explode(sequence(lit(0), last_window, lit(stride))))
        .withColumn("text", substring("text", col("at") + 1, stride + min_bytes - 1))
        .withColumn("shard", pmod(xxhash64("doc_id", "at"), lit(n_shards)))
    )
    passages = apply_with_fingerprint_stats(
        blocks,
        n_shards,
        partial(_seed_fingerprints, search=search),
        partial(_extract_shard_passages, search=search),
        f"{texts.select('doc_id').schema.toDDL()}, at long, home long, content binary",
    )
    return passages.withColumn("passage", unhex(sha2("content", 256)))


def _find_repeats_in_task(passages: pa.Table, min_bytes: int) -> pa.Table:
    """Find repeated spans in a single task by sorting suffixes and comparing adjacent windows."""
    text = Ragged.of_binary(passages["content"])
    is_window = np.ones(len(text.values), bool)
    is_window[text.offsets[1:, None] - np.arange(1, min_bytes)] = False
    suffix_array = sort_suffixes(text.values)
    suffix_array = suffix_array[is_window[suffix_array]]

    prefixes = sliding_byte_view(text.values, f"V{min_bytes}")
    word_dtype = f"u{math.gcd(min_bytes, 8)}"
    is_repeated = np.zeros(len(is_window), bool)
    for start in range(0, len(suffix_array), 4096):
        suffixes = suffix_array[start : start + 4097]
        prefix_words = prefixes[suffixes].view(word_dtype).reshape(len(suffixes), -1)
        is_match = (prefix_words[1:] == prefix_words[:-1]).all(axis=1)
        is_repeated[suffixes[1:][is_match]] = is_repeated[suffixes[:-1][is_match]] = (
            True
        )

    bounds = np.union1d(find_run_starts(is_repeated), text.offsets)
    starts = bounds[:-1][is_repeated[bounds[:-1]]]
    ends = bounds[1:][is_repeated[bounds[:-1]]]
    passage_idx = np.searchsorted(text.offsets, starts, "right") - 1
    start = starts - text.offsets[passage_idx]
    end = ends - 1 + min_bytes - text.offsets[passage_idx]
    return pa.table(
        {"passage": passages["passage"].take(passage_idx), "start": start, "end": end}
    )


def _compare_across_tasks(
    passages: DataFrame, size: int, min_bytes: int, task_bytes: int
) -> DataFrame:
    """Find repeated spans at any scale with a distributed suffix sort, using one row per suffix."""
    with_offsets = materialise(
        rank_distinct_values(passages, [], "passage", col("size"))
    )
    offset = col("offset")
    positions = (
        repartition_for_compute(with_offsets, "passage")
        .withColumn("offset", explode(sequence(lit(0), col("size") - 1)))
        .withColumn("position", col("rows_before") + offset)
    )
    byte = conv(F.hex(substring("content", offset + 1, 1)), 16, 10).cast("long")
    ranks = compute_suffix_ranks(
        materialise(positions.select("position", byte.alias("symbol"))),
        size,
        task_bytes,
    )

    windows = positions.filter(offset + min_bytes <= col("size"))
    prefix = substring("content", offset + 1, min_bytes).alias("prefix")
    suffixes = windows.select("position", prefix).join(ranks, "position")
    suffixes = suffixes.select("position", struct("rank", "prefix").alias("suffix"))
    repeated = rank_distinct_values(suffixes, [], "suffix").filter(
        "suffix.prefix = previous.prefix OR suffix.prefix = next.prefix"
    )
    return windows.join(repeated, "position", "left_semi").select(
        "passage", offset.alias("start"), (offset + min_bytes).alias("end")
    )


def _find_repeats_by_partition(
    passages: DataFrame, partition_keys: Sequence[Column], search: _SearchConfig
) -> DataFrame:
    """Find repeats per partition of the first key, splitting oversized partitions by the next."""
    min_bytes = search.min_bytes
    task_bytes = search.task_bytes
    keyed = passages.withColumn("string", partition_keys[0])
    sizes = keyed.groupBy("string").agg(F.sum("size").alias("bytes"))
    oversized = materialise(sizes.filter(col("bytes") > task_bytes))
    spans = (
        repartition_for_compute(
            lookup_join(keyed, oversized, ["string"], ["passage"], "left_anti"),
            "string",
        )
        .groupBy("string")
        .applyInArrow(
            lambda table: _find_repeats_in_task(table, min_bytes), _SPAN_SCHEMA
        )
    )
    size = oversized.agg(F.sum("bytes")).first()[0]
    if not size:
        return spans
    skewed = materialise(
        lookup_join(keyed, oversized, ["string"], ["passage"], "left_semi")
    )
    if partition_keys[1:]:
        return spans.union(
            _find_repeats_by_partition(skewed, partition_keys[1:], search)
        )
    if search.choices == 1:
        return spans.union(_compare_across_tasks(skewed, size, min_bytes, task_bytes))
    texts = skewed.selectExpr("passage AS doc_id", "content AS text")
    return spans.union(_find_repeated_spans(texts, search._replace(choices=1)))


def _find_passage_spans(passages: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the spans covered by repeated windows in each distinct passage."""
    distinct = materialise(
        passages.groupBy("passage", "home", "content")
        .agg(count("*").alias("copies"))
        .withColumn("size", octet_length("content").cast("long"))
    )
    n_partitions = math.ceil(
        (distinct.agg(F.sum("size")).first()[0] or 1) * 8 / search.task_bytes
    )
    partition_keys = pmod(xxhash64("home"), lit(n_partitions)), col("home")
    # Duplicate passages are sorted only once, so mark their full length as repeated explicitly.
    duplicate_spans = distinct.filter("copies > 1").select("passage", lit(0), "size")
    return _find_repeats_by_partition(distinct, partition_keys, search).union(
        duplicate_spans
    )


def _find_repeated_spans(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the `start` and `end` of the repeated spans in each `doc_id`. Spans may overlap."""
    passages = materialise(_find_candidate_passages(texts, search))
    occurrences = passages.select("passage", "doc_id", "at")
    spans_by_passage = materialise(
        _merge_spans(_find_passage_spans(passages, search), "passage")
    )
    return (
        lookup_join(occurrences, spans_by_passage, ["passage"], ["doc_id", "at"])
        .select("doc_id", "at", inline("spans"))
        .select(
            "doc_id",
            *((col("at") + col(name)).alias(name) for name in ("start", "end")),
        )
    )


def _merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge adjacent or overlapping spans into a sorted `spans` array per key."""
    window_spec = Window.partitionBy(key).orderBy("start", "end")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > max_prev_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(key, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(key)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans as a string, which may not be valid UTF-8."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length(content).cast("long"))
    gaps = zip_with(
        starts, ends, lambda a, b: substring(content, a + 1, b - a).cast("string")
    )
    return array_join(gaps, "")


@keeps_only_result
def find_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    task_bytes: int = MAX_SYMBOLS_PER_TASK,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the maximal `spans` covered by repeated windows for each document with repeats.

    Spans are half-open ranges [`start`, `end`) of UTF-8 byte offsets. Every occurrence counts,
    including overlapping ones and those within one document, but none crosses a document boundary.
    Null and duplicate ids, extra columns and empty tables are handled as in the rest of this
    package. The keyword-only arguments affect the execution plan, not the result.
    """
    if min_bytes < 1 or not 0 < task_bytes <= MAX_SYMBOLS_PER_TASK:
        raise ValueError(
            f"a window needs a byte, and a task holds 1 to {MAX_SYMBOLS_PER_TASK} of them"
        )
    choices = 1 << (min_bytes // 3).bit_length() - 1 if min_bytes >= 16 else 1
    search = _SearchConfig(min_bytes, choices, task_bytes, shard_bytes)
    return _merge_spans(
        _find_repeated_spans(get_document_texts(documents), search), "doc_id"
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, **plan: int
) -> DataFrame:
    """Return each document's `n_bytes`, `spans` from `find_repeats`, and remaining bytes (`kept`).

    Null text is treated as empty. `kept` is binary because a span may end mid-character.
    """
    spans = find_repeats(documents, min_bytes, **plan)
    content = col("content")
    return (
        get_document_texts(documents)
        .select("doc_id", col("text").cast("binary").alias("content"))
        .join(spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            octet_length(content).cast("long").alias("n_bytes"),
            "spans",
            _remove_spans(content, col("spans")).cast("binary").alias("kept"),
        )
    )


def _expand_to_char_boundaries(content: Column, span: Column) -> Column:
    """Expand a span to the enclosing UTF-8 character boundaries."""

    def is_boundary(offset: Column) -> Column:
        return ~substring(content, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = (offset + direction * distance for distance in range(4))
        return coalesce(*(when(is_boundary(pos), pos) for pos in candidates), offset)

    start = find_boundary(span["start"], -1)
    end = find_boundary(span["end"], 1)
    return struct(start.alias("start"), end.alias("end"))


def strip_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove repeated spans from each document's `text`, preserving all other columns.

    A character is removed if any of its bytes is, so the text stays valid UTF-8. Documents left
    empty are dropped. Documents without repeats are unchanged, even if their text is null or empty.
    """
    deduplicated = deduplicate_by_id(documents).select(
        "doc_id",
        col("text").cast("binary").alias("content"),
        struct("*").withField("text", lit("")).alias("row"),
    )
    content, spans = col("content"), col("spans")
    expanded = transform(spans, lambda span: _expand_to_char_boundaries(content, span))
    text = when(spans.isNull(), content.cast("string")).otherwise(
        _remove_spans(content, expanded)
    )
    return (
        deduplicated.join(find_repeats(documents, min_bytes), "doc_id", "left")
        .withColumn("row", col("row").withField("text", text))
        .filter(spans.isNull() | (col("row.text") != ""))
        .select("row.*")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes; report per-document removal stats and a remainder checksum."""
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
