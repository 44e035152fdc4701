"""Compute corpus-wide fingerprint counts and return them to each shard.

Each shard pre-aggregates its fingerprints and sends each distinct one to the bucket that owns it.
The bucket aggregates across shards and responds only for fingerprints seen more than once. Requests
and responses are shuffled as packed arrays, at a few bytes per entry.

With millions of shards, each array would hold a single fingerprint, and the bucket for a common
fingerprint would receive a message from every shard. At that scale, requests are routed through
relays, which partially aggregate them and route the responses back. No task receives messages from
more than `FAN_OUT` others, which prevents hot keys.

Within a bucket, fingerprints are identified by 32 bits, so about one in a thousand collides with
another and shares its stats. Counts are never underestimated and are consistent across shards.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from quarterline.llm.arrays import Ragged, find_run_starts
from quarterline.llm.steps import repartition_for_compute

SHARD_BYTES = 3 << 20
# At this shard size, one hop handles about 100 GB of text and two hops handle 3 PB.
FAN_OUT = 1 << 15
# Per-row overhead added to the text size, which also limits the row count in shards of tiny texts.
_ROW_OVERHEAD_BYTES = 256
_MESSAGE_SCHEMA = "asker long, asked long, tags binary, counts binary, origins binary"


class FingerprintStats(NamedTuple):
    """Corpus-wide stats for one shard's repeated fingerprints, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray
    origins: np.ndarray
    n_buckets: int

    def look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's count and, if above 1, its minimum `shard << 32 | position`."""
        return self.of_keys(_keys(fingerprints, self.n_buckets))

    def of_keys(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up counts and origins for fingerprints already converted to keys."""
        indices = np.searchsorted(self.keys, keys)
        indices[np.append(self.keys, -1)[indices] != keys] = len(self.keys)
        return np.append(self.counts, 1)[indices], np.append(self.origins, -1)[indices]


def estimate_row_bytes(text: str = "text") -> Column:
    """Estimate how many bytes a row adds to its shard."""
    return octet_length(text).cast("long") + _ROW_OVERHEAD_BYTES


def count_shards(df: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards of size `shard_bytes` needed to hold the texts."""
    return math.ceil(
        (df.agg(F.sum(estimate_row_bytes())).first()[0] or 1) / shard_bytes
    )


def _keys(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    bucket = (fingerprints >> 32) * n_buckets >> 32
    return (bucket << 32 | fingerprints & 0xFFFFFFFF).view(np.int64)


class _Entries(NamedTuple):
    """Per-key counts and origins, each with the id of the requesting shard or relay."""

    asker: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    origins: np.ndarray

    def take(self, indices: np.ndarray) -> "_Entries":
        return _Entries(*(column[indices] for column in self))

    def added_up(self) -> tuple["_Entries", np.ndarray]:
        """Aggregate each run of equal keys into one entry; return the entries and run lengths."""
        starts = find_run_starts(self.keys)
        counts = np.add.reduceat(self.counts, starts)
        origins = np.minimum.reduceat(self.origins, starts)
        totals = _Entries(self.asker[starts], self.keys[starts], counts, origins)
        return totals, np.diff(starts, append=len(self.keys))


class _Hop(NamedTuple):
    """One shuffle stage in the route from shards to buckets.

    Shard, relay and bucket ids are numbers in base `radix`. Each hop replaces the requester's digit
    at place value `unit` with the bucket's, most significant first, so the last hop reaches the
    bucket. Payloads omit what the endpoints imply: the first hop's shard and the last hop's bucket.
    """

    n_buckets: int
    radix: int
    unit: int

    @classmethod
    def first(cls, n_shards: int, fan_out: int) -> "_Hop":
        n_hops = next(n for n in count(1) if fan_out**n >= n_shards)
        radix = next(radix for radix in count(1) if radix**n_hops >= n_shards)
        return cls(radix**n_hops, radix, radix ** (n_hops - 1))

    @property
    def is_first(self) -> bool:
        return self.unit * self.radix == self.n_buckets

    @property
    def is_last(self) -> bool:
        return self.unit == 1

    def _pack(self, entries: _Entries, stats_dtype: type) -> pa.Table:
        """Serialise each run of entries with the same source and target into one message."""
        digit = entries.keys // (self.unit << 32)
        starts = find_run_starts(entries.asker, digit)
        source = entries.asker[starts]
        offsets = np.append(starts, len(digit))
        target = (
            source
            + (digit[starts] % self.radix - source // self.unit % self.radix)
            * self.unit
        )
        packed = {
            "tags": entries.keys.astype(np.uint32) if self.is_last else entries.keys,
            "counts": entries.counts.astype(stats_dtype, copy=False),
            "origins": entries.origins.astype(stats_dtype, copy=False),
        }
        columns = {
            name: Ragged(values, offsets).to_binary() for name, values in packed.items()
        }
        return pa.table({"asker": source, "asked": target, **columns})

    def _unpack(self, messages: pa.Table, stats_dtype: type) -> _Entries:
        """Deserialise messages into entries sorted by key."""
        tags = Ragged.of_binary(
            messages["tags"], np.uint32 if self.is_last else np.int64
        )
        source = np.repeat(messages["asker"].to_numpy(), tags.lengths)
        keys = tags.values
        if self.is_last:
            keys = np.repeat(messages["asked"].to_numpy() << 32, tags.lengths) | keys
        stats = (
            Ragged.of_binary(messages[name], stats_dtype)
            for name in ("counts", "origins")
        )
        counts, origins = (
            packed.values.astype(np.int64, copy=False) for packed in stats
        )
        return _Entries(source, keys, counts, origins).take(np.argsort(keys))

    def questions(self, entries: _Entries) -> pa.Table:
        """Build request messages from one requester's entries, which must be sorted by key."""
        return self._pack(entries, np.uint32 if self.is_first else np.int64)

    def read_questions(self, messages: pa.Table) -> _Entries:
        if not self.is_first:
            return self._unpack(messages, np.int64)
        entries = self._unpack(messages, np.uint32)
        return entries._replace(origins=entries.asker << 32 | entries.origins)

    def answers(
        self, asked: _Entries, counts: np.ndarray, origins: np.ndarray
    ) -> pa.Table:
        """Build response messages with the corpus-wide stats for each requester's repeated keys."""
        repeated = np.flatnonzero(counts > 1)
        by_source = repeated[np.argsort(asked.asker[repeated])]
        return self._pack(
            asked._replace(counts=counts, origins=origins).take(by_source), np.int64
        )

    def read_answers(self, messages: pa.Table) -> FingerprintStats:
        return FingerprintStats(*self._unpack(messages, np.int64)[1:], self.n_buckets)


def _resolve_requests(requests: DataFrame, hop: _Hop) -> DataFrame:
    """Return the responses to a hop's requests, recursing through the remaining hops."""
    next_hop = hop._replace(unit=hop.unit // hop.radix)

    def build_responses(messages: pa.Table) -> pa.Table:
        entries = hop.read_questions(messages)
        totals, n_sources = entries.added_up()
        return hop.answers(
            entries, totals.counts.repeat(n_sources), totals.origins.repeat(n_sources)
        )

    def forward_requests(messages: pa.Table) -> pa.Table:
        totals, _ = hop.read_questions(messages).added_up()
        relay = np.full_like(totals.keys, messages["asked"][0].as_py())
        return next_hop.questions(totals._replace(asker=relay))

    def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        entries = hop.read_questions(messages)
        return hop.answers(
            entries, *next_hop.read_answers(responses).of_keys(entries.keys)
        )

    by_target = repartition_for_compute(requests, "asked").groupBy("asked")
    if hop.is_last:
        return by_target.applyInArrow(build_responses, _MESSAGE_SCHEMA)
    resolved = _resolve_requests(
        by_target.applyInArrow(forward_requests, _MESSAGE_SCHEMA), next_hop
    )
    return by_target.cogroup(resolved.groupBy("asker")).applyInArrow(
        relay_responses, _MESSAGE_SCHEMA
    )


def apply_with_fingerprint_stats(
    sharded_df: DataFrame,
    n_shards: int,
    fingerprint_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    apply_fn: Callable[[pa.Table, FingerprintStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Call `apply_fn` on the rows of each `shard` and the corpus-wide stats of their fingerprints.

    Shards are numbered from 0. `fingerprint_fn` returns a shard's 64-bit hashes and their positions
    within the shard. Positions may be None if origins are not needed.
    """
    hop = _Hop.first(n_shards, FAN_OUT)

    def build_requests(table: pa.Table) -> pa.Table:
        hashes, positions = fingerprint_fn(table)
        keys = _keys(hashes, hop.n_buckets)
        if positions is None:
            keys, counts = np.unique(keys, return_counts=True)
            positions = np.zeros(len(keys), np.uint32)
        else:
            keys, first_idx, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            positions = positions[first_idx]
        shard = np.full(len(keys), table["shard"][0].as_py())
        return hop.questions(_Entries(shard, keys, counts, positions))

    def process_shard(table: pa.Table, responses: pa.Table) -> pa.Table:
        return apply_fn(table, hop.read_answers(responses))

    # Both passes reuse the same shuffle of the texts.
    shards = repartition_for_compute(sharded_df, "shard").groupBy("shard")
    responses = _resolve_requests(
        shards.applyInArrow(build_requests, _MESSAGE_SCHEMA), hop
    )
    return shards.cogroup(responses.groupBy("asker")).applyInArrow(
        process_shard, schema
    )
