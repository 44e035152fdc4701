"""Tests for corpus-wide fingerprint counts against naive counts, with single- and multi-hop routing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarterline.llm import tallies
from quarterline.llm.arrays import mix64
from quarterline.llm.jaccard import jaccard_components
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.samples import EDGE_CASE_TEXTS, as_documents, collect_rows_by_key
from tests.llm.test_repeats import assert_repeats_removed, generate_texts_with_repeats


@pytest.mark.parametrize("fan_out", [3, 5, 23])
def test_fingerprint_stats_are_independent_of_hop_count(spark, monkeypatch, fan_out):
    monkeypatch.setattr(tallies, "FAN_OUT", fan_out)
    randrange = random.Random(fan_out).randrange
    # Item 0 is a hot key (a third of all rows), and shard 7 is empty.
    rows = [
        (shard, position, randrange(900) if position % 3 else 0)
        for shard in set(range(23)) - {7}
        for position in range(60)
    ]

    def compute_fingerprints(shard):
        shard = shard.sort_by("place")
        return mix64(shard["item"].to_numpy()), shard["place"].to_numpy()

    def look_up_stats(shard, stats):
        counts, origins = stats.look_up(mix64(shard["item"].to_numpy()))
        return pa.table({"item": shard["item"], "n": counts, "origin": origins})

    items_df = spark.createDataFrame(rows, "shard long, place long, item long")
    schema = "item long, n long, origin long"
    actual = tallies.apply_with_fingerprint_stats(
        items_df, 23, compute_fingerprints, look_up_stats, schema
    ).collect()
    counts = Counter(item for *_, item in rows)
    origins = {
        item: shard << 32 | position
        for shard, position, item in sorted(rows, reverse=True)
    }
    origins |= {item: -1 for item, count in counts.items() if count == 1}
    assert sorted(actual) == sorted(
        (item, counts[item], origins[item]) for *_, item in rows
    )


def test_messages_stay_batched_with_tens_of_millions_of_shards():
    n_shards = 10**14 // tallies.SHARD_BYTES
    hop = tallies._Hop.first(n_shards, tallies.FAN_OUT)
    keys = np.unique(tallies._keys(mix64(np.arange(400_000)), hop.n_buckets))
    ones = np.ones_like(keys)
    messages = hop.questions(tallies._Entries(ones * (n_shards - 1), keys, ones, ones))
    assert len(messages) < len(keys) / 50
    assert np.array_equal(hop.read_questions(messages).keys, keys)


def test_multi_hop_repeat_removal_is_exact(spark, monkeypatch):
    monkeypatch.setattr(tallies, "FAN_OUT", 8)
    texts = generate_texts_with_repeats(50, 80)
    assert_repeats_removed(
        as_documents(spark, texts.items()), texts, 50, shard_bytes=900
    )


def test_multi_hop_jaccard_components_are_exact_for_edge_case_texts(
    odd_documents, monkeypatch
):
    monkeypatch.setattr(tallies, "FAN_OUT", 8)
    actual = collect_rows_by_key(jaccard_components(odd_documents, shard_bytes=4000))
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == cluster_by_jaccard(
        EDGE_CASE_TEXTS
    )
