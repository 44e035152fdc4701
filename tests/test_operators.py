"""Test join, ordering and graph operators against plain Python on skewed data and deep graphs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from quarterline.operators.elements import read_filing_elements
from quarterline.operators.graphs import connected_components, compute_leaf_weights
from quarterline.operators.joins import lookup_join
from quarterline.operators.ordering import rank_distinct_values
from quarterline.plans.fact_tables import fact_value_history, value_runs
from quarterline.reports.prices import ema_trend
from tests.expected import compute_expected_rows
from tests.tables import NO_COALESCE_CONF, NO_BROADCAST_CONF, assert_same_rows, settings


@pytest.fixture
def skewed(spark):
    key = when(col("id") < 2_000, 0).when(col("id") > 2_100, col("id") % 200)
    return spark.range(4_000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 300, 2).select(
        col("id").alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, lookup, how):
    with settings(spark, NO_BROADCAST_CONF):
        salted = lookup_join(
            skewed, lookup, ["key"], ["id"], how, rows_per_task=50
        ).collect()
    assert Counter(salted) == Counter(skewed.join(lookup, "key", how).collect())


def test_hot_key_is_distributed_across_partitions(spark, skewed, lookup):
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined = lookup_join(skewed, lookup, ["key"], ["id"], rows_per_task=50)
        rows = joined.select("key", spark_partition_id()).collect()
    assert (
        max(Counter(partition_id for key, partition_id in rows if key == 0).values())
        < 800
    )


def test_rank_lag_and_lead_are_correct_across_partitions(spark):
    rng = random.Random(3)
    groups = {"hot": sorted(rng.sample(range(9_999), 600)), "pair": [1, 2], "lone": [5]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    with settings(spark, NO_COALESCE_CONF):
        df = spark.createDataFrame(
            rng.sample(rows, len(rows)), "group string, value int"
        )
        ranked = rank_distinct_values(df, ["group"], "value").collect()
    assert set(ranked) == {
        (
            group,
            value,
            rank,
            len(values),
            [None, *values][rank],
            [*values, None][rank + 1],
        )
        for group, values in groups.items()
        for rank, value in enumerate(values)
    }


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1_000), 500)
    chain = nodes[:200]
    star = nodes[200:498]
    pair = nodes[498:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star[1:]), pair]
    df = spark.createDataFrame([(max(e), min(e)) for e in edges], "high int, low int")
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert sorted(connected_components(df).collect()) == sorted(expected)


def test_leaf_weights_handle_deep_graphs_and_exclude_cycles(spark):
    edges = [(f"n{depth + 1}", f"n{depth}", -1) for depth in range(40)]
    edges += [("twice", "n1", -1), ("twice", "n2", 1)]
    edges += [
        ("a", "b", 1),
        ("b", "a", 1),
        ("b", "n0", 1),
        ("feeds", "a", 1),
        ("feeds", "n0", 1),
    ]
    df = spark.createDataFrame(edges, "parent string, term string, weight int")
    expected = [(f"n{depth}", "n0", (-1) ** depth) for depth in range(1, 41)] + [
        ("twice", "n0", 2)
    ]
    assert sorted(compute_leaf_weights(df).collect()) == sorted(expected)


@pytest.mark.parametrize("chunk", [1, 3])
def test_value_runs_are_merged_across_chunks(spark, awkward_dir, chunk):
    runs = value_runs(read_filing_elements(spark, awkward_dir), chunk)
    assert_same_rows(runs, compute_expected_rows(fact_value_history, awkward_dir))


def test_ema_state_is_preserved_across_arrow_batches(spark, awkward_dir):
    expected = compute_expected_rows(ema_trend, awkward_dir)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(ema_trend(spark, awkward_dir), expected)
