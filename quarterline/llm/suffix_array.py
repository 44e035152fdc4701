"""Suffix sorting by the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

1. Sort the triples at the sampled positions (those not divisible by 3) and label each by its rank.
2. If the labels are not unique, recurse on the string of labels. This ranks the sampled suffixes.
3. Merge in the unsampled suffixes. After one or two symbols, an unsampled suffix and a sampled one
   both continue at sampled positions, whose ranks break the tie.

`compute_suffix_ranks` runs these steps as Spark sorts. Once the string fits in a single task, the
recursion continues in `sort_suffixes`, which runs the same steps on NumPy arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from quarterline.llm.steps import with_global_row_number, materialise
from quarterline.operators.joins import lookup_join
from quarterline.operators.ordering import rank_distinct_values

# Up to this length, three sample labels or ranks fit in one 64-bit sort key.
MAX_SYMBOLS_PER_TASK = 3_000_000


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a string. Symbols must be integers below 2,000,000."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1
    base = int(text.max()) + 1

    # The first half ends with a padded triple, a sentinel that stops matches entering the second.
    sample = np.concatenate(
        [np.arange(1, size + 1, 3), np.arange(2, size, 3)], dtype=np.int32
    )
    sample = sample[
        _sort_sample(((text[:-2] * base + text[1:-1]) * base + text[2:])[sample])
    ]
    sample = sample[sample < size]
    rank = np.zeros(size + 3, np.int32)
    rank[sample] = np.arange(1, len(sample) + 1)
    n_ranks = len(sample) + 1

    unsampled = np.argsort(text[:size:3] * n_ranks + rank[1 : size + 1 : 3]) * 3
    merge_positions = np.arange(len(unsampled))
    in_first_half = sample % 3 == 1
    for step, sample_half in (1, sample[in_first_half]), (2, sample[~in_first_half]):
        prefix = text[:size] if step == 1 else text[:size] * base + text[1 : size + 1]
        key = prefix * n_ranks + rank[step : size + step]
        merge_positions += np.searchsorted(key[sample_half], key[unsampled])
    merged = np.full(size, -1, np.int32)
    merged[merge_positions] = unsampled
    merged[merged < 0] = sample
    return merged


def _sort_sample(triples: np.ndarray) -> np.ndarray:
    distinct, labels = np.unique(triples, return_inverse=True)
    return np.argsort(labels) if len(distinct) == len(labels) else sort_suffixes(labels)


def _rank_in_task(symbols: pa.Table) -> pa.Table:
    order = sort_suffixes(symbols.sort_by("position")["symbol"].to_numpy())
    return pa.table({"position": order.astype(np.int64), "rank": np.arange(len(order))})


def _with_next_two(df: DataFrame, *col_names: str) -> DataFrame:
    """Return each position's value and the next two as `<name>0` to `<name>2` (-1 if missing)."""
    step = explode(array(lit(0), lit(1), lit(2))).alias("step")
    agg_exprs = [
        coalesce(F.max(when(col("step") == i, col(name))), lit(-1)).alias(f"{name}{i}")
        for name in col_names
        for i in range(3)
    ]
    shifted = df.select("*", step).withColumn("position", col("position") - col("step"))
    return shifted.filter("position >= 0").groupBy("position").agg(*agg_exprs)


def _rank_sample(symbols: DataFrame, size: int, symbols_per_task: int) -> DataFrame:
    """Return the `rank` of each sampled suffix within the sample."""
    position = col("position")
    has_padding = size % 3 == 1
    padding = symbols.sparkSession.range(size, size + has_padding).select("id", lit(-1))
    triples = materialise(
        _with_next_two(symbols.union(padding), "symbol").filter(position % 3 != 0)
    )
    triple_cols = ["symbol0", "symbol1", "symbol2"]
    labels = with_global_row_number(
        triples.select(*triple_cols).distinct(), "rank", *triple_cols
    )
    ranks = lookup_join(triples, labels, triple_cols, ["position"])

    n_first_half = (size + 2) // 3
    n_sampled = (size + 2) // 3 + size // 3
    if labels.count() < n_sampled:
        reduced_pos = expr("position DIV 3") + (position % 3 - 1) * n_first_half
        reduced = materialise(
            ranks.select(reduced_pos.alias("position"), col("rank").alias("symbol"))
        )
        original_pos = position * 3 + when(position < n_first_half, 1).otherwise(
            2 - 3 * n_first_half
        )
        ranks = compute_suffix_ranks(reduced, n_sampled, symbols_per_task).withColumn(
            "position", original_pos
        )
    rank = col("rank") - int(has_padding)
    return ranks.filter(position < size).select("position", rank.alias("rank"))


def compute_suffix_ranks(
    symbols: DataFrame, size: int, symbols_per_task: int = MAX_SYMBOLS_PER_TASK
) -> DataFrame:
    """Return the suffix `rank` at each `position` (both 0-based) for a string of any length.

    `symbols` must have `size` rows, one per `position`, each with a non-negative `symbol`.
    """
    if size <= max(3, symbols_per_task * 2 // 3):
        single_group = symbols.withColumn("string", lit(0)).groupBy("string")
        return single_group.applyInArrow(_rank_in_task, "position long, rank long")
    symbols_and_ranks = symbols.unionByName(
        _rank_sample(symbols, size, symbols_per_task), True
    )
    suffixes = _with_next_two(symbols_and_ranks, "symbol", "rank")

    # Unsampled suffixes are sorted once with each half of the sample, using that half's sort key.
    residue = col("position") % 3
    half = col("half")
    halves = when(residue == 0, array(lit(1), lit(2))).otherwise(array(residue))
    key = when(half == 1, array("symbol0", "rank1")).otherwise(
        array("symbol0", "symbol1", "rank2")
    )
    keyed = suffixes.withColumn("half", explode(halves)).select(
        "position", "half", "rank0", key.alias("key")
    )
    numbered = with_global_row_number(materialise(keyed), "place", "half", "key").drop(
        "key"
    )
    with_counts = rank_distinct_values(
        numbered, ["half"], "place", (residue == 0).cast("long")
    )

    unsampled_before = col("rows_before")
    n_first_sort = size - size // 3
    n_smaller = (
        when(residue != 0, col("rank0") + unsampled_before)
        .when(half == 1, col("place"))
        .otherwise(col("place") - n_first_sort - unsampled_before)
    )
    return materialise(
        with_counts.groupBy("position").agg(F.sum(n_smaller).alias("rank"))
    )
