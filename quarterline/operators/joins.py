"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

ROWS_PER_TASK = 250_000
# A key outside the 1,000 most frequent cannot hold more than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """True if Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join `df` to a lookup with few rows per key: `inner`, `left`, `left_semi` or `left_anti`.

    A lookup that is known to be small is broadcast. Otherwise, keys with more than
    `rows_per_task` rows are salted: their rows are bucketed by the hash of `salt_cols`, and
    their lookup rows are replicated to every salt bucket. Other keys are not split.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)

    hot_keys = broadcast(
        df.groupBy(*keys)
        .agg(ceil(count("*") / (rows_per_task or ROWS_PER_TASK)).alias("_shares"))
        .filter(col("_shares") > 1)
        .orderBy(desc("_shares"), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    n_buckets = coalesce("_shares", lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_cols), n_buckets)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_as_of_day(
    df: DataFrame, day: str, states: DataFrame, key: str = "ticker"
) -> DataFrame:
    """As-of join each row to the maximum `state` for its key known strictly before its `day`.

    `states` has the key, a date `known_on` and a struct `state`. Both sides must be reduced to a
    few rows per key and day, so each window is bounded by the number of days. The sides are
    unioned and sorted once, which avoids joining each row to every state for its key.
    """
    passthrough_cols = [name for name in df.columns if name not in (key, day)]
    left_rows = df.select(key, day, struct(lit(True), *passthrough_cols).alias("_row"))
    effective_states = states.select(key, date_add("known_on", 1).alias(day), "state")
    running_window = Window.partitionBy(key).orderBy(day)
    return (
        left_rows.unionByName(effective_states, allowMissingColumns=True)
        .withColumn("state", F.max("state").over(running_window))
        .filter(col("_row").isNotNull())
        .select(key, day, *(f"_row.{name}" for name in passthrough_cols), "state")
    )
