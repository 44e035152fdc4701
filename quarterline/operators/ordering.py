"""Ranking and lag/lead over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, spark_partition_id

from quarterline.sources.files import materialize


def rank_distinct_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Rank each group's distinct values without moving the whole group to one partition.

    `df` must have one row per group and value. Adds `rows_before`, the total weight (1 per row by
    default) of the group's smaller values; `group_rows`, the total weight of the group; and
    `previous` and `next`, the adjacent values.

    A window over the group would sort it in a single task. Instead, rows are range-partitioned
    into roughly equal sizes, each partition is sorted independently, and one summary row per
    group and partition provides the starting offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, value_col)
        .withColumn("_weight", lit(1) if weight is None else weight)
        .withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*group_cols, "_slice"]
    summary_window = Window.partitionBy(*group_cols).orderBy("_slice")
    summaries = (
        partitioned.groupBy(*partition_keys)
        .agg(
            F.sum("_weight").alias("size"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        .select(
            *partition_keys,
            (F.sum("size").over(summary_window) - col("size")).alias("_offset"),
            F.sum("size").over(Window.partitionBy(*group_cols)).alias("group_rows"),
            lag("high").over(summary_window).alias("_below"),
            lead("low").over(summary_window).alias("_above"),
        )
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(value_col)
    local_offset = F.sum("_weight").over(local_window) - col("_weight")
    return partitioned.join(summaries, partition_keys).select(
        *df.columns,
        (col("_offset") + local_offset).alias("rows_before"),
        "group_rows",
        coalesce(lag(value_col).over(local_window), "_below").alias("previous"),
        coalesce(lead(value_col).over(local_window), "_above").alias("next"),
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `place`.

    For row number filters up to 1,000, Spark limits each group to `n` rows in every task before
    the shuffle, so group size does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ranked = df.withColumn("place", row_number).filter(col("place") <= n)
    return ranked.withColumn("place", col("place").cast("long"))
