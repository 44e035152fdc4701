"""Deduplicate to the latest or earliest row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None,
    aggregates: dict[str, Column],
) -> DataFrame:
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    selected_row = agg_func(struct(*dict.fromkeys([*order_by, *columns]))).alias(
        "_chosen"
    )
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    fields = (f"_chosen.{name}" for name in columns)
    return (
        df.groupBy(*keys)
        .agg(selected_row, *extra_aggs)
        .select(*keys, *fields, *aggregates)
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by `order_by` (nulls sort first), plus any named aggregates.

    This uses an aggregation rather than a window: partial aggregation keeps one row per key in
    each task before the shuffle, so a skewed key costs no more than any other. Only `columns`
    (all by default) are read and shuffled.
    """
    return _select_row_per_key(F.max, df, keys, order_by, columns, aggregates)


def get_earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by `order_by`. See `get_latest_per_key`."""
    return _select_row_per_key(F.min, df, keys, order_by, columns, aggregates)
