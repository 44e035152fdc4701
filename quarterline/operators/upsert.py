"""Upsert whole rows by key."""

import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, count_if, lit, struct, when

from quarterline.sources.files import staged
from quarterline.sources.tables import KeyedTable, VersionedTable


class ReplaceRule(NamedTuple):
    """Condition for replacing a stored row: `wins(new, old)`, evaluated on structs of `columns`."""

    columns: Sequence[str]
    wins: Callable[[Column, Column], Column]


class UpsertCounts(NamedTuple):
    """Number of rows inserted and replaced by an upsert."""

    inserted: int = 0
    replaced: int = 0


class UpsertChanges(NamedTuple):
    """A batch's `rows` to insert or update, their count, and the stored rows they replace."""

    rows: DataFrame
    n_rows: int
    replaced: DataFrame


ALWAYS_REPLACE = ReplaceRule((), lambda new, old: lit(True))


def replace_if_greater(*order_by: str) -> ReplaceRule:
    """Replace when the incoming row is greater by `order_by`, ignoring late and replayed rows."""
    return ReplaceRule(order_by, operator.gt)


def replace_if_less(*order_by: str) -> ReplaceRule:
    """Replace when the incoming row is less than the stored row by `order_by`."""
    return ReplaceRule(order_by, operator.lt)


def _find_changed_keys(
    stored: DataFrame, batch: DataFrame, keys: list[str], rule: ReplaceRule
) -> DataFrame:
    """Return the keys of batch rows that are new (`_is_new`) or satisfy the replace rule."""
    comparison_struct = struct(lit(True).alias("_row"), *rule.columns)
    new, old = col("_new"), col("_old")
    return (
        batch.select(*keys, comparison_struct.alias("_new"))
        .join(stored.select(*keys, comparison_struct.alias("_old")), keys, "left")
        .filter(old.isNull() | rule.wins(new, old))
        .select(*keys, old.isNull().alias("_is_new"))
    )


def upsert(
    table: VersionedTable,
    batch: DataFrame,
    keys: Sequence[str],
    rule: ReplaceRule = ALWAYS_REPLACE,
    action_column: str | None = None,
) -> UpsertCounts:
    """Merge a batch with one row per key into the table. Rows are always replaced in full.

    The key must determine the partition. Only the batch's partitions are read, and only those with
    changes are rewritten; a batch with no changes writes nothing. Change detection uses only the
    keys and the rule's columns. If few keys change, Spark broadcasts them and the stored rows are
    copied without a shuffle.

    If `action_column` is given, it is set to `insert` or `update` on each upserted row.
    """

    def with_action(df: DataFrame, is_new: Column) -> DataFrame:
        action = when(is_new, "insert").otherwise("update")
        return df.withColumn(action_column, action) if action_column else df

    if table.is_empty():
        return UpsertCounts(
            inserted=table.replace_partitions(with_action(batch, lit(True)))
        )

    keys = list(dict.fromkeys([*keys, *table.partition_by]))
    is_new = col("_is_new")
    partitions = collect_set(struct(*table.partition_by)).alias("partitions")
    counts = count_if(is_new).alias("inserted"), count_if(~is_new).alias("replaced")
    batch_metrics = Observation()
    change_metrics = Observation()
    with staged(batch.observe(batch_metrics, partitions)) as incoming:
        stored = table.read().filter(
            table.in_partitions(batch_metrics.get["partitions"])
        )
        changes = _find_changed_keys(stored, incoming, keys, rule).observe(
            change_metrics, partitions, *counts
        )
        with staged(changes) as changed_keys:
            if change_metrics.get["partitions"]:
                to_rewrite = stored.filter(
                    table.in_partitions(change_metrics.get["partitions"])
                )
                unchanged = to_rewrite.join(changed_keys, keys, "left_anti")
                upserted = with_action(
                    incoming.join(changed_keys, keys), is_new
                ).select(*table.columns)
                table.replace_partitions(unchanged.unionByName(upserted))
    return UpsertCounts(change_metrics.get["inserted"], change_metrics.get["replaced"])


@contextmanager
def winning_rows(
    table: KeyedTable, batch: DataFrame, rule: ReplaceRule
) -> Iterator[UpsertChanges]:
    """Yield the changes that a batch with one row per key would make, without applying them."""
    batch_metrics = Observation()
    change_metrics = Observation()
    partitions = collect_set(struct(*table.partition_by)).alias("partitions")
    with staged(batch.observe(batch_metrics, partitions)) as incoming:
        batch_partitions = batch_metrics.get["partitions"]
        changes = _find_changed_keys(
            table.look_up(incoming, batch_partitions), incoming, table.keys, rule
        )
        with staged(
            changes.observe(change_metrics, count("*").alias("n"))
        ) as changed_keys:
            changed_rows = incoming.join(changed_keys, table.keys, "left_semi")
            yield UpsertChanges(
                changed_rows,
                change_metrics.get["n"],
                table.look_up(changed_keys, batch_partitions),
            )


def amend(table: KeyedTable, batch: DataFrame, rule: ReplaceRule) -> int:
    """Upsert a batch, writing only new and updated rows. Intended for small, frequent batches.

    Reads only the keys and the rule's columns of the stored rows in the batch's partitions.
    """
    if table.is_empty():
        return table.replace_partitions(batch)
    with winning_rows(table, batch, rule) as changes:
        return table.amend(changes.rows) if changes.n_rows else 0
