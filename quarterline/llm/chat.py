"""Convert reply trees into training conversations.

Leaf-to-root paths are found by pointer jumping, where each self-join doubles the distance covered.
Each tree's paths are ranked by mean message score, and each selected path is formatted as one
conversation with a loss mask. Message text is joined in only after the paths are selected.
"""

from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    desc_nulls_last,
    expr,
    length,
    lit,
    nanvl,
    sort_array,
    struct,
    try_divide,
    when,
)

from quarterline.llm.chat_template import BOS_TOKEN, escape, get_role_markers
from quarterline.llm.steps import keeps_only_result, with_global_row_number, materialise
from quarterline.operators.joins import lookup_join
from quarterline.operators.ordering import top_n_per_group

TURNS_PER_PART = 1024

_MESSAGE_KEY = ["conv_id", "message_id"]
_PATH_SUM_COLUMNS = ["n_turns", "n_scored", "total"]


def turns_to_reply_trees(conversations: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, `turn`, `role`, `text`) to single-branch trees.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by
    role and text. Row numbering is range-partitioned, so conversations can be of any length.
    """
    sort_order = [asc_nulls_last(name) for name in ("conv_id", "turn", "role", "text")]
    numbered = with_global_row_number(
        conversations.select("conv_id", "turn", "role", "text"),
        "message_id",
        *sort_order,
    )
    # A conversation's first message gets a parent id outside its tree, so it is treated as a root.
    parent_id = (col("message_id") - 1).alias("parent_id")
    score = lit(None).cast("double").alias("score")
    return numbered.select(*_MESSAGE_KEY, parent_id, "role", "text", score)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    score = nanvl(col("score").cast("double"), lit(None)).alias("score")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    return (
        messages.select(
            *_MESSAGE_KEY, struct(score, text, role, "parent_id").alias("content")
        )
        .dropna(subset=_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max("content").alias("content"))
        .select(*_MESSAGE_KEY, "content.*")
    )


def _build_jump_tables(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor tables for distances 1, 2, 4, ... and each message's path totals to its root.

    Each row holds an ancestor pointer (`above`) and aggregates over the messages it spans: their
    count (`n_turns`), how many have a score (`n_scored`) and the score sum (`total`). Every
    self-join resolves at least one row to its root, until only rows that lead into a cycle remain.
    """
    parent_lookup = messages.select(
        "conv_id", col("message_id").alias("parent_id"), "message_id"
    )
    pointers = lookup_join(
        messages.select(*_MESSAGE_KEY, "parent_id", "score"),
        parent_lookup.withColumnRenamed("message_id", "above"),
        ["conv_id", "parent_id"],
        ["message_id"],
        "left",
    ).select(
        *_MESSAGE_KEY,
        "above",
        lit(1).cast("long").alias("n_turns"),
        col("score").isNotNull().cast("long").alias("n_scored"),
        coalesce("score", lit(0.0)).alias("total"),
    )
    jump_tables, paths, n_unresolved = [], [], None
    while True:
        observation = Observation()
        previous_distance = (1 << len(jump_tables)) // 2
        pointers = materialise(pointers.observe(observation, count("above").alias("n")))
        paths.append(
            pointers.filter(f"above IS NULL AND n_turns > {previous_distance}")
        )
        if observation.get["n"] in (0, n_unresolved):
            return jump_tables, reduce(DataFrame.union, paths)
        n_unresolved = observation.get["n"]
        jump_tables.append(
            pointers.filter("above IS NOT NULL").select(*_MESSAGE_KEY, "above")
        )
        pointers = _double_pointers(pointers)


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, dropping trees that are already fully resolved."""
    unresolved = pointers.filter("above IS NOT NULL")
    active_trees = unresolved.select("conv_id").distinct()
    resolved = lookup_join(
        pointers.filter("above IS NULL"),
        active_trees,
        ["conv_id"],
        ["message_id"],
        "left_semi",
    )
    ancestors = unresolved.unionByName(resolved).selectExpr(
        "conv_id", "message_id AS above", "struct(*) AS onward"
    )
    path_sums = (
        (col(name) + col("onward")[name]).alias(name) for name in _PATH_SUM_COLUMNS
    )
    joined = lookup_join(unresolved, ancestors, ["conv_id", "above"], ["message_id"])
    return joined.select(*_MESSAGE_KEY, "onward.above", *path_sums).unionByName(
        resolved
    )


def _select_top_branches(
    messages: DataFrame, paths: DataFrame, n_branches: int
) -> DataFrame:
    """Select each tree's top root-to-leaf paths by mean score, then length, then lowest leaf id."""
    parent_ids = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves = paths.join(parent_ids, _MESSAGE_KEY, "left_anti").select(
        "conv_id",
        col("message_id").alias("leaf_id"),
        "n_turns",
        try_divide("total", "n_scored").alias("score"),
    )
    sort_order = [desc_nulls_last("score"), desc("n_turns"), asc("leaf_id")]
    return top_n_per_group(
        leaves, ["conv_id"], sort_order, n_branches
    ).withColumnRenamed("place", "branch")


def _expand_branch_turns(
    branches: DataFrame, jump_tables: list[DataFrame]
) -> DataFrame:
    """Expand each branch to one row per `turn`, applying jumps from longest to shortest."""
    turn = col("turn")
    turns = branches.withColumns(
        {"message_id": col("leaf_id"), "turn": col("n_turns") - 1}
    )
    for level in reversed(range(len(jump_tables))):
        turns = materialise(turns)
        joined = lookup_join(
            turns.filter(turn >= 1 << level),
            jump_tables[level],
            _MESSAGE_KEY,
            ["branch"],
        )
        ancestors = joined.withColumns(
            {"message_id": col("above"), "turn": turn - (1 << level)}
        )
        turns = turns.unionByName(ancestors.drop("above"))
    return turns


def _format_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    opening, closing = get_role_markers(col("role"))
    with_markers = turns.withColumns(
        {
            "part": expr(f"turn DIV {turns_per_part}"),
            "opening": concat(when(col("turn") == 0, BOS_TOKEN).otherwise(""), opening),
            "text": escape(col("text")),
            "closing": closing,
        }
    )
    formatted_text = concat("opening", "text", "closing")
    cumulative_window = Window.partitionBy("conv_id", "branch", "part").orderBy("turn")
    end_offset = F.sum(length(formatted_text)).over(cumulative_window) - length(
        "closing"
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    loss_span = when(col("role") == "assistant", span)
    turn_struct = struct("turn", formatted_text.alias("text"), loss_span.alias("loss"))
    group_keys = ["conv_id", "branch", "part", "leaf_id", "score", "n_turns"]
    return (
        with_markers.withColumn("end", end_offset)
        .groupBy(*group_keys)
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
        .select(
            *group_keys,
            array_join("turns.text", "").alias("text"),
            array_compact("turns.loss").alias("loss_spans"),
        )
    )


@keeps_only_result
def format_reply_trees(
    messages: DataFrame, n_branches: int = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format the top `n_branches` paths of each tree, ranked from 1 in `branch`.

    The input has `conv_id` (the tree id), `message_id`, `parent_id`, `role`, `text` and `score`.
    Each output row holds a conversation's `text` and `loss_spans`, the code point ranges of its
    assistant text. Conversations longer than `turns_per_part` turns are split across rows,
    numbered from 0 in `part`, so no task has to hold an entire long conversation.

    A message whose parent is null or missing from its tree is a root. Null roles and texts become
    empty strings, null scores are excluded from the mean, and rows missing either id are dropped.
    Rows with the same ids are deduplicated, keeping the maximum by score, then text. Messages in
    or descending from a cycle are excluded. Extra columns are ignored, and empty input returns an
    empty result.
    """
    if n_branches < 1 or turns_per_part < 1:
        raise ValueError("at least one branch and one turn per part are needed")
    deduplicated = materialise(_deduplicate_messages(messages))
    jump_tables, paths = _build_jump_tables(deduplicated)
    turns = materialise(
        _expand_branch_turns(
            _select_top_branches(deduplicated, paths, n_branches), jump_tables
        )
    )
    texts = deduplicated.select(*_MESSAGE_KEY, "role", "text")
    return _format_turns(
        lookup_join(turns, texts, _MESSAGE_KEY, ["branch"]), turns_per_part
    )
