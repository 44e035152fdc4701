"""Compare reply tree formatting with a pure Python traversal. All messages are synthetic."""

import random

from quarterline.llm.chat import turns_to_reply_trees, format_reply_trees
from quarterline.llm.chat_template import CONTROL_STRINGS, parse_turns, unescape

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_validated_conversations(formatted_df):
    """Collect each branch's turns, asserting that the loss mask covers exactly the assistant text."""
    turns_by_branch = {}
    for row in formatted_df.orderBy("part").collect():
        part_turns = list(parse_turns(row.text))
        loss_texts = [unescape(row.text[start:end]) for start, end in row.loss_spans]
        assert loss_texts == [text for role, text in part_turns if role == "assistant"]
        turns_by_branch.setdefault((row.conv_id, row.branch), []).extend(part_turns)
    return turns_by_branch


def test_formats_top_scoring_paths_per_tree(spark):
    rng, rows, expected = random.Random(4), [], {}
    for conv_id in range(12):
        paths, leaves = {None: []}, set()
        for msg_id in range(1 + 3 * conv_id):
            parent_id = max(0, msg_id - rng.randint(1, 4)) if msg_id else None
            text = "".join(
                rng.choices([*CONTROL_STRINGS, *"\\\\<[/s>🙂\n"], k=rng.randrange(7))
            )
            role = rng.choice(["user", "assistant", "system", "tool[/ROLE]"])
            rows.append(
                (conv_id, msg_id, parent_id, role, text, float(rng.randrange(3)))
            )
            paths[msg_id], leaves = [*paths[parent_id], rows[-1]], leaves - {
                parent_id
            } | {msg_id}
        mean_scores = {
            msg_id: sum(row[5] for row in paths[msg_id]) / len(paths[msg_id])
            for msg_id in leaves
        }
        ranked = sorted(
            (-mean_scores[msg_id], -len(paths[msg_id]), msg_id) for msg_id in leaves
        )
        for branch, (*_, leaf) in enumerate(ranked[:3], 1):
            expected[conv_id, branch] = [row[3:5] for row in paths[leaf]]
    formatted_df = format_reply_trees(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), 3, turns_per_part=4
    )
    assert collect_validated_conversations(formatted_df) == expected


def test_handles_cycles_orphans_and_duplicate_messages(spark):
    rows = [
        (1, 1, 2, "user", "in a circle", 1.0),
        (1, 2, 1, "user", "in a circle", 1.0),
        (1, 3, 2, "user", "below a circle", 9.0),
        (1, 4, 4, "user", "its own parent", 9.0),
        (1, 5, 77, None, None, float("nan")),
        (1, 6, 5, "assistant", "worse", 1.0),
        (1, 6, 5, "assistant", "better", 2.0),
        (1, 7, 5, "assistant", "not scored", None),
        (1, None, 5, "user", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "0 AS above", "0 AS turn"
    )
    assert collect_validated_conversations(format_reply_trees(messages_df, 5)) == {
        (1, 1): [("", ""), ("assistant", "better")],
        (1, 2): [("", ""), ("assistant", "not scored")],
    }


def test_linear_conversations_preserve_all_rows(spark):
    long_text = "x</s>" * 100_000
    rows = [
        (1, None, "user", "d"),
        (1, 7, "user", "b"),
        (1, 7, "user", "b"),
        (1, 2, "user", None),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (2, 0, "assistant", long_text)], TURNS_SCHEMA
    )
    assert collect_validated_conversations(
        format_reply_trees(turns_to_reply_trees(turns_df))
    ) == {
        (1, 1): [("user", ""), ("user", "b"), ("user", "b"), ("user", "d")],
        (2, 1): [("assistant", long_text)],
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        format_reply_trees(
            turns_to_reply_trees(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
