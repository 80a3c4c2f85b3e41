"""All chat turns in this file are synthetic test data."""

import random
from statistics import mean
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from ledgertide.llm import chat
from tests.builders import values

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_conversations(formatted_df) -> list:
    text_col = F.col("formatted")
    turns_col = chat.parse_turns(text_col)
    loss_col = chat.extract_loss_text(text_col, F.col("loss_spans"))
    df = formatted_df.select("conv_id", "rank", turns_col, loss_col).orderBy(
        "conv_id", "rank"
    )
    return [
        (conv_id, rank, list(map(tuple, turns)), loss_text)
        for conv_id, rank, turns, loss_text in values(df)
    ]


def reference_ranked_paths(tree: list[tuple]) -> list[list[tuple]]:
    by_id, paths = {row[1]: row for row in tree}, []
    for leaf in by_id.keys() - {row[2] for row in tree}:
        path = [by_id[leaf]]
        while path[0][2] in by_id:
            path.insert(0, by_id[path[0][2]])
        scores = [row[5] for row in path if row[5] is not None]
        paths.append(
            ((-mean(scores) if scores else float("inf"), -len(path), leaf), path)
        )
    return [path for _, path in sorted(paths)]


# Lower the threshold so that about half of the trees take the large-tree code path.
@patch.object(chat, "SMALL_TREE_ROWS", 20)
@pytest.mark.parametrize("branches", [2, None])
def test_selected_paths_match_reference_traversal(spark, branches):
    rng, rows, expected = random.Random(4), [], []
    for conv_id in range(12):
        tree = []
        for message_id in range(rng.randrange(1, 40)):
            parent_id = (
                rng.randrange(max(0, message_id - 4), message_id)
                if message_id
                else None
            )
            role = rng.choice(["user", "assistant"])
            score = rng.choice([None, 0.0, 1.0, 4.0])
            tree.append(
                (conv_id, message_id, parent_id, role, f"m{message_id};", score)
            )
        rows += tree
        for rank, path in enumerate(reference_ranked_paths(tree)[:branches], 1):
            loss_text = "".join(row[4] for row in path if row[3] == "assistant")
            expected.append((conv_id, rank, [row[3:5] for row in path], loss_text))
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(2)
    assert (
        collect_conversations(chat.format_reply_trees(messages, branches)) == expected
    )


def test_texts_containing_delimiters_round_trip(spark):
    rng = random.Random(5)
    fragments = [
        *"<\\/>",
        "turn>",
        "text>",
        "<turn>",
        "</turn>\n",
        "<text>",
        "\U0001f600",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)]
    texts.append("long " * 200_000)
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(2)
    assert collect_conversations(chat.format_chat_logs(turns)) == [
        (conv_id, 1, [(text, text), ("assistant", text)], text)
        for conv_id, text in enumerate(texts)
    ]


def test_reply_trees_handle_orphans_cycles_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, 1, 99, "user", None, None),
        (None, 2, 1, "assistant", "worse", 1.0),
        (None, 2, 1, "assistant", "better", 2.0),
        (None, 2, 1, "assistant", "better", 2.0),
        (1, 1, 2, "user", "circle", 9.0),
        (1, 2, 1, "user", "circle", 9.0),
        (1, 3, 2, "user", "below a circle", 9.0),
        (1, 4, 4, "user", "own parent", 9.0),
        (1, None, None, None, "alone", float("nan")),
    ]
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA).coalesce(1)
    conflicting_cols = dict.fromkeys(
        ["node", "above", "depth", "place", "formatted"], F.lit("x")
    )
    assert collect_conversations(
        chat.format_reply_trees(messages.withColumns(conflicting_cols), None)
    ) == [
        (None, 1, [("user", ""), ("assistant", "better")], "better"),
        (1, 1, [("", "alone")], ""),
    ]


def test_flat_logs_keep_all_rows_and_sort_null_turns_last(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 5, "user", "b"),
        (1, 5, "user", "b"),
        (1, 5, None, "c"),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(1)
    ((_, _, parsed_turns, _),) = collect_conversations(chat.format_chat_logs(turns))
    assert parsed_turns == [("", "c"), ("user", "b"), ("user", "b"), ("user", "z")]
    assert collect_conversations(chat.format_chat_logs(turns.limit(0))) == []


@patch.object(chat, "SMALL_TREE_ROWS", 3)
def test_long_and_short_logs_agree_on_gaps_duplicates_and_conflicting_columns(spark):
    turn_rows = [
        (-4, "user", "a"),
        (7, "assistant", "b"),
        (7, "assistant", "b"),
        (None, "user", "c"),
    ]
    sizes = {None: 4, 1: 3, 2: 4}
    rows = [
        (conv_id, *row)
        for conv_id, size in sizes.items()
        for row in reversed(turn_rows[:size])
    ]
    conflicting_cols = dict.fromkeys(
        ["message_id", "parent_id", "score", "tree", "count"], F.lit("x")
    )
    turns = (
        spark.createDataFrame(rows, TURNS_SCHEMA)
        .coalesce(1)
        .withColumns(conflicting_cols)
    )
    assert collect_conversations(chat.format_chat_logs(turns)) == [
        (conv_id, 1, [row[1:] for row in turn_rows[:size]], "bb")
        for conv_id, size in sizes.items()
    ]
