"""Test reply trees against a leaf-to-root reference traversal, and check that formatting round-trips.

All chat turns are synthetic.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stockwarden.llm.chat import (
    to_reply_chains,
    format_reply_trees,
    parse_turns,
    extract_loss_text,
)
from tests.llm.corpora import table
from tests.support import assert_same_rows, get_physical_plan

_ID_FIELDS = {"conv_id": "bigint", "message_id": "bigint", "parent_id": "bigint"}
MESSAGE_SCHEMA = {**_ID_FIELDS, "role": "string", "text": "string", "score": "double"}
TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def collect_conversations(conversations_df):
    formatted = F.col("formatted")
    columns = parse_turns(formatted), extract_loss_text(formatted, F.col("loss_spans"))
    rows = conversations_df.select("conv_id", "branch", *columns).collect()
    return [
        (conv_id, branch, list(map(tuple, turns)), loss_text)
        for conv_id, branch, turns, loss_text in rows
    ]


def expected_row(conv_id, branch, turns):
    return (
        conv_id,
        branch,
        turns,
        "".join(text for role, text in turns if role == "assistant"),
    )


def reference_conversations(messages, max_branches):
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        paths = []
        for leaf in tree.keys() - {message[2] for message in tree.values()}:
            path = [tree[leaf]]
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
            paths.append(
                (
                    -sum(message[5] for message in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for branch, (*_, path) in enumerate(sorted(paths)[:max_branches], 1):
            yield expected_row(conv_id, branch, [message[3:5] for message in path])


@pytest.mark.parametrize("session, branches", [("spark", None), ("spark_at_scale", 2)])
def test_top_ranked_paths_match_reference_across_tree_shapes(
    request, session, branches
):
    rng, messages = random.Random(15), []
    for conv_id, max_parent_offset in [(1, 1), (2, 3), (3, 50), (None, 2), (5, 1000)]:
        for message_id in range(37):
            parent_id = (
                max(message_id - rng.randint(1, max_parent_offset), 0)
                if message_id
                else None
            )
            role = rng.choice(["user", "assistant"])
            messages.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    role,
                    f"m{message_id}",
                    float(rng.randint(0, 3)),
                )
            )
    messages_df = table(request.getfixturevalue(session), MESSAGE_SCHEMA, messages)
    result = format_reply_trees(messages_df, branches)
    assert "Python" not in get_physical_plan(
        result
    ) and "InArrow" not in get_physical_plan(result)
    assert_same_rows(
        collect_conversations(result), reference_conversations(messages, branches)
    )


def test_handles_orphans_cycles_duplicate_ids_and_nulls(spark):
    messages = [
        *[(1, 1, 99, "user", "orphan"), (1, 2, 1, "assistant", "low", 1.0)] * 2,
        (1, 2, 1, "assistant", "high", 2.0),
        *[
            (2, 1, 2, "user", "loop"),
            (2, 2, 1, "user", "loop"),
            (2, 3, 2, "user", "under a loop"),
        ],
        *[(3, 1, 1, "user", "its own parent"), (4, None, None, None, None)],
    ]
    result = (
        format_reply_trees(table(spark, MESSAGE_SCHEMA, messages))
        .orderBy("conv_id")
        .collect()
    )
    text = "<|im_start|>user\norphan<|im_end|>\n<|im_start|>assistant\nhigh<|im_end|>\n"
    empty_turn = "<|im_start|>\n<|im_end|>\n"
    assert result == [
        (1, 1, 2, 1.0, text, [(56, 4)]),
        (4, 1, None, 0.0, empty_turn, []),
    ]


def test_text_and_roles_round_trip_without_turn_injection(spark):
    rng = random.Random(16)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "%0A",
        "%",
        "$1",
        "🙂",
        "assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def generate_turns():
        return [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]

    conversations = [generate_turns() for _ in range(150)] + [
        [("assistant", "<" + "\\" * 500_000 + "|")]
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    result = format_reply_trees(to_reply_chains(table(spark, TURN_SCHEMA, rows)))
    expected = [
        expected_row(conv_id, 1, turns) for conv_id, turns in enumerate(conversations)
    ]
    assert_same_rows(collect_conversations(result), expected)


def test_extracts_loss_text_from_very_long_conversation(spark):
    rng = random.Random(21)
    formatted = "".join(rng.choices("ab é🙂\n\r\u2028", k=1 << 22))
    spans = [(start, rng.choice([0, 1, 30])) for start in range(0, len(formatted), 64)]
    spans += [
        (255, 2),
        (256, 256),
        (100, 70_000),
        (len(formatted) - 1, 1),
        (len(formatted), 0),
    ]
    schema = "formatted string, spans array<struct<start: int, length: int>>"
    df = spark.createDataFrame([(formatted, spans)], schema)
    ((loss_text,),) = df.select(
        extract_loss_text(F.col("formatted"), F.col("spans"))
    ).collect()
    assert loss_text == "".join(
        formatted[start : start + length] for start, length in spans
    )


def test_reply_chains_keep_duplicates_and_sort_null_turns_last(spark):
    rows = [(1, None, "user", "z"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [(1, 2, "x", None)] * 2
    ((*_, turns, _),) = collect_conversations(
        format_reply_trees(to_reply_chains(table(spark, TURN_SCHEMA, rows)))
    )
    assert turns == [("x", ""), ("x", ""), ("user", "a"), ("user", "b"), ("user", "z")]


def test_handles_empty_input(spark):
    assert format_reply_trees(table(spark, MESSAGE_SCHEMA, [])).collect() == []
