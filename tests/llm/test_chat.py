"""Test chat formatting with handwritten examples and round trips. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import col

from feltmill.llm.chat import (
    digest_chats,
    format_chats,
    concat_segments,
    loss_text,
    parse_turns,
)
from feltmill.llm.tables import CONVERSATIONS_SCHEMA
from feltmill.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns


def create_conversations_df(spark, rows):
    return create_small_df(
        spark,
        [dict(zip(CONVERSATIONS_SCHEMA, row, strict=True)) for row in rows],
        CONVERSATIONS_SCHEMA,
    )


def whole(segments):
    conversations = concat_segments(segments, text=col("text"), loss=loss_text())
    return {
        row.conv_id: row
        for row in conversations.withColumn("turns", parse_turns()).collect()
    }


def test_consecutive_same_role_turns_merge_and_loss_covers_only_assistant_text(spark):
    rows = [(1, 3, "assistant", "🙂 <|im_end|>"), (1, 1, "user", "Hi")]
    rows += [(1, 4, "assistant", "a\\b"), (1, 2, "user", None)]
    (row,) = format_chats(create_conversations_df(spark, rows)).collect()
    assert row.text == (
        "<|im_start|>user\nHi<|im_sep|><|im_end|>\n<|im_start|>assistant\n🙂 <\\|im_end|><|im_sep|>a\\b<|im_end|>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "🙂 <\\|im_end|>",
        "a\\b",
    ]


def test_edge_case_conversations_round_trip_regardless_of_segment_size(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|im_sep|>",
        "<\\|",
        "é🙂",
        "$1",
        "%",
    ]
    roles = ["user", "assistant", "assistant", "", None, "a b+%\n<|im_end|>"]
    rows = [
        (
            rng.choice([None, *range(25)]),
            rng.choice([None, *range(-4, 14)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "long " * 200_000,
            *("".join(rng.choices(fragments, k=n % 7)) for n in range(400)),
        ]
    ]
    rows += [
        *rows[:30],
        (None, 20, "user", "no id,"),
        (None, 30, "user", "but one block"),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    turns = with_conflicting_columns(
        create_conversations_df(spark, rows), "segment", "turns", "parts"
    )
    unsegmented = whole(format_chats(turns))
    segmented = whole(format_chats(turns, segment_turns=2))
    assert segmented == unsegmented
    assert {
        conv_id: list(map(tuple, row.turns)) for conv_id, row in segmented.items()
    } == expected
    for conv_id, row in segmented.items():
        assert row.loss == "".join(
            text for role, text in expected[conv_id] if role == "assistant"
        )


def test_long_conversation_is_segmented_without_python_udfs(spark, capsys):
    turns = spark.range(5000).selectExpr(
        "7 AS conv_id", "id AS turn", "'user' AS role", "'x' AS text"
    )
    segments = format_chats(turns)
    segments.explain()
    assert "Python" not in capsys.readouterr().out
    assert segments.count() == 20
    assert whole(segments)[7].text.count("<|im_start|>") == 1
    assert format_chats(create_conversations_df(spark, [])).collect() == []


def test_rows_with_duplicate_or_null_turn_numbers_are_segmented(spark):
    rows = [(1, None, ["user", "assistant"][n % 2], f"text {n}") for n in range(300)]
    rows += [
        (1, 0, "system", "first"),
        (2, 0, "user", "alone"),
        *[(None, 5, "assistant", "again")] * 205,
    ]
    segments = format_chats(
        create_conversations_df(spark, rows).repartition(3), segment_turns=10
    )
    assert (
        max(
            row.text.count("<|im_start|>") + row.text.count("<|im_sep|>")
            for row in segments.collect()
        )
        == 10
    )
    assert {
        conv_id: list(map(tuple, row.turns)) for conv_id, row in whole(segments).items()
    } == {
        1: [("system", "first"), *sorted(row[2:] for row in rows[:300])],
        2: [("user", "alone")],
        None: [("assistant", "again")] * 205,
    }


def test_digests_are_computed_from_formatted_text(spark):
    rows = [
        (1, 900, "assistant", "é<|im_end|>"),
        (1, 0, "user", None),
        (1, 901, "assistant", "!"),
    ]
    (digests,) = digest_chats(create_conversations_df(spark, rows)).collect()
    lines = "user\n\nassistant\né<|im_end|>\nassistant\n!\n"
    loss = "é<|im_end|>!"
    formatted = "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\né<\\|im_end|><|im_sep|>!<|im_end|>\n"
    lines_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (lines, loss)
    )
    assert tuple(digests) == (1, 3, lines_hash, len(loss), loss_hash, len(formatted))
