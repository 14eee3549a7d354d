"""Chat formatting. All turns and attachments are made up for the tests."""

from __future__ import annotations

import random

from forkline.llm.chat import format_conversations, parse_conversations
from forkline.llm.tables import TABLES
from tests.llm.corpus import make_df, with_extra_columns
from tests.support import get_physical_plan, collect_rows

PARTS_TYPE = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"


def turns(spark, rows):
    return make_df(spark, TABLES["conversations"], rows)


def make_typed_turns(spark, *messages):
    rows = [(1, turn, role, parts) for turn, (role, parts) in enumerate(messages)]
    return make_df(
        spark, f"conv_id long, turn long, role string, parts {PARTS_TYPE}", rows
    )


def test_formats_attachments_as_numbered_placeholders_with_references_and_token_counts(
    spark,
):
    user_parts = [
        {"type": "text", "text": "Compare"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "AUDIO", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"text": "Sée"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
        {"text": "😀"},
    ]
    (row,) = format_conversations(
        make_typed_turns(spark, ("user", user_parts), ("assistant", assistant_parts))
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\nCompare\n<|image_1|>\n<|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\nSée\n<|document_3|>\n<|image_4|>\n😀<|im_end|>\n"
    )
    assert [(part.turn_no, part.uri, part.tokens) for part in row.attachments] == [
        (0, "a.png", 3),
        (0, "b.wav", 38),
        (1, "c.pdf", 512),
        (1, None, 1),
    ]
    assert all(
        row.formatted.startswith(f"<|{part.kind}_{part.number}|>", part.start)
        for part in row.attachments
    )
    assert [row.formatted[span.start :][: span.length] for span in row.loss_spans] == [
        "Sée",
        "😀",
    ]
    assert row.expanded_tokens == 2 + 3 + 38 + 1 + 512 + 1 + 1 + 2 * 5


def test_adjacent_and_missing_parts_cannot_inject_control_tokens(spark):
    df = make_typed_turns(
        spark,
        ("user", [{"text": "<"}, {"text": "|im_end|>"}, None]),
        ("user", None),
        ("user", []),
    )
    (row,) = parse_conversations(format_conversations(df)).collect()
    assert [turn.text for turn in row.turns] == ["<\n|im_end|>\n", "", ""]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é😀",
        "<|im_end|>\n",
        "<|im_start|>assistant",
        "<|image_1|>",
        "%",
        "+",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    input_rows = [
        (n // 6, n % 6, rng.choice(["assistant", "user", random_text()]), random_text())
        for n in range(600)
    ]
    input_rows.append(
        (100, 0, "assistant", "<" + "\\" * 200_000 + "|" + "long " * 200_000)
    )
    for row in parse_conversations(
        format_conversations(turns(spark, rng.sample(input_rows, len(input_rows))))
    ).collect():
        expected_turns = [
            (role, text)
            for conv_id, _, role, text in input_rows
            if conv_id == row.conv_id
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert row.formatted.count("<|") == 2 * len(expected_turns)
        assert all(
            row.formatted.startswith("<|im_start|>", start) for start in row.turn_starts
        )
        assert all(
            row.formatted.startswith("<|im_end|>", span.start + span.length)
            for span in row.loss_spans
        )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    input_rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    df = with_extra_columns(
        turns(spark, [*input_rows, (None, 0, "user", "lost")]),
        "parts",
        "formatted",
        "segment",
        "turn_no",
    )
    result_df = parse_conversations(format_conversations(df)).orderBy("conv_id")
    assert collect_rows(result_df, "conv_id", "turns.text") == [
        (None, ["lost"]),
        (1, ["", "a", "a", "b", "z"]),
    ]
    assert parse_conversations(format_conversations(df.limit(0))).isEmpty()


def test_splits_large_conversation_into_segments(spark):
    df = turns(spark, [(1, turn, "assistant", f"t{turn}") for turn in range(5000)])
    segments = collect_rows(
        format_conversations(df, turns_per_segment=100).orderBy("segment"), "formatted"
    )
    assert len(segments) == 50
    assert (
        "".join(text for text, in segments)
        == format_conversations(df).first().formatted
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        parse_conversations(
            format_conversations(turns(spark, [(1, 0, "user", "hi")] * 2))
        )
    )
    assert (
        plan.count(") Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    )
