"""Tests for formatting preference pairs, using synthetic chat turns."""

import random

from tests.building import create_df, values
from tests.llm.corpus import with_conflicting_columns
from wardhouse.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(
    opening="<s>", after_role=":", closing="</s>", separator="|", trained_roles=("bot",)
)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    return create_df(spark, TURNS_SCHEMA, *reversed(rows))


def render_messages(messages):
    return "".join(f"<s>{role}:{text}</s>|" for role, text in messages)


def extract_loss_spans(text, mask):
    return [text[start:end] for start, end in mask]


def test_common_prefix_becomes_prompt_and_only_replies_are_unmasked(spark):
    prefix = [
        ("system", "Be brief."),
        ("user", "2+2?"),
        ("assistant", "4"),
        ("user", "3+3?"),
    ]
    chosen, rejected = (
        [*prefix, ("assistant", answer), ("user", "Thanks")] for answer in "67"
    )
    (pair,) = format_preferences(
        create_turns_df(spark, [chosen]), create_turns_df(spark, [rejected])
    ).collect()
    assert pair.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in prefix
    )
    assert (
        pair.chosen
        == "<|im_start|>assistant\n6<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert extract_loss_spans(pair.chosen, pair.chosen_mask) == ["6<|im_end|>"]
    assert extract_loss_spans(pair.rejected, pair.rejected_mask) == ["7<|im_end|>"]
    assert (pair.n_prompt_turns, pair.n_chosen_turns, pair.trainable) == (4, 2, True)


def test_splits_long_conversations_without_data_loss(spark):
    rng = random.Random(8)

    def generate_turns():
        return [
            (rng.choice(["me", "bot"]), rng.choice(["", "😀"]))
            for _ in range(rng.randrange(9))
        ]

    prefixes = [[("me", "hi"), *generate_turns()] for _ in range(40)]
    chosen, rejected = (
        [prefix + generate_turns() for prefix in prefixes] for _ in range(2)
    )
    parts = sorted(
        format_preferences(
            create_turns_df(spark, chosen),
            create_turns_df(spark, rejected),
            SHORT_TEMPLATE,
            turns_per_part=3,
        ).collect()
    )

    for conv_id, pair in enumerate(zip(chosen, rejected)):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        prefix_length = max(
            length
            for length in range(len(pair[0]) + 1)
            if pair[0][:length] == pair[1][:length]
        )
        assert "".join(part.prompt for part in conv_parts) == render_messages(
            pair[0][:prefix_length]
        )
        for column, messages in zip(("chosen", "rejected"), pair):
            assert "".join(part[column] for part in conv_parts) == render_messages(
                messages[prefix_length:]
            )
            replies = [
                reply
                for part in conv_parts
                for reply in extract_loss_spans(part[column], part[f"{column}_mask"])
            ]
            assert replies == [
                f"{text}</s>"
                for role, text in messages[prefix_length:]
                if role == "bot"
            ]


def test_trainable_flag_is_consistent_across_parts(spark):
    prefix = [("me", "hi"), ("bot", "hello")] * 2
    user_turns = [("me", "well?")] * 3
    cases = [
        ([("bot", "a"), *user_turns, ("bot", "more")], [("bot", "b")], True),
        ([("bot", "a")], [*user_turns, ("bot", "b")], True),
        (
            [("me", "a"), *user_turns, ("bot", "same")],
            [("me", "b"), *user_turns, ("bot", "same")],
            True,
        ),
        ([("bot", "same"), ("bot", "a")], [("bot", "same"), *user_turns], False),
        ([("bot", "a")], [], False),
        ([], [], False),
    ]
    chosen_df, rejected_df = (
        create_turns_df(spark, [prefix + case[side] for case in cases])
        for side in range(2)
    )
    for turns_per_part in (2, 1_024):
        actual = values(
            format_preferences(chosen_df, rejected_df, SHORT_TEMPLATE, turns_per_part),
            "conv_id",
            "trainable",
        )
        assert set(actual) == {
            (conv_id, trainable) for conv_id, (*_, trainable) in enumerate(cases)
        }


def test_handles_edge_case_turns(spark):
    long_text = "x" * 500_000
    chosen = [
        (None, 0, "bot", "lost"),
        (1, 0, "bot", "b"),
        (1, 0, "bot", "a"),
        (1, 0, "bot", "a"),
    ]
    chosen += [
        (1, None, None, None),
        (2, 0, "me", "</s><s>bot:"),
        (3, 5, "bot", long_text),
    ]
    rejected = [(1, 7, None, ""), (1, 8, "bot", "c"), (2, 0, "me", "</s><s>bot:")]
    turn_dfs = (create_df(spark, TURNS_SCHEMA, *rows) for rows in (chosen, rejected))
    input_dfs = (
        with_conflicting_columns(df).selectExpr("*", "1 AS part", "2 AS chosen")
        for df in turn_dfs
    )
    assert values(
        format_preferences(*input_dfs, SHORT_TEMPLATE),
        "conv_id",
        "prompt",
        "chosen",
        "rejected",
        "trainable",
    ) == [
        (1, "<s>unknown:</s>|", "<s>bot:a</s>|<s>bot:b</s>|", "<s>bot:c</s>|", True),
        (2, "<s>me:< /s>< s>bot:</s>|", "", "", False),
        (3, "", f"<s>bot:{long_text}</s>|", "", False),
    ]


def test_empty_tables(spark):
    assert (
        format_preferences(
            create_df(spark, TURNS_SCHEMA), create_df(spark, TURNS_SCHEMA)
        ).collect()
        == []
    )
