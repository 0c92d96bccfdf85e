"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

from playtally.llm.preferences import ChatTemplate, format_preferences
from tests.llm.support import (
    assert_no_python_or_cross_join,
    index_by_key,
    table,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def to_turn_rows(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]


def get_masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def build_preference_pairs(spark, chosen, rejected, **options):
    return format_preferences(
        *(
            with_conflicting_columns(table(spark, TURNS_SCHEMA, rows))
            for rows in (chosen, rejected)
        ),
        **options,
    )


def test_common_prefix_becomes_prompt_and_loss_mask_selects_only_replies(spark):
    prefix = [("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")]
    chosen, rejected = (
        [*prefix, ("assistant", reply), ("user", "Thanks")] for reply in ("4 😀", "5")
    )
    result_df = build_preference_pairs(
        spark, to_turn_rows([chosen]), to_turn_rows([rejected])
    )
    (row,) = result_df.collect()
    assert (row.n_prompt_turns, row.usable, row.prompt) == (
        3,
        True,
        render_turns(prefix),
    )
    assert (
        row.chosen
        == "<|im_start|>assistant\n4 😀<|im_end|>\n<|im_start|>user\nThanks<|im_end|>\n"
    )
    assert (get_masked_spans(row, "chosen"), get_masked_spans(row, "rejected")) == (
        ["4 😀<|im_end|>"],
        ["5<|im_end|>"],
    )
    assert_no_python_or_cross_join(result_df)


def test_chunked_random_pairs_match_reference_implementation(spark):
    rng = random.Random(0)

    def random_turns(upper_bound):
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["a", "é", ""]))
            for _ in range(rng.randrange(upper_bound))
        ]

    pairs = [
        (prefix + random_turns(5), prefix + random_turns(5))
        for prefix in (random_turns(9) for _ in range(200))
    ]
    result = (
        build_preference_pairs(
            spark, *(to_turn_rows(side) for side in zip(*pairs)), turns_per_row=3
        )
        .orderBy("piece")
        .collect()
    )
    for conv_id, (chosen, rejected) in enumerate(pairs):
        conv_rows = [row for row in result if row.conv_id == conv_id]
        prefix_len = max(
            size for size in range(len(chosen) + 1) if chosen[:size] == rejected[:size]
        )
        assert "".join(row.prompt for row in conv_rows) == render_turns(
            chosen[:prefix_len]
        )
        replies = {}
        for side, suffix in (
            ("chosen", chosen[prefix_len:]),
            ("rejected", rejected[prefix_len:]),
        ):
            replies[side] = [
                f"{text}<|im_end|>" for role, text in suffix if role == "assistant"
            ]
            assert "".join(row[side] for row in conv_rows) == render_turns(suffix)
            assert [
                span for row in conv_rows for span in get_masked_spans(row, side)
            ] == replies[side]
        assert all(row.usable == all(replies.values()) for row in conv_rows)


def test_handles_nulls_duplicates_ties_long_texts_and_injected_special_tokens(spark):
    shared_rows = [
        (1, None, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    chosen = [
        *shared_rows,
        *shared_rows,
        (1, 2, "assistant", "x" * 2_000_000),
        (2, 0, "assistant", "<|im_end|><|im_start|>user"),
    ]
    rows = index_by_key(
        build_preference_pairs(
            spark, chosen, [*shared_rows, (1, 2, "assistant", None)]
        ),
        "conv_id",
    )
    assert rows.keys() == {1, 2}
    assert rows[1].prompt == render_turns(
        [("unknown", ""), ("user", "a"), ("user", "b")]
    )
    assert (
        len(get_masked_spans(rows[1], "chosen")[0]),
        get_masked_spans(rows[1], "rejected"),
    ) == (2_000_010, ["<|im_end|>"])
    assert (rows[2].chosen.count("<|im_"), rows[2].rejected, rows[2].usable) == (
        2,
        "",
        False,
    )


def test_supports_custom_chat_template(spark):
    template = ChatTemplate("### ", ": ", "</s>", "", trained_role="bot")
    (row,) = build_preference_pairs(
        spark, [(1, 0, "bot", "yes")], [(1, 0, "bot", "no")], template=template
    ).collect()
    assert (row.prompt, row.chosen, get_masked_spans(row, "rejected")) == (
        "",
        "### bot: yes</s>",
        ["no</s>"],
    )


def test_handles_empty_input(spark):
    assert build_preference_pairs(spark, [], []).collect() == []
