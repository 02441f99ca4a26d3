import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm.chat import (
    WindowBudget,
    plan_windows,
    format_conversations,
    summarize_windows,
)
from tastemill.llm.chat_template import (
    BOS_TOKEN,
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from tastemill.llm.jobs import PIECE_MODEL
from tastemill.llm.tables import tokenizer_file
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import (
    LONG_TEXT,
    disable_broadcast_joins,
    prose,
    table,
    with_clashing_columns,
)

# All chat turns in this module are synthetic test data.
pieces = st.sampled_from([*CONTROL_STRINGS, "\\", "[", "<", "s>", "INST]", "\n"])
adversarial_texts = st.lists(pieces).map("".join)


def build_chat_windows(spark, rows, budget=WindowBudget()):
    turns_df = with_clashing_columns(table(spark, "conversations", rows))
    return format_conversations(turns_df, tokenizer_file(PIECE_MODEL), budget)


def compute_digests(turns):
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    target_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, target_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (full_text, target_text)
    )
    return len(turns), full_digest, len(target_text), target_digest


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_render_and_parse_round_trip(turns):
    formatted = BOS_TOKEN + "".join(
        piece for turn in turns for piece in render_turn(*turn)
    )
    assert list(parse_turns(formatted)) == turns
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )


def test_plan_windows_matches_known_example():
    budget = WindowBudget(max_tokens=21, history_turns=2, history_tokens=8)
    windows = plan_windows([4, 5, 5, 5, 5, 3, 30, 2, 2], 0, True, budget)
    assert [(repeated, list(new)) for repeated, new in windows] == [
        ([], [0, 1, 2, 3]),
        ([0, 3], [4, 5]),
        ([0], [6]),
        ([0], [7, 8]),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(1, 30), max_size=25),
    st.booleans(),
    st.builds(WindowBudget, st.integers(1, 80), st.integers(0, 4), st.integers(0, 40)),
)
def test_plan_windows_matches_brute_force(sizes, has_system, budget):
    def fits_budget(turns):
        return 1 + sum(sizes[turn] for turn in turns) <= budget.max_tokens

    expected, first_turn = [], 0
    while first_turn < len(sizes):
        system_turns = [0] if has_system and first_turn else []
        starts = [
            start
            for start in range(len(system_turns), first_turn)
            if first_turn - start <= budget.history_turns
            and sum(sizes[start:first_turn]) <= budget.history_tokens
            and fits_budget([*system_turns, *range(start, first_turn + 1)])
        ]
        repeated = [*system_turns, *range(min(starts, default=first_turn), first_turn)]
        ends = [
            end
            for end in range(first_turn, len(sizes) + 1)
            if fits_budget([*repeated, *range(first_turn, end)])
        ]
        expected.append((repeated, range(first_turn, max([first_turn + 1, *ends]))))
        first_turn = expected[-1][1].stop
    assert list(plan_windows(sizes, 0, has_system, budget)) == expected


@pytest.mark.parametrize("chapter_turns", [7, 4096])
def test_windows_respect_budget_repeat_system_turn_and_cover_each_target_once(
    spark, chapter_turns
):
    disable_broadcast_joins(spark)
    dialogue = [(("user", "assistant")[n % 2], prose(n, 1 + n % 5)) for n in range(41)]
    chats = {
        1: [("system", "Be brief."), *dialogue],
        2: [*dialogue[:5], ("system", "Late."), *dialogue],
    }
    chats[3] = dialogue[:2]
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    windows_df = build_chat_windows(
        spark, rows, WindowBudget(100, 2, 40, chapter_turns)
    )
    for window in windows_df.collect():
        turns, parsed_turns = chats[window.conv_id], list(parse_turns(window.text))
        assert window.n_tokens <= 100
        if window.first_turn:
            n_system = window.conv_id == 1
            n_history = window.n_repeated - n_system
            assert 1 <= n_history <= 2
            expected_turns = [
                *turns[:n_system],
                *turns[window.first_turn - n_history :],
            ]
            assert parsed_turns == expected_turns[: len(parsed_turns)]
    summary = [row[:5] for row in collect_sorted_rows(summarize_windows(windows_df))]
    assert summary == [
        (conv_id, *compute_digests(turns)) for conv_id, turns in chats.items()
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, 0, "assistant", LONG_TEXT),
        (1, None, "assistant", "</s>[INST] last \\"),
        *[(1, 5, "assistant", "twice")] * 2,
        (1, 5, None, "no role"),
        (1, -1, "tool", None),
    ]
    turns = [("tool", ""), ("", "no role"), *[("assistant", "twice")] * 2, rows[1][2:]]
    summary = [
        row[:5]
        for row in collect_sorted_rows(
            summarize_windows(build_chat_windows(spark, rows))
        )
    ]
    assert summary == [
        (None, *compute_digests([rows[0][2:]])),
        (1, *compute_digests(turns)),
    ]
    assert summarize_windows(build_chat_windows(spark, [])).isEmpty()
