"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.chat import (
    INSTRUCT,
    PART_CHARS,
    ChatTemplate,
    format_chats,
    render_with_spans,
    parse_instruct,
)

SCHEMA = "conv_id long, turn long, role string, text string, block string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*INSTRUCT.control_strings, *"\\[]</>AB\n😀", "INST]", "s>"]),
    max_size=6,
).map("".join)


def extract_span_texts(formatted, template=INSTRUCT):
    spans = formatted["spans"]
    return [
        template.unescape(formatted["text"][s["text_start"] : s["text_end"]])
        for s in spans
    ]


def concat_conversation_parts(parts):
    """Concatenate a conversation's parts, shifting span offsets to index into the full text."""
    text, spans = "", []
    for part in sorted(parts, key=lambda part: (part["block"], part["part"])):
        for span in part["spans"]:
            offset_keys = (name for name in span if name.endswith(("start", "end")))
            spans.append(
                span
                | {k: span[k] + len(text) for k in offset_keys if span[k] is not None}
            )
        text += part["text"]
    rewrites_history = any(part["rewrites_history"] for part in parts)
    return {"text": text, "rewrites_history": rewrites_history, "spans": spans}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_turns_round_trip_with_contiguous_spans(turns):
    formatted = render_with_spans(INSTRUCT, turns, ["assistant"])
    assert parse_instruct(formatted["text"]) == turns
    assert extract_span_texts(formatted) == [text for _, text in turns]
    assert not formatted["rewrites_history"]
    boundaries = [0, *(span["end"] for span in formatted["spans"])]
    assert [span["start"] for span in formatted["spans"]] == boundaries[:-1]
    assert boundaries[-1] == len(formatted["text"])


def test_infers_spans_for_template_that_numbers_and_trims_turns():
    template = ChatTemplate(
        lambda turns: "".join(
            f"{n}. {role}: {t.strip()};" for n, (role, t) in enumerate(turns)
        )
    )
    formatted = render_with_spans(
        template, [("user", " user "), ("assistant", "A;")], ["assistant"]
    )
    assert extract_span_texts(formatted) == ["user", "A;"]
    assert [span["loss"] for span in formatted["spans"]] == [False, True]


def test_detects_template_that_drops_earlier_reasoning():
    def render(turns):
        visible_turns = [
            (role, text.rpartition("|")[2]) for role, text in turns[:-1]
        ] + list(turns[-1:])
        return "".join(f"<{role}>{text}</>" for role, text in visible_turns)

    turns = [
        ("user", "q"),
        ("assistant", "hmm|one"),
        ("user", "q"),
        ("assistant", "hmm|two"),
    ]
    formatted = render_with_spans(ChatTemplate(render), turns, ["assistant"])
    assert formatted["rewrites_history"]
    assert extract_span_texts(formatted) == ["q", "one", "q", "hmm|two"]
    assert not render_with_spans(ChatTemplate(render), turns[:2], ["assistant"])[
        "rewrites_history"
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(None, 0, "tool", "x" * 100_000)] * 2
    turns_df = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    assert {
        row.conv_id: parse_instruct(row.text)
        for row in format_chats(turns_df).collect()
    } == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("tool", "x" * 100_000)] * 2,
    }


def test_splits_long_conversation_into_bounded_parts(spark):
    turn_numbers = [*range(25), *[25] * 12]
    turns_df = spark.createDataFrame(
        [(7, n, "assistant", f"t{n}", "") for n in turn_numbers], SCHEMA
    )
    parts = (
        format_chats(turns_df, block_turns=10)
        .orderBy("block", "part")
        .toArrow()
        .to_pylist()
    )
    block_sizes = [(part["block"], len(part["spans"])) for part in parts]
    assert block_sizes == [(0, 10), (1, 10), (2, 10), (3, 7)]
    assert [text for part in parts for text in extract_span_texts(part)] == [
        f"t{n}" for n in turn_numbers
    ]


def test_short_conversation_is_not_split_regardless_of_turn_numbering(spark):
    turn_numbers = {
        1: [-1, 0, 9, 10],
        2: [1_600_000_000, 1_600_000_060],
        None: range(0, 22, 2),
    }
    rows = [
        (conv_id, n, "user", f"t{n}", "")
        for conv_id, numbers in turn_numbers.items()
        for n in numbers
    ]
    parts = format_chats(spark.createDataFrame(rows, SCHEMA), block_turns=10).collect()
    assert {(part.conv_id, part.block): len(part.spans) for part in parts} == {
        (1, 0): 4,
        (2, 0): 2,
        (None, 0): 10,
        (None, 1): 1,
    }


@pytest.mark.parametrize("kind", ["instruct", "numbering", "looking back"])
def test_concatenated_parts_match_full_rendering(spark, kind):
    def render_numbered(turns):
        return "".join(f"{n}. {role}: {text};" for n, (role, text) in enumerate(turns))

    def render_with_lookback(turns):
        texts = [text for _, text in turns]
        return "".join(
            f"{texts[:1][:n]}{texts[:n][-5:]}<{t}>" for n, t in enumerate(texts)
        )

    template = INSTRUCT if kind == "instruct" else ChatTemplate(render_numbered)
    if kind == "looking back":
        template = ChatTemplate(render_with_lookback, context_turns=5)
    turn_numbers = {
        1: [*range(-3, 60_000, 5000), None, None],
        None: [5] * 9,
        3: [0, None],
    }
    rows = [
        (conv_id, turn, "user" if n < 6 else "zed", f"t{n:02}", "")
        for conv_id, numbers in turn_numbers.items()
        for n, turn in enumerate(numbers)
    ]
    rows += rows[-3:-2] * 6
    turns_df = spark.createDataFrame(rows[::-1], SCHEMA)
    parts = (
        format_chats(turns_df, template, ["zed"], block_turns=4).toArrow().to_pylist()
    )
    for conv_id, n_parts in {1: 4, None: 4, 3: 1}.items():
        conv_parts = [part for part in parts if part["conv_id"] == conv_id]
        expected = render_with_spans(
            template, [row[2:4] for row in rows if row[0] == conv_id], ["zed"]
        )
        assert concat_conversation_parts(conv_parts) == expected
        assert len(conv_parts) == n_parts


@pytest.mark.parametrize("context_turns", [None, 1])
def test_detects_history_rewrite_across_block_boundary(spark, context_turns):
    def render(turns):
        visible_turns = [
            (role, text.rpartition("|")[2]) for role, text in turns[:-1]
        ] + list(turns[-1:])
        return "".join(f"<{role}>{text}</>" for role, text in visible_turns)

    template = ChatTemplate(render)
    if context_turns:
        template = replace(template, context_turns=context_turns)
    messages = {
        None: ["a", "b", "c", "hmm|d", "e", "f"],
        2: ["a", "b", "c", "d", "e", "hmm|f"],
    }
    rows = [
        (conv_id, n, "assistant", t, "")
        for conv_id in messages
        for n, t in enumerate(messages[conv_id])
    ]
    result_df = format_chats(
        spark.createDataFrame(rows, SCHEMA), template, block_turns=4
    )
    parts = result_df.toArrow().to_pylist()
    for conv_id, texts in messages.items():
        expected = render_with_spans(
            template, [("assistant", text) for text in texts], ["assistant"]
        )
        assert expected["rewrites_history"] == (conv_id is None)
        assert (
            concat_conversation_parts(
                [part for part in parts if part["conv_id"] == conv_id]
            )
            == expected
        )


def test_split_at_character_limit_does_not_start_new_conversation(spark):
    turns = [("user", "q" * PART_CHARS), ("assistant", "a"), ("user", "b")]
    turns_df = spark.createDataFrame(
        [(1, n, *turn, "") for n, turn in enumerate(turns)], SCHEMA
    )
    parts = format_chats(turns_df).orderBy("block", "part").toArrow().to_pylist()
    assert [part["text"][:9] for part in parts] == ["<s>[INST]", "[ANSWER]a"]
    assert concat_conversation_parts(parts) == render_with_spans(
        INSTRUCT, turns, ["assistant"]
    )


def test_empty_input(spark):
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
