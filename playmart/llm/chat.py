"""Format conversations with any chat template and locate each turn in the output.

A template is treated as an opaque function from turns to text. It renders successively longer
prefixes of a conversation, and the text that each rendering appends is that turn's span. Rendering
the turn again with two probe texts separates its text from its markers. If a rendering does not
start with the previous one, the template rewrites history, and the texts are located in the final
rendering instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from math import inf
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import int_div
from playmart.llm.batches import arrow_schema, iter_slices, sanitize_text
from playmart.operators.joins import join_skewed
from playmart.operators.keys import with_ordered_identity
from playmart.scratch import materialize

Turn = tuple[str, str]

PROBE_TEXTS = ("A", "B")
BLOCK_TURNS = 1024
PART_CHARS = 4_000_000
CHARS_PER_BATCH = 1_000_000
FORMATTED_SCHEMA = (
    "block long, part int, text string, rewrites_history boolean, spans array<struct<role: string, "
    "start: long, end: long, text_start: long, text_end: long, loss: boolean>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A function that renders ``(role, text)`` pairs as text, and its reserved control strings.

    Roles and texts are escaped before they are passed to ``render``: backslashes are doubled, and a
    backslash is inserted after the first character of every control string.

    Setting ``context_turns`` declares that what a turn appends or rewrites depends only on the
    conversation's first turn and that many preceding turns. If unset, all earlier turns are used.
    """

    render: Callable[[Sequence[Turn]], str]
    control_strings: tuple[str, ...] = ()
    context_turns: int | None = None

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if self.context_turns is not None and self.context_turns < 0:
            raise ValueError("context_turns must not be negative")

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text``. Reversible with ``unescape``."""
        return self._escapable.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    @cached_property
    def _escapable(self) -> re.Pattern:
        patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        return re.compile("|".join((r"\\", *patterns)))


# Markers around each role's text in the instruct format. Other roles are written out by name.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")


def _render_instruct(turns: Sequence[Turn]) -> str:
    parts = [BOS_TOKEN]
    for role, text in turns:
        opening, closing = ROLE_MARKERS.get(role) or (
            role.join(CUSTOM_ROLE_MARKERS[:2]),
            CUSTOM_ROLE_MARKERS[2],
        )
        parts += (opening, text, closing)
    return "".join(parts)


INSTRUCT = ChatTemplate(
    _render_instruct,
    (BOS_TOKEN, *sum(ROLE_MARKERS.values(), ()), *CUSTOM_ROLE_MARKERS),
    context_turns=0,
)


def parse_instruct(formatted: str) -> list[Turn]:
    """Parse text in the ``INSTRUCT`` format into turns, using only its markers."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    _, *segments = re.split(
        f"({'|'.join(map(re.escape, INSTRUCT.control_strings))})", formatted
    )
    turns, custom_role = [], ""
    for marker, content in zip(segments[::2], map(INSTRUCT.unescape, segments[1::2])):
        if marker == CUSTOM_ROLE_MARKERS[0]:
            custom_role = content
        elif marker in role_by_marker or marker == CUSTOM_ROLE_MARKERS[1]:
            turns.append((role_by_marker.get(marker, custom_role), content))
    return turns


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Sequence[str] = ("assistant",),
    id_col: str = "conv_id",
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Format rows of ``turn``, ``role`` and ``text`` into one training text per conversation.

    The result contains the id, the ``text``, a ``rewrites_history`` flag, and ``spans`` with one
    entry per turn. Offsets are in code points and end-exclusive. ``start`` and ``end`` include the
    turn's markers and are null if history was rewritten. ``text_start`` and ``text_end`` delimit
    its escaped text, which is included in the loss mask if ``loss`` is set.

    A conversation with more than ``block_turns`` turns is split across several output rows. Each
    ``block`` has up to that many turns and is formatted independently, with the earlier turns that
    the template needs as context. A block is split into a new ``part`` about every ``PART_CHARS``
    characters. A part contains only the text that its own turns append, and its spans are relative
    to its own start. Concatenating the parts in order gives the rendering of the full conversation.

    If the template sets ``context_turns``, each task holds only a bounded portion of a
    conversation. A conversation whose history is rewritten cannot be split, so a single task
    formats it as one row.

    Null roles and texts become empty strings, and null ids form one conversation. Null turn numbers
    sort last. Ties are broken by role and text, and duplicate rows are kept.
    """
    turns_df = turns.select(
        F.struct(F.col(id_col).alias("id")).alias("chat"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )

    def format_unsplit(df: DataFrame) -> DataFrame:
        single_block_df = df.withColumns(
            {"block": F.lit(0).cast("long"), "own": F.lit(True)}
        )
        return _format_blocks(single_block_df, template, loss_roles, inf)

    long_chats_df = materialize(
        turns_df.groupBy("chat")
        .agg(
            F.count("*").alias("n_turns"),
            F.sum(F.octet_length("text")).alias("n_bytes"),
        )
        .filter((F.col("n_turns") > block_turns) | (F.col("n_bytes") > PART_CHARS))
        .select("chat")
    )
    if long_chats_df.isEmpty():
        return format_unsplit(turns_df).withColumnRenamed("id", id_col)
    long_chat_turns_df = join_skewed(turns_df, long_chats_df, "chat", "left_semi")
    blocks_df = _assign_blocks(long_chat_turns_df, block_turns, template.context_turns)
    parts_df = materialize(_format_blocks(blocks_df, template, loss_roles, PART_CHARS))
    parts_df = parts_df.withColumn("chat", F.struct("id"))
    splittable_chats_df = long_chats_df.join(
        parts_df.filter("rewrites_history"), "chat", "left_anti"
    )
    return (
        format_unsplit(join_skewed(turns_df, splittable_chats_df, "chat", "left_anti"))
        .unionByName(
            join_skewed(parts_df, splittable_chats_df, "chat", "left_semi").drop("chat")
        )
        .withColumnRenamed("id", id_col)
    )


def render_with_spans(
    template: ChatTemplate,
    turns: Sequence[Turn],
    loss_roles: Sequence[str],
    history: Sequence[Turn] = (),
) -> dict:
    """Render ``turns`` after ``history`` and return ``text``, ``rewrites_history`` and ``spans``.

    The text is only what ``turns`` append, unless they rewrite history, in which case it is the
    full rendering of both.
    """
    escaped = [
        (template.escape(role), template.escape(text))
        for role, text in (*history, *turns)
    ]
    turn_indices = range(len(history), len(escaped))
    spans, rendered = [], template.render(escaped[: len(history)]) if history else ""
    base_offset = len(rendered)
    for turn_idx in turn_indices:
        previous, rendered = rendered, template.render(escaped[: turn_idx + 1])
        if not rendered.startswith(previous):
            base_offset, rendered = 0, template.render(escaped)
            spans = [
                (None, None, *_find_text_span(template, escaped, i, rendered, 0))
                for i in turn_indices
            ]
            break
        text_span = _find_text_span(
            template, escaped[: turn_idx + 1], turn_idx, rendered, len(previous)
        )
        spans.append(
            [
                offset - base_offset
                for offset in (len(previous), len(rendered), *text_span)
            ]
        )
    span_fields = ("start", "end", "text_start", "text_end")
    return {
        "text": rendered[base_offset:],
        "rewrites_history": any(span[0] is None for span in spans),
        "spans": [
            {"role": role, **dict(zip(span_fields, span)), "loss": role in loss_roles}
            for (role, _), span in zip(turns, spans)
        ],
    }


def _assign_blocks(
    df: DataFrame, block_turns: int, context_turns: int | None
) -> DataFrame:
    """Assign each row a ``block`` by position and copy it to later blocks that need it as context.

    ``own`` is false for the copies.
    """
    numbered_df = with_ordered_identity(df, "row")
    bounds_df = numbered_df.groupBy("chat").agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    position = F.col("row") - F.col("first")
    last_dependent = F.col("last") - F.col("first")
    if context_turns is not None:
        last_dependent = F.when(position == 0, last_dependent).otherwise(
            F.least(position + context_turns, last_dependent)
        )
    own_block = int_div(position, block_turns)
    return (
        join_skewed(numbered_df, bounds_df, "chat")
        .withColumn(
            "block",
            F.explode(F.sequence(own_block, int_div(last_dependent, block_turns))),
        )
        .withColumn("own", F.col("block") == own_block)
    )


def _format_blocks(
    df: DataFrame, template: ChatTemplate, loss_roles: Sequence[str], part_chars: float
) -> DataFrame:
    """Format each block's ``own`` rows after its context rows, in parts of about ``part_chars``."""
    df = df.select("chat.id", "block", "own", "unnumbered", "turn", "role", "text")
    output_ddl = f"id {df.schema['id'].dataType.simpleString()}, {FORMATTED_SCHEMA}"
    schema = arrow_schema(output_ddl)

    def format_block(records):
        history = []
        for is_own, group in groupby(records, lambda record: record[2]):
            for part, chunk in enumerate(
                _chunk_turns((record[3:] for record in group), part_chars)
            ):
                if is_own:
                    yield {
                        "part": part,
                        **render_with_spans(template, chunk, loss_roles, history),
                    }
                history += chunk
                if template.context_turns is not None:
                    del history[1 : max(len(history) - template.context_turns, 1)]

    def format_partition(batches):
        records = (
            r for c in iter_slices(batches) for r in zip(*(a.to_pylist() for a in c))
        )
        buffer, n_chars = [], 0
        for (chat_id, block), group in groupby(records, lambda record: record[:2]):
            for formatted in format_block(group):
                buffer.append({"id": chat_id, "block": block, **formatted})
                n_chars += len(formatted["text"]) + 1
                if n_chars >= CHARS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return (
        df.repartition("id", "block")
        .sortWithinPartitions(*df.columns)
        .drop("unnumbered", "turn")
        .mapInArrow(format_partition, output_ddl)
    )


def _find_text_span(
    template: ChatTemplate,
    turns: list[Turn],
    turn_idx: int,
    rendered: str,
    search_start: int,
) -> tuple[int, int]:
    """Locate the text of turn ``turn_idx`` in ``rendered`` by diffing against probe renderings.

    Characters before ``search_start`` belong to earlier turns. The span is empty if the template
    omits the text.
    """
    role = turns[turn_idx][0]
    variants = [
        template.render([*turns[:turn_idx], (role, probe), *turns[turn_idx + 1 :]])[
            search_start:
        ]
        for probe in PROBE_TEXTS
    ]
    variants.append(rendered[search_start:])
    prefix_len = len(commonprefix(variants))
    suffix_len = len(commonprefix([variant[prefix_len:][::-1] for variant in variants]))
    return search_start + prefix_len, len(rendered) - suffix_len


def _chunk_turns(turns: Iterable[Turn], target_chars: float) -> Iterator[list[Turn]]:
    chunk, n_chars = [], 0
    for turn in turns:
        if n_chars >= target_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append(turn)
        n_chars += len(turn[1])
    yield chunk
