"""Detect licence notices and SPDX tags in a corpus and classify each text's licence terms.

A single Aho-Corasick automaton matches all phrases in one pass over a text's words, ignoring case
and any punctuation or comment markers between them. When it matches an SPDX tag or a package
licence field, the expression that follows is parsed from the original text and evaluated.
No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.arrays import to_byte_buffer
from playmart.llm.batches import with_arrow_columns, sanitize_text
from playmart.llm.licence_expressions import (
    LICENCE_FAMILY_TERMS,
    LicenceTerms,
    get_licence_family,
    parse_expression,
)
from playmart.llm.terms import spellings, extract_terms
from playmart.llm.words import Words

RESERVED_LABEL = "reserved"
# Notice phrases mapped to their labels: the three most common, then the full default set.
CORE_LICENCE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": RESERVED_LABEL,
}
LICENCE_PHRASES = {
    **CORE_LICENCE_PHRASES,
    "affero general public license": "agpl",
    "gnu agpl": "agpl",
    "apache license": "apache",
    "apache org licenses": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "creativecommons org licenses by": "cc-by",
    "cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creativecommons org licenses by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creativecommons org licenses by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creativecommons org licenses by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "eclipse public license": "epl",
    "gnu free documentation license": "gfdl",
    "gnu gpl": "gpl",
    "isc license": "isc",
    "gnu lgpl": "lgpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "proprietary and confidential": "proprietary",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
}
LICENCE_PHRASES |= {
    re.sub("license$", "licence", phrase): label
    for phrase, label in LICENCE_PHRASES.items()
}
SPDX_TAG = "spdx license identifier"
# Keys that hold a licence expression in package manifests and dataset cards.
LICENCE_FIELDS = ("license", "licence", "license expression")
TAG_SEPARATOR_PATTERN = re.compile(rb"""["']?[ \t]*+[:=][ \t]*+["']?""")
TAG_CONFIDENCE = 0.99
FIELD_CONFIDENCE = 0.9
# Probability that a single word of a phrase matches by coincidence.
UNCERTAINTY_PER_WORD = 0.4

ADDED_COLUMNS_SCHEMA = (
    "n_words long, notices array<struct<phrase: string, labels: array<string>, terms: string, "
    "word: long, start: long, end: long>>, labels array<string>, terms string, "
    "binding array<string>, score double"
)


@dataclass(frozen=True)
class LicenceNotice:
    """A matched phrase or tag that begins at word index ``word`` and spans bytes ``start`` to ``end``."""

    phrase: str
    labels: tuple[str, ...]
    terms: LicenceTerms
    binding: frozenset[str]
    word: int
    start: int
    end: int

    @property
    def doubt(self) -> float:
        """The estimated probability that this match is a false positive."""
        if self.phrase == SPDX_TAG and self.labels:
            return 1 - TAG_CONFIDENCE
        if self.phrase in LICENCE_FIELDS:
            return 1 - FIELD_CONFIDENCE
        return UNCERTAINTY_PER_WORD ** len(self.phrase.split(" "))


def scan_licences(
    docs: DataFrame,
    phrases: Mapping[str, str] = LICENCE_PHRASES,
    text_col: str = "text",
    policy: Mapping[str, LicenceTerms] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``notices``, ``labels``, ``terms``, ``binding`` and ``score`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``notices`` lists every match of ``phrases`` or an SPDX tag, including overlapping matches,
    ordered by position and then longest first. Each has the zero-based index of its first ``word``
    and its span in code points. A tag with a malformed expression has no label and unknown terms.
    A field such as ``"license": "MIT"`` counts as a notice only if it names a known family.

    ``terms`` is the most restrictive ``LicenceTerms`` among the notices, ignoring phrases nested in
    a longer match, and ignoring "all rights reserved" when a licence is also present. ``binding`` is
    the subset of the sorted ``labels`` that applies when the least restrictive side of each ``OR``
    is chosen. ``policy`` adds families or overrides their terms, which can change that choice.
    ``score`` ranges from 0 to 1 and increases with the number and length of distinct phrases. All
    three columns are heuristics for triage, not legal advice.

    A text with no notices, including a null or empty one, gets null terms and a score of 0. Texts
    are never truncated. Rows are processed independently, so duplicates get identical results.
    """
    labels = {_normalize_phrase(phrase): label for phrase, label in phrases.items()}
    if "" in labels:
        raise ValueError("a phrase needs at least one word")
    merged_policy = LICENCE_FAMILY_TERMS | {
        get_licence_family(name): terms for name, terms in (policy or {}).items()
    }
    return with_arrow_columns(
        docs,
        partial(_scan_batch, labels=labels, policy=merged_policy),
        ADDED_COLUMNS_SCHEMA,
        sanitize_text(text_col),
    )


def _scan_batch(
    texts: pa.Array, labels: dict[str, str], policy: dict[str, LicenceTerms]
) -> list:
    words = extract_terms(texts)
    matches_by_row = defaultdict(list)
    for row, *match in _find_phrase_matches(
        words, [*labels, SPDX_TAG, *LICENCE_FIELDS]
    ):
        matches_by_row[row].append(match)
    results = [([], [], None, [], 0.0)] * len(texts)
    for row, matches in matches_by_row.items():
        text = texts[row].as_buffer().to_pybytes()
        notices = sorted(
            _parse_notices(text, matches, labels, policy),
            key=lambda n: (n.start, -n.end),
        )
        if notices:
            matched_labels = sorted(
                {label for notice in notices for label in notice.labels}
            )
            effective_notices = _select_effective_notices(notices)
            terms = max(notice.terms for notice in effective_notices).name.lower()
            binding = sorted(
                {family for notice in effective_notices for family in notice.binding}
            )
            false_positive_probs = sorted(
                {(notice.phrase, notice.doubt) for notice in notices}
            )
            score = round(1 - math.prod(prob for _, prob in false_positive_probs), 6)
            results[row] = (
                _notices_to_rows(text, notices),
                matched_labels,
                terms,
                binding,
                score,
            )
    return [words.counts, *map(list, zip(*results))]


def _find_phrase_matches(
    words: Words, phrases: list[str]
) -> Iterator[tuple[int, str, int, int, int]]:
    """Yield (row, phrase, first word index, start byte, end byte) per match, relative to its text."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    word_bytes, word_offsets = to_byte_buffer(spellings(words))
    space_offsets = word_offsets + np.arange(len(word_offsets))
    haystack = np.insert(word_bytes, word_offsets, ord(" ")).tobytes().decode("latin-1")
    for match_end, phrase in automaton.iter(haystack):
        last_word = space_offsets.searchsorted(match_end) - 1
        first_word = last_word - phrase.count(" ")
        row = words.first.searchsorted(last_word, "right") - 1
        if first_word >= words.first[row]:
            span = (
                np.array([words.starts[first_word], words.ends[last_word]])
                - words.offsets[row]
            )
            yield int(row), phrase, int(first_word - words.first[row]), *span.tolist()


def _parse_notices(
    text: bytes, matches: list, labels: dict[str, str], policy: dict[str, LicenceTerms]
) -> Iterator[LicenceNotice]:
    """Yield notices in reverse order, so no expression is parsed past the next one of its kind."""
    next_tag_start = next_field_start = len(text)
    for phrase, word_idx, start, end in reversed(matches):
        if (label := labels.get(phrase)) is not None:
            terms = policy.get(label, LicenceTerms.UNKNOWN)
            yield LicenceNotice(
                phrase, (label,), terms, frozenset([label]), word_idx, start, end
            )
        elif separator := TAG_SEPARATOR_PATTERN.match(text, end):
            is_tag = phrase == SPDX_TAG
            expression = parse_expression(
                text,
                separator.end(),
                next_tag_start if is_tag else next_field_start,
                policy,
            )
            if expression and (
                is_tag or any(family in policy for family in expression.families)
            ):
                families = tuple(sorted(expression.families))
                yield LicenceNotice(
                    phrase,
                    families,
                    expression.terms,
                    expression.binding,
                    word_idx,
                    start,
                    expression.end,
                )
            elif is_tag:
                yield LicenceNotice(
                    SPDX_TAG,
                    (),
                    LicenceTerms.UNKNOWN,
                    frozenset(),
                    word_idx,
                    start,
                    end,
                )
            next_tag_start = start if is_tag else next_tag_start
            next_field_start = start


def _select_effective_notices(notices: list[LicenceNotice]) -> list[LicenceNotice]:
    """Drop nested and "all rights reserved" notices, falling back to all notices if none remain."""
    effective_notices, max_end = [], 0
    for notice in notices:
        if notice.end > max_end and notice.labels != (RESERVED_LABEL,):
            effective_notices.append(notice)
            max_end = notice.end
    return effective_notices or notices


def _notices_to_rows(text: bytes, notices: list[LicenceNotice]) -> list[tuple]:
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    spans = np.array([(notice.start, notice.end) for notice in notices])
    spans -= continuation_offsets.searchsorted(spans)
    return [
        (notice.phrase, notice.labels, notice.terms.name.lower(), notice.word, *span)
        for notice, span in zip(notices, spans.tolist())
    ]


def _normalize_phrase(phrase: str) -> str:
    return b" ".join(spellings(extract_terms(pa.array([phrase]))).to_pylist()).decode()
