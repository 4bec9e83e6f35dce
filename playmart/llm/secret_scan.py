"""Detect and mask credentials in text.

Three regexes match well-known secret formats. In addition, texts are parsed into assignments, and
constant propagation flags any literal that flows into a sensitive variable. This detects
``k = "..."`` from a later ``db_pass = k``, which a regex cannot do.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playmart.llm.assignments import parse_assignments
from playmart.llm.batches import with_arrow_columns, sanitize_text

# Finding kind -> (regex whose last group captures the secret, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
FINDING_KINDS = (*SECRET_PATTERNS, "literal", "propagated")
# Texts that do not match this pattern cannot contain findings of any kind.
PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{24}"

# Confidence that a name holds a secret if it contains this word (or two words that join into it).
SENSITIVE_WORD_WEIGHTS = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "secret", "apikey", "privatekey"), 1.0
    ),
    **dict.fromkeys(
        ("accesskey", "secretkey", "signingkey", "encryptionkey", "masterkey"), 1.0
    ),
    **dict.fromkeys(
        ("token", "pwd", "pass", "credential", "credentials", "authorization"), 0.9
    ),
    **dict.fromkeys(("auth", "bearer", "dsn", "salt"), 0.7),
    "key": 0.55,
}
# Words suggesting metadata or a non-secret value, as in password_file or public_key.
HARMLESS_WORDS = frozenset(
    "count dir field file format id label length method name path pattern policy primary prompt "
    "public size sort type uri url".split()
)
PLACEHOLDER_PATTERN = re.compile(
    r"(?i)(.)\1*|<.*>|\[.*\]|\{\{.*\}\}|%\(?\w*\)?s|none|null|true|false|string|required|"
    r"change.?me|.*(example|placeholder|redacted|your.?(key|token|secret|password)).*"
)
# Parts of a dotted name that only select a variant, such as an environment or version.
QUALIFIER_PATTERN = re.compile(
    r"(?i)prod(uction)?|stag(e|ing)|dev(elopment)?|test|qa|uat|local|live|default|value|old|new|"
    r"current|previous|primary|secondary|backup|replica|v?\d+"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
MIN_VALUE_LENGTH = 6
MIN_SCORE = 0.5
DEFAULT_MASK = "[SECRET]"
FINDINGS_SCHEMA = (
    "secrets array<struct<start: long, end: long, kind: string, score: double>>"
)


class Finding(NamedTuple):
    """A detected secret spanning code points ``start`` (inclusive) to ``end`` (exclusive)."""

    start: int
    end: int
    kind: str
    score: float


def scan_secrets(
    docs: DataFrame, text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``secrets`` column of findings, sorted by start offset, then ``FINDING_KINDS`` order.

    Regex findings score 1 and may overlap. A ``literal`` finding is assigned directly to a
    sensitive name, while a ``propagated`` finding reaches one through other variables. Both are
    reported if they score at least ``min_score`` and no regex finding covers them. Null and empty
    texts have no findings. Each row's full text is scanned independently, so document IDs and
    duplicate rows do not affect the result.
    """
    scan = partial(_scan_batch, min_score=min_score)
    return with_arrow_columns(docs, scan, FINDINGS_SCHEMA, sanitize_text(text_col))


def mask_secrets(
    docs: DataFrame,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
    mask: str = DEFAULT_MASK,
) -> DataFrame:
    """Add ``masked``, the text with secrets redacted, and ``n_secrets``, the number of findings.

    Overlapping or adjacent findings are replaced by a single ``mask``.
    """

    def mask_slice(texts):
        (batch_findings,) = _scan_batch(texts, min_score)
        masked = [
            _mask_findings(text, findings, mask)
            for text, findings in zip(texts.to_pylist(), batch_findings)
        ]
        return [masked, [len(findings) for findings in batch_findings]]

    return with_arrow_columns(
        docs, mask_slice, "masked string, n_secrets long", sanitize_text(text_col)
    )


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return all findings in a single text."""
    findings = sorted(_find_pattern_secrets(text))
    starts = [f.start for f in findings]
    max_ends = [0, *accumulate((f.end for f in findings), max)]
    findings += [
        finding
        for finding in _find_assigned_secrets(text)
        if finding.score >= min_score
        and max_ends[bisect_right(starts, finding.start)] < finding.end
    ]
    return sorted(
        findings, key=lambda finding: (finding.start, FINDING_KINDS.index(finding.kind))
    )


def score_name(name: str) -> float:
    """Return the confidence, from 0 to 1, that ``name`` holds a secret.

    Dotted names are scored on their last part, ignoring trailing qualifiers as in db.password.prod.
    """
    parts = name.split(".")
    while len(parts) > 1 and QUALIFIER_PATTERN.fullmatch(parts[-1]):
        parts.pop()
    words = [word.lower() for word in NAME_WORD_PATTERN.findall(parts[-1])]
    bigrams = [first + second for first, second in zip(words, words[1:])]
    score = max(
        (SENSITIVE_WORD_WEIGHTS.get(word, 0.0) for word in words + bigrams), default=0.0
    )
    return score / 4 if HARMLESS_WORDS.intersection(words) else score


def score_value(literal: str) -> float:
    """Return the confidence, from 0 to 1, that ``literal`` is a secret.

    Blanks and placeholders score 0. Mixed character classes raise the score and spaces lower it.
    """
    if not literal.strip() or PLACEHOLDER_PATTERN.fullmatch(literal):
        return 0.0
    n_char_classes = sum(
        any(map(check, literal)) for check in (str.islower, str.isupper, str.isdigit)
    )
    return min(1.0, 0.55 + 0.2 * n_char_classes) * (
        0.7 if " " in literal.strip() else 1.0
    )


def _scan_batch(texts: pa.Array, min_score: float) -> list:
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    pairs = zip(texts, candidate_mask)
    return [
        [
            find_secrets(text.as_py(), min_score) if is_candidate else []
            for text, is_candidate in pairs
        ]
    ]


def _find_pattern_secrets(text: str) -> Iterator[Finding]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                yield Finding(start, end, kind, 1.0)


def _find_assigned_secrets(text: str) -> Iterator[Finding]:
    """Find secret literals by propagating value lengths forward and name scores backward."""
    assignments = parse_assignments(text)
    lengths: list[int] = []
    for assignment in assignments:
        direct = sum(end - start for start, end in assignment.literals)
        lengths.append(
            min(MIN_VALUE_LENGTH, direct + sum(lengths[s] for s in assignment.sources))
        )
    propagated_scores = [0.0] * len(assignments)
    for index, assignment in reversed(list(enumerate(assignments))):
        direct = (
            score_name(assignment.target) if lengths[index] >= MIN_VALUE_LENGTH else 0.0
        )
        score = max(direct, propagated_scores[index])
        for source in assignment.sources:
            propagated_scores[source] = max(propagated_scores[source], score)
        for start, end in assignment.literals if score else ():
            kind = "literal" if direct == score else "propagated"
            yield Finding(start, end, kind, score * score_value(text[start:end]))


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start > cursor or not parts:
            parts += (text[cursor : finding.start], mask)
        cursor = max(cursor, finding.end)
    return "".join((*parts, text[cursor:]))
