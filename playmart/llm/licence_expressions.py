"""Parse and evaluate SPDX expressions such as ``MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum


class LicenceTerms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5


# Maps each licence family (an SPDX identifier without its version) to its terms.
LICENCE_FAMILY_TERMS = {
    **dict.fromkeys(
        ("0bsd", "cc0", "public-domain", "unlicense", "wtfpl"),
        LicenceTerms.PUBLIC_DOMAIN,
    ),
    **dict.fromkeys(
        ("apache", "artistic", "bsd", "bsl", "cc-by", "isc", "mit", "psf", "zlib"),
        LicenceTerms.PERMISSIVE,
    ),
    **dict.fromkeys(("cddl", "epl", "lgpl", "mpl", "ofl"), LicenceTerms.WEAK_COPYLEFT),
    **dict.fromkeys(
        ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"), LicenceTerms.COPYLEFT
    ),
    **dict.fromkeys(
        (
            "busl",
            "cc-by-nc",
            "cc-by-nc-nd",
            "cc-by-nc-sa",
            "cc-by-nd",
            "proprietary",
            "reserved",
        ),
        LicenceTerms.RESTRICTED,
    ),
}
# Exceptions that stop copyleft from extending to works that only use the licensed work.
LINKING_EXCEPTIONS = {
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
}

OPERATOR_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
TOKEN_PATTERN = re.compile(rb"[ \t]*+([()]|[A-Za-z0-9]++(?:[.:-][A-Za-z0-9]++)*+\+?)")
VERSION_SUFFIX_PATTERN = re.compile(r"(?:-|(?<=gpl))v?\d.*|\+")


@dataclass(frozen=True)
class LicenceExpression:
    """A parsed expression: its licence ``families``, effective ``terms`` and ``end`` byte offset.

    ``binding`` holds the families that apply when the least restrictive side of each ``OR`` is chosen.
    """

    families: frozenset[str]
    terms: LicenceTerms
    binding: frozenset[str]
    end: int


@dataclass
class Operand:
    """An evaluated subexpression: its least restrictive ``terms`` and the families that impose them."""

    terms: LicenceTerms
    binding: set[str]


def get_licence_family(identifier: str) -> str:
    """Lowercase the identifier and strip its version, e.g. 'GPL-2.0-only' becomes 'gpl'."""
    return VERSION_SUFFIX_PATTERN.sub("", identifier.lower())


def parse_expression(
    text: bytes,
    start: int = 0,
    stop: int | None = None,
    policy: Mapping[str, LicenceTerms] = LICENCE_FAMILY_TERMS,
) -> LicenceExpression | None:
    """Evaluate the expression at ``start`` with the shunting-yard algorithm; return None if malformed.

    Operators are case-insensitive. ``WITH`` has the highest precedence, then ``AND``, then ``OR``.
    ``AND`` takes the more restrictive terms and ``OR`` the less restrictive, with ties going to the
    operand with fewer licences, then to the left one. ``policy`` maps each family to its terms.
    Parsing stops at the end of the line or at the first text that is not part of the expression.
    """
    operands: list[Operand] = []
    operators: list[str] = []
    families = set()
    end = start
    expects_operand = True
    after_licence = False

    def apply_operators(min_precedence: int) -> None:
        while operators and OPERATOR_PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            right, left = operands.pop(), operands.pop()
            operands.append(_apply_operator(operators.pop(), left, right))

    for token, token_end in _tokenize(text, start, len(text) if stop is None else stop):
        is_exception = operators[-1:] == ["WITH"]
        if expects_operand:
            if (
                token in OPERATOR_PRECEDENCE
                or token == ")"
                or (token == "(" and is_exception)
            ):
                return None
            if token == "(":
                operators.append(token)
                continue
            family = get_licence_family(token)
            if is_exception:
                exception_terms = (
                    LicenceTerms.WEAK_COPYLEFT
                    if family in LINKING_EXCEPTIONS
                    else LicenceTerms.COPYLEFT
                )
                operands.append(Operand(exception_terms, set()))
            else:
                operands.append(
                    Operand(policy.get(family, LicenceTerms.UNKNOWN), {family})
                )
                families.add(family)
            expects_operand = False
            after_licence = not is_exception
        elif token in OPERATOR_PRECEDENCE:
            if token == "WITH" and not after_licence:
                return None
            apply_operators(OPERATOR_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        else:
            apply_operators(1)
            if token != ")" or not operators:
                break
            operators.pop()
            after_licence = False
        end = token_end
    if expects_operand:
        return None
    apply_operators(1)
    if operators:
        return None
    return LicenceExpression(
        frozenset(families), operands[0].terms, frozenset(operands[0].binding), end
    )


def _apply_operator(operator: str, left: Operand, right: Operand) -> Operand:
    """Combine two operands. For ``WITH``, the exception's terms override ``COPYLEFT`` only."""
    if operator == "WITH":
        return (
            Operand(right.terms, left.binding)
            if left.terms == LicenceTerms.COPYLEFT
            else left
        )
    if operator == "OR":
        return min(
            left, right, key=lambda operand: (operand.terms, len(operand.binding))
        )
    smaller, larger = sorted((left.binding, right.binding), key=len)
    larger |= smaller
    return Operand(max(left.terms, right.terms), larger)


def _tokenize(text: bytes, start: int, stop: int) -> Iterator[tuple[str, int]]:
    while token := TOKEN_PATTERN.match(text, start, stop):
        start = token.end()
        yield token[1].decode().upper(), start
