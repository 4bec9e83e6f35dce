"""A lenient lexer that extracts name-value pairs from source code and configuration files.

It handles syntax common to most languages rather than one grammar: ``name = "text"`` and its
variants ``:=``, ``=>``, ``:`` and ``+=``, quoted keys, type annotations, concatenation,
``${name}``, tuples, lookup defaults, unquoted values in ``.env``, INI and YAML lines, YAML block
scalars, and XML elements. Everything else, such as prose, is ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

TOKEN = re.compile(
    r"""
      (?<![\w\\])[rRbBuUfF]{0,2}(?:
          \"\"\"(?P<long>(?:[^"]|"(?!""))*+)\"\"\"
        | "(?P<double>(?:[^"\\\n]|\\.)*+)"
        | '(?P<single>(?:[^'\\\n]|\\.)*+)'
        | `(?P<backtick>[^`\n]*+)` )
    | <(?P<tag>[A-Za-z][\w.-]*+)>(?P<element>[^<>\n]*+)</(?P=tag)>
    | (?P<name>\$\{\w++\}|\$?[^\W\d][\w.-]*+)
    | (?P<other>[=!<>]==?|::|\w++)
    | (?P<sign>:=|=>|\+=|=|:(?!//))
    | (?P<mark>\S|\n)
    """,
    re.VERBOSE,
)
STRING_GROUPS = ("long", "double", "single", "backtick")
INTERPOLATION = re.compile(r"\$\{(\w+)\}|\$([A-Za-z_]\w*)|\{([A-Za-z_]\w*)\}")
BARE_VALUE = re.compile(r"[ \t]*+([^\s\"'`()\[\]{},;]++)")
VALUE_END = re.compile(r"[ \t\r]*+(?:$|;|(?<=\s)#)", re.MULTILINE)
ATTRIBUTE_PATH = re.compile(r"[A-Za-z_]+(\.[A-Za-z_]+)+")
# Matches a lookup with a quoted key, up to the start of its default value.
LOOKUP = re.compile(
    r"""[ \t]*+(?:\w++\.)*+(?i:get|getenv|env|fetch|getproperty|getordefault|setdefault)"""
    r"""\(\s*+["'][\w.-]*+["']\s*+(?:,\s*+(?:default\s*+=)?|\)[ \t]*+(?:or\b|\|\||\?\?))"""
)
BLOCK_OPENER = re.compile(r"[ \t]++[|>][+-]?[ \t]*+\r?\n")
BLOCK_LINE = re.compile(r"(?:[ \t\r]*+\n)*+( *+)([^\n]++)")
NEXT_ELEMENT = re.compile(r"[ \t]*+,")
# Tokens that may precede a name with an unquoted value.
LINE_START_TOKENS = frozenset(("\n", ";", "-", "export", "set", "ENV", "ARG"))


@dataclass
class Assignment:
    """A ``target`` name, the spans of the ``literals`` in its value, and the constants it uses.

    ``sources`` holds the indices of the earlier assignments that define those constants.
    """

    target: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text``, in order. Names resolve to their latest assignment."""
    return _AssignmentParser(text).read()


class _AssignmentParser:
    def __init__(self, text: str) -> None:
        self.text = text
        self.assignments: list[Assignment] = []
        self.latest: dict[str, int] = {}
        self.bare_until = 0

    def read(self) -> list[Assignment]:
        """Parse the tokens in a single pass with a short lookbehind buffer."""
        lookbehind: list[re.Match] = []
        name_list: list[re.Match] | None = []
        for token in TOKEN.finditer(self.text):
            if token.lastgroup == "element":
                self._record(Assignment(token["tag"], [token.span("element")]))
            elif (
                name_list
                and len(name_list) > 2
                and token[0] in ("=", ":=")
                and _is_followed_by_space(token)
            ):
                self._unpack([name[0] for name in name_list[::2]], token.end())
            elif token.lastgroup == "sign" and (
                parsed_target := _parse_target(lookbehind, token)
            ):
                self._record(self._value(*parsed_target, token))
            lookbehind, name_list = [*lookbehind[-3:], token], _extend_name_list(
                name_list, token
            )
        return self.assignments

    def _unpack(self, targets: list[str], start: int) -> None:
        """Assign tuple elements to ``targets``, stopping after the first multi-token element."""
        assignments = []
        for target in targets:
            if not (value := TOKEN.search(self.text, start)):
                break
            assignments.append(assignment := Assignment(target))
            if value.lastgroup in STRING_GROUPS:
                self._add_literal(assignment, *value.span(value.lastgroup))
            else:
                self._refer(assignment, value[0])
            if not (comma := NEXT_ELEMENT.match(self.text, value.end())):
                break
            start = comma.end()
        for assignment in assignments:
            self._record(assignment)

    def _record(self, assignment: Assignment) -> None:
        self.latest[_normalize_identifier(assignment.target)] = len(self.assignments)
        self.assignments.append(assignment)

    def _value(
        self, target: str, at_line_start: bool, operator: re.Match
    ) -> Assignment:
        assignment = Assignment(target)
        if operator[0] == "+=":
            self._refer(assignment, target)
        lookup = LOOKUP.match(self.text, operator.end())
        for operand in self._operands((lookup or operator).end()):
            if operand.lastgroup == "name":
                self._refer(assignment, operand[0])
            else:
                self._add_literal(assignment, *operand.span(operand.lastgroup))
        if at_line_start and not assignment.literals and not assignment.sources:
            self._add_bare_value(assignment, operator)
        return assignment

    def _add_bare_value(self, assignment: Assignment, operator: re.Match) -> None:
        """Add an unquoted value. Skip operators inside an earlier one to avoid rescanning it."""
        if operator.end() < self.bare_until:
            return
        if block_header := BLOCK_OPENER.match(self.text, operator.end()):
            self._add_block(assignment, operator, block_header)
        elif value := BARE_VALUE.match(self.text, operator.end()):
            self.bare_until = value.end()
            if VALUE_END.match(self.text, value.end()) and not _is_variable_reference(
                value[1], operator
            ):
                self._add_literal(assignment, *value.span(1))

    def _add_block(
        self, assignment: Assignment, operator: re.Match, block_header: re.Match
    ) -> None:
        """Add the lines of a YAML block scalar, which are indented deeper than their key."""
        line_prefix = self.text[
            self.text.rfind("\n", 0, operator.start()) + 1 : operator.start()
        ]
        key_indent = len(line_prefix) - len(line_prefix.lstrip(" -"))
        start = block_header.end()
        while (line := BLOCK_LINE.match(self.text, start)) and len(
            line[1]
        ) > key_indent:
            self._add_literal(
                assignment, line.start(2), line.start(2) + len(line[2].rstrip())
            )
            start = self.bare_until = line.end()

    def _operands(self, start: int) -> Iterator[re.Match]:
        """Yield the string and name operands of the concatenation that begins at ``start``."""
        expects_operand = True
        paren_depth = 0
        pending_name = None
        for token in TOKEN.finditer(self.text, start):
            kind, lexeme = token.lastgroup, token[0]
            if pending_name and lexeme not in ("(", "["):
                yield pending_name
            pending_name = None
            if kind in STRING_GROUPS and (expects_operand or paren_depth):
                yield token
                expects_operand = False
            elif kind == "name" and expects_operand:
                pending_name, expects_operand = token, False
            elif lexeme == "(" and expects_operand:
                paren_depth += 1
            elif lexeme == "+":
                expects_operand = True
            elif lexeme != "\n" or not paren_depth:
                return
        if pending_name:
            yield pending_name

    def _add_literal(self, assignment: Assignment, start: int, end: int) -> None:
        """Add the literal spans between interpolations and resolve the interpolated names."""
        for placeholder in INTERPOLATION.finditer(self.text, start, end):
            name = placeholder[placeholder.lastindex]
            if (
                name in self.latest
                or placeholder[1]
                or placeholder.span() == (start, end)
            ):
                assignment.literals.append((start, placeholder.start()))
                self._refer(assignment, name)
                start = placeholder.end()
        assignment.literals.append((start, end))

    def _refer(self, assignment: Assignment, name: str) -> None:
        if (source := self.latest.get(_normalize_identifier(name))) is not None:
            assignment.sources.append(source)


def _extend_name_list(
    name_list: list[re.Match] | None, token: re.Match
) -> list[re.Match] | None:
    """Return the line's tokens so far, or None if they are not comma-separated names."""
    if token[0] == "\n":
        return []
    if name_list is None or not (
        token[0] == "," if len(name_list) % 2 else token["name"]
    ):
        return None
    name_list.append(token)
    return name_list


def _parse_target(
    lookbehind: list[re.Match], operator: re.Match
) -> tuple[str, bool] | None:
    """Return the name that ``operator`` assigns to and whether that name starts its line."""
    tokens = lookbehind
    if tokens and tokens[-1][0] == "]":
        tokens = tokens[:-1]
    elif (
        len(tokens) > 2
        and operator[0] == "="
        and tokens[-2][0] == ":"
        and tokens[-1]["name"]
    ):
        tokens = tokens[:-2]
    if not tokens or tokens[-1].lastgroup not in ("name", *STRING_GROUPS):
        return None
    return (
        tokens[-1][tokens[-1].lastgroup],
        len(tokens) == 1 or tokens[-2][0] in LINE_START_TOKENS,
    )


def _is_variable_reference(value: str, operator: re.Match) -> bool:
    """Check if an unquoted value is an attribute path, or a plain name after ``=`` and a space."""
    has_space = operator[0] != ":" and _is_followed_by_space(operator)
    return bool(
        ATTRIBUTE_PATH.fullmatch(value)
        or has_space
        and value.replace("_", "").isalpha()
    )


def _is_followed_by_space(operator: re.Match) -> bool:
    return operator.string.startswith(" ", operator.end())


def _normalize_identifier(name: str) -> str:
    return name.strip("${}").rpartition(".")[2]
