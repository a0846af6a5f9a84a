"""A small lexer that finds source code and configuration assignments anywhere in a text.

It pairs names with values in these forms:

* operators: ``name = value``, also with ``:=``, ``?=``, ``+=``, ``=>`` or ``:``, and ``a = b = value``
* declarations: ``name: Type = value``, ``var name type = value``, ``#define name value``, ``ENV name value``
* arguments: ``--name value``, ``setName(value)``, ``lookup("name", value)``, ``table["name"] = value``
* records: ``key="name" value="value"``, in XML, JSON or YAML
* enclosed values: ``<name>value</name>``, ``scheme://user:value@host`` and PEM blocks

A value is a quoted or bare literal, an indented YAML block, a reference such as ``other`` or
``${other}``, or a concatenation of these. Enclosing parentheses and simple conversions are unwrapped.
"""

import re
from dataclasses import dataclass, field

# Every supported form contains one of these markers, so most prose can skip lexing.
_ASSIGNMENT_MARKERS = ("=", ":", "(", "</", "--", "#define", "ENV", "setenv")

_NAME = r"[A-Za-z_]\w*+ (?:[.-]\w++)*+"
_USER = r":// [^\s:/@]*+ :"
_PASSWORD = r"[^\s/@]++"
_TARGET = re.compile(
    rf"""
      (?<![\w.]) (?<!\w-) (?P<name>{_NAME}) (?: \[\d*+\] | ["']? \]? ) [ \t]*+
      (?P<operator> [:?+]= | => | =(?!=) | :(?![:/=]) ) [ \t]*+ (?=[^\s,;])
    | \b (?:var|const) [ \t]++ (?P<typed>\w++) [ \t]++ \w++ [ \t]*+ =(?!=) [ \t]*+
    | (?: \#define | \bENV | \bsetenv ) [ \t]++ (?P<declared>\w++) [ \t]++ (?=[^\s=])
    | (?<![\w-]) -- (?P<option>{_NAME}) [ \t]++ (?=[^\s=:-])
    | \b (?:set|with) (?P<setter>[A-Z_]\w*+) \( (?!["'][\w.-]*+["'],)
    | (?<=\w) \( ["'] (?P<argument>{_NAME}) ["'] , \s*+
    | <(?P<tag>[A-Za-z_][\w.-]*+)> (?P<content>[^<\n]++) </(?P=tag)>
    | -----BEGIN\ (?P<label>[A-Z ]++)----- \s*+ (?P<body> [\w+/=]++ (?:\s++[\w+/=]++)*+ )
    | {_USER} (?P<password>{_PASSWORD}) @
    """,
    re.VERBOSE,
)
# Capture groups for names, names within calls, and values enclosed in the target match.
_NAME_GROUPS = (
    "name",
    "typed",
    "declared",
    "option",
    "setter",
    "argument",
    "tag",
    "label",
)
_CALL_GROUPS = ("setter", "argument")
_ENCLOSED_GROUPS = ("content", "body", "password")

_CONVERSION = re.compile(
    r"(?:(?:new )?String(?:::from)?|str|bytes|SecretStr|atob|(?:base64\.)?b64decode)?\(\s*+"
)
_INDENTED_BLOCK = re.compile(
    r"[|>][+-]?[ \t\r]*+\n(?P<indent>[ \t]++)(?P<lines>[^\n]*+(?:\n(?P=indent)[^\n]*+)*+)"
)
_OPERAND = re.compile(
    rf"""
      [rbuf]{{0,2}} (?P<fence>\"{{3}}|'{{3}}) (?P<block> (?: (?!(?P=fence)) (?s:.) )*+ ) (?P=fence)
    | [rbuf]{{0,2}} (?P<quote>["'`]) (?P<string> (?: \\. | (?!(?P=quote)) [^\\\n] )*+ ) (?P=quote)
    | (?P<call> [A-Za-z_][\w.]*+ [(\[] | [(\[{{] )
    | (?: (?:Bearer|Basic) [ \t]++ )? (?P<bare> \$\{{\w+\}} | (?: (?!{_USER}{_PASSWORD}@) [^\s"'`,;)}}] )++ )
    """,
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"[ \t]*+(?:\+\s*+|\.[ \t]++|(?<=[\"'][ \t])(?=[\"']))")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)")
# Separator between a record's name and its ``value`` field: allows markup, but no words or blank lines.
_FIELD_SEPARATOR = re.compile(r"(?:</\w++>)?[\"', \t\r]*+\n?[\"' \t]*+")


@dataclass(frozen=True)
class Literal:
    start: int
    end: int
    quoted: bool


@dataclass
class Assignment:
    """An assignment's target names, its literals, and the indices of the earlier assignments it references."""

    names: list[str] = field(default_factory=list)
    literals: list[Literal] = field(default_factory=list)
    uses: list[int] = field(default_factory=list)


def lex_assignments(text: str) -> list[Assignment]:
    """Extract assignments in order, in linear time. A reference resolves to the latest prior assignment to that name.

    Quoted values and blocks are also scanned, as they may contain nested assignments.
    """
    return (
        _Lexer(text).run()
        if any(marker in text for marker in _ASSIGNMENT_MARKERS)
        else []
    )


class _Lexer:
    """Single-pass lexer. Each step returns the position at which to resume scanning."""

    def __init__(self, text: str):
        self._text = text
        self._assignments: list[Assignment] = []
        self._latest: dict[str, int] = {}
        self._indented_until = 0

    def run(self) -> list[Assignment]:
        position = 0
        while target := _TARGET.search(self._text, position):
            assignment = Assignment(
                [next(filter(None, target.group(*_NAME_GROUPS)), target.lastgroup)]
            )
            self._name_record_value(target, assignment)
            position = self._assignment(target, assignment)
            self._latest.update(dict.fromkeys(assignment.names, len(self._assignments)))
            self._assignments.append(assignment)
        return self._assignments

    def _name_record_value(self, target: re.Match, assignment: Assignment) -> None:
        """Name a ``value`` field after the literal in the immediately preceding ``name`` or ``key`` field."""
        if assignment.names[0].lower() != "value" or not self._assignments:
            return
        previous = self._assignments[-1]
        if (
            previous.names[-1].lower() in ("name", "key")
            and len(previous.literals) == 1
        ):
            if _FIELD_SEPARATOR.fullmatch(
                self._text, previous.literals[0].end, target.start()
            ):
                name_literal = previous.literals.pop()
                assignment.names.append(
                    self._text[name_literal.start : name_literal.end]
                )

    def _assignment(self, target: re.Match, assignment: Assignment) -> int:
        text, position = self._text, target.end()
        if target.lastgroup in _ENCLOSED_GROUPS:
            self._add(Literal(*target.span(target.lastgroup), quoted=True), assignment)
            return position
        if target.lastgroup in _CALL_GROUPS:
            return self._sum(position, assignment, is_code=True)

        if target["operator"] == "+=" and target["name"] in self._latest:
            assignment.uses.append(self._latest[target["name"]])
        while (
            text[position - 1] in " \t"
            and (chained := _TARGET.match(text, position))
            and chained["name"]
        ):
            assignment.names.append(chained["name"])
            position = chained.end()
        if position >= self._indented_until and (
            block := _INDENTED_BLOCK.match(text, position)
        ):
            self._indented_until = block.end()
            self._add(Literal(*block.span("lines"), quoted=True), assignment)
            return block.start("lines")
        if conversion := _CONVERSION.match(text, position):
            return self._sum(conversion.end(), assignment, is_code=True)
        return self._sum(position, assignment, is_code=False)

    def _sum(self, position: int, assignment: Assignment, is_code: bool) -> int:
        """Parse the concatenated operands at ``position``. If ``is_code`` is set, bare words are never literals."""
        next_position = position
        while (operand := _OPERAND.match(self._text, position)) and not operand["call"]:
            kind = operand.lastgroup
            if kind == "bare" and operand[kind] in self._latest:
                assignment.uses.append(self._latest[operand[kind]])
            elif kind != "bare" or not is_code:
                self._add(
                    Literal(*operand.span(kind), quoted=kind != "bare"), assignment
                )
            concat_operator = _CONCATENATION.match(self._text, operand.end())
            next_position = (
                operand.end()
                if concat_operator or kind == "bare"
                else operand.start(kind)
            )
            if not concat_operator:
                break
            position = concat_operator.end()
        return next_position

    def _add(self, literal: Literal, assignment: Assignment) -> None:
        """Record a literal's interpolated references, and the literal itself if it contains any other text."""
        value = self._text[literal.start : literal.end]
        referenced_names = (
            braced or unbraced for braced, unbraced in _INTERPOLATION.findall(value)
        )
        assignment.uses += [
            self._latest[name] for name in referenced_names if name in self._latest
        ]
        if _INTERPOLATION.sub("", value):
            assignment.literals.append(literal)
