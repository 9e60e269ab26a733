"""A lexer that finds source code and configuration file assignments anywhere in a text.

Supports ``name = value``, ``name: type = value``, ``"name": value``, ``name := value``, ``'name' => value``,
``settings["name"] = value``, ``#define NAME value`` and ``<name>value</name>``. A value is a quoted or bare literal,
a previously assigned name, or a ``+`` concatenation of these. ``$NAME`` and ``${NAME}`` references are also resolved.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*"
_TARGET = re.compile(
    rf"""
      \#define [ \t]+ (?P<macro>\w+) [ \t]+
    | < (?P<element>{_NAME}) > (?P<content>[^<>\r\n]+) </ (?P=element) >
    | (?<![\w.]) (?<![\w.]-) (?<![\w.-]--) (?P<name>{_NAME}) ["']? \]?
      (?: :[ ](?:str|string|String|&str|bytes) (?=[ ]=) )? [ \t]* (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
      [bfru]{0,2} (?: "{3} (?P<block>(?s:.*?)) "{3}
                    | " (?P<double>[^"\\\n]*(?:\\.[^"\\\n]*)*) "
                    | ' (?P<single>[^'\\\n]*(?:\\.[^'\\\n]*)*) '
                    | ` (?P<template>[^`\n]*) ` )
    | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;:=&()\[\]{}<>]+)+ =*) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_PLUS = re.compile(r"[ \t]*\+\s*")
_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$([A-Za-z_]\w*)")


class Literal(NamedTuple):
    """The span of a literal in the text, excluding its quotes."""

    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assignment's target name, its literals and the indices of the earlier assignments it references."""

    name: str
    literals: list[Literal]
    sources: list[int]


def lex_assignments(text: str) -> list[Assignment]:
    """Return assignments in order of appearance. Each reference resolves to the name's most recent assignment."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    for target in _TARGET.finditer(text):
        assignment = Assignment(
            target["name"] or target["macro"] or target["element"], [], []
        )
        if target["element"]:
            assignment.literals.append(Literal(*target.span("content"), quoted=True))
        for term in () if target["element"] else _iter_operands(text, target.end()):
            value = term[term.lastgroup]
            names = (
                [value]
                if term["bare"] in symbol_table
                else ["".join(groups) for groups in _INTERPOLATION.findall(value)]
            )
            assignment.sources.extend(
                symbol_table[name] for name in names if name in symbol_table
            )
            if names != [value] and _INTERPOLATION.sub("", value):
                assignment.literals.append(
                    Literal(*term.span(term.lastgroup), quoted=not term["bare"])
                )
        symbol_table[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _iter_operands(text: str, pos: int) -> Iterator[re.Match]:
    """Yield the operands of a ``+`` expression, stopping at the first call or subscript since it is not a constant."""
    while (term := _TERM.match(text, pos)) and not term["call"]:
        yield term
        if not (plus := _PLUS.match(text, term.end())):
            return
        pos = plus.end()
