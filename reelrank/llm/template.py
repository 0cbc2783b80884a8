"""A small sandboxed template language for chat formats, compiled to Python closures.

    {{ expression }}                      writes a value
    {% for x in expression %} ... {% endfor %}
    {% if expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}   marks what the model learns to write

Expressions know names, constants, ``a.b``, ``a["b"]``, ``==``, ``!=``, ``in``,
``not``, ``and``, ``or``, ``+`` and filters as ``value | name``.  There are no
calls, and fields are looked up in mappings only, so a template reaches nothing
but the values it is given.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any, NamedTuple

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
#: Text and whether it lies inside a generation mark.
Segment = tuple[str, bool]
Render = Callable[[dict[str, Any]], Iterator[Segment]]
Value = Callable[[dict[str, Any]], Any]


class TemplateError(ValueError):
    """The template is not written in this language."""


class Text(NamedTuple):
    text: str


class Write(NamedTuple):
    value: ast.expr


class Loop(NamedTuple):
    name: str
    items: ast.expr
    body: list


class Choice(NamedTuple):
    test: ast.expr
    then: list
    otherwise: list


class Generation(NamedTuple):
    body: list


def parse(source: str) -> list:
    """Syntax tree of a template: a list of nodes."""
    parts, at = [], 0
    for tag in _TAG.finditer(source):
        parts += [Text(source[at : tag.start()]), tag]
        at = tag.end()
    parts = iter([*parts, Text(source[at:])])

    def block(*ends: str) -> tuple[list, str]:
        nodes: list = []
        for part in parts:
            if isinstance(part, Text):
                nodes += [part] if part.text else []
            elif part[1] is not None:
                nodes.append(Write(_expression(part[1])))
            else:
                word, _, rest = part[2].strip().partition(" ")
                if word in ends:
                    return nodes, word
                if word == "for":
                    name, _, items = rest.partition(" in ")
                    nodes.append(Loop(name.strip(), _expression(items), block("endfor")[0]))
                elif word == "if":
                    then, end = block("else", "endif")
                    nodes.append(Choice(_expression(rest), then, block("endif")[0] if end == "else" else []))
                elif word == "generation":
                    nodes.append(Generation(block("endgeneration")[0]))
                else:
                    raise TemplateError(f"unexpected tag: {word}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return nodes, ""

    return block()[0]


def _expression(source: str) -> ast.expr:
    try:
        return ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


class Compiler:
    """Turns syntax trees into closures; ``filters`` are the functions that a template may name."""

    def __init__(self, filters: Mapping[str, Callable[[Any], Any]]):
        self._filters = dict(filters)

    def compile(self, source: str) -> Render:
        """Render function of a template: takes the named values, yields text and marks as it goes."""
        return self._block(parse(source), False)

    def _value(self, node: ast.expr) -> Value:
        """Closure of an expression.  What depends on no name is computed here, once."""
        match node:
            case ast.Constant(value=value):
                return lambda names: value
            case ast.Name(id=name):
                return lambda names: names[name]
            case ast.Attribute(value=of, attr=key) | ast.Subscript(value=of, slice=ast.Constant(value=key)):
                parts, combine = [of], lambda value: value.get(key) if isinstance(value, Mapping) else None
            case ast.BinOp(left=value, op=ast.BitOr(), right=ast.Name(id=name)) if name in self._filters:
                parts, combine = [value], self._filters[name]
            case ast.BinOp(left=a, op=ast.Add(), right=b):
                parts, combine = [a, b], lambda x, y: x + y
            case ast.Compare(left=a, ops=[ast.Eq()], comparators=[b]):
                parts, combine = [a, b], lambda x, y: x == y
            case ast.Compare(left=a, ops=[ast.NotEq()], comparators=[b]):
                parts, combine = [a, b], lambda x, y: x != y
            case ast.Compare(left=a, ops=[ast.In()], comparators=[b]):
                parts, combine = [a, b], lambda x, y: x in y
            case ast.UnaryOp(op=ast.Not(), operand=a):
                parts, combine = [a], lambda x: not x
            case ast.BoolOp(op=ast.And(), values=parts):
                combine = lambda *values: all(values)
            case ast.BoolOp(op=ast.Or(), values=parts):
                combine = lambda *values: any(values)
            case _:
                raise TemplateError(f"not allowed: {ast.unparse(node)}")
        values = [self._value(part) for part in parts]
        if not any(isinstance(part, ast.Name) for part in ast.walk(node) if getattr(part, "id", None) not in self._filters):
            constant = combine(*(value({}) for value in values))
            return lambda names: constant
        return lambda names: combine(*(value(names) for value in values))

    def _constant(self, node: ast.expr) -> tuple[bool, Any]:
        names = {n.id for n in ast.walk(node) if isinstance(n, ast.Name)} - set(self._filters)
        return (False, None) if names else (True, self._value(node)({}))

    def _fold(self, nodes: Iterable) -> list:
        """Write constant values as text, resolve constant choices and join neighbouring texts."""
        folded: list = []
        for node in nodes:
            if isinstance(node, Write) and (known := self._constant(node.value))[0]:
                node = Text(str(known[1]))
            if isinstance(node, Choice) and (known := self._constant(node.test))[0]:
                new = self._fold(node.then if known[1] else node.otherwise)
            else:
                new = [node]
            for item in new:
                if isinstance(item, Text) and folded and isinstance(folded[-1], Text):
                    folded[-1] = Text(folded[-1].text + item.text)
                else:
                    folded.append(item)
        return folded

    def _block(self, nodes: list, marked: bool) -> Render:
        steps = [self._node(node, marked) for node in self._fold(nodes)]

        def render(names: dict[str, Any]) -> Iterator[Segment]:
            for step in steps:
                yield from step(names)

        return render

    def _node(self, node: Any, marked: bool) -> Render:
        match node:
            case Text(text):
                return lambda names: ((text, marked),)
            case Write(expression):
                value = self._value(expression)
                return lambda names: ((str(value(names)), marked),)
            case Generation(body):
                return self._block(body, True)
            case Choice(test, then, otherwise):
                asked, yes, no = self._value(test), self._block(then, marked), self._block(otherwise, marked)
                return lambda names: yes(names) if asked(names) else no(names)
            case Loop(name, items, body):
                source, inner = self._value(items), self._block(body, marked)
                return lambda names: (segment for item in source(names) for segment in inner({**names, name: item}))
        raise TemplateError(f"unknown node: {node}")
