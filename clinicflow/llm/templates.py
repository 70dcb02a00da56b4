"""A small, sandboxed template language for chat formats, compiled to Python closures.

``{{ expression }}`` writes a value. ``{% for m in messages %}``, ``{% if %}``, ``{% elif %}``,
``{% else %}`` work as usual, and ``{% generation %} ... {% endgeneration %}`` marks the text
that a model is trained to produce. Expressions know strings, whole numbers, ``true``,
``false``, names with fields (``m.role``, ``loop.first``, ``loop.last``, ``loop.index``), ``+``,
``==``, ``!=``, ``not``, ``and``, ``or``, parentheses and filters (``m.text | trim``). Names and
fields are looked up in mappings only, so a template cannot reach Python objects.

A template is parsed into a syntax tree, constant parts are computed once, and every node
becomes a closure that yields pieces of text as the messages arrive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

Pieces = Iterator[tuple[str, bool]]
TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+.|()]))""", re.S)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template text is not valid."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Call:
    """An operator or filter applied to expressions."""

    name: str
    inputs: tuple


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class Loop:
    name: str
    source: object
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: object
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


OPERATORS: dict[str, Callable] = {
    "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else f"{a}{b}",
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}
FILTERS: dict[str, Callable] = {"trim": lambda a: str(a).strip(), "upper": lambda a: str(a).upper(), "lower": lambda a: str(a).lower()}


class _Expression:
    """Recursive descent over the tokens of one expression, folding constants on the way."""

    def __init__(self, text: str, functions: Mapping[str, Callable]):
        self.functions, self.tokens, at = functions, [], 0
        while text[at:].strip():
            if not (found := TOKEN.match(text, at)):
                raise TemplateError(f"cannot read {text[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.at = 0
        self.tree = self.binary(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r} in {text!r}")

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] in ("sign", "name") and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def call(self, name: str, *inputs):
        if name not in self.functions:
            raise TemplateError(f"unknown filter {name!r}")
        if all(isinstance(x, Constant) for x in inputs):
            return Constant(self.functions[name](*(x.value for x in inputs)))
        return Call(name, inputs)

    def binary(self, level: int):
        signs = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(signs):
            return self.filtered()
        if level == 2 and self.take("not"):
            return self.call("not", self.binary(level))
        left = self.binary(level + 1)
        while sign := self.take(*signs[level]):
            left = self.call(sign, left, self.binary(level + 1))
        return left

    def next(self, *kinds: str) -> tuple[str, str]:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] not in kinds:
            raise TemplateError("an expression ends too early or has a misplaced sign")
        self.at += 1
        return self.tokens[self.at - 1]

    def filtered(self):
        if self.take("("):
            value = self.binary(0)
            if not self.take(")"):
                raise TemplateError("missing )")
        else:
            kind, token = self.next("text", "number", "name")
            if kind == "text":
                value = Constant(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
            elif kind == "number":
                value = Constant(int(token))
            elif token in ("true", "false"):
                value = Constant(token == "true")
            else:
                path = [token]
                while self.take("."):
                    path.append(self.next("name")[1])
                value = Field(tuple(path))
        while self.take("|"):
            value = self.call(self.next("name")[1], value)
        return value


def parse(text: str, functions: Mapping[str, Callable]) -> tuple:
    """The syntax tree of a template, with constant expressions and branches resolved."""
    parts = TAG.split(text)
    at = 0

    def block(*ends: str) -> tuple[tuple, str]:
        nonlocal at
        nodes: list = []

        def add(*more) -> None:
            for node in more:
                if isinstance(node, Output) and isinstance(node.value, Constant):
                    node = Output(Constant(str(node.value.value)))
                    if nodes and isinstance(nodes[-1], Output) and isinstance(nodes[-1].value, Constant):
                        node = Output(Constant(nodes.pop().value.value + node.value.value))
                nodes.append(node)

        while at < len(parts):
            part, tagged = parts[at], at % 2
            at += 1
            if not tagged:
                if part:
                    add(Output(Constant(part)))
                continue
            inside = part[2:-2].strip()
            if part.startswith("{{"):
                add(Output(_Expression(inside, functions).tree))
                continue
            word = inside.split(None, 1)[0] if inside else ""
            if word in ends:
                return tuple(nodes), inside
            if word == "for" and (found := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", inside, re.S)):
                add(Loop(found[1], _Expression(found[2], functions).tree, block("endfor")[0]))
            elif word == "if":
                add(*choice(inside[2:]))
            elif word == "generation":
                add(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {part!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def choice(condition: str) -> tuple:
        test = _Expression(condition, functions).tree
        then, end = block("elif", "else", "endif")
        other: tuple = ()
        if end.startswith("elif"):
            other = choice(end[4:])
        elif end == "else":
            other = block("endif")[0]
        if isinstance(test, Constant):
            return then if test.value else other
        return (Choice(test, then, other),)

    return block()[0]


def _value(tree, functions: Mapping[str, Callable]) -> Callable[[Mapping], object]:
    if isinstance(tree, Constant):
        return lambda names: tree.value
    if isinstance(tree, Field):

        def field(names: Mapping) -> object:
            for name in tree.path:
                if not isinstance(names, Mapping) or name not in names:
                    raise TemplateError(f"unknown name {'.'.join(tree.path)}")
                names = names[name]
            return names

        return field
    function, inputs = functions[tree.name], [_value(x, functions) for x in tree.inputs]
    return lambda names: function(*(x(names) for x in inputs))


def _with_position(items: Iterable) -> Iterator[tuple[object, dict]]:
    items, index = iter(items), 0
    held = next(items, items)
    while held is not items:
        following = next(items, items)
        yield held, {"index": index + 1, "first": index == 0, "last": following is items}
        held, index = following, index + 1


def _writer(nodes: tuple, functions: Mapping[str, Callable], generated: bool = False) -> Callable[[Mapping], Pieces]:
    def output(node: Output) -> Callable[[Mapping], Pieces]:
        value = _value(node.value, functions)
        return lambda names: iter(((str(value(names)), generated),))

    def loop(node: Loop) -> Callable[[Mapping], Pieces]:
        source, body = _value(node.source, functions), _writer(node.body, functions, generated)

        def run(names: Mapping) -> Pieces:
            for item, place in _with_position(source(names)):
                yield from body({**names, node.name: item, "loop": place})

        return run

    def choice(node: Choice) -> Callable[[Mapping], Pieces]:
        test = _value(node.test, functions)
        then, other = (_writer(x, functions, generated) for x in (node.then, node.other))
        return lambda names: then(names) if test(names) else other(names)

    makers = {Output: output, Loop: loop, Choice: choice, Generation: lambda node: _writer(node.body, functions, True)}
    writers = [makers[type(node)](node) for node in nodes]

    def run(names: Mapping) -> Pieces:
        for write in writers:
            yield from write(names)

    return run


def compile_template(text: str, filters: Mapping[str, Callable] | None = None) -> Callable[[Mapping], Pieces]:
    """A function from names to the pieces of the rendered text, each with its generation mark."""
    functions = {**OPERATORS, **FILTERS, **(filters or {})}
    return _writer(parse(text, functions), functions)
