"""A small, sandboxed template language for conversations, compiled to Python generators.

    {% for message in messages %}<|im_start|>{{ message.role | line }}
    {% if message.role == "assistant" %}{% generation %}{{ message.text | escape }}{% endgeneration %}...

A template is parsed into a syntax tree, constant parts are folded, and each node becomes a
closure that yields (text, is_generation) pairs.  Nothing but the fields of the given values can
be reached: there are no calls, attributes of Python objects or imports.  Loops are lazy, so a
conversation of any length is rendered in bounded memory.

Statements: for/endfor, if/elif/else/endif, generation/endgeneration.  Expressions: strings,
numbers, true/false, names, fields, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, brackets,
and filters after ``|``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

TAG = re.compile(r"(\{%-?.*?-?%\}|\{\{.*?\}\})", re.S)
TOKEN = re.compile(r"""\s*(?:(?P<string>"[^"]*"|'[^']*')|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[.+|()]))""")

Pieces = Iterator[tuple[str, bool]]


class TemplateError(ValueError):
    """The template is not valid, or it asks for a value that is not there."""


# --- parsing: nodes are tuples whose first item names their kind ---

class _Expression:
    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        source = source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r} in {self.source!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()

    def parse(self) -> tuple:
        node = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return node

    def _take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def _name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError(f"a name is missing in {self.source!r}")
        return self.tokens.pop(0)[1]

    def _either(self) -> tuple:
        node = self._both()
        while self._take("or"):
            node = ("or", node, self._both())
        return node

    def _both(self) -> tuple:
        node = self._negated()
        while self._take("and"):
            node = ("and", node, self._negated())
        return node

    def _negated(self) -> tuple:
        return ("not", self._negated()) if self._take("not") else self._compared()

    def _compared(self) -> tuple:
        node = self._joined()
        while sign := self._take("==", "!="):
            node = (sign, node, self._joined())
        return node

    def _joined(self) -> tuple:
        node = self._filtered()
        while self._take("+"):
            node = ("+", node, self._filtered())
        return node

    def _filtered(self) -> tuple:
        node = self._value()
        while self._take("|"):
            node = ("filter", self._name(), node)
        return node

    def _value(self) -> tuple:
        if self._take("("):
            node = self._either()
            if not self._take(")"):
                raise TemplateError(f"a bracket is open in {self.source!r}")
            return node
        if not self.tokens:
            raise TemplateError(f"a value is missing in {self.source!r}")
        kind, text = self.tokens.pop(0)
        if kind == "string":
            return ("constant", text[1:-1])
        if kind == "number":
            return ("constant", int(text))
        if kind == "sign":
            raise TemplateError(f"unexpected {text!r} in {self.source!r}")
        if text in ("true", "false"):
            return ("constant", text == "true")
        node = ("name", text)
        while self._take("."):
            node = ("field", node, self._name())
        return node


def parse(template: str) -> tuple:
    parts = TAG.split(template)
    parts.reverse()
    body, end = _block(parts, ())
    return body


def _block(parts: list[str], ends: tuple[str, ...]) -> tuple[tuple, str]:
    """Nodes up to one of the closing statements, and that statement."""
    nodes = []
    while parts:
        part = parts.pop()
        if part.startswith("{{"):
            nodes.append(("print", _Expression(part[2:-2]).parse()))
        elif not part.startswith("{%"):
            nodes.append(("print", ("constant", part)))
        else:
            words = part[2:-2].strip("- \n\t")
            keyword = words.split(None, 1)[0] if words else ""
            if keyword in ends:
                return ("block", *nodes), words
            if keyword == "for" and (loop := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", words, re.S)):
                body, _ = _block(parts, ("endfor",))
                nodes.append(("for", loop[1], _Expression(loop[2]).parse(), body))
            elif keyword == "if":
                nodes.append(_condition(parts, words[2:]))
            elif keyword == "generation":
                nodes.append(("generation", _block(parts, ("endgeneration",))[0]))
            else:
                raise TemplateError(f"unexpected statement {words!r}")
    if ends:
        raise TemplateError(f"{ends[0]} is missing")
    return ("block", *nodes), ""


def _condition(parts: list[str], test: str) -> tuple:
    then, end = _block(parts, ("endif", "else", "elif"))
    if end.startswith("elif"):
        other: tuple = ("block", _condition(parts, end[4:]))
    else:
        other = _block(parts, ("endif",))[0] if end == "else" else ("block",)
    return ("if", _Expression(test).parse(), then, other)


# --- folding constants ---

OPERATIONS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
}


def fold(node: tuple, filters: dict[str, Callable[[str], str]]) -> tuple:
    """The same tree with all parts that need no input worked out."""
    kind, *rest = node
    if kind == "for":
        return ("for", rest[0], fold(rest[1], filters), fold(rest[2], filters))
    if kind in ("constant", "name"):
        return node
    if kind == "field":
        return ("field", fold(rest[0], filters), rest[1])
    if kind == "filter":
        if rest[0] not in filters:
            raise TemplateError(f"there is no filter {rest[0]!r}")
        value = fold(rest[1], filters)
        return ("constant", filters[rest[0]](value[1])) if value[0] == "constant" else ("filter", rest[0], value)
    parts = [fold(x, filters) for x in rest]
    if kind == "block":
        flat: list[tuple] = []
        for part in parts:
            for x in part[1:] if part[0] == "block" else [part]:
                if x[0] == "print" and x[1][0] == "constant":
                    if x[1][1] == "":
                        continue
                    if flat and flat[-1][0] == "print" and flat[-1][1][0] == "constant":
                        flat[-1] = ("print", ("constant", str(flat[-1][1][1]) + str(x[1][1])))
                        continue
                flat.append(x)
        return ("block", *flat)
    if kind == "if" and parts[0][0] == "constant":
        return parts[1] if parts[0][1] else parts[2]
    if kind == "not" and parts[0][0] == "constant":
        return ("constant", not parts[0][1])
    if kind in ("and", "or") and parts[0][0] == "constant":
        return parts[1] if bool(parts[0][1]) == (kind == "and") else parts[0]
    if kind in OPERATIONS and all(p[0] == "constant" for p in parts):
        return ("constant", OPERATIONS[kind](parts[0][1], parts[1][1]))
    return (kind, *parts)


# --- closures ---

def _value(node: tuple, filters: dict) -> Callable[[dict], Any]:
    kind, *rest = node
    if kind == "constant":
        return lambda scope: rest[0]
    if kind == "name":
        def look_up(scope: dict) -> Any:
            if rest[0] not in scope:
                raise TemplateError(f"there is no value {rest[0]!r}")
            return scope[rest[0]]
        return look_up
    if kind == "field":
        owner = _value(rest[0], filters)

        def read_field(scope: dict) -> Any:
            fields = owner(scope)
            if not isinstance(fields, dict) or rest[1] not in fields:
                raise TemplateError(f"there is no field {rest[1]!r}")
            return fields[rest[1]]
        return read_field
    if kind == "filter":
        change, inner = filters[rest[0]], _value(rest[1], filters)
        return lambda scope: change(inner(scope))
    first = _value(rest[0], filters)
    if kind == "not":
        return lambda scope: not first(scope)
    second = _value(rest[1], filters)
    if kind == "and":
        return lambda scope: first(scope) and second(scope)
    if kind == "or":
        return lambda scope: first(scope) or second(scope)
    operation = OPERATIONS[kind]
    return lambda scope: operation(first(scope), second(scope))


def _renderer(node: tuple, filters: dict, generation: bool) -> Callable[[dict], Pieces]:
    kind, *rest = node
    if kind == "print":
        value = _value(rest[0], filters)

        def show(scope: dict) -> Pieces:
            yield str(value(scope)), generation
        return show
    if kind == "generation":
        return _renderer(rest[0], filters, True)
    if kind == "if":
        test, then, other = _value(rest[0], filters), *(_renderer(x, filters, generation) for x in rest[1:])
        return lambda scope: (then if test(scope) else other)(scope)
    if kind == "for":
        items, body = _value(rest[1], filters), _renderer(rest[2], filters, generation)

        def repeat(scope: dict) -> Pieces:
            for item in items(scope):
                yield from body({**scope, rest[0]: item})
        return repeat
    parts = [_renderer(x, filters, generation) for x in rest]

    def in_turn(scope: dict) -> Pieces:
        for part in parts:
            yield from part(scope)
    return in_turn


def compile_template(template: str, filters: dict[str, Callable[[str], str]]) -> Callable[..., Pieces]:
    """A function that renders the template with the given values, piece by piece."""
    render = _renderer(fold(parse(template), filters), filters, False)
    return lambda **values: render(values)
