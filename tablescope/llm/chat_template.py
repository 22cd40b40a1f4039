"""Chat formatting: a small template language compiled to Python closures.

A template turns a conversation into one training text and says which parts of it
a model should learn from::

    <s>{% for m in messages %}{% if m.role == 'assistant' %}[A] {% generation %}
    {{ m.text | escape }}{% endgeneration %}</s>{% endif %}{% endfor %}

Statements: ``for NAME in messages``, ``if``/``elif``/``else``, ``generation``. Values:
the loop variable's ``role`` and ``text``, ``loop.first``, ``loop.last``, ``loop.index``,
strings and numbers, joined by ``+``, ``==``, ``!=``, ``and``, ``or``, ``not``; the filters
``escape``, ``trim``, ``upper``, ``lower``. Nothing else can be reached from a template:
no attributes of Python objects, calls or imports.

Templates render as a stream of pieces, one message at a time, so a conversation of
any length needs the memory of one message.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

Piece = tuple[str, bool]  # text, and whether it is under the generation mask

_TAGS = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.S)


class TemplateError(ValueError):
    """The template uses something outside the language."""


class ControlStrings:
    """Reversible escaping of the strings that carry structure in formatted text.

    An escape sign is put after the first character of every control string (and
    doubled where the text has it), so no control string survives inside a text.
    """

    def __init__(self, strings: Iterable[str], sign: str = "␛"):
        strings = sorted(strings, key=len, reverse=True)
        if any(len(s) < 2 or sign in s for s in strings):
            raise ValueError("control strings need two characters and no escape sign")
        self.sign = sign
        self.strings = strings
        self._hide = re.compile("|".join([re.escape(sign), *(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in strings)]))
        self._show = re.compile(f"{re.escape(sign)}({re.escape(sign)})?")

    def escape(self, text: str) -> str:
        return self._hide.sub(lambda m: m[0] + self.sign, text)

    def unescape(self, text: str) -> str:
        return self._show.sub(lambda m: m[1] or "", text)


@dataclass(frozen=True)
class Loop:
    """What a template sees of the loop it is in."""

    role: str
    text: str
    first: bool
    last: bool
    index: int


def _constant(value) -> Callable[[Loop | None], object]:
    def get(_loop):
        return value

    get.constant = value
    return get


def _add(a, b):
    """Join two texts or add two numbers."""
    if isinstance(a, str) != isinstance(b, str):
        raise TemplateError(f"cannot add text and a number: {a!r} + {b!r}")
    return a + b


def _is_constant(f) -> bool:
    return hasattr(f, "constant")


class Template:
    """A compiled template; ``render`` gives the pieces of one conversation."""

    def __init__(self, source: str, control: ControlStrings):
        self.filters = {"escape": control.escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
        self._tokens = self._split(source)
        self._at = 0
        self._variable: str | None = None
        self._parts = self._block(())
        del self._tokens

    def render(self, messages: Iterable[tuple[str, str]]) -> Iterator[Piece]:
        """Pieces of the formatted conversation, in order."""
        for part in self._parts:
            if isinstance(part, _ForMessages):
                yield from part.run(messages)
            else:
                yield from part(None, False)

    @staticmethod
    def _split(source: str) -> list[tuple[str, str]]:
        tokens, end = [], 0
        for m in _TAGS.finditer(source):
            if m.start() > end:
                tokens.append(("text", source[end : m.start()]))
            tokens.append(("do", m[1]) if m[1] is not None else ("show", m[2]))
            end = m.end()
        if end < len(source):
            tokens.append(("text", source[end:]))
        return tokens

    def _block(self, ends: tuple[str, ...]) -> list:
        """Statements up to one of ``ends``; neighbouring constant text becomes one piece."""
        parts: list = []

        def literal(text: str) -> None:
            if parts and hasattr(parts[-1], "literal"):
                text = parts.pop().literal + text

            def show(_loop, learn):
                if text:
                    yield text, learn

            show.literal = text
            parts.append(show)

        while self._at < len(self._tokens):
            kind, body = self._tokens[self._at]
            word = body.split(None, 1)[0] if kind == "do" and body else ""
            if kind == "do" and word in ends:
                return parts
            self._at += 1
            if kind == "text":
                literal(body)
            elif kind == "show":
                value = self._value(body)
                if _is_constant(value):
                    literal(str(value.constant))
                else:
                    parts.append(_show(value))
            elif word == "for":
                parts.append(self._for(body))
            elif word == "if":
                parts.extend(self._if(body))
            elif word == "generation":
                inner = self._block(("endgeneration",))
                self._expect("endgeneration")
                parts.append(_learned(inner))
            else:
                raise TemplateError(f"unknown statement: {body}")
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return parts

    def _expect(self, word: str) -> None:
        if self._at >= len(self._tokens) or self._tokens[self._at] != ("do", word):
            raise TemplateError(f"expected {word}")
        self._at += 1

    def _for(self, body: str):
        m = re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+messages", body)
        if not m or self._variable:
            raise TemplateError("only one loop level, over messages, is allowed")
        self._variable = m[1]
        inner = self._block(("endfor",))
        self._expect("endfor")
        self._variable = None
        return _ForMessages(inner)

    def _if(self, body: str) -> list:
        """Branches whose condition is constant are decided here."""
        branches, condition = [], self._value(body.split(None, 1)[1] if " " in body else "")
        while True:
            branches.append((condition, self._block(("elif", "else", "endif"))))
            if self._at >= len(self._tokens):
                raise TemplateError("missing endif")
            word, _, rest = self._tokens[self._at][1].partition(" ")
            self._at += 1
            if word == "endif":
                break
            condition = self._value(rest) if word == "elif" else _constant(True)
        live = []
        for condition, parts in branches:
            if _is_constant(condition) and not condition.constant:
                continue
            live.append((condition, parts))
            if _is_constant(condition):
                break
        if live and _is_constant(live[0][0]):
            return live[0][1]
        return [_choice(live)] if live else []

    def _value(self, source: str) -> Callable[[Loop | None], object]:
        pieces = re.split(r"\|(?=(?:[^'\"]|'[^']*'|\"[^\"]*\")*$)", source)
        try:
            tree = ast.parse(pieces[0].strip(), mode="eval").body
        except SyntaxError as error:
            raise TemplateError(f"not an expression: {source}") from error
        value = self._expression(tree)
        for name in (p.strip() for p in pieces[1:]):
            if name not in self.filters:
                raise TemplateError(f"unknown filter: {name}")
            value = _call(lambda x, f=self.filters[name]: f(str(x)), value)
        return value

    def _expression(self, node: ast.expr) -> Callable[[Loop | None], object]:
        match node:
            case ast.Constant(value=str() | int() | float() | bool()):
                return _constant(node.value)
            case ast.Attribute(value=ast.Name(id=name), attr="role" | "text") if name == self._variable:
                return _field(node.attr)
            case ast.Attribute(value=ast.Name(id="loop"), attr="first" | "last" | "index") if self._variable:
                return _field(node.attr)
            case ast.BinOp(op=ast.Add()):
                return _call(_add, self._expression(node.left), self._expression(node.right))
            case ast.Compare(ops=[ast.Eq()]):
                return _call(lambda a, b: a == b, self._expression(node.left), self._expression(node.comparators[0]))
            case ast.Compare(ops=[ast.NotEq()]):
                return _call(lambda a, b: a != b, self._expression(node.left), self._expression(node.comparators[0]))
            case ast.UnaryOp(op=ast.Not()):
                return _call(lambda a: not a, self._expression(node.operand))
            case ast.BoolOp():
                joined = all if isinstance(node.op, ast.And) else any
                return _call(lambda *a: joined(a), *map(self._expression, node.values))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _field(name: str):
    return lambda loop: getattr(loop, name)


def _call(f, *arguments):
    """``f`` of the arguments, computed now if they are all constant."""
    if all(map(_is_constant, arguments)):
        return _constant(f(*(a.constant for a in arguments)))
    return lambda loop: f(*(a(loop) for a in arguments))


def _show(value):
    def run(loop, learn):
        yield str(value(loop)), learn

    return run


def _learned(parts):
    def run(loop, _learn):
        for part in parts:
            yield from part(loop, True)

    return run


def _choice(branches):
    def run(loop, learn):
        for condition, parts in branches:
            if condition(loop):
                for part in parts:
                    yield from part(loop, learn)
                return

    return run


class _ForMessages:
    """The loop over messages; it looks one message ahead to know the last one."""

    def __init__(self, parts):
        self.parts = parts

    def __call__(self, loop, learn):
        raise TemplateError("the loop over messages must stand outside if and generation")

    def run(self, messages: Iterable[tuple[str, str]]) -> Iterator[Piece]:
        messages = iter(messages)
        message = next(messages, None)
        index = 0
        while message is not None:
            following = next(messages, None)
            loop = Loop(*message, first=not index, last=following is None, index=index)
            for part in self.parts:
                yield from part(loop, False)
            message, index = following, index + 1
