"""Compile chat templates, and render conversations with them.

The template language has text, ``{{ value }}``, ``{% for x in list %}``,
``{% if %} / {% elif %} / {% else %}``, ``{% set x = value %}`` and
``{% generation %}``, which marks the text that a model should learn to write.
Values are names, fields, literals, comparisons, ``+``, ``and``, ``or``, ``not``
and filters after ``|``. There are no calls and no Python attributes, so a
template reaches only what it is given. It is parsed into a tree once, constant
parts are folded, and each node becomes a Python closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, CLOSE = "<turn>", "<says>", "</turn>"
#: Marks turns; learns what assistants say.
TURNS_TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role | escape }}" + SAYS
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    + "{% else %}{{ m.text | escape }}{% endif %}" + CLOSE + "\n{% endfor %}")


def escape(text: str) -> str:
    """Break up the turn marks in a text with a backslash; ``unescape`` takes it back."""
    text = text.replace("\\", "\\\\")
    for mark in (TURN, SAYS, CLOSE):
        text = text.replace(mark, "<\\" + mark[1:])
    return text


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}


class TemplateError(ValueError):
    """The template is not well formed."""


class _Output:
    """Rendered pieces, their length so far, and the spans to learn from."""

    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|(\w+)|(==|!=|[-+|.()\[\]]))", re.S)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class _Value:
    """Parser of one expression. Trees are tuples: ("const", x), ("name", n), (operator, ...)."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            if not (found := _TOKEN.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] > 2 and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing")

    def whole(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = fold("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.compared()
        while self.take("and"):
            tree = fold("and", tree, self.compared())
        return tree

    def compared(self) -> tuple:
        if self.take("not"):
            return fold("not", self.compared())
        tree = self.added()
        while sign := self.take("==", "!=", "in"):
            tree = fold(sign, tree, self.added())
        return tree

    def added(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = fold("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.single()
        while self.take("|"):
            kind, name = self.tokens.pop(0) if self.tokens else (0, "")
            if kind != 3 or name not in FILTERS:
                raise TemplateError(f"no filter named {name!r}")
            tree = fold("filter", tree, ("const", name))
        return tree

    def single(self) -> tuple:
        if self.take("("):
            tree = self.either()
            self.need(")")
        elif not self.tokens or self.tokens[0][0] == 4:
            raise TemplateError("a value is missing")
        else:
            kind, text = self.tokens.pop(0)
            if kind == 1:
                tree = ("const", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
            elif kind == 2:
                tree = ("const", int(text))
            elif text in ("true", "false", "none"):
                tree = ("const", {"true": True, "false": False}.get(text))
            else:
                tree = ("name", text)
        while sign := self.take(".", "["):
            if sign == "[":
                key = self.either()
                self.need("]")
            elif self.tokens and self.tokens[0][0] in (2, 3):
                key = ("const", self.tokens.pop(0)[1])
            else:
                raise TemplateError("a field name is missing")
            tree = fold("field", tree, key)
        return tree


def _field(owner: Any, key: Any) -> Any:
    """Items of dicts and lists only; what is not there is none."""
    if isinstance(owner, dict):
        return owner.get(key)
    if isinstance(owner, list) and isinstance(key, int) and -len(owner) <= key < len(owner):
        return owner[key]
    return None


_OPERATORS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "in": lambda a, b: a in b, "not": lambda a: not a, "field": _field,
    "filter": lambda a, name: FILTERS[name](a), "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(operator: str, *parts: tuple) -> tuple:
    """The tree of an operation, or its result if all parts are constants."""
    if all(p[0] == "const" for p in parts):
        return ("const", _OPERATORS[operator](*[p[1] for p in parts]))
    return (operator, *parts)


def _value(tree: tuple) -> Callable[[dict], Any]:
    kind, *parts = tree
    if kind == "const":
        return lambda names, x=parts[0]: x
    if kind == "name":
        return lambda names, name=parts[0]: names.get(name)
    made = [_value(p) for p in parts]
    if kind in ("and", "or"):  # the right side only if needed
        left, right = made
        if kind == "and":
            return lambda names: left(names) and right(names)
        return lambda names: left(names) or right(names)
    if len(made) == 1:
        return lambda names, f=_OPERATORS[kind], a=made[0]: f(a(names))
    return lambda names, f=_OPERATORS[kind], a=made[0], b=made[1]: f(a(names), b(names))


def parse(source: str) -> list[tuple]:
    """Syntax tree: ("text", s), ("put", value), ("for", name, value, body),
    ("if", [(value, body)...]), ("set", name, value), ("generation", body)."""
    pieces = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)
    tree, ended = _body(iter(pieces), ())
    return tree


def _body(pieces: Iterator[str], ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Nodes up to a tag that starts with one of ``ends``, and that tag."""
    nodes: list[tuple] = []
    for piece in pieces:
        tag = piece[2:-2].strip() if piece.startswith(("{{", "{%")) else None
        if tag is None or piece.startswith("{{"):
            node = ("text", piece) if tag is None else ("put", _Value(tag).whole())
            if node[0] == "put" and node[1][0] == "const":
                node = ("text", _shown(node[1][1]))
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                node = ("text", nodes.pop()[1] + node[1])
            if node != ("text", ""):
                nodes.append(node)
            continue
        word, _, rest = tag.partition(" ")
        if word in ends:
            return nodes, tag
        if word == "for" and (found := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
            body, _ = _body(pieces, ("endfor",))
            nodes.append(("for", found[1], _Value(found[2]).whole(), body))
        elif word == "set" and (found := re.fullmatch(r"(\w+)\s*=(?!=)(.+)", rest.strip(), re.S)):
            nodes.append(("set", found[1], _Value(found[2]).whole()))
        elif word == "generation" and not rest:
            nodes.append(("generation", _body(pieces, ("endgeneration",))[0]))
        elif word == "if":
            nodes += _choice(pieces, rest)
        else:
            raise TemplateError(f"cannot read tag {tag!r}")
    if ends:
        raise TemplateError(f"{ends[0]!r} is missing")
    return nodes, ""


def _choice(pieces: Iterator[str], test: str) -> list[tuple]:
    """An if with its branches; those that a constant decides are folded away."""
    branches, tag = [], f"if {test}"
    while tag != "endif":
        value = ("const", True) if tag == "else" else _Value(tag.partition(" ")[2]).whole()
        body, tag = _body(pieces, ("endif",) if tag == "else" else ("elif", "else", "endif"))
        if value[0] != "const" or value[1]:
            branches.append((value, body))
    always = next((i for i, (value, _) in enumerate(branches) if value[0] == "const"), None)
    if always == 0:
        return branches[0][1]
    return [("if", branches[:None if always is None else always + 1])] if branches else []


def _shown(value: Any) -> str:
    return "" if value is None else str(value)


def _writer(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
    """One closure that writes all nodes."""
    steps = [_node(n) for n in nodes]

    def write(names: dict, out: _Output) -> None:
        for step in steps:
            step(names, out)

    return steps[0] if len(steps) == 1 else write


def _node(node: tuple) -> Callable[[dict, _Output], None]:
    kind = node[0]
    if kind == "text":
        return lambda names, out, text=node[1]: out.write(text)
    if kind == "put":
        return lambda names, out, value=_value(node[1]): out.write(_shown(value(names)))
    if kind == "set":
        return lambda names, out, name=node[1], value=_value(node[2]): names.update({name: value(names)})
    if kind == "if":
        branches = [(_value(v), _writer(body)) for v, body in node[1]]

        def choose(names: dict, out: _Output) -> None:
            for value, body in branches:
                if value(names):
                    return body(names, out)

        return choose
    if kind == "for":
        name, values, body = node[1], _value(node[2]), _writer(node[3])

        def repeat(names: dict, out: _Output) -> None:
            own = dict(names)
            for own[name] in values(names) or []:
                body(own, out)

        return repeat
    body = _writer(node[1])

    def learn(names: dict, out: _Output) -> None:
        start = out.size
        body(names, out)
        out.spans.append((start, out.size))

    return learn


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that returns the text and the spans to learn."""
    write = _writer(parse(source))

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn that ``TURNS_TEMPLATE`` wrote."""
    turns = []
    for part in text.split(CLOSE + "\n")[:-1]:
        role, says = part.removeprefix(TURN).split(SAYS)
        turns.append((unescape(role), unescape(says)))
    return turns


def format_conversations(turns: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """One row per conversation: conv_id, formatted, and the spans of ``formatted`` to learn.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, a null
    number first; equal numbers by role, then text, so repeated rows stay and the
    result does not depend on row order. Null roles and texts are empty. Other
    columns are not used. One conversation is one training example and must fit
    in a row, as its text must.
    """
    compile_template(template)  # errors show here, not in a task
    empty = F.lit("")
    said = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("messages"))

    @F.arrow_udf("struct<formatted:string,learn:array<struct<start:int,end:int>>>")
    def render(column: pa.Array) -> pa.Array:
        write = compile_template(template)
        rows = []
        for messages in column:
            text, spans = write(messages=messages.as_py())
            rows.append({"formatted": text, "learn": [{"start": a, "end": b} for a, b in spans]})
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("learn", pa.list_(
            pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return whole.select("conv_id", render("messages").alias("_out")).select("conv_id", "_out.*")
