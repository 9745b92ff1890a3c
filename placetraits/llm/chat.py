"""Rendering conversations by templates, with the text to learn marked.

A template is text with ``{{ expression }}``, ``{% set name = expression %}`` and
the blocks ``{% for x in y %}``, ``{% if expression %}`` with ``{% elif expression %}``
and ``{% else %}``, and ``{% generation %}``, whose content a model learns to
write; ``{% end... %}`` closes each.  A minus sign inside a tag's edge drops the
white space beside it.  Expressions read names, their fields and items, compare,
join and negate, and apply the filters trim, upper, lower and length; a loop
knows ``loop.first``, ``last``, ``index`` and ``index0``.  They call nothing else,
so a template cannot reach beyond the conversation.

A template is compiled once: parsed, its constants folded, and turned into
closures that yield the text piece by piece.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

from ..session import ship_package

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}{% else %}{{ turn.text }}{% endif %}"
    "<|im_end|>\n{% endfor %}"
)
#: A piece of output, and whether it is to be learned.
Piece = tuple[str, bool]
Render = Callable[[dict, bool], Iterator[Piece]]

_TAG = re.compile(r"({{.*?}}|{%.*?%})", re.DOTALL)
_FILTERS = {"trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len}
_STRING_OR_BAR = re.compile(r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|\|""")
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b}


def escape(text: str) -> str:
    """Parts the opening of control strings by a backslash, so that none stands in a text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _expression(node: ast.expr) -> Callable[[dict], object]:
    """A closure for an expression; one without names is computed now."""
    match node:
        case ast.Constant(value=str() | int() | bool() | None as value):
            return lambda names: value
        case ast.Name(id=name):
            return lambda names: names[name]
        case ast.Attribute(value=of, attr=field):
            inner = _expression(of)
            return lambda names: inner(names)[field]
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            parts, made = [left, right], _COMPARE[type(op)]
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            parts, made = [left, right], operator.add
        case ast.BinOp(left=left, op=ast.MatMult(), right=ast.Name(id=name)) if name in _FILTERS:
            parts, made = [left], _FILTERS[name]
        case ast.Subscript(value=of, slice=ast.Slice(lower=low, upper=high, step=None)):
            parts, made = [of, low or ast.Constant(None), high or ast.Constant(None)], lambda v, a, b: v[a:b]
        case ast.Subscript(value=of, slice=key):
            parts, made = [of, key], operator.getitem
        case ast.UnaryOp(op=ast.Not() | ast.USub() as op, operand=operand):
            parts, made = [operand], operator.not_ if isinstance(op, ast.Not) else operator.neg
        case ast.BoolOp(op=op, values=parts):
            made = (lambda *v: all(v)) if isinstance(op, ast.And) else (lambda *v: any(v))
        case _:
            raise ValueError(f"a template cannot use {ast.unparse(node)!r}")
    inner = [_expression(p) for p in parts]
    if all(map(_is_constant, parts)):
        value = made(*(f({}) for f in inner))
        return lambda names: value
    return lambda names: made(*(f(names) for f in inner))


def _is_constant(node: ast.expr) -> bool:
    return not any(isinstance(x, ast.Name) for x in ast.walk(node))


def _parsed(source: str) -> ast.expr:
    # A filter's bar binds closer than a plus sign, which Python's own bar does not, but its @ does.
    return ast.parse(_STRING_OR_BAR.sub(lambda m: m[1] or "@", source.strip()), mode="eval").body


def _block(tags: Iterator[str], ends: tuple[str, ...]) -> tuple[Render, str]:
    """The closure for everything up to one of ``ends``, and which it was."""
    parts: list[Render | str] = []

    def text(piece: str) -> None:
        if parts and isinstance(parts[-1], str):
            parts[-1] += piece
        else:
            parts.append(piece)

    for tag in tags:
        word = tag[2:-2].strip() if tag.startswith("{%") else ""
        if tag.startswith("{{"):
            node = _parsed(tag[2:-2])
            if _is_constant(node):
                value = _expression(node)({})
                text("" if value is None else str(value))
            else:
                parts.append(_value(_expression(node)))
        elif not word:
            text(tag)
        elif word.partition(" ")[0] in ends:
            return _sequence(parts), word
        elif word == "generation":
            parts.append(_generation(_block(tags, ("endgeneration",))[0]))
        elif word.startswith("if "):
            parts.append(_branches(word[3:], tags))
        elif given := re.fullmatch(r"set (\w+)\s*=(.+)", word, re.DOTALL):
            parts.append(_assignment(given[1], _expression(_parsed(given[2]))))
        elif loop := re.fullmatch(r"for (\w+) in (.+)", word):
            parts.append(_loop(loop[1], _expression(_parsed(loop[2])), _block(tags, ("endfor",))[0]))
        else:
            raise ValueError(f"a template has no block {word!r} here")
    if "" not in ends:
        raise ValueError(f"a template ends before {ends[-1]!r}")
    return _sequence(parts), ""


def _branches(condition: str, tags: Iterator[str]) -> Render:
    chosen, end = _block(tags, ("elif", "else", "endif"))
    if end.startswith("elif "):
        other = _branches(end[5:], tags)
    else:
        other = _block(tags, ("endif",))[0] if end == "else" else _sequence([])
    return _choice(_expression(_parsed(condition)), chosen, other)


def _sequence(parts: list[Render | str]) -> Render:
    def render(names: dict, learned: bool) -> Iterator[Piece]:
        for part in parts:
            if isinstance(part, str):
                yield part, learned
            else:
                yield from part(names, learned)

    return render


def _value(expression: Callable) -> Render:
    def render(names: dict, learned: bool) -> Iterator[Piece]:
        value = expression(names)
        yield escape("" if value is None else str(value)), learned

    return render


def _generation(inner: Render) -> Render:
    return lambda names, learned: inner(names, True)


def _choice(condition: Callable, chosen: Render, other: Render) -> Render:
    return lambda names, learned: (chosen if condition(names) else other)(names, learned)


def _with_next(items: Iterable) -> Iterator[tuple]:
    """Each item with the one after it, the last alone."""
    held: tuple = ()
    for item in items:
        if held:
            yield *held, item
        held = (item,)
    if held:
        yield held


def _assignment(name: str, expression: Callable) -> Render:
    def render(names: dict, learned: bool) -> Iterator[Piece]:
        names[name] = expression(names)
        yield from ()

    return render


def _loop(name: str, items: Callable, inner: Render) -> Render:
    def render(names: dict, learned: bool) -> Iterator[Piece]:
        # One item is read ahead, to know the last.
        for k, (item, *more) in enumerate(_with_next(items(names))):
            loop = {"first": k == 0, "last": not more, "index0": k, "index": k + 1}
            yield from inner(names | {name: item, "loop": loop}, learned)

    return render


def compile_template(source: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from the turns of a conversation to the pieces of its text.

    Values are escaped, text of the template and its constants are not.  Turns
    may come from an iterator; a piece is yielded as soon as it is known.  They
    are held in memory only for a template that does more than loop over them once.
    """
    source = re.sub(r"-([%}]})\s*", r"\1", re.sub(r"\s*({[{%])-", r"\1", source))
    tags = [t for t in _TAG.split(source) if t]
    render, _ = _block(iter(tags), ("",))
    inside = " ".join(t[2:-2] for t in tags if _TAG.fullmatch(t))
    once = len(re.findall(r"\bturns\b", inside)) == len(re.findall(r"\bfor \w+ in ", inside)) == len(re.findall(r"\bfor \w+ in turns\s", inside + " ")) == 1
    return lambda turns: render({"turns": turns if once else list(turns)}, False)


def rows_of(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from frame.itertuples(index=False)


def in_frames(rows: Iterator[tuple], columns: list[str], size: int = 2000) -> Iterator[pd.DataFrame]:
    """Rows in frames of bounded length."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    if held:
        yield pd.DataFrame(held, columns=columns)


def _text(value) -> str:
    return value if isinstance(value, str) else ""


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Renders every conversation of ``turns`` (conv_id, turn, role, text).

    Returns its text in pieces: ``conv_id``, ``piece`` from 0, ``text`` and
    ``learned``.  The pieces of a conversation follow each other in one
    partition.  Turns are taken in order of ``turn``, equal ones by role and text;
    rows that repeat are turns of their own.  Null roles and texts are empty.
    Conversations are rendered turn by turn, so a long one takes time but no
    memory, unless the template reads its turns more than once.
    """
    ship_package(turns.sparkSession)
    compile_template(template)  # an error shows here rather than in a task

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = compile_template(template)

        def pieces() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(frames), key=lambda r: None if pd.isna(r.conv_id) else int(r.conv_id)):
                said = ({"role": _text(r.role), "text": _text(r.text)} for r in rows)
                for k, (text, learned) in enumerate(compiled(said)):
                    yield conv_id, k, text, learned

        for frame in in_frames(pieces(), ["conv_id", "piece", "text", "learned"]):
            yield frame.astype({"conv_id": "Int64"})

    order = ["conv_id", "turn", "role", "text"]
    return turns.select(order).repartition("conv_id").sortWithinPartitions(order).mapInPandas(render, "conv_id long, piece long, text string, learned boolean")


def read_turns(pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn, read back from text that ``CHAT_TEMPLATE`` made."""
    start, end, held = "<|im_start|>", "<|im_end|>\n", ""
    for piece in pieces:
        held += piece
        while (at := held.find(end)) >= 0:
            role, _, text = held[len(start) : at].partition("\n")
            yield unescape(role), unescape(text)
            held = held[at + len(end) :]
