"""Chat templates compiled to Python closures.

The template language has text, ``{{ expression }}``, ``{% for x in y %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}``, which marks
what a model is trained to produce.  Expressions know names, strings, whole
numbers, ``x.name``, ``x['name']``, ``+``, ``==``, ``!=``, ``not``, ``and``,
``or`` and filters (``x | escape``).  Only entries of the given values can be
reached, never Python attributes or functions, so a template cannot do harm.

A template is parsed to a syntax tree, constant parts are folded, and every
node becomes a closure that yields pieces of text.  Rendering is lazy: a
conversation streams through turn by turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame

TURN, END = "<|turn|>", "<|end|>"
#: Strings that steer chat models; inside a text they are escaped.
CONTROL = (TURN, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|endoftext|>")
TEMPLATE = (
    "{% for message in messages %}" + TURN + "{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}" + END + "\n{% endfor %}")

# A backslash after the first character breaks a control string; those already
# there gain one more, so taking one away restores the text.
_ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_UNESCAPE = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))


def escape(text: str) -> str:
    """Break every control string in ``text``."""
    return _ESCAPE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _UNESCAPE.sub(lambda m: m[0][0] + m[0][2:], text)


def escape_line(text: str) -> str:
    """Like :func:`escape`, and keep the text on one line."""
    return escape(text).replace("%", "%25").replace("\n", "%0A")


def unescape_line(text: str) -> str:
    """Undo :func:`escape_line`."""
    return unescape(text.replace("%0A", "\n").replace("%25", "%"))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper, "lower": str.lower}

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|(\w+)|(==|!=|[.\[\]()|+]))""")


class TemplateError(ValueError):
    """The template is not written in the language above."""


class _Expression:
    """Parser of one expression into a tree of tuples."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            match = _TOKENS.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((match.lastindex, match[match.lastindex]))
            at = match.end()

    def next_is(self, *words: str) -> str | None:
        if self.tokens and self.tokens[0][0] > 2 and self.tokens[0][1] in words:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.next_is("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.next_is("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.next_is("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.added()
        while sign := self.next_is("==", "!="):
            tree = (sign, tree, self.added())
        return tree

    def added(self) -> tuple:
        tree = self.filtered()
        while self.next_is("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.value()
        while self.next_is("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            tree = ("filter", tree, name)
        return tree

    def value(self) -> tuple:
        if self.next_is("("):
            tree = self.either()
            self.expect(")")
        elif not self.tokens or self.tokens[0][0] == 4:
            raise TemplateError("a value is missing")
        else:
            kind, token = self.tokens.pop(0)
            tree = {1: ("constant", token[1:-1]), 2: ("constant", int(token) if kind == 2 else 0),
                    3: ("name", token)}[kind]
        while sign := self.next_is(".", "["):
            if sign == ".":
                tree = ("entry", tree, ("constant", self.tokens.pop(0)[1] if self.tokens else ""))
            else:
                tree = ("entry", tree, self.either())
                self.expect("]")
        return tree

    def expect(self, sign: str) -> None:
        if not self.next_is(sign):
            raise TemplateError(f"{sign!r} is missing")


def parse(template: str) -> list[tuple]:
    """Syntax tree of a template: a list of nodes."""
    parts = [part for part in _PARTS.split(template) if part]

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("show", _Expression(part[2:-2]).whole()))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return nodes, f"{word} {rest}"
                if word == "for":
                    name, inside, source = rest.partition(" in ")
                    if not inside:
                        raise TemplateError("'for' needs 'in'")
                    nodes.append(("for", name.strip(), _Expression(source).whole(), block(("endfor",))[0]))
                elif word == "if":
                    nodes.append(choice(rest))
                elif word == "generation":
                    nodes.append(("generation", block(("endgeneration",))[0]))
                else:
                    raise TemplateError(f"unexpected {word!r}")
            else:
                nodes.append(("text", part))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return nodes, ""

    def choice(test: str) -> tuple:
        then, end = block(("elif", "else", "endif"))
        other = []
        if end.startswith("elif"):
            other = [choice(end[5:])]
        elif end.startswith("else"):
            other = block(("endif",))[0]
        return ("if", _Expression(test).whole(), then, other)

    return block(())[0]


_OPERATIONS = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b}


def _evaluator(tree: tuple) -> tuple[bool, Callable]:
    """Whether an expression is constant, and a closure from names to its value."""
    kind, *rest = tree
    if kind == "constant":
        return True, lambda names, value=rest[0]: value
    if kind == "name":
        return False, lambda names, name=rest[0]: names.get(name)
    if kind == "filter":
        fixed, inner = _evaluator(rest[0])
        run = lambda names, change=FILTERS[rest[1]]: change(inner(names) or "")
    elif kind == "not":
        fixed, inner = _evaluator(rest[0])
        run = lambda names: not inner(names)
    else:
        (fixed_a, a), (fixed_b, b) = map(_evaluator, rest)
        fixed = fixed_a and fixed_b
        if kind == "entry":
            def run(names):
                values = a(names)
                return values.get(b(names)) if isinstance(values, dict) else None
        elif kind == "and":
            run = lambda names: a(names) and b(names)
        elif kind == "or":
            run = lambda names: a(names) or b(names)
        else:
            run = lambda names, do=_OPERATIONS[kind]: do(a(names), b(names))
    if fixed:
        value = run({})
        return True, lambda names: value
    return False, run


def _compiled(nodes: list[tuple]) -> Callable[[dict], Iterator[tuple[str, bool]]]:
    """A closure that yields (text, generated) pieces; neighbouring constants become one."""
    steps: list[str | Callable] = []
    for kind, *rest in nodes:
        if kind == "text":
            step = rest[0]
        elif kind == "show":
            fixed, value = _evaluator(rest[0])
            step = str(value({})) if fixed else _shown(value)
        elif kind == "if":
            fixed, test = _evaluator(rest[0])
            then, other = _compiled(rest[1]), _compiled(rest[2])
            if fixed:
                step = then if test({}) else other
            else:
                step = lambda names, test=test, then=then, other=other: (then if test(names) else other)(names)
        elif kind == "for":
            step = _repeated(rest[0], _evaluator(rest[1])[1], _compiled(rest[2]))
        else:
            step = lambda names, inner=_compiled(rest[0]): ((text, True) for text, _ in inner(names))
        if isinstance(step, str) and steps and isinstance(steps[-1], str):
            steps[-1] += step
        else:
            steps.append(step)

    def run(names: dict) -> Iterator[tuple[str, bool]]:
        for step in steps:
            if isinstance(step, str):
                yield step, False
            else:
                yield from step(names)
    return run


def _shown(value: Callable) -> Callable:
    def run(names):
        shown = value(names)
        yield "" if shown is None else str(shown), False
    return run


def _repeated(name: str, source: Callable, inner: Callable) -> Callable:
    def run(names):
        for number, item in enumerate(source(names) or ()):
            yield from inner({**names, name: item, "loop": {"index": number + 1, "first": number == 0}})
    return run


def compile_template(template: str) -> Callable[[Iterable[dict]], Iterator[tuple[str, bool]]]:
    """A function from messages (role, text) to (text, generated) pieces."""
    render = _compiled(parse(template))
    return lambda messages: render({"messages": messages})


_PART_CHARS = 1 << 20


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render every conversation of ``turns`` (conv_id, turn, role, text).

    Gives conv_id, part, text and ``generated`` (start and end, in code points of
    the part, of what the model should produce).  A conversation has one part;
    only one of more than a million characters is continued in further parts, in
    order and in the same partition, so no conversation has to fit into memory.
    Turns are in order of ``turn``, then role and text; repeated rows are turns of
    their own; null roles and texts are empty.
    """
    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        show = compile_template(template)
        rows = (row for batch in batches for row in zip(
            batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["role"], batch["text"]))
        done, held = [], 0

        def finished(conv_id, part, pieces):
            spans, at = [], 0
            for piece, generated in pieces:
                if generated and piece:
                    spans.append({"start": at, "end": at + len(piece)})
                at += len(piece)
            return conv_id, part, "".join(piece for piece, _ in pieces), spans

        def table():
            return pd.DataFrame(done, columns=["conv_id", "part", "text", "generated"])

        for conv_id, group in groupby(rows, itemgetter(0)):
            part, pieces, size = 0, [], 0
            for piece in show({"role": role or "", "text": text or ""} for _, role, text in group):
                pieces.append(piece)
                size += len(piece[0])
                if size >= _PART_CHARS:
                    done.append(finished(conv_id, part, pieces))
                    yield table()
                    done, held, part, pieces, size = [], 0, part + 1, [], 0
            if pieces or not part:
                done.append(finished(conv_id, part, pieces))
                held += size
            if held >= _PART_CHARS:
                yield table()
                done, held = [], 0
        if done:
            yield table()

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInPandas(render, "conv_id long, part int, text string, generated array<struct<start: int, end: int>>"))


_TURN = re.compile(rf"{re.escape(TURN)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the generated text of each formatted conversation.

    Reads the output of :func:`format_conversations` with its own template, part by
    part: roles and texts are unescaped again.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(
            batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["text"], batch["generated"]))
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            count = loss_chars = chars = 0
            rest = ""
            for _, text, spans in parts:
                chars += len(text)
                for span in spans:
                    plain = unescape(text[span["start"]:span["end"]])
                    loss.update(plain.encode("utf-8", "surrogatepass"))
                    loss_chars += len(plain)
                rest += text
                at = 0
                for match in _TURN.finditer(rest):
                    said = f"{unescape_line(match[1])}\n{unescape(match[2])}\n"
                    turns.update(said.encode("utf-8", "surrogatepass"))
                    count, at = count + 1, match.end()
                rest = rest[at:]
            yield pd.DataFrame({"conv_id": [conv_id], "n_turns": [count], "turns_sha256": [turns.hexdigest()],
                                "loss_chars": [loss_chars], "loss_sha256": [loss.hexdigest()],
                                "formatted_chars": [chars]})

    return formatted.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")
