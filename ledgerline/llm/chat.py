"""Format conversations with a small template language compiled to Python closures.

A template is text with ``{{ value }}`` and the statements ``for``/``endfor``, ``if``/``elif``/``else``/
``endif`` and ``generation``/``endgeneration``; the last marks what a model should learn to write.
Values are names, their fields, texts and whole numbers, joined by ``+``, ``==``, ``!=``, ``not``,
``and`` and ``or``, and filters: ``escape``, ``trim``, ``upper`` and ``lower``. Templates can reach nothing
else: there are no calls, and only fields of plain dictionaries can be read.

The compiler parses the template to a syntax tree, folds the parts that are constant, and turns each
node into a closure. Output comes in pieces, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Turns with their role, and the assistant's texts marked for learning.
TURNS = (
    "{% for m in messages %}<|turn|>{{ m.role | escape }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|end|>\n{% endfor %}"
)

_TAG = re.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|().]))")
#: Characters of output in a row of the result, unless one piece is longer.
_ROW_CHARS = 100_000


def escape(text: str) -> str:
    """Make sure that no control string stands in a text; ``unescape`` gives the text back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}

Node = tuple  # the kind of node, then its parts


class _Expression:
    """Recursive descent over one expression."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise ValueError(f"cannot read {source[at:]!r} in a template")
            self.tokens.append(match)
            at = match.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and (text := self.tokens[self.at][0].strip()) in wanted:
            self.at += 1
            return text
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise ValueError(f"unexpected {self.tokens[self.at][0].strip()!r} in a template")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> Node:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take("==", "!="):
            node = (sign, node, self.joined())
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = ("+", node, self.filtered())
        return node

    def filtered(self) -> Node:
        node = self.single()
        while self.take("|"):
            name = self.name()
            if name not in FILTERS:
                raise ValueError(f"unknown filter {name!r}")
            node = ("filter", name, node)
        return node

    def name(self) -> str:
        if self.at < len(self.tokens) and (name := self.tokens[self.at][3]):
            self.at += 1
            return name
        raise ValueError("a name is missing in a template")

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise ValueError("a bracket is not closed in a template")
            return node
        if self.at >= len(self.tokens):
            raise ValueError("a value is missing in a template")
        text, number = self.tokens[self.at][1], self.tokens[self.at][2]
        if text or number:
            self.at += 1
            return ("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), text[1:-1]) if text else int(number))
        node = ("name", self.name())
        while self.take("."):
            node = ("field", node, self.name())
        return node


def parse(source: str) -> list[Node]:
    """The syntax tree of a template."""
    body: list[Node] = []
    stack: list[tuple[str, list[Node]]] = [("", body)]
    at = 0
    for tag in _TAG.finditer(source):
        if tag.start() > at:
            stack[-1][1].append(("text", source[at : tag.start()]))
        at = tag.end()
        if tag[2] is not None:
            stack[-1][1].append(("value", _Expression(tag[2]).whole()))
            continue
        word, _, rest = tag[1].partition(" ")
        if word == "for":
            name, _, items = rest.partition(" in ")
            if not name.strip().isidentifier() or not items:
                raise ValueError(f"cannot read {tag[0]!r}")
            inner: list[Node] = []
            stack[-1][1].append(("for", name.strip(), _Expression(items).whole(), inner))
            stack.append(("endfor", inner))
        elif word == "generation":
            inner = []
            stack[-1][1].append(("generation", inner))
            stack.append(("endgeneration", inner))
        elif word == "if":
            inner = []
            choices = [(_Expression(rest).whole(), inner)]
            stack[-1][1].append(("if", choices))
            stack.append(("endif", inner))
        elif word in ("elif", "else") and stack[-1][0] == "endif":
            stack.pop()
            inner = []
            stack[-1][1][-1][1].append((_Expression(rest).whole() if word == "elif" else ("constant", True), inner))
            stack.append(("endif", inner))
        elif word and word == stack[-1][0]:
            stack.pop()
        else:
            raise ValueError(f"unexpected {tag[0]!r} in a template")
    if len(stack) > 1:
        raise ValueError(f"{stack[-1][0]} is missing in a template")
    if at < len(source):
        body.append(("text", source[at:]))
    return body


_JOIN: dict[str, Callable] = {
    "+": lambda a, b: f"{a}{b}" if isinstance(a, str) or isinstance(b, str) else a + b,
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def fold(node: Node) -> Node:
    """An expression with its constant parts worked out."""
    if node[0] == "filter":
        inner = fold(node[2])
        return ("constant", FILTERS[node[1]](str(inner[1]))) if inner[0] == "constant" else ("filter", node[1], inner)
    if node[0] == "not":
        inner = fold(node[1])
        return ("constant", not inner[1]) if inner[0] == "constant" else ("not", inner)
    if node[0] in _JOIN:
        a, b = fold(node[1]), fold(node[2])
        return ("constant", _JOIN[node[0]](a[1], b[1])) if a[0] == b[0] == "constant" else (node[0], a, b)
    return node


def fold_body(body: list[Node]) -> list[Node]:
    """Statements with constant values as text, and without branches that are never taken."""
    out: list[Node] = []
    for node in body:
        if node[0] == "value":
            value = fold(node[1])
            node = ("text", str(value[1])) if value[0] == "constant" else ("value", value)
        elif node[0] == "for":
            node = ("for", node[1], fold(node[2]), fold_body(node[3]))
        elif node[0] == "generation":
            node = ("generation", fold_body(node[1]))
        elif node[0] == "if":
            choices = [(fold(test), fold_body(inner)) for test, inner in node[1]]
            choices = [c for c in choices if c[0][0] != "constant" or c[0][1]]
            if not choices or choices[0][0][0] == "constant":
                out += choices[0][1] if choices else []
                continue
            node = ("if", choices)
        if node[0] == "text" and out and out[-1][0] == "text":
            node = ("text", out.pop()[1] + node[1])
        out.append(node)
    return out


def _value(node: Node) -> Callable[[dict], object]:
    kind = node[0]
    if kind == "constant":
        return lambda scope: node[1]
    if kind == "name":
        return lambda scope: scope.get(node[1], "")
    if kind == "field":
        inner = _value(node[1])
        return lambda scope: got.get(node[2], "") if type(got := inner(scope)) is dict else ""
    if kind == "filter":
        inner, change = _value(node[2]), FILTERS[node[1]]
        return lambda scope: change(str(inner(scope)))
    if kind == "not":
        inner = _value(node[1])
        return lambda scope: not inner(scope)
    left, right, join = _value(node[1]), _value(node[2]), _JOIN[kind]
    return lambda scope: join(left(scope), right(scope))


Piece = tuple[str, bool]  # text, and whether it is to be learned


def _statement(node: Node) -> Callable[[dict, bool], Iterator[Piece]]:
    if node[0] == "text":
        return lambda scope, learned: iter(((node[1], learned),))
    if node[0] == "value":
        value = _value(node[1])
        return lambda scope, learned: iter(((str(value(scope)), learned),))
    if node[0] == "generation":
        body = _body(node[1])
        return lambda scope, learned: body(scope, True)
    if node[0] == "if":
        choices = [(_value(test), _body(inner)) for test, inner in node[1]]
        return lambda scope, learned: next((body(scope, learned) for test, body in choices if test(scope)), iter(()))
    items, body = _value(node[2]), _body(node[3])

    def loop(scope: dict, learned: bool) -> Iterator[Piece]:
        for item in items(scope):
            yield from body(scope | {node[1]: item}, learned)

    return loop


def _body(nodes: list[Node]) -> Callable[[dict, bool], Iterator[Piece]]:
    statements = [_statement(n) for n in nodes]

    def run(scope: dict, learned: bool) -> Iterator[Piece]:
        for statement in statements:
            yield from statement(scope, learned)

    return run


def compile_template(source: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from the messages of a conversation to pieces of formatted text."""
    body = _body(fold_body(parse(source)))
    return lambda messages: body({"messages": messages}, False)


_FORMATTED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("pieces", pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())])))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _groups(rows: Iterator[dict]) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows by conversation; each group is read while the next waits."""
    row = next(rows, None)
    while row is not None:
        key = row["conv_id"]

        def own(key=key) -> Iterator[dict]:
            nonlocal row
            while row is not None and row["conv_id"] == key:
                yield row
                row = next(rows, None)

        group = own()
        yield key, group
        for _ in group:  # what a template left unread
            pass


def _format(batches: Iterator[pa.RecordBatch], template: str) -> Iterator[pa.RecordBatch]:
    render = compile_template(template)
    for key, rows in _groups(_rows(batches)):
        part, pieces, size = 0, [], 0
        for text, learned in render({"role": r["role"] or "", "text": r["text"] or ""} for r in rows):
            pieces.append({"text": text, "learned": learned})
            size += len(text)
            if size >= _ROW_CHARS:
                yield pa.RecordBatch.from_pylist([{"conv_id": key, "part": part, "pieces": pieces}], schema=_FORMATTED)
                part, pieces, size = part + 1, [], 0
        if pieces or not part:
            yield pa.RecordBatch.from_pylist([{"conv_id": key, "part": part, "pieces": pieces}], schema=_FORMATTED)


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Format each conversation: ``conv_id``, ``part`` and ``pieces`` (``text`` and ``learned``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn``, then role and text; null roles and texts are empty. The formatted conversation
    is the text of all its pieces, parts in order; only a very long one has more than one part.
    """
    compile_template(template)  # report a faulty template here and not in a task
    return (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(partial(_format, template=template), "conv_id long, part long, pieces array<struct<text: string, learned: boolean>>")
    )


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, rows in _groups(_rows(batches)):
        turns, loss, count, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        held: list[str] = []
        for row in rows:
            for piece in row["pieces"]:
                chars += len(piece["text"])
                held.append(piece["text"])
                if piece["learned"]:
                    text = unescape(piece["text"])
                    loss.update(text.encode())
                    loss_chars += len(text)
                if "<|end|>\n" in piece["text"]:
                    *done, rest = "".join(held).split("<|end|>\n")
                    held = [rest]
                    for turn in done:
                        role, _, text = turn.removeprefix("<|turn|>").partition("\n")
                        turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                        count += 1
        yield pa.RecordBatch.from_pylist([dict(zip(_DIGEST.names, (key, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars), strict=True))], schema=_DIGEST)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse conversations formatted with ``TURNS`` and sum each up.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed of each
    turn), ``loss_chars`` and ``loss_sha256`` (of the texts to be learned) and ``formatted_chars``.
    """
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
