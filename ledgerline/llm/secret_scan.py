"""Finds credentials in texts: fixed patterns, and an assignment-aware lexer.

The lexer splits source code and configuration into names, literals and signs,
and reads them as pairs of a name and a value, whatever the syntax: ``name = "x"``,
``name: str = "x"``, ``"name": "x"``, ``table["name"] = "x"``, ``name => x``,
``export NAME=x``. A name whose value is another name stands for that name's
literals, wherever in the text they are. A literal is scored by how sensitive
the names are that hold it, and by how much it looks generated; so a key is found
under any layout, and also where only a neutral name holds it. Comments are read
like code: a secret that was commented out is still one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")  # one of these is in every text that ASSIGN matches
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")  # whole runs of 24 or more

TOKEN = re.compile(r"""
    (?P<text>\"{3}(?:[^\\]|\\.)*?\"{3} | '{3}(?:[^\\]|\\.)*?'{3} | "(?:[^"\\\n]|\\.)*+" | (?<!\w)'(?:[^'\\\n]|\\.)*+' | `(?:[^`\\\n]|\\.)*+`)
  | (?P<assign>:=|=>|=(?![=~])|:(?!:))
  | (?P<word>[\w$.+/@%~^&*!?-]++(?:=++(?=[\s"';,)\]}]|\Z))?+)
  | (?P<end>\n)
  | (?P<sign>[^\s])""", re.S | re.X)
NAME = re.compile(r"[A-Za-z_$@-][\w$.-]*")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
TYPE_SIGNS = frozenset("[]|,<>()")  # besides names, what a type between a name and its value consists of
MAX_TYPE_TOKENS = 12
# How sensitive a part of a name is.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0,
             "apikey": 1.0, "credential": 1.0, "credentials": 1.0, "bearer": 0.9, "auth": 0.7, "key": 0.6, "signature": 0.6}
# Parts that make a name harmless when its only sensitive part is "key".
KEY_KINDS = frozenset(("primary", "foreign", "sort", "partition", "public", "cache", "row", "index", "column", "order"))
LEAST_SCORE = 0.5
LEAST_LENGTH = 8


def name_score(name: str) -> float:
    """Highest sensitivity of a name's parts (``dbPassword``, ``API_KEY`` and ``auth.token`` are split)."""
    parts = [part.lower() for part in NAME_PART.findall(name)]
    score = max((SENSITIVE.get(part, 0.0) for part in parts), default=0.0)
    return 0.0 if score == SENSITIVE["key"] and KEY_KINDS & set(parts) else score


def literal_score(value: str) -> float:
    """0 to 1: how much a literal looks generated (long, varied, more than one kind of character, no words joined by signs)."""
    if len(value) < LEAST_LENGTH or any(c.isspace() for c in value):
        return 0.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    kinds = sum((any(c.isdigit() for c in value), any(c.islower() for c in value), any(c.isupper() for c in value)))
    parts = re.split(r"[_.:/-]", value)
    spoken = len(parts) > 1 and all(part.isdigit() or part.isalpha() and (part.islower() or part.isupper() or part.istitle()) for part in parts)
    return min(1.0, entropy / 3.0) * (1.0 if kinds > 1 else 0.5) * (0.6 if spoken else 1.0)


def _inside(token: re.Match) -> tuple[int, int]:
    """Where a literal's own characters are, without its quotes."""
    start, end = token.span()
    if token.lastgroup == "text":
        width = 3 if end - start >= 6 and token[0][:3] in ('"' * 3, "'" * 3) else 1
        return start + width, end - width
    return start, end


def assignments(text: str) -> Iterator[tuple[str, tuple[int, int], bool]]:
    """Pairs of a name and the span of its value, and whether the value may be another name (it has no quotes)."""
    tokens = list(TOKEN.finditer(text))
    kinds = [t.lastgroup for t in tokens]
    for at, sign in enumerate(kinds):
        if sign != "assign" or not at:
            continue
        before = at - 1
        if tokens[before][0] == "]" and before and kinds[before - 1] == "text":  # table["name"] =
            before -= 1
        name = text[slice(*_inside(tokens[before]))] if kinds[before] in ("word", "text") else ""
        value = at + 1
        if tokens[at][0] == ":" and kinds[before] == "word":  # a type may stand between a name and its value
            last = value
            while last < len(tokens) and last - value < MAX_TYPE_TOKENS and (kinds[last] == "word" or tokens[last][0] in TYPE_SIGNS):
                last += 1
            if value < last < len(tokens) and tokens[last][0] == "=":
                value = last + 1
        if value < len(tokens) - 1 and kinds[value] == "word" and kinds[value + 1] == "text" and tokens[value].end() == tokens[value + 1].start():
            value += 1  # a prefix as in b"..."
        while value < len(tokens) and tokens[value][0] in "({[\n" and tokens[at][0] != ":" and kinds[value] != "text":
            value += 1  # a value in brackets, or on the next line
        if NAME.fullmatch(name) and value < len(tokens) and kinds[value] in ("word", "text"):
            yield name, _inside(tokens[value]), kinds[value] == "word"


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that sensitive names hold, directly or through other names."""
    held: dict[str, list[tuple[int, int, bool]]] = {}
    for name, (start, end), bare in assignments(text):
        held.setdefault(name, []).append((start, end, bare))
    found: set[tuple[int, int]] = set()
    for name in held:
        score = name_score(name)
        todo, seen = [name] if score else [], {name}
        while todo:
            for start, end, bare in held[todo.pop()]:
                value = text[start:end]
                other = value.strip("${}%")
                if bare and other in held:
                    if other not in seen:
                        seen.add(other)
                        todo.append(other)
                # a value without quotes is a literal only if it is no name or path in the code
                elif score * literal_score(value) >= LEAST_SCORE and not (bare and not any(c.isdigit() for c in value)):
                    found.add((start, end))
    return sorted(found)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, end, index in ``KINDS``), in that order; offsets in code points.

    A literal that lies within another find is not named twice.
    """
    spans = [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if any(part in lowered for part in SENSITIVE) and ("=" in text or ":" in text):
        known = list(spans)
        spans += [(s, e, 3) for s, e in sensitive_literals(text) if not any(a <= s and e <= b for a, b, _ in known)]
    return sorted(spans, key=lambda s: (s[0], s[2], s[1]))


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in spans)


SCHEMA = "n_assign long, n_access long, n_hex long, n_literal long, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, counts of each kind of secret, and the spans.

    ``spans`` lists kind:start:end by start, then kind. ``base_sha256`` is the hash
    of that list without the lexer's literals. A null text counts as empty and
    has no secrets; repeated rows each get their own.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                spans = find_secrets(value.as_py() or "")
                counts = Counter(k for _, _, k in spans)
                base = _joined([s for s in spans if s[2] < 3])
                rows.append([*[counts[k] for k in range(4)], hashlib.sha256(base.encode()).hexdigest(), _joined(spans)])
            columns = list(zip(*rows)) or [[] for _ in range(6)]
            arrays = [pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=[key, *[c.split()[0] for c in SCHEMA.split(", ")]])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, {SCHEMA}")
