"""Removes benchmark passages from training texts with a generalised suffix automaton.

All items, reduced to lower-case words, go into one automaton. A document's
words run through it once; the length of the longest match at each word tells
which windows of which items end there. A benchmark too large for one bounded
broadcast is split by item, and the documents pass one automaton after another,
each in a stage of its own, so that a task never holds more than one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.automaton import SuffixAutomaton
from ledgerline.llm.shared import broadcast_object
from ledgerline.session import ensure_checkpoint_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Bytes that belong to no word become blanks; A to Z become a to z; all others stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MAX_WORDS = 200_000  # of all items in one automaton: about 100 MB in a task


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-case words (A to Z only), as UTF-8; those of ``WORD`` once A to Z are lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class ItemAutomaton(SuffixAutomaton):
    """Suffix automaton of all items' word sequences.

    ``window`` words of an item in a row count as its passage; an item of fewer
    words counts as a whole.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        super().__init__()
        self.window, self.names = window, [name for name, _ in items]
        self.ids: dict[bytes, int] = {}
        self.least = min([window, *(len(words) for _, words in items if words)])
        ends: list[tuple[int, int]] = []
        whole: list[tuple[int, int, int]] = []
        for item, (_, words) in enumerate(items):
            last = 0
            for n, word in enumerate(words, 1):
                last = self.extend(last, self.ids.setdefault(word, len(self.ids)))
                if n >= window:
                    ends.append((last, item))
            if 0 < len(words) < window:
                whole.append((last, len(words), item))
        self._mark(ends, whole)

    def _mark(self, ends: list[tuple[int, int]], whole: list[tuple[int, int, int]]) -> None:
        """Note at each state the items whose window, or whole text, ends a match that long."""
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        passage = [-1] * len(self.next)  # the state that holds a match's last ``window`` words
        self.whole: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        own: dict[int, list[tuple[int, int]]] = {}
        for state, n, item in whole:
            own.setdefault(state, []).append((n, item))
        for state in by_length:
            up = self.link[state]
            passage[state] = passage[up] if self.length[up] >= self.window else state if self.length[state] >= self.window else -1
            self.whole[state] = self.whole[up] + tuple(own.get(state, ()))
        held: dict[int, set[int]] = {}
        for state, item in ends:
            held.setdefault(passage[state], set()).add(item)
        self.items = [frozenset(held.get(p, ())) for p in passage]

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (start, end) of ``words`` that items contain, in order, and those items' names."""
        known = np.fromiter(map(self.ids.get, words, [-1] * len(words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], known >= 0, [0])).astype(np.int8)))
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start < self.least:  # a passage has no word that all items lack
                continue
            state = matched = 0
            for at, word in enumerate(known[start:end].tolist(), start + 1):
                state, matched = self.step(state, matched, word)
                length = 0
                if matched >= self.window:
                    length = self.window
                    items |= self.items[state]
                for n, item in self.whole[state]:
                    if n <= matched:
                        length = max(length, n)
                        items.add(item)
                if length:
                    begin = at - length
                    while spans and spans[-1][1] >= begin:
                        begin = min(begin, spans.pop()[0])
                    spans.append((begin, at))
        return spans, {self.names[i] for i in items}


def _merge(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted([*a, *b]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                            item_key: str = "item_id", item_text: str = "text", max_words: int = MAX_WORDS) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (array of word start and end) and ``hit_items`` (sorted names) to ``docs``.

    A document word is hit if it lies in any occurrence of ``window`` consecutive
    words of an item, or of a whole shorter item. Null or empty texts have no
    words; items without words or without a key hit nothing; repeated items
    count once. Columns of ``docs`` named like an added column are replaced.
    """
    items = items.filter(F.col(item_key).isNotNull() & F.col(item_text).isNotNull())
    items = items.select(F.col(item_key).cast("string").alias("name"), F.col(item_text).alias("text"))
    bytes_ = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(bytes_ // 2 // max_words) + 1  # a word and its blank take two bytes at least
    docs = docs.drop(*[c for c in ("n_words", "hit_spans", "hit_items") if c != text])
    names = docs.columns
    out = docs.selectExpr("*", "cast(0 as bigint) n_words", "cast(array() as array<int>) hit_spans",
                          "cast(array() as array<string>) hit_items")
    for part in range(parts):
        if part:
            ensure_checkpoint_dir(docs.sparkSession)
            out = out.checkpoint()
        mine = items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part)
        automaton = ItemAutomaton([(r[0], normalised_words(r[1])) for r in mine.toLocalIterator()], window)
        out = out.mapInArrow(_streamer(broadcast_object(docs.sparkSession, automaton), names.index(text)), out.schema)
    return out


def _streamer(shared, text_at: int):
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared()
        for batch in batches:
            first = batch.num_columns - 3
            counts, spans, names = [], [], []
            for value, had, named in zip(batch.column(text_at), batch.column(first + 1), batch.column(first + 2), strict=True):
                words = normalised_words(value.as_py())
                found, items = automaton.matches(words)
                old = had.as_py()
                counts.append(len(words))
                spans.append([x for s in _merge(list(zip(old[::2], old[1::2])), found) for x in s] if found else old)
                names.append(sorted(items | set(named.as_py())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:first], pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int32())),
                 pa.array(names, pa.list_(pa.string()))], schema=batch.schema)
    return stream


def hit_words(spans: str = "hit_spans"):
    """Number of words inside the spans."""
    at = F.sequence(F.lit(0), F.size(spans) - 2, F.lit(2))
    total = F.aggregate(at, F.lit(0).cast("long"), lambda n, i: n + F.get(spans, i + 1) - F.get(spans, i))
    return F.when(F.size(spans) > 0, total).otherwise(F.lit(0).cast("long"))


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5,
                              text: str = "text") -> DataFrame:
    """``docs`` without benchmark passages, with the columns they had.

    Each hit span goes from a text, from its first word's start to its last word's
    end. A document with more than ``max_coverage`` of its words hit goes as a
    whole. Documents without a hit stay as they are, empty and null texts too.
    """
    @F.pandas_udf("string")
    def cut(texts, spans):
        out = texts.copy()
        for i, (value, flat) in enumerate(zip(texts, spans, strict=True)):
            if value is None or not len(flat):
                continue
            words = [m.span() for m in WORD.finditer(value.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))]
            kept, at = [], 0
            for start, end in zip(flat[::2], flat[1::2], strict=True):
                kept.append(value[at:words[start][0]])
                at = words[end - 1][1]
            out.iloc[i] = "".join([*kept, value[at:]])
        return out

    found = find_benchmark_passages(docs, items, window, text)
    kept = found.filter(hit_words() <= F.col("n_words") * max_coverage)
    return kept.withColumn(text, F.when(F.size("hit_spans") > 0, cut(F.col(text), F.col("hit_spans"))).otherwise(F.col(text))).select(*[F.col(f"`{c}`") for c in docs.columns])
