"""Removes long byte strings that stand anywhere else in the corpus, by sorting suffixes.

Passages that may be repeated are aligned at the anchor they share, and the
suffixes that begin there are sorted: each task sorts runs of them, sends the runs
front-coded (what a suffix shares with the one before it is not sent again), and
a loser tree merges the runs. The tree keeps how far each loser agreed with its
winner, so bytes known to be equal are never compared again, and the merged
order comes with the common prefix of neighbours. With it and the bytes left of
the anchor, every window that occurs twice is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.links import runs_of_keys
from ledgerline.llm.repeats import Units, candidate_passages, covered, runs, spans_by_text, text_rows
from ledgerline.llm.words import mixed

ANCHOR_BYTES = 48
_BYTE = np.random.default_rng(20240104).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = 0xD6E8FEB86659FD93
_BACK = pow(_STEP, -1, 1 << 64)
_powers = np.ones((2, 1), np.uint64)  # of _STEP and _BACK, as many as the longest text so far needs


def byte_run_hashes(text: bytes, length: int) -> np.ndarray:
    """Hash of every run of ``length`` bytes."""
    n = len(text) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    global _powers
    if _powers.shape[1] < len(text):
        _powers = np.cumprod(np.repeat(np.array([[_STEP], [_BACK]], np.uint64), 2 * len(text), axis=1), axis=1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(text, np.uint8)] * _powers[0, :len(text)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * _powers[1, :n])


def byte_units(window: int) -> Units:
    gram = min(ANCHOR_BYTES, window)
    return Units(window, gram, lambda text: byte_run_hashes(text, gram), lambda text: lambda a, b: text[a:b])


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; the first ``known`` bytes are equal."""
    end = min(len(a), len(b))
    step = 64
    while known < end and a[known:known + step] == b[known:known + step]:
        known += step
    if known >= end:
        return end
    low, high = known, min(known + step, end)
    while low < high:
        middle = (low + high + 1) // 2
        if a[known:middle] == b[known:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def merge_runs(sorted_runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (common prefix with the one before, suffix) with a loser tree.

    Gives run, place in the run and the common prefix with the suffix given before.
    Each tree node holds the run that lost there and how far it agreed with the
    winner. After the winner moves on, its common prefix with the last output is
    known too; of two suffixes that agree with the last output to different lengths
    the longer agreement is smaller, so only equal lengths need a comparison, from there on.
    """
    k = len(sorted_runs)
    place = [0] * k
    shared = [0] * k  # of each run's head with the last output

    def better(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser's ``shared`` becomes that with the winner."""
        done_a, done_b = place[a] >= len(sorted_runs[a]), place[b] >= len(sorted_runs[b])
        if done_a or done_b:
            return (b, a) if done_a else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = sorted_runs[a][place[a]][1], sorted_runs[b][place[b]][1]
        agree = common_prefix(x, y, shared[a])
        winner, loser = (a, b) if x[agree:agree + 1] <= y[agree:agree + 1] else (b, a)
        shared[loser] = agree
        return winner, loser

    losers = [-1] * k

    def play(node: int) -> int:
        if node >= k:
            return node - k
        winner, losers[node] = better(play(2 * node), play(2 * node + 1))
        return winner

    winner = play(1) if k > 1 else 0
    while place[winner] < len(sorted_runs[winner]):
        yield winner, place[winner], shared[winner]
        place[winner] += 1
        if place[winner] < len(sorted_runs[winner]):
            shared[winner] = sorted_runs[winner][place[winner]][0]
        node = (winner + k) // 2
        while node:
            winner, losers[node] = better(winner, losers[node])
            node //= 2


def _front_code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort each batch's suffixes within their sets, and keep of each what the one before has not."""
    for batch in batches:
        rows = []
        for anchor, a, b, name, offset, passage in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            rows.append((anchor, a, b, passage[offset:], name, passage[:offset]))
        rows.sort()
        out: list[tuple] = []
        before: tuple = (None, None, None, b"")
        run = rows[0][4] if rows else 0
        for place, row in enumerate(rows):
            shared = common_prefix(before[3], row[3]) if row[:3] == before[:3] else 0
            out.append((*row[:3], run, place, shared, row[3][shared:], row[4], row[5]))
            before = row
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.binary()]
        columns = list(zip(*out, strict=True)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in CODED.split(", ")])


CODED = "anchor long, block_a int, block_b int, run long, place int, shared int, rest binary, name long, before binary"


def repeated_windows(suffixes: list[bytes], shared: list[int], before: list[bytes], window: int) -> list[np.ndarray]:
    """For each passage, which of its windows another passage has at the same anchor.

    ``suffixes`` are sorted and ``shared`` is the common prefix with the one above. A
    window has some bytes left of the anchor and the others right of it. For a
    number of bytes on the left, the passages that agree on the right are
    neighbours in the sorted order, and those that agree on the left are neighbours
    once the bytes before the anchor are sorted backwards. Both divisions change
    only at lengths where neighbours part, so only those are looked at.
    """
    found = [np.zeros(len(b) + len(s) - window + 1, bool) for b, s in zip(before, suffixes, strict=True)]
    turned = [b[::-1] for b in before]
    order = sorted(range(len(turned)), key=turned.__getitem__)
    right = np.array([0, *shared[1:]])
    left = np.array([0, *[common_prefix(turned[a], turned[b]) for a, b in zip(order, order[1:])]])
    low, high = max(0, window - int(right.max())), min(window, int(left.max()))
    if low > high:
        return found
    cuts = np.unique(np.concatenate(([low], left + 1, window - right)))
    cuts = cuts[(cuts >= low) & (cuts <= high)]
    twice = np.zeros((len(before), high - low + 1), bool)
    group = np.empty(len(before), np.int64)
    for start, end in zip(cuts.tolist(), [*cuts[1:].tolist(), high + 1]):
        group[order] = np.cumsum(left < start)
        _, member, count = np.unique(group + (len(before) + 1) * np.cumsum(right < window - start), return_inverse=True, return_counts=True)
        twice[count[member] > 1, start - low:end - low] = True
    for i in np.flatnonzero(twice.any(axis=1)):
        found[i][len(before[i]) - low - np.flatnonzero(twice[i])] = True
    return found


def _merge(window: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs_of_keys(batches, 3):
            coded: dict[int, list[tuple[int, bytes]]] = {}
            about: dict[int, list[tuple[int, bytes]]] = {}
            columns = [part[c].to_pylist() for c in ("run", "shared", "rest", "name", "before")]
            for run, shared, rest, name, before in zip(*columns, strict=True):
                held = coded.setdefault(run, [])
                held.append((shared, held[-1][1][:shared] + rest if shared else rest))
                about.setdefault(run, []).append((name, before))
            order, details = list(coded.values()), list(about.values())
            merged = [(order[r][p][1], s, *details[r][p]) for r, p, s in merge_runs(order)]
            suffixes, shared, names, before = map(list, zip(*merged, strict=True))
            hits = [[[a, b - 1] for a, b in runs(f).tolist()] for f in repeated_windows(suffixes, shared, before, window)]
            some = [i for i, h in enumerate(hits) if h]
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in some], pa.int64()),
                                              pa.array([hits[i] for i in some], pa.list_(pa.list_(pa.int32())))], names=["name", "hits"])
    return merge


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, copied, spans in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                data = text.as_py()
                gone = np.full(len(data), len(data) >= window) if copied.as_py() else covered(spans.as_py(), window, len(data))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((len(data), len(data) - len(kept), len(runs(gone)), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = list(zip(*out, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return remove


def remove_repeated_strings(docs: DataFrame, window: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    A byte of the UTF-8 text goes if it lies in a string of ``window`` bytes that also
    starts anywhere else, in the same text or another; overlaps count, and strings
    are judged on the whole input. ``n_spans`` counts the removed runs. What is kept
    may begin or end inside a character, so it stays binary. Null texts are empty;
    repeated rows remove each other.
    """
    rows = text_rows(docs, key, text)
    found = candidate_passages(rows, byte_units(window))
    sets = ["anchor", "block_a", "block_b"]
    coded = found.dealt.select(*sets, "name", "offset", "passage").mapInArrow(_front_code, CODED)
    together = coded.repartition(*sets).sortWithinPartitions(*sets, "run", "place")
    hits = together.mapInArrow(_merge(window), "name long, hits array<array<int>>")
    spans = spans_by_text(found.places, hits, F.col("places") > 1)
    known = found.texts.filter("copies > 1").join(spans, "text_hash", "full").select("text_hash", "copies", "spans")
    out = (rows.join(known, "text_hash", "left").select("id", "text", F.col("copies").isNotNull().alias("copied"), "spans")
           .mapInArrow(_remove(window), "id long, n_bytes long, n_removed long, n_spans long, kept binary"))
    return out.withColumn("id", F.nullif("id", F.lit((1 << 63) - 1))).withColumnRenamed("id", key)
