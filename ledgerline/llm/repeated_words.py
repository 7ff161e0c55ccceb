"""Removes long word passages that an earlier document has already.

Passages that may be repeated are dealt out by the anchor they share. In each
such set the earlier documents' passages form a reference, kept in a suffix
automaton, and a later passage is streamed through it: wherever the matching
length reaches the window, those words stand in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.automaton import SuffixAutomaton
from ledgerline.llm.links import runs_of_keys
from ledgerline.llm.repeats import Units, candidate_passages, covered, runs, spans_by_text, text_rows
from ledgerline.llm.words import run_hashes, word_hashes

ANCHOR_WORDS = 6


def _word_cutter(text: bytes):
    words = text.split()
    return lambda a, b: b" ".join(words[a:b])


def word_units(window: int) -> Units:
    gram = min(ANCHOR_WORDS, window)
    return Units(window, gram, lambda text: run_hashes(word_hashes(text), gram), _word_cutter)


def matched_windows(automaton: SuffixAutomaton, words: list[int], window: int) -> np.ndarray:
    """For each window of ``words``, whether the automaton's sequences contain it."""
    found = np.zeros(max(0, len(words) - window + 1), bool)
    state = matched = 0
    for end, word in enumerate(words):
        state, matched = automaton.step(state, matched, word)
        if matched >= window:
            found[end - window + 1] = True
    return found


def _match(window: int):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in runs_of_keys(batches, 3):
            automaton, numbers = SuffixAutomaton(), {}
            names, hits = [], []
            rows = zip(shard["first_id"].to_pylist(), shard["name"].to_pylist(), shard["passage"].to_pylist(), strict=True)
            for _, same in groupby(rows, key=lambda row: row[0]):
                new = []
                for _, name, passage in same:
                    words = [numbers.setdefault(w, len(numbers)) for w in passage.split()]
                    found = matched_windows(automaton, words, window)
                    if found.any():
                        names.append(name)
                        hits.append([[a, b - 1] for a, b in runs(found).tolist()])
                    if not found.all():
                        new.append(words)
                for words in new:
                    last = 0
                    for word in words:
                        last = automaton.extend(last, word)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(hits, pa.list_(pa.list_(pa.int32())))], names=["name", "hits"])
    return match


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, later, spans in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                words = text.as_py().split()
                gone = np.full(len(words), len(words) >= window) if later.as_py() else covered(spans.as_py(), window, len(words))
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, out in zip(words, gone.tolist(), strict=True) if not out) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["id", "n_words", "n_removed", "kept"])
    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in ``window`` consecutive words that also stand, in this
    order, in a document with a smaller key. Windows are judged on the whole
    input, and ``kept_text`` joins the other words by one blank. Words are separated
    by ASCII white space and compared exactly. Null texts have no words. Rows
    with equal keys do not remove each other's words; a null key is larger than
    all others.
    """
    rows = text_rows(docs, key, text)
    found = candidate_passages(rows, word_units(window))
    dealt = found.dealt.repartition("anchor", "block_a", "block_b").sortWithinPartitions("anchor", "block_a", "block_b", "first_id", "name")
    hits = dealt.select("anchor", "block_a", "block_b", "first_id", "name", "passage").mapInArrow(_match(window), "name long, hits array<array<int>>")
    spans = spans_by_text(found.places, hits, F.col("id") > F.col("first_id"))
    known = (found.texts.filter("copies > 1").join(spans, "text_hash", "full")
             .select("text_hash", F.col("id").alias("text_id"), "spans"))
    judged = rows.join(known, "text_hash", "left")
    out = (judged.select("id", "text", F.coalesce(F.col("id") > F.col("text_id"), F.lit(False)).alias("later"), "spans")
           .mapInArrow(_remove(window), "id long, n_words long, n_removed long, kept binary"))
    return out.select(F.nullif("id", F.lit((1 << 63) - 1)).alias(key), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
