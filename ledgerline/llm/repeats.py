"""Finds where texts may repeat each other over a given length, whatever the unit.

Every window of a text has an anchor: the short run of units with the smallest
hash in it. Equal windows have equal anchors, so windows whose anchor occurs only
once repeat nothing. The rest is cut into passages, one for each anchor with all
windows around it. Equal passages are handled once; the callers compare passages
that share an anchor but differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.links import pair_blocks
from ledgerline.session import ensure_checkpoint_dir

NO_ID = (1 << 63) - 1
BLOCK_ROWS = 2000


@dataclass(frozen=True)
class Units:
    """How a text is read: ``hashes`` of all runs of ``gram`` units, and the bytes of units from ``a`` to ``b``."""

    window: int
    gram: int
    hashes: Callable[[bytes], np.ndarray]
    cut: Callable[[bytes], Callable[[int, int], bytes]]

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``gram`` units, and for each window the place of its anchor."""
        grams = self.hashes(text)
        width = self.window - self.gram + 1
        if len(grams) < width:
            return grams, np.empty(0, np.int64)
        order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        return grams, (_sliding_min(order, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n - width + 1], up[width - 1:n])


def text_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``text_hash`` and ``text`` as bytes; a null text is empty, a null key comes last."""
    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))


def _sign(units: Units):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(2):
                grams, places = units.anchors(text.as_py())
                hashes, counts = np.unique(grams[places[np.diff(places, prepend=-1) > 0]], return_counts=True)
                found.append(np.repeat(hashes, np.minimum(counts, 2)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))],
                                             names=["id", "text_hash", "anchors"])
    return sign


def _cut(units: Units):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[] for _ in range(7)]
            for id_, name, text, wanted in zip(*[batch.column(i).to_pylist() for i in range(4)], strict=True):
                grams, places = units.anchors(text)
                slice_of = units.cut(text)
                changes = np.flatnonzero(np.diff(places)) + 1
                firsts, lasts = np.append(0, changes), np.append(changes - 1, len(places) - 1)
                anchors = grams[places[firsts]].view(np.int64)
                once: dict[tuple[int, bytes], list[int]] = {}
                for i in np.flatnonzero(np.isin(anchors, np.array(wanted, np.int64))).tolist():
                    first, last = int(firsts[i]), int(lasts[i])
                    passage = slice_of(first, last + units.window)
                    once.setdefault((int(anchors[i]), int(places[first]) - first, last - first + 1, passage), []).append(first)
                for (anchor, offset, windows, passage), starts in once.items():
                    for column, value in zip(out, (id_, name, anchor, offset, windows, starts, passage), strict=True):
                        column.append(value)
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)],
                                             names=["id", "text_hash", "anchor", "offset", "windows", "starts", "passage"])
    return cut


@dataclass(frozen=True)
class Passages:
    """``texts``: one row per distinct text (``text_hash``, smallest ``id``, ``copies``);
    ``places``: where each passage stands; ``dealt``: passages that share an anchor with others, each once."""

    texts: DataFrame
    places: DataFrame
    dealt: DataFrame


def candidate_passages(rows: DataFrame, units: Units) -> Passages:
    """Passages of ``text_rows`` whose anchors occur more than once, each distinct text taken once."""
    ensure_checkpoint_dir(rows.sparkSession)
    signed = rows.mapInArrow(_sign(units), "id long, text_hash long, anchors array<long>").checkpoint()
    texts = signed.groupBy("text_hash").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
    each = texts.select("text_hash", "id", F.explode("anchors").alias("anchor"))
    repeated = each.groupBy("anchor").count().filter("count > 1").select("anchor")
    wanted = each.join(repeated, "anchor").groupBy("text_hash", "id").agg(F.collect_set("anchor").alias("wanted"))
    cut = (rows.join(wanted, ["text_hash", "id"]).select("id", "text_hash", "text", "wanted")
           .mapInArrow(_cut(units), "id long, text_hash long, anchor long, offset long, windows long, starts array<int>, passage binary")
           .withColumn("name", F.xxhash64("anchor", "offset", "passage")).checkpoint())
    distinct = cut.groupBy("name").agg(F.min("id").alias("first_id"), F.first("anchor").alias("anchor"), F.first("offset").alias("offset"),
                                       F.first("passage").alias("passage"))
    dealt = pair_blocks(distinct, ["anchor"], "name", BLOCK_ROWS)
    return Passages(texts.drop("anchors"), cut.select("name", "id", "text_hash", "windows", "starts").distinct(), dealt)


def spans_by_text(places: DataFrame, hits: DataFrame, whole: Column) -> DataFrame:
    """Windows that repeat another text, as ``spans`` (first and last start) for each ``text_hash``.

    ``hits`` has ``name`` and ``hits``, pairs of first and last window counted from the
    passage's start. All windows of a passage go where ``whole`` holds, which may
    look at ``id`` and at the passage's ``first_id`` and number of ``places``.
    """
    known = places.groupBy("name").agg(F.min("id").alias("first_id"), F.sum(F.size("starts")).alias("places"))
    parts = hits.groupBy("name").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    every = F.array(F.array(F.lit(0), F.col("windows").cast("int") - 1))
    joined = places.join(known.join(parts, "name", "left"), "name").withColumn("hits", F.when(whole, every).otherwise(F.col("hits")))
    moved = F.flatten(F.transform("starts", lambda s: F.transform("hits", lambda h: F.transform(h, lambda x: x + s))))
    return joined.select("text_hash", F.explode(moved).alias("span")).groupBy("text_hash").agg(F.collect_list("span").alias("spans"))


def covered(spans: list[list[int]] | None, window: int, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a window that starts in one of the spans."""
    edges = np.zeros(n + 1, np.int64)
    for first, last in spans or ():
        edges[first] += 1
        edges[last + window] -= 1
    return np.cumsum(edges[:n]) > 0


def runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).view(np.int8))).reshape(-1, 2)
