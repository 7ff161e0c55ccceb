"""Groups near-copies of documents: MinHash signatures and a multi-index Hamming join.

A signature holds 16 bits of each of 80 minima. For links from 85 percent up,
signatures that differ in at most 27 places are cut into 14 chunks, so by the
pigeonhole principle one chunk has at most one wrong place; lower percentages
allow more places and take more chunks. Every chunk is therefore indexed once for
each place that may be wrong, and all pairs within the distance share a key. Rows
connected by keys form a family; within a family the links are confirmed on full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.links import components, grouped, pair_blocks, runs_of_keys, spanning_roots
from ledgerline.llm.words import mixed, run_hashes, word_hashes
from ledgerline.session import ensure_checkpoint_dir

PLACES = 80
# least percent: places that may differ, and chunks; a pair just at the percent differs in more places once in 130,000 and once in 257,000
LAYOUTS = {85: (27, 14), 80: (33, 17)}
BLOCK_ROWS = 500
COLUMNS = 4096
NO_ID = (1 << 63) - 1
_RANDOM = np.random.default_rng(20240102).integers(1, 1 << 32, (2, PLACES), dtype=np.uint32) | np.uint32(1)


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = word_hashes(text, fold=True)
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> np.ndarray:
    """Lowest 16 bits of each hash function's minimum over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PLACES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 256):
        least = np.minimum(least, (low[at:at + 256, None] * _RANDOM[0] + _RANDOM[1]).min(axis=0))
    return least & np.uint32(0xFFFF)


def index_keys(signatures: np.ndarray, distance: int, chunks: int) -> np.ndarray:
    """Keys of each signature (rows): two rows within ``distance`` places have a key in common."""
    errors = distance // chunks
    terms = mixed(signatures.astype(np.uint64) + np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(1 << 16))
    keys = []
    for chunk in np.array_split(np.arange(PLACES), chunks):
        total = terms[:, chunk].sum(axis=1, dtype=np.uint64)
        for wrong in combinations(chunk.tolist(), errors):
            salt = np.uint64(sum(PLACES ** i * (w + 1) for i, w in enumerate(wrong)))
            keys.append(mixed(total - terms[:, list(wrong)].sum(axis=1, dtype=np.uint64) + salt))
    return np.stack(keys, axis=1).view(np.int64)


def _sign(length: int, distance: int, chunks: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(t.as_py(), length) for t in part.column(2)]
                signed = np.stack([signature(s) for s in sets])
                keys = index_keys(signed, distance, chunks)
                names = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
                offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                    names=["id", "text_hash", "n_shingles", "node", "keys"])
    return sign


def _confirm(length: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in runs_of_keys(batches, 3):
            nodes, first = np.unique(family["node"].to_numpy(), return_index=True)
            block, texts = family["block"].to_numpy()[first], family["text"]
            linked = linked_sets([shingle_set(texts[int(i)].as_py(), length) for i in first], percent)
            if family["block_a"][0] != family["block_b"][0]:
                linked &= block[:, None] != block
            root = nodes[spanning_roots(linked)]
            edge = root != nodes
            yield pa.RecordBatch.from_arrays([pa.array(nodes[edge]), pa.array(root[edge])], names=["a", "b"])
    return confirm


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets share at least ``percent`` in a hundred of their union; no set is linked with itself."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    rows = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, column = rows[held[column] > 1], (np.cumsum(held > 1) - 1)[column[held[column] > 1]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + COLUMNS)))
        present = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        present[rows[part], column[part] - low] = 1
        shared += present @ present.T
    union = sizes[:, None] + sizes - shared
    linked = 100 * shared.astype(np.float64) >= percent * union
    np.fill_diagonal(linked, False)
    return linked


def group_near_documents(docs: DataFrame, percent: int = 85, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` (``xxhash64``).

    Texts are linked when their sets of distinct word shingles (A to Z taken as a
    to z) share at least ``percent`` in a hundred of their union. ``percent`` must be
    80 or more, which the index is laid out for. ``component_id`` is the smallest
    key reachable over links, and ``kept`` marks the row that has it. Texts with no
    word, null included, are linked with nothing. Keys are integers; a row
    without a key joins a group but never stands for one, and stays if it is
    linked with no row that has a key.
    """
    if percent < min(LAYOUTS):
        raise ValueError(f"the signature index finds all links from {min(LAYOUTS)} percent up")
    distance, chunks = LAYOUTS[max(least for least in LAYOUTS if least <= percent)]
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    signed = rows.mapInArrow(_sign(shingle_words, distance, chunks), "id long, text_hash long, n_shingles long, node long, keys array<long>").checkpoint()
    # Equal sets are one node; its first row stands for it, so copies never meet in the index.
    nodes = (signed.filter("node is not null").groupBy("node")
             .agg(F.min(F.struct("id", "text_hash")).alias("first"), F.first("keys").alias("keys")))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    met = keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("top")).filter("b < top").select("key", "b")
    families = components(keyed.join(met, "key").select(F.col("node").alias("a"), "b"))
    members = families.join(nodes.select("node", "first"), "node").select("root", "node", "first.*")
    texts = rows.join(members, ["id", "text_hash"]).select("root", "node", "text").dropDuplicates(["root", "node"])
    dealt = grouped(pair_blocks(texts, ["root"], "node", BLOCK_ROWS), ["root", "block_a", "block_b"])
    links = dealt.select("root", "block_a", "block_b", "block", "node", "text").mapInArrow(_confirm(shingle_words, percent), "a long, b long")
    groups = components(links)
    named = signed.select("id", "text_hash", "n_shingles", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.filter("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    out = named.join(least, "root", "left").withColumn("least", F.coalesce("least", "id"))
    return out.select(F.nullif("id", F.lit(NO_ID)).alias(key), "n_shingles", F.nullif("least", F.lit(NO_ID)).alias("component_id"),
                      (F.col("id") == F.col("least")).alias("kept"), "text_hash")
