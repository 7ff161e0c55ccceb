"""Links between rows: work on large groups in blocks, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def pair_blocks(rows: DataFrame, keys: list[str], node: str, block_rows: int) -> DataFrame:
    """Deal each group of equal ``keys`` into blocks, and each block to every pair of blocks it is in.

    Adds ``block``, ``block_a`` and ``block_b``: rows with equal keys and equal a and b
    hold at most about two blocks, and each pair of rows meets in just one such
    set (where their blocks are a and b). Groups of one row are left out.
    """
    sizes = (rows.groupBy(*keys).agg(F.count("*").alias("__n")).filter("__n > 1")
             .select(*keys, F.ceil(F.col("__n") / block_rows).alias("__blocks")))
    dealt = rows.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64(node), F.col("__blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("__blocks").cast("int") - 1))
    return (dealt.withColumn("__other", other)
            .withColumns({"block_a": F.least("block", "__other"), "block_b": F.greatest("block", "__other")})
            .drop("__blocks", "__other"))


def grouped(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bring equal keys together, one after another, for ``runs_of_keys``."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def runs_of_keys(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in the first ``n_keys`` integer columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)], axis=1)
        starts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        for start, end in zip(starts, starts[1:]):
            key = tuple(values[start])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def spanning_roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index that each row of a symmetric link matrix can reach."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1, initial=len(roots)))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of the edges ``a``, ``b``.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node it sees; paths shrink to stars in a number of rounds that grows
    with the logarithm of the longest. Only sums of a round reach the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        edges = small.filter("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if not now[0] or now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
