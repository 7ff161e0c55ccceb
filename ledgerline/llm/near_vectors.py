"""Links near-equal embeddings with spherical-cap filters drawn from random product codes.

A filter is a direction, and a vector passes it when its product with the
direction is large: it lies in the cap around it. Two vectors a small angle
apart pass mostly the same filters, others hardly any. Directions are all
combinations of a few short random codes, one for each part of the vector, so a
vector finds its filters from the products of the parts, without looking at
every direction. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.links import components, grouped, pair_blocks, runs_of_keys, spanning_roots
from ledgerline.session import ensure_checkpoint_dir

PARTS = 2
CODES = 64         # per part: 64 ** 2 = 4,096 directions
MEAN_FILTERS = 28  # that a vector passes
LEAST_FILTERS = 16  # the nearest directions, for a vector that few caps hold
BLOCK_ROWS = 1500


class CapFilters:
    """All directions ``(c1, .., ck) / sqrt(k)`` with a unit code c for each part of the vector."""

    def __init__(self, size: int, parts: int = PARTS, codes: int = CODES, mean: float = MEAN_FILTERS):
        random = np.random.default_rng(20240103)
        self.bounds = np.linspace(0, size, min(parts, size) + 1).astype(int)
        # a part of one number has only two codes; repeated ones would crowd out other directions
        self.codes = [np.unique(_unit(random.normal(size=(codes, b - a))), axis=0) for a, b in zip(self.bounds, self.bounds[1:])]
        sample = _unit(random.normal(size=(200, size)))
        products = self._products(sample)
        every = products[0]
        for part in products[1:]:
            every = (every[:, :, None] + part[:, None, :]).reshape(len(sample), -1)
        # the height of a cap that holds ``mean`` of all directions for a random vector
        self.height = float(np.quantile(every, max(0.0, 1 - mean / every.shape[1])))

    def _products(self, rows: np.ndarray) -> list[np.ndarray]:
        scale = 1 / np.sqrt(len(self.codes))
        return [rows[:, a:b] @ code.T * scale for a, b, code in zip(self.bounds, self.bounds[1:], self.codes)]

    def decode(self, row: np.ndarray) -> np.ndarray:
        """Every direction whose cap holds the unit vector ``row``, and at least the ``LEAST_FILTERS`` nearest ones.

        Partial sums that cannot reach the height any more are dropped part by part.
        """
        products = [p[0] for p in self._products(row[None])]
        best = [p.max() for p in products]
        nearest = np.zeros(1)
        for part in products:
            nearest = np.sort((nearest[:, None] + part).ravel())[-LEAST_FILTERS:]
        height = min(self.height, nearest[0])
        names, sums = np.zeros(1, np.int64), np.zeros(1)
        for i, part in enumerate(products):
            total = sums[:, None] + part
            at, code = np.nonzero(total + sum(best[i + 1:]) >= height - 1e-9)
            names, sums = names[at] * len(part) + code, total[at, code]
        return names


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filters: dict[int, CapFilters] = {}
    for batch in batches:
        found = []
        for value in batch.column(3):
            row = np.array(value.as_py(), np.float64)
            if len(row) not in filters:
                filters[len(row)] = CapFilters(len(row))
            found.append(filters[len(row)].decode(row / np.linalg.norm(row)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names, "filters"])


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cap in runs_of_keys(batches, 4):
            rows = np.stack(cap["vector"].to_numpy()).astype(np.float64)
            rows = _unit(rows)
            linked = rows @ rows.T >= least
            np.fill_diagonal(linked, False)
            block = cap["block"].to_numpy()
            if cap["block_a"][0] != cap["block_b"][0]:
                linked &= block[:, None] != block
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            # a pair with several filters in common counts where it meets first
            linked, nodes = linked[np.ix_(some, some)], cap["node"].to_numpy()[some]
            passed = cap["filters"].combine_chunks().take(pa.array(some))
            names = passed.flatten().to_numpy()
            owner = np.repeat(np.arange(len(some)), passed.value_lengths().to_numpy())
            lower = names < cap["filter"][0].as_py()
            _, column = np.unique(names[lower], return_inverse=True)
            present = np.zeros((len(some), int(column.max(initial=-1)) + 1), np.float32)
            present[owner[lower], column] = 1
            first = linked & (present @ present.T == 0)
            copies = cap["copies"].to_numpy()[some]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[spanning_roots(linked)]), pa.array(first @ copies)],
                                             names=["a", "b", "n"])
    return compare


def link_near_vectors(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                      label: str = "label") -> DataFrame:
    """One row per row of ``vectors``: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal labels and lengths are linked at a cosine of ``least`` or more, in
    double precision. Pairs below are never linked; a pair above is missed only if
    it shares no filter, which is less likely the nearer it is. ``component_id`` is
    the smallest key reachable, and ``kept`` marks the row that has it. A vector
    that is null, empty, zero or holds a null or non-finite component, or that has
    no label, is linked with nothing. Repeated vectors are linked with each other.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    value = F.col(vector).cast("array<double>")
    whole = (F.col(label).isNotNull() & (F.size(value) > 0)
             & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col(key).alias("id"), F.when(whole, F.xxhash64(F.col(label), value)).alias("node"),
                          F.xxhash64(F.col(label), F.size(value)).alias("kind"), F.col(vector).alias("vector"))
    kept = vectors.schema[vector].dataType.simpleString()
    nodes = rows.filter("node is not null").groupBy("node").agg(
        F.first("kind").alias("kind"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    coded = nodes.select("node", "kind", "copies", "vector").mapInArrow(
        _decode, f"node long, kind long, copies long, vector {kept}, filters array<int>").checkpoint()
    capped = coded.select("node", "kind", F.explode("filters").alias("filter"))
    # vectors join late, so that they move once
    dealt = pair_blocks(capped, ["kind", "filter"], "node", BLOCK_ROWS).join(coded.drop("kind"), "node")
    order = ["kind", "filter", "block_a", "block_b"]
    found = (grouped(dealt, order).select(*order, "block", "node", "copies", "vector", "filters")
             .mapInArrow(_compare(least), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint())
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").cast("long").alias("others"))
    named = (rows.select("id", "node").join(coded.select("node", "copies"), "node", "left").join(counts, "node", "left")
             .join(components(found.select("a", "b")), "node", "left").withColumn("root", F.coalesce("root", "node")))
    least_id = named.filter("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    out = named.join(least_id, "root", "left").withColumn("component_id", F.coalesce("least", "id"))
    links = F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))
    return out.select(F.col("id").alias(key), links.cast("long").alias("n_links"), "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
