"""Mixing sources to target weights by entropy balancing.

The mix stays as close as possible (in relative entropy over words) to the
corpus while each constraint, such as a source, supplies its target number of
words. The dual of that problem is convex and has one coordinate per constraint.
Each Newton step sums its gradient and Hessian over the documents with Spark;
documents under the same constraints are summed up beforehand. A document's rate
is the exponential of its constraints' coordinates. Rates are then rounded to
whole copies so that rounding errors cancel within small blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ledgerline.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
BLOCK_ROWS = 2000
MAX_BROADCAST_GROUPS = 100_000  # sources times combinations of other constraints; more are joined by shuffling
MAX_NEWTON_STEPS = 50
TOLERANCE = 1e-9  # of all words, by which a constraint may miss its target before rounding


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")).cast("long")  # faster than matching the words


def source_targets(groups: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """One row per source: ``source``, ``source_rows``, ``source_size`` and ``target``.

    ``groups`` has the ``rows`` and ``words`` of each group of documents with one ``source``.
    Sources in code-point order, null last, take the weights in turn and share all
    words by weight. A target stops at ``max_repeat`` times its source's size and
    the excess goes to the others by weight.
    """
    ensure_checkpoint_dir(groups.sparkSession)
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    sources = (groups.groupBy("source").agg(F.sum("rows").alias("source_rows"), F.sum("words").alias("source_size"))
               .withColumn("weight", F.element_at(pattern, (rank % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * float(max_repeat)).checkpoint())
    level, capped = 0.0, -1
    while True:
        full = (F.col("most") <= F.col("weight") * level) if capped >= 0 else F.lit(False)
        row = sources.agg(F.sum("source_size"), F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
                          F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if row[2] is None or row[3] == capped:
            break
        capped, level = row[3], ((row[0] or 0) - row[1]) / row[2]
    target = F.least("most", F.col("weight") * F.lit(float(level)))
    return sources.select("source", "source_rows", "source_size", target.alias("target"))


def _numbers(values: np.ndarray) -> Column:
    """The values as one constant, however many they are."""
    text = F.split(F.lit(",".join(map(repr, values.tolist()))), ",") if len(values) else F.array()
    return text.cast("array<double>")


def solve_dual(groups: DataFrame, targets: Sequence[float], start: Sequence[float]) -> np.ndarray:
    """Coordinates ``x`` for which the words of all ``groups``, times ``exp`` of the sum of their members' ``x``, meet the targets.

    ``groups`` has ``members`` (array of constraint numbers) and ``words``. Constraints may overlap. If they contradict
    each other, the steps end with a compromise. The driver gets one number per pair of constraints that share documents."""
    x, wanted = np.array(start, float), np.array(targets, float)
    for _ in range(MAX_NEWTON_STEPS):
        now = _numbers(x)
        rate = F.exp(F.aggregate("members", F.lit(0.0), lambda total, c: total + F.get(now, c)))
        taken = groups.select("members", (F.col("words") * rate).alias("taken"))
        pairs = taken.select(F.explode("members").alias("a"), "members", "taken").select("a", F.explode("members").alias("b"), "taken")
        sums = np.array([tuple(r) for r in pairs.groupBy("a", "b").agg(F.sum("taken")).collect()]).reshape(-1, 3)
        a, b, value = sums[:, 0].astype(int), sums[:, 1].astype(int), sums[:, 2]
        own = a == b  # a constraint's words now: the Hessian's diagonal, and the gradient but for the target
        diagonal = np.zeros(len(x))
        diagonal[a[own]] = value[own]
        gradient = np.where(diagonal > 0, diagonal - wanted, 0.0)
        if np.abs(gradient).max(initial=0.0) <= TOLERANCE * max(wanted.sum(), 1.0):
            break
        step = gradient / np.where(diagonal > 0, diagonal, 1.0)
        joint = np.unique(a[~own])  # only constraints that overlap need a common solution
        if len(joint):
            hessian = np.diag(diagonal[joint])
            hessian[np.searchsorted(joint, a[~own]), np.searchsorted(joint, b[~own])] = value[~own]
            step[joint] = np.linalg.lstsq(hessian, gradient[joint], rcond=None)[0]
        x -= step / max(1.0, np.abs(step).max())  # a step of more than 1 would leave the region where it holds
    return x


def _round_copies(table: pa.Table) -> pa.Table:
    """Whole copies of each row; what one row takes too much or too little, later (smaller) rows settle."""
    size, rate = table["__words"].to_numpy(), table["__rate"].to_numpy()
    order = np.lexsort((table["__tie"].to_numpy(), -size))
    most = int(table["__most"][0].as_py())
    copies, owed = np.zeros(len(size), dtype=np.int64), 0.0
    for i in order:
        if size[i]:
            owed += rate[i] * size[i]
            copies[i] = min(most, max(0, round(owed / size[i])))
            owed -= copies[i] * size[i]
        else:
            copies[i] = round(rate[i])
    return table.drop_columns(["__words", "__rate", "__tie", "__most", "__under", "__block"]).append_column("copies", pa.array(copies))


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", weights: Sequence[float] = (5, 2, 1),
                max_repeat: int = 3, shares: Mapping[str, tuple[Column, float]] | None = None) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and ``copies`` to each row.

    ``size`` holds a row's words. ``shares`` may add constraints across sources: a condition, and the share of all words
    that the rows under it are to supply. The copies under the same constraints add up to what the rates take, but
    for less than one small document in each block of 2,000 rows; no row gets more than ``max_repeat`` copies. Reruns
    give the same copies: ties are settled by a hash of the row, and equal rows are interchangeable. A null source is a
    source of its own; a null size counts as 0; rows without words get the rounded rate; a condition that is null does
    not hold. Columns of ``docs`` named like an added column are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = ("source_size", "target", "rate", "copies")
    docs = docs.drop(*[c for c in added if c not in (size, source)])
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    conditions = [F.coalesce(condition, F.lit(False)) for condition, _ in (shares or {}).values()]
    under = F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(conditions)])) if conditions else F.array().cast("array<int>")
    marked = docs.withColumns({"__words": words, "__under": under})
    sums = (marked.groupBy(F.col(source).alias("source"), F.col("__under").alias("under"))
            .agg(F.count("*").alias("rows"), F.sum("__words").alias("words")).checkpoint())  # the only pass over the documents before the last one
    targets = source_targets(sums, weights, max_repeat)
    groups = (sums.join(targets.toDF("s", "source_rows", "source_size", "target"), F.col("source").eqNullSafe(F.col("s")))
              .drop("s", "source_rows").checkpoint())
    # a source without words or target takes no part
    sources = groups.filter("source_size > 0 and target > 0").groupBy("source").agg(F.first("target"), F.first("source_size")).collect()
    number = {row[0]: len(conditions) + i for i, row in enumerate(sources)}
    numbers = docs.sparkSession.createDataFrame([(name, n) for name, n in number.items()], StructType().add("n_source", docs.schema[source].dataType).add("number", IntegerType()))
    numbered = groups.join(numbers, F.col("source").eqNullSafe(F.col("n_source")), "left").drop("n_source")
    members = F.concat("under", F.array("number"))
    total = sum(row[2] for row in sources)
    x = solve_dual(numbered.filter("number is not null").select(members.alias("members"), "words"),
                   [*(share * total for _, share in (shares or {}).values()), *(row[1] for row in sources)],
                   [*(0.0 for _ in conditions), *(math.log(row[1] / row[2]) for row in sources)])
    solved = _numbers(x)
    rate = F.when(F.col("number").isNotNull(), F.exp(F.aggregate(members, F.lit(0.0), lambda at, c: at + F.get(solved, c)))).otherwise(F.lit(0.0))
    rated = numbered.select(F.col("source").alias("__source"), F.col("under").alias("__of"), "source_size", "target", rate.alias("rate"), F.col("rows").alias("__rows"))
    if groups.count() <= MAX_BROADCAST_GROUPS:
        rated = F.broadcast(rated)
    names = [F.col(f"`{c}`") for c in docs.columns]
    rows = (marked.withColumn("__tie", F.xxhash64(*names))
            .join(rated, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__under") == F.col("__of")))
            .select(*names, "source_size", "target", "rate", "__words", "__tie", F.col("rate").alias("__rate"), F.lit(int(max_repeat)).alias("__most"),
                    "__under", F.pmod("__tie", F.ceil(F.col("__rows") / BLOCK_ROWS)).alias("__block")))
    kept = rows.drop("__words", "__tie", "__rate", "__most", "__under", "__block")
    schema = kept.withColumn("copies", F.lit(0).cast("long")).schema
    return rows.groupBy(F.col(source), F.col("__under"), F.col("__block")).applyInArrow(_round_copies, schema)
