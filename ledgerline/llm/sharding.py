"""Shards of near-equal bytes by histogram sort, with one exchange of the rows.

Rows are ordered by a hash of their text, then a hash of the whole row. The
borders between shards are found by counting: each pass sums the exact bytes
below evenly spaced probes inside every open bracket, keeps the bracket that
holds the wanted border, and stops once all borders are close enough. Only
then do the rows move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

PROBE_BITS = 8   # each pass cuts a bracket into 256 parts
KEY_BITS = 128
BLOCK_BITS = 8   # a shard's rows are numbered in 256 blocks, so no task numbers a whole shard
OVERHEAD_BYTES = 16


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus the fixed cost of a record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(OVERHEAD_BYTES)


def _digit(level: int) -> Column:
    """The key's bits that pass ``level`` looks at, as a number from 0 to 255."""
    name, shift = ("__h", 56 - 8 * level) if level < 8 else ("__r", 120 - 8 * level)
    digit = F.shiftrightunsigned(name, shift).bitwiseAND(F.lit(255))
    return digit.bitwiseXOR(F.lit(128)) if level in (0, 8) else digit  # signed order


def _prefix(levels: int) -> Column:
    return F.array(*[_digit(i) for i in range(levels)])


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float) -> list[tuple[int, int]]:
    """``n_shards - 1`` key pairs (text hash, row hash) at which the next shard begins."""
    total = keys.agg(F.sum("__size")).first()[0] or 0
    wanted = [total * i / n_shards for i in range(1, n_shards)]
    allowed = tolerance * total / n_shards
    # a border's bracket: the leading digits of its keys, and the bytes below it
    open_, found = {i: ((), 0) for i in range(len(wanted))} if total else {}, {}
    for level in range(KEY_BITS // PROBE_BITS):
        if not open_:
            break
        prefixes = sorted({p for p, _ in open_.values()})
        rows = keys
        if level:
            inside = [F.array(*[F.lit(d).cast("long") for d in p]) for p in prefixes]
            rows = keys.filter(_prefix(level).isin(*inside))
        sums = rows.groupBy((_prefix(level) if level else F.array().cast("array<long>")).alias("p"), _digit(level).alias("d"))
        parts: dict[tuple, list] = {}
        for row in sums.agg(F.sum("__size").alias("b"), F.count("*").alias("n")).collect():
            parts.setdefault(tuple(row["p"]), []).append((row["d"], row["b"], row["n"]))
        for i, (prefix, below) in list(open_.items()):
            for digit, size, rows_in in sorted(parts[prefix]):
                if below + size >= wanted[i]:
                    break
                below += size
            here = (*prefix, digit)
            if size <= allowed or rows_in == 1 or level == KEY_BITS // PROBE_BITS - 1:
                after = wanted[i] - below > size / 2
                found[i] = _number(here) + (1 << (KEY_BITS - PROBE_BITS * len(here))) * after
                del open_[i]
            else:
                open_[i] = (here, below)
    out = []
    for i in range(n_shards - 1):
        number = min(found.get(i, 0), (1 << KEY_BITS) - 1)
        out.append(((number >> 64) - (1 << 63), (number & ((1 << 64) - 1)) - (1 << 63)))
    return sorted(out)


def _number(digits: tuple[int, ...]) -> int:
    value = 0
    for digit in digits:
        value = value << PROBE_BITS | digit
    return value << (KEY_BITS - PROBE_BITS * len(digits))


def shard_documents(docs: DataFrame, n_shards: int = 40, tolerance: float = 0.001, text: str = "text") -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``n_shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shards differ from the mean by about the tolerance, or by one row where a row
    is larger than that. Equal texts are neighbours in the order, so a group of
    copies is cut only where a border falls into it; rows equal in every column
    stay together. A null text counts as empty. Without rows the result is empty.
    Columns of ``docs`` named like an added column are replaced. Every column
    must be of a type that Spark can hash (no maps).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop(*[c for c in ("size", "shard", "slot") if c != text])
    keyed = docs.withColumns({"__h": F.xxhash64(F.col(text)), "__r": F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]),
                              "__size": stored_bytes(F.col(text))})
    keys = keyed.select("__h", "__r", "__size").checkpoint()
    splitters = find_splitters(keys, n_shards, tolerance)
    place = F.lit(0)
    for h, r in splitters:
        place = place + ((F.col("__h") > h) | ((F.col("__h") == h) & (F.col("__r") >= r))).cast("int")
    block = F.shiftrightunsigned("__r", 64 - BLOCK_BITS).cast("int")
    in_shard = Window.partitionBy("shard").orderBy("__block")
    # at most n_shards * 256 rows, so the broadcast is bounded
    offsets = (keys.groupBy(place.alias("shard"), block.alias("__block")).agg(F.count("*").alias("__n"))
               .select("shard", "__block", (F.sum("__n").over(in_shard) - F.col("__n")).alias("__offset")))
    number = F.row_number().over(Window.partitionBy("shard", "__block").orderBy("__r", "__h"))
    return (keyed.withColumns({"shard": place, "__block": block})
            .join(F.broadcast(offsets), ["shard", "__block"])
            .withColumn("slot", F.col("__offset") + number - 1)
            .select(*[F.col(f"`{c}`") for c in docs.columns], F.col("__size").alias("size"), "shard", "slot"))
