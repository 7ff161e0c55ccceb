"""Allow and block rules for URLs: a blocked Bloom filter, then an exact hash join.

A rule names a host and the start of a path. Every URL has a few keys it could
be listed under (each parent domain with each possible path start). The Bloom
filter drops nearly all keys that no rule has before anything is shuffled; the
keys it passes are joined with the rules exactly, so a false positive of the
filter never changes a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK_WORDS = 8  # a block is one cache line: eight 64-bit words, one bit set in each
BITS_PER_RULE = 16
MAX_FILTER_BYTES = 64 << 20


def url_host(url: Column) -> Column:
    """Lower-cased host: from the first ``://`` to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _positions(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and the bit it sets in each word of the block."""
    h = hashes.astype(np.uint64)
    block = (h >> np.uint64(32)) % np.uint64(blocks)
    salts = np.arange(1, 2 * BLOCK_WORDS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = np.uint64(1) << ((h[:, None] * salts) >> np.uint64(58))
    return block.astype(np.int64), bits


def build_bloom_filter(keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """Blocked Bloom filter of the ``key`` hashes, never larger than ``max_bytes``.

    Each task fills its own filter and sends the blocks it touched; Spark merges
    them by block. A list too long for the bound gives more false positives,
    which the exact join removes.
    """
    wanted = keys.count() * BITS_PER_RULE // (64 * BLOCK_WORDS) + 1
    blocks = min(wanted, max_bytes // (8 * BLOCK_WORDS))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block, bits = _positions(batch["key"].to_numpy(), blocks)
            out = pd.DataFrame(bits.view(np.int64), columns=[f"w{i}" for i in range(BLOCK_WORDS)])
            out.insert(0, "block", block)
            yield out

    names = [f"w{i}" for i in range(BLOCK_WORDS)]
    schema = "block long, " + ", ".join(f"{n} long" for n in names)
    merged = keys.mapInPandas(fill, schema).groupBy("block").agg(*[F.bit_or(n).alias(n) for n in names])
    table = np.zeros((blocks, BLOCK_WORDS), dtype=np.uint64)
    for row in merged.toLocalIterator():
        table[row["block"]] = np.array(row[1:], dtype=np.int64).view(np.uint64)
    return table


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. The longest
    fitting rule wins; between equal lengths the larger host, path and verdict
    by code point. Without a fitting rule ``rule`` is null and the verdict is
    ``default``. A null URL, or one without ``://``, has an empty host and path and
    fits no rule. Rules with a null field are ignored. Columns of ``pages`` named
    like an added column are replaced. Repeated rows each get their verdict.
    """
    spark = pages.sparkSession
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
                          F.col("verdict").alias("rule_verdict"))
             .dropna().distinct())
    key = F.xxhash64("rule_host", "rule_path")
    bloom = spark.sparkContext.broadcast(build_bloom_filter(rules.select(key.alias("key"))))
    # Only path starts as long as some rule's path can be listed; there are no more lengths than a path has letters.
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())

    @F.pandas_udf("boolean")
    def may_be_listed(keys: pd.Series) -> pd.Series:
        table = bloom.value
        block, bits = _positions(keys.to_numpy(), len(table))
        return pd.Series(((table[block] & bits) == bits).all(axis=1))

    added = {"host", "path", "rule", "verdict"}
    judged = (pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in added or c == url])
              .withColumns({"__host": url_host(F.col(url)), "__path": url_path(F.col(url))}))
    labels = F.split("__host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    known = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    starts = F.transform(F.filter(known, lambda n: n <= F.length("__path")), lambda n: F.substring("__path", F.lit(1), n))
    listed = (judged.select("__host", "__path").distinct()
              .withColumn("rule_host", F.explode(parents))
              .withColumn("rule_path", F.explode(starts))
              .filter(may_be_listed(key))
              .join(rules, ["rule_host", "rule_path"])
              .groupBy("__host", "__path")
              .agg(F.max(F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"),
                                  "rule_host", "rule_path", "rule_verdict")).alias("__best")))
    out = judged.join(listed, ["__host", "__path"], "left")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    return out.select(*kept, F.col("__host").alias("host"), F.col("__path").alias("path"),
                      F.concat("__best.rule_host", "__best.rule_path").alias("rule"),
                      F.coalesce("__best.rule_verdict", F.lit(default)).alias("verdict"))
