"""Ranked lexical search: the best documents for each of a set of queries.

Documents are searched in blocks. A block's index holds, for each term of the
queries, the documents with it, what it adds to their scores, and the most it
adds. For pairs of terms that stand together in a query it also holds the most
that both add to one document, which is less than the sum of their own maxima
when no document has both at their best. A query's bound for a group of terms
combines disjoint pairs and single terms. Terms whose combined bound stays below
the score that a result still needs open no documents of their own; they are
only looked up for documents that the other terms brought in.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from ledgerline.llm.decontamination import normalised_words
from ledgerline.llm.shared import broadcast_object

MAX_QUERY_BYTES = 4_000_000  # of the queries that share one index: their terms go to every task
BLOCK_ROWS = 8192
SALTS = 64  # parts in which a query's results are first ranked, so no task gets those of all tasks

DOCUMENTS, WORDS = -1, -2  # stand for a term where totals are counted


@dataclass
class QuerySet:
    """Queries as sorted term numbers, and what the collection tells of each term."""

    names: list
    terms: list[list[int]]
    numbers: dict[bytes, int]
    weight: np.ndarray | None = None
    pairs: list[list[tuple[int, int]]] = field(default_factory=list)
    n_docs: int = 0
    n_words: int = 0

    def weigh(self, counts: dict[int, int]) -> None:
        """Term weights from document counts; each query's terms then go from common to rare, and neighbours form pairs."""
        self.n_docs, self.n_words = counts.get(DOCUMENTS, 0), counts.get(WORDS, 0)
        held = np.array([counts.get(t, 0) for t in range(len(self.numbers))], np.int64)
        self.weight = np.floor(1000 * np.log((2 * self.n_docs + 2) / (2 * held + 1))).astype(np.int64)
        self.terms = [sorted((t for t in ts if held[t]), key=lambda t: (-held[t], t)) for ts in self.terms]
        self.pairs = [list(zip(ts, ts[1:])) for ts in self.terms]


def read_queries(rows: Sequence) -> QuerySet:
    """Query set of (name, text) rows; rows with one name are one query."""
    numbers: dict[bytes, int] = {}
    terms: dict = {}
    for name, text in rows:
        terms.setdefault(name, set()).update(numbers.setdefault(w, len(numbers)) for w in normalised_words(text))
    return QuerySet(list(terms), [sorted(ts) for ts in terms.values()], numbers)


def count_terms(texts: DataFrame, queries: QuerySet) -> dict[int, int]:
    """Documents that hold each query term, documents with any word, and words of all documents."""
    shared = broadcast_object(texts.sparkSession, queries.numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts = shared(), Counter()
        for batch in batches:
            for value in batch.column(0):
                words = normalised_words(value.as_py())
                counts.update(map(numbers.__getitem__, numbers.keys() & set(words)))
                counts[DOCUMENTS] += bool(words)
                counts[WORDS] += len(words)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names=["term", "n"])

    counted = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))  # a row per query term


class Block:
    """Index of some documents, given as postings in document order: the postings of the query terms with their maxima, and joint maxima of pairs."""

    def __init__(self, queries: QuerySet, lengths: list[int], at: list[int], terms: list[int], counts: list[int]):
        self.size = len(lengths)
        norm = 50 + 50 * np.array(lengths, np.int64) * queries.n_docs // max(queries.n_words, 1)
        at_, terms_, often = (np.array(x, np.int64) for x in (at, terms, counts))
        order = np.argsort(terms_, kind="stable")
        self.at, terms_, often = at_[order], terms_[order], often[order]
        self.adds = queries.weight[terms_] * (1_000_000_000 * often // (1000 * often + 20 * norm[self.at]))
        self.starts = np.searchsorted(terms_, np.arange(len(queries.numbers) + 1)).tolist()
        self.most: dict[int, int] = {}
        present, firsts = np.unique(terms_, return_index=True)
        if len(present):
            self.most = dict(zip(present.tolist(), np.maximum.reduceat(self.adds, firsts).tolist()))
        self.joint: dict[tuple[int, int], int] = {}
        one = np.zeros(self.size, np.int64)
        for a, b in sorted({p for pairs in queries.pairs for p in pairs if p[0] in self.most and p[1] in self.most}):
            (at_a, adds_a), (at_b, adds_b) = self.postings(a), self.postings(b)
            one[at_a] = adds_a
            # documents with b: with both terms the sum, else b alone; documents with a alone reach a's maximum
            self.joint[a, b] = max(int((one[at_b] + adds_b).max()), self.most[a])
            one[at_a] = 0

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.starts[term], self.starts[term + 1])
        return self.at[part], self.adds[part]

    def bounds(self, terms: list[int], pairs: list[tuple[int, int]]) -> list[tuple[int, tuple[int, ...]]]:
        """Disjoint groups of the terms with the most each adds, least first: pairs that save most, then the rest."""
        saved = sorted(((self.most[a] + self.most[b] - self.joint[a, b], a, b) for a, b in pairs if (a, b) in self.joint), reverse=True)
        groups, left = [], {t for t in terms if t in self.most}
        for saving, a, b in saved:
            if saving and a in left and b in left:
                groups.append((self.joint[a, b], (a, b)))
                left -= {a, b}
        return sorted([*groups, *((self.most[t], (t,)) for t in left)])

    def search(self, terms: list[int], pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a score of ``least`` (1 or more) and above, and their scores."""
        groups = self.bounds(terms, pairs)
        rest = opening = 0
        while opening < len(groups) and rest + groups[opening][0] < least:
            rest += groups[opening][0]
            opening += 1
        scores = np.zeros(self.size, np.int64)
        for _, group in groups[opening:]:
            for term in group:
                at, adds = self.postings(term)
                scores[at] += adds
        found = np.flatnonzero(scores + rest >= least)
        scores = scores[found]
        for bound, group in reversed(groups[:opening]):
            if not len(found):
                break
            for term in group:
                at, adds = self.postings(term)
                spot = np.minimum(np.searchsorted(at, found), len(at) - 1)
                scores += np.where(at[spot] == found, adds[spot], 0)
            rest -= bound
            open_ = scores + rest >= least
            found, scores = found[open_], scores[open_]
        return found, scores


def _searcher(shared, top: int, schema: pa.Schema):
    """Reads documents (key, text) in blocks; gives each query's ``top`` best of the task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: QuerySet = shared()
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries.names]  # (minus score, null key, key)

        def close(keys: list, *parts: list) -> None:
            block = Block(queries, *parts)
            for q, (terms, pairs) in enumerate(zip(queries.terms, queries.pairs)):
                least = -best[q][-1][0] if len(best[q]) == top else 1
                found, scores = block.search(terms, pairs, least)
                new = [(-s, keys[d] is None, keys[d] or 0) for d, s in zip(found.tolist(), scores.tolist())]
                if new:
                    best[q] = sorted([*best[q], *new])[:top]

        held: tuple[list, ...] = ([], [], [], [], [])
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = normalised_words(value.as_py())
                keys, lengths, at, terms, counts = held
                if words:
                    for word in queries.numbers.keys() & (often := Counter(words)).keys():
                        at.append(len(keys))
                        terms.append(queries.numbers[word])
                        counts.append(often[word])
                    keys.append(key)
                    lengths.append(len(words))
                if len(keys) == BLOCK_ROWS:
                    close(*held)
                    held = ([], [], [], [], [])
        if held[0]:
            close(*held)
        rows = [(name, None if none else key, -score) for name, results in zip(queries.names, best) for score, none, key in results]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[], [], []], schema.types)], schema=schema)
    return search


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 50, key: str = "doc_id", text: str = "text",
                     query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """Each query's ``top`` documents with a score above 0: ``query_key``, ``rank`` (from 1), ``key`` and ``score``.

    ``key`` holds whole numbers. Terms are a text's words in lower case (A to Z only). A term adds more the fewer
    documents have it and the more often it stands in the document, less in long documents; a query's repeated terms
    count once. Equal scores go by ascending key, null last; repeated rows are documents of their own. Texts that are
    null or hold no word match nothing, and count in no average. Queries without a key or words have no results.
    """
    queries = queries.filter(F.col(query_key).isNotNull() & F.col(query_text).isNotNull()).select(query_key, query_text)
    size = queries.agg(F.sum(F.octet_length(query_text))).first()[0] or 0
    parts = int(size // MAX_QUERY_BYTES) + 1
    texts = docs.select(F.col(key).cast("long").alias(key), text)
    schema = StructType().add(query_key, queries.schema[query_key].dataType).add(key, LongType()).add("score", LongType())
    found = None
    for part in range(parts):
        mine = read_queries(queries.filter(F.pmod(F.xxhash64(query_key), F.lit(parts)) == part).collect())
        mine.weigh(count_terms(texts.select(text), mine))
        one = texts.mapInArrow(_searcher(broadcast_object(docs.sparkSession, mine), top, to_arrow_schema(schema)), schema)
        found = one if found is None else found.unionByName(one)
    order = [F.desc("score"), F.col(key).asc_nulls_last()]
    salt = F.pmod(F.xxhash64(key), F.lit(SALTS))
    some = found.withColumn("rank", F.row_number().over(Window.partitionBy(query_key, salt).orderBy(*order))).filter(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy(query_key).orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.select(query_key, "rank", key, "score")

