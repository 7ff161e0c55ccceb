"""Ranked search against a plain version that scores every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import text_search
from ledgerline.llm.text_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, top):
    bags = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n_docs, n_terms = len(bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for key, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                        for t in set(terms(text)) & bag.keys())
            if score:
                scores.append((-score, key is None, key or 0, key))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "naïve", "it's"]
    sentence = lambda n: " ".join(pick.choice(vocabulary[:1 + int(62 * pick.random() ** 3)]) for _ in range(n))
    docs = [(i, sentence(pick.choice([1, 3, 8, 40, 200]))) for i in range(700)]
    docs += [(1000, docs[3][1]), (2, docs[3][1]), (3, docs[3][1]), (None, docs[4][1]), (5000, None), (5001, ""), (5002, "..."), (5003, "W1 " * 30_000)]
    items = [(i, sentence(pick.choice([1, 2, 12, 40]))) for i in range(12)] + [(50, "unheard of"), (51, ""), (52, None), (None, "w1")]
    return docs, items


@pytest.mark.parametrize("block_rows, query_bytes", [(8192, 10**6), (40, 300)])
def test_search_matches_scoring_every_document(spark, tables, monkeypatch, block_rows, query_bytes):
    monkeypatch.setattr(text_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(text_search, "MAX_QUERY_BYTES", query_bytes)
    docs, items = tables
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(2),
                           spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    want = plain_search(docs, [i for i in items if i[0] is not None], 20)
    assert sorted(map(tuple, got.collect())) == sorted(want, key=lambda r: r[:2])


def test_bounds_use_pairs_and_skip_documents():
    queries = text_search.read_queries([("q", "common often rare")])
    queries.weigh({text_search.DOCUMENTS: 100, text_search.WORDS: 400, 0: 60, 1: 50, 2: 1})
    # common and often are never at their best in one document
    block = text_search.Block(queries, [4, 4, 4], [0, 0, 1, 1, 2], [0, 1, 1, 2, 0], [3, 1, 3, 1, 1])
    (terms,), (pairs,) = queries.terms, queries.pairs
    groups = block.bounds(terms, pairs)
    assert sum(b for b, _ in groups) < sum(block.most.values()) and sorted(t for _, g in groups for t in g) == [0, 1, 2]
    found, scores = block.search(terms, pairs, 1)
    assert found.tolist() == [0, 1, 2]
    best = int(scores.max())
    assert [x.tolist() for x in block.search(terms, pairs, best)] == [[int(scores.argmax())], [best]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, rank int, score string")
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert search_documents(docs, items).count() == 0
    full = spark.createDataFrame([(7, "One", 3, "x")], docs.schema)
    assert [tuple(r)[:3] for r in search_documents(full, items).collect()] == [("a", 1, 7)]
    assert search_documents(full, items.limit(0)).count() == 0
