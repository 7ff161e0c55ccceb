"""Corpus jobs over stored tables, against plain versions of their results. All texts, addresses and credentials are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from ledgerline.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sentence(pick, n):
    return " ".join(pick.choice(["Oak", "elm", "ash,", "fir-tree", "é", "LIME", "yew", "7", "bay;", "fig"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with documents and benchmark items, and their rows."""
    folder, pick = str(tmp_path_factory.mktemp("corpus")), random.Random(11)
    items = [(i, sentence(pick, n)) for i, n in enumerate([14, 25, 10, 9, 3, 40])] + [(6, None), (7, ""), (8, " .. "), (1, sentence(pick, 12))]
    texts = [sentence(pick, pick.randint(1, 120)) for _ in range(150)]
    for i in range(0, 60):
        text = items[i % 6][1].split()
        start = pick.randint(0, 3)
        texts[i] += " " + " ".join(text[start:start + pick.choice([8, 10, 13, 40])]).upper() + " " + texts[-i - 1]
    key = "AKIA" + "QWERTYUIOP123456"
    texts += [None, "", " \t\n", texts[0], sentence(pick, 20_000), f"Token: abcdef_12 x{key}{key}, PASSWD='a.b-c=d' to\u212Aen=abcdefgh", "deadbeef" * 3 + " api_key = short secret=" + "0f" * 13,
              'apikey"  :  "ABC123/+" password=12345 ' + "a" * 23 + " é api-key=zzzzzzzz"]
    docs = [(i, t, ["b", "a", "\u00e9", None, "a"][i % 5]) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_benchmark_hits(spark, corpus):
    folder, docs, items = corpus
    split = lambda text: WORD.findall((text or "").translate(LOWER))
    windows = {}
    for name, text in items:
        ws = split(text)
        for i in range(max(1, len(ws) - 9) if ws else 0):
            windows.setdefault(tuple(ws[i:i + 10]), set()).add(str(name))
    want = []
    for key, text, _ in docs:
        ws, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(ws) - n + 1):
                if (names := windows.get(tuple(ws[i:i + n]))):
                    hit.update(range(i, i + n))
                    found |= names
        want.append((key, len(ws), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    assert sorted(map(tuple, queries.benchmark_hits(spark, folder).collect())) == want
    assert 30 < sum(w[5] for w in want) < len(want)


def test_secret_spans(spark, corpus):
    folder, docs, _ = corpus
    kinds = {"assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
             "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}
    want = {}
    for key, text, _ in docs:
        spans = [(m.start(), list(kinds).index(k), k, m.end()) for k, (pattern, group, least) in kinds.items()
                 for m in pattern.finditer(text or "") if len(m[group]) >= least]
        counts = tuple(sum(s[2] == k for s in spans) for k in kinds)
        want[key] = (*counts, sha(",".join(f"{k}:{start}:{end}" for start, _, k, end in sorted(spans))))
    got = queries.secret_spans(spark, folder).collect()
    assert {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"]) for r in got} == want and len(got) == len(want)
    assert np.array([w[:3] for w in want.values()]).any(axis=0).all()


def test_source_mix(spark, corpus):
    folder, docs, _ = corpus
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text, _ in docs]
    held = {}
    for size, (_, _, source) in zip(sizes, docs):
        held[source] = held.get(source, 0) + size
    order = sorted(held, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free = {}, set(order)
    while free:
        left = (sum(sizes) - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] > 3 * held[s]}
        target |= {s: 3 * held[s] if full else left * weight[s] for s in full or free}
        free -= full or free
    mixed = queries.source_mix(spark, folder)
    assert not any("/documents.parquet/" in file for file in mixed.inputFiles())  # texts are not read again
    rows = {r["doc_id"]: r for r in mixed.collect()}
    taken = dict.fromkeys(order, 0)
    for size, (key, _, source) in zip(sizes, docs):
        row = rows.pop(key)
        assert (row["size"], row["source_size"]) == (size, held[source]) and row["target"] == pytest.approx(target[source])
        assert 0 <= row["taken"] <= 3 * size
        taken[source] += row["taken"]
    assert not rows and all(abs(taken[s] - target[s]) <= max(size for size, d in zip(sizes, docs) if d[2] == s) for s in order)


def test_quality_holds_documents_out(spark, corpus, tmp_path):
    docs = [(i, sentence(random.Random(i), 60) if i % 2 else "zzz $$$ click " * 20) for i in range(200)] + [(900, None), (901, "")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, _ in docs}
    # held-out labels are wrong on purpose: a model that learnt from them would do worse
    spark.createDataFrame([(i, (i + out[i]) % 2) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == out and len(rows) == len(docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert all(r["predicted"] == r["doc_id"] % 2 for r in rows if r["doc_id"] < 200)


def test_url_verdicts(spark, tmp_path):
    pick = random.Random(5)
    urls = [f"{pick.choice(['http', 'HTTPS', 'ftp'])}://{pick.choice(['', 'www.', 'a.b.', 'not'])}{pick.choice(['example.net', 'Example.COM', 'x.org', 'net', 'example.org', 'net.io'])}"
            f"{pick.choice(['', '/', '/en/', '/de/a', '/fr/b?c=/en/', '?q=/de/', '#/fr/', '/EN/', '/en'])}" for _ in range(400)]
    urls += [None, "", "example.net/en/", "://", "a://b.net/x://example.net/en/", "http:///en/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    want = []
    for key, url in enumerate(urls):
        found = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]) if "://" in (url or "") else None
        host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want.append((key, host, path, rule, verdict))
    assert sorted(map(tuple, queries.url_verdicts(spark, str(tmp_path)).collect())) == want


def test_near_vector_links(spark, tmp_path):
    random = np.random.default_rng(3)
    centres = random.normal(size=(25, 32))
    vectors = centres[random.integers(0, 25, 500)] + random.normal(size=(500, 32)) * random.choice([0.02, 0.12, 0.16], (500, 1))
    vectors = vectors.astype(np.float32)
    vectors[::50] = vectors[1]
    labels = [None if i % 17 == 0 else i % 3 for i in range(500)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    known = np.array([-1 if label is None else label for label in labels])
    linked = (unit @ unit.T >= 0.98) & (known[:, None] == known) & (known >= 0)
    np.fill_diagonal(linked, False)
    root = np.arange(500)
    for _ in range(500):
        root = np.minimum(root, np.where(linked, root, 500).min(axis=1))
    want = [(i, int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(500)]
    got = queries.near_vector_links(spark, str(tmp_path)).select("vec_id", "n_links", "component_id", "kept")
    assert sorted(map(tuple, got.collect())) == want and linked.any()


def test_hashes_of_what_repeats_leave(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(200))
    docs = [(1, f"é first {passage} end"), (2, f"second  {passage}\tlast"), (3, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    n = len(passage) + 2  # with the blanks around it, or just before it
    left = {r["doc_id"]: r for r in queries.repeated_byte_strings(spark, str(tmp_path)).collect()}
    assert [(left[i]["n_removed"], left[i]["n_spans"]) for i in (1, 2, 3)] == [(n - 1, 1), (n - 1, 1), (0, 0)]
    assert [left[i]["kept_sha256"] for i in (1, 2, 3)] == [sha("é first end"), sha("second \tlast"), sha("")]
    words = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in queries.repeated_word_windows(spark, str(tmp_path)).collect()}
    assert words == {1: (203, 0, sha(docs[0][1])), 2: (202, 200, sha("second last")), 3: (0, 0, sha(""))}
