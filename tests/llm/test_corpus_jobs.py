"""Corpus jobs on small rows, against plain versions of what they promise. All texts are made up for the tests."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from ledgerline.llm.decontamination import find_benchmark_passages, remove_benchmark_passages
from ledgerline.llm.mixing import count_words, mix_sources
from ledgerline.llm.near_documents import group_near_documents
from ledgerline.llm.near_vectors import link_near_vectors
from ledgerline.llm.quality import score_quality, train_quality
from ledgerline.llm.queries import document_shards
from ledgerline.llm.repeated_bytes import merge_runs, remove_repeated_strings
from ledgerline.llm.repeated_words import remove_repeated_passages
from ledgerline.llm.secret_scan import KINDS, find_secrets, scan_secrets
from ledgerline.llm.sharding import shard_documents
from ledgerline.llm.url_filter import filter_urls

DOCS = "doc_id long, text string, source string, size int, shard string"


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared, base = words(1, 90), words(2, 300)
    edited = base.split()
    edited[40] = edited[200] = "changed"
    return [None, "", "one", "one", " \t\n", base, base, " ".join(edited), words(3, 200) + " " + shared, shared + " " + words(4, 60),
            "é ü " + shared.upper(), "a" * 1500, "ab " * 700, words(5, 30), "x y"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["b", "a", None][i % 3], 7, "old") for i, t in enumerate(texts)]
    rows += [(None, texts[5], None, None, None), rows[9], (3, "one more text", "a", 1, "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repeated_words_match_plain_windows(docs):
    window, largest = 50, 1 << 63
    table = [(r[0] if r[0] is not None else largest, (r[1] or "").split()) for r in docs.select("doc_id", "text").collect()]
    first = {}
    for key, ws in table:
        for i in range(len(ws) - window + 1):
            run = tuple(ws[i:i + window])
            first[run] = min(first.get(run, largest), key)
    want = []
    for key, ws in table:
        gone = {j for i in range(len(ws) - window + 1) if first[tuple(ws[i:i + window])] < key for j in range(i, i + window)}
        want.append((None if key == largest else key, len(ws), len(gone), " ".join(w for j, w in enumerate(ws) if j not in gone)))
    assert rows_of(remove_repeated_passages(docs, window)) == sorted(want, key=str)


def test_repeated_bytes_match_plain_windows(docs):
    window = 400
    table = [(r[0], (r[1] or "").encode()) for r in docs.select("doc_id", "text").collect()]
    seen = {}
    for _, b in table:
        for i in range(len(b) - window + 1):
            seen[b[i:i + window]] = seen.get(b[i:i + window], 0) + 1
    want = []
    for key, b in table:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - window + 1):
            if seen[b[i:i + window]] > 1:
                gone[i:i + window] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want.append((key, len(b), int(gone.sum()), spans, bytearray(np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes())))
    assert rows_of(remove_repeated_strings(docs, window)) == sorted(want, key=str)


@pytest.mark.parametrize("shared_bytes, removed", [(310, 0), (399, 0), (400, 400), (650, 650)])
def test_shared_passages_go_from_400_bytes_up(spark, shared_bytes, removed):
    passage = words(31, 200)[:shared_bytes]  # 310 bytes are more than 50 words
    rows = [(i, f"{words(40 + i, 60)} {i}{passage}{i} {words(50 + i, 60)}") for i in range(4)]
    left = remove_repeated_strings(spark.createDataFrame([*rows, (9, words(99, 150))], "doc_id long, text string"))
    assert {r["doc_id"]: r["n_removed"] for r in left.collect()} == {**{i: removed for i in range(4)}, 9: 0}


def test_loser_tree_gives_order_and_common_prefixes():
    pick = random.Random(7)
    runs = [sorted("".join(pick.choice("ab") for _ in range(pick.randint(0, 9))).encode() for _ in range(n)) for n in (0, 1, 5, 12, 30)]
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    coded = [[(shared(run[i - 1], s) if i else 0, s) for i, s in enumerate(run)] for run in runs]
    merged = [(runs[r][p], n) for r, p, n in merge_runs(coded)]
    order = sorted(s for run in runs for s in run)
    assert [s for s, _ in merged] == order
    assert [n for _, n in merged[1:]] == [shared(a, b) for a, b in zip(order, order[1:])]


def test_near_documents_match_all_pairs(docs):
    table = [(r[0], (r[1] or "").lower().split()) for r in docs.select("doc_id", "text").collect()]
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for _, w in table]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (key, _), g in zip(table, group):
        least[g] = min(least.get(g, 1 << 63), key if key is not None else 1 << 63)
    want = [(key, len(s), least[g], key == least[g]) for (key, _), s, g in zip(table, sets, group)]
    assert rows_of(group_near_documents(docs).drop("text_hash")) == sorted(want, key=str)


def test_pipeline_drops_a_copy_with_a_fifth_appended(spark):
    text = words(21, 400)
    rows = [(1, text), (2, text + " " + words(22, 85)), (3, text + " " + words(23, 110)), (4, words(24, 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r[0] for r in rows_of(keep_one_of_each_group(spark, docs, ""))] == [1, 3, 4]


def test_near_vectors(spark):
    close = [1.0] * 8
    turned = [1.0] * 7 + [1.2]
    rows = [(5, close, 1), (3, turned, 1), (9, [2.0] * 8, 1), (1, close, 2), (2, close, None), (4, None, 1), (6, [0.0] * 8, 1),
            (7, [1.0, None], 1), (8, [float("nan")] * 8, 1), (10, [-1.0] * 8, 1), (11, [], 1)]
    got = {r[0]: tuple(r)[1:] for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert {k: v for k, v in got.items() if v[0]} == {5: (2, 3, False), 3: (2, 3, True), 9: (2, 3, False)}
    assert len(got) == len(rows) and all(v == (0, k, True) for k, v in got.items() if not v[0])


def test_every_isolated_near_pair_is_linked(spark):
    random = np.random.default_rng(8)
    one, side = random.normal(size=(2, 600, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    two = one + 0.2 * side / np.linalg.norm(side, axis=1, keepdims=True)  # cosine 0.9806
    rows = [(2 * i + j, v.tolist(), 1) for i, pair in enumerate(zip(one, two)) for j, v in enumerate(pair)]
    got = link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, got.collect())) == [(i, 1, i - i % 2, i % 2 == 0) for i in range(1200)]


def test_benchmark_passages(spark):
    item = words(11, 14)
    items = spark.createDataFrame([(1, item), (1, item), (2, "Two words"), (3, None), (None, "x"), (4, "...")], "item_id long, text string")
    cut = " ".join(item.split()[2:12])
    texts = [f"Before {item.upper()}, after", f"({cut})", " ".join(item.split()[:9]), "see two-WORDS here and more of it", None, ""]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = {r["doc_id"]: r for r in find_benchmark_passages(docs, items).collect()}
    assert [found[i]["hit_items"] for i in range(6)] == [["1"], ["1"], [], ["2"], [], []]
    assert [found[i]["hit_spans"] for i in range(4)] == [[1, 15], [0, 10], [], [1, 3]]
    parts = {r["doc_id"]: r["hit_items"] for r in find_benchmark_passages(docs, items, max_words=5).collect()}
    assert parts == {k: r["hit_items"] for k, r in found.items()}
    kept = {r["doc_id"]: r["text"] for r in remove_benchmark_passages(docs, items).collect()}
    assert kept == {2: texts[2], 3: "see  here and more of it", 4: None, 5: ""}


def test_urls(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("x.org", "/a", "block")], "host string, path string, verdict string")
    urls = {"http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/de": ("example.net", "/de", "net/", "block"),
            "https://notexample.nets/en/": ("notexample.nets", "/en/", None, "allow"), "ftp://x.org/abc": ("x.org", "/abc", "x.org/a", "block"),
            "http://b.net": ("b.net", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    got = filter_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert len(got) == 2 * len(urls) and all(tuple(r)[1:] == urls[r["url"]] for r in got)


def test_shards_are_even_and_gapless(spark):
    pick = random.Random(3)
    rows = [(i, "copied text " * 9 if i % 3 == 0 else words(i, pick.randint(1, 60))) for i in range(900)] + [(None, None), (1, "")]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 7).toPandas()
    sums = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and list(sums.index) == list(range(7))
    assert sums.max() - sums.min() <= 2 * placed["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in placed.groupby("shard")["slot"])


def test_texts_move_to_their_shards(spark, tmp_path):
    rows = [(i, words(i, 9)) for i in range(50)] + [(50, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = document_shards(spark, str(tmp_path))
    plan = placed._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    assert "text" in re.findall(r"(\w+)#", plan.output().mkString(" "))
    want = {i: None if t is None else zlib.crc32(t.encode()) for i, t in rows}
    assert {r["doc_id"]: r["text_crc32"] for r in placed.collect()} == want


def test_mix_meets_targets(spark):
    rows = [(i, words(i, i % 40), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n", count_words("text"))
    mixed = mix_sources(docs, "n").toPandas()
    total = mixed["n"].sum()
    sums = mixed.assign(taken=mixed["copies"] * mixed["n"]).groupby("source", dropna=False).agg(t=("target", "first"), k=("taken", "sum"), s=("source_size", "first"))
    assert abs(sums["t"].sum() - total) < 1 and (sums["t"] <= 3 * sums["s"] + 1e-6).all()
    assert ((sums["t"] - sums["k"]).abs() <= 40).all() and mixed["copies"].max() <= 3


def test_mix_sums_documents_once(spark):
    read = spark.sparkContext.accumulator(0)

    def size(i):
        read.add(1)
        return i % 7

    docs = spark.range(60).select("id", F.when(F.col("id") % 3 > 0, "a").alias("source"), F.udf(size, "long").asNondeterministic()("id").alias("size"))
    mixed = mix_sources(docs, shares={"even": (F.col("id") % 2 == 0, 0.5)})
    assert read.value == 60
    assert mixed.count() == 60


def test_secrets():
    key = "AKIA" + "ABCDEFGH12345678"
    text = f'é token = "abcdef1234" {key} ' + "0123456789abcdef" * 2 + ' api_key: abc\nSEED = "q7Zp2Lk9Xw3R"\nauthToken: SEED\nnote: nothing'
    found = [(KINDS[k], text[s:e]) for s, e, k in find_secrets(text)]
    assert found == [("assign", 'token = "abcdef1234'), ("access", key), ("hex", "0123456789abcdef" * 2), ("literal", "q7Zp2Lk9Xw3R")]


def test_words_are_counted(spark, texts):
    odd = [*texts, " a\tb\x0bc ", "\u00a0", "a\x1cb", "\n", " x"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "i int, t string").select("i", count_words(F.col("t"))).collect()
    assert dict(map(tuple, got)) == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(odd)}


def test_mix_meets_constraints_that_overlap(spark):
    pick = random.Random(9)
    rows = [(i, pick.randint(1, 50), pick.choice(["a", "a", "b", None]), pick.choice(["de", "en", "en", None]), "old") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, source string, lang string, target string")
    mixed = mix_sources(docs, weights=(3, 2, 2), shares={"german": (F.col("lang") == "de", 0.4), "even": (F.col("doc_id") % 2 == 0, 0.55)}).toPandas()
    total = mixed["size"].sum()
    mixed["taken"], mixed["wanted"] = mixed["copies"] * mixed["size"], mixed["rate"] * mixed["size"]
    for column, slack in (("wanted", 1e-6), ("taken", 0.005)):
        assert abs(mixed[mixed["lang"] == "de"][column].sum() / total - 0.4) < slack
        assert abs(mixed[mixed["doc_id"] % 2 == 0][column].sum() / total - 0.55) < slack
        assert (abs(mixed.groupby("source", dropna=False)[column].sum() - mixed.groupby("source", dropna=False)["target"].first()) < slack * total).all()
    assert len(mixed) == len(rows) and mixed["rate"].nunique() == 12


KEY = "q7Zp2Lk9Xw3R"  # made up


@pytest.mark.parametrize("code", [
    f'authKey: str = "{KEY}"', f"let authKey: string | null = '{KEY}';", f'authKey: Optional[str] = b"{KEY}"', f'"authKey": "{KEY}",', f'conf["authKey"] = "{KEY}"',
    f'export AUTH_KEY={KEY}', f'auth.key => {KEY}, x', f'auth-key: {KEY} # a note: no = value', f'authKey = """{KEY}"""', f"authKey = (\n  '{KEY}')",
    f'connect(authKey=SEED)\nSEED = "{KEY}"', f'a = b\nauthKey = a\nb = "{KEY}"\na = a', f'# authKey = "{KEY}"', f"it's old: authKey := `{KEY}`"])
def test_assigned_literals_are_found(code):
    assert [code[s:e] for s, e, k in find_secrets(code) if KINDS[k] == "literal"] == [KEY]


@pytest.mark.parametrize("code", [
    'primaryKey = "customer_id_2024"', 'authKey = settings.auth.key', f'if authKey == "{KEY}": pass', f'name = "{KEY}"', 'key: the answer to everything', 'authKey = ""',
    f'authKey: str\nname = "{KEY}"', "the key: don't, it's a secret: no", 'authKey = os.environ["AUTH_KEY_2"]'])
def test_other_values_are_left_alone(code):
    assert not [code[s:e] for s, e, k in find_secrets(code) if KINDS[k] == "literal"]


def test_long_text_with_open_quotes_is_read_in_time():
    text = 'authKey = "open\n' * 50_000 + '"""' + "key = ' x" * 50_000
    assert find_secrets(text) == []


def test_secret_rows(spark):
    got = rows_of(scan_secrets(spark.createDataFrame([(1, None), (None, "token=123456")], "doc_id long, text string")))
    assert got == [(1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""), (None, 1, 0, 0, 0, hashlib.sha256(b"assign:0:12").hexdigest(), "assign:0:12")]


def test_quality_separates_held_out_texts(spark):
    good = [(i, words(i, 80), 1) for i in range(60)]
    bad = [(100 + i, re.sub(" ", "$$ ", words(i + 500, 80)), 0) for i in range(60)]
    docs = spark.createDataFrame([r[:2] for r in good + bad] + [(999, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in good[:40] + bad[:40]], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, train_quality(docs, labels)).collect()}
    assert min(scores[r[0]] for r in good[40:]) > 0.5 > max(scores[r[0]] for r in bad[40:])
    assert 0 <= scores[999] <= 1 and scores[999] == scores[1000]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for out in (remove_repeated_passages(none), remove_repeated_strings(none), group_near_documents(none), shard_documents(none),
                mix_sources(none), scan_secrets(none), link_near_vectors(vectors), score_quality(none, train_quality(none, none.select("doc_id", "size"), label="size"))):
        assert out.count() == 0
