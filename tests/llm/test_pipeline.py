"""All stages of the corpus pipeline, one after another. All texts are made up for the test."""

import os
import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(n))


def store(spark, folder, docs, items, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    item = words(1, 30)
    texts = {i: words(i + 10, 80) for i in range(80)}
    texts |= {200: texts[5], 201: texts[6] + " more", 202: words(900, 200) + " " + item, 203: item}
    junk = {300 + i: words(i + 500, 80).replace(" ", "$$ ") for i in range(40)}
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in {**texts, **junk}.items()]
    store(spark, tmp_path, docs, [(1, item)], [(i, int(i < 300), 0) for i in {**texts, **junk}])
    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == limit
    assert out.columns == [*DOCS.replace(",", "").split()[::2], "size", "shard", "slot"]
    rows = out.collect()
    kept = {r["doc_id"] for r in rows}
    assert not kept & {200, 201, 203, *junk} and len(kept) > 50
    assert all(item not in r["text"] and r["n_chars"] == len(r["text"]) for r in rows)
    assert {len(r["text"].split()) for r in rows if r["doc_id"] == 202} <= {200}
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    folder = out.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
    assert {name for name in os.listdir(folder) if name.startswith("shard=")} == {f"shard={s}" for s in slots}


def test_empty_tables(spark, tmp_path):
    store(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
