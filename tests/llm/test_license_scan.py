"""License phrases against a plain search of words, and notices with changed words. All texts are made up for the tests."""

import random
import re

import pytest

from ledgerline.llm import license_scan
from ledgerline.llm.license_scan import LICENSES, license_templates, scan_licenses
from ledgerline.llm.queries import LICENSE_PHRASES, license_labels

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_row(key, text):
    ws = words(text)
    places = [(i, label) for label, phrase, _ in LICENSE_PHRASES for i in range(len(ws)) if ws[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return key, len(ws), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    parts = ["MIT", "license", "Apache", "general", "public", "of", "the", "und", "É"]
    mixed = [(i, pick.choice(" -\n").join(pick.choice(parts) for _ in range(pick.randint(0, 60)))) for i in range(300)]
    return [*mixed, mixed[5], (5, mixed[6][1]), (None, "the MIT-License"), (400, None), (401, ""), (402, "mit"), (403, "MIT License " * 20_000)]


@pytest.mark.parametrize("most_rows", [license_scan.MAX_BROADCAST_ROWS, 0])
def test_phrases_match_plain_search(spark, rows, tmp_path, monkeypatch, most_rows):
    monkeypatch.setattr(license_scan, "MAX_BROADCAST_ROWS", most_rows)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = license_labels(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((plain_row(*r) for r in rows), key=str)
    for row in got:
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
        assert row["score"] == 1 or not row["n_base"]


def test_changed_notices_are_found(spark):
    notice = LICENSES[0][1].split()
    added = " ".join([*notice[:6], "and", "always", *notice[6:]])
    missing = " ".join([*notice[:9], *notice[11:]])
    docs = [(1, "Some words. " + added + " (the end)"), (2, missing), (3, " ".join(notice[:10])), (4, " ".join(reversed(notice))),
            (5, "See CC BY-NC 4.0"), (6, "cc by 4"), (7, f"{missing} x y z {missing}")]
    found = scan_licenses(spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, label string"), license_templates(spark, LICENSES))
    got = {r["doc_id"]: [(p["label"], p["start"], p["end"]) for p in r["passages"]] for r in found.collect()}
    n = len(notice)
    assert got == {1: [("mit", 2, n + 3)], 2: [("mit", 0, n - 3)], 3: [], 4: [], 5: [("cc-by-nc", 1, 5)], 6: [],
                   7: [("mit", 0, n - 3), ("mit", n + 1, 2 * n - 2)]}


def test_no_python_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([("a", "mit license")], "doc_id string, text string")
    templates = license_templates(spark, LICENSES)
    found = scan_licenses(docs, templates)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert scan_licenses(docs.limit(0), templates).count() == 0
    assert [tuple(r) for r in scan_licenses(docs, templates.limit(0)).collect()] == [("a", 2, [])]
