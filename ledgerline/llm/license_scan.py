"""Finds license phrases and notices in texts by diagonal voting, in built-in Spark functions.

Every run of ``GRAM`` words of a text is joined by its hash to the places where
license templates have the same words. Such a hit votes for a diagonal: its word
number in the text minus that in the template. An unchanged passage puts all its
votes on one diagonal; an added or missing word moves the rest to a diagonal
nearby. Neighbouring diagonals are therefore merged, and what stands on them
counts as found once it covers enough of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MAX_BROADCAST_ROWS = 200_000  # word runs of all templates; more of them are joined by shuffling
SLACK = 3          # diagonals this close belong to one passage
LEAST_SHARE = 0.7  # of a notice's word runs that a passage must have

# label, text, and whether it must stand word for word
LICENSES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", False),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License", False),
    ("apache", "Licensed under the Apache License, Version 2.0", True),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", False),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", False),
    ("bsd", "BSD license", True),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", False),
    ("cc-by", "CC BY 4.0", True),
    ("cc-by-sa", "CC BY-SA 4.0", True),
    ("cc-by-nc", "CC BY-NC 4.0", True),
    ("cc", "This work is licensed under a Creative Commons", True),
    ("proprietary", "All rights reserved", True),
]


def license_templates(spark: SparkSession, templates: list[tuple[str, str, bool]]) -> DataFrame:
    """Templates as a table: ``label``, ``template`` (its text) and ``exact``."""
    return spark.createDataFrame(templates, "label string, template string, exact boolean")


def lower_words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case. Splitting between words is several times as fast as matching them."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATOR), "")


def word_runs(rows: DataFrame, text: str, place: str) -> DataFrame:
    """A row for each run of ``GRAM`` words of ``text``: the other columns, its word number, words and hash."""
    others = [c for c in rows.columns if c != text]
    runs = F.arrays_zip(*[F.slice("__words", i + 1, F.size("__words")) for i in range(GRAM)])
    names = [f"__w{i}" for i in range(GRAM)]
    split = rows.filter(F.col(text).isNotNull()).select(*others, lower_words(F.col(text)).alias("__words"))
    each = split.select(*others, F.posexplode(runs).alias(place, "__run")).select(*others, place, "__run.*").toDF(*others, place, *names)
    return each.filter(F.col(names[-1]).isNotNull()).withColumn("__hash", F.xxhash64(*names))


def _passages(hits: DataFrame, keys: list[str]) -> DataFrame:
    """Found passages: ``keys``, ``label``, ``template``, first and last word, and the ``share`` of the template's runs."""
    keys = [*keys, "label", "template", "exact", "__runs"]
    votes = hits.groupBy(*keys, (F.col("__pos") - F.col("__at")).alias("__diagonal")).agg(
        F.collect_set("__at").alias("__seen"), F.min("__pos").alias("start"), F.max("__pos").alias("end"))
    # a phrase that must stand word for word has all its votes on one diagonal, so its diagonals stay apart
    in_order = Window.partitionBy(*keys).orderBy("__diagonal")
    apart = F.col("exact") | F.coalesce(F.col("__diagonal") - F.lag("__diagonal").over(in_order) > SLACK, F.lit(True))
    merged = (votes.withColumn("__new", apart).withColumn("__passage", F.count_if("__new").over(in_order)).groupBy(*keys, "__passage")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("__seen")))).alias("__n"), F.min("start").alias("start"),
                   (F.max("end") + GRAM - 1).alias("end")))
    share = F.col("__n") / F.col("__runs")
    return merged.withColumn("share", share).filter(share >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE))


def scan_licenses(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words`` and ``passages``, the places where templates stand.

    A passage has its ``label``, ``template``, ``start`` and ``end`` (first and last word, from 0) and the ``share``
    of the template's word runs that it has; passages go by start, then label, template and end. Case counts only
    beyond A to Z. Templates of fewer than ``GRAM`` words find nothing; repeated templates count once. Null and empty
    texts have no words; repeated rows each get their own result.
    """
    places = word_runs(templates.distinct().withColumn("__text", F.col("template")), "__text", "__at")
    runs = places.groupBy("label", "template", "exact").agg(F.count("*").alias("__runs"))
    places = places.join(runs, ["label", "template", "exact"])
    if places.count() <= MAX_BROADCAST_ROWS:
        places = F.broadcast(places)
    keyed = docs.select(F.col(key).alias("__key"), F.xxhash64(text).alias("__text_hash"), F.col(text).alias("__text"))
    same = ["__hash", *[f"__w{i}" for i in range(GRAM)]]  # the words themselves settle hashes that clash
    hits = word_runs(keyed, "__text", "__pos").join(places, same).drop(*same)
    passage = F.struct("start", "label", "template", "end", "share")
    found = (_passages(hits, ["__key", "__text_hash"]).groupBy("__key", "__text_hash")
             .agg(F.sort_array(F.collect_list(passage)).alias("passages")).toDF("__k", "__h", "passages"))
    none = F.array().cast(found.schema["passages"].dataType)
    counted = keyed.select("__key", "__text_hash", F.size(lower_words(F.coalesce("__text", F.lit("")))).cast("long").alias("n_words"))
    match = F.col("__key").eqNullSafe(F.col("__k")) & (F.col("__text_hash") == F.col("__h"))
    return counted.join(found, match, "left").select(F.col("__key").alias(key), "n_words", F.coalesce("passages", none).alias("passages"))


def labels_of(passages: Column) -> Column:
    """The passages' labels: distinct, sorted, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(passages, lambda p: p["label"]))), ",")
