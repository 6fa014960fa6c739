"""License notices in texts, by an exact set-similarity join with notice templates.

A line holds a notice if it has at least ``CONTAINMENT`` of the template's
distinct words; so does a paragraph, as notices are often wrapped.  Words are ordered by how often the corpus has them, rarest
first; a line that reaches the threshold must share a word of the template's
short prefix in that order.  Lines that are too short, or that meet the prefix
too late to reach the threshold, are left out before counting.  No matching
line is lost.  Three fixed phrases are looked up besides.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.storage import RunFolder
from linewise.sources.tables import load_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.9
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Common wordings of license notices, with the label each one stands for.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)


def _words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _template_words(text: str) -> list[str]:
    return list(dict.fromkeys(re.findall("[0-9a-z]+", text.lower())))


def _needed(size: int) -> int:
    """Words that a line must share with a template of ``size`` distinct words."""
    return math.ceil(CONTAINMENT * size - 1e-9)


def template_matches(lines: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``(row, label, containment)`` of every line and template that reach the threshold.

    ``lines(row, words)`` has the distinct words of each line or paragraph that any template uses.
    """
    spark = lines.sparkSession
    counted = lines.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    count = {r.word: r.n for r in counted.collect()}  # at most the words of the templates
    order = {w: i for i, w in enumerate(sorted({w for _, t in templates for w in _template_words(t)}, key=lambda w: (count.get(w, 0), w)))}
    prefixes = []
    for label, text in templates:
        own = sorted(_template_words(text), key=order.__getitem__)
        need = _needed(len(own))
        prefixes += [(w, label, own, need, i) for i, w in enumerate(own[: len(own) - need + 1])]
    index = spark.createDataFrame(prefixes, "word string, label string, template array<string>, need int, place int")
    ranks = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    ordered = F.transform(F.array_sort(F.transform("words", lambda w: F.struct(ranks[w].alias("rank"), w.alias("word")))), lambda x: x["word"])
    found = lines.select("row", ordered.alias("words")).select("row", "words", F.posexplode("words").alias("at", "word"))
    # The rarest shared word leaves room for so many more on either side.
    possible = 1 + F.least(F.size("template") - F.col("place") - 1, F.size("words") - F.col("at") - 1)
    shared = F.size(F.array_intersect("words", "template"))
    met = found.join(F.broadcast(index), "word").where((F.size("words") >= F.col("need")) & (possible >= F.col("need")))
    return met.where(shared >= F.col("need")).select("row", "label", (shared / F.size("template")).alias("containment"))


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """License findings of every row of ``docs(doc_id, text)``.

    ``n_words`` words; ``n_base``, ``first_word`` and ``last_word``: how many places
    hold one of the fixed phrases, and where the first and last start (null if
    none); ``base_labels`` of those phrases; ``labels`` with those of the templates
    added; ``score``: 1 for a fixed phrase, else the best containment, else 0.
    Null texts count as empty.  Rows may repeat and may lack an id.
    """
    folder = RunFolder(docs.sparkSession, "licenses")
    vocabulary = F.array(*(F.lit(w) for w in sorted({w for _, t in templates for w in _template_words(t)})))
    least = min(_needed(len(_template_words(t))) for _, t in templates)
    by_line = F.transform(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n"), _words)
    paragraphs = F.filter(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\n\s*\n"), lambda p: F.contains(F.trim(p, F.lit("\n")), F.lit("\n")))
    words = docs.select("doc_id", by_line.alias("lines"), F.transform(paragraphs, _words).alias("paragraphs")).select(
        "doc_id", F.flatten("lines").alias("words"),
        F.filter(F.transform(F.concat("lines", "paragraphs"), lambda w: F.array_intersect(w, vocabulary)), lambda w: F.size(w) >= least).alias("lines"))

    phrases = {label: phrase.split() for phrase, label in PHRASES.items()}

    def starts(i: Column, phrase: list[str]) -> Column:
        return reduce(Column.__and__, (F.get("words", i + k).eqNullSafe(F.lit(w)) for k, w in enumerate(phrase)))

    hold_all = reduce(Column.__or__, (reduce(Column.__and__, (F.array_contains("words", w) for w in p)) for p in phrases.values()))
    places = F.when(hold_all, F.filter(
        F.transform(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.struct(
            i.cast("long").alias("at"), F.coalesce(*(F.when(starts(i, p), F.lit(label)) for label, p in phrases.items())).alias("label"))),
        lambda x: x["label"].isNotNull()))
    rows = folder.keep("documents", words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast("array<struct<at:long,label:string>>")).alias("places"), "lines",
        F.expr("uuid()").alias("row")))

    lines = rows.select("row", F.explode("lines").alias("words"))
    matches = template_matches(lines, templates).groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    base = F.array_distinct(F.transform("places", lambda x: x["label"]))
    return rows.join(matches, "row", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places")["at"].alias("first_word"), F.array_max("places")["at"].alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))
