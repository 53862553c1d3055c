"""Licence scans by diagonal voting.

Every run of ``k`` words in every text is hashed and joined with the places of the same run
in the licence templates. A match is a vote for a diagonal: the text position minus the
template position. A copy of a template collects its votes on one diagonal, and an inserted
or dropped word only moves the rest to a neighbouring one. Diagonals are counted,
neighbours merged, and a span is accepted when it holds enough of the template densely.

Short phrases (:data:`PHRASES`) count only in full, so each place of one is a diagonal with
every vote. Longer notices (:data:`NOTICES`) may have gaps.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.shingles import hash_words, run_hashes

# Phrase: label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices found in source files, on pages and in licence texts, by label.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "cc-by-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0"],
    "gpl-2.0": ["GNU General Public License, version 2"],
    "gpl-3.0": ["GNU General Public License, version 3"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "mit-terms": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

PHRASE_WORDS, NOTICE_WORDS = 2, 4

# Words are runs of ASCII digits and letters and of any other characters beyond ASCII.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                  for c in range(256))

# Marks the row that carries a text's number of words.
_COUNT = 0


def word_hashes(text: str) -> np.ndarray:
    return hash_words(text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split())


def _templates(phrases: Mapping[str, str], notices: Mapping[str, list[str]]) -> list[tuple]:
    """``(hash, template, label, base, place, runs)`` for every run of words of every template."""
    texts = [(p, label, True) for p, label in phrases.items()]
    texts += [(t, label, False) for label, parts in notices.items() for t in parts]
    rows = [(_COUNT, -1, None, False, 0, 1)]
    for number, (text, label, base) in enumerate(texts):
        runs = run_hashes(word_hashes(text), PHRASE_WORDS if base else NOTICE_WORDS).tolist()
        rows += [(h, number, label, base, place, len(runs)) for place, h in enumerate(runs)]
    return rows


def _joined(values: Column) -> Column:
    return F.concat_ws(",", F.array_sort(F.array_distinct(values)))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, list[str]] = NOTICES,
                  least: float = 0.5, slack: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row a document: ``key, n_words, n_base, first_word, last_word, base_labels, labels, score, spans``.

    ``n_base`` counts all places of phrases, ``first_word`` and ``last_word`` are the words
    (from 0) where the first and last of them start, null if there are none. ``labels``
    adds notices of which at least the share ``least`` is there, with up to ``slack`` words put
    in or left out at a time. ``score`` is the largest share of any template found, 1 for a
    phrase, 0 for none. ``spans`` lists what was found as ``(label, first, last)`` words.
    A null text is empty. Rows that repeat a key and its text count once; different texts
    under one key are read as one document.
    """
    spark = docs.sparkSession

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows, places, hashes = [], [], []
                for i, t in enumerate(part.column(1).to_pylist()):
                    words = word_hashes(t)
                    found = [run_hashes(words, k) for k in (PHRASE_WORDS, NOTICE_WORDS)]
                    places += [np.arange(len(f)) for f in found] + [[len(words)]]
                    hashes += [*found, [_COUNT]]
                    rows.append(np.full(sum(map(len, found)) + 1, i))
                keys = part.column(0).take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(np.concatenate(places).astype(np.int64)), pa.array(np.concatenate(hashes).astype(
                        np.int64))], [key, "word", "run"])

    kind = docs.schema[key].dataType.simpleString()
    runs = docs.select(key, F.coalesce(text, F.lit("")).alias("_text")).mapInArrow(
        run, f"`{key}` {kind}, word long, run long")
    # A few hundred rows, fixed by the templates above.
    templates = spark.createDataFrame(
        _templates(phrases, notices), "run long, template int, label string, base boolean, place int, runs int")
    # Votes are kept as bits of the template place, so that repeated rows add nothing.
    votes = runs.join(F.broadcast(templates), "run").groupBy(
        key, "template", "label", "base", "runs", (F.col("word") - F.col("place")).alias("start"),
        F.floor(F.col("place") / 60).alias("part")).agg(
        F.bit_or(F.expr("shiftleft(1L, place % 60)")).alias("seen"), F.min("word").alias("first"),
        F.max("word").alias("last"))
    diagonals = votes.groupBy(key, "template", "label", "base", "runs", "start").agg(
        F.sum(F.bit_count("seen")).alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    whole = F.col("base") | (F.col("template") < 0)
    exact = diagonals.filter(whole & (F.col("votes") == F.col("runs")))
    # Neighbouring diagonals of one template are one copy with words put in or left out.
    along = Window.partitionBy(key, "template").orderBy("first", "start")
    apart = (F.abs(F.col("start") - F.lag("start").over(along)) > slack) | (
        F.col("first") - F.lag("last").over(along) > NOTICE_WORDS + slack)
    merged = diagonals.filter(~whole).withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "copy", F.sum("new").over(along)).groupBy(key, "template", "label", "base", "runs", "copy").agg(
        F.min("start").alias("start"), F.least(F.sum("votes"), F.max("runs")).alias("votes"),
        F.min("first").alias("first"), (F.max("last") + NOTICE_WORDS - 1).alias("last"))
    accepted = merged.filter((F.col("votes") >= least * F.col("runs")) & (
        F.col("votes") >= least * (F.col("last") - F.col("first") + 2 - NOTICE_WORDS)))
    columns = [key, "template", "label", "base", "runs", "votes", "first", "last"]
    found = exact.withColumn("last", F.when(F.col("template") < 0, F.col("last")).otherwise(
        F.col("last") + PHRASE_WORDS - 1)).select(*columns).unionByName(accepted.select(*columns))
    base, span = F.col("base"), F.col("template") >= 0
    return found.groupBy(key).agg(
        F.max(F.when(~span, F.col("first"))).alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"),
        _joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        _joined(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max(F.when(span, F.col("votes") / F.col("runs"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(span, F.struct("first", "last", "label")))).alias("spans"))
