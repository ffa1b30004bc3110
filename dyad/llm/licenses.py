"""License texts in documents, found by diagonal voting.

Every three-word window of a document is joined by hash with the positions it
has in license templates.  Windows that lie as far into the document as into
the template share a diagonal and vote for it.  Neighbouring diagonals, which
inserted or missing words cause, are merged, and a span counts when its
windows cover enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyad.llm.text import LOWER_ALPHANUMERIC, hash_words, split_words, text_slices, window_hashes

WORDS = 3
MIN_COVERAGE = 0.7
# Most words that may be inserted or missing between neighbouring diagonals.
MAX_SHIFT = 3

# Phrases that name a license; every word must be there.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Passages of the licenses and their usual notices, which may be found with gaps.
# The warranty disclaimer of the MIT license is left out: the Unlicense has the same one.
PASSAGES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis, without warranties or conditions of any kind"),
    ("bsd", "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("gpl", "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("mpl-2", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("isc", "The software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"),
    ("cc0", "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
]


def _windows(text: str) -> list[int]:
    words, _ = split_words(pa.array([text]), LOWER_ALPHANUMERIC)
    return window_hashes(hash_words(words), WORDS).view(np.int64).tolist()


def template_positions(spark: SparkSession) -> DataFrame:
    """``(gram, template_place, template, label, exact, windows)``: a few
    hundred rows, fixed by the lists above."""
    templates = [(label, True, text) for label, text in PHRASES.items()]
    templates += [(label, False, text) for label, text in PASSAGES]
    rows = []
    for number, (label, exact, text) in enumerate(templates):
        grams = _windows(text)
        rows += [(gram, place, number, label, exact, len(grams)) for place, gram in enumerate(grams)]
    schema = "gram long, template_place long, template int, label string, exact boolean, windows int"
    return spark.createDataFrame(rows, schema)


def _document_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches, max_bytes=2 << 20):
        words, offsets = split_words(texts, LOWER_ALPHANUMERIC)
        document = np.repeat(np.arange(len(texts)), np.diff(offsets))
        grams = window_hashes(hash_words(words), WORDS)
        inside = np.flatnonzero(document[: len(grams)] == document[len(document) - len(grams) :])
        places = inside - offsets[document[inside]]
        ids = rows.column("doc_id").take(pa.array(document[inside]))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(places, pa.int64()), pa.array(grams[inside].view(np.int64))], ["doc_id", "place", "gram"]
        )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        _, offsets = split_words(texts, LOWER_ALPHANUMERIC)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(offsets), pa.int64())], ["doc_id", "n_words"])


def license_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, label, exact, first_place, last_place, coverage)``: verified
    spans of words.  A phrase (``exact``) gives a row for every place; a
    passage gives one per run of neighbouring diagonals.  Of passages found from
    the same word on, the best covered stays.  Rows that share an id are read as
    one document."""
    windows = docs.select("doc_id", "text").mapInArrow(_document_windows, "doc_id long, place long, gram long")
    template = ["doc_id", "template", "label", "exact", "windows"]
    votes = (
        windows.join(F.broadcast(template_positions(docs.sparkSession)), "gram")
        .groupBy(*template, (F.col("place") - F.col("template_place")).alias("diagonal"))
        .agg(F.count_distinct("template_place").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"))
    )
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(2**31)).over(in_order) > MAX_SHIFT)
    runs = votes.withColumn("run", F.sum(apart.cast("int")).over(in_order))
    spans = runs.groupBy(*template, "run").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first_place"), (F.max("last") + WORDS - 1).alias("last_place")
    )
    # Votes are held against the longer of template and span, so scattered windows do not add up.
    longest = F.greatest(F.col("windows"), (F.col("last_place") - F.col("first_place") - WORDS + 2) / 2)
    spans = spans.withColumn("coverage", F.least(F.lit(1.0), F.col("votes") / longest))
    verified = F.when(F.col("exact"), F.col("votes") == F.col("windows")).otherwise(F.col("coverage") >= MIN_COVERAGE)
    # Notices of related licenses begin alike; the one that fits best counts.
    best = F.max("coverage").over(Window.partitionBy("doc_id", "exact", "first_place"))
    spans = spans.where(verified).withColumn("best", best).where(F.col("exact") | (F.col("coverage") == F.col("best")))
    return spans.select("doc_id", "label", "exact", "first_place", "last_place", "coverage")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its words, the places of license phrases,
    and the labels of phrases alone and of all spans.  ``score`` is the best
    coverage, 0 without any span.  A null text has no words."""
    phrase = F.col("exact")
    labels = lambda found: F.array_join(F.array_sort(F.collect_set(found)), ",")
    found = license_spans(docs).groupBy("doc_id").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_place"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_place"))).alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    counts = docs.select("doc_id", "text").mapInArrow(_word_counts, "doc_id long, n_words long")
    return (
        counts.join(found, "doc_id", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    )
