"""Licence notices in texts, found by MinHash bands over overlapping windows and verified exactly.

A template is looked for in windows of two to four times its length, half
overlapping, so one of them holds any whole occurrence.  The window size gives
the least Jaccard similarity that a match has to its template, and there are as
many bands of one MinHash value each as it takes to miss at most one match in
10,000.
Everything is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrant.llm.columns import let, word_runs
from hydrant.sources.tables import read_table

#: Words in a shingle, the chance that the bands miss a match, and the share of a template's shingles that a match has at least.
SHINGLE, MISSED, CONTAINED = 3, 1e-4, 0.8

#: Notices as they are commonly written: name and wording.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), "[^a-z0-9]+"), lambda w: w != "")


def _bands(shingles: Column, bands: int) -> Column:
    """The least hash of the shingles in each band, with the band's number hashed in."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.xxhash64(band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))))


def _window(words: Column) -> Column:
    """Shingles in the window for a template of so many words: a power of two, at least twice its length."""
    return F.pow(F.lit(2), F.ceil(F.log2(2 * F.size(words)))).cast("int")


def find_licenses(docs: DataFrame, templates: DataFrame, contained: float = CONTAINED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document and licence found: ``doc_id, license, contained, first_word``.

    ``templates`` has the columns ``license`` and ``wording``; it is a list
    that people keep, small enough for every task.  Wordings of fewer than
    three words, or null, are left out.  ``contained`` is the largest share of
    a template's shingles in a window, ``first_word`` where the first window
    with a match starts.  Documents without a match, null and empty texts have
    no rows; rows with the same id count as one document.
    """
    known = templates.select("license", _words(F.col("wording")).alias("words")).where(F.size("words") >= SHINGLE)
    known = known.select("license", F.array_distinct(word_runs(F.col("words"), SHINGLE)).alias("wanted"), _window(F.col("words")).alias("window"))

    # A match has at least so many of a template's shingles, so it has one of any part that is larger than the rest.
    # The small number keeps a product such as 0.8 * 15 from being rounded up past a whole one.
    held = F.ceil(contained * F.size("wanted") - 1e-9).cast("int")
    part = F.slice("wanted", F.lit(1), F.size("wanted") - held + 1)
    alike = F.greatest(held, F.lit(1)) / (F.col("window") + F.size("wanted") - held)
    sizes = known.groupBy("window").agg(F.array_distinct(F.flatten(F.collect_list(part))).alias("marks"), F.min(alike).alias("alike")).collect()
    marks = {r.window: r.marks for r in sizes}
    bands = max((math.ceil(math.log(MISSED) / math.log1p(-r.alike)) for r in sizes), default=1)

    def windows(runs: Column) -> Column:
        def of_size(size: int) -> Column:
            starts = F.sequence(F.lit(0), F.greatest(F.size(runs) - 1, F.lit(0)), F.lit(size // 2))
            cut = F.transform(starts, lambda at: F.struct(F.lit(size).alias("window"), at.alias("at"), F.slice(runs, at + 1, F.lit(size)).alias("runs")))
            return F.filter(cut, lambda w: F.arrays_overlap(w["runs"], F.lit(marks[size])))

        return F.concat(*map(of_size, sorted(marks))) if marks else F.array().cast("array<struct<window:int,at:int,runs:array<bigint>>>")

    source = docs.select(F.col(id_col).alias("doc_id"), F.explode(let(word_runs(_words(F.col(text_col)), SHINGLE), windows)).alias("w"))
    banded = source.select("doc_id", "w.*", F.explode(let(F.col("w.runs"), lambda runs: _bands(runs, bands))).alias("band"))
    wanted = known.select("license", "wanted", "window", F.explode(_bands(F.col("wanted"), bands)).alias("band"))
    met = banded.join(F.broadcast(wanted), ["window", "band"])
    share = F.size(F.array_intersect("wanted", "runs")) / F.size("wanted")
    found = met.select("doc_id", "license", "at", share.alias("share")).where(F.col("share") >= contained)
    return found.groupBy("doc_id", "license").agg(F.max("share").alias("contained"), F.min("at").alias("first_word"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents table."""
    return find_licenses(read_table(spark, folder, "documents"), spark.createDataFrame(TEMPLATES, "license string, wording string"))
