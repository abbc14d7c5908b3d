"""Find licence statements by the word pairs they share with known templates.

A statement may be wrapped over lines, stand inside a longer paragraph or fill the
document. Documents that hold enough of a template's telling word pairs are searched
for the stretches that hold most of its pairs, and the Dice coefficient of the word
pairs decides on each stretch. A coefficient of t needs t / (2 - t) of the template's
pairs, which rules out nearly all documents and templates by counting alone.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grandlivre.llm.tables import ready, text_of, written

#: A template's length is told in so many steps when its place in a document is sought.
STEPS = 32

#: Usual notices of common licences, and the full text of short ones, by SPDX identifier. Longer texts are in ``licence_texts``.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published
by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published
by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def words(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits; accented letters part words."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def pair(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def pairs(found: Column, name: Callable[[Column, Column], Column] = pair) -> Column:
    """The pairs of neighbouring words, in order."""
    return F.zip_with(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, 2, F.size(found)), name)


def once(value: Column) -> Column:
    """The value as a row of its own, so that Spark doesn't work it out again for each use."""
    return F.explode(F.array(value))


def known_templates(spark: SparkSession) -> DataFrame:
    """Each template's licence, number of word pairs (``span``), distinct pairs (``theirs``) and the half of them with the longest words."""
    full = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("grandlivre.llm").joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    rows = [(n, licence, text) for n, (licence, text) in enumerate(TEMPLATES + sorted(full))]
    split = spark.createDataFrame(rows, "template int, licence string, text string").select("template", "licence", once(words(F.col("text"))).alias("w"))
    by_length = pairs(F.col("w"), lambda a, b: F.struct((-F.length(a) - F.length(b)).alias("order"), pair(a, b).alias("pair")))
    sized = split.select("template", "licence", (F.size("w") - 1).alias("span"), F.array_sort(F.array_distinct(by_length)).alias("sorted"))
    theirs = F.col("sorted.pair")
    return sized.select("template", "licence", "span", theirs.alias("theirs"), F.slice(theirs, 1, F.ceil(F.size("sorted") / 2).cast("int")).alias("telling"))


def licence_statements(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Passages that state a licence.

    Returns one row per line on which a statement begins: doc_id, line (from 1),
    licence and dice, the best template's coefficient; of equal ones, the first
    identifier in the alphabet. ``threshold`` is the least coefficient, above 2/3.
    Needs ``doc_id`` and ``text``; other columns are ignored. Null texts and those
    of fewer than two words state nothing, rows that repeat a doc_id are reported
    once, and an empty table gives no rows.
    """
    if not 2 / 3 < threshold <= 1:
        raise ValueError("threshold must be above 2/3 and at most 1")
    spark = docs.sparkSession
    ready(spark)
    templates = written(known_templates(spark), "licence-templates")
    # A statement lacks fewer than half of its template's pairs, so it has some of any half.
    lacking = 1 - threshold / (2 - threshold)
    least = F.greatest(F.size("telling") - F.floor(F.size("theirs") * lacking), F.lit(1))
    telling = templates.select("template", least.alias("least"), F.explode("telling").alias("pair"))

    texts = docs.select("doc_id", text_of(docs).alias("text"))
    split = texts.select("doc_id", once(words(F.col("text"))).alias("w"))
    hits = split.select("doc_id", F.explode(pairs(F.col("w"))).alias("pair")).join(F.broadcast(telling), "pair")
    likely = hits.groupBy("doc_id", "template").agg(F.count(F.lit(1)).alias("n"), F.first("least").alias("least")).where("n >= least")
    likely = written(likely.select(F.col("doc_id").alias("id")).distinct(), "licence-candidates")

    key = F.md5(F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "text"))
    chosen = texts.join(likely, texts["doc_id"].eqNullSafe(likely["id"]), "left_semi").withColumn("key", key).dropDuplicates(["key"])
    # Line breaks part words, so the words of a document are those of its lines.
    lines = chosen.select("key", "doc_id", once(F.transform(F.split("text", "\n"), words)).alias("lines"))
    chosen = written(lines.select("key", "doc_id", F.transform("lines", F.size).alias("sizes"), pairs(F.flatten("lines")).alias("ours")), "licence-texts")

    known = templates.select("template", "span", F.size("theirs").alias("m"), F.explode("theirs").alias("pair"))
    placed = chosen.select("key", F.posexplode("ours").alias("at", "pair")).join(F.broadcast(known), "pair")
    step = F.floor(F.col("at") * F.lit(STEPS).cast("long") / F.col("span"))
    counted = placed.groupBy("key", "template", "m", step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("start"), F.max("at").alias("end"))
    along = Window.partitionBy("key", "template").orderBy("step")
    ahead, around = along.rangeBetween(0, STEPS - 1), along.rangeBetween(-STEPS // 2, STEPS // 2)
    stretches = counted.select("key", "template", "m", "step", "start", F.sum("n").over(ahead).alias("n"), F.max("end").over(ahead).alias("end"))
    rank = F.struct("n", -F.col("step"))
    best = stretches.withColumn("top", F.max(rank).over(around)).where((F.col("top") == rank) & (2 * F.col("n") >= F.col("m"))).select("key", "template", "start", "end")

    passage = F.array_distinct(F.slice("ours", F.col("start") + 1, F.col("end") - F.col("start") + 1))
    compared = chosen.join(best, "key").select("doc_id", "template", "start", "sizes", once(passage).alias("passage")).join(F.broadcast(templates), "template")
    dice = 2 * F.size(F.array_intersect("passage", "theirs")) / (F.size("passage") + F.size("theirs"))
    walk = lambda s, n: F.when(s["left"] < 0, s).otherwise(F.struct((s["line"] + 1).alias("line"), (s["left"] - n).alias("left")))
    line = F.aggregate("sizes", F.struct(F.lit(0).alias("line"), F.col("start").alias("left")), walk)["line"]
    found = compared.select("doc_id", line.alias("line"), "licence", dice.alias("dice")).where(F.col("dice") >= threshold)
    first = F.min(F.struct((-F.col("dice")).alias("d"), "licence")).alias("best")
    return found.groupBy("doc_id", "line").agg(first).select("doc_id", "line", "best.licence", (-F.col("best.d")).alias("dice"))
