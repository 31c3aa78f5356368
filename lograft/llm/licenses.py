"""Licence notices in documents, found by word-bigram similarity.

Each line of a document, each document of several lines as a whole, and runs of
words as long as a template, wherever lines break, are normalised and compared
with licence templates by the Dice coefficient over sets of word bigrams.  The
templates are customary notices and full licence texts.

Two sets of sizes a and b reach at most ``2 * min(a, b) / (a + b)``, so templates
whose size rules out the wanted similarity are skipped before any bigram is
compared.  By the same bound a similar passage has a certain number of the
template's bigrams, so it has at least one of any larger rest: these are its
anchors.  Texts without an anchor are passed over, and an anchor's place in the
template tells where a run of words has to start.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import read_documents

# Licence identifiers (SPDX) and the wording of their customary notices.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                   "except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the "
                     "LICENSE file."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("proprietary", "All rights reserved."),
)


def license_templates() -> list[tuple[str, str]]:
    """The notices and the full texts in ``license_texts``, whose files are named by identifier."""
    texts = sorted((f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")),
                   key=lambda f: f.name)
    return [*NOTICES, *((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in texts)]


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " "), "")


def word_bigrams(words: Column) -> Column:
    """A 64-bit hash of each neighbouring word pair, in order; empty below two words."""
    most = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, most), F.slice(words, 2, most), lambda a, b: F.xxhash64(a, b))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _prepared(spark: SparkSession, templates: Sequence[tuple[str, str]], ratio: float) -> list[dict]:
    """Bigrams, anchors and the least number of common bigrams of each template."""
    words = spark.createDataFrame(list(templates), "license string, text string").select(
        "license", normalised_words(F.col("text")).alias("words"))
    prepared = []
    for r in words.select("license", "words", word_bigrams(F.col("words")).alias("run")).collect():
        if r.run:
            times = Counter(r.run)
            length = {h: len(a) + len(b) for h, a, b in zip(r.run, r.words, r.words[1:])}
            needed = math.ceil(len(times) * ratio - 1e-9)
            # Pairs of long words are rare in other texts; those that occur once tell their place.
            rarest = sorted(times, key=lambda h: (times[h], -length[h], h))
            prepared.append({"license": r.license, "run": r.run, "pairs": list(times), "needed": needed,
                             "anchors": rarest[:len(times) - needed + 1]})
    return prepared


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] | None = None,
                  min_dice: float = 0.8) -> DataFrame:
    """Licence notices and texts per document.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per match: doc_id,
    line_no (1-based, where the match starts; 0 for a match of the whole text),
    license, dice, notice (the matched line or text; for a run of words these
    words, normalised).  The most similar template wins, on a tie the first in
    alphabetical order.  Of runs of words that share their middle the most
    similar is reported, on a tie the longest, and none that is mostly a matching
    line or has the licence of the whole text.  NULL and empty texts, and lines under two words,
    match nothing; repeated rows are reported each.  ``templates`` is by default
    :func:`license_templates`; it travels inside the plan.
    """
    # Dice >= t allows sizes from t / (2 - t) to (2 - t) / t times the template's.
    ratio = min_dice / (2 - min_dice)
    prepared = _prepared(docs.sparkSession, license_templates() if templates is None else templates, ratio)
    if not prepared:
        raise ValueError("no template has two words or more")
    known = F.from_json(F.lit(json.dumps(prepared)), "array<struct<license:string,run:array<bigint>,"
                        "pairs:array<bigint>,needed:int,anchors:array<bigint>>>")
    anchors = ",".join(f"{h}L" for h in sorted({h for t in prepared for h in t["anchors"]}))

    def minus_dice(pairs: Column, t: Column) -> Column:
        return -2.0 * F.size(F.array_intersect(pairs, t.pairs)) / (F.size(pairs) + F.size(t.pairs))

    def best(pairs: Column) -> Column:
        """(minus_dice, license) of the most similar template; NULL if none has a fitting size."""
        fitting = F.filter(known, lambda t: F.least(F.size(pairs), F.size(t.pairs))
                           >= ratio * F.greatest(F.size(pairs), F.size(t.pairs)))
        return F.array_min(F.transform(fitting, lambda t: F.struct(
            minus_dice(pairs, t).alias("minus_dice"), t.license.alias("license"))))

    def runs_like(t: Column) -> Column:
        """Runs of words as long as the template, placed by its anchors."""
        placed = F.filter(F.transform("run", lambda h, i: F.struct(h.alias("h"), i.alias("i"))),
                          lambda x: F.array_contains(t.anchors, x.h))
        starts = F.array_distinct(F.transform(placed, lambda x: F.greatest(
            x.i - F.array_position(t.run, x.h).cast("int") + 1, F.lit(0))))
        return F.transform(starts, lambda s: F.struct(
            _with(F.array_distinct(F.slice("run", s + 1, F.size(t.run))),
                  lambda own: minus_dice(own, t)).alias("minus_dice"),
            (-F.size(t.run)).alias("minus_size"), t.license.alias("license"), s.alias("start"),
            F.least(s + F.size(t.run) + 1, F.size("words")).alias("end")))

    def pinned(frame: DataFrame, **columns: Column) -> DataFrame:
        """explode() pins what it yields: Spark would otherwise compute it anew at every use."""
        value = F.struct(*[c.alias(name) for name, c in columns.items()])
        return frame.select("*", F.explode(F.array(value)).alias("_new")).select("*", "_new.*").drop("_new")

    found = (docs.where(F.col("text").isNotNull())
             .select("doc_id", "text", word_bigrams(normalised_words(F.col("text"))).alias("run"))
             .where(F.expr(f"exists(run, h -> h IN ({anchors}))")).select("doc_id", "text"))
    found = pinned(found, lines=F.split("text", r"\r\n|\n|\r"))
    found = pinned(found, by_line=F.transform("lines", normalised_words))
    found = pinned(found, words=F.flatten("by_line"), run=word_bigrams(F.flatten("by_line")),
                   line_of=F.flatten(F.transform("by_line", lambda w, i: F.array_repeat(i + 1, F.size(w)))))
    found = pinned(found, pairs=F.array_distinct("run"))
    alike = F.filter(known, lambda t: (F.size("pairs") >= t.needed)
                     & (F.size(F.array_intersect(F.col("pairs"), t.pairs)) >= t.needed))
    found = pinned(
        found,
        in_lines=F.filter(F.transform("by_line", lambda w, i: F.struct(
            (i + 1).alias("line_no"), _with(F.array_distinct(word_bigrams(w)), best).alias("best"))),
            lambda x: x.best.minus_dice <= -min_dice),
        whole=F.when(F.size("lines") > 1, best(F.col("pairs"))),
        runs=F.filter(F.flatten(F.transform(alike, runs_like)), lambda x: x.minus_dice <= -min_dice))

    def reported(x: Column) -> Column:
        middle = F.floor((x.start + x.end) / 2).cast("int")
        line, size = F.get("line_of", middle), x.end - x.start
        return ~(F.exists("runs", lambda y: (y < x) & (y.start <= middle) & (middle < y.end))
                 | (F.exists("in_lines", lambda y: y.line_no == line) & (2 * F.size(F.get("by_line", line - 1)) > size))
                 | F.coalesce((F.col("whole.minus_dice") <= -min_dice) & (F.col("whole.license") == x.license),
                              F.lit(False)))

    def match(line_no: Column, best: Column, notice: Column) -> Column:
        return F.struct(line_no.cast("int").alias("line_no"), best.license.alias("license"),
                        (-best.minus_dice).alias("dice"), notice.alias("notice"))

    whole = F.filter(F.array(match(F.lit(0), F.col("whole"), F.col("text"))), lambda x: x.dice >= min_dice)
    lines = F.transform("in_lines", lambda x: match(x.line_no, x.best, F.get("lines", x.line_no - 1)))
    runs = F.transform(F.filter("runs", reported), lambda x: match(
        F.get("line_of", x.start), x, F.array_join(F.slice("words", x.start + 1, x.end - x.start), " ")))
    return found.select("doc_id", F.explode(F.concat(whole, lines, runs)).alias("m")).select("doc_id", "m.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the whole texts of ``documents``."""
    return scan_licenses(read_documents(spark, data_dir))
