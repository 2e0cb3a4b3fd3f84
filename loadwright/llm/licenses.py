"""Find licence statements in documents with a trained paragraph classifier, in DataFrame operations only.

A sparse logistic regression over word n-grams names the licence family of a
paragraph, or none.  It learns from notices of each family, from the same notices
denied, and from paragraphs of the corpus that share words with notices but are
far from each of them.  A family is believed only above a probability that
held-out paragraphs of that kind do not reach, and when the paragraph shares
enough n-grams with a notice of that family.

The classifier is fitted on the driver from a sample of bounded size; finding
and scoring paragraphs is left to Spark.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.storage import Workspace
from loadwright.llm.training import bounded_sample

TRAINING_DOCUMENTS = 500
TRAINING_PARAGRAPHS = 2_000
VOCABULARY = 8_000
MIN_TEMPLATE_SHARE = 0.5
LINE_GRAMS = 2
UNKNOWN = "none"

#: Notices by which licence texts and projects state the licence, by family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "apache-1.1": [
        "Licensed under the Apache License, Version 1.1.",
        "This software is released under the Apache Software License 1.1.",
        "SPDX-License-Identifier: Apache-1.1",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU GPL v2 or later.",
        "Released under GPLv3 terms.",
        "Released under GPLv2 terms.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "Licensed under the GNU LGPL v2.1 or later.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "Licensed under the GNU AGPL v3 or later.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the 3-clause BSD license.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright by the authors. All rights reserved.",
    ],
}

#: Sentences that share words with notices but state no licence.
NEAR_MISSES = [
    "Driving license office opens at nine.",
    "He lost his license to practise.",
    "The licence fee rises again.",
    "License plates are made of steel.",
    "Ask for permission first.",
    "The album was released under the name of the band.",
    "He was released under the terms of the new law.",
    "The report was distributed under the old title.",
    "All seats by the window are reserved.",
    "All rights of the child are human rights.",
]


def _cues() -> str:
    """A pattern for lower-case texts that every text with ``MIN_TEMPLATE_SHARE`` of some notice's n-grams matches.

    Of each notice it holds so many n-grams that those left are too few for
    that share.  Long words come first, for they are rare in other texts.
    """
    chosen: dict[str, None] = {}
    for notice in (x for texts in NOTICES.values() for x in texts):
        words = re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", notice.lower())
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        every = {*words, *pairs}
        left = {x for x in every if not chosen.keys() & {x, *x.split()}}
        for gram in [*sorted({w for w in words if len(w) > 5}, key=lambda w: (-len(w), w)), *sorted(set(pairs), key=lambda x: (-len(x), x)), *words]:
            if len(left) < MIN_TEMPLATE_SHARE * len(every):
                break
            if gram in left:
                chosen[gram] = None
                left = {x for x in left if gram not in (x, *x.split())}
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(r"[^\p{L}\p{N}]+".join(map(re.escape, x.split())) for x in chosen) + ")"


#: A paragraph without any of these is no licence statement; they keep the n-grams to few paragraphs.
CUES = _cues()


#: Reserved rights, at the end of a sentence or a line.
RESERVED = r"\brights\s+reserved\s*(?:[^\p{L}\p{N}\s]|\n|\z)"

#: So many words of a notice stand at most between its first line and its last when it is wrapped.
INNER_WORDS = max(len(x.split()) for texts in NOTICES.values() for x in texts) - 2

WORD = r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"


def grams(text: Column) -> Column:
    """The distinct words and word pairs of a text, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 1)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda x: x.isNotNull())))


@dataclass
class LicenseModel:
    """``weights``: a row per n-gram with its weight for each family; ``floor``: the least believable probability."""

    families: list[str]
    intercepts: list[float]
    weights: DataFrame
    floor: float


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, number, text) for family, texts in NOTICES.items() for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "family string, number int, notice string")


def _probabilities(rows: DataFrame, key: list[str], model: LicenseModel) -> DataFrame:
    """Add the likeliest licence ``family`` and its ``probability`` to each row of ``(key, grams)``."""
    one = rows.select(*key, F.explode_outer("grams").alias("gram"))
    known = one.join(F.broadcast(model.weights), "gram", "left")
    sums = known.groupBy(*key).agg(*(F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"w{i}") for i in range(len(model.families))))
    licences = len(model.families) - 1

    def best(logits: Column) -> Column:
        # The classes are elements of one array, so that more of them make no more code.
        top = F.array_max(logits)
        total = F.aggregate(logits, F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - top))
        named = F.zip_with(F.slice(logits, 1, licences), F.lit(model.families[:licences]), lambda x, f: F.struct((F.exp(x - top) / total).alias("probability"), f.alias("family")))
        return F.array_max(named)

    logits = F.array(*(F.col(f"w{i}") + F.lit(b) for i, b in enumerate(model.intercepts)))
    return sums.select(*key, F.get(F.transform(F.array(logits), best), F.lit(0)).alias("best")).select(*key, "best.*")


def _shares(notices: list) -> Column:
    """For each notice, its ``family`` and as ``best`` the ``share`` of its n-grams that the column ``grams`` has, and what one ``gram`` adds to it.

    Only the n-grams of any notice at all are compared with each, and the
    notices are data of one expression, so that more of them make no more code.
    """
    every = sorted({gram for notice in notices for gram in notice.grams})
    held = F.array(*(F.struct(F.lit(n.family).alias("family"), F.lit(n.grams).alias("grams")) for n in notices))

    def share(notice: Column, own: Column) -> Column:
        size = F.size(notice["grams"])
        best = F.struct((F.size(F.array_intersect(notice["grams"], own)) / size).alias("share"), (1 / size).alias("gram"))
        return F.struct(notice["family"].alias("family"), best.alias("best"))

    # Passed on as an element, the shared n-grams are computed once and not for each notice.
    return F.get(F.transform(F.array(F.array_intersect("grams", F.lit(every))), lambda own: F.transform(held, lambda notice: share(notice, own))), F.lit(0))


def denied(notice: str) -> str | None:
    """The opposite of a notice that says what something is licensed or released under."""
    told = re.sub(r"(?i)\b(licensed|released|governed)\b", r"not \1", notice, count=1)
    return None if told == notice else told


def fit_sparse(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, classes: int, penalty: float = 2e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression whose absolute weights are penalised: ``(weights, intercepts)``.

    Accelerated gradient steps, each followed by moving all weights towards zero.
    """
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    share = (weights / weights.sum()).astype(x.dtype)
    direction = np.ones(x.shape[1], x.dtype)
    for _ in range(20):
        direction = x.T @ (share * (x @ direction))
        size = np.linalg.norm(direction)
        direction /= size
    rate, wanted = 1.5 / size, np.eye(classes, dtype=x.dtype)[labels]
    now = ahead = np.zeros((x.shape[1], classes), x.dtype)
    pace = 1.0
    for _ in range(steps):
        logits = x @ ahead
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        new = ahead - rate * (x.T @ (share[:, None] * (chances - wanted)))
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - now)
        now, pace = new, next_pace
    return now[:-1], now[-1]


def train(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", size: int = TRAINING_DOCUMENTS) -> LicenseModel:
    """Fit the classifier, every class with equal weight, to the notices and to paragraphs of about ``size`` documents of the corpus.

    Notices are learned whole and without their first or last words, as they
    are often embedded.  Of the corpus, at most ``TRAINING_PARAGRAPHS`` lines
    are learned: those that have a cue but less than ``MIN_TEMPLATE_SHARE`` of
    any notice.  A quarter of them is held out and sets the floor.
    """
    spark = docs.sparkSession
    stated = []
    for family, texts in NOTICES.items():
        for words in (text.split(" ") for text in texts):
            stated += [(family, " ".join(x)) for x in (words, words[1:], words[:-1] or words, ["see", *words])]
        stated += [(UNKNOWN, text) for text in map(denied, texts) if text]
    stated += [(UNKNOWN, text) for text in NEAR_MISSES]
    known = spark.createDataFrame(stated, "family string, text string").select("family", grams(F.col("text")).alias("grams")).collect()
    notices = _notices(spark).select("family", grams(F.col("notice")).alias("grams")).collect()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = bounded_sample(texts, "id", size).select(F.explode(F.split("text", "\n")).alias("text")).distinct()
    lines = lines.where(F.lower("text").rlike(CUES)).orderBy(F.xxhash64("text")).limit(TRAINING_PARAGRAPHS)
    far = lines.select(grams(F.col("text")).alias("grams")).where(~F.exists(_shares(notices), lambda x: x["best"]["share"] >= MIN_TEMPLATE_SHARE))
    others = [r.grams for r in far.collect()]

    families = [*NOTICES, UNKNOWN]
    number = {f: i for i, f in enumerate(families)}
    held_out = others[::4]
    fitting = [(number[r.family], r.grams) for r in known] + [(number[UNKNOWN], x) for i, x in enumerate(others) if i % 4]
    counts = Counter(gram for _, own in fitting for gram in own)
    vocabulary = {gram: i for i, (gram, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:VOCABULARY]) if n > 1}

    def features(rows: list[list[str]]) -> np.ndarray:
        x = np.zeros((len(rows), len(vocabulary)), np.float32)
        for i, own in enumerate(rows):
            x[i, [vocabulary[gram] for gram in own if gram in vocabulary]] = 1
        return x

    labels = np.array([label for label, _ in fitting])
    matrix, intercepts = fit_sparse(features([own for _, own in fitting]), labels, 1 / np.bincount(labels, minlength=len(families))[labels], len(families))
    used = [(gram, *map(float, matrix[i])) for gram, i in vocabulary.items() if matrix[i].any()]
    weights = spark.createDataFrame(used, "gram string, " + ", ".join(f"w{i} double" for i in range(len(families))))
    logits = features(held_out) @ matrix + intercepts
    chances = np.exp(logits - logits.max(axis=1, keepdims=True))
    floor = float((chances / chances.sum(axis=1, keepdims=True))[:, :-1].max(initial=0.5))
    return LicenseModel(families, [float(x) for x in intercepts], weights, floor)


def _line_runs(texts: DataFrame) -> DataFrame:
    """Each line of ``(uid, row, text)``, and each run of lines over which a notice may be wrapped, as ``first``, ``last`` and ``statement``.

    A line without words ends a run, and so does a line behind more words than
    the longest notice has between its first line and its last.
    """
    words = lambda line: F.size(F.regexp_extract_all(line, F.lit(WORD), 1))
    parts = texts.select("uid", "row", F.transform(F.split("text", "\n"), lambda x: F.struct(x.alias("line"), words(F.lower(x)).alias("words"))).alias("parts"))
    ahead = F.transform("parts", lambda _, at: F.slice("parts", at + 1, INNER_WORDS + 2))
    ahead = parts.select("uid", "row", F.posexplode(ahead).alias("first", "ahead"))

    def widen(run: Column, part: Column) -> Column:
        goes_on = run["open"] & (part["words"] > 0) & (run["inner"] <= INNER_WORDS)
        inner = run["inner"] + F.when(run["lines"] > 0, part["words"]).otherwise(0)
        return F.struct((run["lines"] + goes_on.cast("int")).alias("lines"), inner.alias("inner"), goes_on.alias("open"))

    start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("inner"), F.lit(True).alias("open"))
    lengths = F.slice(F.lit(list(range(1, INNER_WORDS + 3))), F.lit(1), F.aggregate("ahead", start, widen)["lines"])
    runs = ahead.select("uid", "row", "first", "ahead", F.explode(lengths).alias("lines"))
    return runs.select("uid", "row", "first", (F.col("first") + F.col("lines") - 1).alias("last"), F.array_join(F.slice("ahead.line", 1, F.col("lines")), "\n").alias("statement"))


def _best_apart(found: DataFrame) -> DataFrame:
    """Of the runs of a document that share lines, only the best.

    That is the one with most of a notice, where each further line must add
    more than ``LINE_GRAMS`` n-grams of it; so a statement takes no line in that is not part of it.
    """
    rank = LINE_GRAMS * F.col("gram") * (F.col("last") - F.col("first")) - F.col("template_share")
    runs = F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "first", "last", "family", "probability", "template_share", "statement")))
    overlap = lambda a, b: (a["first"] <= b["last"]) & (b["first"] <= a["last"])
    add = lambda kept, run: F.when(F.exists(kept, lambda x: overlap(x, run)), kept).otherwise(F.concat(kept, F.array(run)))
    of_text = found.groupBy("uid").agg(F.first("row").alias("row"), runs.alias("runs"))
    return of_text.select("row", F.explode(F.aggregate("runs", F.slice("runs", 1, 0), add)).alias("run")).select("row", "run.*")


def find_licenses(docs: DataFrame, carry: list[str], text_column: str = "text", id_column: str = "doc_id", size: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The licence statements of whole documents, one row per paragraph that states one.

    A paragraph is a line, or several where a statement is wrapped.  ``row`` is
    the struct of the columns ``carry``; then come ``paragraph`` (the number of
    its first line in the text, from 0), ``family``, ``probability``,
    ``template_share`` (the share of the closest notice's n-grams that the
    paragraph has) and ``statement`` (the paragraph).  Texts that are null or
    empty state nothing.
    """
    space = Workspace(docs.sparkSession, "licenses")
    model = train(docs, text_column, id_column, size)
    cued = docs.where(F.lower(text_column).rlike(CUES)).select(F.monotonically_increasing_id().alias("uid"), F.struct(*carry).alias("row"), F.col(text_column).alias("text"))
    runs = _line_runs(cued).where(F.lower("statement").rlike(CUES)).withColumn("grams", grams(F.col("statement")))
    notices = _notices(docs.sparkSession).select("family", grams(F.col("notice")).alias("grams")).collect()
    shares = F.filter(_shares(notices), lambda x: x["best"]["share"] >= MIN_TEMPLATE_SHARE).alias("shares")
    # A notice that is one short phrase counts only where its sentence ends.
    ends = F.when(F.col("family") == "all-rights-reserved", F.lower("statement").rlike(RESERVED)).otherwise(F.lit(True))
    # With the key in the same step, Spark does not compute the n-grams anew for each notice in the filter.
    close = space.keep(runs.select("*", shares, F.monotonically_increasing_id().alias("key")).where(F.size("shares") > 0))
    named = _probabilities(close.select("key", "grams"), ["key"], model).where(F.col("probability") >= model.floor)
    share = F.array_max(F.transform(F.filter("shares", lambda x: x["family"] == F.col("family")), lambda x: x["best"]))
    found = close.join(named, "key").withColumn("best", share).where("best is not null").where(ends)
    found = found.select("*", F.col("best.share").alias("template_share"), "best.gram")
    return _best_apart(found).select("row", F.col("first").alias("paragraph"), "family", "probability", "template_share", "statement")
