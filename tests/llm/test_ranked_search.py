"""Ranked search against a plain version on small texts (all made up for the tests)."""

import math
import random
import re
from collections import Counter

import pytest
from loadwright.llm import ranked_search
from pyspark.sql import functions as F

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(fold)


def plainly_ranked(docs, items, count):
    held = [(i, terms(t)) for i, t in docs if i is not None]
    full = [x for _, x in held if x]
    n, total, df = len(full), sum(map(len, full)), Counter(t for x in full for t in set(x))
    found = []
    for item, text in items:
        scores = []
        for doc, words in held:
            tf, m = Counter(words), 75 + 25 * len(words) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in terms(text) if tf[t])
            if score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:count], 1)]
    return sorted(found)


def ranked(spark, docs, items, count=5):
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n", F.lit("x")).withColumn("score", F.lit(None).cast("int"))
    items = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0))
    return sorted(tuple(r) for r in ranked_search.rank_documents(docs, items, count).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_agrees_with_the_plain_version(spark, monkeypatch, seed):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 400)
    chance = random.Random(seed)
    words = [f"w{int(chance.paretovariate(0.7)) % 300}" for _ in range(4000)] + ["É", "日本", "x-Y", "É́A"]
    text = lambda most: " ".join(chance.choices(words, k=chance.randrange(most)))
    docs = [(i, text(120)) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, ", . ;"), (None, "w1 w2"), (1003, docs[3][1]), (1003, docs[3][1])]
    items = [(i, text(25)) for i in range(30)] + [(90, None), (91, "!"), (92, "nowhere"), (93, "w1 w1 W1 É")]
    assert ranked(spark, docs, items) == plainly_ranked(docs, items, 5)


def test_a_long_text_is_counted_whole(spark, monkeypatch):
    monkeypatch.setattr("loadwright.llm.words.SLICE_BYTES", 64)
    docs = [(1, "alpha beta " * 5000 + "rareWord"), (2, "beta"), (3, "gamma " + "y" * 3000)]
    items = [(1, "rareword beta"), (2, "y" * 3000)]
    assert ranked(spark, docs, items) == plainly_ranked(docs, items, 5)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == []
    assert ranked(spark, [(1, "a")], []) == []
