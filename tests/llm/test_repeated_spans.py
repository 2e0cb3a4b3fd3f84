"""Removal of repeated passages against a plain version, on small texts (all made up for the tests)."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from loadwright.llm import repeated_spans
from loadwright.llm.words import SLICE_BYTES, Slice, slices
from pyspark.sql import functions as F


def plainly_removed(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    result = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        runs = sum(c and not b for b, c in zip([0, *covered], covered, strict=False))
        kept = bytes(x for x, c in zip(d, covered, strict=True) if not c)
        result.append((len(d), sum(covered), runs, hashlib.sha256(kept).hexdigest(), kept))
    return result


def removed(spark, texts, length, window):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).withColumn("key", F.lit(1)).withColumn("n_bytes", F.lit("x"))
    got = repeated_spans.remove_repeats(df, ["doc_id", "key"], length=length, window=window, with_kept=True)
    rows = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in got.collect()}
    return [rows[i] for i in range(len(texts))]


def made_up_texts(chance, count):
    letters = lambda n: "".join(chance.choices("abcdeé ", k=n))
    passages = [letters(n) for n in (30, 39, 40, 41, 60, 200)]
    texts = []
    for _ in range(count):
        pieces = [letters(chance.randrange(60))]
        for _ in range(chance.randrange(5)):
            passage = chance.choice(passages)
            begin = chance.randrange(8)
            pieces += [passage[begin : len(passage) - chance.randrange(8)], letters(chance.randrange(40))]
        texts.append("".join(pieces))
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_agrees_with_the_plain_version(spark, seed):
    texts = made_up_texts(random.Random(seed), 150)
    texts += [None, "", "short", texts[0], texts[0], "z" * 39, "y" * 40, "x" * 41, "x" * 300, "ab" * 70, "q" + "ab" * 50 + "r", " " * 90 + "end"]
    assert removed(spark, texts, 40, 12) == plainly_removed(texts, 40)


def test_runs_longer_than_the_rounds_of_the_merge(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "ROUNDS", 2)
    texts = [*made_up_texts(random.Random(5), 40), "s" + "-" * 30 + "one", "t" + "-" * 30 + "one", "-" * 45 + "one"]
    assert removed(spark, texts, 30, 6) == plainly_removed(texts, 30)


def test_texts_that_repeat_nothing_and_empty_tables(spark):
    assert removed(spark, ["a" * 5, None], 40, 12) == plainly_removed(["a" * 5, None], 40)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_spans.remove_repeats(empty, ["doc_id"]).collect() == []


def test_a_long_text_has_the_cuts_of_its_parts():
    data = np.random.default_rng(4).integers(97, 101, 1_300_000).astype(np.uint8)
    part = Slice(0, data, np.array([0, len(data)]))
    in_blocks = repeated_spans.find_cuts(part, 400, 128, block=200_000)
    other = repeated_spans.find_cuts(part, 400, 128, block=333_333)
    assert all((a == b).all() for a, b in zip(vars(in_blocks).values(), vars(other).values(), strict=True))
    assert (in_blocks.first[1:] == in_blocks.last[:-1] + 1)[:-10].all()


def test_texts_that_fill_a_slice_to_the_last_byte_keep_their_own_cuts():
    letters = np.random.default_rng(6).integers(97, 123, SLICE_BYTES).astype(np.uint8).tobytes().decode()
    texts = [letters[:300_000], letters[300_000:300_500], letters[300_500:]]
    (part,) = slices(pa.array(texts))
    together = repeated_spans.find_cuts(part, 400, 128)
    for place, text in enumerate(texts):
        (alone,) = slices(pa.array([text]))
        alone = repeated_spans.find_cuts(alone, 400, 128)
        own = together.text == place
        assert len(alone.cut) and all((getattr(together, x)[own] == getattr(alone, x)).all() for x in ("cut", "first", "last", "phrase", "core", "whole"))


def test_suffixes_are_sorted():
    chance = random.Random(8)
    sequences = [[chance.randrange(1, 4) for _ in range(chance.randrange(12))] for _ in range(50)]
    flat = np.array([x for s in sequences for x in [*s, 0]], np.uint64)
    ends = np.array([e for s in sequences for e in [*([False] * len(s)), True]])
    places = repeated_spans.suffix_places(flat, ends)
    suffixes = [(s[i:], n) for n, s in enumerate(sequences) for i in range(len(s) + 1)]
    assert [int(x) for x in np.argsort(places)] == sorted(range(len(suffixes)), key=lambda i: suffixes[i])
