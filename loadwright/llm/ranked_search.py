"""Ranked lexical search over whole texts by buckets of vector lengths.

A document is a vector with an impact for each term that some item asks for, and
an item a vector of how often it holds each term; the score is their product.
Vectors are searched from the longest to the shortest, in buckets.  By the
Cauchy-Schwarz inequality no document of a bucket can enter the best of an item
whose length times the bucket's longest vector is below the last of them, so
short vectors are soon left out.  Inside a bucket, the highest impact of each
term bounds what an item's lesser terms can add, and only documents whose other
terms reach the rest are scored in full, in whole numbers.

Items are taken in blocks of bounded size; each block reads the texts once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.storage import Workspace
from loadwright.llm.words import Slice, blocks, slices

ITEM_BYTES = 4 << 20
BUCKET_ROWS = 2_000
#: Shares of the vectors that are longer than each bucket's end, but for the last.
BUCKET_ENDS = (0.01, 0.1, 0.5)

_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_VECTORS = "id long, n long, terms array<int>, counts array<int>"
_FOUND = "item int, id long, score long"


def _terms(part: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text and the hash of each term, block by block."""
    for block in blocks(part, _APART):
        words = block.words(fold_case=True, apart=_APART)
        yield words.text, words.hashes


def _count_terms(wanted: np.ndarray):
    """Per text, the number of its terms and how often each of the ``wanted`` ones occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                n, held = np.zeros(part.count, np.int64), []
                for text, hashes in _terms(part):
                    n += np.bincount(text, minlength=part.count)
                    at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                    known = wanted[at] == hashes
                    held.append(text[known] * len(wanted) + at[known])
                both, counts = np.unique(np.concatenate(held), return_counts=True)
                offsets = pa.array(np.searchsorted(both, np.arange(part.count + 1) * len(wanted)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (both % len(wanted), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.count), pa.array(n), *lists], names=["id", "n", "terms", "counts"])

    return run


@dataclass
class Items:
    """The vectors of a block of items: which terms each holds, how often, and the score of its last place so far."""

    terms: list[np.ndarray]
    counts: list[np.ndarray]
    last: np.ndarray


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))


def _impacts(weights: np.ndarray, texts: int, total: int):
    """Turn counts into impacts and add the length of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, bounds = _lists(batch.column(2))
            tf = batch.column(3).flatten().to_numpy().astype(np.int64)
            m = 75 + 25 * batch.column(1).to_numpy() * texts // max(total, 1)
            impact = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(m, np.diff(bounds))))
            squares = np.append(0, np.cumsum(impact.astype(np.float64) ** 2))
            length = np.sqrt(np.maximum(squares[bounds[1:]] - squares[bounds[:-1]], 0)) * (1 + 1e-6)
            impacts = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(impact))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(terms))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(length), lists, impacts], names=["id", "length", "terms", "impacts"])

    return run


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _search(items: Items, vocabulary: int, count: int):
    """The best documents of a task for each item, out of vectors whose lengths fall within each of its buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = items.last.copy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.terms]
        sizes = np.array([math.sqrt(float((c.astype(np.float64) ** 2).sum())) for c in items.counts])
        for batch in batches:
            order = np.argsort(-batch.column(1).to_numpy(), kind="stable")
            for begin in range(0, len(order), BUCKET_ROWS):
                bucket = batch.take(pa.array(order[begin : begin + BUCKET_ROWS]))
                ids, longest = bucket.column(0).to_numpy(), bucket.column(1)[0].as_py()
                terms, bounds = _lists(bucket.column(2))
                impacts = bucket.column(3).flatten().to_numpy()
                by_term = np.argsort(terms, kind="stable")
                starts = np.searchsorted(terms[by_term], np.arange(vocabulary + 1))
                rows = np.repeat(np.arange(len(ids)), np.diff(bounds))[by_term]
                sorted_impacts = impacts[by_term]
                highest = np.zeros(vocabulary, np.int64)
                np.maximum.at(highest, terms, impacts)
                for item in np.flatnonzero(sizes * longest >= last):
                    own, times = items.terms[item], items.counts[item]
                    bound = highest[own] * times
                    falling = np.argsort(-bound, kind="stable")
                    rest = bound.sum() - np.cumsum(bound[falling])
                    # Terms after these cannot lift a document to the last place by themselves.
                    needed = int(np.searchsorted(-rest, -last[item], side="right")) + 1
                    partly = np.zeros(len(ids), np.int64)
                    for at in falling[:needed]:
                        here = slice(starts[own[at]], starts[own[at] + 1])
                        partly[rows[here]] += times[at] * sorted_impacts[here]
                    left = np.flatnonzero((partly > 0) & (partly + (rest[needed - 1] if needed <= len(rest) else 0) >= last[item]))
                    if not len(left):
                        continue
                    weights = np.zeros(vocabulary, np.int64)
                    weights[own] = times
                    lengths = bounds[left + 1] - bounds[left]
                    ends = np.cumsum(lengths)
                    entries = np.arange(ends[-1]) + np.repeat(bounds[left] - ends + lengths, lengths)
                    sums = np.append(0, np.cumsum(impacts[entries] * weights[terms[entries]]))
                    score = sums[ends] - sums[ends - lengths]
                    all_ids, all_scores = np.append(found[item][0], ids[left]), np.append(found[item][1], score)
                    best = _best(all_ids, all_scores, count)
                    found[item] = all_ids[best], all_scores[best]
                    if len(best) == count:
                        last[item] = max(last[item], all_scores[best[-1]])
        number = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array(number), *(pa.array(np.concatenate(x)) for x in zip(*found, strict=True))], names=["item", "id", "score"])

    return run


def _item_vectors(texts: list[str]) -> tuple[np.ndarray, Items]:
    """The hashes of all terms of some items, sorted, and the items' vectors over them."""
    held = [[] for _ in texts]
    for part in slices(pa.array(texts, pa.string())):
        for text, hashes in _terms(part):
            for i in np.unique(text):
                held[part.first + i].append(hashes[text == i])
    held = [np.concatenate(x) if x else np.zeros(0, np.uint64) for x in held]
    wanted = np.unique(np.concatenate(held))
    vectors = [np.unique(np.searchsorted(wanted, x), return_counts=True) for x in held]
    return wanted, Items([t for t, _ in vectors], [c for _, c in vectors], np.ones(len(texts), np.int64))


def _search_block(docs: DataFrame, texts: list[str], count: int, space: Workspace) -> DataFrame:
    """``(item, id, score)``: the best documents for each of ``texts``, by its place in that list."""
    wanted, items = _item_vectors(texts)
    if not len(wanted):
        return docs.sparkSession.createDataFrame([], _FOUND)
    counted = space.keep(docs.mapInArrow(_count_terms(wanted), _VECTORS))
    texts_with_terms, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    df = np.array([holding.get(i, 0) for i in range(len(wanted))], np.float64)
    weights = np.floor(1000 * np.log((2.0 * texts_with_terms + 2) / (2 * df + 1))).astype(np.int64)
    vectors = counted.where("size(terms) > 0").mapInArrow(_impacts(weights, texts_with_terms, total), "id long, length double, terms array<int>, impacts array<long>")
    # Sorted, so that a bucket reads only its part of each file.
    vectors = space.keep(vectors.sortWithinPartitions(F.desc("length")))
    space.drop(counted)
    ends = vectors.agg(F.percentile_approx("length", [1 - x for x in BUCKET_ENDS], 10_000)).first()[0] or []
    above, found = float("inf"), None
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    sizes = np.array([math.sqrt(float((c.astype(np.float64) ** 2).sum())) for c in items.counts])
    for end in [*ends, 0.0]:
        if not (sizes * above >= items.last).any():
            break
        bucket = vectors.where((F.col("length") >= end) & (F.col("length") < above))
        new = bucket.mapInArrow(_search(items, len(wanted), count), _FOUND)
        new = new if found is None else new.union(found)
        found = space.keep(new.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= count).drop("place"))
        for full in found.groupBy("item").agg(F.count("*").alias("n"), F.min("score").alias("last")).where(F.col("n") == count).collect():
            items.last[full.item] = full.last
        above = end
    return found


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 20, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(item, rank, id, score)``: the ``count`` documents with the highest scores above zero for each item.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Equal scores go to the smaller id.  Texts that are null have no
    terms, and rows without an id take no part.  Rows of one item are read as
    one text, those repeated in full once.  Repeated documents are ranked as often as they occur.
    """
    space = Workspace(docs.sparkSession, "ranked_search")
    own = items.where(F.col(item_column).isNotNull() & F.col(text_column).isNotNull())
    own = space.keep(own.groupBy(F.col(item_column).alias("item")).agg(F.array_join(F.sort_array(F.collect_set(text_column)), "\n").alias("text")))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // ITEM_BYTES) or 1
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    ranked = None
    for group in range(groups):
        block = own.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == group).orderBy("item").collect()
        if not block:
            continue
        found = _search_block(texts, [r.text for r in block], count, space)
        names = docs.sparkSession.createDataFrame([(i, r.item) for i, r in enumerate(block)], f"place int, item {own.schema['item'].dataType.simpleString()}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        named = found.select(F.col("item").alias("place"), "id", "score").join(names, "place").select("item", F.row_number().over(best).alias("rank"), "id", "score")
        ranked = named if ranked is None else ranked.union(named)
    if ranked is None:
        return docs.sparkSession.createDataFrame([], f"item {own.schema['item'].dataType.simpleString()}, rank int, id long, score long")
    return ranked
