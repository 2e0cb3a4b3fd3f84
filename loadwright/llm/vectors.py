"""Approximate nearest neighbours by an inverted multi-index.

The two halves of a vector are quantised apart, so ``CENTROIDS`` squared cells
need only twice ``CENTROIDS`` centroids.  A query visits the pairs of centroids
in order of their summed distance, kept in a heap, until the cells hold enough
entries, and the entries found are ranked by their original vectors.

How many entries are enough depends on the data: the share is measured on the
training sample, as the smallest one that reaches the recall asked for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.storage import Workspace
from loadwright.llm.training import bounded_sample

CENTROIDS = 16
TRAINING_VECTORS = 10_000
RECALL = 0.95
GROUP_ROWS = 20_000

_FOUND = "query long, id long, score double"


def centroids(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm, the same for the same points."""
    chosen = points[np.random.default_rng(5).choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = ((chosen**2).sum(axis=1) - 2 * points @ chosen.T).argmin(axis=1)
        chosen = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else chosen[i] for i in range(len(chosen))])
    return chosen


@dataclass
class MultiIndex:
    """Centroids for both halves, and the number of entries in each cell."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None
    share: float = 1.0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.first.shape[1]
        of = lambda part, among: ((among**2).sum(axis=1) - 2 * part @ among.T).argmin(axis=1)
        return of(vectors[:, :half], self.first) * len(self.second) + of(vectors[:, half:], self.second)

    def visit(self, query: np.ndarray, enough: float) -> list[int]:
        """The cells nearest to a query, in order, until they hold ``enough`` entries.

        The distance of a centroid is what its inner product lacks to the best of its half.
        """
        half = self.first.shape[1]
        products = [self.first @ query[:half], self.second @ query[half:]]
        orders = [np.argsort(-p, kind="stable") for p in products]
        far = [(p.max() - p[o]).tolist() for p, o in zip(products, orders, strict=True)]
        heap, seen, found, held = [(0.0, 0, 0)], {(0, 0)}, [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(orders[0][i]) * len(self.second) + int(orders[1][j])
            if self.counts[cell]:
                found.append(cell)
                held += int(self.counts[cell])
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(far[0]) and b < len(far[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (far[0][a] + far[1][b], a, b))
        return found


def train(sample: np.ndarray, count: int = CENTROIDS, recall: float = RECALL, nearest: int = 20) -> MultiIndex:
    """Fit the centroids and the share of entries that a query must see, by brute force on the sample."""
    half = sample.shape[1] // 2
    index = MultiIndex(centroids(sample[:, :half], count), centroids(sample[:, half:], count))
    cells = index.cells(sample)
    index.counts = np.bincount(cells, minlength=len(index.first) * len(index.second))
    needed = []
    for q in range(0, len(sample), max(1, len(sample) // 300)):
        products = sample @ sample[q]
        products[q] = -np.inf
        best = np.argsort(-products)[: min(nearest, len(sample) - 1)]
        order = index.visit(sample[q], np.inf)
        before = dict(zip(order, np.cumsum([0, *index.counts[order[:-1]]]), strict=True))
        needed += [before[int(c)] + 1 for c in cells[best]]
    index.share = float(np.quantile(needed, recall)) / len(sample) if needed else 1.0
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _assign(index: MultiIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = pa.array(index.cells(_matrix(batch.column(1))).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=["id", "vector", "cell"])

    return run


def _visits(index: MultiIndex, enough: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                some = batch.slice(begin, 200)
                found = [index.visit(query, enough) for query in _matrix(some.column(1))]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
                cells = pa.array(np.concatenate(found).astype(np.int32))
                yield pa.RecordBatch.from_arrays([some.column(0).take(rows), some.column(1).take(rows), cells], names=["query", "vector", "cell"])

    return run


def _rank(nearest: int):
    """The best entries of one cell for each query that visits it, by the exact products of the original vectors."""

    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        ids, found = entries["id"].to_numpy(), []
        if len(ids) and queries.num_rows:
            vectors = _matrix(entries["vector"].combine_chunks())
            for begin in range(0, queries.num_rows, 256):
                some = queries.slice(begin, 256)
                asked = _matrix(some["vector"].combine_chunks())
                products = asked @ vectors.T
                least = np.partition(products, max(0, len(ids) - nearest), axis=1)[:, max(0, len(ids) - nearest)]
                # Rounding errors grow with the lengths of both vectors.
                margin = 1e-12 * np.linalg.norm(asked, axis=1) * np.linalg.norm(vectors, axis=1).max()
                row, at = np.nonzero(products >= (least - margin)[:, None])
                # Summed again in one fixed order, so that equal vectors tie exactly.
                score = (asked[row] * vectors[at]).sum(axis=1)
                order = np.lexsort((ids[at], -score, row))
                row, at, score = row[order], at[order], score[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                best = rank < nearest
                found.append((some["query"].to_numpy()[row[best]], ids[at[best]], score[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(["query", "id", "score"], columns, strict=True)))

    return run


def search(
    vectors: DataFrame,
    is_query,
    nearest: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = RECALL,
    training: int = TRAINING_VECTORS,
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each row where ``is_query`` holds, the other rows with the largest inner products.

    Every row is indexed.  Ties go to the smaller id.  Rows whose id is null,
    or whose vector is null, zero, of another length than most, or holds a
    null or a non-finite number, take no part.  Equal vectors are
    searched for once, and of equal vectors only the smallest ids that can
    appear in a result are ranked.
    """
    space = Workspace(vectors.sparkSession, "vectors")
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(id_column).isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == length.n)
    by_id = Window.partitionBy("vector").orderBy("id")
    entries = space.keep(rows.select("id", "vector").distinct().withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= nearest + 1).drop("copy"))

    sample = bounded_sample(entries, "id", training).orderBy("id").select("vector").toArrow()
    index = train(_matrix(sample["vector"].combine_chunks()), recall=recall, nearest=nearest)
    placed = space.keep(entries.mapInArrow(_assign(index), "id long, vector array<double>, cell int"))
    counts = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
    index.counts = np.array([counts.get(i, 0) for i in range(len(index.first) * len(index.second))])
    enough = max(nearest + 1, index.share * index.counts.sum())

    asking = rows.where("asks").select("id", "vector").distinct()
    distinct = space.keep(asking.groupBy("vector").agg(F.min("id").alias("query")).select("query", "vector"))
    blocks = max(1, -(-distinct.count() // GROUP_ROWS))
    parts = max(1, -(-int(index.counts.max()) // GROUP_ROWS))
    visits = distinct.mapInArrow(_visits(index, enough), "query long, vector array<double>, cell int")
    visits = visits.select("*", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    spread = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    keys = ["cell", "block", "part"]
    ranked = spread.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(_rank(nearest + 1), _FOUND)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = space.keep(ranked.withColumn("place", F.row_number().over(best)).where(F.col("place") <= nearest + 1))

    members = asking.join(distinct, "vector").select(F.col("id").alias("query_id"), "query")
    others = members.join(found, "query").where("id <> query_id")
    own = Window.partitionBy("query_id").orderBy("place")
    return others.select("query_id", F.row_number().over(own).alias("rank"), "id", "score").where(F.col("rank") <= nearest)
