"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles.  One permutation scatters the
shingles over a ring of 2**32 places; a second one, shifted by one place more
for each coordinate, orders them, and the first shingle in each order is a
coordinate of the signature.  Two permutations thus give all coordinates.
Bands of coordinates bring similar documents together, and every link is
confirmed on the full shingle sets.

Large groups do not become all their pairs.  Documents with equal sets are one
class from the start.  Within a band, a class is first paired with its nearest
neighbours in sorted order; range partitioning splits a band that many
documents share.  The strongest pair of each class is confirmed first, and of
the other pairs only those whose ends are still in different groups.

That leaves bands with more classes than a class has neighbours.  Where such a
band still holds several groups, all classes outside its largest group are
compared with the whole band on their full sets, block by block; a block
returns one link for each two groups it joins, not one for each similar pair.
A band whose classes are all in one group already needs no more comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.components import connected_components
from loadwright.llm.storage import Workspace
from loadwright.llm.words import Slice, mix, slices

SHINGLE_WORDS = 5
BANDS = 40
ROWS = 6
NEIGHBOURS = 8
BLOCK_WEIGHT = 1 << 19
CLASS_WEIGHT = 255
MARKS = 1 << 24

_BLOCK = 1 << 15


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (text, hash) sorted by text.

    Words are compared with A-Z in lower case.  A text with fewer than
    ``width`` words has its whole word sequence as its one shingle.
    """
    words = part.words(fold_case=True)
    first, hashes = words.windows(width)
    text = words.text[first]
    sizes = words.per_text()
    for short in range(1, width):
        few = np.flatnonzero(sizes == short)
        if len(few):
            at, whole = words.windows(short)
            chosen = np.isin(words.text[at], few)
            text, hashes = np.append(text, words.text[at][chosen]), np.append(hashes, whole[chosen])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[fresh], hashes[fresh]


def _place(x: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """The ordering permutation of the ring, applied in place."""
    x *= np.uint32(0x85EBCA6B)
    np.right_shift(x, 15, out=spare)
    x ^= spare
    x *= np.uint32(0xC2B2AE35)
    np.right_shift(x, 16, out=spare)
    x ^= spare
    return x


def signatures(text: np.ndarray, hashes: np.ndarray, count: int, coordinates: int) -> np.ndarray:
    """A ``count`` x ``coordinates`` signature matrix; texts without shingles have no meaningful row."""
    ring = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.full((coordinates, count), 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(ring), _BLOCK):
        block = ring[begin : begin + _BLOCK]
        owner = text[begin : begin + _BLOCK]
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        places, spare = np.empty_like(block), np.empty_like(block)
        for shift in range(coordinates):
            np.add(block, np.uint32(shift), out=places)
            lowest = np.minimum.reduceat(_place(places, spare), heads)
            row = out[shift]
            row[owner[heads]] = np.minimum(row[owner[heads]], lowest)
    return out.T


def _sketch(width: int, coordinates_kept: int):
    """Size, digests and signature of each text; one byte of a coordinate is enough to compare it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                text, hashes = shingle_sets(part, width)
                sizes = np.bincount(text, minlength=part.count)
                heads = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, int)
                digests = np.zeros((2, part.count), np.uint64)
                if len(text):
                    digests[0, text[heads]] = np.add.reduceat(mix(hashes), heads)
                    digests[1, text[heads]] = np.bitwise_xor.reduceat(mix(hashes * np.uint64(3)), heads)
                coordinates = np.ascontiguousarray(signatures(text, hashes, part.count, coordinates_kept).astype(np.uint8))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.count),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)),
                        pa.array([row.tobytes() for row in coordinates], pa.binary()),
                    ],
                    names=["id", "n_shingles", "digest", "digest_2", "signature"],
                )

    return run


def _signature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _bands(bands: int, rows: int):
    """One row for each class and band, with a key that classes of equal coordinates in that band share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            coordinates = _signature_matrix(batch.column(2)).reshape(-1, bands, rows)
            keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), coordinates.shape[:2])
            for row in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, row])
            repeated = [np.repeat(batch.column(i).to_numpy(), bands) for i in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.reshape(-1).view(np.int64), *repeated)], names=["band", "n_shingles", "id"])

    return run


def _neighbours(threshold: int, reach: int):
    """Pairs of classes within ``reach`` places of each other in one band, in a stream sorted by band.

    Pairs whose set sizes alone rule the similarity out are left out.  Rows
    without ``b`` list the classes of bands that were not compared in full:
    those of more than ``reach`` classes, and the first and last band of a
    stream, which other streams may continue.  As these bands are compared in
    full later, a class with ``reach`` others before it is paired with the
    nearest of them only.
    """

    def pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        none = pa.nulls(len(a), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), none, none], names=["a", "b", "band", "n_shingles"])

    def members(rows: np.ndarray) -> pa.RecordBatch:
        band, size, node = (pa.array(x) for x in rows)
        return pa.RecordBatch.from_arrays([node, pa.nulls(len(node), pa.int64()), band, size], names=["a", "b", "band", "n_shingles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = np.zeros((3, 0), np.int64)
        opening = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([carried, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            band, size, node = rows
            known = carried.shape[1]
            opening = band[0] if opening is None else opening
            beyond = np.zeros(len(band), bool)
            beyond[reach:] = band[reach:] == band[:-reach]
            for back in range(1, min(reach, len(band) - 1) + 1):
                later = np.arange(max(back, known), len(band))
                if back > 1:
                    later = later[~beyond[later]]
                earlier = later - back
                near = (band[later] == band[earlier]) & (100 * np.minimum(size[later], size[earlier]) >= threshold * np.maximum(size[later], size[earlier]))
                if near.any():
                    yield pairs(node[earlier[near]], node[later[near]])
            listed = beyond | (band == opening)
            listed[:known] = False
            starts = beyond.copy()
            starts[1:] &= ~(beyond[:-1] & (band[1:] == band[:-1]))
            starts[:known] = False
            listed[(np.flatnonzero(starts)[:, None] - np.arange(1, reach + 1)).reshape(-1)] = True
            if listed.any():
                yield members(rows[:, listed])
            carried = rows[:, -reach - 1 :]
        if opening is not None:
            yield members(carried[:, carried[0] == carried[0, -1]])

    return run


def _confirm(width: int, threshold: int):
    """Keep the pairs whose texts' full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            while done < batch.num_rows:
                some = batch.slice(done, 256)
                done += some.num_rows
                n = some.num_rows
                right = np.zeros(n, bool)
                texts = pa.concat_arrays([some.column(2).cast(pa.large_string()), some.column(3).cast(pa.large_string())])
                order = np.arange(2 * n).reshape(2, n).T.reshape(-1)
                for part in slices(texts.take(pa.array(order)), budget=1 << 62):
                    text, hashes = shingle_sets(part, width)
                    sizes = np.bincount(text, minlength=2 * n).reshape(n, 2)
                    pair = text // 2
                    by = np.lexsort((hashes, pair))
                    pair, hashes = pair[by], hashes[by]
                    same = (pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])
                    shared = np.bincount(pair[1:][same], minlength=n)
                    right = (shared > 0) & (100 * shared >= threshold * (sizes.sum(axis=1) - shared))
                keep = pa.array(right)
                yield pa.RecordBatch.from_arrays([some.column(0).filter(keep), some.column(1).filter(keep)], names=["a", "b"])

    return run


def _only_marked(texts: DataFrame, wanted: DataFrame, space: Workspace) -> DataFrame:
    """The texts whose ids are in ``wanted``, and a few others, without a shuffle of all texts.

    Ids are marked in a bitmap of ``MARKS`` bits, 64 to a row, so what is
    broadcast has a fixed size.  An exact join follows; the fuller the bitmap,
    the more texts reach it.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    marked = wanted.select(F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit"))
    marks = space.keep(marked.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    placed = texts.select("id", "text", F.floor(place / 64).alias("word"), (place % 64).cast("int").alias("bit"))
    return placed.join(F.broadcast(marks), "word").where("(bits & shiftleft(1L, bit)) <> 0").select("id", "text")


def _join_groups(width: int, threshold: int):
    """Links that join different groups within one block, found by comparing each stray with all others in full."""

    def run(block: pa.Table) -> pa.Table:
        texts = block.column("text").combine_chunks()
        owner, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for part in slices(texts):
            text, shingles = shingle_sets(part, width)
            owner.append(text + part.first)
            hashes.append(shingles)
        owner = np.concatenate(owner)
        distinct, shingle = np.unique(np.concatenate(hashes), return_inverse=True)
        size = np.bincount(owner, minlength=len(block))
        ends = np.cumsum(size)
        node, group, stray = (block.column(name).to_numpy().copy() for name in ("id", "label", "stray"))
        other = np.flatnonzero(~stray & (size > 0))
        of_others = shingle[~stray[owner]]
        heads = np.cumsum(size[other]) - size[other]
        links = []
        marked = np.zeros(len(distinct), np.int64)
        for one in np.flatnonzero(stray & (size > 0)) if len(other) else ():
            own = shingle[ends[one] - size[one] : ends[one]]
            marked[own] = 1
            shared = np.add.reduceat(marked[of_others], heads)
            marked[own] = 0
            near = other[(shared > 0) & (100 * shared >= threshold * (size[one] + size[other] - shared))]
            for joined, at in zip(*np.unique(group[near], return_index=True), strict=True):
                if joined != group[one]:
                    links.append(sorted((node[one], node[near[at]])))
                    group[group == joined] = group[one]
        ends_of_links = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ends_of_links[:, 0], "b": ends_of_links[:, 1]})

    return run


def _links_across_groups(crowded: DataFrame, labels: DataFrame, texts: DataFrame, width: int, threshold: int, space: Workspace) -> DataFrame:
    """Links between different groups in bands that were not compared in full.

    Every class outside the largest group of its band meets the whole band.
    Both sides are dealt into blocks of about ``BLOCK_WEIGHT`` shingles, each
    class counting ``CLASS_WEIGHT`` more, so one task holds two blocks however
    large the band is.
    """
    labelled = space.keep(crowded.join(labels, "id"))
    sizes = labelled.groupBy("band", "label").agg(F.sum(F.col("n_shingles") + CLASS_WEIGHT).alias("weight"))
    totals = sizes.groupBy("band").agg(F.max(F.struct("weight", "label")).alias("top"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("groups"))
    mixed = space.keep(
        totals.where("groups > 1").select(
            "band",
            F.col("top.label").alias("main"),
            F.ceil(F.col("weight") / BLOCK_WEIGHT).alias("blocks"),
            F.ceil((F.col("weight") - F.col("top.weight")) / BLOCK_WEIGHT).alias("stray_blocks"),
        )
    )
    members = space.keep(labelled.join(mixed, "band").drop("n_shingles"))
    place = F.xxhash64("id")
    every = members.withColumn("stray", F.lit(False)).withColumn("block", F.pmod(place, "blocks")).withColumn("stray_block", F.explode(F.expr("sequence(0L, stray_blocks - 1)")))
    strays = members.where("label <> main").withColumn("stray", F.lit(True)).withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumn("stray_block", F.pmod(place, "stray_blocks"))
    dealt = every.unionByName(strays).select("band", "block", "stray_block", "id", "label", "stray")
    with_texts = dealt.join(_only_marked(texts, members.select("id"), space), "id")
    return space.keep(with_texts.groupBy("band", "block", "stray_block").applyInArrow(_join_groups(width, threshold), "a long, b long"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Group near-duplicate documents: ``(doc_id, n_shingles, component_id, kept)`` per row of ``docs``.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least ``threshold`` percent; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that bears it.  With
    the default bands, a linked pair misses every band with a probability
    below 1 in 100,000 at the threshold, and far less above it.

    Texts without a word (null, empty, blank) have no shingles and no links.
    Rows with equal ids share links and fate.  A row whose id is null is
    linked with nothing, has a null component and is kept.
    """
    space = Workspace(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = space.keep(
        texts.mapInArrow(_sketch(shingle_words, bands * rows), "id long, n_shingles long, digest long, digest_2 long, signature binary")
    )
    usable = sketches.where("id is not null and n_shingles > 0")
    classes = space.keep(
        usable.groupBy("digest", "digest_2")
        .agg(F.min(F.struct("id", "n_shingles", "signature")).alias("first"))
        .select("digest", "digest_2", "first.*")
    )
    keyed = classes.select("id", "n_shingles", "signature").mapInArrow(_bands(bands, rows), "band long, n_shingles long, id long")
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    found = space.keep(
        keyed.repartitionByRange(partitions, "band", "n_shingles", "id")
        .sortWithinPartitions("band", "n_shingles", "id")
        .mapInArrow(_neighbours(threshold, neighbours), "a long, b long, band long, n_shingles long")
        .where("b is null or a <> b")
        .groupBy("a", "b", "band", "n_shingles")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    pairs = found.where("b is not null").select("a", "b", "hits")
    crowded = found.where("b is null").select(F.col("a").alias("id"), "band", "n_shingles")

    def confirmed(candidates: DataFrame) -> DataFrame:
        candidates = space.keep(candidates)
        some = _only_marked(texts, candidates.select(F.col("a").alias("id")).union(candidates.select("b")), space)
        left = some.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        right = some.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        both = candidates.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
        return space.keep(both.mapInArrow(_confirm(shingle_words, threshold), "a long, b long"))

    def apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        of_a = labels.select(F.col("id").alias("a"), F.col("label").alias("label_a"))
        of_b = labels.select(F.col("id").alias("b"), F.col("label").alias("label_b"))
        return pairs.join(of_a, "a").join(of_b, "b").where("label_a <> label_b")

    def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
        edges = apart(links, labels).select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        merged = connected_components(edges, space)
        return space.keep(labels.join(merged, labels.label == merged.node, "left").select("id", F.coalesce("component", "label").alias("label")))

    strongest = pairs.groupBy("b").agg(F.max(F.struct("hits", F.xxhash64("a", "b").alias("tie"), "a")).alias("best")).select("best.a", "b")
    labels = joined(classes.select("id", F.col("id").alias("label")).distinct(), confirmed(strongest))
    labels = joined(labels, confirmed(apart(pairs.join(strongest, ["a", "b"], "left_anti"), labels).select("a", "b")))
    labels = joined(labels, _links_across_groups(crowded, labels, texts, shingle_words, threshold, space))

    members = space.keep(classes.select("digest", "digest_2", "id").join(labels, "id").select("digest", "digest_2", F.col("label").alias("component")))
    rows_out = sketches.select("id", "n_shingles", "digest", "digest_2").join(members, ["digest", "digest_2"], "left")
    component = F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("id"))
    return rows_out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that repeat another: one of each group stays, with all its columns.

    Rows that repeat both id and text count as one document.
    """
    dropped = near_duplicates(docs, id_column, **options).where("not kept").select(F.col(id_column)).distinct()
    left = docs.join(dropped, id_column, "left_anti")
    text = options.get("text_column", "text")
    again = docs.groupBy(id_column, F.xxhash64(text)).count().where("count > 1").select(id_column).distinct()
    # Few ids occur twice, so only their rows are dealt out to be compared.
    return left.join(again, id_column, "left_anti").union(left.join(again, id_column, "left_semi").dropDuplicates([id_column, text]))
