"""Remove long passages that occur more than once, by merging the Burrows-Wheeler transforms of shards.

Texts are cut into phrases at places that depend on a few bytes around them
only, so equal passages have equal phrases.  Phrases overlap: each takes in some
bytes of the next.  Each task sorts the suffixes of its
own texts, as sequences of phrases, and writes their Burrows-Wheeler transform:
for each suffix in order, the phrase before it and the place of the suffix that
begins there.

The transforms are merged without sorting suffixes again.  Where suffixes with
an equal beginning form a block of the merged order, those with an equal phrase
before them form the blocks whose beginning is one phrase longer.  So each round
refines the interleaving by one phrase.  Blocks of a single suffix are dropped;
the lengths of the phrases give how far the others agree.

What remains are the repeated intervals, but for their ends: between two cuts, a
passage may begin or end at any byte.  Most places there occur elsewhere with
all their surroundings, or not at all.  The others are looked at again in
blocks of neighbouring passages, and only where a block is repeated in part,
every passage of the wanted length is looked up by its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.llm.storage import Workspace
from loadwright.llm.words import Slice, mix, slices

PASSAGE_BYTES = 400
#: Bits that mark phrases found more than once; the table of marks is broadcast, so its size is fixed.
MARKS = 1 << 24
#: A cut is the least of the hashes of ``GRAM`` bytes in some window of so many places.
WINDOW = 128
GRAM = 8
SHARD_CUTS = 1_000_000
#: So many neighbouring passages are compared at once before each is looked up by itself.
BLOCK = 16
#: Beginnings that are still shorter than needed then, as in long runs of one character, are looked up by hash at once.
ROUNDS = 5

_PLACES = 20
_TRANSFORM = (
    "shard long, place int, former int, before long, step int, own long, span int, "
    "key binary, cut long, first long, last long, core long, whole long"
)


@dataclass
class Cuts:
    """The cuts of some texts in order: for each the passages that take it as theirs, by their first and last start."""

    text: np.ndarray
    cut: np.ndarray
    first: np.ndarray
    last: np.ndarray
    phrase: np.ndarray
    core: np.ndarray
    whole: np.ndarray


def overlap_of(length: int, window: int) -> int:
    """The bytes that neighbouring phrases share: two thirds of what a passage has between its first and last window."""
    return 2 * (length - 2 * window) // 3


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at each place, read as one number."""
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.uint64)
    for shift in range(min(GRAM, len(grams))):
        grams[shift::GRAM] = np.frombuffer(data[shift:], "<u8", len(grams[shift::GRAM]))
    return mix(grams)


def _cuts(part: Slice, length: int, window: int) -> Cuts:
    """The cuts of a slice of at most ``2**_PLACES`` bytes; a passage takes the least hash in its first window, the last of equal ones."""
    least = _gram_hashes(part.data)
    least = (least >> np.uint64(_PLACES + 1)).astype(np.int64) << _PLACES | ((1 << _PLACES) - 1 - np.arange(len(least)))
    size = 1
    while size < window and len(least):
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    starts = np.arange(len(least))
    text = part.text_of_bytes()[: len(least)]
    starts = starts[starts + window + GRAM - 1 <= part.bounds[1:][text]]
    cut = (1 << _PLACES) - 1 - (least[starts] & ((1 << _PLACES) - 1))
    text = text[starts]
    new = np.flatnonzero(np.append(True, (np.diff(cut) != 0) | (np.diff(text) != 0))) if len(cut) else np.zeros(0, np.int64)
    text, first, cut = text[new], starts[new], cut[new]
    # The last start of a cut comes before the first of the next, and leaves room for the passage.
    last = np.minimum(np.append(starts[new[1:] - 1], starts[-1:]) if len(new) else first, part.bounds[text + 1] - length)
    used = first <= last
    after = np.append(cut[1:], 0) + overlap_of(length, window)
    follows = np.append(text[1:] == text[:-1], False) & (after <= part.bounds[text + 1]) if len(text) else used
    phrase, core, whole = (np.zeros(len(cut), np.uint64) for _ in range(3))
    phrase[follows] = part.range_hashes(cut[follows], after[follows])
    # Every passage of a cut holds these bytes after it.
    core[used] = part.range_hashes(cut[used], cut[used] + length + 1 - window)
    whole[used] = mix(part.range_hashes(first[used], last[used] + length) + (cut - first)[used].astype(np.uint64))
    return Cuts(text, cut - part.bounds[text], first - part.bounds[text], last - part.bounds[text], phrase, core, whole)


def find_cuts(part: Slice, length: int, window: int, block: int = 1 << (_PLACES - 1)) -> Cuts:
    """The cuts of a slice; one long text is read in blocks, each from where the last passages of the one before begin.

    Only a single text may be longer than ``2**_PLACES`` bytes.
    """
    if len(part.data) <= 1 << _PLACES:
        return _cuts(part, length, window)
    begin, found = 0, []
    while True:
        end = min(begin + block, len(part.data))
        some = _cuts(Slice(part.first, part.data[begin:end], np.array([0, end - begin])), length, window)
        # Up to its last window a block knows all cuts, but passages need room behind them.
        complete = end == len(part.data)
        known = len(some.cut) if complete else int(np.searchsorted(some.first, end - begin - length - window))
        for name in ("cut", "first", "last"):
            setattr(some, name, getattr(some, name) + begin)
        found.append(Cuts(*(x[:known] for x in vars(some).values())))
        if complete:
            return Cuts(*(np.concatenate(x) for x in zip(*(vars(x).values() for x in found), strict=True)))
        begin = int(some.first[known])


def suffix_places(phrases: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The place of each suffix in sorted order; a sequence ends where ``ends`` is set, and equal suffixes keep their order."""
    left = np.zeros(len(phrases), np.int64)
    stops = np.flatnonzero(ends)
    left = stops[np.searchsorted(stops, np.arange(len(phrases)))] - np.arange(len(phrases))
    rank = np.unique(phrases, return_inverse=True)[1] + 1
    rank[stops] = 0
    step = 1
    while step <= left.max(initial=0):
        further = np.where(left >= step, rank[np.minimum(np.arange(len(rank)) + step, len(rank) - 1)] + 1, 0)
        new = np.unique(rank * (len(rank) + 2) + further, return_inverse=True)[1]
        if new.max() == rank.max() and (new == rank).all():
            break
        rank, step = new, 2 * step
    places = np.empty(len(rank), np.int32)
    places[np.argsort(rank, kind="stable")] = np.arange(len(rank), dtype=np.int32)
    return places


def _phrases(length: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                phrases = find_cuts(part, length, window).phrase
                yield pa.RecordBatch.from_arrays([pa.array(phrases[phrases != 0].view(np.int64))], names=["own"])

    return run


def _transforms(length: int, window: int):
    """The Burrows-Wheeler transform of each shard, a row per suffix in sorted order."""

    def transform(shard: int, keys: list[pa.Array], parts: list[Cuts]) -> pa.RecordBatch:
        shift = np.cumsum([0, *(len(k) for k in keys)])
        text = np.concatenate([p.text + s for p, s in zip(parts, shift, strict=False)])
        cut, first, last, phrase, core, whole = (np.concatenate([getattr(p, x) for p in parts]) for x in ("cut", "first", "last", "phrase", "core", "whole"))
        # Without a phrase of its own, a suffix is the end of its text.
        ends = phrase == 0
        begins = np.append(True, ends[:-1])
        place = suffix_places(phrase, ends)
        span = np.where(ends, 0, np.append(cut[1:], 0) - cut).astype(np.int32)
        former = np.where(begins, -1, np.roll(place, 1)).astype(np.int32)
        columns = [place, former, np.roll(phrase, 1), np.roll(span, 1), phrase, span]
        order = np.argsort(place)
        columns = [np.full(len(cut), shard), *(x[order] for x in columns)]
        columns = [pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in columns]
        named = pa.chunked_array(keys).combine_chunks().take(pa.array(text[order]))
        rest = [pa.array(x[order].view(np.int64)) for x in (cut, first, last, core, whole)]
        return pa.RecordBatch.from_arrays([*columns, named, *rest], names=[x.split()[0] for x in _TRANSFORM.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, keys, parts, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for part in slices(batch.column(1)):
                keys.append(batch.column(0).slice(part.first, part.count))
                parts.append(find_cuts(part, length, window))
                held += len(parts[-1].cut)
                if held >= SHARD_CUTS:
                    yield transform(shard, keys, parts)
                    shard, keys, parts, held = shard + 1, [], [], 0
        if held:
            yield transform(shard, keys, parts)

    return run


def _shared(blocks: DataFrame, space: Workspace) -> DataFrame:
    """The rows of blocks that hold more than one suffix."""
    # Both sides are plain tables, so Spark can split a block that holds a large share of the rows.
    sizes = space.keep(blocks.groupBy("block").agg(F.count("*").alias("size")).where("size > 1").select("block"))
    shared = space.keep(blocks.join(sizes, "block"))
    space.drop(sizes)
    return shared


def _with_mark(rows: DataFrame, on: list[str], wanted: DataFrame, space: Workspace) -> DataFrame:
    """Add whether the values of ``on`` may be among those of ``wanted``, without a shuffle of all rows.

    Each value sets one bit of a table of fixed size, so those in ``wanted`` are always marked, and a few others.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(MARKS))
    word, bit = F.floor(place / 64), (place % 64).cast("int")
    marks = space.keep(wanted.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    placed = rows.withColumn("word", word).withColumn("bit", bit).join(F.broadcast(marks), "word", "left")
    return placed.withColumn("marked", F.expr("coalesce(bits & shiftleft(1L, bit), 0L) <> 0")).drop("word", "bit", "bits")


def _marked(rows: DataFrame, on: list[str], wanted: DataFrame, space: Workspace) -> DataFrame:
    return _with_mark(rows, on, wanted, space).where("marked").drop("marked")


def repeated_suffixes(transforms: DataFrame, needed: int, space: Workspace) -> DataFrame:
    """``(shard, place)`` of the suffixes that agree with another one in the first phrases that make ``needed`` bytes.

    ``length`` is that of a suffix's beginning, and ``shorter`` that without its last phrase.
    """
    started = transforms.where("span > 0").select("shard", "place", F.col("own").alias("block"), F.col("span").alias("length"), F.lit(0).alias("shorter"))
    live = _shared(started, space)
    found = live.where(F.col("length") >= needed).select("shard", "place")
    steps = transforms.where("former >= 0").select("shard", "place", "former", "before", "step")
    for _ in range(ROUNDS):
        longer = live.join(steps, ["shard", "place"]).where(F.col("shorter") + F.col("step") < needed)
        longer = longer.select(
            "shard", F.col("former").alias("place"), F.xxhash64("before", "block").alias("block"),
            (F.col("length") + F.col("step")).alias("length"), (F.col("shorter") + F.col("step")).alias("shorter"),
        )
        longer = space.keep(longer)
        live = _shared(longer, space)
        space.drop(longer)
        if live.isEmpty():
            return found
        found = found.union(live.where(F.col("length") >= needed).select("shard", "place"))
    return found.union(live.where(F.col("length") < needed).select("shard", "place"))


_BLOCKS = "core long, whole long, low int, high int, inner long, outer long, hashes array<long>"


def _listed(length: int, block: int):
    """The passages of the cuts that ``spots`` names, in blocks by their distance from the cut.

    Every passage that may stand in a block, in any text, holds the bytes of ``inner``; ``outer`` is all that the block covers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                spots = batch.column(1)[row].values
                data = np.frombuffer(batch.column(0)[row].as_buffer(), np.uint8)
                core, whole, cut, first, last = (spots.field(x).to_numpy() for x in ("core", "whole", "cut", "first", "last"))
                for begin in range(0, len(core), 10_000):
                    some = slice(begin, begin + 10_000)
                    counts = last[some] - first[some] + 1
                    each = np.repeat(np.arange(begin, begin + len(counts)), counts)
                    nth = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
                    start = first[each] + nth
                    # Near places of a long text are hashed together.
                    near = np.cumsum(np.append(0, np.diff(start) > 4 * length))
                    away = (cut[each] - start) // block
                    heads = np.flatnonzero(np.append(True, (np.diff(each) != 0) | (np.diff(away) != 0)))
                    tails = np.append(heads[1:], len(start)) - 1
                    middle = cut[each[heads]] - block * away[heads]
                    hashes, inner, outer = np.zeros(len(start), np.uint64), np.zeros(len(heads), np.uint64), np.zeros(len(heads), np.uint64)
                    for group in np.split(np.arange(len(start)), np.flatnonzero(np.diff(near)) + 1):
                        low = start[group].min()
                        text = data[low : start[group].max() + length]
                        part = Slice(0, text, np.array([0, len(text)]))
                        hashes[group] = part.range_hashes(start[group] - low, start[group] - low + length)
                        own = slice(*np.searchsorted(heads, [group[0], group[-1] + 1]))
                        inner[own] = part.range_hashes(middle[own] - low, middle[own] - low + length + 1 - block)
                        covered = part.range_hashes(start[heads[own]] - low, start[tails[own]] - low + length)
                        outer[own] = mix(covered + (middle[own] - start[heads[own]]).astype(np.uint64))
                    columns = [core[each[heads]], whole[each[heads]], nth[heads].astype(np.int32), nth[tails].astype(np.int32), inner.view(np.int64), outer.view(np.int64)]
                    lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(start)).astype(np.int32)), pa.array(hashes.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], names=[x.split()[0] for x in _BLOCKS.split(", ")])

    return run


def _key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def repeated_starts(texts: DataFrame, length: int, window: int, space: Workspace) -> DataFrame:
    """``(key, first, last)``: from where to where the passages of ``(key, text)`` start that occur more than once."""
    long = texts.where(F.octet_length("text") >= length)
    phrases = long.mapInArrow(_phrases(length, window), "own long").groupBy("own").agg(F.count("*").alias("n")).where("n > 1")
    # A suffix whose first phrase occurs nowhere else repeats nothing and takes no part in the merge.
    transforms = space.keep(_marked(long.mapInArrow(_transforms(length, window), _TRANSFORM), ["own"], phrases, space))
    # Any passage holds complete phrases of so many bytes behind the cut of its first window.
    repeated = repeated_suffixes(transforms, length + 2 - 2 * window - overlap_of(length, window), space)
    spots = space.keep(transforms.join(repeated, ["shard", "place"]).where("first <= last").select("key", "cut", "first", "last", "core", "whole"))
    space.drop(transforms)
    alike = space.keep(spots.groupBy("core", "whole").agg(F.count("*").alias("times"), F.min(F.struct("key", "cut", "first", "last")).alias("spot")))
    # Passages can be equal in part only where cuts have the same core and other surroundings.
    partly = alike.groupBy("core").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    partly = space.keep(partly.select("core"))
    listed = alike.join(partly, "core").groupBy("spot.key").agg(F.collect_list(F.struct("core", "whole", "spot.cut", "spot.first", "spot.last")).alias("spots"))
    listed = space.keep(listed)
    listed = _marked(texts, ["key"], listed, space).join(listed, "key").select(F.col("text").cast("binary").alias("text"), "spots")
    blocks = space.keep(listed.mapInArrow(_listed(length, min(BLOCK, window)), _BLOCKS))
    kinds = space.keep(blocks.groupBy("inner", "outer").agg(F.count("*").alias("times")))
    in_whole = blocks.join(kinds.where("times > 1").select("inner", "outer"), ["inner", "outer"]).select("core", "whole", "low", "high")
    # As with cuts, blocks can be equal in part only where they have the same inner bytes and others around them.
    mixed = kinds.groupBy("inner").agg(F.count("*").alias("kinds"), F.min("times").alias("least")).where("kinds > 1 and least = 1")
    mixed = space.keep(mixed.select("inner"))
    passages = _marked(blocks, ["inner"], mixed, space).join(mixed, "inner").select("core", "whole", "low", "inner", F.posexplode("hashes").alias("nth", "hash"))
    passages = space.keep(passages.select("core", "whole", (F.col("low") + F.col("nth")).alias("nth"), "inner", "hash"))
    again = space.keep(passages.groupBy("inner", "hash").agg(F.count("*").alias("n")).where("n > 1").select("inner", "hash"))
    in_part = _marked(passages, ["inner", "hash"], again, space).join(again, ["inner", "hash"]).select("core", "whole", "nth", "nth")
    single = alike.where("times = 1").select("core", "whole", "spot.*")
    ends = in_whole.union(in_part).join(single, ["core", "whole"])
    ends = ends.select("key", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last"))
    whole = spots.join(alike.where("times > 1").select("core", "whole"), ["core", "whole"]).select("key", "first", "last")
    return whole.union(ends).distinct()


def _measured(schema: T.StructType, length: int, with_kept: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, removed, kept_texts = [], [], [], []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                data, spans = memoryview(text.as_buffer() or b""), []
                if starts.is_valid:
                    first, last = (starts.values.field(x).to_numpy() for x in ("first", "last"))
                    order = np.argsort(first, kind="stable")
                    first, end = first[order], np.maximum.accumulate(last[order] + length)
                    new = np.append(True, first[1:] > end[:-1])
                    spans = list(zip(first[new].tolist(), end[np.append(new[1:], True)].tolist(), strict=True))
                kept = [data[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(data)], strict=True)]
                digest = hashlib.sha256()
                for piece in kept:
                    digest.update(piece)
                sizes.append(len(data))
                digests.append(digest.hexdigest())
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept_texts.append(b"".join(kept) if with_kept else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array([sum(x["end"] - x["start"] for x in s) for s in removed], pa.int64())]
            columns += [pa.array([len(s) for s in removed], pa.int64()), pa.array(digests, pa.string())]
            columns.append(pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
            columns += [pa.array(kept_texts, pa.binary())] if with_kept else []
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return run


def remove_repeats(docs: DataFrame, carry: list[str], text_column: str = "text", length: int = PASSAGE_BYTES, window: int = WINDOW, with_kept: bool = False) -> DataFrame:
    """What is left of each text without the bytes of passages of ``length`` bytes that also start anywhere else.

    ``row`` is the struct of the columns ``carry``; then come ``n_bytes`` (of
    the text in UTF-8; zero for a null), ``n_removed``, ``n_spans`` (removed
    runs), ``kept_sha256`` (of the bytes left, put together), ``removed`` (the
    runs, by the byte where each starts and ends) and, with ``with_kept``, the
    bytes left as ``kept``, which may hold part of a character at a cut.

    All occurrences go, the first included, and also those within one text or
    overlapping each other.  Passages never reach over the end of a text.
    Repeated rows repeat their texts.
    """
    if overlap_of(length, window) < GRAM:
        raise ValueError("passages must be longer than two windows and some bytes between them")
    space = Workspace(docs.sparkSession, "repeats")
    text = F.coalesce(F.col(text_column), F.lit(""))
    starts = repeated_starts(docs.select(_key(text).alias("key"), text.alias("text")), length, window, space)
    of_text = space.keep(starts.groupBy(F.col("key").alias("of")).agg(F.collect_list(F.struct("first", "last")).alias("starts")))
    rows = docs.select(F.struct(*carry).alias("row"), text.alias("text"), _key(text).alias("key"))
    rows = _with_mark(rows, ["key"], of_text.select(F.col("of").alias("key")), space)
    # Only texts that may lose something are shuffled.
    joined = rows.where("marked").join(of_text, F.col("key") == F.col("of"), "left").select("row", "text", "starts")
    joined = joined.union(rows.where("not marked").select("row", "text", F.lit(None))).withColumn("text", F.col("text").cast("binary"))
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start: long, end: long>>" + (", kept binary" if with_kept else "")
    schema = T.StructType([joined.schema["row"], *T._parse_datatype_string(fields)])
    return joined.mapInArrow(_measured(schema, length, with_kept), schema)
