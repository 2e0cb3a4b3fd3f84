"""Pack tokenized documents into sequences of a fixed length, with as little padding as possible.

Best fit needs to see the open sequences, which no single task can hold for a
whole corpus.  So pieces are packed in groups of bounded size first.  Nearly
full sequences are final.  The others are merged up a tree, each as one item,
by the same best fit.  A sequence that finds no partner in a merge is final
too, so what moves up the tree stays small.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.llm.storage import Workspace

CAPACITY = 1024
SLACK = 8
GROUP_ITEMS = 20_000
FAN_IN = 8

#: How the vocabulary's tokenizer splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space that are too long for the pattern's backtracking.
LONG_BLANK = 100_000
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_BLANK)

_PLACED = "item long, bin long, place long, used long, parts int"


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for.

    Printable Latin-1 characters stand for themselves; the other bytes are
    numbered from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The byte strings and ids of a byte-level BPE vocabulary file, and its added tokens, which texts hold literally."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    of = byte_of_character()
    return {bytes(of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}, added


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Tokenizer:
    """Token ids of texts; the vocabulary travels with the job, so executors need no file."""

    def __init__(self, path: str):
        self.ranks, self.added = load_ranks(path)
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encodings": {}}

    def _encode(self, text: str, pattern: str) -> np.ndarray:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens=self.added)
        return self._encodings[pattern].encode_to_numpy(text, allowed_special="all").astype("<u4")

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_BLANK:
            return self._encode(text, PATTERN)
        parts, begin = [], 0
        for run in _LONG_BLANK.finditer(text):
            # The pattern leaves the last blank to what follows, unless that is an added token, which is cut out first.
            end = run.end() - (run.end() < len(text) and not text.startswith(tuple(self.added), run.end()))
            parts += [self._encode(text[begin : run.start()], PATTERN), self._encode(text[run.start() : end], r"\s+")]
            begin = end
        return np.concatenate([*parts, self._encode(text[begin:], PATTERN)])


def _pieces(tokenizer: Tokenizer, end_id: int, capacity: int):
    end = np.array([end_id], "<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                some = batch.slice(begin, 1000)
                rows, found, tokens = [], [], []
                for row, text in enumerate(some.column(1)):
                    ids = np.concatenate([tokenizer.encode(text.as_py() or ""), end])
                    start, length = 0, len(ids) % capacity or capacity
                    piece = 0
                    while start < len(ids):
                        part = ids[start : start + length]
                        rows.append(row)
                        found.append((piece, start, length, zlib.crc32(part)))
                        tokens.append(part)
                        start, length, piece = start + length, capacity, piece + 1
                piece, start, length, crc = np.array(found, np.int64).T
                offsets = pa.array(np.append(0, np.cumsum(length)).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(tokens).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc), ids],
                    names=["row", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return run


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each item, longest first into the fullest bin with room."""
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], places[item] = chosen, capacity - room
        room -= length
        if room:
            with_room[room].append(chosen)
            rooms |= 1 << room
    return bins, places


def _pack_group(capacity: int):
    """Pack one group; a bin takes the number of its first item, which is unique over all groups."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        item, length = group["item"].to_numpy(), group["length"].to_numpy()
        bins, places = best_fit(length, capacity)
        used = np.bincount(bins, weights=length).astype(np.int64)
        parts = np.bincount(bins)
        names = np.zeros(len(used), np.int64)
        names[bins[places == 0]] = item[places == 0]
        return pa.table({"item": item, "bin": names[bins], "place": places, "used": used[bins], "parts": pa.array(parts[bins].astype(np.int32))})

    return run


def pack_items(items: DataFrame, space: Workspace, capacity: int = CAPACITY, slack: int = SLACK, group_items: int = GROUP_ITEMS) -> DataFrame:
    """Place ``(item, length)`` into bins: ``(item, bin, place)``; items are unique numbers."""
    groups = max(1, -(-items.count() // group_items))
    level = items.select("item", "length", F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group"))
    placed = None
    while True:
        packed = space.keep(level.groupBy("group").applyInArrow(_pack_group(capacity), _PLACED))
        merged = placed is not None
        if merged:
            up = packed.select(F.col("item").alias("bin"), F.col("bin").alias("outer"), F.col("place").alias("shift"))
            placed = placed.join(up, "bin", "left").select(
                "item", F.coalesce("outer", "bin").alias("bin"), (F.col("place") + F.coalesce("shift", F.lit(0))).alias("place")
            )
        else:
            placed = packed.select("item", "bin", "place")
        if groups == 1:
            return placed
        groups = -(-groups // FAN_IN)
        underfull = packed.where((F.col("place") == 0) & (F.col("used") < capacity - slack))
        if merged:
            underfull = underfull.where("parts > 1")
        level = underfull.select(F.col("bin").alias("item"), F.col("used").alias("length"), F.pmod(F.xxhash64("bin"), F.lit(groups)).alias("group"))


def pack_documents(
    docs: DataFrame,
    carry: list[str],
    text_column: str = "text",
    tokenizer_path: str | None = None,
    end_id: int = 2,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenize whole texts and place them into sequences of at most ``capacity`` tokens.

    One row per piece: the columns ``carry`` as the struct ``row``, ``piece``,
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` and
    ``ids`` (its token ids), ``sequence_id`` and ``offset`` (its place there).
    Each document ends with ``end_id``; a null or empty text is that id alone.
    Only documents longer than a sequence are cut, into full pieces and one
    shorter first piece.  Repeated rows are packed as often as they occur.
    """
    space = Workspace(docs.sparkSession, "packing")
    row = T.StructField("row", docs.select(*carry).schema)
    schema = T.StructType(
        [
            row,
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
        ]
    )
    tokenizer = Tokenizer(tokenizer_path or default_tokenizer())
    texts = docs.select(F.struct(*carry).alias("row"), F.col(text_column).alias("text"))
    pieces = space.keep(texts.mapInArrow(_pieces(tokenizer, end_id, capacity), schema).withColumn("item", F.monotonically_increasing_id()))
    placed = pack_items(pieces.where(F.col("length") < capacity).select("item", "length"), space, capacity)
    return pieces.join(placed, "item", "left").select(
        "row", "piece", "start", "length", "ids_crc32", "ids", F.coalesce("bin", "item").alias("sequence_id"), F.coalesce("place", F.lit(0)).alias("offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``(sequence_id, ids, starts)``, ready for training."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
