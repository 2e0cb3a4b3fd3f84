"""Quality rules for documents: counts within a text, and lines that a host repeats across its documents.

Boilerplate such as menus, footers and cookie notices is found by its spread:
normalised lines are hashed, the distinct documents that carry a line are
counted per host, and lines above the limits are removed.  A document that
consists mostly of such lines is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.llm.storage import Workspace
from loadwright.llm.words import BLANK, Slice, mix, slices

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

MIN_DOCUMENTS = 10
MAX_SHARE = 0.05
LONG_LINE_WORDS = 8
MIN_SHARE_LEFT = 0.2

_LINE = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("hash", T.LongType()), T.StructField("words", T.LongType())])
_MEASURES = [
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("content", T.LongType()),
    T.StructField("lines", T.ArrayType(_LINE)),
]
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _sequence_hashes(hashes: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """A hash of each run of word hashes; ``heads`` are the first words of the runs."""
    if not len(heads):
        return np.zeros(0, np.uint64)
    place = np.arange(len(hashes)) - np.repeat(heads, np.diff(np.append(heads, len(hashes))))
    return mix(np.add.reduceat(mix(hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), heads))


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the items found twice or more within their owner, and of those equal to an earlier one."""
    order = np.lexsort((np.arange(len(owner)), hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    several, later = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    several[order[1:][same]] = several[order[:-1][same]] = True
    later[order[1:][same]] = True
    return several, later


def measure(part: Slice) -> list[pa.Array]:
    """The columns of ``_MEASURES`` for the texts of a slice."""
    words = part.words()
    folded = part.range_hashes(words.starts, words.ends, fold_case=True)
    n_words = words.per_text()

    first, windows = words.windows(REPEAT_WINDOW)
    several, _ = _repeats(words.text[first], windows)
    covered = np.zeros(len(words.text) + 1, np.int64)
    np.add.at(covered, first[several], 1)
    np.add.at(covered, first[several] + REPEAT_WINDOW, -1)
    repeated = np.bincount(words.text[np.cumsum(covered[:-1]) > 0], minlength=part.count)

    feeds = np.flatnonzero(part.data == 10)
    line_starts = np.unique(np.concatenate([part.bounds[:-1][np.diff(part.bounds) > 0], feeds + 1]))
    line_starts = line_starts[line_starts < len(part.data)]
    line_of_word = np.searchsorted(line_starts, words.starts, side="right") - 1
    heads = np.flatnonzero(np.append(True, line_of_word[1:] != line_of_word[:-1])) if len(line_of_word) else np.zeros(0, int)
    lines = line_of_word[heads]
    text = words.text[heads]
    ends = np.append(line_starts[1:], len(part.data))
    ends = ends - ((part.data[ends - 1] == 10) if len(part.data) else 0)
    _, later = _repeats(text, part.range_hashes(line_starts[lines], ends[lines]))
    place = np.searchsorted(feeds, line_starts[lines]) - np.searchsorted(feeds, part.bounds[text])
    sizes = np.diff(np.append(heads, len(words.text)))
    owners = np.flatnonzero(np.append(True, words.text[1:] != words.text[:-1])) if len(words.text) else heads
    content = np.zeros(part.count, np.uint64)
    content[words.text[owners]] = _sequence_hashes(folded, owners)
    entries = pa.StructArray.from_arrays(
        [pa.array(place.astype(np.int32)), pa.array(_sequence_hashes(folded, heads).view(np.int64)), pa.array(sizes.astype(np.int64))],
        names=["at", "hash", "words"],
    )
    of_text = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=part.count))).astype(np.int32))
    counts = [n_words, part.count_bytes(_STARTS_CHARACTER & ~BLANK), part.count_bytes(_IS_SYMBOL), np.bincount(text[later], minlength=part.count), repeated]
    return [*(pa.array(x.astype(np.int64)) for x in counts), pa.array(content.view(np.int64)), pa.ListArray.from_arrays(of_text, entries)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["uid", "row", "host", *(x.name for x in _MEASURES)]
    for batch in batches:
        for part in slices(batch.column(3)):
            own = [batch.column(i).slice(part.first, part.count) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*own, *measure(part)], names=names)


def judge_documents(
    docs: DataFrame,
    carry: list[str],
    text_column: str = "text",
    host_column: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    max_share: float = MAX_SHARE,
    min_share_left: float = MIN_SHARE_LEFT,
) -> DataFrame:
    """Each row of ``docs`` with its measures and verdict.

    The result has the columns ``carry`` of the row as the struct ``row``, so
    their names clash with nothing, then the measures, ``removed`` (positions
    of the removed lines), ``words_left``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``MIN_WORDS`` words, or
    when more than ``MAX_REPEATED_PERCENT`` of its words stand in 8-word
    windows that it repeats.  A line goes when more than ``min_documents``
    distinct documents of its host carry it and, if it has less than
    ``LONG_LINE_WORDS`` words, these are more than ``max_share`` of the host's
    documents: short lines also repeat by chance, the more the larger the host.
    Lines are compared by their words
    with A-Z in lower case; copies of one text count as one document.  The
    text with the smallest hash keeps the line, so nothing vanishes from the
    corpus and the order of the rows does not matter.
    A document left with less than ``min_share_left`` of its words is rejected.

    A null text is empty and fails; documents without a host form one group.
    """
    space = Workspace(docs.sparkSession, "line_rules")
    schema = T.StructType(
        [
            T.StructField("uid", T.LongType()),
            T.StructField("row", docs.select(*carry).schema),
            T.StructField("host", T.StringType()),
            *_MEASURES,
        ]
    )
    prepared = docs.select(
        F.monotonically_increasing_id().alias("uid"),
        F.struct(*carry).alias("row"),
        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
        F.col(text_column).alias("text"),
    )
    measured = space.keep(prepared.mapInArrow(_measured, schema))
    lines = measured.select("uid", "host", "content", F.explode("lines").alias("line")).select("uid", "host", "content", "line.*")
    spread = lines.groupBy("host", "hash", "content").agg(F.max("words").alias("words")).groupBy("host", "hash")
    spread = spread.agg(F.count(F.lit(1)).alias("documents"), F.min("content").alias("first_content"), F.max("words").alias("words"))
    hosts = measured.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    frequent = space.keep(
        spread.where(F.col("documents") > min_documents)
        .join(hosts, "host")
        .where((F.col("words") >= LONG_LINE_WORDS) | (F.col("documents") > max_share * F.col("host_documents")))
        .select("host", "hash", "first_content")
    )
    removed = (
        lines.join(frequent, ["host", "hash"])
        .where("content <> first_content")
        .groupBy("uid")
        .agg(F.sum("words").alias("gone"), F.collect_list("at").alias("removed"))
    )
    left: Column = F.col("n_words") - F.coalesce("gone", F.lit(0))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.join(removed, "uid", "left").select(
        "row",
        *(x.name for x in _MEASURES[:5]),
        "removed",
        left.alias("words_left"),
        base_failed.alias("base_failed"),
        (~base_failed & (left >= min_share_left * F.col("n_words"))).alias("kept"),
    )


def clean_documents(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents that pass the rules, with the columns of ``docs`` and without the removed lines."""
    judged = judge_documents(docs, docs.columns, text_column, **options).where("kept")
    text = F.col("row").getField(text_column)
    shorter = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, at: ~F.array_contains("removed", at)), "\n")
    cleaned = F.when(F.col("removed").isNull(), text).otherwise(shorter)
    return judged.select(*(cleaned.alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in docs.columns))
