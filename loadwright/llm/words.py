"""Words of many texts at once, as numpy arrays over the bytes of an Arrow string column.

A word is a run of characters other than space and the controls 0x09-0x0D.
Words carry a 64-bit hash, so shingles and repeats are found by array
operations over whole batches instead of a Python loop per word.  Texts are
always read whole; a batch is cut between texts into slices of about
``SLICE_BYTES`` so the arrays of one slice stay small.  A single text that is
longer is worked through in blocks of that size, so that only its words, not
its bytes, take arrays of 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 2**64)


@lru_cache(maxsize=1)
def _powers(length: int = 2 * SLICE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length, _STEP, np.uint64)
    down = np.full(length, _STEP_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Slice:
    """Some consecutive texts of a batch: ``data`` holds their bytes, ``bounds`` where each starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    _sums: dict[bool, np.ndarray] = field(default_factory=dict, repr=False)

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def text_of_bytes(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The text that each byte from ``begin`` to ``end`` belongs to."""
        return np.repeat(np.arange(self.count), np.diff(np.clip(self.bounds, begin, len(self.data) if end is None else end)))

    def count_bytes(self, wanted: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in ``wanted``, a flag for each byte value."""
        found = np.zeros(self.count, np.int64)
        for begin in range(0, len(self.data), SLICE_BYTES):
            end = min(begin + SLICE_BYTES, len(self.data))
            found += np.bincount(self.text_of_bytes(begin, end)[wanted[self.data[begin:end]]], minlength=self.count)
        return found

    def range_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; ranges with equal bytes get equal hashes."""
        up, down = _powers()
        codes = _BYTE_CODES[_LOWER] if fold_case else _BYTE_CODES
        if len(self.data) < len(up):
            if fold_case not in self._sums:
                self._sums[fold_case] = np.zeros(len(self.data) + 1, np.uint64)
                np.cumsum(codes[self.data] * up[: len(self.data)], out=self._sums[fold_case][1:])
            sums = self._sums[fold_case]
            return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        block = len(up)
        blocks = len(self.data) // block + 1
        raised, lowered = (np.array([pow(step, block * i, 2**64) for i in range(blocks)], np.uint64) for step in (_STEP, _STEP_INVERSE))
        places = np.concatenate([starts, ends])
        order = np.argsort(places, kind="stable")
        cuts = np.searchsorted(places[order], np.arange(blocks + 1) * block)
        at_place, total = np.zeros(len(places), np.uint64), np.zeros(1, np.uint64)
        for i in range(blocks):
            some = self.data[i * block : (i + 1) * block]
            sums = np.append(total, total + np.cumsum(codes[some] * up[: len(some)]) * raised[i])
            own = order[cuts[i] : cuts[i + 1]]
            at_place[own] = sums[places[own] - i * block]
            total = sums[-1:]
        return mix((at_place[len(starts) :] - at_place[: len(starts)]) * down[starts % block] * lowered[starts // block] + (ends - starts).astype(np.uint64))

    def words(self, fold_case: bool = False, apart: np.ndarray = BLANK) -> Words:
        """The runs of bytes that are not marked in ``apart``, a flag for each byte value."""
        found, begin = [], 0
        for block in blocks(self, apart):
            words = block._words(fold_case, apart)
            found.append((words.text, words.starts + begin, words.ends + begin, words.hashes))
            begin += len(block.data)
        return Words(*(np.concatenate(x) for x in zip(*found, strict=True)), self.count) if len(found) > 1 else words

    def _words(self, fold_case: bool, apart: np.ndarray) -> Words:
        inside = ~apart[self.data]
        before = np.zeros(len(self.data), bool)
        before[1:] = inside[:-1]
        heads = self.bounds[:-1][np.diff(self.bounds) > 0]
        before[heads] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(self.data), bool)
        after[:-1] = inside[1:]
        after[heads[1:] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        text = np.searchsorted(self.bounds, starts, side="right") - 1
        return Words(text, starts, ends, self.range_hashes(starts, ends, fold_case), self.count)


@dataclass
class Words:
    """The words of a slice in order: the text each belongs to, its byte range and its hash."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    count: int

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.count)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of ``width`` words within one text."""
        if len(self.text) < width:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = len(self.text) - width + 1
        first = np.flatnonzero(self.text[:last] == self.text[width - 1 :])
        combined = np.full(len(first), width, np.uint64)
        for i in range(width):
            combined = mix(combined * np.uint64(_STEP) + self.hashes[first + i])
        return first, combined


def slices(texts: pa.Array, budget: int = SLICE_BYTES, most: int | None = None) -> Iterator[Slice]:
    """Cut a string column between texts into slices of about ``budget`` bytes and at most ``most`` texts; a null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + budget, side="right")) - 1
        last = min(max(last, first + 1), len(texts), first + (most or len(texts)))
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def blocks(part: Slice, apart: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[Slice]:
    """A slice as it is or, where one long text makes it longer than twice ``budget``, in blocks that cut no word of that text."""
    if part.count > 1 or len(part.data) <= 2 * budget:
        yield part
        return
    begin = 0
    while begin < len(part.data):
        end = begin + budget
        while end < len(part.data):
            gaps = np.flatnonzero(apart[part.data[end : end + budget]])
            end += int(gaps[0]) if len(gaps) else budget
            if len(gaps):
                break
        end = min(end, len(part.data))
        yield Slice(part.first, part.data[begin:end], np.array([0, end - begin]))
        begin = end


def of_schema(batch: pa.RecordBatch, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """``batch`` with further columns behind its own."""
    arrays = [*batch.columns, *(x if isinstance(x, pa.Array | pa.ChunkedArray) else pa.array(x) for x in columns.values())]
    return pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, *columns])
