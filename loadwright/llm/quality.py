"""Document quality by attention-based multiple-instance learning.

Labels mark whole documents, but a bad document may be bad in one passage
only.  Every passage is encoded, gated attention learns from the document
labels which passages matter, and the weighted sum of the passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.llm.training import Adam, bounded_sample, sigmoid
from loadwright.llm.words import SLICE_BYTES, Slice, slices

TRAINING_DOCUMENTS = 6000
PASSAGE_BYTES = 512
MAX_PASSAGES = 64

#: Characters with a class of their own; the rest are letters, digits, blanks, line feeds or other signs.
_OWN_CLASS = b".,!|*$%&#<"
_CLASSES = 16
_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123] = 0
_CLASS[128:] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[9, 11, 12, 13, 32]] = 4
_CLASS[list(_OWN_CLASS)] = np.arange(6, 6 + len(_OWN_CLASS)) % _CLASSES
_CLASS[10] = 15

FEATURES = _CLASSES * _CLASSES + 1


def passages(part: Slice, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage of the texts, and the text each belongs to.

    A text is cut into passages of ``PASSAGE_BYTES``, longer ones when there
    would be more than ``most``; an empty text is one empty passage.
    Features are how often each pair of character classes stands side by side,
    and the share of words that the passage has said before.
    """
    lengths = np.diff(part.bounds)
    widths = np.maximum(PASSAGE_BYTES, -(-lengths // most) if most else 0)
    widths = np.broadcast_to(widths, lengths.shape)
    counts = np.maximum(1, -(-lengths // widths))
    first = np.append(0, np.cumsum(counts))
    owner = np.repeat(np.arange(part.count), counts)
    passage_at = lambda text, at: first[text] + (at - part.bounds[text]) // widths[text]
    found = np.zeros((len(owner), _CLASSES * _CLASSES), np.int32)
    for begin in range(0, len(part.data), SLICE_BYTES):
        end = min(begin + SLICE_BYTES + 1, len(part.data))  # the next block's first byte ends this one's last pair
        passage = passage_at(part.text_of_bytes(begin, end), np.arange(begin, end))
        classes = _CLASS[part.data[begin:end]]
        pairs = (passage[1:] - passage[0]) * (_CLASSES * _CLASSES) + classes[:-1] * _CLASSES + classes[1:]
        touched = found[passage[0] : passage[-1] + 1]
        touched += np.bincount(pairs[passage[1:] == passage[:-1]], minlength=touched.size).reshape(touched.shape)
    words = part.words(fold_case=True)
    of_word = passage_at(words.text, words.starts)
    order = np.lexsort((words.hashes, of_word))
    again = (of_word[order][1:] == of_word[order][:-1]) & (words.hashes[order][1:] == words.hashes[order][:-1])
    repeated = np.bincount(of_word[order][1:][again], minlength=len(owner)) / np.maximum(1, np.bincount(of_word, minlength=len(owner)))
    shares = np.sqrt(found / np.maximum(1, found.sum(axis=1, keepdims=True)))
    return np.column_stack([shares, repeated]).astype(np.float32), owner


@dataclass
class AttentionModel:
    """A passage encoder, gated attention over the passages of a text, and a scorer."""

    center: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray]

    def forward(self, features: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, tuple]:
        encode, bias, view, gate, attend, weigh, offset = self.parameters
        x = (features - self.center) * self.scale
        hidden = np.tanh(x @ encode + bias)
        seen, passed = np.tanh(hidden @ view), sigmoid(hidden @ gate)
        strength = (seen * passed) @ attend
        heads = np.searchsorted(owner, np.arange(count))
        strength = np.exp(strength - np.maximum.reduceat(strength, heads)[owner])
        attention = strength / np.add.reduceat(strength, heads)[owner]
        text = np.add.reduceat(attention[:, None] * hidden, heads, axis=0)
        return text @ weigh + offset[0], (x, hidden, seen, passed, attention, text)

    def gradients(self, features: np.ndarray, owner: np.ndarray, labels: np.ndarray, weights: np.ndarray, decay: float) -> list[np.ndarray]:
        encode, _, view, gate, attend, weigh, _ = self.parameters
        logits, (x, hidden, seen, passed, attention, text) = self.forward(features, owner, len(labels))
        error = (sigmoid(logits) - labels) * weights / len(labels)
        to_text = error[owner, None] * weigh
        to_hidden = attention[:, None] * to_text
        to_strength = attention * ((hidden - text[owner]) * to_text).sum(axis=1)
        to_seen = to_strength[:, None] * attend * passed * (1 - seen**2)
        to_passed = to_strength[:, None] * attend * seen * passed * (1 - passed)
        to_hidden = to_hidden + to_seen @ view.T + to_passed @ gate.T
        to_x = to_hidden * (1 - hidden**2)
        found = [x.T @ to_x, to_x.sum(axis=0), hidden.T @ to_seen, hidden.T @ to_passed, (seen * passed).T @ to_strength, text.T @ error, np.array([error.sum()])]
        return [g + decay * p for g, p in zip(found, self.parameters, strict=True)]

    def scores(self, part: Slice) -> np.ndarray:
        features, owner = passages(part)
        return sigmoid(self.forward(features, owner, part.count)[0])


def train(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, gates: int = 12, epochs: int = 40, rate: float = 0.01, batch: int = 128) -> AttentionModel:
    """Fit the model to bags of passage features with one label each; the same input gives the same model."""
    chance = np.random.default_rng(7)
    everything = np.concatenate(bags)
    center, scale = everything.mean(axis=0), 1 / (everything.std(axis=0) + 0.02)
    shapes = [(FEATURES, hidden), (hidden,), (hidden, gates), (hidden, gates), (gates,), (hidden,), (1,)]
    model = AttentionModel(center, scale, [chance.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or s[0] > 1 else np.zeros(s) for s in shapes])
    steps = Adam(model.parameters, rate)
    for epoch in range(epochs):
        steps.rate = rate * (1 - epoch / epochs) + rate / 20
        order = chance.permutation(len(bags))
        for begin in range(0, len(order), batch):
            some = order[begin : begin + batch]
            owner = np.repeat(np.arange(len(some)), [len(bags[i]) for i in some])
            steps.step(model.gradients(np.concatenate([bags[i] for i in some]), owner, labels[some], np.ones(len(some)), 1e-4))
    return model


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            features, owner = passages(part, MAX_PASSAGES)
            heads = np.searchsorted(owner, np.arange(part.count + 1))
            packed = [features[a:b].astype(np.float16).tobytes() for a, b in zip(heads[:-1], heads[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.count), pa.array(packed, pa.binary())], names=["label", "bag"])


def train_on(docs: DataFrame, labels: DataFrame, usable: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", size: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Train on a sample of about ``size`` labelled documents for which ``usable`` holds.

    The sample's passage features, at most ``MAX_PASSAGES`` rows a document,
    are all that reaches the driver.  None when no document has a label.
    """
    chosen = bounded_sample(labels.where(usable).where(F.col(label_column).isNotNull()).select(id_column, label_column), id_column, size)
    texts = docs.select(id_column, F.col(text_column).alias("text")).join(chosen, id_column)
    found = texts.select(F.col(label_column).cast("double"), "text").mapInArrow(_bags, "label double, bag binary").toArrow()
    if not found.num_rows:
        return None
    order = np.argsort([hash_of(x) for x in found["bag"].to_pylist()], kind="stable")
    bags = [np.frombuffer(found["bag"][int(i)].as_py(), np.float16).reshape(-1, FEATURES).astype(np.float32) for i in order]
    return train(bags, found["label"].to_numpy()[order])


def hash_of(data: bytes) -> int:
    """An order of the training rows that does not depend on the tasks they come from."""
    return int(np.frombuffer(data, np.uint16).astype(np.uint64).dot(np.arange(1, len(data) // 2 + 1, dtype=np.uint64)))


def score_documents(docs: DataFrame, model: AttentionModel | None, carry: list[str], text_column: str = "text") -> DataFrame:
    """Score whole texts: the columns ``carry`` as the struct ``row``, and ``score`` from 0 to 1.

    A null text scores like an empty one.  Without a model every score is 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                scores = model.scores(part) if model else np.full(part.count, 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.count), pa.array(scores.astype(np.float64))], names=["row", "score"])

    schema = T.StructType([T.StructField("row", docs.select(*carry).schema), T.StructField("score", T.DoubleType())])
    return docs.select(F.struct(*carry).alias("row"), F.col(text_column).alias("text")).mapInArrow(run, schema)
