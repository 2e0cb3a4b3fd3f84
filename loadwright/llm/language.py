"""Language identification in two steps: the family first, then the language within it.

Languages of different families are easy to tell apart; related ones share most
of their letter sequences.  A first set of classifiers separates the families.
Within a family, one linear support vector machine for each pair of languages
looks only at what separates these two, and the machines vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.llm.training import bounded_sample, sigmoid
from loadwright.llm.words import SLICE_BYTES, Slice, slices

TRAINING_DOCUMENTS = 1000
BUCKETS = 4096
SLICE_TEXTS = 1000

#: Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "la"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
}

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def features(part: Slice) -> np.ndarray:
    """Hashed frequencies of the two- and three-byte sequences of each text, signs and digits read as blanks."""
    out = np.zeros((part.count, BUCKETS), np.float32)
    for begin, width in product(range(0, len(part.data), SLICE_BYTES), (2, 3)):
        end = min(begin + SLICE_BYTES + width - 1, len(part.data))
        last = end - begin - width + 1
        if last < 1:
            continue
        letters, text = _FOLD[part.data[begin:end]], part.text_of_bytes(begin, end)
        key = np.full(last, width, np.uint32)
        for i in range(width):
            key = key * np.uint32(257) + letters[i : i + last]
        key = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        whole = text[:last] == text[width - 1 :]
        out += np.bincount(text[:last][whole] * BUCKETS + key[whole], minlength=part.count * BUCKETS).reshape(part.count, BUCKETS)
    out = np.sqrt(out)
    return out / np.maximum(np.sqrt((out * out).sum(axis=1, keepdims=True)), 1e-9)


def linear_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, epochs: int = 12) -> np.ndarray:
    """A linear support vector machine by dual coordinate descent; ``y`` is +1 or -1, the last weight is the offset."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    weights, alphas = np.zeros(x.shape[1], np.float32), np.zeros(len(x), np.float32)
    squares = (x * x).sum(axis=1)
    bounds = penalty * len(y) / (2 * np.where(y > 0, max(1, (y > 0).sum()), max(1, (y < 0).sum())))
    chance = np.random.default_rng(11)
    for _ in range(epochs):
        for i in chance.permutation(len(x)):
            alpha = min(max(alphas[i] - (y[i] * (x[i] @ weights) - 1) / squares[i], 0), bounds[i])
            weights += (alpha - alphas[i]) * y[i] * x[i]
            alphas[i] = alpha
    return weights


@dataclass
class LanguageModel:
    """One machine per family against the rest, and one per pair of languages within a family."""

    families: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]
    members: dict[str, list[str]]

    def predict(self, part: Slice) -> tuple[list[str], np.ndarray]:
        x = features(part)
        margin = lambda w: x @ w[:-1] + w[-1]
        names = sorted(self.members)
        by_family = np.column_stack([margin(self.families[f]) if f in self.families else np.ones(len(x)) for f in names])
        chosen = by_family.argmax(axis=1)
        found, scores = np.empty(len(x), object), sigmoid(3 * by_family.max(axis=1))
        for number, family in enumerate(names):
            own, languages = chosen == number, self.members[family]
            votes = np.zeros((len(x), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                sure = sigmoid(3 * margin(self.pairs[languages[a], languages[b]]))
                votes[:, a] += sure
                votes[:, b] += 1 - sure
            found[own] = np.array(languages, object)[votes.argmax(axis=1)[own]]
            if len(languages) > 1:
                scores[own] *= votes.max(axis=1)[own] / (len(languages) - 1)
        return found.tolist(), np.clip(scores, 0, 1)


def train(x: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fit the machines to feature rows and their languages; the same input gives the same model."""
    members: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        members.setdefault(family_of(language), []).append(language)
    families = np.array([family_of(language) for language in languages])
    against_rest = {f: linear_machine(x, np.where(families == f, 1, -1)) for f in members} if len(members) > 1 else {}
    pairs = {}
    for related in members.values():
        for a, b in combinations(related, 2):
            own = (languages == a) | (languages == b)
            pairs[a, b] = linear_machine(x[own], np.where(languages[own] == a, 1, -1))
    return LanguageModel(against_rest, pairs, members)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(2), most=SLICE_TEXTS):
            rows = pa.array([x.tobytes() for x in features(part).astype(np.float16)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(part.first, part.count) for i in range(2)), rows], names=["key", "lang", "x"])


def train_on(docs: DataFrame, usable: Column, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", size: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Train on about ``size`` documents of each language for which ``usable`` holds; None when there are none.

    Only the sample's feature rows reach the driver.
    """
    known = docs.where(usable).where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    sample = bounded_sample(known.select(F.col(id_column).cast("string").alias("key"), F.col(language_column).alias("lang"), F.col(text_column).alias("text")), "key", size, per="lang")
    found = sample.mapInArrow(_featured, "key string, lang string, x binary").toArrow().sort_by([("key", "ascending"), ("x", "ascending")])
    if not found.num_rows:
        return None
    x = np.stack([np.frombuffer(row, np.float16) for row in found["x"].to_pylist()]).astype(np.float32)
    return train(x, np.array(found["lang"].to_pylist(), object))


def identify(docs: DataFrame, model: LanguageModel | None, carry: list[str], text_column: str = "text") -> DataFrame:
    """The language of whole texts: the columns ``carry`` as the struct ``row``, ``lang_pred`` and ``score``.

    ``und`` with a score of zero where the text is null or has no letter, or where there is no model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), most=SLICE_TEXTS):
                lettered = batch.column(2).slice(part.first, part.count).to_numpy(zero_copy_only=False)
                found, scores = model.predict(part) if model else (["und"] * part.count, np.zeros(part.count))
                languages = [language if known else "und" for language, known in zip(found, lettered, strict=True)]
                scores = np.where(lettered, scores, 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.count), pa.array(languages, pa.string()), pa.array(scores)], names=["row", "lang_pred", "score"])

    schema = T.StructType([T.StructField("row", docs.select(*carry).schema), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    lettered = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.struct(*carry).alias("row"), F.col(text_column).alias("text"), lettered.alias("lettered")).mapInArrow(run, schema)
