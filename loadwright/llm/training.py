"""What the trained text models share: bounded training samples and byte n-gram features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int, per: str | None = None) -> DataFrame:
    """About ``size`` rows chosen by a hash of ``key``, the same in every run; all rows when there are fewer.

    With ``per``, about ``size`` rows of each value of that column, which
    must have few values.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30))
    if per is None:
        share = min(1.0, size / max(rows.count(), 1))
        return rows.where(place < int(share * (1 << 30)))
    chosen = F.lit(False)
    for value, count in rows.groupBy(per).count().collect():
        chosen = chosen | ((F.col(per) == value) & (place < int(min(1.0, size / count) * (1 << 30))))
    return rows.where(chosen)


class Adam:
    """Adaptive gradient steps on a list of parameter arrays, in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.step_count = parameters, rate, 0
        self.mean = [np.zeros_like(p) for p in parameters]
        self.square = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.step_count += 1
        for p, g, m, s in zip(self.parameters, gradients, self.mean, self.square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= self.rate * (m / (1 - 0.9**self.step_count)) / (np.sqrt(s / (1 - 0.999**self.step_count)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
