"""Profiling operators that find what makes joins and groupings by key expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01, count_name: str = "lines") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row count and share.

    Counting is a map-side-combined aggregate, so a hot key costs no more than
    any other; the total is a scalar subquery over the (much smaller) counts,
    not a join, and at most ``1 / min_share`` keys can qualify.
    """
    counts = df.groupBy(key).agg(F.count("*").alias(count_name))
    total = counts.select(F.sum(count_name)).scalar()
    return counts.where(F.col(count_name) >= F.lit(min_share) * total).select(
        key, count_name, (F.col(count_name) / total).cast("double").alias("share")
    )


def ambiguous_keys(df: DataFrame, key: str, value: str, distinct_name: str = "values") -> DataFrame:
    """Keys with at least two distinct values (NULL counts as one), and the value a first match takes.

    Two map-side-combined aggregations: per (key, value), then per key.
    """
    per_value = df.groupBy(key, value).agg(F.count("*").alias("n"))
    return (
        per_value.groupBy(key)
        .agg(
            F.sum("n").alias("rows"),
            F.count("*").alias(distinct_name),
            F.min(F.struct(F.col(value).alias("v"))).getField("v").alias("chosen"),
        )
        .where(F.col(distinct_name) >= 2)
    )


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct ``value`` per ``group``.

    The sketch is fixed-size per group and merged map-side; ``rsd`` is the
    relative standard deviation of the estimate.
    """
    return df.groupBy(group).agg(
        F.count("*").alias("lines"), F.approx_count_distinct(value, rsd).alias("distinct_names")
    )
