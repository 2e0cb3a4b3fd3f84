"""Connected components of a graph held as a table of edges.

Each round gives every node the smallest label among itself and its
neighbours and then the label of its label, so labels travel twice as far each
round.  Labels are written to the shared folder after every step: joins read
plain tables on both sides, which lets adaptive execution split the partition
of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.storage import Workspace


def connected_components(edges: DataFrame, space: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``edges``: the smallest node it is connected to.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type.  Direction,
    repeats and self-loops do not matter; edges with a null end are ignored.
    """
    ends = edges.select("a", "b").dropna()
    both = space.keep(ends.union(ends.select("b", "a")).distinct())
    labels = space.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label")))
    # The fingerprint of a table without rows is null.
    state = _fingerprint(labels)
    while state is not None:
        spread = both.join(labels, both.b == labels.node).select(both.a.alias("node"), "label").union(labels)
        near = space.keep(spread.groupBy("node").agg(F.min("label").alias("label")))
        space.drop(labels)
        far = near.select(F.col("node").alias("via"), F.col("label").alias("next"))
        labels = space.keep(near.join(far, near.label == far.via).select("node", F.least("label", "next").alias("label")))
        space.drop(near)
        before, state = state, _fingerprint(labels)
        if state == before:
            break
    return labels.withColumnRenamed("label", "component")


def _fingerprint(labels: DataFrame) -> int | None:
    return labels.agg(F.bit_xor(F.xxhash64("node", "label"))).first()[0]
