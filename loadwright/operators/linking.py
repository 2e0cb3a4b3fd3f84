"""Groups of keys that are linked through values they share, directly or through others.

Every round gives each key, and the label it had, the smallest label among its
neighbours, and then the label of that label, so whole groups merge at once.
Labels are written to the shared folder after each round: that cuts the
lineage, and joins of plain tables let Spark split the partition of a key with
very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import run_folder

# Parts into which the keys of one value are split before they are linked.
SPREAD = 1024


def shared_value_links(pairs: DataFrame, key: str, value: str, spread: int = SPREAD) -> DataFrame:
    """Links ``(a, b)`` that connect all keys of each value, about one per pair.

    Each key is linked with the smallest key of its part of the value's keys,
    and those with the smallest of all, so a value that a large share of the
    keys hold makes neither a hot join key nor all pairs of its keys.
    """
    parted = pairs.select(F.col(key).alias("b"), F.col(value).alias("v"), F.pmod(F.xxhash64(key), F.lit(spread)).alias("part")).distinct()
    heads = parted.groupBy("v", "part").agg(F.min("b").alias("head"))
    tops = heads.groupBy("v").agg(F.min("head").alias("a"))
    links = parted.join(heads, ["v", "part"]).select(F.col("head").alias("a"), "b")
    return links.union(heads.join(tops, "v").select("a", F.col("head").alias("b"))).where("a <> b").distinct()


def linked_groups(keys: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """``(key, group)`` for each row of ``keys``: the smallest key it is linked with, itself included.

    ``links`` has the columns ``a`` and ``b``, whose values occur in ``keys``.
    Keys without links are groups of their own.
    """
    spark = keys.sparkSession
    folder = run_folder(spark, "linked_groups")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    both = kept(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("label")), "labels_0")
    turn, changed = 0, not labels.isEmpty()
    while changed:
        turn += 1
        heard = both.join(labels, both.b == labels.node).select(both.a.alias("node"), "label", F.lit(None).alias("own"))
        heard = heard.union(labels.select("node", "label", "label")).groupBy("node").agg(F.min("label").alias("label"), F.max("own").alias("own"))
        # What a key hears is told to its former label too, and through it to all keys of that label.
        told = heard.select("label", F.explode(F.array("node", "own")).alias("node"))
        near = kept(told.groupBy("node").agg(F.min("label").alias("label")), f"near_{turn}")
        far = near.select(F.col("node").alias("via"), F.col("label").alias("further"))
        jumped = near.join(far, near.label == far.via).select("node", F.least("label", "further").alias("label"))
        before, labels = labels, kept(jumped, f"labels_{turn}")
        # Labels only ever fall, so equal digests mean equal labels.
        changed = _digest(before) != _digest(labels)
    named = keys.select(key).distinct().join(labels, F.col(key) == F.col("node"), "left")
    return named.select(key, F.coalesce("label", key).alias("group"))


def _digest(labels: DataFrame) -> int | None:
    return labels.agg(F.bit_xor(F.xxhash64("node", "label"))).first()[0]
