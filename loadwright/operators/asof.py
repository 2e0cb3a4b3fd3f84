"""As-of joins: to each row, what was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(left: DataFrame, right: DataFrame, key: str, at: str, tie_break: list[str], stretch: str = "hour") -> DataFrame:
    """The rows of ``left`` as the struct ``row``, each with the newest row of ``right`` not after it as ``found``.

    Both sides have the columns ``key`` and ``at``, which are never null.  Of rows of
    ``right`` with one time the last by ``tie_break`` counts.  ``found`` is null where there is none.

    Rows are put in order within one key and ``stretch`` of time.  What earlier
    stretches end with is carried over, one small row each, so the many rows of
    a frequent key are ordered by many tasks.
    """
    others = [c for c in right.columns if c not in (at, *tie_break)]
    own = left.select(F.struct(*left.columns).alias("row"), F.col(key).alias("key"), F.col(at).alias("at"))
    known = right.select(F.struct(at, *tie_break, *others).alias("found"), F.col(key).alias("key"), F.col(at).alias("at"))
    events = own.unionByName(known, allowMissingColumns=True).withColumn("stretch", F.date_trunc(stretch, "at"))
    before = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = events.groupBy("key", "stretch").agg(F.max("found").alias("last"), F.count("row").alias("rows"))
    carried = ends.withColumn("carried", F.max("last").over(before)).where("rows > 0 and carried is not null").select("key", "stretch", "carried")
    until_now = Window.partitionBy("key", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("within", F.max("found").over(until_now)).where("row is not null")
    return within.join(carried, ["key", "stretch"], "left").select("row", F.coalesce("within", "carried").alias("found"))
