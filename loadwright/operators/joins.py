"""Key-based enrichment: first-match joins, dictionary lookups and co-groups.

"First" is always defined by an order, never by arrival: the first row of a key
is the smallest by the ``order_by`` columns, NULL sorting first.  It is taken
with one ``min`` over a struct, an aggregate Spark combines map-side, so a key
holding a large share of the rows is reduced inside each task before the
shuffle and never gathers its rows in one place.  The reduced side holds one
row per key, so joining it cannot multiply the other side's rows, and Spark
broadcasts it when its measured size is under the broadcast threshold.

When it is too large to broadcast, the other side is shuffled by key, and a
key holding a large share of its rows would land in one task.  Adaptive
execution does not split that partition for these plans, so joins take an
explicit list of hot keys (``frequent_keys``, from a bounded sample): rows of
hot keys join a broadcast of those keys' reduced rows, at most one per hot key,
and only the remaining rows are shuffled.

Co-groups build one array per input.  Arrays are sorted in two phases: rows
are first gathered and sorted in blocks of a key (``block``), then the sorted
blocks are concatenated in block order, so no single task sorts all of a hot
key's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the values of its smallest row by ``order_by`` (NULL first).

    Ties on ``order_by`` are broken by the ``carry`` columns, so the result is
    deterministic.  Columns are ``key``, then ``order_by``, then ``carry``.
    """
    cols = list(order_by) + [c for c in carry if c not in order_by and c != key]
    first = F.min(F.struct(*[F.col(c) for c in cols])).alias("_first")
    return df.groupBy(key).agg(first).select(key, *[F.col("_first").getField(c).alias(c) for c in cols])


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01, fraction: float = 0.01,
                  seed: int = 17, min_sampled: int = 10) -> list:
    """Keys holding at least ``min_share`` of a sample of ``df``: the hot keys of a join.

    One job: a rollup counts the sample per key and in total, combined
    map-side, and only the ``1 / min_share`` most frequent keys come back to the
    driver, so the list is bounded whatever the data size.  Pass a cheap
    upstream of the join input (before de-duplication, for example); a wrong
    guess only costs speed.  A key must also appear ``min_sampled`` times, so
    tiny samples flag nothing.
    """
    limit = int(1 / min_share)
    sampled = df.select(F.col(key).alias("_k")).sample(fraction=fraction, seed=seed)
    counts = sampled.rollup("_k").agg(F.count("*").alias("n"), F.grouping_id().alias("total_row"))
    top = counts.orderBy(F.desc("total_row"), F.desc("n")).limit(limit + 1).collect()
    total = sum(r.n for r in top if r.total_row)
    enough = max(min_share * total, min_sampled)
    return [r._k for r in top if not r.total_row and r._k is not None and r.n >= enough]


def left_join_first(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
    right_key: str | None = None,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Exactly one row per left row, merged with the first right row of the same key.

    On a match the right values replace same-named left values, even when they
    are NULL; without a match right-only columns are NULL.  Keys are compared
    null-safely, so NULL keys match each other.  Right-only keys give nothing.

    ``hot_keys`` (see ``frequent_keys``) splits the join: left rows of a hot key
    are joined to a broadcast of those keys' first rows, at most one row per
    hot key, so they are never shuffled into a single task; all other rows take
    the ordinary join.  The result does not depend on which keys are listed.
    """
    right_key = right_key or key
    values = [c for c in right.columns if c != right_key]
    first = first_per_key(right, right_key, order_by or values, values)
    renamed = first.select(
        F.col(right_key).alias("_rkey"),
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(values)],
        F.lit(True).alias("_matched"),
    )
    joined = split_left_join(left, renamed, key, "_rkey", hot_keys)
    return _merge_first(joined, left.columns, values)


# Number of buckets rows of hot keys are spread over in the shuffled join.
HOT_SPREAD = 1 << 16


def split_left_join(left: DataFrame, reduced: DataFrame, key: str, reduced_key: str,
                    hot_keys: Sequence | None = None) -> DataFrame:
    """Null-safe left join with a side of at most one row per key, hot keys handled apart.

    In one pass over ``left``: every row first meets a broadcast of the reduced
    rows of ``hot_keys`` (a side bounded by the list); then the ordinary,
    size-planned join runs with a join key extended by a spreading salt that
    is non-zero only for hot rows, which therefore scatter evenly over the
    shuffle and match nothing there.  Each output row takes the match of its
    own branch.
    """
    if not hot_keys:
        return left.join(reduced, left[key].eqNullSafe(reduced[reduced_key]), "left")
    hot = list(hot_keys)
    reduced_cols = reduced.columns
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(HOT_SPREAD - 1)) + 1
    tagged = left.withColumn("_spread", F.when(is_hot, spread).otherwise(F.lit(0).cast("bigint")))
    hot_right = F.broadcast(
        reduced.where(F.coalesce(F.col(reduced_key).isin(hot), F.lit(False)))
        .select(*[F.col(c).alias(f"_hot{c}") for c in reduced_cols])
    )
    first = tagged.join(hot_right, tagged[key].eqNullSafe(hot_right[f"_hot{reduced_key}"]), "left")
    cold_right = reduced.where(~F.coalesce(F.col(reduced_key).isin(hot), F.lit(False))).withColumn(
        "_rspread", F.lit(0).cast("bigint")
    )
    cond = (first["_spread"] == cold_right["_rspread"]) & first[key].eqNullSafe(cold_right[reduced_key])
    both = first.join(cold_right, cond, "left")
    from_hot = F.col("_spread") != 0
    picked = [F.when(from_hot, F.col(f"_hot{c}")).otherwise(F.col(c)).alias(c) for c in reduced_cols]
    return both.select(*[F.col(c) for c in left.columns], *picked)


def _merge_first(joined: DataFrame, left_columns: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Project a joined first match: right values win on a match, right-only columns follow."""
    matched = F.col("_matched").isNotNull()
    out = []
    for c in left_columns:
        if c in values:
            out.append(F.when(matched, F.col(f"_r{values.index(c)}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(f"_r{i}").alias(c) for i, c in enumerate(values) if c not in left_columns]
    return joined.select(*out)


def lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    value: str,
    into: str | None = None,
    table_key: str | None = None,
    on_missing: str = "error",
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Add ``into`` (default ``value``) by looking ``df[key]`` up in a key-to-value table.

    A repeated key in ``table`` resolves to its smallest value, NULL first.
    ``on_missing='error'`` fails the job on the first key that is absent, also
    when the result is only counted; ``'null'`` leaves the value NULL.  Setting
    ``into`` to ``key`` replaces the key in place by its looked-up value.
    ``hot_keys`` splits frequent keys off to a bounded broadcast, as in
    ``left_join_first``.
    """
    if on_missing not in ("error", "null"):
        raise ValueError("on_missing must be 'error' or 'null'")
    table_key = table_key or key
    into = into or value
    dictionary = first_per_key(table, table_key, [value]).select(
        F.col(table_key).alias("_lkey"), F.col(value).alias("_lvalue"), F.lit(True).alias("_found")
    )
    joined = split_left_join(df, dictionary, key, "_lkey", hot_keys)
    if on_missing == "error":
        missing = F.concat(F.lit("lookup key not found: "), F.coalesce(F.col(key).cast("string"), F.lit("NULL")))
        # A filter, not a projected column: Catalyst may prune an unused column
        # but must evaluate a filter, so the check also runs under count().
        joined = joined.where(F.when(F.col("_found").isNull(), F.raise_error(missing)).otherwise(F.lit(True)))
    if into in df.columns:
        return joined.select(*[F.col("_lvalue").alias(c) if c == into else F.col(c) for c in df.columns])
    return joined.select(*[F.col(c) for c in df.columns], F.col("_lvalue").alias(into))


def merge_by_key(inputs: Mapping[str, DataFrame], key: str, value: str = "value") -> DataFrame:
    """One row per key found in any input, with each input's first (smallest) value.

    Each input holds ``key`` and ``value``; the output has one column per input
    name, NULL when that input has no row for the key.  This is a full outer
    combination in a single shuffle with map-side reduction.
    """
    tagged = None
    for name, df in inputs.items():
        part = df.select(F.col(key).alias(key), F.lit(name).alias("_src"), F.col(value).alias("_value"))
        tagged = part if tagged is None else tagged.unionByName(part)
    picks = [
        F.min(F.when(F.col("_src") == name, F.struct(F.col("_value").alias("v")))).getField("v").alias(name)
        for name in inputs
    ]
    return tagged.groupBy(key).agg(*picks)


def _sorted_lists(tagged: DataFrame, names: Sequence[str], block: bool) -> DataFrame:
    if not block:
        return tagged.groupBy("_key").agg(*[F.sort_array(F.collect_list(n)).alias(n) for n in names])
    partial = tagged.groupBy("_key", "_block").agg(*[F.sort_array(F.collect_list(n)).alias(n) for n in names])
    merged = partial.groupBy("_key").agg(
        *[F.sort_array(F.collect_list(F.struct(F.col("_block").alias("b"), F.col(n).alias("rows")))).alias(n) for n in names]
    )
    return merged.select("_key", *[F.flatten(F.transform(n, lambda x: x.getField("rows"))).alias(n) for n in names])


def cogroup(
    inputs: Mapping[str, DataFrame],
    key: str,
    block: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """One row per key found in any input, with one sorted array of records per input.

    A record is a struct of the input's other columns; arrays sort by the
    record's fields in order, NULL first, and an input without the key gives an
    empty array.  ``block(df)`` may return, per record, an orderable column
    that never decreases along that sort order (for example a file name and a
    line-number range); records are then sorted per block in parallel and the
    blocks concatenated, which keeps a hot key's sort off a single task.
    """
    names = list(inputs)
    tagged = None
    for name, df in inputs.items():
        rec = F.struct(*[F.col(c) for c in df.columns if c != key])
        cols = [F.col(key).alias("_key"), rec.alias(name)]
        if block is not None:
            cols.append(block(df).alias("_block"))
        part = df.select(*cols)
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    grouped = _sorted_lists(tagged, names, block is not None)
    return grouped.withColumnRenamed("_key", key)


def cogroup_positional(
    inputs: Sequence[DataFrame],
    key: str,
    block: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """``cogroup`` for inputs given by position; their arrays are named ``_0``, ``_1``, ..."""
    return cogroup({f"_{i}": df for i, df in enumerate(inputs)}, key, block)


def values_only(grouped: DataFrame, names: Sequence[str], field: str) -> DataFrame:
    """Turn arrays of one-field records into arrays of that field's values."""
    return grouped.select(
        *[F.transform(c, lambda x: x.getField(field)).alias(c) if c in names else F.col(c) for c in grouped.columns]
    )


def unnest_cogroup(grouped: DataFrame, source: str, join: str, key: str) -> DataFrame:
    """Flatten a co-group: each ``source`` record merged with the first ``join`` record.

    Join values replace same-named source values when the key has a join
    record (even when NULL); otherwise the source record is kept unchanged.
    """
    src_fields = [f.name for f in grouped.schema[source].dataType.elementType.fields]
    join_fields = [f.name for f in grouped.schema[join].dataType.elementType.fields]
    exploded = grouped.select(key, F.explode(source).alias("_s"), F.get(F.col(join), 0).alias("_j"))
    matched = F.col("_j").isNotNull()
    out = [F.col(key)]
    for f in src_fields:
        if f in join_fields:
            out.append(F.when(matched, F.col("_j").getField(f)).otherwise(F.col("_s").getField(f)).alias(f))
        else:
            out.append(F.col("_s").getField(f).alias(f))
    out += [F.col("_j").getField(f).alias(f) for f in join_fields if f not in src_fields]
    return exploded.select(*out)


def record_parts(records: DataFrame, key: str, order_by: Sequence[str], size: int, block: Column,
                 hot_keys: Sequence | None = None, copies: bool = False) -> DataFrame:
    """The records of each key in order, cut into parts: ``(key, part, records)``.

    ``records`` lists the other columns of at most ``size`` rows; only a key's
    last part may hold fewer, and parts count from 1.  No row of ``records``
    is dropped, and no output row grows with the number of a key's rows.  With
    ``copies``, rows of a key that agree in ``order_by`` are copies of one row
    and count once.

    ``block`` never decreases along ``order_by``.  Rows are numbered within
    their block and blocks by their counts, so many tasks share a frequent key.
    With ``hot_keys`` (see ``frequent_keys``) only those keys are worked through
    in blocks; the rows of all others are shuffled just once, by key.  The
    result does not depend on which keys are listed.
    """
    if hot_keys is None:
        return _parts_by_block(records, key, order_by, size, block, copies)
    is_hot = F.coalesce(F.col(key).isin(list(hot_keys)), F.lit(False))
    rest = records.where(~is_hot)
    if copies:
        rest = rest.repartition(key).dropDuplicates([key, *order_by])
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    parts = _listed_parts(rest.withColumn("_place", place), records.columns, key, order_by, size)
    return parts.union(_parts_by_block(records.where(is_hot), key, order_by, size, block, copies)) if hot_keys else parts


def _parts_by_block(records: DataFrame, key: str, order_by: Sequence[str], size: int, block: Column, copies: bool) -> DataFrame:
    placed = records.withColumn("_block", block)
    if copies:
        placed = placed.repartition(key, "_block").dropDuplicates([key, "_block", *order_by])
    counts = placed.groupBy(key, "_block").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(key).alias("_key"), F.col("_block").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(key, "_block").orderBy(*order_by))
    joined = placed.withColumn("_place", inside).join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_of")))
    return _listed_parts(joined.withColumn("_place", F.col("_start") + F.col("_place")), records.columns, key, order_by, size)


def _listed_parts(placed: DataFrame, columns: Sequence[str], key: str, order_by: Sequence[str], size: int) -> DataFrame:
    """The rows of each key as lists of ``size``, by their ``_place`` in its order from 1."""
    part = (F.floor((F.col("_place") - 1) / size) + 1).cast("bigint").alias("part")
    fields = [c for c in columns if c != key]
    sorted_first = [*order_by, *(c for c in fields if c not in order_by)]
    rows = F.sort_array(F.collect_list(F.struct(*sorted_first)))
    listed = placed.select(key, part, *fields).groupBy(key, "part").agg(rows.alias("records"))
    if sorted_first == fields:
        return listed
    return listed.withColumn("records", F.transform("records", lambda x: F.struct(*[x[c].alias(c) for c in fields])))
