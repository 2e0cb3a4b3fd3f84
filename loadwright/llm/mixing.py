"""Mix sources to target weights by pivotal dependent rounding, in DataFrame operations only.

A source that should give 1.7 times its words takes every document once and
each once more with a probability of 0.7.  Drawing these independently would
miss the target; here the fractional parts are paired.  One side gains what
the other loses, by chance and in proportion to their sizes, until the part
of one is zero or one.  The words taken stay constant in every step, so a
source misses its target by less than one document.

Documents are rounded within small blocks, the longest first.  A long document
meets all shorter ones of its block at once, which share one part, so that it
settles while they stay open.  The one that a block leaves open is short, as a rule.  It
goes on to the next level, a tree that ends in one document per source, which
is rounded to the nearer side.  No task and no source is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.storage import Workspace

BLOCK = 256
MAX_COPIES = 3
WORD = r"[^ \x09-\x0D]+"

_STATE = "struct<open: struct<weight: double, key: bigint, part: double>, settled: array<struct<key: bigint, up: boolean>>>"
_SHARED_STATE = _STATE[:-1] + ", part: double, rest: double>"


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``(source, weight)``: the weights dealt out in turn to the sources in code-point order, null last.

    ``sources`` has one row per source, which is all that the one ordering task sees.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    return sources.select("source", dealt.alias("weight"))


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``(source, weight, source_size)``: shares of all words by weight.

    A target stops at ``max_copies`` times the source's size, and what is above
    is shared again by weight among the others until none is above.  That ends
    at one common level of target per weight, found by taking the sources in
    the order in which they reach their limit.
    """
    limit = F.lit(float(max_copies)) * F.col("source_size")
    ordered = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    later = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = sizes.select("*", level.alias("level"), F.row_number().over(ordered).alias("place"))
    reached = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct("place", "level"))).over(Window.partitionBy())
    common = F.coalesce(reached.getField("level") * F.col("weight"), limit)
    return levels.select(*sizes.drop("weight").columns, F.least(common, limit).alias("target"))


def _chance(*of: Column) -> Column:
    """A number from 0 to 1 that depends on nothing but the given columns."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _meet(state: Column, item: Column) -> Column:
    """One step of the rounding: the open document and the next one exchange parts until one is settled."""
    held, settled = state.getField("open"), state.getField("settled")
    ratio = item.getField("weight") / held.getField("weight")
    room_up, room_down = 1 - held.getField("part"), held.getField("part")
    other_down, other_up = item.getField("part") * ratio, (1 - item.getField("part")) * ratio
    up, down = F.least(room_up, other_down), F.least(room_down, other_up)
    rises = _chance(held.getField("key"), item.getField("key")) * (up + down) < down
    held_settles = F.when(rises, room_up <= other_down).otherwise(room_down <= other_up)

    def keep(which: Column, part: Column) -> Column:
        return F.struct(which.getField("weight").alias("weight"), which.getField("key").alias("key"), part.alias("part"))

    def settle(which: Column, one: Column) -> Column:
        return F.concat(settled, F.array(F.struct(which.getField("key").alias("key"), one.alias("up"))))

    moved = F.when(rises, up).otherwise(-down)
    item_left = keep(item, item.getField("part") - moved / ratio)
    held_left = keep(held, held.getField("part") + moved)
    return (
        F.when(held.getField("key").isNull(), F.struct(item.alias("open"), settled.alias("settled")))
        .when(held_settles, F.struct(item_left.alias("open"), settle(held, rises).alias("settled")))
        .otherwise(F.struct(held_left.alias("open"), settle(item, ~rises).alias("settled")))
    )


def _meet_rest(state: Column, item: Column) -> Column:
    """One step within a block: the longest document left and all shorter ones, which share one part, exchange parts.

    The document rises with the probability of its part.  Where the others have no room
    for one outcome, it takes the other; where they have room for neither, they are
    settled and the document stays open.  That happens among the last and shortest
    documents of a block, which make up for what is still missing or too much.
    """
    part, settled = state.getField("part"), state.getField("settled")
    weight, rest = item.getField("weight"), state.getField("rest") - item.getField("weight")
    rest = F.when(rest > 0.5, rest).otherwise(0.0)  # weights are whole numbers
    gain, loss = (1 - part) * weight, part * weight
    may_rise, may_fall = gain <= part * rest, loss <= (1 - part) * rest
    rises = F.when(may_rise & may_fall, _chance(item.getField("key")) < part).otherwise(may_rise)
    shared = F.when(rest > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), part + F.when(rises, -gain).otherwise(loss) / rest))).otherwise(part)
    # What the document keeps when the others all fall or all rise; the nearer to a whole one is taken.
    all_fall, all_rise = part + part * rest / weight, part - (1 - part) * rest / weight
    others_fall = 1 - all_fall <= all_rise

    def after(open_item: Column, settled: Column, part: Column) -> Column:
        return F.struct(open_item.alias("open"), settled.alias("settled"), part.alias("part"), rest.alias("rest"))

    def settle(up: Column) -> Column:
        return F.concat(settled, F.array(F.struct(item.getField("key").alias("key"), up.alias("up"))))

    left = F.struct(weight.alias("weight"), item.getField("key").alias("key"), F.when(others_fall, all_fall).otherwise(all_rise).alias("part"))
    return (
        F.when(state.getField("open").isNotNull(), after(state.getField("open"), settle(part > 0.5), part))
        .when(may_rise | may_fall, after(state.getField("open"), settle(rises), shared))
        .otherwise(after(left, settled, F.when(others_fall, 0.0).otherwise(1.0)))
    )


def round_parts(items: DataFrame, space: Workspace, block: int = BLOCK) -> DataFrame:
    """Round the parts of ``(source, key, weight, part, documents)`` to zero or one: ``(source, key, up)``.

    ``part`` and ``documents``, the number of its items, are the same for all of a
    source.  Keys are unique within a source and weights are whole numbers above zero.
    The weighted sum of each source changes by at most half an item.  Equal
    input gives equal output.
    """
    level = items.withColumn("blocks", F.ceil(F.col("documents") / block)).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    blocks = level.agg(F.max("blocks")).first()[0] or 1
    shared = F.from_json(F.lit('{"settled": []}'), _SHARED_STATE).withField("part", F.col("part")).withField("rest", F.col("rest"))
    fold = F.aggregate("items", shared, _meet_rest)
    decisions = []
    while True:
        listed = F.sort_array(F.collect_list(F.struct("weight", "key", "part")), asc=False).alias("items")
        gathered = level.groupBy("source", "block").agg(listed, F.first("part").alias("part"), F.sum("weight").alias("rest"))
        met = space.keep(gathered.select("source", "block", fold.alias("end")))
        decisions.append(met.select("source", F.explode("end.settled").alias("one")).select("source", "one.key", "one.up"))
        left = met.where("end.open is not null").select("source", "block", "end.open.*")
        if blocks == 1:
            decisions.append(left.select("source", "key", (F.col("part") >= 0.5).alias("up")))
            break
        blocks = -(-blocks // block)
        level = left.withColumn("block", F.floor(F.col("block") / block))
        # The parts of documents from different blocks differ, so these meet one by one.
        fold = F.aggregate("items", F.from_json(F.lit('{"settled": []}'), _STATE), _meet)
    rounded = decisions[0]
    for more in decisions[1:]:
        rounded = rounded.union(more)
    return rounded


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float],
    carry: list[str],
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    The result has the columns ``carry`` as the struct ``row``, then ``size``
    (words of the text; zero for a null), ``source_size``, ``target`` (words
    wanted of the source) and ``copies``, from zero to ``max_copies``.

    Rows with the same id, source and size are taken equally often.  Documents
    of size zero change no total and are taken once.  A null source is a source.
    """
    space = Workspace(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    source = F.col(source_column).cast("string")
    sized = docs.select(
        F.struct(*carry).alias("row"), source.alias("source"), size.alias("size"), F.xxhash64(F.col(id_column).cast("string"), source, size).alias("key")
    )
    items = space.keep(sized.groupBy("source", "key").agg(F.sum("size").alias("size")))
    sizes = items.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    targets = space.keep(source_targets(cyclic_weights(sizes, weights).join(sizes.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")))
    ratio = F.col("target") / F.col("source_size")
    open_items = (
        items.where("size > 0")
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("source", "key", F.col("size").cast("double").alias("weight"), (ratio - F.floor(ratio)).alias("part"), "documents")
    )
    rounded = space.keep(round_parts(open_items, space).where("up").select(F.col("key").alias("up_key")).distinct())
    copies = F.floor(ratio) + F.when(F.col("up_key").isNotNull(), 1).otherwise(0)
    return (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .join(rounded, F.col("key") == F.col("up_key"), "left")
        .select("row", "size", "source_size", "target", F.when(F.col("size") == 0, 1).otherwise(F.least(copies, F.lit(max_copies))).cast("int").alias("copies"))
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    taken = mix_documents(docs, weights, docs.columns, **options).where("copies > 0")
    repeated = taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return repeated.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
