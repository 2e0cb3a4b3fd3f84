"""First-match joins, lookups, merges and co-groups on small made-up rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.operators import joins


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame(
        [("a", "l1"), ("a", "l2"), ("b", "l3"), ("c", "l4"), (None, "l5")], "k string, v string"
    )
    right = spark.createDataFrame(
        [("a", "r2", 2), ("a", "r1", 1), ("c", None, 3), (None, "r5", 4), ("d", "r6", 5)], "k string, v string, w int"
    )
    return left, right


def test_left_join_first(sides):
    left, right = sides
    out = joins.left_join_first(left, right, "k", order_by=["w"])
    expected = [("a", "r1", 1), ("a", "r1", 1), ("b", "l3", None), ("c", None, 3), (None, "r5", 4)]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)
    assert out.count() == left.count()


def test_left_join_first_survives_repartition(sides):
    left, right = sides
    a = joins.left_join_first(left, right, "k", order_by=["w"]).collect()
    b = joins.left_join_first(left.repartition(3), right.repartition(5), "k", order_by=["w"]).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_lookup_null_and_error(spark):
    df = spark.createDataFrame([("x",), ("y",)], "code string")
    table = spark.createDataFrame([("x", "Ex"), ("x", "Aa")], "code string, label string")
    got = joins.lookup(df, table, "code", "label", on_missing="null").orderBy("code").collect()
    assert [(r.code, r.label) for r in got] == [("x", "Aa"), ("y", None)]
    replaced = joins.lookup(df.where("code = 'x'"), table, "code", "label", into="code")
    assert [r.code for r in replaced.collect()] == ["Aa"]
    failing = joins.lookup(df, table, "code", "label", on_missing="error")
    with pytest.raises(Exception, match="lookup key not found"):
        failing.count()


def test_merge_by_key(spark):
    a = spark.createDataFrame([("n", "b"), ("n", "a"), ("m", "")], "name string, value string")
    b = spark.createDataFrame([("o", "z")], "name string, value string")
    got = {r.name: (r.x, r.y) for r in joins.merge_by_key({"x": a, "y": b}, "name").collect()}
    assert got == {"n": ("a", None), "m": ("", None), "o": (None, "z")}


@pytest.mark.parametrize("blocked", [False, True])
def test_cogroup_and_unnest(spark, blocked):
    src = spark.createDataFrame([("a", "f", 3, "p3"), ("a", "f", 1, "p1"), ("b", "f", 2, "p2")],
                                "name string, file_name string, line_no long, phone string")
    jobs = spark.createDataFrame([("a", "z"), ("a", None), ("c", "q")], "name string, job string")
    block = (lambda df: F.lit(0)) if blocked else None
    grouped = joins.cogroup({"phones": src, "jobs": jobs}, "name", block=block)
    got = {r.name: ([tuple(x) for x in r.phones], [tuple(x) for x in r.jobs]) for r in grouped.collect()}
    assert got == {
        "a": ([("f", 1, "p1"), ("f", 3, "p3")], [(None,), ("z",)]),
        "b": ([("f", 2, "p2")], []),
        "c": ([], [("q",)]),
    }
    flat = joins.unnest_cogroup(grouped, "phones", "jobs", "name")
    direct = joins.left_join_first(src, jobs, "name", order_by=["job"])
    assert sorted(map(tuple, flat.select(*direct.columns).collect()), key=str) == sorted(
        map(tuple, direct.collect()), key=str)


def test_cogroup_blocks_keep_order(spark):
    rows = [("k", f"f{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, file_name string, line_no long")
    grouped = joins.cogroup({"recs": df}, "name",
                            block=lambda d: F.struct("file_name", F.floor(F.col("line_no") / 16)))
    recs = [(r.file_name, r.line_no) for r in grouped.first().recs]
    assert recs == sorted((f, n) for _, f, n in rows)


def test_hot_key_split_gives_the_same_rows(spark):
    left = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 40).cast("string")).alias("k"), F.col("id"))
    right = spark.createDataFrame([("hot", "b"), ("hot", "a"), ("1", "x"), (None, "n")], "k string, v string")
    plain = joins.left_join_first(left, right, "k", order_by=["v"])
    hot = joins.frequent_keys(left, "k", min_share=0.1, fraction=0.5)
    assert hot == ["hot"]
    split = joins.left_join_first(left, right, "k", order_by=["v"], hot_keys=hot)
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


keys = st.sampled_from(["a", "b", "c", None])
vals = st.one_of(st.none(), st.sampled_from(["x", "y", "", "Z"]))


def _first(rows):
    """Brute force: the smallest (order, value) pair with NULL first."""
    def rank(v):
        return (0, "") if v is None else (1, v)
    return min(rows, key=lambda r: (rank(r[1]), rank(r[2])))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(keys, vals), max_size=12), st.lists(st.tuples(keys, vals, vals), max_size=12),
       st.booleans())
def test_left_join_first_matches_brute_force(spark, left_rows, right_rows, split):
    left = spark.createDataFrame(left_rows, "k string, v string")
    right = spark.createDataFrame(right_rows, "k string, w string, v string")
    out = joins.left_join_first(left, right, "k", order_by=["w"], hot_keys=["a"] if split else None)
    expected = []
    for k, v in left_rows:
        matches = [r for r in right_rows if r[0] == k]
        if matches:
            f = _first(matches)
            expected.append((k, f[2], f[1]))
        else:
            expected.append((k, v, None))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)


def test_frequent_keys_stay_bounded(spark):
    df = spark.range(40000).select((F.col("id") % 40).cast("string").alias("k"))
    assert joins.frequent_keys(df, "k", min_share=0.1, fraction=0.5) == []
    hot = joins.frequent_keys(df, "k", min_share=0.02, fraction=0.5)
    assert len(hot) <= 50 and set(hot) <= {str(i) for i in range(40)}
    empty = spark.createDataFrame([], "k string")
    assert joins.frequent_keys(empty, "k") == []


def test_records_are_cut_into_full_parts_over_many_blocks(spark):
    rows = [("hot", f"f{i % 3}", i, "x") for i in range(25)] + [("", "f0", 1, "y"), (None, "f0", 2, "z")]
    df = spark.createDataFrame(rows, "name string, file_name string, line_no long, line string").repartition(4)
    block = F.struct("file_name", F.floor(F.col("line_no") / 4))
    got = {(r.name, r.part): [(x.file_name, x.line_no) for x in r.records] for r in joins.record_parts(df, "name", ["file_name", "line_no"], 10, block).collect()}
    ordered = sorted((f, i) for n, f, i, _ in rows if n == "hot")
    assert got == {("hot", 1): ordered[:10], ("hot", 2): ordered[10:20], ("hot", 3): ordered[20:], ("", 1): [("f0", 1)], (None, 1): [("f0", 2)]}


def test_parts_do_not_depend_on_the_listed_hot_keys(spark):
    rows = [(n, f"f{i % 3}", i, f"{n} {i}") for n, count in (("hot", 25), ("warm", 11), ("", 1), (None, 2)) for i in range(count)]
    df = spark.createDataFrame(rows + rows[::2], "name string, file_name string, line_no long, line string").repartition(4)
    block = F.struct("file_name", F.floor(F.col("line_no") / 4))
    expected = {}
    for n in ("hot", "warm", "", None):
        own = sorted((f, i, line) for name, f, i, line in rows if name == n)
        expected |= {(n, k // 10 + 1): own[k : k + 10] for k in range(0, len(own), 10)}
    for hot in (None, [], ["hot"], ["hot", "warm", "absent"]):
        parts = joins.record_parts(df, "name", ["file_name", "line_no"], 10, block, hot, copies=True)
        assert {(r.name, r.part): [tuple(x) for x in r.records] for r in parts.collect()} == expected
