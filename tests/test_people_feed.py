"""Histories, links, upserts and streams of arriving lines, on hand-written rows (all people are made up)."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from loadwright.operators.linking import linked_groups, shared_value_links
from loadwright.plans import people_feed
from loadwright.sinks.tables import append_table
from loadwright.streaming import people_feed as streams

FEED = "file_name string, line_no bigint, line string, arrived_at timestamp"
START = dt.datetime(2025, 3, 1, 10, 0, 0)


def at(minutes, microseconds=0):
    return START + dt.timedelta(minutes=minutes, microseconds=microseconds)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def stored(spark, scratch_dir, rows, part=""):
    feed(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/line_feed{part}.parquet")
    return scratch_dir


def test_periods_join_equal_neighbours_and_reopen_returning_values(spark):
    rows = [
        ("contacts_1.csv", 1, "name,email", at(0)),
        ("contacts_1.csv", 2, "Ada,a@x", at(0)),
        ("contacts_1.csv", 2, "Ada,a@x", at(0)),
        ("contacts_1.csv", 3, "Ada,a@x", at(90)),
        ("contacts_1.csv", 4, "Ada,", at(95)),
        ("contacts_1.csv", 5, "Ada,a@x", at(600)),
        # Of two lines at one instant the later file counts, whatever the line number.
        ("contacts_1.csv", 9, "Bo,old@x", at(5)),
        ("contacts_2.csv", 2, "Bo,new@x", at(5)),
        ("contacts_2.csv", 3, "Bo,new@x,extra", at(6)),
        ("phones_1.csv", 2, "Bo,555", at(7)),
        ("contacts_1.csv", 10, "ada,b@x", at(7)),
    ]
    records = people_feed.feed_records(feed(spark, rows), "contacts")
    got = people_feed.value_periods(records, "name", "email", "arrived_at", ["file_name", "line_no"]).collect()
    assert sorted(tuple(r) for r in got if r.valid_to) == [("Ada", "", at(95), at(600)), ("Ada", "a@x", at(0), at(95))]
    assert sorted(tuple(r) for r in got if not r.valid_to) == [("Ada", "a@x", at(600), None), ("Bo", "new@x", at(5), None), ("ada", "b@x", at(7), None)]


def test_periods_agree_with_a_plain_loop(spark):
    chance = random.Random(3)
    rows = [(chance.choice("pq"), chance.choice(["a", "b", None]), at(chance.randrange(2000)), i) for i in range(800)]
    df = spark.createDataFrame(rows, "who string, what string, t timestamp, i int")
    got = {tuple(r) for r in people_feed.value_periods(df, "who", "what", "t", ["i"]).collect()}
    expected = set()
    for who in "pq":
        last = {t: what for w, what, t, _ in sorted(rows, key=lambda r: r[3]) if w == who}
        open_since, held = None, None
        for t, what in sorted(last.items()):
            if open_since is None or what != held:
                if open_since is not None:
                    expected.add((who, held, open_since, t))
                open_since, held = t, what
        expected.add((who, held, open_since, None))
    assert got == expected


def test_upsert_replaces_only_names_with_a_line_and_changes_nothing_when_repeated(spark):
    database = f"upsert_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    table = f"{database}.people"
    old = [("Ada", "pilot"), ("Ada", "cook"), ("Bo", None), ("Bo", None), ("ada", "x")]
    append_table(spark.createDataFrame(old, "name string, job string"), table)
    lines = feed(spark, [
        ("jobs_1.csv", 1, "name,job", at(99)),
        ("jobs_1.csv", 2, 'Ada,"smith, senior"', at(1)),
        ("jobs_1.csv", 3, "Ada,early", at(0)),
        ("jobs_2.csv", 2, "Cy,", at(1)),
        ("jobs_2.csv", 3, "broken", at(5)),
    ])
    expected = sorted([("Ada", "smith, senior"), ("Bo", None), ("Bo", None), ("Cy", ""), ("ada", "x")], key=str)
    for _ in range(2):
        people_feed.upsert_jobs(spark, table, lines)
        assert sorted((tuple(r) for r in spark.table(table).collect()), key=str) == expected


def test_names_link_through_any_number_of_shared_values(spark, scratch_dir):
    rows = [("contacts_1.csv", i + 2, line, at(i)) for i, line in enumerate(["d,m@x", "c,m@x", "c,n@x", "b,", "z,", "f,555", "f,q@x"])]
    rows += [("phones_1.csv", i + 2, line, at(i)) for i, line in enumerate(["c,1", "a,1", "e,555", "b,"])]
    got = people_feed.link_contacts(spark, stored(spark, scratch_dir, rows)).collect()
    assert {r.name: (r.group_name, r.group_size) for r in got} == {
        "a": ("a", 3), "c": ("a", 3), "d": ("a", 3), "b": ("b", 1), "z": ("z", 1), "e": ("e", 1), "f": ("f", 1),
    }


def test_a_value_held_by_many_keys_makes_about_one_link_per_key_and_long_chains_close(spark):
    crowd = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("k"), F.lit("shared").alias("v"))
    links = shared_value_links(crowd, "k", "v")
    assert links.count() < 21_000
    assert links.groupBy("a").count().agg(F.max("count")).first()[0] < 1_100
    assert linked_groups(crowd, links, "k").select("group").distinct().count() == 1
    chain = spark.range(300).select(F.format_string("n%03d", "id").alias("k"), F.explode(F.array("id", F.col("id") + 1)).alias("v"))
    assert {r.group for r in linked_groups(chain, shared_value_links(chain, "k", "v"), "k").collect()} == {"n000"}


def test_links_of_nothing(spark, scratch_dir):
    assert people_feed.link_contacts(spark, stored(spark, scratch_dir, [("notes.txt", 1, "x", at(0))])).collect() == []


def test_contacts_stay_current_in_any_order_and_over_restarts(spark, scratch_dir):
    rows = [
        ("contacts_1.csv", 2, "Ada,old@x", at(1)),
        ("contacts_1.csv", 3, "Ada,", at(9)),
        ("phones_1.csv", 2, "Ada,1", at(4)),
        ("phones_1.csv", 2, "Ada,1", at(4)),
        ("addresses_1.csv", 2, 'Bo,"1, Mill Lane"', at(2)),
        ("jobs_1.csv", 2, "Cy,cook", at(2)),
        ("phones_2.csv", 2, "Ada,2", at(4)),
        ("phones_2.csv", 1, "name,phone", at(4)),
    ]
    for turn, order in enumerate([rows, rows[::-1]]):
        folder, out = f"{scratch_dir}/in_{turn}", f"{scratch_dir}/out_{turn}"
        for part in range(4):
            stored(spark, folder, order[2 * part : 2 * part + 2], part)
            streams.keep_contacts_current(streams.feed_stream(spark, f"{folder}/line_feed*.parquet"), out, f"{out}/_checkpoint")
        got = sorted(tuple(r) for r in streams.current_contacts(spark, out).collect())
        assert got == [("Ada", "", "2", None, at(9)), ("Bo", None, None, "1, Mill Lane", at(2))]


def _state_rows(spark, out):
    """Keys that the stream still remembers after its last batch, over all its operators."""
    operators = spark.read.format("state-metadata").load(f"{out}/_checkpoint").select("operatorId").distinct().collect()
    return sum(spark.read.format("statestore").option("operatorId", o.operatorId).load(f"{out}/_checkpoint").count() for o in operators)


def test_transfers_end_after_the_gap_and_leave_nothing_behind(spark, scratch_dir):
    first = [("a.csv", 1, "x", at(0)), ("a.csv", 2, "", at(30)), ("a.csv", 2, "", at(30)), ("b.csv", 1, "y", at(20))]
    then = [("a.csv", 3, "z", at(60, 1)), ("b.csv", 2, "y", at(50)), ("b.csv", 3, "y", at(200))]
    follow = lambda **more: streams.follow_transfers(streams.feed_stream(spark, f"{scratch_dir}/line_feed*.parquet"), f"{scratch_dir}/out", delay=dt.timedelta(minutes=15), **more)
    stored(spark, scratch_dir, first, 0)
    follow()
    assert streams.ended_transfers(spark, f"{scratch_dir}/out").count() == 0
    stored(spark, scratch_dir, then, 1)
    follow()
    ended = [("a.csv", at(0), at(30), 2), ("a.csv", at(60, 1), at(60, 1), 1), ("b.csv", at(20), at(50), 2)]
    assert sorted(tuple(r) for r in streams.ended_transfers(spark, f"{scratch_dir}/out").collect()) == ended
    follow(complete_until=at(300))
    assert sorted(tuple(r) for r in streams.ended_transfers(spark, f"{scratch_dir}/out").collect()) == [*ended, ("b.csv", at(200), at(200), 1)]
    assert _state_rows(spark, f"{scratch_dir}/out") == 0


def test_lines_pass_once_in_any_order_and_over_restarts(spark, scratch_dir):
    rows = [(name, n, f"{name} {n}" if n % 7 else "", at(n)) for name in ("a.csv", "b.csv") for n in range(1, 60)]
    shuffled = random.Random(4).sample(rows * 2, 2 * len(rows))
    for turn, order in enumerate([rows, shuffled]):
        folder, out = f"{scratch_dir}/in_{turn}", f"{scratch_dir}/out_{turn}"
        for part in range(3):
            stored(spark, folder, order[part::3] if turn else order[: 40 * (part + 1)], part)
            streams.pass_on_once(streams.feed_stream(spark, f"{folder}/line_feed*.parquet"), out, slots=2, block=5)
        assert sorted(tuple(r) for r in streams.distinct_lines(spark, out).collect()) == rows
        state = spark.read.format("statestore").load(f"{out}/_checkpoint").select("value.*").collect()
        assert len(state) == 4 and all(len(r.groupState.starts) == 1 for r in state)


def test_contacts_get_the_job_known_when_they_arrived(spark, scratch_dir):
    chance = random.Random(6)
    jobs = [(f"jobs_{i % 3}.csv", i + 2, f"{chance.choice('ABC')},{chance.choice(['', 'cook', 'smith'])}", at(chance.randrange(0, 400, 20))) for i in range(40)]
    contacts = [("contacts_1.csv", i + 2, f"{chance.choice('ABCD')},m{i}", at(chance.randrange(0, 500, 20))) for i in range(60)]
    got = people_feed.enrich_contacts_as_of(spark, stored(spark, scratch_dir, jobs + contacts + contacts[:9])).collect()
    expected = []
    for file, n, line, when in contacts:
        name, email = line.split(",")
        known = max(((t, f, k, text.split(",")[1]) for f, k, text, t in jobs if text.split(",")[0] == name and t <= when), default=None)
        expected.append((file, n, name, email, when, known and known[3], known and known[0]))
    assert sorted(map(tuple, got)) == sorted(expected)
