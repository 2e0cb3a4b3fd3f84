"""Files that are delivered again, corrected (all contents are made up for the tests)."""

import datetime as dt

import pytest

from loadwright.plans import deliveries

from test_raw_files import FILES, folder_of


def file(path, *lines):
    return (path, None, None, bytearray("\n".join(["who,n", *lines]).encode()))


def test_the_newest_delivery_replaces_earlier_ones_even_by_nothing(spark, scratch_dir):
    files = [
        file("1/signups_a.csv", "Ada,1", "Bo,2"),
        file("2/signups_a.csv", "Ada,3"),
        file("1/signups_b.csv", "Cy,1"),
        file("2/signups_b.csv", "broken"),
        file("1/signups_c.csv", "Di,1", "Di,1"),
        file("1/strange_a.csv", "x,1"),
    ]
    registry = {"signups": {"who": "STRING", "n": "INTEGER"}}
    folder = folder_of(spark, scratch_dir, files, registry)
    spark.sql("CREATE DATABASE IF NOT EXISTS corrected")
    expected = [
        ("signups_a.csv", "signups", "2/signups_a.csv", 2, 1, 2),
        ("signups_b.csv", "signups", "2/signups_b.csv", 2, 0, 1),
        ("signups_c.csv", "signups", "1/signups_c.csv", 1, 2, 0),
    ]
    for _ in range(2):  # loading the same files again changes nothing
        got = deliveries.reload_corrected_files(spark, folder, "corrected")
        assert sorted(tuple(r) for r in got.collect()) == expected
    people = lambda: sorted(tuple(r) for r in spark.table("corrected.signups").select("who", "n").collect())
    assert people() == [("Ada", 3), ("Di", 1), ("Di", 1)]

    registered = spark.read.parquet(f"{folder}/table_registry.parquet")
    later = spark.createDataFrame([file("3/signups_c.csv"), file("3/signups_b.csv", "Cy,9")], FILES)
    deliveries.load_deliveries(later, registered, "corrected")
    assert people() == [("Ada", 3), ("Cy", 9)]


def test_a_load_that_stops_part_way_changes_nothing_that_readers_see(spark, scratch_dir, monkeypatch):
    registry = {"signups": {"who": "STRING", "n": "INTEGER"}}
    folder = folder_of(spark, scratch_dir, [file("1/signups_a.csv", "Ada,1")], registry)
    spark.sql("CREATE DATABASE IF NOT EXISTS stopped_part_way")
    deliveries.reload_corrected_files(spark, folder, "stopped_part_way")
    registered = spark.read.parquet(f"{folder}/table_registry.parquet")
    later = spark.createDataFrame([file("2/signups_a.csv", "Ada,2")], FILES)
    append = deliveries.append_table

    def fails_at_the_records(df, name):
        if name.endswith(deliveries.RECORDS):
            raise OSError("stopped")
        append(df, name)

    monkeypatch.setattr(deliveries, "append_table", fails_at_the_records)
    with pytest.raises(OSError, match="stopped"):
        deliveries.load_deliveries(later, registered, "stopped_part_way", at=dt.datetime(2030, 1, 1))
    assert [r.n for r in spark.table("stopped_part_way.signups").collect()] == [1]
    monkeypatch.undo()
    deliveries.load_deliveries(later, registered, "stopped_part_way", at=dt.datetime(2030, 1, 1))
    assert [r.n for r in spark.table("stopped_part_way.signups").collect()] == [2]
