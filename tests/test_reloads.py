"""Loads and audits on a few hand-written rows: odd table names, line ends, file names and spellings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadwright.plans import audits, enrichment, loads
from loadwright.session import run_database
from loadwright.sinks import tables
from loadwright.sources import landing


def test_tables_named_like_a_keyword_can_be_written_again_and_again(spark):
    name = f"{run_database(spark, 'names')}.order"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    tables.append_table(rows, name)
    tables.append_table(rows, name)
    assert spark.table(tables.quote_name(name)).count() == 4
    tables.replace_table(rows, name, ["part"])
    tables.replace_partitions(rows.where("part = 'b'").withColumn("id", F.lit(9)), name, ["part"])
    assert sorted((r.id, r.part) for r in spark.table(tables.quote_name(name)).collect()) == [(1, "a"), (9, "b")]


def test_a_name_the_catalog_refuses_stops_a_load_before_it_writes(spark):
    lines = spark.createDataFrame([("my-table_1.csv", 1, "a"), ("jobs_1.csv", 1, "a"), ("jobs_1.csv", 2, "x")], "file_name string, line_no long, line string")
    registry = spark.createDataFrame([(t, '{"a": "STRING"}') for t in ("jobs", "my-table")], "table_name string, columns string")
    database = run_database(spark, "refused")
    with pytest.raises(ValueError, match="my-table"):
        loads.load_files(spark, lines, registry, database)
    assert not spark.catalog.listTables(database)


def test_only_line_feeds_end_lines_and_folders_are_numbered_apart(spark, scratch_dir):
    for folder, content in (("north", b"h\r\na\rb\r\n"), ("south", b"h\nx\ny\n")):
        os.makedirs(f"{scratch_dir}/{folder}")
        with open(f"{scratch_dir}/{folder}/jobs_1.csv", "wb") as file:
            file.write(content)
    rows = landing.read_text_lines(spark, [f"{scratch_dir}/north", f"{scratch_dir}/south"]).collect()
    assert sorted((r.line_no, r.line) for r in rows) == [(1, "h"), (1, "h\r"), (2, "a\rb\r"), (2, "x"), (3, "y")]


def test_a_month_13_in_a_file_name_is_no_month(spark, scratch_dir):
    arrived = dt.datetime(2026, 3, 1)
    rows = [(f"jobs_2025_{month}_b0.csv", arrived) for month in ("13", "00", "12")]
    spark.createDataFrame(rows, "file_name string, arrived_at timestamp").write.parquet(f"{scratch_dir}/file_arrivals.parquet")
    assert [(r.file_name, r.months_late) for r in audits.late_arrivals(spark, scratch_dir).collect()] == [("jobs_2025_12_b0.csv", 3)]


def test_signup_spellings_count_as_name_variants(spark, scratch_dir):
    lines = [("signups_1.csv", 1, "user_ref,name,email,score,signup_ts,last_seen,balance,birth_date,opted_in"), ("signups_1.csv", 2, "1,ANN LEE,,,,,,,")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{scratch_dir}/landing_lines.parquet")
    spark.createDataFrame([("Ann Lee", "clerk")], "name string, job string").write.parquet(f"{scratch_dir}/person_jobs.parquet")
    found = enrichment.name_variants(spark, scratch_dir).collect()
    assert [(r.folded, r.spellings, r.rows) for r in found] == [("ann lee", 2, 2)]


def test_files_that_land_after_their_cutoff_are_loaded_once(spark, scratch_dir):
    database = run_database(spark, "late_files")

    def deliver(run, landed):
        folder = f"{scratch_dir}/{run}"
        arrived = [(f"jobs_{i}.csv", dt.datetime(2026, 2, i)) for i in (1, 2)]
        spark.createDataFrame(arrived, "file_name string, arrived_at timestamp").write.parquet(f"{folder}/file_arrivals.parquet")
        spark.createDataFrame([("jobs", '{"name": "STRING"}')], "table_name string, columns string").write.parquet(f"{folder}/table_registry.parquet")
        lines = [(f"jobs_{i}.csv", n, line) for i in landed for n, line in ((1, "name"), (2, f"person {i}"))]
        spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{folder}/landing_lines.parquet")
        return folder

    def load(folder, **options):
        return [tuple(r) for r in loads.incremental_load_new_arrivals(spark, folder, database=database, **options).collect()]

    def names():
        return sorted(r.name for r in spark.table(f"{database}.jobs").collect())

    first, second = deliver("first", [2]), deliver("second", [1, 2])
    assert load(first) == [("jobs", 1, 1, 0)] and names() == ["person 2"]
    assert load(second) == [("jobs", 1, 1, 0)] and names() == ["person 1", "person 2"]
    assert load(second) == []
    load(second, cutoff=loads.FIRST_CUTOFF)
    assert names() == ["person 1", "person 2"]


def test_exported_values_with_line_breaks_stay_one_line(spark, scratch_dir):
    people = [("a\nb", "x\r\ny"), (" lone\rreturn", 'says "hi", twice'), (None, ""), ("plain", " spaced ")]
    spark.createDataFrame(people, "name string, job string").write.parquet(f"{scratch_dir}/person_jobs.parquet")
    lines = sorted(r.line for r in loads.write_csv(spark, scratch_dir).collect())
    assert lines == sorted(['"a\nb","x\r\ny"', '" lone\rreturn","says ""hi"", twice"', ",", "plain, spaced "])


def test_files_in_another_encoding_are_decoded(spark, scratch_dir):
    with open(f"{scratch_dir}/jobs_1.csv", "wb") as file:
        file.write("name\nZoë\n".encode("latin-1"))
    rows = loads.land_files(spark, f"{scratch_dir}/jobs_1.csv", f"{scratch_dir}/landed", encoding="ISO-8859-1").collect()
    assert sorted((r.line_no, r.line) for r in rows) == [(1, "name"), (2, "Zoë")]


def test_a_timestamp_layout_is_tried_before_the_usual_ones(spark):
    lines = [("visits_1.csv", n, line) for n, line in enumerate(("at,who", "31/12/2025 23:05,a", "2025-01-02,b", "soon,c"), 1)]
    registry = spark.createDataFrame([("visits", '{"at": "TIMESTAMP", "who": "STRING"}')], "table_name string, columns string")
    database = run_database(spark, "layout")
    loads.load_files(spark, spark.createDataFrame(lines, "file_name string, line_no long, line string"), registry, database, timestamp_layout="dd/MM/yyyy HH:mm")
    table = spark.table(f"{database}.visits")
    assert {r.who: r.at for r in table.select("who", F.col("at").cast("string")).collect()} == {
        "a": "2025-12-31 23:05:00", "b": "2025-01-02 00:00:00", "c": "1970-01-01 00:00:00"
    }
    assert [c.description for c in spark.catalog.listColumns(f"{database}.visits")][:2] == ["declared as TIMESTAMP", "declared as STRING"]
