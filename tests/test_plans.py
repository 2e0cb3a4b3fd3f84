"""Every job against its expected-result SQL on the sf0.01 tables, and the jobs that must fail."""

import pytest

from loadwright.plans import audits, conversions, enrichment, loads

from helpers import assert_same


def test_lookup_load_writes_nothing_on_a_missing_name(spark, sf001):
    table = "lookup_load_target"
    with pytest.raises(Exception, match="lookup key not found"):
        loads.load_enriched_lookup(spark, sf001, table=table)
    assert not spark.catalog.tableExists(table)


def test_load_of_all_files_aborts_before_any_write(spark, sf001):
    from loadwright.session import run_database
    from loadwright.sources import landing

    database = run_database(spark, "abort")
    lines = landing.read_table(spark, sf001, "landing_lines")
    registry = landing.read_table(spark, sf001, "table_registry")
    with pytest.raises(ValueError, match="unregistered"):
        loads.load_files(spark, lines, registry, database)
    assert spark.catalog.listTables(database) == []


def test_typed_tables_follow_registry_order(spark, sf001):
    from loadwright.session import run_database

    database = run_database(spark, "typed")
    loads.load_many(spark, sf001, database)
    signups = spark.table(f"{database}.signups")
    assert signups.columns == ["user_ref", "name", "email", "score", "signup_ts", "last_seen", "balance",
                               "birth_date", "opted_in", "_RAWTIMESTAMP"]
    assert signups.select("_RAWTIMESTAMP").distinct().count() == 1
    assert "consumption (kwh per capita)" in spark.table(f"{database}.consumption").columns


def test_add_load_timestamp_is_one_whole_second(spark, sf001):
    out = conversions.add_load_timestamp(spark, sf001)
    stamps = out.select("_RAWTIMESTAMP").distinct().collect()
    assert len(stamps) == 1 and stamps[0][0].microsecond == 0


def test_approx_distinct_names_within_tolerance(spark, sf001):
    from pyspark.sql import functions as F

    from loadwright.plans.layouts import name_records

    est = {r.table_name: (r.lines, r.distinct_names) for r in enrichment.approx_distinct_names(spark, sf001).collect()}
    names = name_records(spark, sf001, ["contacts", "jobs", "phones", "addresses", "staff", "signups"])
    exact = {r.table_name: (r.lines, r.n) for r in
             names.groupBy("table_name").agg(F.count("*").alias("lines"), F.count_distinct("name").alias("n")).collect()}
    assert set(est) == set(exact)
    for table, (lines, n) in exact.items():
        assert est[table][0] == lines
        assert abs(est[table][1] - n) <= 0.05 * n


def test_late_arrivals_on_built_rows(spark, scratch_dir):
    import datetime as dt
    import os

    utc = dt.timezone.utc
    # Made-up delivery log: on time, three months late (first delivery counts), undated, a year boundary.
    rows = [
        ("contacts_2025_05_b0000_000.csv", dt.datetime(2025, 5, 20, tzinfo=utc), 10, "sftp-north"),
        ("jobs_2025_05_b0000_000.csv", dt.datetime(2025, 8, 1, tzinfo=utc), 10, None),
        ("jobs_2025_05_b0000_000.csv", dt.datetime(2025, 12, 1, tzinfo=utc), 10, None),
        ("phones", dt.datetime(2026, 1, 1, tzinfo=utc), 10, "partner-api"),
        ("staff_2025_12_b0000_000.csv", dt.datetime(2026, 2, 28, 23, 59, tzinfo=utc), 10, "portal-upload"),
        ("staff_2025_12_b0000_001.csv", dt.datetime(2026, 1, 31, tzinfo=utc), 10, "portal-upload"),
    ]
    spark.createDataFrame(rows, "file_name string, arrived_at timestamp, byte_size long, sender string").write.parquet(
        os.path.join(scratch_dir, "file_arrivals.parquet"))
    got = {r.file_name: (r.named_month.isoformat(), r.months_late) for r in audits.late_arrivals(spark, scratch_dir).collect()}
    assert got == {"jobs_2025_05_b0000_000.csv": ("2025-05-01", 3), "staff_2025_12_b0000_000.csv": ("2025-12-01", 2)}


@pytest.mark.parametrize("job,sql", [
    (enrichment.name_variants, enrichment.SPELLING_VARIANTS_OF_NAMES_SQL),
    (audits.repeated_lines, audits.REPEATED_LINES_PER_FILE_SQL),
    (audits.late_arrivals, audits.LATE_FIRST_ARRIVALS_SQL),
], ids=["name_variants", "repeated_lines", "late_arrivals"])
def test_added_jobs_match_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_registry_classifiers_agree(spark, sf001):
    from pyspark.sql import functions as F

    from loadwright.operators import audit
    from loadwright.sources.registry import declared_columns
    from loadwright.sources import landing

    registry = landing.read_table(spark, sf001, "table_registry")
    lines = landing.landed_lines(spark, sf001)
    by_data = audit.against_registry(lines, registry, keep_unregistered=True)
    by_plan = audit.classify_by_schema(lines, declared_columns(registry), keep_unregistered=True)
    key = ["file_name", "line_no"]
    a = {(r.file_name, r.line_no): r.reason for r in by_data.select(*key, "reason").collect()}
    b = {(r.file_name, r.line_no): r.reason for r in by_plan.select(*key, "reason").collect()}
    assert a == b
    assert by_plan.where(F.col("reason").isNull() & F.col("tokens").isNull()).count() == 0


def test_incremental_runs_chain_through_recorded_cutoff(spark, sf001):
    from loadwright.session import run_database

    database = run_database(spark, "chain")
    first = loads.incremental_load_new_arrivals(spark, sf001, database=database).collect()
    assert first
    assert loads.last_cutoff(spark, database) is not None
    second = loads.incremental_load_new_arrivals(spark, sf001, database=database).collect()
    assert second == []


def test_unknown_types_can_stop_the_load_when_planning(spark, sf001):
    from loadwright.session import run_database

    database = run_database(spark, "strict")
    with pytest.raises(ValueError, match="unknown declared type"):
        loads.load_many(spark, sf001, database, on_unknown="error")


def test_reloading_one_file_keeps_the_other_files(spark, sf001):
    from pyspark.sql import functions as F

    from loadwright.session import run_database
    from loadwright.sources import landing

    database = run_database(spark, "per_file")
    registry = landing.read_table(spark, sf001, "table_registry")
    lines = landing.read_table(spark, sf001, "landing_lines")
    contacts = landing.for_tables(lines, ["contacts"]).select("file_name", "line_no", "line")
    files = sorted(r.file_name for r in contacts.select("file_name").distinct().collect())
    assert len(files) >= 2
    for name in files + files[:1]:
        loads.load_files(spark, contacts.where(F.col("file_name") == name), registry, database, mode="replace_files")
    per_file = {r[0]: r[1] for r in spark.table(f"{database}.contacts").groupBy(loads.SOURCE_FILE).count().collect()}
    expected = {r.file_name: r.n for r in landing.records(spark, sf001, "contacts", ["name", "email"])
                .groupBy("file_name").agg(F.count("*").alias("n")).collect()}
    assert per_file == expected


def test_header_mismatch_on_built_rows(spark, scratch_dir):
    import os

    # Made-up landed files: a BOM header and a CRLF header (both fine), a wrong
    # header, a registered file without line 1, and an unregistered file.
    lines = [
        ("jobs_1.csv", 1, "\ufeffname,job"), ("jobs_1.csv", 2, "a,b"),
        ("jobs_2.csv", 1, "name,job\r"),
        ("jobs_3.csv", 1, "Name,Job"),
        ("jobs_4.csv", 2, "c,d"),
        ("notes_1.txt", 1, "text"),
    ]
    registry = [("jobs", '{"name": "STRING", "job": "STRING"}')]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(
        os.path.join(scratch_dir, "landing_lines.parquet"))
    spark.createDataFrame(registry, "table_name string, columns string").write.parquet(
        os.path.join(scratch_dir, "table_registry.parquet"))
    got = sorted(tuple(r) for r in audits.header_mismatch(spark, scratch_dir).collect())
    assert got == [("jobs_3.csv", "jobs", "Name,Job", "name,job"), ("jobs_4.csv", "jobs", None, "name,job")]


def test_missing_files_both_sides_on_built_rows(spark, scratch_dir):
    import datetime as dt
    import os

    utc = dt.timezone.utc
    # Made-up delivery log and landing rows: one file on both sides, one only
    # announced (twice), one only landed.
    arrivals = [
        ("both.csv", dt.datetime(2025, 1, 2, tzinfo=utc), 5, None),
        ("announced_only.csv", dt.datetime(2025, 3, 1, tzinfo=utc), 5, "sftp-north"),
        ("announced_only.csv", dt.datetime(2025, 2, 1, tzinfo=utc), 5, "sftp-north"),
    ]
    lines = [("both.csv", 1, "h"), ("landed_only.csv", 1, "h"), ("landed_only.csv", 1, "h")]
    spark.createDataFrame(arrivals, "file_name string, arrived_at timestamp, byte_size long, sender string").write.parquet(
        os.path.join(scratch_dir, "file_arrivals.parquet"))
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(
        os.path.join(scratch_dir, "landing_lines.parquet"))
    got = {r.file_name: (r.side, r.first_arrival) for r in audits.missing_files(spark, scratch_dir).collect()}
    assert set(got) == {"announced_only.csv", "landed_only.csv"}
    assert got["landed_only.csv"] == ("not_announced", None)
    side, first = got["announced_only.csv"]
    assert side == "not_landed"
    assert first.replace(tzinfo=None) == dt.datetime(2025, 2, 1)


def test_redelivered_files_on_built_rows(spark, scratch_dir):
    import datetime as dt
    import os

    utc = dt.timezone.utc
    t1, t2, t3 = (dt.datetime(2025, 1, d, tzinfo=utc) for d in (1, 2, 3))
    # Made-up delivery log: a delivery recorded twice in full counts once.
    rows = [
        ("once.csv", t1, 10, "a"), ("once.csv", t1, 10, "a"),
        ("twice.csv", t1, 10, "a"), ("twice.csv", t3, 12, None),
        ("thrice.csv", t1, 7, "b"), ("thrice.csv", t2, 7, "b"), ("thrice.csv", t3, 7, "b"),
    ]
    spark.createDataFrame(rows, "file_name string, arrived_at timestamp, byte_size long, sender string").write.parquet(
        os.path.join(scratch_dir, "file_arrivals.parquet"))
    got = {r.file_name: (r.deliveries, r.first_arrival.day, r.last_arrival.day, r.sizes)
           for r in audits.redelivered_files(spark, scratch_dir).collect()}
    assert got == {"twice.csv": (2, 1, 3, 2), "thrice.csv": (3, 1, 3, 1)}
