"""Routing, de-duplication, header skipping, registry unfolding and raw text ingestion."""

import gzip
import os

from pyspark.sql import functions as F

from loadwright.sources import landing, registry


def test_route_table(spark):
    names = ["orders_2020_01.csv", "orders_b.csv", "orders.csv", "orders", "orders.tar.gz", "staff_x.csv.gz",
             "Contacts_1.CSV", ".hidden"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r.t for r in df.select(landing.route_table(F.col("file_name")).alias("t")).collect()]
    assert got == ["orders", "orders", "orders", "orders", "orders.tar", "staff", "Contacts", ""]


def test_landed_lines_dedupes_and_skips_headers(spark, scratch_dir):
    rows = [("jobs_1.csv", 1, "name,job"), ("jobs_1.csv", 2, "a,b"), ("jobs_1.csv", 2, "a,b"),
            ("jobs_1.csv", 3, "name,job"), ("jobsx.csv", 2, "c,d"), ("phones", 2, "e,f")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(
        os.path.join(scratch_dir, "landing_lines.parquet"))
    got = landing.landed_lines(spark, scratch_dir, ["jobs"]).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got] == [(2, "a,b"), (3, "name,job")]


def test_registry_unfolds_in_declared_order(spark):
    reg = spark.createDataFrame(
        [("t", '{"z": "STRING", "a (b)": "INTEGER", "m": "BOOLEAN"}')], "table_name string, columns string")
    got = [tuple(r) for r in registry.registry_columns(reg).collect()]
    assert got == [("t", 1, "z", "STRING", True), ("t", 2, "a (b)", "INTEGER", True), ("t", 3, "m", "BOOLEAN", False)]
    assert registry.declared_columns(reg) == {"t": [("z", "STRING"), ("a (b)", "INTEGER"), ("m", "BOOLEAN")]}
    w = registry.registry_widths(reg).first()
    assert (w.width, w.expected_header) == (3, "z,a (b),m")


def test_read_text_lines_numbers_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "files")
    os.makedirs(folder)
    expected = {}
    # Made-up contact files; the names and addresses are generated for the test.
    for name, n in [("contacts_a.csv", 3000), ("contacts_b.csv", 5), ("phones", 1)]:
        lines = ["name,email"] + [f"person {i},p{i}@example.test" for i in range(1, n)]
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected[name] = lines
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = landing.read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    assert set(by_file) == set(expected)
    for name, lines in expected.items():
        assert by_file[name] == {i + 1: line for i, line in enumerate(lines)}
