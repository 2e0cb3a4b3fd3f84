"""Record shaping, schema conformance and the table and file sinks."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.operators import records
from loadwright.session import run_database
from loadwright.sinks import files, tables


def test_conform_orders_types_and_describes(spark):
    df = spark.createDataFrame([("j", "n")], "job string, name string")
    schema = '[{"name": "name", "type": "STRING", "mode": "NULLABLE", "description": "Field name"},' \
             ' {"name": "job", "type": "STRING"}, {"name": "n", "type": "INTEGER"}]'
    out = records.conform(df, schema)
    assert out.columns == ["name", "job", "n"]
    assert out.schema["name"].metadata == {"comment": "Field name"}
    assert out.schema["n"].dataType == T.LongType()
    assert tuple(out.first()) == ("n", "j", None)
    with pytest.raises(ValueError):
        records.conform(df.withColumn("extra", F.lit(1)), schema)
    assert records.conform(df.withColumn("extra", F.lit(1)), schema, extra="drop").columns == ["name", "job", "n"]
    assert records.parse_schema("ID:NUMERIC, name:STRING")["ID"].dataType == T.DecimalType(38, 9)


def test_concat_strings_keeps_field_count(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert records.concat_strings(df, ["x", "y", "z"]).first().joined == "a,,c"


def test_replace_table_keeps_old_rows_when_write_fails(spark):
    name = f"{run_database(spark, 'test')}.t"
    tables.replace_table(spark.createDataFrame([(1,)], "v int"), name)
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("v"))
    with pytest.raises(Exception):
        tables.replace_table(bad, name)
    assert [r.v for r in spark.table(name).collect()] == [1]
    tables.replace_table(spark.createDataFrame([(5,), (6,)], "v int"), name)
    assert sorted(r.v for r in spark.table(name).collect()) == [5, 6]


def test_rewrite_and_append(spark):
    name = f"{run_database(spark, 'test')}.t"
    tables.append_table(spark.createDataFrame([(1, "a")], "v int, w string"), name)
    tables.append_table(spark.createDataFrame([("b", 2)], "w string, v int"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (2, "b")]
    tables.rewrite_table(spark, name, lambda df: df.withColumn("v", F.col("v") * 10))
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(10, "a"), (20, "b")]


def test_replace_partitions_is_idempotent(spark):
    name = f"{run_database(spark, 'test')}.t"
    first = spark.createDataFrame([(1, "f1"), (2, "f1"), (3, "f2")], "v int, src string")
    tables.replace_partitions(first, name, ["src"])
    tables.replace_partitions(spark.createDataFrame([(9, "f1")], "v int, src string"), name, ["src"])
    tables.replace_partitions(spark.createDataFrame([(9, "f1")], "v int, src string"), name, ["src"])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(3, "f2"), (9, "f1")]


def test_json_and_csv_writers_round_trip(spark, scratch_dir):
    # Made-up values with quotes, commas, newlines and non-ASCII text.
    rows = [("Ana, \"x\"", None), ("Zoë", "line\nbreak"), ("", " pad ")]
    df = spark.createDataFrame(rows, "name string, job string")
    files.write_json_lines(df, os.path.join(scratch_dir, "json"))
    back = files.read_json_lines(spark, os.path.join(scratch_dir, "json"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    raw = spark.read.text(os.path.join(scratch_dir, "json")).collect()
    assert any('"job":null' in r.value for r in raw)
    lines = [r.value for r in files.csv_lines(df).collect()]
    assert lines == ['"Ana, ""x""",', 'Zoë,"line\nbreak"', ", pad "]


def test_failed_swap_puts_the_old_table_back(spark, monkeypatch):
    from pyspark.sql import SparkSession

    name = f"{run_database(spark, 'test')}.t"
    tables.replace_table(spark.createDataFrame([(1,)], "v int"), name)
    real_sql = SparkSession.sql

    def failing_sql(self, query, *args, **kwargs):
        if "__incoming_" in query and "RENAME TO" in query:
            raise RuntimeError("rename failed")
        return real_sql(self, query, *args, **kwargs)

    monkeypatch.setattr(SparkSession, "sql", failing_sql)
    with pytest.raises(RuntimeError, match="rename failed"):
        tables.replace_table(spark.createDataFrame([(2,)], "v int"), name)
    monkeypatch.setattr(SparkSession, "sql", real_sql)
    assert [r.v for r in spark.table(name).collect()] == [1]


def test_concurrent_partition_replaces_keep_other_partitions(spark):
    database = run_database(spark, "test")
    names = [f"{database}.t{i}" for i in range(6)]
    for n in names:
        tables.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, src string"), n, ["src"])
    writes = [
        (lambda n=n: tables.replace_partitions(spark.createDataFrame([(9, "a")], "v int, src string"), n, ["src"]))
        for n in names
    ]
    tables.run_writes(writes, parallelism=6)
    for n in names:
        assert sorted(tuple(r) for r in spark.table(n).collect()) == [(2, "b"), (9, "a")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
