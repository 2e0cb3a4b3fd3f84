"""Loads of files that are delivered again with corrected content.

A file's newest delivery replaces all that earlier ones left in its table, even
if it brings no line.  Rows are only ever appended, each with the load that
wrote it, to ``<table>__deliveries``.  One record per delivery says which load
holds a file's current rows, and ``<table>`` is a view of those.  The records are
written last and at once, so a load that is stopped part-way changes nothing
that readers see, and replacing one file never rewrites another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.plans.conversions import load_time
from loadwright.plans.raw_files import file_of, registered_schemas, staged_lines, typed_lines
from loadwright.session import new_token, run_database, run_folder
from loadwright.sinks.tables import append_table, create_table, quote_name, run_writes
from loadwright.sources import landing

RECORDS = "file_deliveries"
_OF_ROW = ["path", "line_no", "_file", "_load"]


def _create_current(spark: SparkSession, database: str, table: str) -> None:
    """The view of a table's current rows, if it is missing."""
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {quote_name(f'{database}.{table}')} AS "
        f"SELECT rows.* FROM {quote_name(f'{database}.{table}__deliveries')} AS rows LEFT SEMI JOIN "
        f"(SELECT file_name, max_by(load, struct(loaded_at, path)) AS load FROM {quote_name(f'{database}.{RECORDS}')} GROUP BY file_name) AS newest "
        "ON rows._file = newest.file_name AND rows._load = newest.load"
    )


def load_deliveries(files: DataFrame, registry: DataFrame, database: str, at: dt.datetime | None = None) -> list[str]:
    """Load deliveries, rows like those of ``raw_files``; returns the names of their tables.

    Of several deliveries of one file name the one with the greatest path is the
    newest.  It also replaces what earlier loads brought.  Files of unregistered
    tables are left out.
    """
    spark = files.sparkSession
    table_of = landing.route_table(file_of(F.col("path")))
    known = files.join(registry.select(F.col("table_name").alias("known")), table_of == F.col("known"), "left_semi")
    schemas = registered_schemas(known, registry)
    load, at = new_token(), load_time(at)
    staged = staged_lines(known, schemas, run_folder(spark, "deliveries"))
    routed = known.select(file_of(F.col("path")).alias("file_name"), table_of.alias("table_name"), "path")
    newest = routed.groupBy("file_name").agg(F.max("path").alias("path")).select("path")
    lines = staged.join(newest, "path", "left_semi").withColumn("_file", file_of(F.col("path"))).withColumn("_load", F.lit(load))

    accepted = staged.where(F.col("reason").isNull()).groupBy("path").agg(F.count("*").alias("accepted"))
    records = routed.join(accepted, "path", "left").select(
        "file_name", "table_name", "path", F.coalesce("accepted", F.lit(0)).alias("accepted"), F.lit(load).alias("load"), F.lit(at).cast("timestamp").alias("loaded_at")
    )
    create_table(records, f"{database}.{RECORDS}")

    def write(table: str, columns: list[tuple[str, str]]) -> None:
        append_table(typed_lines(lines.where(F.col("table_name") == table), columns, _OF_ROW), f"{database}.{table}__deliveries")
        _create_current(spark, database, table)

    run_writes([lambda t=t, c=c: write(t, c) for t, c in schemas.items()], 8)
    append_table(records, f"{database}.{RECORDS}")
    return list(schemas)


def delivery_report(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """Per file its current delivery, the number of all, its rows now in the table and those that were replaced."""
    each = spark.table(quote_name(f"{database}.{RECORDS}")).groupBy("file_name", "table_name", "path")
    each = each.agg(F.max("loaded_at").alias("loaded_at"), F.max_by("accepted", "loaded_at").alias("accepted"))
    newest = F.struct("loaded_at", "path")
    files = each.groupBy("file_name", "table_name").agg(
        F.max_by("path", newest).alias("current_path"), F.count("*").alias("deliveries"), (F.sum("accepted") - F.max_by("accepted", newest)).alias("rows_replaced")
    )
    held = spark.createDataFrame([], "file STRING, rows BIGINT")
    for table in tables:
        held = held.union(spark.table(quote_name(f"{database}.{table}")).groupBy("_file").count())
    joined = files.join(held, F.col("file_name") == F.col("file"), "left")
    return joined.select("file_name", "table_name", "current_path", "deliveries", F.coalesce("rows", F.lit(0)).alias("rows"), "rows_replaced")


def reload_corrected_files(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load all deliveries, the newest of each file in place of its earlier ones, and report on every file."""
    database = database or run_database(spark, "reload_corrected_files")
    tables = load_deliveries(landing.read_table(spark, folder, "raw_files"), landing.read_table(spark, folder, "table_registry"), database)
    return delivery_report(spark, database, tables)
