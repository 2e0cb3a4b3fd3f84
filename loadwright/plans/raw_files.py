"""Loads that start from the bytes of delivered files.

A delivered file is a row of ``raw_files``: its ``path``, the ``content``, its
text ``encoding`` and the ``time_format`` of its timestamps.  Files of one name
in several folders are different files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import coerce, csvline, timeformat
from loadwright.functions.charsets import decode_bytes
from loadwright.operators import audit
from loadwright.plans.conversions import load_time
from loadwright.session import run_database, run_folder
from loadwright.sinks.tables import append_table, run_writes
from loadwright.sources import landing
from loadwright.sources.registry import declared_columns

LOAD_TIME = "_RAWTIMESTAMP"


def file_of(path: Column) -> Column:
    """The file name of a path: what follows its last slash."""
    return F.substring_index(path, "/", -1)


def raw_lines(files: DataFrame, keep: list[str]) -> DataFrame:
    """The numbered text lines of delivered files: the columns ``keep``, ``line_no`` from 1 and ``line``.

    Only a line feed ends a line.  One at the very end begins no further line,
    and a file without bytes has none.
    """
    text = decode_bytes(F.col("content"), F.col("encoding"))
    lines = F.split(F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text), "\n", -1)
    some = files.where(F.length("content") > 0)
    numbered = some.select(*keep, F.posexplode(lines).alias("_at", "line"))
    return numbered.select(*keep, (F.col("_at") + 1).cast("bigint").alias("line_no"), "line")


def land_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file as numbered text lines, decoded by its own encoding."""
    return raw_lines(landing.read_table(spark, folder, "raw_files"), ["path"])


def _timed(raw: Column, type_name: str) -> Column:
    """A TIMESTAMP or DATETIME cell by the format of its file, then by the usual ones without a zone."""
    usual = coerce.parse_timestamp if type_name == "TIMESTAMP" else coerce.parse_datetime
    own = timeformat.parse_timestamp_by if type_name == "TIMESTAMP" else timeformat.parse_datetime_by
    by_file = F.coalesce(own(raw, F.col("time_pattern"), F.col("time_fields")), usual(raw, ()))
    return F.coalesce(F.when(F.col("time_pattern").isNull(), usual(raw)).otherwise(by_file), coerce.default_value(type_name))


def typed_lines(accepted: DataFrame, columns: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """Accepted lines of one table with every field converted to its declared type and described."""
    values = []
    for i, (name, type_name) in enumerate(columns):
        raw = csvline.csv_field(F.col("tokens"), i)
        value = _timed(raw, type_name) if type_name in ("TIMESTAMP", "DATETIME") else coerce.convert(raw, type_name)
        values.append(value.alias(name, metadata={"comment": f"Field {name}"}))
    kept = [F.col(c).alias(c, metadata={"comment": f"Field {c}"}) for c in keep]
    return accepted.where(F.col("reason").isNull()).select(*kept, *values)


def registered_schemas(files: DataFrame, registry: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """The declared columns of the tables that ``files`` route to; a file without one stops the load."""
    routed = files.select("path", landing.route_table(file_of(F.col("path"))).alias("table_name"))
    strangers = routed.join(registry.select("table_name"), "table_name", "left_anti").limit(20).collect()
    if strangers:
        raise ValueError(f"files route to unregistered tables, nothing loaded: {[f'{r.path} -> {r.table_name}' for r in strangers]}")
    present = {r.table_name for r in registry.join(routed, "table_name", "left_semi").select("table_name").collect()}
    return {t: c for t, c in declared_columns(registry).items() if t in present}


def staged_lines(files: DataFrame, schemas: dict[str, list[tuple[str, str]]], folder: str) -> DataFrame:
    """The data lines of ``files``, classified by their table's schema and written once, by table."""
    named = files.select(
        "*",
        landing.route_table(file_of(F.col("path"))).alias("table_name"),
        timeformat.format_pattern(F.col("time_format")).alias("time_pattern"),
        timeformat.format_fields(F.col("time_format")).alias("time_fields"),
    )
    keep = ["path", "table_name", "time_pattern", "time_fields"]
    classified = audit.classify_by_schema(landing.skip_headers(raw_lines(named, keep)), schemas)
    # Rebalanced, since a few files hold most lines and each came out of one task.
    classified.drop("declared").hint("rebalance", F.col("table_name")).write.partitionBy("table_name").parquet(folder)
    return files.sparkSession.read.schema(classified.drop("declared").schema).parquet(folder)


def load_raw_files(spark: SparkSession, folder: str, database: str | None = None, at: dt.datetime | None = None,
                   returned: str = "signups") -> DataFrame:
    """Load delivered files from their bytes into one described, typed table each; the signups rows of this load.

    Each file is read in its own encoding, and its timestamps in its own format
    before the usual ones.  A file of an unregistered table stops the load
    before anything is written.  Tables are created if missing and appended to.
    ``returned`` names the table whose rows are returned.
    """
    files = landing.read_table(spark, folder, "raw_files")
    registry = landing.read_table(spark, folder, "table_registry")
    schemas = registered_schemas(files, registry)
    database = database or run_database(spark, "load_raw_files")
    at = load_time(at)
    staged = staged_lines(files, schemas, run_folder(spark, "raw_lines"))

    def rows(table: str, columns: list[tuple[str, str]]) -> DataFrame:
        typed = typed_lines(staged.where(F.col("table_name") == table), columns, ["path", "line_no"])
        return typed.withColumn(LOAD_TIME, F.lit(at).cast("timestamp").alias(LOAD_TIME, metadata={"comment": "Injected timestamp"}))

    run_writes([lambda t=t, c=c: append_table(rows(t, c), f"{database}.{t}") for t, c in schemas.items()], 8)
    if returned not in schemas:
        return rows(returned, declared_columns(registry, returned)[returned]).drop(LOAD_TIME)
    return spark.table(f"{database}.{returned}").where(F.col(LOAD_TIME) == F.lit(at)).drop(LOAD_TIME)
