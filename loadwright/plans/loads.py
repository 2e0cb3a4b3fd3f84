"""End-to-end load jobs: read landed files, parse, type, enrich and write tables or folders.

Each job writes its output, then returns the output read back, so what a
caller sees is what was stored.  Table names may be passed in; by default a
fresh database under the shared folder holds them.

The multi-file load stages its classified lines once, as a Parquet dataset
partitioned by target table in the shared folder.  That cuts the lineage, lets
every per-table write read only its own partition, and leaves a record of
every accepted and rejected line of the run.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions import coerce, csvline
from loadwright.operators import audit, joins
from loadwright.plans import expected_sql as rs
from loadwright.plans.enrichment import VALUE_BLOCK_CHARS
from loadwright.plans.layouts import LAYOUTS, kind_lines, kind_records, sampled_hot_names
from loadwright.plans.conversions import load_time, stamp
from loadwright.session import run_database, run_folder
from loadwright.sinks import files as file_sinks
from loadwright.sinks.tables import (
    append_table,
    replace_partitions,
    replace_table,
    run_writes,
)
from loadwright.sources import landing
from loadwright.sources.registry import declared_columns

log = logging.getLogger(__name__)

SOURCE_FILE = "_SOURCE_FILE"
LOAD_COUNTS_SCHEMA = "table_name STRING, files BIGINT, data_lines BIGINT, rows_appended BIGINT, rows_rejected BIGINT"
LOAD_TIME = "_RAWTIMESTAMP"


def land_files(spark: SparkSession, paths: str | list[str], folder: str, encoding: str | None = None) -> DataFrame:
    """Append delivered text files to ``<folder>/landing_lines.parquet`` as landing rows.

    Each line becomes ``(file_name, line_no, line)`` with its exact 1-based
    line number, computed per file split in parallel.  Every job of this
    library then runs on ``folder``.  ``encoding`` is that of files not in
    UTF-8.  Returns the rows landed by this call.
    """
    rows = landing.read_text_lines(spark, paths, encoding)
    target = f"{folder.rstrip('/')}/landing_lines.parquet"
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target).join(rows.select("file_name").distinct(), "file_name", "left_semi")


def _target(spark: SparkSession, table: str | None, label: str, name: str) -> str:
    return table or f"{run_database(spark, label)}.{name}"


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_table(spark, folder, "person_jobs").select("name", "job")


def load_csv(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every jobs file loaded by the plain split (quotes deleted, every comma splits), replacing the table."""
    target = _target(spark, table, "load_csv", "jobs")
    parts = csvline.split_stripped(F.col("line"))
    rows = kind_lines(spark, folder, "jobs").select(F.get(parts, 0).alias("name"), F.get(parts, 1).alias("job"))
    replace_table(rows, target)
    return spark.table(target)


def _observed_records(spark: SparkSession, folder: str, kind: str, label: str) -> tuple[DataFrame, Observation]:
    """Accepted records of one kind, with accepted and rejected lines counted during the write."""
    counts = Observation(label)
    parsed = landing.classify(landing.landed_lines(spark, folder, [kind]), len(LAYOUTS[kind]))
    parsed = parsed.observe(
        counts,
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return landing.fields(parsed, LAYOUTS[kind]), counts


def load_csv_quoted(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Every jobs file loaded with quote-aware parsing, malformed lines rejected, replacing the table."""
    target = _target(spark, table, "load_csv_quoted", "jobs")
    rows, counts = _observed_records(spark, folder, "jobs", "jobs_lines")
    replace_table(rows, target)
    log.info("loaded %s: %s", target, counts.get)
    return spark.table(target)


def load_staff_typed(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Staff files loaded with a DECIMAL(38,9) id, replacing the table."""
    target = _target(spark, table, "load_staff_typed", "staff")
    staff = kind_records(spark, folder, "staff")
    rows = staff.select(*landing.LINE_KEY, coerce.to_numeric(F.col("ID")).alias("ID"), "name", "job")
    replace_table(rows, target)
    return spark.table(target)


def load_births_dated(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Birth-count files loaded with the year as 1 January of that year, replacing the table."""
    target = _target(spark, table, "load_births_dated", "births")
    births = kind_records(spark, folder, "births")
    rows = births.withColumn("year", coerce.year_to_date(F.col("year")))
    replace_table(rows, target)
    return spark.table(target)


def _contacts_split(spark: SparkSession, folder: str) -> DataFrame:
    parts = csvline.split_stripped(F.col("line"))
    return kind_lines(spark, folder, "contacts").select(
        *landing.LINE_KEY, F.get(parts, 0).alias("name"), F.get(parts, 1).alias("email")
    )


def load_enriched(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Contact lines with the first job of their name from person_jobs, replacing the output table."""
    target = _target(spark, table, "load_enriched", "contacts_enriched")
    hot = sampled_hot_names(spark, folder, "contacts")
    enriched = joins.left_join_first(_contacts_split(spark, folder), _people(spark, folder), "name",
                                     order_by=["job"], hot_keys=hot)
    replace_table(enriched.select(*landing.LINE_KEY, "name", "job", "email"), target)
    return spark.table(target)


def load_enriched_lookup(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Contact lines with their job by dictionary lookup; a name missing from person_jobs fails the job."""
    target = _target(spark, table, "load_enriched_lookup", "contacts_enriched")
    contacts = _contacts_split(spark, folder)
    hot = sampled_hot_names(spark, folder, "contacts")
    enriched = joins.lookup(contacts, _people(spark, folder), key="name", value="job", on_missing="error",
                            hot_keys=hot)
    replace_table(enriched.select(*landing.LINE_KEY, "name", "job", "email"), target)
    return spark.table(target)


def merge_contacts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """One row per name found in email, phone or address files, with its smallest phone and address."""
    target = _target(spark, table, "merge_contacts", "contacts_merged")

    def values(kind: str, field: str) -> DataFrame:
        return kind_records(spark, folder, kind, dedupe=False).select("name", F.col(field).alias("value"))

    merged = joins.merge_by_key(
        {"_email": values("contacts", "email"), "phone": values("phones", "phone"),
         "address": values("addresses", "address")},
        "name",
    )
    replace_table(merged.select("name", "phone", "address"), target)
    return spark.table(target)


def cogroup_jobs_file_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Jobs per name from the jobs files and from person_jobs, as two sorted lists, appended to a table."""
    target = _target(spark, table, "cogroup_jobs", "jobs_by_name")
    inputs = {
        "file_jobs": kind_records(spark, folder, "jobs").select("name", "job"),
        "table_jobs": _people(spark, folder),
    }
    grouped = joins.cogroup(inputs, "name", block=lambda df: F.substring(F.col("job"), 1, VALUE_BLOCK_CHARS))
    append_table(joins.values_only(grouped, ["file_jobs", "table_jobs"], "job"), target)
    return spark.table(target)


def dump_csv_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Contact lines split keeping quotes, written as JSON lines into a folder and read back."""
    out = out or run_folder(spark, "dump_csv_text")
    parts = csvline.split_plain(F.col("line"))
    rows = kind_lines(spark, folder, "contacts").select(F.get(parts, 0).alias("name"), F.get(parts, 1).alias("email"))
    file_sinks.write_json_lines(rows, out)
    return file_sinks.read_json_lines(spark, out, T.StructType([T.StructField("name", T.StringType()),
                                                                T.StructField("email", T.StringType())]))


def write_text(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """person_jobs written as one JSON object per line into a folder, then read back."""
    out = out or run_folder(spark, "write_text")
    people = _people(spark, folder)
    file_sinks.write_json_lines(people, out)
    return file_sinks.read_json_lines(spark, out, people.schema)


def write_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """person_jobs exported as CSV lines with minimal quoting, then the written lines read back."""
    out = out or run_folder(spark, "write_csv")
    people = _people(spark, folder)
    file_sinks.write_csv_lines(people, out)
    return file_sinks.read_csv_lines(spark, out, people.columns).select(F.col("value").alias("line"))


# --- multi-file load -------------------------------------------------------


def stage_lines(lines: DataFrame, schemas: dict[str, list[tuple[str, str]]], folder: str) -> DataFrame:
    """Classify distinct data lines of registered tables once and store them, partitioned by table.

    Accepted lines keep their tokens, rejected lines their raw text and reason,
    so the stored data is what the typed writes and the quarantine need.

    Lines are dealt out in the order of their files.  That brings copies
    together, and each task has the lines of few files and so of few tables,
    here and in the typed writes, which need no shuffle of their own.
    """
    dealt = lines.repartitionByRange(*landing.LINE_KEY)
    classified = audit.classify_by_schema(landing.distinct_lines(dealt), schemas)
    staged = classified.select(
        "table_name", "file_name", "line_no",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"), "tokens", "reason",
    )
    staged.write.partitionBy("table_name").parquet(folder)
    return staged.sparkSession.read.parquet(folder)


def load_staged(
    staged: DataFrame,
    schemas: dict[str, list[tuple[str, str]]],
    database: str,
    at: dt.datetime,
    mode: str = "append",
    parallelism: int = 8,
    on_unknown: str = "blank",
    timestamp_layout: str | None = None,
) -> None:
    """Write each table's accepted lines, typed by its declared columns, plus the load time.

    ``mode='append'`` appends; ``mode='replace_files'`` keeps a source-file
    partition column and overwrites exactly the files being loaded, so a rerun
    never doubles a file's rows.  Tables are written by concurrent jobs.
    A declared type the loader does not know gives '' (``on_unknown='blank'``)
    or stops the load before any write (``'error'``).
    """

    def writer(table: str, columns: list[tuple[str, str]]):
        part = staged.where(F.col("table_name") == table)
        names = [n for n, _ in columns]
        name = f"{database}.{table}"
        if mode == "replace_files":
            typed = audit.typed(part, columns, keep=[F.col("file_name").alias(SOURCE_FILE)], on_unknown=on_unknown, timestamp_layout=timestamp_layout)
            rows = stamp(typed, at, LOAD_TIME).select(*names, LOAD_TIME, SOURCE_FILE)
            return lambda: replace_partitions(rows, name, [SOURCE_FILE])
        typed = audit.typed(part, columns, keep=[], on_unknown=on_unknown, timestamp_layout=timestamp_layout)
        return lambda: append_table(stamp(typed, at, LOAD_TIME), name)

    writes = [writer(t, c) for t, c in schemas.items()]
    run_writes(writes, parallelism)


def load_counts(files: DataFrame, staged: DataFrame) -> DataFrame:
    """Per routed table: files, data lines, rows appended and rows rejected."""
    per_table_files = files.groupBy("table_name").agg(F.count("*").alias("files"))
    per_table = staged.groupBy("table_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("rows_appended"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    return per_table_files.join(per_table, "table_name", "left").select(
        "table_name", "files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "rows_appended", "rows_rejected")],
    )


def load_files(
    spark: SparkSession,
    lines: DataFrame,
    registry: DataFrame,
    database: str,
    at: dt.datetime | None = None,
    mode: str = "append",
    on_unknown: str = "blank",
    timestamp_layout: str | None = None,
    registered_only: bool = False,
) -> DataFrame:
    """Load landing rows of registered tables into one typed table each; return per-table counts.

    Every file's route is checked against the registry before anything is
    written: an unregistered table aborts the load with no table touched, or,
    with ``registered_only``, its files are left out.
    The distinct files (one small row each, from the dictionary-encoded file
    name column) are stored once; they serve the check, the list of tables to
    write, the file counts and the routes of the lines.  TIMESTAMP cells are
    tried with ``timestamp_layout`` first, if given.
    """
    declared = declared_columns(registry)
    files = landing.for_tables(lines.select("file_name").distinct(), None)
    if registered_only:
        files = files.join(registry.select("table_name"), "table_name", "left_semi")
    stored = run_folder(spark, "loaded_files")
    files.select("file_name", "table_name").write.parquet(stored)
    files = spark.read.schema("file_name STRING, table_name STRING").parquet(stored)
    # One row per table, unregistered ones first.
    registered = F.coalesce(F.col("table_name").isin(list(declared)), F.lit(False))
    found = files.groupBy("table_name").agg(F.min("file_name").alias("file_name")).orderBy(registered, "table_name").limit(len(declared) + 20).collect()
    offenders = [f"{r.file_name} -> {r.table_name}" for r in found if r.table_name not in declared]
    if offenders:
        raise ValueError(f"files route to unregistered tables, nothing loaded: {offenders[:20]}")
    at = load_time(at)
    present = {r.table_name for r in found}
    schemas = {t: c for t, c in declared.items() if t in present}
    if not schemas:
        return spark.createDataFrame([], LOAD_COUNTS_SCHEMA)
    unfit = [t for t in schemas if not re.fullmatch(r"[A-Za-z0-9_]+", t)]
    if unfit:
        raise ValueError(f"the catalog takes no table of these names, nothing loaded: {unfit}")
    unknown = [f"{t}.{n}: {ty}" for t, cols in schemas.items() for n, ty in cols if ty not in coerce.KNOWN_TYPES]
    if unknown and on_unknown == "error":
        raise ValueError(f"unknown declared type in {unknown}, nothing loaded")
    data = landing.skip_headers(lines).join(files, "file_name")
    staged = stage_lines(data, schemas, run_folder(spark, "staged_lines"))
    load_staged(staged, schemas, database, at, mode, on_unknown=on_unknown, timestamp_layout=timestamp_layout)
    counts = load_counts(files, staged)
    return counts


def load_many(spark: SparkSession, folder: str, database: str | None = None,
              at: dt.datetime | None = None, mode: str = "append", on_unknown: str = "blank",
              timestamp_layout: str | None = None) -> DataFrame:
    """Load every landed file of a registered table into one typed table each; per-table counts.

    Files of unregistered tables are left out.
    """
    database = database or run_database(spark, "load_many")
    registry = landing.read_table(spark, folder, "table_registry")
    lines = landing.read_table(spark, folder, "landing_lines").select("file_name", "line_no", "line")
    return load_files(spark, lines, registry, database, at, mode, on_unknown, timestamp_layout, registered_only=True)


# Cutoff of the first incremental run: files first delivered after it are new.
FIRST_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def last_cutoff(spark: SparkSession, database: str) -> dt.datetime | None:
    """The cutoff recorded by the previous incremental run into ``database``, if any."""
    table = f"{database}.load_cutoffs"
    if not spark.catalog.tableExists(table):
        return None
    return spark.table(table).agg(F.max("cutoff")).first()[0]


def pending_files(spark: SparkSession, database: str) -> DataFrame | None:
    """Files that were announced by the previous incremental run but had not landed, if there was one."""
    if not spark.catalog.tableExists(f"{database}.load_cutoffs") or not spark.catalog.tableExists(f"{database}.pending_files"):
        return None
    # A value, not a join: the counts of a load are read after it has recorded its own run.
    last_run = spark.table(f"{database}.load_cutoffs").agg(F.max("recorded_at")).first()[0]
    return spark.table(f"{database}.pending_files").where(F.col("recorded_at") == F.lit(last_run)).select("file_name")


def incremental_load_new_arrivals(
    spark: SparkSession,
    folder: str,
    cutoff: dt.datetime | None = None,
    database: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Load only registered files first delivered after ``cutoff``, and earlier ones that land late; record the next cutoff.

    A file is new when its earliest delivery is after the cutoff, so
    redeliveries of older files are not loaded again.  Without a ``cutoff``,
    the one recorded by the previous run into ``database`` is used, or the
    first cutoff for a new database.  The next cutoff is the latest delivery
    seen, appended to ``<database>.load_cutoffs``.

    Files whose delivery was announced but whose lines have not landed are
    listed in ``<database>.pending_files`` and loaded by the first run that
    finds their lines.  Rows are replaced file by file and the cutoff is
    recorded last, so repeating a run that failed doubles nothing.
    """
    at = load_time(at)
    database = database or run_database(spark, "incremental")
    cutoff = cutoff or last_cutoff(spark, database) or FIRST_CUTOFF
    arrivals = landing.read_table(spark, folder, "file_arrivals")
    registry = landing.read_table(spark, folder, "table_registry")
    first = arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))
    new_files = first.where(F.col("first_arrival") > F.lit(cutoff)).select("file_name")
    pending = pending_files(spark, database)
    if pending is not None:
        new_files = new_files.union(pending).distinct()
    landed = landing.read_table(spark, folder, "landing_lines")
    recorded_at = F.lit(at).cast("timestamp").alias("recorded_at")
    missing = landing.for_tables(new_files, None).join(registry.select("table_name"), "table_name", "left_semi")
    missing = missing.join(landed.select("file_name").distinct(), "file_name", "left_anti").select("file_name", recorded_at)
    lines = landed.join(new_files, "file_name", "left_semi").select("file_name", "line_no", "line")
    counts = load_files(spark, lines, registry, database, at, mode="replace_files", registered_only=True)
    append_table(missing, f"{database}.pending_files")
    next_cutoff = arrivals.agg(F.max("arrived_at").alias("cutoff")).select("cutoff", recorded_at)
    append_table(next_cutoff, f"{database}.load_cutoffs")
    return counts.select("table_name", "files", "rows_appended", "rows_rejected")


# --- Expected results as DuckDB SQL, one constant per job above ---------------

_FIRST_JOB = "SELECT name, CASE WHEN bool_or(job IS NULL) THEN NULL ELSE min(job) END AS job FROM person_jobs GROUP BY name"

JOBS_PLAIN_LOAD_SQL = f"WITH {rs.plain_fields('jobs', True)} SELECT p[1] AS name, p[2] AS job FROM split"
JOBS_QUOTED_LOAD_SQL = f"WITH {rs.accepted('jobs', ['name', 'job'])} SELECT * FROM acc"
STAFF_TYPED_SQL = (
    f"WITH {rs.accepted('staff', ['ID', 'name', 'job'])} "
    f"SELECT file_name, line_no, {rs.numeric('ID')} AS ID, name, job FROM acc"
)
BIRTHS_DATED_SQL = (
    f"WITH {rs.accepted('births', list(LAYOUTS['births']))} SELECT file_name, line_no, state, gender, "
    f"{rs.year_date('year')} AS year, name, number, created_date FROM acc"
)
CONTACTS_WITH_FIRST_JOB_SQL = (
    f"WITH {rs.plain_fields('contacts', True)}, jobs AS ({_FIRST_JOB}) "
    "SELECT s.file_name, s.line_no, s.p[1] AS name, j.job, s.p[2] AS email FROM split s "
    "LEFT JOIN jobs j ON s.p[1] IS NOT DISTINCT FROM j.name"
)
SMALLEST_PHONE_AND_ADDRESS_PER_NAME_SQL = (
    f"WITH {rs.parsed_lines(['contacts', 'phones', 'addresses'], '2')}, "
    f"acc AS (SELECT table_name, {rs.field(1)} AS name, {rs.field(2)} AS value FROM parsed WHERE reason IS NULL) "
    "SELECT name, min(value) FILTER (WHERE table_name = 'phones') AS phone, "
    "min(value) FILTER (WHERE table_name = 'addresses') AS address FROM acc GROUP BY name"
)
JOBS_PER_NAME_FROM_FILES_AND_TABLE_SQL = (
    f"WITH {rs.accepted('jobs', ['name', 'job'])}, "
    "both_sides AS (SELECT name, job, 'file' AS side FROM acc UNION ALL SELECT name, job, 'table' FROM person_jobs) "
    "SELECT name, coalesce(list(job ORDER BY job NULLS FIRST) FILTER (WHERE side = 'file'), []) AS file_jobs, "
    "coalesce(list(job ORDER BY job NULLS FIRST) FILTER (WHERE side = 'table'), []) AS table_jobs "
    "FROM both_sides GROUP BY name"
)
CONTACTS_PLAIN_SPLIT_SQL = f"WITH {rs.plain_fields('contacts', False)} SELECT p[1] AS name, p[2] AS email FROM split"
PEOPLE_ROWS_SQL = "SELECT name, job FROM person_jobs"


def _csv_quoted(x: str) -> str:
    return f"""CASE WHEN regexp_matches({x}, '[,"\\r\\n]') THEN '"' || replace({x}, '"', '""') || '"' ELSE coalesce({x}, '') END"""


PEOPLE_AS_CSV_LINES_SQL = f"SELECT {_csv_quoted('name')} || ',' || {_csv_quoted('job')} AS line FROM person_jobs"
LOAD_COUNTS_PER_TABLE_SQL = (
    f"WITH {rs.registered_parsed()}, "
    f"files AS (SELECT {rs.ROUTE} AS table_name, count(DISTINCT file_name) AS files FROM landing_lines "
    f"WHERE {rs.ROUTE} IN (SELECT table_name FROM table_registry) GROUP BY 1), "
    "counts AS (SELECT table_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS rows_appended, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM parsed GROUP BY table_name) "
    "SELECT f.table_name, f.files, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.rows_appended, 0) AS rows_appended, "
    "coalesce(c.rows_rejected, 0) AS rows_rejected FROM files f LEFT JOIN counts c USING (table_name)"
)
NEW_ARRIVALS_LOAD_COUNTS_SQL = (
    "WITH new_files AS (SELECT file_name FROM file_arrivals GROUP BY file_name "
    "HAVING min(arrived_at) > TIMESTAMPTZ '2026-01-01 00:00:00+00'), "
    f"{rs.registered_parsed()}, "
    f"files AS (SELECT {rs.ROUTE} AS table_name, count(DISTINCT file_name) AS files FROM landing_lines "
    f"WHERE {rs.ROUTE} IN (SELECT table_name FROM table_registry) AND file_name IN (SELECT file_name FROM new_files) "
    "GROUP BY 1), counts AS (SELECT table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_appended, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM parsed "
    "WHERE file_name IN (SELECT file_name FROM new_files) GROUP BY table_name) "
    "SELECT f.table_name, f.files, coalesce(c.rows_appended, 0) AS rows_appended, "
    "coalesce(c.rows_rejected, 0) AS rows_rejected FROM files f LEFT JOIN counts c USING (table_name)"
)
