"""Audit jobs: what a multi-file load would accept, reject, default or miss.

All of them aggregate in one pass with map-side combining; the registry and
arrival log are small metadata tables that Spark broadcasts by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import coerce, csvline
from loadwright.operators import audit
from loadwright.plans import expected_sql as rs
from loadwright.session import run_database
from loadwright.sinks.tables import replace_table
from loadwright.sources import landing
from loadwright.sources.registry import registry_columns as unfold_registry
from loadwright.sources.registry import declared_columns, registry_widths


def registered_lines(spark: SparkSession, folder: str, keep_unregistered: bool = False) -> DataFrame:
    """Distinct data lines of files whose table is registered, classified against the registry.

    The registry (metadata, one row per table) shapes the plan: files of
    unregistered tables are cut by a file-name filter that reaches the scan,
    before the shuffle that removes repeated rows.
    """
    schemas = declared_columns(landing.read_table(spark, folder, "table_registry"))
    tables = None if keep_unregistered else list(schemas)
    lines = landing.landed_lines(spark, folder, tables, dedupe=True)
    return audit.classify_by_schema(lines, schemas, keep_unregistered)


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines and defaulted cells of the multi-file load, by table, column and reason."""
    return audit.load_report(registered_lines(spark, folder))


def load_report_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file of a registered table: data lines, accepted, rejected and defaulted cells."""
    return audit.file_report(registered_lines(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write every rejected data line of registered files, with its reason, to a quarantine table."""
    table = table or f"{run_database(spark, 'quarantine')}.rejected_lines"
    replace_table(audit.rejects(registered_lines(spark, folder)), table)
    return spark.table(table)


def registry_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The schema registry unfolded to one row per table column."""
    return unfold_registry(landing.read_table(spark, folder, "table_registry"))


def header_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Registered files whose header does not name the registry's columns in order, or that lack one.

    Only line 1 rows are read for their text (the line-number filter reaches
    the Parquet scan); the list of files comes from the file-name column.
    """
    registry = registry_widths(landing.read_table(spark, folder, "table_registry"))
    expected = registry.select("table_name", F.col("expected_header").alias("expected"))
    lines = landing.read_table(spark, folder, "landing_lines")
    files = landing.for_tables(lines.select("file_name").distinct(), None).join(expected, "table_name")
    header_text = F.regexp_replace(F.regexp_replace(F.col("line"), r"\r\z", ""), "^\ufeff", "")
    headers = lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.max(header_text).alias("header"))
    checked = files.join(headers, "file_name", "left")
    return checked.where(F.col("header").isNull() | (F.col("header") != F.col("expected"))).select(
        "file_name", "table_name", "header", "expected"
    )


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once, with first and last arrival and distinct sizes."""
    arrivals = landing.read_table(spark, folder, "file_arrivals")
    per_file = arrivals.groupBy("file_name").agg(
        F.count_distinct("arrived_at").alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_distinct("byte_size").alias("sizes"),
    )
    return per_file.where(F.col("deliveries") >= 2)


def missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files announced but never landed, and files landed but never announced."""
    announced = landing.read_table(spark, folder, "file_arrivals").groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrival"), F.lit(True).alias("_announced")
    )
    landed = landing.read_table(spark, folder, "landing_lines").select("file_name").distinct().withColumn(
        "_landed", F.lit(True)
    )
    both = announced.join(landed, "file_name", "full_outer")
    side = F.when(F.col("_landed").isNull(), F.lit("not_landed")).when(F.col("_announced").isNull(), F.lit("not_announced"))
    return both.select("file_name", side.alias("side"), F.col("first_arrival")).where(F.col("side").isNotNull()).select(
        "file_name", "side", F.when(F.col("side") == "not_landed", F.col("first_arrival")).alias("first_arrival")
    )


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of each registered table: lines, empty, distinct, integer, float and timestamp values.

    The cells of all columns are counted by value in one aggregation, combined
    within each task first, so types are tested once per distinct value and a
    frequent value is no hot key.
    """
    accepted = registered_lines(spark, folder).where(F.col("reason").isNull())
    cells = accepted.select("table_name", F.posexplode(F.arrays_zip("declared", "tokens")).alias("at", "cell"))
    value = csvline.unquote(F.col("cell.tokens"))
    counted = cells.groupBy("table_name", "at", F.col("cell.declared.key").alias("column_name"), value.alias("value")).agg(F.count("*").alias("n"))

    def held(test: Column) -> Column:
        return F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).cast("bigint")

    filled = F.col("value") != ""
    return counted.groupBy("table_name", (F.col("at") + 1).cast("bigint").alias("position"), "column_name").agg(
        F.sum("n").cast("bigint").alias("lines"),
        held(~filled).alias("empty"),
        F.count("*").alias("distinct_values"),
        held(filled & coerce.parse_integer(F.col("value")).isNotNull()).alias("integers"),
        held(filled & coerce.parse_float(F.col("value")).isNotNull()).alias("floats"),
        held(filled & coerce.parse_timestamp(F.col("value")).isNotNull()).alias("timestamps"),
    )


def unregistered_files(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct files whose routed table has no registry entry."""
    files = landing.for_tables(lines.select("file_name").distinct(), None)
    return files.join(registry.select("table_name"), "table_name", "left_anti").select("file_name", "table_name")


def load_many_preflight(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose routed table is not registered; any such file stops a multi-file load."""
    return unregistered_files(
        landing.read_table(spark, folder, "landing_lines"), landing.read_table(spark, folder, "table_registry")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows as stored, distinct lines, and rows that repeat a line in full.

    Counting distinct line numbers per file is a two-level aggregation (per
    file and line, then per file), so a file holding most lines is no hotter
    than any other.
    """
    lines = landing.read_table(spark, folder, "landing_lines")
    per_file = lines.groupBy("file_name").agg(
        F.count("*").alias("stored_rows"), F.count_distinct("line_no").alias("distinct_lines")
    )
    return per_file.select(
        "file_name", landing.route_table(F.col("file_name")).alias("table_name"), "stored_rows", "distinct_lines",
        (F.col("stored_rows") - F.col("distinct_lines")).alias("repeated_rows"),
    )


# Year and month a file name carries, as in 'contacts_2025_05_b0003_000.csv'.
_NAMED_MONTH = r"_([0-9]{4})_([0-9]{2})_"


def late_arrivals(spark: SparkSession, folder: str, min_months: int = 2) -> DataFrame:
    """Announced files first delivered at least ``min_months`` calendar months after the month in their name.

    A name with a month such as 13 names no month and is left out.
    """
    arrivals = landing.read_table(spark, folder, "file_arrivals")
    first = arrivals.groupBy("file_name").agg(F.min("arrived_at").alias("first_arrival"))
    year = F.regexp_extract("file_name", _NAMED_MONTH, 1)
    month = F.regexp_extract("file_name", _NAMED_MONTH, 2)
    dated = first.where(F.col("file_name").rlike(_NAMED_MONTH)).withColumn(
        "named_month", F.when(month.between("01", "12"), F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))
    )
    arrival_utc = F.to_utc_timestamp(F.col("first_arrival"), F.current_timezone())
    late = (F.year(arrival_utc) * 12 + F.month(arrival_utc)) - (F.year("named_month") * 12 + F.month("named_month"))
    return dated.select("file_name", "named_month", "first_arrival", late.cast("int").alias("months_late")).where(
        F.col("months_late") >= min_months
    )


# --- Expected results as DuckDB SQL, one constant per job above ---------------

COLUMN_PROFILES_SQL = (
    f"WITH {rs.registered_parsed()}, numbered AS (SELECT *, unnest(range(1, len(k) + 1)) AS position FROM parsed WHERE reason IS NULL), "
    f"cells AS (SELECT table_name, position, k[position] AS column_name, {rs.unquote('t[position]')} AS value FROM numbered) "
    "SELECT table_name, position, column_name, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty, "
    "count(DISTINCT value) AS distinct_values, "
    + ", ".join(f"count(*) FILTER (WHERE NOT ({rs.defaulted('value', t)})) AS {t.lower()}s" for t in ("INTEGER", "FLOAT", "TIMESTAMP"))
    + " FROM cells GROUP BY ALL"
)
REJECTS_AND_DEFAULTS_BY_COLUMN_SQL = (
    f"WITH {rs.registered_parsed()}, {rs.cell_issues()} "
    "SELECT table_name, CAST(NULL AS VARCHAR) AS column_name, reason, count(*) AS n FROM parsed "
    "WHERE reason IS NOT NULL GROUP BY table_name, reason "
    "UNION ALL SELECT table_name, column_name, issue AS reason, count(*) AS n FROM cells "
    "WHERE issue IS NOT NULL GROUP BY table_name, column_name, issue"
)
LOAD_COUNTS_PER_FILE_SQL = (
    f"WITH {rs.registered_parsed()}, {rs.cell_issues()}, "
    "d AS (SELECT file_name, count(*) AS defaulted FROM cells WHERE issue IN ('empty', 'invalid') GROUP BY file_name) "
    "SELECT p.file_name, p.table_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS accepted, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, coalesce(any_value(d.defaulted), 0) AS defaulted "
    "FROM parsed p LEFT JOIN d ON p.file_name = d.file_name GROUP BY p.file_name, p.table_name"
)
REJECTED_LINES_SQL = (
    f"WITH {rs.registered_parsed()} SELECT file_name, line_no, table_name, reason, line FROM parsed "
    "WHERE reason IS NOT NULL"
)
REGISTRY_COLUMNS_SQL = (
    "SELECT table_name, CAST(i AS INTEGER) AS position, k[i] AS column_name, "
    "json_extract_string(columns, '$.\"' || k[i] || '\"') AS declared_type, "
    f"json_extract_string(columns, '$.\"' || k[i] || '\"') IN {rs.KNOWN} AS known "
    "FROM (SELECT table_name, columns, json_keys(columns) AS k FROM table_registry), range(1, len(k) + 1) AS r(i)"
)
MISNAMED_HEADERS_SQL = (
    "WITH reg AS (SELECT table_name, array_to_string(json_keys(columns), ',') AS expected FROM table_registry), "
    f"files AS (SELECT file_name, any_value({rs.ROUTE}) AS table_name, "
    "max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\\r$', '') END) AS h FROM landing_lines GROUP BY file_name), "
    "hdr AS (SELECT file_name, table_name, CASE WHEN starts_with(h, chr(65279)) THEN substr(h, 2) ELSE h END AS header "
    "FROM files) SELECT h.file_name, h.table_name, h.header, r.expected FROM hdr h JOIN reg r USING (table_name) "
    "WHERE h.header IS NULL OR h.header <> r.expected"
)
REDELIVERED_FILES_SQL = (
    "SELECT file_name, count(DISTINCT arrived_at) AS deliveries, min(arrived_at) AS first_arrival, "
    "max(arrived_at) AS last_arrival, count(DISTINCT byte_size) AS sizes FROM file_arrivals "
    "GROUP BY file_name HAVING count(DISTINCT arrived_at) >= 2"
)
UNMATCHED_ARRIVALS_AND_LANDINGS_SQL = (
    "WITH a AS (SELECT file_name, min(arrived_at) AS first_arrival FROM file_arrivals GROUP BY file_name), "
    "l AS (SELECT DISTINCT file_name FROM landing_lines) "
    "SELECT a.file_name, 'not_landed' AS side, a.first_arrival FROM a WHERE a.file_name NOT IN (SELECT file_name FROM l) "
    "UNION ALL SELECT l.file_name, 'not_announced', CAST(NULL AS TIMESTAMPTZ) FROM l "
    "WHERE l.file_name NOT IN (SELECT file_name FROM a)"
)
UNREGISTERED_FILES_SQL = (
    f"SELECT DISTINCT file_name, {rs.ROUTE} AS table_name FROM landing_lines "
    f"WHERE {rs.ROUTE} NOT IN (SELECT table_name FROM table_registry)"
)
REPEATED_LINES_PER_FILE_SQL = (
    f"SELECT file_name, any_value({rs.ROUTE}) AS table_name, count(*) AS stored_rows, "
    "count(DISTINCT line_no) AS distinct_lines, count(*) - count(DISTINCT line_no) AS repeated_rows "
    "FROM landing_lines GROUP BY file_name"
)
LATE_FIRST_ARRIVALS_SQL = (
    "WITH f AS (SELECT file_name, min(arrived_at) AS first_arrival FROM file_arrivals "
    "WHERE regexp_matches(file_name, '_([0-9]{4})_([0-9]{2})_') GROUP BY file_name), "
    "d AS (SELECT *, make_date(CAST(regexp_extract(file_name, '_([0-9]{4})_([0-9]{2})_', 1) AS INTEGER), "
    "CAST(regexp_extract(file_name, '_([0-9]{4})_([0-9]{2})_', 2) AS INTEGER), 1) AS named_month FROM f) "
    "SELECT file_name, named_month, first_arrival, CAST((year(timezone('UTC', first_arrival)) * 12 "
    "+ month(timezone('UTC', first_arrival))) - (year(named_month) * 12 + month(named_month)) AS INTEGER) AS months_late "
    "FROM d WHERE (year(timezone('UTC', first_arrival)) * 12 + month(timezone('UTC', first_arrival))) "
    "- (year(named_month) * 12 + month(named_month)) >= 2"
)
