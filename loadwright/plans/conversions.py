"""Typing jobs: convert text fields of accepted lines to their declared types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import coerce
from loadwright.plans import expected_sql as rs
from loadwright.plans.layouts import LAYOUTS, kind_records
from loadwright.sources import landing
from loadwright.sources.registry import declared_columns


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """One load time per run, a UTC instant in whole seconds (now, unless given)."""
    at = at or dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc).replace(microsecond=0)


def stamp(df: DataFrame, at: dt.datetime | None = None, name: str = "_RAWTIMESTAMP") -> DataFrame:
    """Add the load time column: the same whole-second UTC instant in every row."""
    return df.withColumn(name, F.lit(load_time(at)).cast("timestamp"))


def _signup_columns(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    registry = landing.read_table(spark, folder, "table_registry")
    return declared_columns(registry, "signups")["signups"]


def _one_field(spark: SparkSession, folder: str, kind: str, field: str, convert) -> DataFrame:
    recs = kind_records(spark, folder, kind)
    return recs.select(*landing.LINE_KEY, F.col(field).alias("raw"), convert(F.col(field)).alias("value"))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of accepted signup lines converted to its registry type, defaults for bad values."""
    columns = _signup_columns(spark, folder)
    recs = landing.records(spark, folder, "signups", [n for n, _ in columns])
    typed: list[Column] = [coerce.convert(F.col(n), t).alias(n) for n, t in columns]
    return recs.select(*landing.LINE_KEY, *typed)


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Empty fields of accepted signup lines replaced by their type's default text."""
    columns = _signup_columns(spark, folder)
    recs = landing.records(spark, folder, "signups", [n for n, _ in columns])
    return recs.select(*landing.LINE_KEY, *[coerce.fill_default_text(F.col(n), t).alias(n) for n, t in columns])


def to_integer(spark: SparkSession, folder: str) -> DataFrame:
    """user_ref of accepted signup lines as a 64-bit integer, 0 unless a plain base-10 integer."""
    return _one_field(spark, folder, "signups", "user_ref", coerce.to_integer)


def to_float(spark: SparkSession, folder: str) -> DataFrame:
    """score of accepted signup lines as a double, 0.0 unless decimal, exponent, inf or nan."""
    return _one_field(spark, folder, "signups", "score", coerce.to_float)


def to_timestamp_multi(spark: SparkSession, folder: str) -> DataFrame:
    """signup_ts parsed by three layouts in order, read as UTC; the epoch when none matches."""
    return _one_field(spark, folder, "signups", "signup_ts", coerce.to_timestamp_multi)


def to_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """last_seen parsed by the same layouts as a zone-less date-time; 1970-01-01 when none matches."""
    return _one_field(spark, folder, "signups", "last_seen", coerce.to_datetime)


def year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """The year field of accepted birth lines as 1 January of that year, NULL unless four digits."""
    return _one_field(spark, folder, "births", "year", coerce.year_to_date)


def add_load_timestamp(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """person_jobs rows stamped with one whole-second load time."""
    return stamp(landing.read_table(spark, folder, "person_jobs"), at)


# --- Expected results as DuckDB SQL, one constant per job above ---------------

_SIGNUPS = rs.accepted("signups", list(LAYOUTS["signups"]))

SIGNUPS_TYPED_SQL = (
    f"WITH {_SIGNUPS} SELECT file_name, line_no, {rs.integer('user_ref')} AS user_ref, "
    f"{rs.clean('name')} AS name, {rs.clean('email')} AS email, {rs.double('score')} AS score, "
    f"{rs.timestamp('signup_ts')} AS signup_ts, {rs.timestamp('last_seen')} AS last_seen, "
    f"{rs.numeric('balance')} AS balance, {rs.iso_date('birth_date')} AS birth_date, '' AS opted_in FROM acc"
)
SIGNUPS_DEFAULT_TEXT_SQL = (
    f"WITH {_SIGNUPS} SELECT file_name, line_no, "
    "CASE WHEN user_ref = '' THEN '0' ELSE user_ref END AS user_ref, name, email, "
    "CASE WHEN score = '' THEN '0.0' ELSE score END AS score, "
    "CASE WHEN signup_ts = '' THEN '1970-01-01 00:00:00' ELSE signup_ts END AS signup_ts, "
    "CASE WHEN last_seen = '' THEN '1970-01-01 00:00:00' ELSE last_seen END AS last_seen, "
    "CASE WHEN balance = '' THEN '0' ELSE balance END AS balance, "
    "CASE WHEN birth_date = '' THEN '1970-01-01' ELSE birth_date END AS birth_date, opted_in FROM acc"
)
USER_REF_INTEGERS_SQL = f"WITH {_SIGNUPS} SELECT file_name, line_no, user_ref AS raw, {rs.integer('user_ref')} AS value FROM acc"
SCORE_DOUBLES_SQL = f"WITH {_SIGNUPS} SELECT file_name, line_no, score AS raw, {rs.double('score')} AS value FROM acc"
SIGNUP_TIMESTAMPS_SQL = (
    f"WITH {_SIGNUPS} SELECT file_name, line_no, signup_ts AS raw, {rs.timestamp('signup_ts')} AS value FROM acc"
)
LAST_SEEN_DATETIMES_SQL = (
    f"WITH {_SIGNUPS} SELECT file_name, line_no, last_seen AS raw, {rs.timestamp('last_seen')} AS value FROM acc"
)
BIRTH_YEAR_DATES_SQL = (
    f"WITH {rs.accepted('births', list(LAYOUTS['births']))} "
    f"SELECT file_name, line_no, year AS raw, {rs.year_date('year')} AS value FROM acc"
)
