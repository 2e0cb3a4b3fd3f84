"""Typed conversion of text fields, one Column builder per declared type.

A bad value never drops its row and never fails the job: the cell takes its
type's default instead.  Every conversion is a guard regex followed by a
built-in ``try_`` cast or constructor, so the rules are exact (Spark's own
casts accept forms such as ``1d`` or ``1.5`` for integers that a plain
base-10 reader must refuse) and nothing leaves the JVM.

``parse_*`` functions return NULL for an invalid value; ``to_*`` functions
return the declared type's default instead.  The dispatch from a declared type
name to a builder happens once per column while the plan is built, not per row.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared type names the loader understands, and the Spark type each becomes.
SPARK_TYPES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "NUMERIC": T.DecimalType(38, 9),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "DATETIME": T.TimestampNTZType(),
}
KNOWN_TYPES = tuple(SPARK_TYPES)
# Types whose empty or invalid values are replaced by a default (STRING never is).
DEFAULTED_TYPES = ("INTEGER", "FLOAT", "NUMERIC", "DATE", "TIMESTAMP", "DATETIME")

# Text written in place of an empty field of each type by ``fill_default_text``.
DEFAULT_TEXT = {
    "INTEGER": "0",
    "FLOAT": "0.0",
    "NUMERIC": "0",
    "TIMESTAMP": "1970-01-01 00:00:00",
    "DATETIME": "1970-01-01 00:00:00",
    "DATE": "1970-01-01",
}

REPLACEMENT_CHAR = "\ufffd"

_INTEGER = r"^[+-]?[0-9]+\z"
_FLOAT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_INFINITY = r"^[+-]?inf(?:inity)?\z"
_NAN = r"^[+-]?nan\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR = r"^[0-9]{4}\z"
# Zone names accepted after a date and time; each means UTC.
UTC_NAMES = ("UTC", "GMT")


@lru_cache(maxsize=None)
def _date_time(zones: tuple[str, ...]) -> str:
    """'Y-M-D h:m:s' with an optional literal zone from ``zones``, or 'Y-M-D'."""
    zone = f"(?: (?:{'|'.join(re.escape(z) for z in zones)}))?" if zones else ""
    return rf"^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}(?: [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}{zone})?\z"


def clean_text(value: Column) -> Column:
    """Remove every U+FFFD, the mark left by a byte that could not be decoded."""
    return F.replace(value, F.lit(REPLACEMENT_CHAR), F.lit(""))


def decode_text(raw: Column, charset: str = "UTF-8") -> Column:
    """Text from bytes in ``charset``, dropping bytes that cannot be decoded.

    UTF-8 is made valid (invalid bytes become U+FFFD) and the marks removed;
    single-byte charsets decode every byte.
    """
    if charset.replace("-", "").upper() == "UTF8":
        return clean_text(F.make_valid_utf8(raw.cast("string")))
    return clean_text(F.decode(raw, charset))


def parse_integer(raw: Column) -> Column:
    """Signed base-10 integer within 64 bits, surrounding spaces allowed; else NULL."""
    text = F.trim(raw)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_float(raw: Column) -> Column:
    """Decimal or exponent form, or inf/infinity/nan in any case; else NULL."""
    text = F.trim(raw)
    low = F.lower(text)
    return (
        F.when(text.rlike(_FLOAT), text.try_cast("double"))
        .when(low.rlike(_INFINITY) & low.startswith("-"), F.lit(float("-inf")))
        .when(low.rlike(_INFINITY), F.lit(float("inf")))
        .when(low.rlike(_NAN), F.lit(float("nan")))
    )


def parse_numeric(raw: Column, precision: int = 38, scale: int = 9) -> Column:
    """Plain decimal text that fits DECIMAL(precision, scale) without losing digits; else NULL."""
    text = F.trim(raw)
    int_digits = F.length(F.regexp_extract(text, r"^[+-]?0*([0-9]*)", 1))
    frac_digits = F.length(F.regexp_extract(text, r"\.([0-9]*?)0*\z", 1))
    fits = text.rlike(_DECIMAL) & (int_digits <= precision - scale) & (frac_digits <= scale)
    return F.when(fits, text.try_cast(T.DecimalType(precision, scale)))


def parse_iso_date(raw: Column) -> Column:
    """A real calendar date written exactly as YYYY-MM-DD; else NULL."""
    return F.when(raw.rlike(_ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))


def year_to_date(raw: Column) -> Column:
    """1 January of a year written as exactly four digits; else NULL."""
    return F.when(raw.rlike(_YEAR), F.make_date(raw.try_cast("int"), F.lit(1), F.lit(1)))


def _date_time_parts(raw: Column, zones: tuple[str, ...] = UTC_NAMES) -> tuple[Column, list[Column]]:
    """Whether ``raw`` has one of the three accepted layouts, and its six fields.

    One full match decides the layout; one split on '-', ' ' and ':' then
    yields the fields (hour, minute and second are 0 for a bare date).
    """
    ok = raw.rlike(_date_time(tuple(zones)))
    pieces = F.split(raw, "[- :]", -1)
    parts = [F.get(pieces, i).try_cast("int") for i in range(3)]
    parts += [F.coalesce(F.get(pieces, i).try_cast("int"), F.lit(0)) for i in range(3, 6)]
    in_range = (parts[3] <= 23) & (parts[4] <= 59) & (parts[5] <= 59)
    return ok & in_range, parts


def parse_timestamp(raw: Column, zones: tuple[str, ...] = UTC_NAMES) -> Column:
    """First match of 'Y-M-D h:m:s UTC', 'Y-M-D h:m:s', 'Y-M-D', read as a UTC instant; else NULL.

    ``zones`` lists the zone names accepted after the time, all meaning UTC.
    """
    ok, p = _date_time_parts(raw, zones)
    return F.when(ok, F.try_make_timestamp(p[0], p[1], p[2], p[3], p[4], p[5], F.lit("UTC")))


def parse_timestamp_as(raw: Column, layout: str) -> Column:
    """Text in a Spark date-time pattern without a zone, read as a UTC instant; else NULL."""
    return F.try_to_timestamp(F.concat(raw, F.lit(" UTC")), F.lit(f"{layout} VV"))


def parse_datetime(raw: Column, zones: tuple[str, ...] = UTC_NAMES) -> Column:
    """The same three layouts read as a wall-clock date-time without zone; else NULL."""
    ok, p = _date_time_parts(raw, zones)
    return F.when(ok, F.try_make_timestamp_ntz(p[0], p[1], p[2], p[3], p[4], p[5]))


_PARSERS = {
    "INTEGER": parse_integer,
    "FLOAT": parse_float,
    "NUMERIC": parse_numeric,
    "DATE": parse_iso_date,
    "TIMESTAMP": parse_timestamp,
    "DATETIME": parse_datetime,
}


def default_value(type_name: str) -> Column:
    """The value an empty or invalid cell of a declared type takes."""
    defaults = {
        "INTEGER": F.lit(0).cast("bigint"),
        "FLOAT": F.lit(0.0),
        "NUMERIC": F.lit(0).cast(T.DecimalType(38, 9)),
        "DATE": F.lit("1970-01-01").cast("date"),
        "TIMESTAMP": F.timestamp_seconds(F.lit(0)),
        "DATETIME": F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
    }
    return defaults.get(type_name, F.lit(""))


def to_integer(raw: Column) -> Column:
    return F.coalesce(parse_integer(raw), default_value("INTEGER"))


def to_float(raw: Column) -> Column:
    return F.coalesce(parse_float(raw), default_value("FLOAT"))


def to_numeric(raw: Column) -> Column:
    return F.coalesce(parse_numeric(raw), default_value("NUMERIC"))


def to_date(raw: Column) -> Column:
    return F.coalesce(parse_iso_date(raw), default_value("DATE"))


def to_timestamp_multi(raw: Column) -> Column:
    return F.coalesce(parse_timestamp(raw), default_value("TIMESTAMP"))


def to_datetime(raw: Column) -> Column:
    return F.coalesce(parse_datetime(raw), default_value("DATETIME"))


def convert(raw: Column, type_name: str, on_unknown: str = "blank", timestamp_layout: str | None = None) -> Column:
    """Convert a text cell to its declared type; empty or invalid gives the default.

    STRING keeps the text with decode marks removed.  A type the loader does not
    know becomes '' with ``on_unknown='blank'``, or fails planning with 'error'.
    ``timestamp_layout`` is a pattern that TIMESTAMP cells are tried with first.
    """
    if type_name == "STRING":
        return clean_text(raw)
    parser = _PARSERS.get(type_name)
    if parser is None:
        if on_unknown == "error":
            raise ValueError(f"unknown declared type {type_name!r}")
        return F.lit("")
    if type_name == "TIMESTAMP" and timestamp_layout:
        return F.coalesce(parse_timestamp_as(raw, timestamp_layout), parser(raw), default_value(type_name))
    return F.coalesce(parser(raw), default_value(type_name))


def is_defaulted(raw: Column, type_name: Column) -> Column:
    """Whether a cell of a defaulting type is empty or fails its conversion (data-driven type)."""
    branches = None
    for name in DEFAULTED_TYPES:
        test = (raw == "") | _PARSERS[name](raw).isNull()
        branches = F.when(type_name == name, test) if branches is None else branches.when(type_name == name, test)
    return branches.otherwise(F.lit(False))


def cell_issue(raw: Column, type_name: Column) -> Column:
    """Reason a cell is defaulted: 'empty', 'invalid', 'unknown_type', or NULL when it loads as is."""
    known = type_name.isin(*KNOWN_TYPES)
    return (
        F.when(~known, F.lit("unknown_type"))
        .when(~type_name.isin(*DEFAULTED_TYPES), F.lit(None).cast("string"))
        .when(raw == "", F.lit("empty"))
        .when(is_defaulted(raw, type_name), F.lit("invalid"))
    )


def fill_default_text(raw: Column, type_name: str) -> Column:
    """Replace an empty field ('' only; spaces are not empty) by its type's default text."""
    return F.when(raw == "", F.lit(DEFAULT_TEXT.get(type_name, ""))).otherwise(raw)
