"""Date-times in formats that are data: each row may bring its own, such as ``%d/%m/%Y %H:%M``.

A format is turned into a regular expression by Spark itself, so formats need
not be known while the plan is built.  ``%Y`` has four digits, ``%m``, ``%d``,
``%H``, ``%M`` and ``%S`` one or two, ``%Z`` is a name of UTC; all else stands
for itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.coerce import UTC_NAMES

# The fields of a date-time and the values of those that a format leaves out.
FIELDS = {"%Y": 1900, "%m": 1, "%d": 1, "%H": 0, "%M": 0, "%S": 0}


def _parts(time_format: Column) -> Column:
    return F.regexp_extract_all(time_format, F.lit("(?s)%[YmdHMSZ]|."), 0)


def format_pattern(time_format: Column) -> Column:
    """The regular expression of a format, with one group for each field in order."""

    def pattern(part: Column) -> Column:
        return (
            F.when(part == "%Y", F.lit("([0-9]{4})"))
            .when(part.isin(*FIELDS), F.lit("([0-9]{1,2})"))
            .when(part == "%Z", F.lit(f"(?:{'|'.join(UTC_NAMES)})"))
            .otherwise(F.concat(F.lit(r"\x{"), F.hex(F.ascii(part)), F.lit("}")))
        )

    return F.concat(F.lit("^"), F.array_join(F.transform(_parts(time_format), pattern), ""), F.lit(r"\z"))


def format_fields(time_format: Column) -> Column:
    """The fields that a format names, in order."""
    return F.filter(_parts(time_format), lambda part: part.isin(*FIELDS))


def _values(raw: Column, pattern: Column, fields: Column) -> list[Column]:
    def value(field: str, missing: int) -> Column:
        group = F.array_position(fields, field).cast("int")
        return F.when(group > 0, F.call_function("regexp_extract", raw, pattern, group).try_cast("int")).otherwise(F.lit(missing))

    return [value(f, missing) for f, missing in FIELDS.items()]


def _fits(raw: Column, pattern: Column, values: list[Column]) -> Column:
    return F.rlike(raw, pattern) & (values[3] <= 23) & (values[4] <= 59) & (values[5] <= 59)


def parse_timestamp_by(raw: Column, pattern: Column, fields: Column) -> Column:
    """``raw`` read as a UTC instant by a compiled format; NULL where it does not fit or is no real date."""
    values = _values(raw, pattern, fields)
    return F.when(_fits(raw, pattern, values), F.try_make_timestamp(*values, F.lit("UTC")))


def parse_datetime_by(raw: Column, pattern: Column, fields: Column) -> Column:
    """The same as a wall-clock date-time without zone."""
    values = _values(raw, pattern, fields)
    return F.when(_fits(raw, pattern, values), F.try_make_timestamp_ntz(*values))
