"""Building blocks of the expected-result SQL that states what each job returns.

The expected-result queries are written for DuckDB over the same tables registered
as views under their names.  They restate the rules independently of the Spark
code (RE2 regular expressions, list functions, plain aggregates), and the test
suite compares each job's output with its expected-result query.
"""

from __future__ import annotations

# Target table of a file: drop the last extension, keep the text before the first '_'.
ROUTE = r"split_part(regexp_replace(file_name, '\.[^.]*$', ''), '_', 1)"
# One quote-aware field of a well-formed line (RE2 has no possessive quantifiers,
# so text after a closing quote may not start with another quote).
_FIELD = r'(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)'
WELL_FORMED = rf"{_FIELD}(?:,{_FIELD})*"
TOKEN = r',("(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,]*)'


def unquote(token: str) -> str:
    """SQL value of a raw CSV token: quotes removed, doubled quotes made single."""
    return (
        f"""CASE WHEN starts_with({token}, '"') """
        f"""THEN replace(regexp_extract({token}, '^"((?:[^"]|"")*)"', 1), '""', '"') """
        f"""|| regexp_extract({token}, '^"(?:[^"]|"")*"(.*)$', 1) ELSE {token} END"""
    )


def field(i: int) -> str:
    """SQL value of the 1-based field ``i`` of a tokenized line (column ``t``)."""
    return unquote(f"t[{i}]")


def distinct_lines(where: str = "TRUE") -> str:
    """CTE ``lines``: distinct landed rows with their routed ``table_name``."""
    return (
        f"lines AS (SELECT DISTINCT file_name, line_no, line, {ROUTE} AS table_name "
        f"FROM landing_lines WHERE {where})"
    )


def parsed_lines(tables: list[str], width: str) -> str:
    """CTEs ``lines``, ``parsed``: data lines of ``tables`` with ``text``, tokens ``t`` and ``reason``.

    ``width`` is an SQL expression of the expected field count.
    """
    names = ", ".join(f"'{t}'" for t in tables)
    return (
        distinct_lines()
        + ", parsed AS (SELECT *, CASE WHEN text = '' THEN 'empty_line' "
        + f"WHEN NOT regexp_full_match(text, '{WELL_FORMED}') THEN 'unclosed_quote' "
        + f"WHEN len(t) <> {width} THEN 'wrong_width' END AS reason "
        + f"FROM (SELECT *, regexp_extract_all(',' || text, '{TOKEN}', 1) AS t "
        + "FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM lines "
        + f"WHERE line_no <> 1 AND table_name IN ({names}))))"
    )


def accepted(table: str, names: list[str]) -> str:
    """CTEs ending in ``acc``: accepted lines of ``table`` with one column per field name."""
    cols = ", ".join(f'{field(i + 1)} AS "{n}"' for i, n in enumerate(names))
    return (
        parsed_lines([table], str(len(names)))
        + f", acc AS (SELECT file_name, line_no, {cols} FROM parsed WHERE reason IS NULL)"
    )


def plain_fields(table: str, strip_quotes: bool) -> str:
    """CTE ``split``: data lines of ``table`` split on every comma, as list ``p``."""
    text = "replace(line, '\"', '')" if strip_quotes else "line"
    return (
        distinct_lines()
        + f", split AS (SELECT file_name, line_no, string_split(regexp_replace({text}, '\\r$', ''), ',') AS p "
        + f"FROM lines WHERE line_no <> 1 AND table_name = '{table}')"
    )


# Conversions of a text expression x, as SQL templates with {x}.
INTEGER = (
    "CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
    "THEN coalesce(TRY_CAST(trim({x}, ' ') AS BIGINT), 0) ELSE 0 END"
)
FLOAT = (
    "CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?') "
    "THEN coalesce(TRY_CAST(trim({x}, ' ') AS DOUBLE), 0.0) "
    "WHEN regexp_full_match(lower(trim({x}, ' ')), '-inf(?:inity)?') THEN '-inf'::DOUBLE "
    "WHEN regexp_full_match(lower(trim({x}, ' ')), '[+]?inf(?:inity)?') THEN 'inf'::DOUBLE "
    "WHEN regexp_full_match(lower(trim({x}, ' ')), '[+-]?nan') THEN 'nan'::DOUBLE ELSE 0.0 END"
)
_DT = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?: (?:UTC|GMT))?"
_D = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
_DECIMAL = "[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)"
_FLOAT = _DECIMAL + "(?:[eE][+-]?[0-9]+)?"


def _date_time(x: str) -> str:
    def part(i: int) -> str:
        full = f"regexp_extract({x}, '^{_DT}$', {i})"
        day = f"regexp_extract({x}, '^{_D}$', {i})"
        if i <= 3:
            return f"(CASE WHEN {full} <> '' THEN {full} ELSE {day} END)::INTEGER"
        return f"(CASE WHEN {full} <> '' THEN {full} ELSE '0' END)::INTEGER"

    ok = f"(regexp_full_match({x}, '{_DT}') OR regexp_full_match({x}, '{_D}'))"
    text = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {', '.join(part(i) for i in range(1, 7))})"
    in_range = f"{part(4)} <= 23 AND {part(5)} <= 59 AND {part(6)} <= 59"
    return f"CASE WHEN {ok} AND {in_range} THEN TRY_CAST({text} AS TIMESTAMP) END"


def timestamp(x: str) -> str:
    """UTC wall-clock TIMESTAMP of the three accepted layouts; the epoch otherwise."""
    return f"coalesce({_date_time(x)}, TIMESTAMP '1970-01-01 00:00:00')"


def integer(x: str) -> str:
    return INTEGER.format(x=x)


def double(x: str) -> str:
    return FLOAT.format(x=x)


def _numeric_fits(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"regexp_full_match({t}, '{_DECIMAL}') "
        f"AND length(regexp_extract({t}, '^[+-]?0*([0-9]*)', 1)) <= 29 "
        f"AND length(regexp_extract({t}, '\\.([0-9]*?)0*$', 1)) <= 9"
    )


def numeric(x: str) -> str:
    t = f"trim({x}, ' ')"
    return f"CASE WHEN {_numeric_fits(x)} THEN coalesce(TRY_CAST({t} AS DECIMAL(38,9)), 0) ELSE 0::DECIMAL(38,9) END"


def iso_date(x: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({x} AS DATE) END, DATE '1970-01-01')"
    )


def year_date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}') THEN make_date({x}::INTEGER, 1, 1) END"


def clean(x: str) -> str:
    return f"replace({x}, chr(65533), '')"


def defaulted(x: str, type_name: str) -> str:
    """SQL test: the cell is empty or invalid for a defaulting type (FALSE for others)."""
    tests = {
        "INTEGER": f"NOT regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') OR TRY_CAST(trim({x}, ' ') AS BIGINT) IS NULL",
        "FLOAT": f"NOT (regexp_full_match(trim({x}, ' '), '{_FLOAT}') "
                 f"OR regexp_full_match(lower(trim({x}, ' ')), '[+-]?(?:inf(?:inity)?|nan)'))",
        "NUMERIC": f"NOT ({_numeric_fits(x)})",
        "DATE": f"NOT regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST({x} AS DATE) IS NULL",
        "TIMESTAMP": f"({_date_time(x)}) IS NULL",
        "DATETIME": f"({_date_time(x)}) IS NULL",
    }
    if type_name not in tests:
        return "FALSE"
    return f"({x} = '' OR {tests[type_name]})"


KNOWN = "('STRING', 'INTEGER', 'FLOAT', 'NUMERIC', 'DATE', 'TIMESTAMP', 'DATETIME')"


def registered_parsed(keep_unregistered: bool = False) -> str:
    """CTEs ``reg``, ``lines``, ``parsed``: data lines classified against the registry.

    ``parsed`` carries the registry's ordered column names ``k`` and ``columns``.
    """
    join = "LEFT JOIN" if keep_unregistered else "JOIN"
    unregistered = "WHEN k IS NULL THEN 'unregistered_table' " if keep_unregistered else ""
    return (
        "reg AS (SELECT table_name, columns, json_keys(columns) AS k FROM table_registry), "
        + distinct_lines()
        + ", parsed AS (SELECT *, CASE "
        + unregistered
        + "WHEN text = '' THEN 'empty_line' "
        + f"WHEN NOT regexp_full_match(text, '{WELL_FORMED}') THEN 'unclosed_quote' "
        + "WHEN len(t) <> len(k) THEN 'wrong_width' END AS reason "
        + f"FROM (SELECT *, regexp_extract_all(',' || text, '{TOKEN}', 1) AS t "
        + "FROM (SELECT l.*, r.columns, r.k, regexp_replace(l.line, '\\r$', '') AS text "
        + f"FROM lines l {join} reg r ON l.table_name = r.table_name WHERE l.line_no <> 1)))"
    )


def cell_issues() -> str:
    """CTE ``cells``: one row per field of an accepted line, with its column, type and issue."""
    by_type = " ".join(
        f"WHEN '{t}' THEN {defaulted('value', t)}" for t in ("INTEGER", "FLOAT", "NUMERIC", "DATE", "TIMESTAMP", "DATETIME")
    )
    return (
        "cells0 AS (SELECT p.table_name, p.file_name, p.line_no, p.k[i] AS column_name, "
        f"json_extract_string(p.columns, '$.\"' || p.k[i] || '\"') AS declared_type, {unquote('p.t[i]')} AS value "
        "FROM parsed p, range(1, len(p.k) + 1) AS r(i) WHERE p.reason IS NULL), "
        "cells AS (SELECT *, CASE "
        f"WHEN declared_type NOT IN {KNOWN} THEN 'unknown_type' "
        "WHEN declared_type = 'STRING' THEN NULL "
        "WHEN value = '' THEN 'empty' "
        f"WHEN CASE declared_type {by_type} ELSE FALSE END THEN 'invalid' END AS issue FROM cells0)"
    )
