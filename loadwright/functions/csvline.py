"""Column functions that split delimited text lines.

Landed files arrive as one row per physical line.  These builders turn a line
column into fields without leaving the JVM: every function returns a Column made
of built-in expressions, so the work stays inside whole-stage code generation
and scales with the number of executors.

Four splitting modes exist, because loaders disagree on quotes:

* ``split_stripped`` deletes every double quote, then splits on every comma.
* ``split_plain`` splits on every comma and keeps quotes in the values.
* ``split_exact`` is ``split_plain`` that refuses any other field count.
* ``csv_fields`` is quote-aware: a field that starts with a double quote runs
  to its closing quote, a doubled quote inside stands for one quote, and text
  after the closing quote is kept as written.  Lines that are empty, hold an
  unclosed quote or have the wrong field count are rejected with a reason.

The quote-aware grammar is expressed as Java regular expressions with
possessive quantifiers in the "unrolled loop" form, which never backtracks and
keeps the regex engine's stack flat even on lines many kilobytes long.  Lines
without any double quote, the common case, never reach a regex: they are
always well-formed and are split with a plain comma split.  Accepting a line
of a known width is one full-line match against a width-specific regex.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field: opening quote, runs of non-quotes separated by doubled quotes,
# closing quote.  Possessive, so a doubled quote is never read as a closing one.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_QUOTED_PARTS = rf'^"([^"]*+(?:""[^"]*+)*+)"([\s\S]*)\z'


def _esc(sep: str) -> str:
    """A one-character separator escaped for use inside and outside regex classes."""
    if len(sep) != 1 or sep == '"':
        raise ValueError("the separator must be one character other than a double quote")
    return "\\" + sep if sep in "\\^$.|?*+()[]{}-&" else sep


@lru_cache(maxsize=None)
def _field(sep: str) -> str:
    """One field of a well-formed line: quoted (text after the closing quote may not
    start with another quote), unquoted (no leading quote, no separator) or empty."""
    d = _esc(sep)
    return rf'(?:{_QUOTED}(?:[^{d}"][^{d}]*+)?|[^{d}"][^{d}]*+|)'


@lru_cache(maxsize=None)
def well_formed(sep: str = ",") -> str:
    """A whole line that can be tokenized; a line fails only when a quote never closes."""
    return rf"^{_field(sep)}(?:{_esc(sep)}{_field(sep)})*+\z"


@lru_cache(maxsize=None)
def _token(sep: str) -> str:
    """One token, matched after a leading separator has been prepended to the line."""
    d = _esc(sep)
    return rf"{d}({_QUOTED}[^{d}]*+|[^{d}]*+)"


WELL_FORMED = well_formed(",")

# Reasons a data line is rejected, in the order they are tested.
EMPTY_LINE = "empty_line"
UNCLOSED_QUOTE = "unclosed_quote"
WRONG_WIDTH = "wrong_width"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF endings)."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_quote(text: Column) -> Column:
    return F.instr(text, '"') > 0


def _split(text: Column, sep: str) -> Column:
    return F.split(text, _esc(sep), -1)


def csv_tokens(text: Column, sep: str = ",") -> Column:
    """Raw tokens of a line, quotes still in place; meaningful for well-formed lines."""
    quoted = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(_token(sep)), 1)
    return F.when(has_quote(text), quoted).otherwise(_split(text, sep))


@lru_cache(maxsize=None)
def exact_width(width: int, sep: str = ",") -> str:
    """Regex matching a well-formed line of exactly ``width`` quote-aware fields."""
    return rf"^{_field(sep)}(?:{_esc(sep)}{_field(sep)}){{{width - 1}}}\z"


def accepts(text: Column, width: int, sep: str = ",") -> Column:
    """Whether a line (trailing CR dropped) is accepted with exactly ``width`` fields.

    Cheaper than ``reject_reason(..) IS NULL``: a single full-line match, so a
    filter on it stays cheap when Catalyst pushes it below the projection that
    splits the accepted lines.
    """
    return (text != "") & text.rlike(exact_width(width, sep))


def unquote(token: Column) -> Column:
    """Value of one token: a quoted token loses its quotes and doubled quotes become one."""
    body = F.replace(F.regexp_extract(token, _QUOTED_PARTS, 1), F.lit('""'), F.lit('"'))
    trail = F.regexp_extract(token, _QUOTED_PARTS, 2)
    return F.when(token.startswith('"'), F.concat(body, trail)).otherwise(token)


def reject_reason(text: Column, tokens: Column, width: Column | int, sep: str = ",") -> Column:
    """Why a line (trailing CR already dropped) is rejected, or NULL when it is accepted."""
    width = width if isinstance(width, Column) else F.lit(width)
    formed = ~has_quote(text) | text.rlike(well_formed(sep))
    return (
        F.when(text == "", F.lit(EMPTY_LINE))
        .when(~formed, F.lit(UNCLOSED_QUOTE))
        .when(width.isNull() | (F.size(tokens) != width), F.lit(WRONG_WIDTH))
    )


def csv_field(tokens: Column, index: int) -> Column:
    """Unquoted value of the field at 0-based ``index``, NULL past the end."""
    return unquote(F.get(tokens, index))


def split_stripped(line: Column, sep: str = ",") -> Column:
    """Fields of a line after deleting every double quote and a trailing CR."""
    return _split(strip_cr(F.replace(line, F.lit('"'), F.lit(""))), sep)


def split_plain(line: Column, sep: str = ",") -> Column:
    """Fields of a line split on every separator, quotes kept; a trailing CR is dropped."""
    return _split(strip_cr(line), sep)


def first_field(line: Column, sep: str = ",") -> Column:
    """Text before the first separator (the whole line when there is none), trailing CR dropped."""
    return F.substring_index(strip_cr(line), sep, 1)


def csv_quote(value: Column, sep: str = ",") -> Column:
    """Minimal CSV quoting of one value; NULL and '' both become an empty field."""
    needs_quotes = value.rlike(f'[{_esc(sep)}"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(value, F.lit("")))


def csv_line(*values: Column, sep: str = ",") -> Column:
    """One CSV line from several values, each quoted only where it must be."""
    return F.concat_ws(sep, *[csv_quote(v, sep) for v in values])
