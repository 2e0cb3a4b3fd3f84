"""Text from bytes whose encoding is held in a column beside them.

Spark's own decoder refuses malformed input and does not know windows-1252, so
each encoding is first brought to a form that always decodes.  All of it is
built-in expressions; no file leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.coerce import clean_text

# The characters of windows-1252 for the bytes 0x80 to 0x9F; the missing five bytes stand for none.
WINDOWS_1252 = {
    0x80: "€", 0x82: "‚", 0x83: "ƒ", 0x84: "„", 0x85: "…", 0x86: "†", 0x87: "‡", 0x88: "ˆ", 0x89: "‰",
    0x8A: "Š", 0x8B: "‹", 0x8C: "Œ", 0x8E: "Ž", 0x91: "‘", 0x92: "’", 0x93: "“", 0x94: "”", 0x95: "•",
    0x96: "–", 0x97: "—", 0x98: "˜", 0x99: "™", 0x9A: "š", 0x9B: "›", 0x9C: "œ", 0x9E: "ž", 0x9F: "Ÿ",
}

# Other names by which files announce these encodings.
ALIASES = {
    "UTF-8": ("UTF-8", "UTF8"),
    "ISO-8859-1": ("ISO-8859-1", "LATIN-1", "LATIN1"),
    "WINDOWS-1252": ("WINDOWS-1252", "CP1252"),
    "UTF-16LE": ("UTF-16LE",),
    "UTF-16BE": ("UTF-16BE",),
}


def _utf8(raw: Column) -> Column:
    return F.make_valid_utf8(raw.cast("string"))


def _latin_1(raw: Column) -> Column:
    return F.decode(raw, "ISO-8859-1")


def _windows_1252(raw: Column) -> Column:
    none = [chr(b) for b in range(0x80, 0xA0) if b not in WINDOWS_1252]
    # ``translate`` deletes the characters that have no counterpart.
    return F.translate(_latin_1(raw), "".join(map(chr, WINDOWS_1252)) + "".join(none), "".join(WINDOWS_1252.values()))


def _utf16(raw: Column, charset: str) -> Column:
    """Keeps the two-byte units that form characters: no half of a surrogate pair, no odd last byte."""
    unit = "{1}{0}" if charset == "UTF-16LE" else "{0}{1}"
    plain, high, low = (unit.format(first, r"[\x00-\xFF]") for first in (r"[^\xD8-\xDF]", r"[\xD8-\xDB]", r"[\xDC-\xDF]"))
    # One character per byte, matched from the start without gaps, so units stay aligned.
    sound = F.regexp_replace(_latin_1(raw), rf"(?s)((?:{plain})++|{high}{low})|..?", "$1")
    return F.decode(F.encode(sound, "ISO-8859-1"), charset)


def decode_bytes(raw: Column, encoding: Column) -> Column:
    """The text of ``raw`` in the ``encoding`` of its row, UTF-8 where that is null.

    Bytes that form no character are dropped, as is U+FFFD; a byte-order mark
    stays.  An encoding that is not in ``ALIASES`` fails the job.
    """
    name = F.upper(F.coalesce(encoding, F.lit("UTF-8")))
    text = (
        F.when(name.isin(*ALIASES["UTF-8"]), _utf8(raw))
        .when(name.isin(*ALIASES["ISO-8859-1"]), _latin_1(raw))
        .when(name.isin(*ALIASES["WINDOWS-1252"]), _windows_1252(raw))
        .when(name.isin(*ALIASES["UTF-16LE"]), _utf16(raw, "UTF-16LE"))
        .when(name.isin(*ALIASES["UTF-16BE"]), _utf16(raw, "UTF-16BE"))
        .otherwise(F.raise_error(F.concat(F.lit("unknown text encoding: "), encoding)))
    )
    return clean_text(text)
