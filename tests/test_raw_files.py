"""Loads from bytes: encodings, line ends and timestamp formats on hand-written files (all made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from loadwright.functions import timeformat
from loadwright.functions.charsets import decode_bytes
from loadwright.plans import raw_files

FILES = "path string, encoding string, time_format string, content binary"
PYTHON_NAMES = {"windows-1252": "cp1252", None: "utf-8"}


def folder_of(spark, scratch_dir, files, registry=None):
    spark.createDataFrame(files, FILES).write.parquet(f"{scratch_dir}/raw_files.parquet")
    registry = registry or {"signups": {"who": "STRING", "n": "INTEGER", "seen": "TIMESTAMP", "local": "DATETIME"}}
    rows = [(t, json.dumps(c), dt.datetime(2025, 1, 1)) for t, c in registry.items()]
    spark.createDataFrame(rows, "table_name string, columns string, registered_at timestamp").write.parquet(f"{scratch_dir}/table_registry.parquet")
    return scratch_dir


@pytest.mark.parametrize("encoding", ["UTF-8", None, "ISO-8859-1", "windows-1252", "UTF-16LE", "UTF-16BE"])
def test_bytes_decode_like_the_standard_codecs_without_malformed_ones(spark, encoding):
    codec = PYTHON_NAMES.get(encoding, encoding)
    texts = ["", "naïve – café €", "﻿a,b\r\n", "𝄞 clef", "x�y"]
    cases = [t.encode(codec, "ignore") for t in texts]
    cases += [bytes(range(256)), b"ab\xff\xfe\xc3", b"\x00\xd8a\x00", b"\x3d\xd8\x00", "ok𝄞".encode("utf-16-le")[:-2] + b"z\x00", b"\xed\xa0\x80e"]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(cases)], "i int, raw binary")
    got = {r.i: r.text for r in df.select("i", decode_bytes(F.col("raw"), F.lit(encoding).cast("string")).alias("text")).collect()}
    assert got == {i: c.decode(codec, "ignore").replace("�", "") for i, c in enumerate(cases)}


def test_a_long_text_of_two_byte_units_decodes(spark):
    text = "línea €\n" * 300_000
    df = spark.createDataFrame([(bytearray(text.encode("utf-16-le")),)], "raw binary")
    row = df.select(decode_bytes(F.col("raw"), F.lit("UTF-16LE")).alias("t")).select(F.length("t"), F.md5("t")).first()
    import hashlib

    assert (row[0], row[1]) == (len(text), hashlib.md5(text.encode()).hexdigest())


def test_unknown_encodings_fail(spark):
    df = spark.createDataFrame([(bytearray(b"a"),)], "raw binary")
    with pytest.raises(Exception, match="unknown text encoding"):
        df.select(decode_bytes(F.col("raw"), F.lit("EBCDIC"))).collect()


def test_lines_end_at_line_feeds_only_and_are_numbered_without_gaps(spark, scratch_dir):
    files = [
        ("n/signups_1.csv", None, None, bytearray(b"head\r\na\rb\n\nlast")),
        ("s/signups_1.csv", "UTF-16LE", None, bytearray("head\nx\n".encode("utf-16-le"))),
        ("s/signups_2.csv", None, None, bytearray(b"")),
        ("s/signups_3.csv", None, None, bytearray(b"\n")),
    ]
    got = raw_files.land_raw_files(spark, folder_of(spark, scratch_dir, files)).orderBy("path", "line_no").collect()
    assert [tuple(r) for r in got] == [
        ("n/signups_1.csv", 1, "head\r"), ("n/signups_1.csv", 2, "a\rb"), ("n/signups_1.csv", 3, ""), ("n/signups_1.csv", 4, "last"),
        ("s/signups_1.csv", 1, "head"), ("s/signups_1.csv", 2, "x"), ("s/signups_3.csv", 1, ""),
    ]


@pytest.mark.parametrize(
    ("raw", "time_format", "expected"),
    [
        ("3/4/2025 7:08", "%d/%m/%Y %H:%M", dt.datetime(2025, 4, 3, 7, 8)),
        ("30/02/2025 07:08", "%d/%m/%Y %H:%M", None),
        ("03/04/25 07:08", "%d/%m/%Y %H:%M", None),
        ("2025.12.31 23:59:59 GMT", "%Y.%m.%d %H:%M:%S %Z", dt.datetime(2025, 12, 31, 23, 59, 59)),
        ("2025x12x31 23:59:59 GMT", "%Y.%m.%d %H:%M:%S %Z", None),
        ("2025-12-31 24:00:00", "%Y-%m-%d %H:%M:%S", None),
        ("2025-12-31 ", "%Y-%m-%d", None),
        ("[31] 2025\\12", "[%d] %Y\\%m", dt.datetime(2025, 12, 31)),
    ],
)
def test_formats_match_whole_values(spark, raw, time_format, expected):
    df = spark.createDataFrame([(raw, time_format)], "raw string, f string")
    compiled = df.select("raw", timeformat.format_pattern(F.col("f")).alias("p"), timeformat.format_fields(F.col("f")).alias("g"))
    assert compiled.select(timeformat.parse_datetime_by(F.col("raw"), F.col("p"), F.col("g"))).first()[0] == expected


def test_files_load_in_their_own_encoding_and_format(spark, scratch_dir):
    head = "who,n,seen,local\n"
    files = [
        ("a/signups_1.csv", "windows-1252", "%d.%m.%Y %H:%M", bytearray((head + '"Zoë, €",7,05.06.2025 01:02,2025-06-05\r\n\nx,1\n"open,1,2,3\nb,z,2025-06-05 1:2:3 UTC,\n').encode("cp1252"))),
        ("b/signups_1.csv", None, None, bytearray((head + "c,2,2025-06-05 01:02:03 UTC,05.06.2025 01:02\n").encode())),
        ("b/signups_2.csv", None, None, bytearray(head.encode())),
    ]
    folder = folder_of(spark, scratch_dir, files)
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_load")
    got = raw_files.load_raw_files(spark, folder, "raw_load", at=dt.datetime(2026, 1, 1)).orderBy("path", "line_no")
    epoch, zone = dt.datetime(1970, 1, 1), "yyyy-MM-dd HH:mm:ss"
    shown = got.select("path", "line_no", "who", "n", F.date_format("seen", zone), "local").collect()
    assert [tuple(r) for r in shown] == [
        ("a/signups_1.csv", 2, "Zoë, €", 7, "2025-06-05 01:02:00", dt.datetime(2025, 6, 5)),
        # The file has a format of its own, so a zone after the usual layout does not fit.
        ("a/signups_1.csv", 6, "b", 0, "1970-01-01 00:00:00", epoch),
        ("b/signups_1.csv", 2, "c", 2, "2025-06-05 01:02:03", epoch),
    ]
    comments = {f.name: f.metadata.get("comment") for f in spark.table("raw_load.signups").schema}
    assert comments["who"] == "Field who" and comments["_RAWTIMESTAMP"] == "Injected timestamp"
    raw_files.load_raw_files(spark, folder, "raw_load", at=dt.datetime(2026, 1, 2))
    assert spark.table("raw_load.signups").count() == 6


def test_a_file_of_an_unregistered_table_stops_the_load(spark, scratch_dir):
    files = [("a/signups_1.csv", None, None, bytearray(b"h\n")), ("a/strange_1.csv", None, None, bytearray(b""))]
    folder = folder_of(spark, scratch_dir, files)
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_stopped")
    with pytest.raises(ValueError, match="strange"):
        raw_files.load_raw_files(spark, folder, "raw_stopped")
    assert spark.sql("SHOW TABLES IN raw_stopped").count() == 0
