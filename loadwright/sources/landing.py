"""The landing area: raw lines of delivered files and the records they hold.

A landed file is stored as rows ``(file_name, line_no, line)``; line 1 is its
header.  Every loader starts from the same steps, built here once:

1. keep the files routed to the wanted tables (a file's table is its name
   without the last extension, cut before the first underscore);
2. count a row repeated in full once (rows agreeing on ``file_name`` and
   ``line_no`` are copies of each other);
3. skip each file's header line;
4. parse quote-aware and accept or reject each line with a reason.

Filters on the file name are written so Catalyst can push a prefix test into the
Parquet scan, and duplicates are removed after projection so the shuffle that
removes them carries only the raw line.  Aggregations that are insensitive to
repeats (minimum, distinct) may skip step 2 and save that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions import csvline
from loadwright.functions.coerce import decode_text

LINE_KEY = ["file_name", "line_no"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def route_table(file_name: Column) -> Column:
    """Target table of a file: drop the last extension, keep the text before the first '_'.

    Plain string functions only, since it runs once per landed line.
    """
    extension = F.substring_index(file_name, ".", -1)
    stem = F.when(F.instr(file_name, ".") > 0, F.left(file_name, F.length(file_name) - F.length(extension) - 1))
    return F.substring_index(stem.otherwise(file_name), "_", 1)


def for_tables(lines: DataFrame, tables: Iterable[str] | None) -> DataFrame:
    """Add ``table_name`` and keep the lines of files routed to ``tables`` (all when None)."""
    routed = lines.withColumn("table_name", route_table(F.col("file_name")))
    if tables is None:
        return routed
    tables = list(tables)
    if not tables:
        return routed.where(F.lit(False))
    # A routed name is a prefix of the file name, so this test is implied by the
    # exact one; unlike it, a prefix test is pushed down to the Parquet reader.
    prefix = reduce(lambda a, b: a | b, [F.col("file_name").startswith(t) for t in tables])
    return routed.where(prefix).where(F.col("table_name").isin(tables))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Count each fully repeated row once."""
    return lines.dropDuplicates(LINE_KEY)


def skip_headers(lines: DataFrame) -> DataFrame:
    """Drop line 1 of every file, whatever it holds."""
    return lines.where(F.col("line_no") != 1)


def landed_lines(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] | None = None,
    dedupe: bool = True,
    skip_header: bool = True,
) -> DataFrame:
    """Lines ``(file_name, line_no, line, table_name)`` of the landed files of ``tables``."""
    lines = for_tables(read_table(spark, folder, "landing_lines"), tables)
    if skip_header:
        lines = skip_headers(lines)
    if dedupe:
        lines = distinct_lines(lines)
    return lines


def classify(lines: DataFrame, width: Column | int, sep: str = ",") -> DataFrame:
    """Add ``text`` (trailing CR dropped), raw CSV ``tokens`` and a rejection ``reason``.

    ``width`` is the declared field count, a constant or a per-row column (for
    example from the schema registry).  ``reason`` is NULL for accepted lines.
    """
    text = csvline.strip_cr(F.col("line"))
    staged = lines.withColumn("text", text).withColumn("tokens", csvline.csv_tokens(F.col("text"), sep))
    return staged.withColumn("reason", csvline.reject_reason(F.col("text"), F.col("tokens"), width, sep))


def fields(parsed: DataFrame, names: Sequence[str], keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Accepted lines as ``keep`` columns plus one text column per declared field name."""
    values = [csvline.csv_field(F.col("tokens"), i).alias(n) for i, n in enumerate(names)]
    return parsed.where(F.col("reason").isNull()).select(*keep, *values)


def accepted_fields(lines: DataFrame, names: Sequence[str], keep: Sequence[str] = LINE_KEY,
                    sep: str = ",") -> DataFrame:
    """Only the accepted lines, split into one text column per declared field name.

    Equivalent to ``fields(classify(lines, len(names)), names)`` but cheaper: the
    accept test is a single expression, and only accepted lines are split.
    """
    text = csvline.strip_cr(F.col("line"))
    kept = lines.where(csvline.accepts(text, len(names), sep))
    split = kept.select(*keep, csvline.csv_tokens(text, sep).alias("_tokens"))
    return split.select(*keep, *[csvline.csv_field(F.col("_tokens"), i).alias(n) for i, n in enumerate(names)])


def records(
    spark: SparkSession,
    folder: str,
    tables: str | Iterable[str],
    names: Sequence[str],
    dedupe: bool = True,
    keep: Sequence[str] = LINE_KEY,
    sep: str = ",",
) -> DataFrame:
    """Accepted records of the files of ``tables``: exactly ``len(names)`` quote-aware fields."""
    tables = [tables] if isinstance(tables, str) else list(tables)
    return accepted_fields(landed_lines(spark, folder, tables, dedupe=dedupe), names, keep, sep)


def scan_lines(lines: DataFrame, skip_header: bool = True) -> DataFrame:
    """One row per distinct line of each file, exactly as stored, optionally without line 1."""
    lines = distinct_lines(lines.select(*LINE_KEY, "line"))
    return skip_headers(lines) if skip_header else lines


def route_files(lines: DataFrame) -> DataFrame:
    """One row per landed file: its target table and its distinct line count, header included.

    The line numbers of a file are marked as bits, 64 to a row, so tasks hold far fewer rows than there are lines.
    """
    bit = F.expr("shiftleft(1L, cast(pmod(line_no, 64) AS int))")
    marked = lines.groupBy("file_name", F.floor(F.col("line_no") / 64).alias("of")).agg(F.bit_or(bit).alias("bits"))
    return marked.groupBy("file_name").agg(F.sum(F.coalesce(F.bit_count("bits"), F.lit(1))).alias("lines")).select(
        "file_name", route_table(F.col("file_name")).alias("table_name"), "lines"
    )


def read_text_lines(spark: SparkSession, paths: str | list[str], encoding: str | None = None) -> DataFrame:
    """Read delimited text files as landing rows ``(file_name, line_no, line)``.

    Line numbers are exact without pulling a file into one task: each split
    numbers its own rows, and a split's offset is the number of lines in the
    earlier splits of the same file, computed from one small row per split.
    Only a line feed ends a line; a carriage return stays part of it.  Files of
    one name in several folders are numbered apart; as landing rows are known
    by file name, land such deliveries into separate folders.

    Lines keep their bytes, which are UTF-8 as a rule.  With an ``encoding``
    in which a line feed is one byte, such as ISO-8859-1, they are decoded.
    """
    line = F.col("value") if encoding is None else decode_text(F.col("value").cast("binary"), encoding)
    raw = (
        spark.read.text(paths, lineSep="\n")
        .select(
            line.alias("line"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    splits = raw.groupBy("path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return raw.join(offsets, ["path", "block_start"]).select(
        "file_name",
        (F.col("row_id") - F.col("first_id") + F.col("offset") + 1).alias("line_no"),
        "line",
    )
