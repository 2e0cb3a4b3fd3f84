"""Writing DataFrames as folders of text files: JSON lines and CSV lines.

Both writers build each output line with built-in column expressions and
write it with Spark's text writer, one file per task, so output is produced in
parallel and never passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions.csvline import csv_line


def json_lines(df: DataFrame) -> DataFrame:
    """One ``value`` per row: a JSON object of all columns, NULLs written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def write_json_lines(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write each row as one JSON object per line into ``folder``."""
    json_lines(df).write.option("compression", compression).mode("errorifexists").text(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a folder of JSON lines back under a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(folder)


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` per row: its columns as a CSV line with minimal quoting."""
    return df.select(csv_line(*[F.col(c) for c in df.columns]).alias("value"))


def write_csv_lines(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write each row as one CSV line into ``folder``; NULL and '' both become empty fields."""
    csv_lines(df).write.option("compression", compression).mode("errorifexists").text(folder)


def read_csv_lines(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """The lines of ``write_csv_lines``, one ``value`` per record.

    A quoted value may hold line breaks, so records are parsed and written out
    again, not split at line feeds.  A file, which one task wrote, is read by one.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", True)
    return csv_lines(reader.option("escape", '"').option("lineSep", "\n").csv(folder))
