"""Tables written between the steps of a job, so a lost executor costs one step and not the whole lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import run_folder


class Workspace:
    """The tables of one run, each written once under the shared folder and read back.

    ``drop`` removes a table that this workspace wrote and no later step reads.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = run_folder(spark, label)
        self._paths: dict[int, str] = {}
        self._written = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self.folder}/{self._written:03d}"
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        return kept

    def drop(self, kept: DataFrame) -> None:
        path = self._paths.pop(id(kept))
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop, True)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_remainder(key: Column, modulus: int) -> Column:
    """The CRC-32 of a key written as text, modulo ``modulus``: a fixed split into folds."""
    return F.crc32(key.cast("string").cast("binary")) % modulus
