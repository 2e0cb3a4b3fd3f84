"""Writing DataFrames to catalog tables: append, replace, and per-partition replace.

* ``append_table`` creates the table on first use and appends afterwards,
  matching columns by name.  A rerun appends the same rows again.
* ``replace_table`` never leaves a half-written table: the new rows are fully
  written to a staging table first; only then is the old table renamed aside
  and the staging table renamed into place.  If the write fails, the old rows
  stay readable and whole.  A table may be replaced by rows read from itself.
  The replaced version is kept as ``<table>__replaced_<token>`` for rollback;
  retention of those versions is the owner's decision.
* ``replace_partitions`` overwrites only the partitions present in the new
  rows (dynamic partition overwrite), so a load keyed by source file can be
  rerun any number of times without duplicating a file's rows.  Spark writes a
  job's files to a staging folder and moves them at commit, so a job stopped
  part-way changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.session import new_token


def quote_name(name: str) -> str:
    """Backtick-quote each part of a dotted table name."""
    return ".".join(f"`{part.strip('`')}`" for part in name.split("."))


def create_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table for rows like ``df``, with the comments of its columns.

    A first write that is stopped part-way then leaves a table that the next
    run can write to, not a folder in the way of creating one.
    """
    columns = ", ".join(f"{quote_name_part(f.name)} {f.dataType.simpleString()}{_comment(f)}" for f in df.schema)
    parts = ", ".join(quote_name_part(c) for c in partition_by)
    clause = f" PARTITIONED BY ({parts})" if partition_by else ""
    df.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({columns}) USING parquet{clause}")


def _comment(field: T.StructField) -> str:
    text = field.metadata.get("comment", "").replace("\\", "\\\\").replace("'", "\\'")
    return f" COMMENT '{text}'" if text else ""


def quote_name_part(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(quote_name(name))


def append_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows, creating the table if it is missing; columns are matched by name."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        create_table(df, name, partition_by)
    df.select(*(F.col(quote_name_part(c)) for c in spark.table(quote_name(name)).columns)).write.insertInto(quote_name(name))


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str | None:
    """Replace all rows of ``name`` with ``df``; returns the name the old version was moved to."""
    spark = df.sparkSession
    token = new_token()
    staging = f"{name}__incoming_{token}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(quote_name(staging))
    retired = None
    if table_exists(spark, name):
        retired = f"{name}__replaced_{token}"
        spark.sql(f"ALTER TABLE {quote_name(name)} RENAME TO {quote_name(retired)}")
    try:
        spark.sql(f"ALTER TABLE {quote_name(staging)} RENAME TO {quote_name(name)}")
    except Exception:
        if retired is not None:
            spark.sql(f"ALTER TABLE {quote_name(retired)} RENAME TO {quote_name(name)}")
        raise
    if partition_by:
        # A renamed table does not know its partitions until the catalog looks for them.
        spark.catalog.recoverPartitions(quote_name(name))
    return retired


def replace_partitions(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Overwrite just the partitions that ``df`` holds rows for; create the table if missing.

    The overwrite mode belongs to the table, not to the session, so any number
    of loads may run at once without changing what the others' inserts do.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        create_table(df, name, partition_by)
    spark.sql(f"ALTER TABLE {quote_name(name)} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')")
    ordered = df.select(*(F.col(quote_name_part(c)) for c in spark.table(quote_name(name)).columns))
    ordered.write.insertInto(quote_name(name), overwrite=True)


def rewrite_table(spark: SparkSession, name: str, transform) -> str | None:
    """Replace a table by ``transform(current rows)``, reading and writing the same table.

    The new rows are written in full before the table is swapped, so a failed
    run leaves the former rows in place.
    """
    return replace_table(transform(spark.table(quote_name(name))), name)


def run_writes(writes: Sequence[Callable[[], object]], parallelism: int = 4) -> None:
    """Run independent write jobs, up to ``parallelism`` at a time, from driver threads.

    Spark schedules the jobs of all threads on the same executors, so small
    per-table writes overlap instead of leaving the cluster idle between them.
    The first failure is raised after the running writes finish.
    """
    if parallelism <= 1 or len(writes) <= 1:
        for write in writes:
            write()
        return
    with ThreadPoolExecutor(max_workers=min(parallelism, len(writes))) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()
