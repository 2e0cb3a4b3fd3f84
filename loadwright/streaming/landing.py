"""Structured Streaming jobs over landed lines.

Landed lines are read as a file stream.  Each job keeps its progress in a
checkpoint folder, so it can be stopped at any point and restarted without
losing or repeating rows:

* repeated rows are dropped with streaming de-duplication on
  ``(file_name, line_no)``, whose state is checkpointed with the offsets;
* the registry and person_jobs are static tables joined to every micro-batch;
* sinks are exactly-once: the Parquet file sink commits through its own log,
  and ``foreachBatch`` sinks overwrite only the partition of their batch id,
  so a batch replayed after a failure replaces its own earlier output.

The de-duplication state holds one key per distinct landed line.  It lives in
the RocksDB state store when the session has not chosen another provider, so it
spills to local disk and is checkpointed incrementally.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions import csvline
from loadwright.operators import audit, joins
from loadwright.plans import expected_sql as rs
from loadwright.plans.conversions import load_time, stamp
from loadwright.plans.layouts import sampled_hot_names
from loadwright.session import run_folder
from loadwright.sinks.tables import run_writes
from loadwright.sources import landing
from loadwright.sources.registry import declared_columns

LANDING_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider other than the default."""
    if "HDFSBackedStateStoreProvider" in (spark.conf.get(_STATE_STORE, None) or "HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE, _ROCKSDB)


# Parquet files taken per micro-batch, so a large backlog is processed in
# bounded, checkpointed steps rather than one batch holding all of it.
FILES_PER_TRIGGER = 100


def landing_stream(spark: SparkSession, source: str, files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Landed lines ``(file_name, line_no, line)`` as a stream of Parquet files.

    ``source`` is a folder that receives new Parquet files, or a glob pattern
    naming them (for example ``<folder>/landing_lines*.parquet``).
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _landing_glob(folder: str) -> str:
    return f"{folder.rstrip('/')}/landing_lines*.parquet"


def _data_lines(stream: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Routed data lines, header skipped, each (file_name, line_no) kept once across restarts."""
    lines = landing.skip_headers(landing.for_tables(stream, tables))
    return lines.dropDuplicates(landing.LINE_KEY)


def _run(query_builder, checkpoint: str, restarts: int = 1) -> None:
    """Run a stream to the end of its available input, then restart it ``restarts`` times."""
    for _ in range(1 + restarts):
        query = query_builder().option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def _batch_writer(out: str):
    """A writer that replaces exactly the output partition of one micro-batch."""

    def write(df: DataFrame, path: str, batch_id: int) -> None:
        (df.withColumn("_batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch_id").parquet(f"{out}/{path}"))

    return write


def load_landing_stream(spark: SparkSession, stream: DataFrame, registry: DataFrame, out: str,
                        checkpoint: str, restarts: int = 1) -> None:
    """Continuously load landed lines into typed tables by the registry, and rejects with reasons.

    Typed rows of table T go to ``<out>/tables/T``; every rejected line
    (including all lines of unregistered tables) goes to ``<out>/rejects``; each
    batch's per-table counts go to ``<out>/ledger``, a small record of progress.
    """
    use_rocksdb_state(spark)
    schemas = declared_columns(registry)
    at = load_time()
    parsed = audit.classify_by_schema(_data_lines(stream), schemas, keep_unregistered=True)
    write = _batch_writer(out)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            present = [r.table_name for r in batch.where(F.col("reason").isNull()).select("table_name").distinct().collect()]

            def table_writer(table: str):
                typed = audit.typed(batch.where(F.col("table_name") == table), schemas[table], keep=[])
                return lambda: write(stamp(typed, at), f"tables/{table}", batch_id)

            counts = batch.groupBy("table_name").agg(
                F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
                F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
            )
            writes = [table_writer(t) for t in present]
            writes.append(lambda: write(audit.rejects(batch), "rejects", batch_id))
            writes.append(lambda: write(counts, "ledger", batch_id))
            run_writes(writes, parallelism=8)
        finally:
            batch.unpersist()

    _run(lambda: parsed.writeStream.foreachBatch(per_batch), checkpoint, restarts)


def stream_load_landing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream-load all landed lines by the registry; per routed table, rows loaded and rejected."""
    out = out or run_folder(spark, "stream_load_landing")
    registry = landing.read_table(spark, folder, "table_registry")
    stream = landing_stream(spark, _landing_glob(folder))
    load_landing_stream(spark, stream, registry, out, f"{out}/_checkpoint")
    ledger_schema = "table_name STRING, rows_loaded BIGINT, rows_rejected BIGINT, _batch_id INT"
    return loaded_per_table(_batches(spark, f"{out}/ledger", ledger_schema))


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The per-batch outputs under ``path``; empty when the stream has written no batch yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def loaded_per_table(ledger: DataFrame) -> DataFrame:
    """Rows loaded and rejected per routed table, summed over the batches of the ledger."""
    return ledger.groupBy("table_name").agg(
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"),
    )


def enrich_contacts_stream(spark: SparkSession, stream: DataFrame, people: DataFrame, out: str,
                           checkpoint: str, restarts: int = 1, hot_keys: list | None = None) -> None:
    """Continuously enrich contact lines with the first job of their name, into a Parquet folder.

    ``hot_keys`` (frequent names, for example from a sample of lines already
    landed) are joined through a bounded broadcast, as in batch enrichment.
    """
    use_rocksdb_state(spark)
    parts = csvline.split_stripped(F.col("line"))
    contacts = _data_lines(stream, ["contacts"]).select(
        *landing.LINE_KEY, F.get(parts, 0).alias("name"), F.get(parts, 1).alias("email")
    )
    enriched = joins.left_join_first(contacts, people.select("name", "job"), "name", order_by=["job"],
                                     hot_keys=hot_keys)
    _run(lambda: enriched.select(*landing.LINE_KEY, "name", "job", "email").writeStream.format("parquet")
         .option("path", out).outputMode("append"), checkpoint, restarts)


def stream_enrich_contacts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream-enrich contact lines with jobs from person_jobs; the output read back."""
    out = out or run_folder(spark, "stream_enrich_contacts")
    stream = landing_stream(spark, _landing_glob(folder))
    people = landing.read_table(spark, folder, "person_jobs")
    hot = sampled_hot_names(spark, folder, "contacts")
    enrich_contacts_stream(spark, stream, people, f"{out}/data", f"{out}/_checkpoint", hot_keys=hot)
    return spark.read.schema(
        "file_name STRING, line_no BIGINT, name STRING, job STRING, email STRING"
    ).parquet(f"{out}/data")


def load_report_stream(spark: SparkSession, stream: DataFrame, registry: DataFrame, out: str,
                       checkpoint: str, restarts: int = 1) -> None:
    """Keep running per-file accepted and rejected counts; each batch writes the files it changed."""
    use_rocksdb_state(spark)
    schemas = declared_columns(registry)
    parsed = audit.classify_by_schema(_data_lines(stream, list(schemas)), schemas)
    counts = parsed.groupBy("file_name", "table_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    write = _batch_writer(out)
    _run(lambda: counts.writeStream.outputMode("update").foreachBatch(lambda df, i: write(df, "updates", i)),
         checkpoint, restarts)


def latest_counts(updates: DataFrame) -> DataFrame:
    """The newest running count of every file from the per-batch updates."""
    newest = Window.partitionBy("file_name").orderBy(F.col("_batch_id").desc())
    return (updates.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
            .select("file_name", "table_name", "accepted", "rejected"))


def stream_load_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Running per-file accepted and rejected counts of a streamed load; the final totals."""
    out = out or run_folder(spark, "stream_load_report")
    registry = landing.read_table(spark, folder, "table_registry")
    stream = landing_stream(spark, _landing_glob(folder))
    load_report_stream(spark, stream, registry, out, f"{out}/_checkpoint")
    updates_schema = "file_name STRING, table_name STRING, accepted BIGINT, rejected BIGINT, _batch_id INT"
    return latest_counts(_batches(spark, f"{out}/updates", updates_schema))


# --- Expected final results of the streams as DuckDB SQL ----------

ROWS_LOADED_AND_REJECTED_PER_TABLE_SQL = (
    f"WITH {rs.registered_parsed(keep_unregistered=True)} SELECT table_name, "
    "count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected "
    "FROM parsed GROUP BY table_name"
)
ACCEPTED_AND_REJECTED_PER_FILE_SQL = (
    f"WITH {rs.registered_parsed()} SELECT file_name, table_name, count(*) FILTER (WHERE reason IS NULL) AS accepted, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM parsed GROUP BY file_name, table_name"
)
