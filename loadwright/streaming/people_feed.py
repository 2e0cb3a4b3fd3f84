"""Structured Streaming jobs over lines that carry the time of their arrival.

The jobs keep their progress in a checkpoint folder and can be stopped and
restarted at any point, also with further files arriving in between.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loadwright.functions import csvline
from loadwright.session import run_folder
from loadwright.sources import landing
from loadwright.streaming.landing import FILES_PER_TRIGGER, _batch_writer, _batches, _run, use_rocksdb_state

FEED_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, arrived_at TIMESTAMP"
# Kinds of files that hold a value of a person, and the name of that value.
VALUES = {"contacts": "email", "phones": "phone", "addresses": "address"}
TRANSFERS = "file_name STRING, started_at TIMESTAMP, ended_at TIMESTAMP, lines BIGINT"
# Lines may arrive so much out of order.
DELAY = dt.timedelta(minutes=1)
# A large file is shared by so many tasks, which take turns after so many lines.
SLOTS = 16
SLOT_LINES = 10_000


def feed_stream(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Arriving lines as a stream of the Parquet files that ``source``, a folder or a pattern, receives."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _feed_glob(folder: str) -> str:
    return f"{folder.rstrip('/')}/line_feed*.parquet"


def keep_contacts_current(stream: DataFrame, out: str, checkpoint: str, restarts: int = 0) -> None:
    """Keep the newest email, phone and address of each person; each batch writes the records it changed.

    The newest value is a maximum, so neither the order of arrival nor repeated
    lines matter, and what is remembered is one record per person.
    """
    use_rocksdb_state(stream.sparkSession)
    text = csvline.strip_cr(F.col("line"))
    lines = landing.skip_headers(landing.for_tables(stream, list(VALUES))).where(csvline.accepts(text, 2))
    tokens = csvline.csv_tokens(text)
    dated = lines.select(
        csvline.csv_field(tokens, 0).alias("name"), "table_name", "arrived_at",
        F.struct("arrived_at", "file_name", "line_no", csvline.csv_field(tokens, 1).alias("value")).alias("dated"),
    )
    newest = [F.max(F.when(F.col("table_name") == kind, F.col("dated")))["value"].alias(value) for kind, value in VALUES.items()]
    people = dated.groupBy("name").agg(*newest, F.max("arrived_at").alias("updated_at"))
    write = _batch_writer(out)
    _run(lambda: people.writeStream.outputMode("update").foreachBatch(lambda df, i: write(df, "updates", i)), checkpoint, restarts)


def current_contacts(spark: SparkSession, out: str) -> DataFrame:
    """The records as of the last batch: of each person the one written last."""
    schema = "name STRING, email STRING, phone STRING, address STRING, updated_at TIMESTAMP, _batch_id INT"
    updates = _batches(spark, f"{out}/updates", schema)
    last = Window.partitionBy("name").orderBy(F.desc("_batch_id"))
    return updates.withColumn("_age", F.row_number().over(last)).where("_age = 1").drop("_age", "_batch_id")


def stream_current_contacts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One up-to-date record per person, kept while lines stream in: newest email, phone and address."""
    out = out or run_folder(spark, "stream_current_contacts")
    keep_contacts_current(feed_stream(spark, _feed_glob(folder)), out, f"{out}/_checkpoint", restarts=1)
    return current_contacts(spark, out)


def follow_transfers(stream: DataFrame, out: str, gap: dt.timedelta = dt.timedelta(minutes=30), delay: dt.timedelta = DELAY,
                     complete_until: dt.datetime | None = None, restarts: int = 0) -> None:
    """Write each file transfer to ``<out>/transfers`` once it has ended.

    A file's lines belong to one transfer while each arrives at most ``gap``
    after the one before.  A transfer ends, and is forgotten, when lines have
    arrived that are later than its last line by more than the gap and
    ``delay``, by which lines may be out of order.

    Without later lines the last transfers stay open.  ``complete_until`` says
    that no line up to that time is missing any more, which ends those before.
    """
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    clock = f"{out}/clock"
    told = [] if complete_until is None else [(complete_until,)]
    spark.createDataFrame(told, "arrived_at TIMESTAMP").coalesce(1).write.mode("append").parquet(clock)
    ticks = spark.readStream.schema("arrived_at TIMESTAMP").parquet(clock)
    lines = stream.select("file_name", "line_no", "arrived_at").unionByName(ticks, allowMissingColumns=True)
    lines = lines.withWatermark("arrived_at", f"{int(delay.total_seconds() * 1e6)} microseconds")
    # Spark would test the file name before it sees the time of a tick, but for the time in the condition.
    lines = lines.where(F.when(F.col("file_name").isNull(), F.col("arrived_at").isNull()).otherwise(F.lit(True)))
    # Copies of a line share its time, so they need not be remembered for longer than the delay.
    once = lines.dropDuplicates(["file_name", "line_no", "arrived_at"])
    # Spark joins a session with a line that arrives exactly when its gap is over.
    longest = f"{int(gap.total_seconds() * 1e6)} microseconds"
    sessions = once.groupBy("file_name", F.session_window("arrived_at", longest)).agg(
        F.min("arrived_at").alias("started_at"), F.max("arrived_at").alias("ended_at"), F.count("*").alias("lines")
    )
    ended = sessions.select("file_name", "started_at", "ended_at", "lines")
    _run(lambda: ended.writeStream.format("parquet").option("path", f"{out}/transfers").outputMode("append"), f"{out}/_checkpoint", restarts)


def ended_transfers(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(TRANSFERS).parquet(f"{out}/transfers")


def stream_transfer_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """When each file transfer of the feed began and ended, and how many lines it brought."""
    out = out or run_folder(spark, "stream_transfer_sessions")
    gap = dt.timedelta(minutes=30)
    follow_transfers(feed_stream(spark, _feed_glob(folder)), out, gap)
    last = landing.read_table(spark, folder, "line_feed").agg(F.max(F.unix_micros("arrived_at"))).first()[0]
    if last is not None:
        over = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=last) + gap + 2 * DELAY
        follow_transfers(feed_stream(spark, _feed_glob(folder)), out, gap, complete_until=over)
    return ended_transfers(spark, out)


def _unseen(_key: tuple, pages: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows whose place was not seen before; the state holds the seen places as ranges."""
    starts, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
    for rows in pages:
        place = rows["place"].to_numpy()
        range_of = np.searchsorted(starts, place, side="right") - 1
        seen = (range_of >= 0) & (place < np.append(ends, 0)[range_of])
        new = rows[~seen].drop_duplicates("place")
        starts, ends = np.append(starts, new["place"]), np.append(ends, new["place"] + 1)
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        apart = starts[1:] != ends[:-1]
        starts, ends = starts[np.append(True, apart)[: len(starts)]], ends[np.append(apart, True)[: len(ends)]]
        yield new[["file_name", "line_no", "line", "arrived_us"]]
    state.update((starts.tolist(), ends.tolist()))


def pass_on_once(stream: DataFrame, out: str, restarts: int = 0, slots: int = SLOTS, block: int = SLOT_LINES) -> None:
    """Append each line of the feed to ``<out>/lines`` once, however often and late its copies arrive.

    Copies share file name and line number, which are never null.  Remembered are ranges of line
    numbers, so a file whose lines arrive in order takes the same room at any length.

    A file's lines are dealt over ``slots`` in blocks, for several tasks to share a large file.  Within
    its slot a line has a place that skips the other slots' blocks, which keeps the ranges whole.
    """
    use_rocksdb_state(stream.sparkSession)
    number = F.col("line_no")
    nth = F.floor(number / block)
    placed = stream.select(
        "file_name", "line_no", "line", F.unix_micros("arrived_at").alias("arrived_us"),
        F.pmod(nth, F.lit(slots)).alias("slot"), (F.floor(nth / slots) * block + F.pmod(number, F.lit(block))).alias("place"),
    )
    schema = "file_name STRING, line_no BIGINT, line STRING, arrived_us BIGINT"
    once = placed.groupBy("file_name", "slot").applyInPandasWithState(_unseen, schema, "starts ARRAY<BIGINT>, ends ARRAY<BIGINT>", "append", GroupStateTimeout.NoTimeout)
    lines = once.select("file_name", "line_no", "line", F.timestamp_micros("arrived_us").alias("arrived_at"))
    _run(lambda: lines.writeStream.format("parquet").option("path", f"{out}/lines").outputMode("append"), f"{out}/_checkpoint", restarts)


def distinct_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(f"{out}/lines")


def stream_distinct_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every line of the feed exactly once, passed on while the feed streams in."""
    out = out or run_folder(spark, "stream_distinct_feed")
    pass_on_once(feed_stream(spark, _feed_glob(folder)), out, restarts=1)
    return distinct_lines(spark, out)


# --- Expected final results of the streams as DuckDB SQL ----------

FEED_LINES_ONCE_SQL = "SELECT DISTINCT file_name, line_no, line, arrived_at FROM line_feed"

TRANSFERS_BY_PAUSES_SQL = (
    "WITH once AS (SELECT DISTINCT file_name, line_no, arrived_at FROM line_feed), "
    "steps AS (SELECT *, coalesce(arrived_at - lag(arrived_at) OVER w > INTERVAL 30 MINUTE, true) AS begins "
    "FROM once WINDOW w AS (PARTITION BY file_name ORDER BY arrived_at, line_no)), "
    "numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY file_name ORDER BY arrived_at, line_no) AS n FROM steps) "
    "SELECT file_name, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS lines FROM numbered GROUP BY file_name, n"
)
