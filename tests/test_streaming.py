"""Streams over landed lines: files arriving in turns, restarts, results equal to the batch jobs."""

import os

from pyspark.sql import functions as F

from loadwright.plans import loads
from loadwright.plans.audits import registered_lines
from loadwright.sources import landing
from loadwright.streaming import landing as streams

from helpers import rows


def test_streams_resume_without_loss_or_duplicates(spark, sf001, scratch_dir):
    source = os.path.join(scratch_dir, "arrivals")
    lines = landing.read_table(spark, sf001, "landing_lines")
    people = landing.read_table(spark, sf001, "person_jobs")
    registry = landing.read_table(spark, sf001, "table_registry")
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(source)
    out = os.path.join(scratch_dir, "enriched")
    report = os.path.join(scratch_dir, "report")
    stream = streams.landing_stream(spark, source, files_per_trigger=1)
    streams.enrich_contacts_stream(spark, stream, people, out, out + "_ckpt", restarts=1)
    streams.load_report_stream(spark, stream, registry, report, report + "_ckpt", restarts=0)
    # More files land, including rows repeated from the first delivery.
    second.unionByName(first.limit(500)).repartition(2).write.mode("append").parquet(source)
    streams.enrich_contacts_stream(spark, stream, people, out, out + "_ckpt", restarts=2,
                                   hot_keys=["Tamsel Vorrick"])
    streams.load_report_stream(spark, stream, registry, report, report + "_ckpt", restarts=1)
    expected = loads.load_enriched(spark, sf001).select("file_name", "line_no", "name", "job", "email")
    assert rows(spark.read.parquet(out)) == rows(expected)
    batch = registered_lines(spark, sf001).groupBy("file_name", "table_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    assert rows(streams.latest_counts(spark.read.parquet(os.path.join(report, "updates")))) == rows(batch)
