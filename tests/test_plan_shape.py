"""Physical plans: no Python evaluation, pruned and pushed-down scans, one shuffle where one is enough."""

import inspect

import pytest
from pyspark.sql import functions as F

from loadwright.operators import joins
from loadwright.plans import  enrichment
from loadwright.sources import landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_table_is_broadcast(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(enrichment.lookup_enrich(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "BroadcastHashJoin" in text


def test_merge_by_key_is_one_aggregation_without_dedup(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(enrichment.merge_by_key(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert text.count("Exchange hashpartitioning") == 1


def test_first_match_reduces_right_side_before_join(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(enrichment.unnest_cogroup(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "partial_min" in text


def test_lines_of_files_are_counted_before_the_shuffle(spark):
    rows = [("jobs_1.csv", i) for i in [*range(1, 200), 5, 5, 64, 128, 10_000_000_000]] + [("phones", 1)]
    counted = landing.route_files(spark.createDataFrame(rows, "file_name string, line_no long").repartition(3))
    assert "partial_bit_or" in plan(counted)
    assert sorted(map(tuple, counted.collect())) == [("jobs_1.csv", "jobs", 200), ("phones", "phones", 1)]


def test_records_are_shuffled_once_to_be_cut_into_parts(spark):
    df = spark.range(10).selectExpr("cast(id % 3 as string) as name", "'f' as file_name", "id as line_no", "'x' as line")
    block = F.struct("file_name", F.floor(F.col("line_no") / 4))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(joins.record_parts(df, "name", ["file_name", "line_no"], 2, block, hot_keys=[], copies=True))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert text.count("Exchange") == 1
