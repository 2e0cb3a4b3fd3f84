"""Jobs over lines that carry the time of their arrival: current values, histories and links of people.

``line_feed`` holds lines like the landing area, each with ``arrived_at``.  Of
several lines about one name, the newest counts: the latest by arrival, then by
file name, then by line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.asof import join_as_of
from loadwright.operators.linking import linked_groups, shared_value_links
from loadwright.plans import expected_sql as rs
from loadwright.plans.layouts import LAYOUTS
from loadwright.sinks.tables import rewrite_table
from loadwright.sources import landing

# What orders the lines of one name, oldest first.
AGE = ("arrived_at", "file_name", "line_no")
# Lines of one name are put in order within stretches of this length, each by itself.
STRETCH = "hour"


def feed_records(lines: DataFrame, kind: str) -> DataFrame:
    """Accepted records of one kind of file: file name, line number, arrival and the fields; repeats are kept."""
    data = landing.skip_headers(landing.for_tables(lines, [kind]))
    return landing.accepted_fields(data, LAYOUTS[kind], keep=AGE)


def newest_values(records: DataFrame, value: str) -> DataFrame:
    """One row per name with the ``value`` of its newest line, reduced within each task before the shuffle."""
    return records.groupBy("name").agg(F.max_by(value, F.struct(*AGE)).alias(value))


def upsert_jobs(spark: SparkSession, table: str, lines: DataFrame) -> str | None:
    """Bring a table of people and jobs up to date from arriving jobs lines, in place.

    A name with a line gets one row with its newest job instead of all its old
    rows; all other rows stay as they are.  A second run changes nothing.
    """
    newest = newest_values(feed_records(lines, "jobs"), "job")

    def updated(people: DataFrame) -> DataFrame:
        return people.join(newest, "name", "left_anti").unionByName(newest.select(people.columns))

    return rewrite_table(spark, table, updated)


def value_periods(changes: DataFrame, key: str, value: str, at: str, tie_break: list[str], stretch: str = STRETCH) -> DataFrame:
    """Which ``value`` each ``key`` held from when until when: ``(key, value, valid_from, valid_to)``.

    Of rows with one key and time only the last by ``tie_break`` counts, and
    equal values in a row are one period.  The last period of a key is open.

    Rows are put in order within one key and ``stretch`` of time.  Between
    stretches only their ends matter, one small row each, so the many rows of a
    frequent key are ordered by many tasks.
    """
    last = changes.groupBy(key, at).agg(F.max_by(value, F.struct(*tie_break)).alias(value))
    parted = last.withColumn("_part", F.date_trunc(stretch, at))
    inside = Window.partitionBy(key, "_part").orderBy(at)
    # Values are wrapped so that a missing one differs from a missing row.
    steps = parted.withColumn("_before", F.lag(F.struct(value)).over(inside))
    starts = steps.where(F.col("_before").isNull() | ~F.col("_before")[value].eqNullSafe(F.col(value)))

    ends = parted.groupBy(key, "_part").agg(F.min_by(F.struct(value), at).alias("_first"), F.max_by(F.struct(value), at).alias("_last"), F.min(at).alias("_opens"))
    changed = starts.where("_before is not null").groupBy(key, "_part").agg(F.min(at).alias("_changes"))
    by_part = Window.partitionBy(key).orderBy("_part")
    goes_on = F.lag("_last").over(by_part).eqNullSafe(F.col("_first"))
    parts = ends.join(changed, [key, "_part"], "left").withColumn("_goes_on", goes_on)
    parts = parts.withColumn("_start", F.when(F.col("_goes_on"), F.col("_changes")).otherwise(F.col("_opens")))
    # Taken in reverse order, the nearest start in a later stretch is the last one seen.
    later = Window.partitionBy(key).orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(key, "_part", "_goes_on", F.last("_start", ignorenulls=True).over(later).alias("_next"))

    periods = starts.join(parts, [key, "_part"]).where("_before is not null or not _goes_on")
    valid_to = F.coalesce(F.lead(at).over(inside), F.col("_next"))
    return periods.select(key, value, F.col(at).alias("valid_from"), valid_to.alias("valid_to"))


def contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which email each person had from when until when, by the contact lines as they arrived."""
    contacts = feed_records(landing.read_table(spark, folder, "line_feed"), "contacts")
    return value_periods(contacts, "name", "email", "arrived_at", ["file_name", "line_no"])


def link_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The names that belong together because they share an email or phone, directly or through others."""
    lines = landing.read_table(spark, folder, "line_feed")

    def held(kind: str, field: str) -> DataFrame:
        return feed_records(lines, kind).select("name", F.struct(F.lit(field).alias("field"), F.col(field).alias("value")).alias("held"))

    pairs = held("contacts", "email").union(held("phones", "phone")).distinct()
    links = shared_value_links(pairs.where("held.value <> ''"), "name", "held")
    groups = linked_groups(pairs, links, "name").withColumnRenamed("group", "group_name")
    sizes = groups.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_name").select("name", "group_name", "group_size")


def enrich_contacts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact line with the job that its person had when it arrived, and since when."""
    feed = landing.read_table(spark, folder, "line_feed")
    contacts, jobs = feed_records(feed, "contacts").distinct(), feed_records(feed, "jobs")
    joined = join_as_of(contacts, jobs, "name", "arrived_at", ["file_name", "line_no"])
    own = [F.col("row").getField(c).alias(c) for c in ("file_name", "line_no", "name", "email", "arrived_at")]
    return joined.select(*own, F.col("found.job").alias("job"), F.col("found.arrived_at").alias("job_since"))


# --- Expected results as DuckDB SQL ----------

EMAIL_PERIODS_SQL = (
    f"WITH {rs.accepted('contacts', ['name', 'email']).replace('landing_lines', 'line_feed')}, "
    "timed AS (SELECT DISTINCT acc.*, f.arrived_at FROM acc JOIN line_feed f USING (file_name, line_no)), "
    "last AS (SELECT name, arrived_at, arg_max(email, (file_name, line_no)) AS email FROM timed GROUP BY name, arrived_at), "
    "steps AS (SELECT *, lag(email) OVER w AS before, row_number() OVER w AS n FROM last WINDOW w AS (PARTITION BY name ORDER BY arrived_at)) "
    "SELECT name, email, arrived_at AS valid_from, lead(arrived_at) OVER (PARTITION BY name ORDER BY arrived_at) AS valid_to "
    "FROM steps WHERE n = 1 OR email <> before"
)
PEOPLE_WITH_NEWEST_JOB_SQL = (
    f"WITH {rs.accepted('jobs', ['name', 'job']).replace('landing_lines', 'line_feed')}, "
    "timed AS (SELECT acc.*, f.arrived_at FROM acc JOIN line_feed f USING (file_name, line_no)), "
    "newest AS (SELECT name, arg_max(job, (arrived_at, file_name, line_no)) AS job FROM timed GROUP BY name) "
    "SELECT name, job FROM person_jobs WHERE name NOT IN (SELECT name FROM newest) UNION ALL SELECT name, job FROM newest"
)
