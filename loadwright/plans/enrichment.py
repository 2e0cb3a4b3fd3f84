"""Enrichment jobs: first-match joins, lookups, merges and co-groups by key.

Inputs that only feed a minimum (first match, smallest value) skip removing
repeated rows, since a repeat cannot change a minimum; that saves a full
shuffle of the landed lines.  Everything that counts or lists rows removes
repeats first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions import coerce, csvline
from loadwright.operators import joins, profile
from loadwright.plans import expected_sql as rs
from loadwright.plans.layouts import LAYOUTS, NAME_FIELD, kind_records, name_records, sampled_hot_names
from loadwright.sources import landing

# Rows per block when a co-group list sorted by (file_name, line_no) is built in parallel.
LINE_BLOCK = 1 << 16
# Leading characters per block when a co-group list of text values is built in
# parallel; long enough to separate the values of one name, which often share
# a stem (a person's email addresses, say).
VALUE_BLOCK_CHARS = 16


def _by_file_block(df: DataFrame):
    return F.struct(F.col("file_name"), F.floor(F.col("line_no") / LINE_BLOCK).alias("block"))


def _by_value_prefix(df: DataFrame):
    return F.substring(F.col("value"), 1, VALUE_BLOCK_CHARS)


def left_join_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each person_jobs row with the smallest email of the contact lines of the same name."""
    people = landing.read_table(spark, folder, "person_jobs").select("name", "job")
    contacts = kind_records(spark, folder, "contacts", dedupe=False).select("name", "email")
    return joins.left_join_first(people, contacts, "name", order_by=["email"])


def _births(spark: SparkSession, folder: str) -> DataFrame:
    return kind_records(spark, folder, "births")


def lookup_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted birth line with the full region name of its state code, NULL when unknown."""
    codes = landing.read_table(spark, folder, "region_codes")
    enriched = joins.lookup(
        _births(spark, folder), codes, key="state", value="full_name", into="region_name",
        table_key="code", on_missing="null",
    )
    return enriched.select(*landing.LINE_KEY, "state", "region_name")


def lookup_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted birth line with its state code replaced by the region name; an unknown code fails."""
    codes = landing.read_table(spark, folder, "region_codes")
    births = _births(spark, folder)
    replaced = joins.lookup(births, codes, key="state", value="full_name", into="state",
                            table_key="code", on_missing="error")
    return replaced.select(*births.columns)


def _name_value(spark: SparkSession, folder: str, kind: str, field: str, dedupe: bool) -> DataFrame:
    return kind_records(spark, folder, kind, dedupe=dedupe).select("name", F.col(field).alias("value"))


def merge_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per name with the smallest email, phone and address of that name."""
    inputs = {
        "email": _name_value(spark, folder, "contacts", "email", dedupe=False),
        "phone": _name_value(spark, folder, "phones", "phone", dedupe=False),
        "address": _name_value(spark, folder, "addresses", "address", dedupe=False),
    }
    return joins.merge_by_key(inputs, "name")


def cogroup_named(spark: SparkSession, folder: str) -> DataFrame:
    """One row per name with its contact records and its phone records, each sorted by file and line."""
    inputs = {
        "contacts": kind_records(spark, folder, "contacts").select("name", "file_name", "line_no", "email"),
        "phones": kind_records(spark, folder, "phones").select("name", "file_name", "line_no", "phone"),
    }
    return joins.cogroup(inputs, "name", block=_by_file_block)


def person_records(spark: SparkSession, folder: str, part_size: int = 100) -> DataFrame:
    """Every record held about each name across all files, in order, in parts of at most ``part_size`` records."""
    held = name_records(spark, folder, list(NAME_FIELD), dedupe=False, keep=("line",))
    # Taken from an array, a name is read from its line once and not again for every test of it.
    held = held.select(F.explode(F.array("name")).alias("name"), *landing.LINE_KEY, "line")
    # The sample only steers which names are worked through in blocks.
    sample = name_records(spark, folder, list(NAME_FIELD), dedupe=False, fraction=0.01)
    hot = joins.frequent_keys(sample, "name", min_share=0.001, fraction=1.0)
    return joins.record_parts(held, "name", landing.LINE_KEY, part_size, _by_file_block(held), hot, copies=True)


def cogroup_positional(spark: SparkSession, folder: str) -> DataFrame:
    """One row per name with its email, phone and address values as positional sorted lists."""
    inputs = [
        _name_value(spark, folder, "contacts", "email", dedupe=True),
        _name_value(spark, folder, "phones", "phone", dedupe=True),
        _name_value(spark, folder, "addresses", "address", dedupe=True),
    ]
    grouped = joins.cogroup_positional(inputs, "name", block=_by_value_prefix)
    return joins.values_only(grouped, ["_0", "_1", "_2"], "value")


def unnest_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone record with the first (smallest) job of its name in person_jobs.

    This equals flattening a co-group of phone records and person_jobs rows,
    computed as a first-match join so that no per-name list is ever built.
    """
    phones = kind_records(spark, folder, "phones")
    people = landing.read_table(spark, folder, "person_jobs").select("name", "job")
    hot = sampled_hot_names(spark, folder, "phones")
    return joins.left_join_first(phones, people, "name", order_by=["job"], hot_keys=hot).select(
        *landing.LINE_KEY, "name", "phone", "job"
    )


def top_names_by_region(spark: SparkSession, folder: str, ranks: int = 10) -> DataFrame:
    """The most given names of each region from the birth-count files, all ties included.

    Spark keeps only the leading names of each task before it gathers a region.
    """
    codes = landing.read_table(spark, folder, "region_codes")
    births = joins.lookup(_births(spark, folder), codes, key="state", value="full_name", into="region_name", table_key="code", on_missing="null")
    totals = births.groupBy("region_name", "name").agg(F.sum(coerce.to_integer(F.col("number"))).alias("births"))
    most = Window.partitionBy("region_name").orderBy(F.desc("births"))
    return totals.withColumn("rank", F.rank().over(most)).where(F.col("rank") <= ranks).withColumn("rank", F.col("rank").cast("bigint"))


def consumption_with_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted consumption line with the first continent of its country."""
    consumption = kind_records(spark, folder, "consumption")
    continents = landing.read_table(spark, folder, "country_continents").select("country", "continent")
    return joins.left_join_first(consumption, continents, "country", order_by=["continent"])


def enrichment_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per contacts file: lines whose name has a person_jobs row, lines without, distinct misses."""
    lines = landing.landed_lines(spark, folder, ["contacts"])
    # The line number lets the lines of one hot name in one file spread over many tasks.
    named = lines.select("file_name", "line_no", csvline.first_field(F.replace(F.col("line"), F.lit('"'), F.lit(""))).alias("name"))
    known = landing.read_table(spark, folder, "person_jobs").select(F.col("name").alias("_kname")).distinct()
    hot = sampled_hot_names(spark, folder, "contacts")
    flagged = joins.split_left_join(named, known.withColumn("_known", F.lit(True)), "name", "_kname", hot).select(
        "file_name", "name", F.col("_known").isNotNull().alias("matched")
    )
    return flagged.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if("matched").alias("matched"),
        F.count_if(~F.col("matched")).alias("unmatched"),
        F.count_distinct(F.when(~F.col("matched"), F.col("name"))).alias("distinct_unmatched"),
    )


def ambiguous_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Names with more than one distinct job in person_jobs, and the job a first match takes."""
    people = landing.read_table(spark, folder, "person_jobs")
    return profile.ambiguous_keys(people, "name", "job", distinct_name="jobs")


def hot_join_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Names holding at least 1% of the name-bearing lines, with their share."""
    names = name_records(spark, folder, ["contacts", "jobs", "phones", "addresses", "staff"])
    return profile.hot_keys(names, "name", min_share=0.01)


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed table, the exact line count and an estimate of its distinct person names."""
    names = name_records(spark, folder, ["contacts", "jobs", "phones", "addresses", "staff", "signups"])
    return profile.approx_distinct(names, "table_name", "name", rsd=0.01)


def normalized_name(name):
    """A name with case, surrounding spaces and no-break spaces folded away."""
    return F.lower(F.trim(F.replace(name, F.lit("\u00a0"), F.lit(" "))))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names written in several ways that differ only in case, surrounding spaces or no-break spaces.

    Enrichment joins compare names exactly, so each extra spelling is a missed
    match.  Sources: accepted name-bearing lines and person_jobs rows.  One row
    per folded name with at least two spellings: how many spellings, how many
    rows carry it, and the smallest and largest spelling.
    """
    names = name_records(spark, folder, list(NAME_FIELD)).select("name").unionByName(
        landing.read_table(spark, folder, "person_jobs").select("name")
    )
    folded = names.withColumn("folded", normalized_name(F.col("name")))
    return (
        folded.groupBy("folded")
        .agg(
            F.count_distinct("name").alias("spellings"),
            F.count("*").alias("rows"),
            F.min("name").alias("first_spelling"),
            F.max("name").alias("last_spelling"),
        )
        .where(F.col("spellings") >= 2)
    )


# --- Expected results as DuckDB SQL, one constant per job above ---------------

_NULL_FIRST_MIN = "CASE WHEN bool_or({v} IS NULL) THEN NULL ELSE min({v}) END"
# Name-bearing kinds and their field counts (staff has three fields, the others two).
_NAME_KINDS = ["contacts", "jobs", "phones", "addresses", "staff"]
_NAME_KIND_WIDTH = "CASE WHEN table_name = 'staff' THEN 3 ELSE 2 END"
_NAME_OR_SIGNUP_WIDTH = "CASE table_name WHEN 'staff' THEN 3 WHEN 'signups' THEN 9 ELSE 2 END"


def _kinds_name_value(kinds: list[str]) -> str:
    return (
        rs.parsed_lines(kinds, "2")
        + f", acc AS (SELECT table_name, file_name, line_no, {rs.field(1)} AS name, {rs.field(2)} AS value "
        + "FROM parsed WHERE reason IS NULL)"
    )


_WIDTH = "CASE table_name WHEN 'staff' THEN 3 WHEN 'signups' THEN 9 ELSE 2 END"
RECORDS_PER_NAME_IN_PARTS_SQL = (
    f"WITH {rs.parsed_lines(list(NAME_FIELD), _WIDTH)}, "
    f"held AS (SELECT file_name, line_no, line, CASE WHEN table_name IN ('staff', 'signups') THEN {rs.field(2)} ELSE {rs.field(1)} END AS name "
    "FROM parsed WHERE reason IS NULL), "
    "placed AS (SELECT *, (row_number() OVER (PARTITION BY name ORDER BY file_name, line_no) - 1) // 100 + 1 AS part FROM held) "
    "SELECT name, part, list(struct_pack(file_name, line_no, line) ORDER BY file_name, line_no) AS records FROM placed GROUP BY name, part"
)
MOST_GIVEN_NAMES_PER_REGION_SQL = (
    f"WITH {rs.accepted('births', list(LAYOUTS['births']))}, "
    f"totals AS (SELECT c.full_name AS region_name, acc.name, sum({rs.integer('acc.number')})::BIGINT AS births "
    "FROM acc LEFT JOIN region_codes c ON acc.state = c.code GROUP BY ALL) "
    "SELECT *, rank() OVER (PARTITION BY region_name ORDER BY births DESC) AS rank FROM totals QUALIFY rank <= 10"
)
PEOPLE_WITH_FIRST_EMAIL_SQL = (
    f"WITH {rs.accepted('contacts', ['name', 'email'])}, "
    f"firsts AS (SELECT name, {_NULL_FIRST_MIN.format(v='email')} AS email FROM acc GROUP BY name) "
    "SELECT p.name, p.job, f.email FROM person_jobs p LEFT JOIN firsts f ON p.name IS NOT DISTINCT FROM f.name"
)
BIRTH_LINES_WITH_REGION_SQL = (
    f"WITH {rs.accepted('births', list(LAYOUTS['births']))}, "
    "codes AS (SELECT code, min(full_name) AS full_name FROM region_codes GROUP BY code) "
    "SELECT a.file_name, a.line_no, a.state, c.full_name AS region_name FROM acc a LEFT JOIN codes c ON a.state = c.code"
)
SMALLEST_CONTACT_VALUES_PER_NAME_SQL = (
    f"WITH {_kinds_name_value(['contacts', 'phones', 'addresses'])} SELECT name, "
    "min(value) FILTER (WHERE table_name = 'contacts') AS email, "
    "min(value) FILTER (WHERE table_name = 'phones') AS phone, "
    "min(value) FILTER (WHERE table_name = 'addresses') AS address FROM acc GROUP BY name"
)
CONTACT_AND_PHONE_RECORDS_PER_NAME_SQL = (
    f"WITH {_kinds_name_value(['contacts', 'phones'])} SELECT name, "
    "coalesce(list(struct_pack(file_name := file_name, line_no := line_no, email := value) "
    "ORDER BY file_name, line_no) FILTER (WHERE table_name = 'contacts'), []) AS contacts, "
    "coalesce(list(struct_pack(file_name := file_name, line_no := line_no, phone := value) "
    "ORDER BY file_name, line_no) FILTER (WHERE table_name = 'phones'), []) AS phones FROM acc GROUP BY name"
)
CONTACT_VALUES_BY_POSITION_SQL = (
    f"WITH {_kinds_name_value(['contacts', 'phones', 'addresses'])} SELECT name, "
    "coalesce(list(value ORDER BY value) FILTER (WHERE table_name = 'contacts'), []) AS _0, "
    "coalesce(list(value ORDER BY value) FILTER (WHERE table_name = 'phones'), []) AS _1, "
    "coalesce(list(value ORDER BY value) FILTER (WHERE table_name = 'addresses'), []) AS _2 FROM acc GROUP BY name"
)
PHONES_WITH_FIRST_JOB_SQL = (
    f"WITH {rs.accepted('phones', ['name', 'phone'])}, "
    f"jobs AS (SELECT name, {_NULL_FIRST_MIN.format(v='job')} AS job FROM person_jobs GROUP BY name) "
    "SELECT a.file_name, a.line_no, a.name, a.phone, j.job FROM acc a LEFT JOIN jobs j ON a.name IS NOT DISTINCT FROM j.name"
)
CONSUMPTION_WITH_FIRST_CONTINENT_SQL = (
    f"WITH {rs.accepted('consumption', list(LAYOUTS['consumption']))}, "
    f"firsts AS (SELECT country, {_NULL_FIRST_MIN.format(v='continent')} AS continent "
    "FROM country_continents GROUP BY country) "
    "SELECT a.file_name, a.line_no, a.country, a.year, a.consumption, f.continent "
    "FROM acc a LEFT JOIN firsts f ON a.country IS NOT DISTINCT FROM f.country"
)
CONTACT_NAME_MATCHES_PER_FILE_SQL = (
    f"WITH {rs.distinct_lines()}, c AS (SELECT file_name, "
    "split_part(regexp_replace(replace(line, '\"', ''), '\\r$', ''), ',', 1) AS name FROM lines "
    "WHERE line_no <> 1 AND table_name = 'contacts'), known AS (SELECT DISTINCT name FROM person_jobs), "
    "f AS (SELECT c.file_name, c.name, k.name IS NOT NULL AS matched FROM c LEFT JOIN known k ON c.name = k.name) "
    "SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE matched) AS matched, "
    "count(*) FILTER (WHERE NOT matched) AS unmatched, "
    "count(DISTINCT name) FILTER (WHERE NOT matched) AS distinct_unmatched FROM f GROUP BY file_name"
)
NAMES_WITH_SEVERAL_JOBS_SQL = (
    "SELECT name, count(*) AS rows, count(DISTINCT job) + CAST(bool_or(job IS NULL) AS BIGINT) AS jobs, "
    f"{_NULL_FIRST_MIN.format(v='job')} AS chosen FROM person_jobs GROUP BY name "
    "HAVING count(DISTINCT job) + CAST(bool_or(job IS NULL) AS BIGINT) >= 2"
)
HOT_NAMES_SQL = (
    f"WITH {rs.parsed_lines(_NAME_KINDS, _NAME_KIND_WIDTH)}, "
    f"names AS (SELECT CASE WHEN table_name = 'staff' THEN {rs.field(2)} ELSE {rs.field(1)} END AS name "
    "FROM parsed WHERE reason IS NULL), counts AS (SELECT name, count(*) AS lines FROM names GROUP BY name), "
    "total AS (SELECT sum(lines) AS n FROM counts) "
    "SELECT name, lines, CAST(lines AS DOUBLE) / total.n AS share FROM counts, total WHERE lines >= 0.01 * total.n"
)
SPELLING_VARIANTS_OF_NAMES_SQL = (
    f"WITH {rs.parsed_lines([*_NAME_KINDS, 'signups'], _NAME_OR_SIGNUP_WIDTH)}, "
    f"names AS (SELECT CASE WHEN table_name IN ('staff', 'signups') THEN {rs.field(2)} ELSE {rs.field(1)} END AS name "
    "FROM parsed WHERE reason IS NULL UNION ALL SELECT name FROM person_jobs), "
    "folded AS (SELECT name, lower(trim(replace(name, chr(160), ' '))) AS folded FROM names) "
    "SELECT folded, count(DISTINCT name) AS spellings, count(*) AS rows, min(name) AS first_spelling, "
    "max(name) AS last_spelling FROM folded GROUP BY folded HAVING count(DISTINCT name) >= 2"
)
