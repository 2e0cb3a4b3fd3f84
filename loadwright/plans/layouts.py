"""Declared field layouts of the kinds of landed files, and shared record readers.

The multi-file load takes its layouts from the schema registry; the
single-purpose jobs below read files whose layout is fixed by the job itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import csvline
from loadwright.operators.joins import frequent_keys
from loadwright.sources import landing

# Field names of each kind of landed file, in file order.
LAYOUTS = {
    "contacts": ("name", "email"),
    "jobs": ("name", "job"),
    "staff": ("ID", "name", "job"),
    "phones": ("name", "phone"),
    "addresses": ("name", "address"),
    "births": ("state", "gender", "year", "name", "number", "created_date"),
    "consumption": ("country", "year", "consumption"),
    "signups": ("user_ref", "name", "email", "score", "signup_ts", "last_seen", "balance", "birth_date", "opted_in"),
}

# Kinds whose records name a person, and the field that holds the name.
NAME_FIELD = {
    "contacts": "name",
    "jobs": "name",
    "phones": "name",
    "addresses": "name",
    "staff": "name",
    "signups": "name",
}


def kind_records(spark: SparkSession, folder: str, kind: str, dedupe: bool = True) -> DataFrame:
    """Accepted records ``(file_name, line_no, *fields)`` of the files of one kind."""
    return landing.records(spark, folder, kind, LAYOUTS[kind], dedupe=dedupe)


def kind_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Distinct data lines ``(file_name, line_no, line)`` of the files of one kind, headers skipped."""
    return landing.landed_lines(spark, folder, [kind]).select(*landing.LINE_KEY, "line")


def name_records(spark: SparkSession, folder: str, kinds: list[str], dedupe: bool = True, keep: tuple[str, ...] = (),
                 fraction: float | None = None) -> DataFrame:
    """Accepted lines of several kinds in one pass: ``(file_name, line_no, table_name, *keep, name)``.

    Each kind is accepted with its own field count and its name taken from its
    own position, so one scan and one de-duplication serve all of them.  With a
    ``fraction``, only a sample of the lines is split.
    """
    lines = landing.landed_lines(spark, folder, kinds, dedupe=dedupe)
    if fraction is not None:
        lines = lines.sample(fraction=fraction, seed=17)
    text = csvline.strip_cr(F.col("line"))
    accepted = None
    position = None
    for kind in kinds:
        is_kind = F.col("table_name") == kind
        ok = is_kind & csvline.accepts(text, len(LAYOUTS[kind]))
        p = F.lit(LAYOUTS[kind].index(NAME_FIELD[kind]))
        accepted = ok if accepted is None else accepted | ok
        position = F.when(is_kind, p) if position is None else position.when(is_kind, p)
    kept = lines.where(accepted).select(*landing.LINE_KEY, "table_name", *keep, csvline.csv_tokens(text).alias("tokens"))
    return kept.select(
        *landing.LINE_KEY, "table_name", *keep, csvline.unquote(F.get(F.col("tokens"), position)).alias("name")
    )


def sampled_hot_names(spark: SparkSession, folder: str, kind: str, min_share: float = 0.01) -> list:
    """Names frequent in a sample of a kind's raw lines: the hot keys of a join by name.

    Reads the lines without removing repeats (no shuffle) and takes the first
    field as the name; the result only steers how joins split their work.
    """
    lines = landing.landed_lines(spark, folder, [kind], dedupe=False)
    names = lines.select(F.get(csvline.split_stripped(F.col("line")), 0).alias("name"))
    return frequent_keys(names, "name", min_share=min_share)
