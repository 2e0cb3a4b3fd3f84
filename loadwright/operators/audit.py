"""Accept, reject and audit landed lines against the schema registry.

Two classifiers give the same reasons.  ``classify_by_schema`` takes the
registry's declared columns (metadata, one entry per table) while the plan is
built, so each table gets a width-specific accept regex and its column list as
a literal.  ``against_registry`` joins the registry as data (Spark broadcasts
it by its measured size) for callers that cannot bring it to the driver.

Per-cell checks run as higher-order functions over each line's fields, so
reports need one aggregation and never explode every cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import coerce, csvline
from loadwright.sources.landing import classify
from loadwright.sources.registry import registry_widths

UNREGISTERED = "unregistered_table"


def against_registry(lines: DataFrame, registry: DataFrame, keep_unregistered: bool = False) -> DataFrame:
    """Classify routed lines by their table's declared width.

    Adds ``width``, ``declared`` (ordered name/type pairs), ``text``, ``tokens``
    and ``reason``.  Lines of unregistered tables are dropped, or kept and
    rejected as 'unregistered_table' with ``keep_unregistered``.
    """
    meta = registry_widths(registry).drop("expected_header")
    joined = lines.join(meta, "table_name", "left" if keep_unregistered else "inner")
    parsed = classify(joined, F.col("width"))
    if keep_unregistered:
        reason = F.when(F.col("width").isNull(), F.lit(UNREGISTERED)).otherwise(F.col("reason"))
        parsed = parsed.withColumn("reason", reason)
    return parsed


def _cells(parsed: DataFrame) -> Column:
    """Per accepted line, an array of (column name, declared type, value) for each field."""
    return F.zip_with(
        F.col("tokens"),
        F.col("declared"),
        lambda t, d: F.struct(
            d.getField("key").alias("column_name"),
            d.getField("value").alias("declared_type"),
            csvline.unquote(t).alias("value"),
        ),
    )


def defaulted_cells(parsed: DataFrame) -> Column:
    """Number of cells of an accepted line that are empty or invalid for a defaulting type."""
    hits = F.filter(_cells(parsed), lambda c: coerce.is_defaulted(c.getField("value"), c.getField("declared_type")))
    return F.when(F.col("reason").isNull(), F.size(hits)).otherwise(F.lit(0))


def issues(parsed: DataFrame) -> DataFrame:
    """One row per rejected line (column NULL) and per defaulted or blanked cell of an accepted line."""
    cell_issues = F.filter(
        F.transform(
            _cells(parsed),
            lambda c: F.struct(
                c.getField("column_name").alias("column_name"),
                coerce.cell_issue(c.getField("value"), c.getField("declared_type")).alias("reason"),
            ),
        ),
        lambda x: x.getField("reason").isNotNull(),
    )
    line_issue = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.col("reason").alias("reason")))
    per_line = F.when(F.col("reason").isNotNull(), line_issue).otherwise(cell_issues)
    return parsed.select("file_name", "line_no", "table_name", F.explode(per_line).alias("issue")).select(
        "file_name", "line_no", "table_name", "issue.column_name", "issue.reason"
    )


def load_report(parsed: DataFrame) -> DataFrame:
    """Counts of rejected lines and defaulted cells by table, column and reason."""
    return issues(parsed).groupBy("table_name", "column_name", "reason").agg(F.count("*").alias("n"))


def file_report(parsed: DataFrame) -> DataFrame:
    """Per file: data lines, accepted, rejected, and cells that took a default."""
    accepted = F.col("reason").isNull()
    return parsed.groupBy("file_name", "table_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.sum(defaulted_cells(parsed)).cast("bigint").alias("defaulted"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their table, reason and the line as stored."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "table_name", "reason", "line")


def typed(parsed: DataFrame, columns: list[tuple[str, str]], keep: list[str], on_unknown: str = "blank",
          timestamp_layout: str | None = None) -> DataFrame:
    """Accepted lines of one table converted column by column to their declared types.

    Each column carries its declared type as its comment.
    """
    values = [
        coerce.convert(csvline.csv_field(F.col("tokens"), i), type_name, on_unknown, timestamp_layout)
        .alias(name, metadata={"comment": f"declared as {type_name}"})
        for i, (name, type_name) in enumerate(columns)
    ]
    return parsed.where(F.col("reason").isNull()).select(*keep, *values)


def classify_by_schema(lines: DataFrame, schemas: dict[str, list[tuple[str, str]]],
                       keep_unregistered: bool = False) -> DataFrame:
    """Classify routed lines by declared schemas known when the plan is built.

    Adds ``tokens``, ``reason`` and ``declared`` (the table's ordered
    name/type pairs).  An accepted line costs one full-line match against its
    table's width-specific regex; only rejected lines go through the
    step-by-step tests that name the reason.  ``tokens`` is kept for accepted
    lines only.  Lines of tables without a schema are rejected as
    'unregistered_table' with ``keep_unregistered``, and dropped otherwise.
    """
    text = csvline.strip_cr(F.col("line"))
    accepted = None
    width = None
    declared = None
    for table, columns in schemas.items():
        is_table = F.col("table_name") == table
        ok = is_table & csvline.accepts(text, len(columns))
        pairs = F.array(*[F.struct(F.lit(n).alias("key"), F.lit(t).alias("value")) for n, t in columns])
        accepted = ok if accepted is None else accepted | ok
        width = F.when(is_table, F.lit(len(columns))) if width is None else width.when(is_table, F.lit(len(columns)))
        declared = F.when(is_table, pairs) if declared is None else declared.when(is_table, pairs)
    if not schemas:
        accepted = F.lit(False)
        width = F.lit(None).cast("int")
        declared = F.lit(None).cast("array<struct<key:string,value:string>>")
    registered = F.col("table_name").isin(list(schemas)) if schemas else F.lit(False)
    if not keep_unregistered:
        lines = lines.where(registered)
    marked = lines.withColumn("_accepted", F.coalesce(accepted, F.lit(False)))
    tokens = csvline.csv_tokens(text)
    reason = (
        F.when(~registered, F.lit(UNREGISTERED))
        .when(~F.col("_accepted"), csvline.reject_reason(text, tokens, width))
    )
    return marked.select(
        *lines.columns,
        F.when(F.col("_accepted"), tokens).alias("tokens"),
        reason.alias("reason"),
        declared.alias("declared"),
    )
