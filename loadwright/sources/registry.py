"""The schema registry of the multi-file load.

Each registry row names a target table and holds its columns as a JSON object
of column name to declared type, whose key order is the column order.  Spark's
JSON reader keeps map keys in document order, so the registry can be unfolded
into one row per column entirely inside Spark.

The registry is metadata (one row per target table), so ``declared_columns``
may bring it to the driver to shape a plan whose output columns depend on it.
Per-row data never takes that path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.coerce import KNOWN_TYPES

COLUMNS_TYPE = "map<string,string>"


def registry_columns(registry: DataFrame) -> DataFrame:
    """One row per table column: position from 1, name, declared type and whether it is known."""
    entries = registry.select(
        "table_name", F.posexplode(F.from_json("columns", COLUMNS_TYPE)).alias("pos", "column_name", "declared_type")
    )
    return entries.select(
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        "declared_type",
        F.col("declared_type").isin(*KNOWN_TYPES).alias("known"),
    )


def registry_widths(registry: DataFrame) -> DataFrame:
    """Per registered table: field count, expected header text and ``declared`` (name, type) pairs."""
    columns = F.from_json("columns", COLUMNS_TYPE)
    return registry.select(
        "table_name",
        F.size(columns).alias("width"),
        F.array_join(F.map_keys(columns), ",").alias("expected_header"),
        F.map_entries(columns).alias("declared"),
    )


def declared_columns(registry: DataFrame, table: str | None = None) -> dict[str, list[tuple[str, str]]]:
    """Ordered ``(column, type)`` lists per registered table, for building typed plans."""
    rows = registry.select("table_name", "columns")
    if table is not None:
        rows = rows.where(F.col("table_name") == table)
    schemas = {r.table_name: list(json.loads(r.columns).items()) for r in rows.collect()}
    if table is not None and table not in schemas:
        raise ValueError(f"table {table!r} has no registry entry")
    return schemas
