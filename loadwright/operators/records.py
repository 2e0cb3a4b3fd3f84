"""Record-shaping operators: keying, projection to pairs, concatenation, schema conformance."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.functions.coerce import SPARK_TYPES

# Declared type names accepted in schemas, beyond the loader's own types.
_SCHEMA_TYPES = dict(SPARK_TYPES, BOOLEAN=T.BooleanType(), BOOL=T.BooleanType(), INT64=T.LongType(),
                     FLOAT64=T.DoubleType(), BIGNUMERIC=T.DecimalType(38, 9))


def key_by(df: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Pair each record with one of its columns: ``keep`` columns, ``key``, ``value`` struct."""
    value_cols = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.col(key).alias("key"), F.struct(*[F.col(c) for c in value_cols]).alias("value"))


def key_value(df: DataFrame, key: str, value: str) -> DataFrame:
    """Project two columns as ``key`` and ``value``, the shape of a lookup dictionary."""
    return df.select(F.col(key).alias("key"), F.col(value).alias("value"))


def concat_strings(df: DataFrame, columns: Sequence[str], sep: str = ",", into: str = "joined") -> DataFrame:
    """Join the given columns with ``sep``, unquoted; a NULL becomes '' so the field count is kept."""
    return df.withColumn(into, F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in columns]))


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string-typed columns of ``df``, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def parse_schema(schema) -> T.StructType:
    """Build a StructType from any declared form.

    Accepted forms: a StructType; a compact string ``'name:TYPE,name:TYPE'``;
    a JSON list (or its text) of ``{name, type, mode, description}``; or a
    sequence of ``(name, type)`` pairs.  ``mode`` REQUIRED makes the field
    non-nullable and ``description`` is kept as the column comment.
    """
    if isinstance(schema, T.StructType):
        return schema
    if isinstance(schema, str) and not schema.lstrip().startswith("["):
        pairs = [part.strip().split(":", 1) for part in schema.split(",") if part.strip()]
        return T.StructType([T.StructField(n.strip(), _spark_type(t)) for n, t in pairs])
    if isinstance(schema, str):
        schema = json.loads(schema)
    fields = []
    for item in schema:
        if isinstance(item, dict):
            meta = {"comment": item["description"]} if item.get("description") else {}
            nullable = str(item.get("mode", "NULLABLE")).upper() != "REQUIRED"
            fields.append(T.StructField(item["name"], _spark_type(item["type"]), nullable, meta))
        else:
            name, type_name = item
            fields.append(T.StructField(name, _spark_type(type_name)))
    return T.StructType(fields)


def _spark_type(type_name: str) -> T.DataType:
    key = type_name.strip().upper()
    if key not in _SCHEMA_TYPES:
        raise ValueError(f"unknown declared type {type_name!r}")
    return _SCHEMA_TYPES[key]


def conform(df: DataFrame, schema, extra: str = "error") -> DataFrame:
    """Shape rows to a declared schema: its column order, types and comments.

    Absent columns become NULL.  Columns the schema lacks fail planning with
    ``extra='error'`` and are projected away with ``extra='drop'``.  A required
    field holding NULL fails the job.
    """
    struct = parse_schema(schema)
    declared = {f.name for f in struct.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown and extra == "error":
        raise ValueError(f"columns not in the declared schema: {unknown}")
    cols = []
    for f in struct.fields:
        source = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        cols.append(source.alias(f.name, metadata=f.metadata or None))
    shaped = df.select(*cols)
    required = [f.name for f in struct.fields if not f.nullable]
    for name in required:
        check = F.when(F.col(name).isNull(), F.raise_error(F.lit(f"NULL in required column {name}")))
        shaped = shaped.where(check.otherwise(F.lit(True)))
    return shaped
