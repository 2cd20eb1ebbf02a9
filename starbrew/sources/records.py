"""Records of drifting shape: key discovery, flattening and key profiles.

The union of record keys is found with one distributed aggregation
(``schema_of_variant_agg``), which merges per-partition schemas map-side, instead of
sampling. Records are then parsed once with a schema in which every scalar is text, so a
key holding numbers in one record and text in another keeps both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def discover_schema(records: DataFrame, record_col: str = "record") -> T.StructType:
    """Union of the keys of all records, nested objects as structs, as a Spark schema."""
    found = records.agg(
        F.expr(f"schema_of_variant_agg(try_parse_json(`{record_col}`))").alias("s")
    ).first()["s"]
    if not found or not found.upper().startswith("OBJECT<"):
        return T.StructType([])
    parsed = T.DataType.fromDDL("STRUCT<" + found[len("OBJECT<"):].replace("OBJECT<", "STRUCT<"))
    return _as_text(parsed)


def _as_text(dt: T.DataType) -> T.DataType:
    # Scalars become text (JSON null stays NULL); lists are kept whole as lists of text.
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(T.StringType())
    return T.StringType()


def leaf_columns(schema: T.StructType, parent: str = "p", prefix: str = "") -> list[tuple[str, Column]]:
    """``(name, column)`` per leaf: nested objects give ``parent_child`` names."""
    out: list[tuple[str, Column]] = []
    for f in schema.fields:
        path = f"{parent}.`{f.name}`"
        name = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType) and f.dataType.fields:
            out.extend(leaf_columns(f.dataType, path, f"{name}_"))
        else:
            out.append((name, unmarked(F.col(path), f.dataType)))
    return out


# Numbers outside of strings, each with what stands before it.
_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'
# Private-use characters that mark a number turned into a string.
_MARK = "\ue0f1\ue0f2"


def numbers_as_text(record: Column) -> Column:
    """JSON text with its numbers as marked strings, which parsers do not rewrite."""
    return F.regexp_replace(record, _NUMBER, f'$1"{_MARK}$2{_MARK}"')


def unmarked(value: Column, kind: T.DataType) -> Column:
    """Text, or a list of texts, parsed from :func:`numbers_as_text`, with the numbers as they were."""
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: F.regexp_replace(v, f'"?{_MARK}"?', ""))
    return F.regexp_replace(value, f'"?{_MARK}"?', "")


def array_elements(body: Column) -> Column:
    """Each element of a JSON array as JSON text; objects keep nested objects, lists, nulls and the spelling of numbers."""
    return unmarked(F.from_json(numbers_as_text(body), "array<string>"), T.ArrayType(T.StringType()))


def flatten_records(
    records: DataFrame,
    keep: list[str],
    record_col: str = "record",
    schema: T.StructType | None = None,
    first: list[str] | None = None,
) -> DataFrame:
    """``keep`` columns, then one column per leaf key path over all records.

    Columns named in ``first`` come first in that order when present; the rest follow
    in discovery order. A name produced twice keeps its first occurrence. Numbers keep
    their spelling.
    """
    schema = schema if schema is not None else discover_schema(records, record_col)
    parsed = records.select(*[F.col(c) for c in keep], F.from_json(numbers_as_text(F.col(record_col)), schema).alias("p"))
    leaves, seen = [], set(keep)
    for name, col in leaf_columns(schema):
        if name not in seen:
            seen.add(name)
            leaves.append((name, col))
    if first:
        rank = {n: i for i, n in enumerate(first)}
        leaves.sort(key=lambda nc: (0, rank[nc[0]]) if nc[0] in rank else (1, 0))
    return parsed.select(*[F.col(c) for c in keep], *[col.alias(name) for name, col in leaves])


_KINDS = """CASE
  WHEN startswith(s, 'OBJECT') THEN 'object'
  WHEN startswith(s, 'ARRAY') THEN 'array'
  WHEN s = 'BOOLEAN' THEN 'boolean'
  WHEN s = 'STRING' THEN 'string'
  ELSE 'number' END"""


def key_profile(records: DataFrame, group: list[str], record_col: str = "record") -> DataFrame:
    """Per group and top-level key: records with the key, JSON nulls and value kinds."""
    as_map = F.expr(f"try_cast(try_parse_json(`{record_col}`) AS MAP<STRING, VARIANT>)")
    entries = records.select(*group, F.explode(as_map).alias("key", "value"))
    typed = entries.select(
        *group, "key",
        F.expr("is_variant_null(value)").alias("is_null"),
        F.expr("schema_of_variant(value)").alias("s"),
    ).withColumn("kind", F.when(~F.col("is_null"), F.expr(_KINDS)))
    # At most five kinds exist, so the collected set per key is bounded.
    return typed.groupBy(*group, "key").agg(
        F.count(F.lit(1)).alias("present"),
        F.sum(F.col("is_null").cast("long")).alias("null_values"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )
