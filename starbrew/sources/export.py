"""Exports for BI tools: CSV and Parquet, one output per table, with a manifest.

Each output is a folder of parts written in parallel; rows written are counted while
writing. CSV follows the usual spreadsheet conventions: header, comma, fields with a
comma, quote, CR or LF quoted with inner quotes doubled, other fields untouched, NULL
(and the empty string) as an empty field, UTF-8.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starbrew.functions.text import sanitize_name
from starbrew.sources.tables import TableStore, validate_names

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_CSV_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}


class NameCollisionError(ValueError):
    """Two table names map to the same output file name."""


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV to the new folder ``path``; returns the rows written.

    An existing ``path`` is never replaced: exports go to a fresh folder per run.
    """
    seen = Observation(f"csv-{uuid.uuid4().hex}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return int(seen.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the table's own column types."""
    return spark.read.schema(schema).options(**READ_CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> int:
    seen = Observation(f"parquet-{uuid.uuid4().hex}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(seen.get["rows"])


def file_names(spark: SparkSession, names: list[str], suffix: str) -> dict[str, str]:
    """Output file name per table; two tables sharing a file name fail the export."""
    out, taken = {}, {}
    safe = spark.createDataFrame([(n,) for n in names], "name string").select("name", sanitize_name("name"))
    for n, f in safe.collect():
        f += suffix
        if f in taken:
            raise NameCollisionError(f"tables {taken[f]!r} and {n!r} would both be written to {f}")
        taken[f] = n
        out[n] = f
    return out


def export_tables(
    store: TableStore,
    out_folder: str,
    names: list[str] | None = None,
    include_views: bool = False,
    fmt: str = "csv",
    default: list[str] | None = None,
) -> DataFrame:
    """Export tables of ``store`` below ``out_folder`` and return the manifest.

    An explicit list is validated first: any name that is not a table (or a view, with
    ``include_views``) fails the job naming every missing one, before anything is
    written. ``default`` is used, unvalidated, when no list is given.
    """
    chosen = names if names is not None else list(default or [])
    if names is not None:
        validate_names(store, names, include_views)
    suffix = ".csv" if fmt == "csv" else ".parquet"
    targets = file_names(store.spark, chosen, suffix)
    rows = []
    for name in chosen:
        path = f"{out_folder.rstrip('/')}/{targets[name]}"
        df = store.table(name)
        n = write_csv(df, path) if fmt == "csv" else write_parquet(df, path)
        rows.append((name, targets[name], n))
    return store.spark.createDataFrame(rows, "table_name string, file_name string, rows bigint")
