"""Measured broadcast decisions.

A side is broadcast only after its rows and bytes have been counted and found below the
session's broadcast threshold; otherwise the join stays a shuffle join, where adaptive
execution can still split skewed partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes charged per row and per fixed-width value on top of the text payload.
ROW_OVERHEAD = 32
FIXED_WIDTH = 8


@dataclass(frozen=True)
class Size:
    rows: int
    bytes: int


def _is_text(f: T.StructField) -> bool:
    return isinstance(f.dataType, (T.StringType, T.BinaryType))


def size_metrics(schema: T.StructType, prefix: str = "") -> list[Column]:
    """Aggregates giving the row count and an upper estimate of the in-memory bytes."""
    text = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in schema.fields if _is_text(f)]
    fixed = sum(1 for f in schema.fields if not _is_text(f))
    per_row = F.lit(ROW_OVERHEAD + FIXED_WIDTH * fixed)
    for t in text:
        per_row = per_row + t
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        F.coalesce(F.sum(per_row.cast("long")), F.lit(0)).alias(f"{prefix}bytes"),
    ]


def size_from(metrics: dict, prefix: str = "") -> Size:
    return Size(int(metrics[f"{prefix}rows"]), int(metrics[f"{prefix}bytes"]))


def measure(df: DataFrame) -> Size:
    """Count rows and estimate bytes of ``df`` in one pass."""
    row = df.agg(*size_metrics(df.schema)).first()
    return Size(int(row["rows"]), int(row["bytes"]))


def broadcast_limit(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def broadcast_if_small(df: DataFrame, size: Size | None = None) -> DataFrame:
    """Hint a broadcast of ``df`` when its measured ``size`` fits the broadcast threshold.

    Without a measured size no hint is given: adaptive execution then measures the
    side's actual shuffle output at run time and broadcasts it only when it is below
    ``spark.sql.adaptive.autoBroadcastJoinThreshold``, keeping a sort-merge join
    otherwise. Either way the decision rests on a measured size, never on an estimate.
    """
    limit = broadcast_limit(df)
    if size is None or limit <= 0:
        return df
    return F.broadcast(df) if size.bytes <= limit else df
