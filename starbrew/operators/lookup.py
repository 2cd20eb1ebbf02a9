"""Surrogate-key lookups: left equi-joins of a table against a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbrew.operators.sizing import Size, broadcast_if_small


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    key_col: str,
    null_safe: bool = False,
    dim_size: Size | None = None,
) -> DataFrame:
    """Add ``key_col`` from ``dim`` to every row of ``df`` by a left equi-join.

    ``on`` maps columns of ``df`` to columns of ``dim``. With ``null_safe`` a NULL part
    matches a NULL part; otherwise any NULL part leaves the key NULL. The dimension is
    broadcast only when its measured size fits the session threshold. ``dim`` must be
    unique on the joined columns, so the row count of ``df`` is kept.
    """
    right = dim.select(F.col(key_col), *[F.col(d).alias(f"__dim_{d}") for d in on.values()])
    right = broadcast_if_small(right, dim_size)
    conds = []
    for left_col, dim_col in on.items():
        l, r = df[left_col], right[f"__dim_{dim_col}"]
        conds.append(l.eqNullSafe(r) if null_safe else l == r)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = df.join(right, cond, "left")
    return joined.select(*[df[c] for c in df.columns], right[key_col])


def attach_by_key(
    df: DataFrame,
    dim: DataFrame,
    key_col: str,
    columns: dict[str, str],
    dim_size: Size | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``key_col`` and append its ``columns`` under new names.

    ``columns`` maps dimension column names to output names, so shared names such as a
    batch stamp never collide.
    """
    right = dim.select(F.col(key_col).alias("__key"), *[F.col(s).alias(t) for s, t in columns.items()])
    right = broadcast_if_small(right, dim_size)
    joined = df.join(right, df[key_col] == right["__key"], "left")
    return joined.select(*[df[c] for c in df.columns], *[right[t] for t in columns.values()])
