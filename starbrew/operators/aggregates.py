"""Grouping operators: counts, top-k, exact-repeat collapse and latest row per key.

Every operator here is a plain Spark aggregation, so map-side partial aggregation folds
hot keys before the shuffle and no group is ever collected into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbrew.session import materialize, new_work_folder


def count_by(df: DataFrame, keys: list[str], count_col: str = "count", keep_nulls: bool = False) -> DataFrame:
    """Rows per key; groups with a NULL key part are dropped unless ``keep_nulls``."""
    if not keep_nulls:
        df = df.where(_all_not_null(keys))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def _all_not_null(cols: list[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def largest_first(count_col: str, keys: list[str]) -> list[Column]:
    """Descending count, ties broken by the keys ascending in code-point order."""
    return [F.col(count_col).desc(), *[F.col(k).asc_nulls_first() for k in keys]]


def top_k(counts: DataFrame, count_col: str, keys: list[str], k: int) -> DataFrame:
    """The ``k`` largest groups; a fixed tie-break decides who makes the cut."""
    return counts.orderBy(*largest_first(count_col, keys)).limit(k)


def top_k_per_group(
    counts: DataFrame, group: list[str], count_col: str, keys: list[str], k: int, position_col: str = "position"
) -> DataFrame:
    """Per ``group``, the ``k`` largest rows of an already aggregated table, numbered from 1."""
    w = Window.partitionBy(*group).orderBy(*largest_first(count_col, keys))
    return counts.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)


def position_by(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Number a small, already reduced result (a top-k or a per-province table) from 1."""
    return df.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))


def distinct_with_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """One row per distinct row, comparing every column with NULL equal to NULL."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies_col))


class ConflictingRowsError(ValueError):
    """Two different rows claim to be the latest for the same key."""

    def __init__(self, key: str, examples: list, total: int, table: str):
        self.key = key
        self.examples = examples
        self.total = total
        self.table = table
        named = ", ".join(map(repr, examples)) + (", ..." if total > len(examples) else "")
        super().__init__(
            f"{total} {key} value(s) have different rows in their latest batch: {named}. All are listed in {table}"
        )


@dataclass
class LatestRows:
    rows: DataFrame
    quarantine: DataFrame
    count: int
    greatest_order: object


def latest_per_key(
    df: DataFrame,
    key: str,
    order_col: str,
    examples: int = 1000,
) -> LatestRows:
    """Current row per ``key``: the row with the greatest ``order_col``.

    Rows whose key is blank (empty or only spaces) are set aside in ``quarantine``. Rows
    identical in every column collapse to one. If a key still has two different rows at
    its greatest ``order_col``, :class:`ConflictingRowsError` is raised naming
    those keys and a table that lists them all, and nothing is returned.

    Two aggregations do the work, both with map-side partial aggregation, so a key that
    holds a large share of the rows is folded before it is shuffled: per (key, order)
    the smallest and largest whole row (equal exactly when all its rows are identical),
    then per key the pair with the greatest order value. The result is written once to
    the shared folder, observing the number of conflicts and the greatest order value
    in the same pass, because every downstream table reads it.
    """
    cols = df.columns
    blank = F.trim(F.col(key)) == ""
    quarantine = df.where(blank | F.col(key).isNull())
    valid = df.where(~blank)
    row = F.struct(*[F.col(f"`{c}`") for c in cols])
    per_batch = valid.groupBy(key, order_col).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    latest = per_batch.groupBy(key).agg(
        F.max_by(F.struct("lo", "hi"), F.col(order_col)).alias("b")
    ).select(
        *[F.col(f"b.lo.`{c}`").alias(c) for c in cols],
        (~F.col("b.lo").eqNullSafe(F.col("b.hi"))).alias("__conflict"),
    )
    stored, metrics = materialize(
        latest,
        "latest-per-key",
        [
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("__conflict").cast("long")).alias("conflicts"),
            F.max(F.col(order_col)).alias("greatest"),
        ],
    )
    if metrics.get("conflicts"):
        listed = new_work_folder(df.sparkSession, "conflicting-keys")
        stored.where("__conflict").select(key).write.parquet(listed)
        bad = df.sparkSession.read.parquet(listed)
        sample = [r[key] for r in bad.orderBy(key).limit(examples).collect()]
        raise ConflictingRowsError(key, sample, int(metrics["conflicts"]), listed)
    return LatestRows(stored.drop("__conflict"), quarantine, int(metrics["rows"]), metrics.get("greatest"))
