"""Dense, ordered surrogate keys and running totals.

``row_number()`` over a window with no partition moves every row into one task. Here the
rows are range-partitioned on the order columns and sorted inside each range; while the
ranges are written once to the shared folder, each row records its range and its position
inside it. Afterwards one count per range reaches the driver, and a row's key is the number
of rows in all earlier ranges plus its position. Adaptive execution joins small ranges, so a
small table makes one.

The same pass can check that the order columns are unique (equal keys always fall into the
same range), and it measures the result, so callers can decide on a broadcast without
another scan.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbrew.operators.quality import assert_unique
from starbrew.operators.sizing import FIXED_WIDTH, Size, size_from, size_metrics
from starbrew.session import materialize

_RANGE = "__range"
_POS = "__pos"

def _ordering(cols: list[str]):
    # NULL before any text, text in code-point (binary) order: Spark's ascending default.
    return [F.col(c).asc_nulls_first() for c in cols]


def _cols(df: DataFrame):
    return [F.col(f"`{c}`") for c in df.columns]


def dense_key(
    df: DataFrame, order_cols: list[str], key_col: str, partitions: int | None = None, unique_check: str | None = None
) -> tuple[DataFrame, Size]:
    """Add ``key_col``: the 1-based position of each row in ascending ``order_cols`` order.

    Keys are exactly 1..n with no gaps whatever the partitioning. With ``unique_check``
    set, repeated order values raise :class:`~starbrew.operators.quality.DuplicateKeyError`
    under that check name (NULL parts compare equal); otherwise ties get distinct keys in
    an unspecified order, as with ``row_number``. Returns the keyed rows (key first,
    then the columns of ``df``), read from the materialised copy, and their size.
    """
    order = _ordering(order_cols)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # Within a task, monotonically_increasing_id counts rows in iteration order with the
    # partition index in its upper 31 bits; removing that index leaves the position.
    tagged = ranged.sortWithinPartitions(*order).select(
        F.spark_partition_id().alias(_RANGE),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
        *_cols(df),
    )
    stored, seen = materialize(tagged, "dense-key", size_metrics(df.schema))
    # At most one row per range reaches the driver: a proven bound.
    counts = [F.count(F.lit(1)).alias("n")]
    if unique_check:
        counts.append(F.count_distinct(F.struct(*[F.col(c) for c in order_cols])).alias("keys"))
    offsets, running = [], 0
    for r in sorted(stored.groupBy(_RANGE).agg(*counts).collect(), key=lambda r: r[_RANGE]):
        offsets.append((F.lit(r[_RANGE]), F.lit(running).cast("long")))
        running += r["n"]
        if unique_check and r["n"] != r["keys"]:
            assert_unique(df, order_cols, unique_check, nulls_exempt=False)
    offset = F.create_map(*chain.from_iterable(offsets))[F.col(_RANGE)] if offsets else F.lit(0).cast("long")
    keyed = stored.select((offset + F.col(_POS) + F.lit(1)).cast("long").alias(key_col), *_cols(df))
    size = size_from(seen)
    return keyed, Size(size.rows, size.bytes + FIXED_WIDTH * size.rows)


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``order`` within each group (ties in an unspecified order). Groups are
    streamed one after the other and never held whole; meant for reduced tables, such as one
    row per page.
    """
    before = Window.partitionBy(*group).orderBy(*_ordering(order)).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out_col, F.coalesce(F.sum(value).over(before), F.lit(0)).cast("long"))
