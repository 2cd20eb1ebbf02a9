"""Approximate aggregates for dashboards over very large inputs.

Theta sketches keep every hash until they hold the nominal number of entries, so small
groups are counted exactly and large ones with a bounded relative error, in fixed memory
per group and mergeable map-side. Frequent-item sketches find heavy hitters without a
full group-by of every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the nominal entries: 2^14 entries keep counts exact below 16,384 and give a
# relative standard error near 0.8% above it; 2^16 gives about 0.4%.
DEFAULT_LG_ENTRIES = 14


def sketch_key(cols: list[str]) -> Column:
    """One hashable value for several columns; NULL parts are kept distinct from text."""
    if len(cols) == 1:
        return F.col(cols[0])
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def approx_distinct_by(
    df: DataFrame,
    group: list[str],
    value_cols: list[str],
    out_col: str,
    lg_entries: int = DEFAULT_LG_ENTRIES,
) -> DataFrame:
    """Estimated number of distinct ``value_cols`` tuples per ``group``."""
    value = sketch_key(value_cols)
    return df.groupBy(*group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries)).cast("long").alias(out_col)
    )


def approx_top_items(df: DataFrame, cols: list[str], k: int, count_col: str, tracked: int = 10000) -> DataFrame:
    """About the ``k`` most frequent ``cols`` tuples with estimated counts.

    The frequent-items sketch tracking ``tracked`` items bounds each count error by about
    3.5 / ``tracked`` of the input rows.
    """
    item = F.to_json(F.struct(*[F.col(c) for c in cols]))
    top = df.select(item.alias("item")).agg(
        F.expr(f"approx_top_k(item, {int(k)}, {int(tracked)})").alias("top")
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*cols).schema.fields)
    exploded = top.select(F.explode("top").alias("t"))
    parsed = exploded.select(F.from_json("t.item", schema).alias("p"), F.col("t.count").cast("long").alias(count_col))
    return parsed.select(*[F.col(f"p.`{c}`").alias(c) for c in cols], count_col)
