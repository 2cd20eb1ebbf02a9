"""Bounded samples of labelled rows, on which the small models of this subpackage are fitted."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def per_label(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About `size` rows of each label, or all where there are fewer; null labels go.

    Rows are chosen by a hash of the key column, so the choice is the same in every run. There
    must be few labels: they are counted on the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    draw = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(_STEPS))
    chosen = [(F.col(label) == r[0]) & (draw < F.lit(int(_STEPS * min(1, size / r[1])))) for r in counts]
    return rows.where(reduce(or_, chosen, F.lit(False)))


def uniform(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` of the rows, or all where there are fewer, chosen by a hash of the key column."""
    total = rows.count()
    draw = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(_STEPS))
    return rows.where(draw < F.lit(int(_STEPS * min(1, size / max(total, 1)))))
