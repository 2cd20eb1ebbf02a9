"""Data-quality operators: key uniqueness, lookup coverage and row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A key that must be unique occurs more than once."""

    def __init__(self, check: str, keys: list[str], examples: list[tuple], total: int):
        self.check = check
        self.keys = keys
        self.examples = examples
        self.total = total
        shown = ", ".join(repr(e if len(e) > 1 else e[0]) for e in examples)
        super().__init__(
            f"{check}: {total} value(s) of ({', '.join(keys)}) occur more than once, e.g. {shown}"
        )


def duplicate_keys(
    df: DataFrame, keys: list[str], count_col: str = "n", nulls_exempt: bool = True
) -> DataFrame:
    """Every key value held by two or more rows, with its row count.

    Keys with a NULL part are exempt, as in a unique index, unless ``nulls_exempt`` is
    False; then NULL parts compare equal. Text compares exactly.
    """
    present = df.select(*keys)
    if nulls_exempt:
        present = present.dropna(subset=keys)
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def duplicate_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key is held by two or more rows, unchanged; NULL parts exempt a row."""
    repeated = duplicate_keys(df, keys).drop("n")
    return df.join(repeated, keys, "left_semi")


def assert_unique(
    df: DataFrame, keys: list[str], check: str, examples: int = 20, nulls_exempt: bool = True
) -> None:
    """Raise :class:`DuplicateKeyError` naming some repeated keys if any key repeats.

    Only a bounded sample of the offending keys reaches the driver.
    """
    present = df.select(*keys)
    if nulls_exempt:
        present = present.dropna(subset=keys)
    # Fast path: one aggregation comparing the row count with the distinct key count.
    # A struct is never NULL itself, so NULL parts count as equal here.
    counts = present.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*keys)).alias("keys")
    ).first()
    if counts["rows"] == counts["keys"]:
        return
    dups = duplicate_keys(df, keys, nulls_exempt=nulls_exempt)
    sample = dups.orderBy(*keys).limit(examples).collect()
    if sample:
        total = dups.count() if len(sample) == examples else len(sample)
        raise DuplicateKeyError(check, keys, [tuple(r[k] for k in keys) for r in sample], total)


def missing_keys(df: DataFrame, key_cols: dict[str, str]) -> DataFrame:
    """One row counting NULLs per key column; NULL counts over an empty input.

    ``key_cols`` maps output names to key columns. A ``sum`` of 0/1 flags gives NULL
    over an empty input (nothing was checked), where ``count_if`` would give 0.
    """
    return df.agg(
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(name) for name, c in key_cols.items()]
    )


def row_counts(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, cnt)`` for each named DataFrame, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("table_name"), F.col("cnt"))
        for name, df in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
