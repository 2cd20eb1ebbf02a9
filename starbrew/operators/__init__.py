"""Schema-generic DataFrame operators used by the jobs in ``starbrew.plans``."""

from starbrew.operators.aggregates import (
    ConflictingRowsError,
    count_by,
    distinct_with_copies,
    latest_per_key,
    top_k,
    top_k_per_group,
)
from starbrew.operators.keys import dense_key, running_total
from starbrew.operators.sketches import approx_distinct_by, approx_top_items
from starbrew.operators.lookup import attach_by_key, lookup_key
from starbrew.operators.quality import DuplicateKeyError, assert_unique, duplicate_keys, missing_keys, row_counts
from starbrew.operators.sizing import broadcast_if_small, measure

__all__ = [
    "ConflictingRowsError",
    "approx_distinct_by",
    "approx_top_items",
    "running_total",
    "DuplicateKeyError",
    "assert_unique",
    "attach_by_key",
    "broadcast_if_small",
    "count_by",
    "dense_key",
    "distinct_with_copies",
    "duplicate_keys",
    "latest_per_key",
    "lookup_key",
    "measure",
    "missing_keys",
    "row_counts",
    "top_k",
    "top_k_per_group",
]
