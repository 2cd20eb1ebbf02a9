"""Column-level functions: cleansing, parsing, formatting and labelling."""

from starbrew.functions.numbers import number_outcome, parse_number
from starbrew.functions.text import (
    blank_to_null,
    classify_phone_prefix,
    extract_prefix,
    highlight_label,
    normalize_category,
    sanitize_name,
    trim_spaces,
)
from starbrew.functions.time import utc_compact_stamp, utc_iso_seconds

__all__ = [
    "blank_to_null",
    "classify_phone_prefix",
    "extract_prefix",
    "highlight_label",
    "normalize_category",
    "number_outcome",
    "parse_number",
    "sanitize_name",
    "trim_spaces",
    "utc_compact_stamp",
    "utc_iso_seconds",
]
