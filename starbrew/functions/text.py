"""Column functions for text cleansing and labelling.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, newlines and other spaces stay."""
    return F.trim(_col(c))


def normalize_category(c: ColumnOrName, ascii_only: bool = False) -> Column:
    """Trim spaces and lower-case. A blank value stays ``''``.

    ``ascii_only`` folds only A-Z, for callers that must not touch other letters.
    """
    trimmed = trim_spaces(c)
    if ascii_only:
        return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.lower(trimmed)


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim spaces and turn the empty text into NULL. The text ``'null'`` is kept."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is empty or only spaces; NULL stays NULL."""
    return trim_spaces(c) == F.lit("")


def extract_prefix(c: ColumnOrName, sep: str = "-") -> Column:
    """Text before the first ``sep``: the whole value without one, ``''`` with a leading one."""
    return F.substring_index(_col(c), sep, 1)


def classify_phone_prefix(code: ColumnOrName) -> Column:
    """Class of a South Korean phone prefix.

    ``010`` is mobile, ``070`` is VoIP, any other code of 2 to 4 ASCII digits starting
    with 0 is geographic, everything else (``+82``, ``''``, a whole undashed number) is
    unknown.
    """
    code = _col(code)
    return (
        F.when(code == "010", F.lit("mobile"))
        .when(code == "070", F.lit("voip"))
        .when(code.rlike("^0[0-9]{1,3}$"), F.lit("geographic"))
        .otherwise(F.lit("unknown"))
    )


def sanitize_name(c: ColumnOrName) -> Column:
    """File-name form of a table name: slash, backslash and space become ``_``."""
    return F.translate(_col(c), "/\\ ", "___")


def highlight_label(key: ColumnOrName, chosen: str, on: str, off: str) -> Column:
    """``on`` where ``key`` equals ``chosen`` exactly, ``off`` elsewhere (NULL included)."""
    return F.when(_col(key) == F.lit(chosen), F.lit(on)).otherwise(F.lit(off))
