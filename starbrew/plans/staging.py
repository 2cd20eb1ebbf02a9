"""Staging: cleanse raw directory rows column by column.

One narrow projection and filter over the raw table; no shuffle, no deduplication. The
key is kept as it came (an empty or padded id passes), rows without a key are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbrew.functions.numbers import parse_number
from starbrew.functions.text import blank_to_null, normalize_category, trim_spaces
from starbrew.plans.layout import STAGING_TABLE, read_table
from starbrew.sources.tables import TableStore

# Columns that are trimmed and turned from '' into NULL.
BLANK_TO_NULL_COLUMNS = [
    "city", "state_province", "country", "postal_code",
    "address_1", "address_2", "address_3", "phone", "website_url",
]


def _text(raw: DataFrame, name: str):
    return F.col(name) if name in raw.columns else F.lit(None).cast("string")


def stage_records(raw: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Staging rows of a raw directory table.

    ``strict`` turns every coordinate that is not wholly a number into NULL instead of
    reading its leading number (or 0.0). ``keep`` columns (lineage) are passed through
    in front.
    """
    cleaned = {
        "brewery_id": F.col("id"),
        "name": trim_spaces(_text(raw, "name")),
        "brewery_type": normalize_category(_text(raw, "brewery_type")),
        **{c: blank_to_null(_text(raw, c)) for c in BLANK_TO_NULL_COLUMNS},
        "latitude": parse_number(_text(raw, "latitude").cast("string"), strict=strict),
        "longitude": parse_number(_text(raw, "longitude").cast("string"), strict=strict),
        "ingested_at_utc": _text(raw, "ingested_at_utc"),
    }
    order = [
        "brewery_id", "name", "brewery_type", "city", "state_province", "country", "postal_code",
        "latitude", "longitude", "address_1", "address_2", "address_3", "phone", "website_url",
        "ingested_at_utc",
    ]
    lineage = [F.col(c) for c in (keep or [])]
    return raw.where(F.col("id").isNotNull()).select(*lineage, *[cleaned[c].alias(c) for c in order])


def run_stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table of ``raw_breweries``, lenient coordinates."""
    store = TableStore.scratch(spark, "staging")
    store.create(stage_records(read_table(spark, data_dir, "raw_breweries")), STAGING_TABLE)
    return store.table(STAGING_TABLE)


def run_stage_records_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table of ``raw_breweries``, coordinates only when wholly numbers."""
    store = TableStore.scratch(spark, "staging")
    store.create(stage_records(read_table(spark, data_dir, "raw_breweries"), strict=True), STAGING_TABLE)
    return store.table(STAGING_TABLE)


# Reference SQL (DuckDB dialect) for staging over a view named raw_breweries.
LENIENT_COORDINATE_SQL = """CASE WHEN {c} IS NULL OR trim({c}, ' ') IN ('', 'null') THEN NULL
       ELSE coalesce(TRY_CAST(regexp_extract({c}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) END"""
STRICT_COORDINATE_SQL = """CASE WHEN regexp_matches({c}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$')
       THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*$', 1) AS DOUBLE) END"""


def staging_sql(strict: bool = False) -> str:
    coord = STRICT_COORDINATE_SQL if strict else LENIENT_COORDINATE_SQL
    return f"""SELECT
  id AS brewery_id,
  trim(name, ' ') AS name,
  lower(trim(brewery_type, ' ')) AS brewery_type,
  nullif(trim(city, ' '), '') AS city,
  nullif(trim(state_province, ' '), '') AS state_province,
  nullif(trim(country, ' '), '') AS country,
  nullif(trim(postal_code, ' '), '') AS postal_code,
  {coord.format(c='latitude')} AS latitude,
  {coord.format(c='longitude')} AS longitude,
  nullif(trim(address_1, ' '), '') AS address_1,
  nullif(trim(address_2, ' '), '') AS address_2,
  nullif(trim(address_3, ' '), '') AS address_3,
  nullif(trim(phone, ' '), '') AS phone,
  nullif(trim(website_url, ' '), '') AS website_url,
  ingested_at_utc
FROM raw_breweries
WHERE id IS NOT NULL"""


STAGE_RECORDS_SQL = staging_sql()
STAGE_RECORDS_STRICT_SQL = staging_sql(strict=True)
