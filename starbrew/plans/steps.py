"""Single steps of the directory jobs, runnable on their own over the input tables.

Each function applies one operator or column function exactly as the jobs use it, so a
step can be inspected, tested or reused without running the whole job around it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbrew.functions.numbers import parse_number
from starbrew.functions.text import (
    blank_to_null,
    extract_prefix,
    highlight_label,
    normalize_category,
    sanitize_name,
    trim_spaces,
)
from starbrew.functions.time import utc_iso_seconds
from starbrew.operators.aggregates import count_by, largest_first, top_k
from starbrew.operators.keys import dense_key
from starbrew.operators.lookup import lookup_key
from starbrew.operators.quality import missing_keys, row_counts
from starbrew.plans.ingest import DEFAULT_SOURCE, raw_layout
from starbrew.plans.layout import KNOWN_RECORD_KEYS, PLACE_COLUMNS, read_table
from starbrew.plans.questions import located_rows
from starbrew.plans.staging import stage_records
from starbrew.plans.star import current_rows, star_ctes, star_from_dir
from starbrew.session import session_time_zone
from starbrew.sources.pages import decode_pages
from starbrew.sources.records import flatten_records
from starbrew.sources.tables import TableStore


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_breweries")


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_records(_raw(spark, data_dir))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(_staged(spark, data_dir)).rows


# Column functions over the raw table.


def run_trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with leading and trailing spaces removed (other white space kept)."""
    return _raw(spark, data_dir).select("id", trim_spaces("name").alias("name"))


def run_normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("id", normalize_category("brewery_type").alias("brewery_type"))


def run_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).select("id", *[blank_to_null(c).alias(c) for c in ("city", "state_province", "country")])


def run_parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return raw.select(
        "id", "latitude", parse_number("latitude").alias("lenient"), parse_number("latitude", strict=True).alias("strict")
    )


def run_extract_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir).where(F.col("phone").isNotNull()).select(
        "brewery_id", "phone", extract_prefix("phone").alias("area_code")
    )


def run_format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response times of the stored pages as ISO-8601 UTC seconds."""
    pages = read_table(spark, data_dir, "api_pages")
    return pages.select("fetch_id", utc_iso_seconds("fetched_at", session_time_zone(spark)).alias("fetched_at_utc"))


def run_sanitize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export file names of the snapshot names (slash, backslash and space to ``_``)."""
    names = read_table(spark, data_dir, "snapshot_lines").select("snapshot_name").distinct()
    return names.select("snapshot_name", sanitize_name("snapshot_name").alias("file_name"))


def run_highlight_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces of the current rows labelled for a chart: one highlighted, the rest plain."""
    provinces = _current(spark, data_dir).where("state_province IS NOT NULL").select("state_province").distinct()
    return provinces.select("state_province", highlight_label("state_province", "Incheon", "orange", "lightgray").alias("colour"))


# Projections and filters.


def run_stamp_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records flattened and stamped with their run's start time and the source label."""
    from starbrew.plans.ingest import run_stamps

    pages = read_table(spark, data_dir, "api_pages")
    records = decode_pages(pages).records.join(run_stamps(pages).select("run_id", "ingested_at_utc"), "run_id")
    flat = flatten_records(records, ["fetch_id", "position", "ingested_at_utc"], "record")
    payload = [c for c in flat.columns if c not in ("fetch_id", "position", "ingested_at_utc", "source")]
    return flat.select("fetch_id", "position", *[F.col(f"`{c}`") for c in payload], "ingested_at_utc", F.lit(DEFAULT_SOURCE).alias("source"))


def run_reorder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened records with the known keys first in their fixed order, the rest after."""
    records = decode_pages(read_table(spark, data_dir, "api_pages")).records
    flat = flatten_records(records, [], "record")
    return flat.select(*raw_layout(flat.columns))


def run_project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key renamed to ``brewery_id``; deprecated and extra columns dropped."""
    raw = _raw(spark, data_dir)
    kept = [c for c in KNOWN_RECORD_KEYS if c not in ("id", "state", "street")]
    return raw.select(F.col("id").alias("brewery_id"), *kept, "ingested_at_utc")


def run_filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).where(F.col("id").isNotNull()).select("id", "ingested_at_utc")


def run_filter_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged(spark, data_dir)
    return staged.where(F.col("brewery_type") != "").select("brewery_id", "brewery_type")


def run_filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_records(read_table(spark, data_dir, "raw_breweries"))
    rows = located_rows(current_rows(staged).rows)
    return rows.where((F.col("country") == "United States") & (F.col("type") == "micro")).select(
        "brewery_id", "state_province"
    )


def run_filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose latitude trims to one of the missing-value texts."""
    raw = _raw(spark, data_dir)
    return raw.where(trim_spaces("latitude").isin("", "null")).select("id", "latitude")


def run_filter_not_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot files that are not partial writes (name not like '%_part.jsonl', any case)."""
    names = read_table(spark, data_dir, "snapshot_lines").select("snapshot_name").distinct()
    return names.where(~F.col("snapshot_name").ilike("%\\_part.jsonl"))


# Joins.


def run_lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_from_dir(spark, data_dir)
    keyed = lookup_key(star.current, star.dim_type, {"brewery_type": "type"}, "type_id", dim_size=star.sizes["dim_type"])
    return keyed.select("brewery_id", "brewery_type", "type_id")


def run_lookup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_from_dir(spark, data_dir)
    keyed = lookup_key(star.current, star.dim_geo, {c: c for c in PLACE_COLUMNS}, "geo_id", dim_size=star.sizes["dim_geo"])
    return keyed.select("brewery_id", *PLACE_COLUMNS, "geo_id")


def run_attach_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct category with the greatest stamp over all current rows."""
    current = _current(spark, data_dir)
    stamp = current.agg(F.max("ingested_at_utc")).first()[0]
    return current.select("brewery_type").distinct().select("brewery_type", F.lit(stamp).alias("ingested_at_utc"))


# Aggregations.


def run_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir).select("brewery_type").distinct()


def run_distinct_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir).select(*PLACE_COLUMNS).distinct()


def run_global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir).agg(F.max("ingested_at_utc").alias("ingested_at_utc"))


def run_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).agg(F.count(F.lit(1)).alias("cnt"))


def run_conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the coordinates of the staged rows in one pass."""
    return missing_keys(_staged(spark, data_dir), {"missing_latitude": "latitude", "missing_longitude": "longitude"})


def run_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(_current(spark, data_dir), ["state_province"], "count")


def run_group_count_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by(_current(spark, data_dir), ["country", "brewery_type"], "count")


def run_filtered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir).where(F.col("brewery_type") == "brewpub").agg(F.count(F.lit(1)).alias("count"))


# Windows, sorts and limits.


def run_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    current = _current(spark, data_dir)
    types = current.where("brewery_type IS NOT NULL").select("brewery_type").distinct()
    return dense_key(types, ["brewery_type"], "key")[0]


def run_surrogate_key_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    places = _current(spark, data_dir).select(*PLACE_COLUMNS).distinct()
    return dense_key(places, PLACE_COLUMNS, "key")[0]


def run_sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_by(_current(spark, data_dir), ["country"], "count")
    return counts.orderBy(*largest_first("count", ["country"]))


def run_sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = count_by(_current(spark, data_dir), ["country"], "count")
    return counts.orderBy(F.col("country").asc())


def run_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k(count_by(_current(spark, data_dir), ["country"], "count"), "count", ["country"], 5)


def run_limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable ten-row preview of the raw table: the smallest ids."""
    return _raw(spark, data_dir).where("id IS NOT NULL").orderBy("id", "ingested_at_utc").limit(10).select(
        "id", "name", "ingested_at_utc"
    )


def run_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four input tables in one result."""
    return row_counts([(t, read_table(spark, data_dir, t)) for t in ("raw_breweries", "api_pages", "snapshot_lines", "brewery_registry")])


# Tables.


def run_materialize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A query's result written as a table (create or replace) and read back."""
    store = TableStore.scratch(spark, "materialize")
    _staged(spark, data_dir).createOrReplaceTempView("staged_rows")
    store.replace(spark.sql("SELECT country, count(*) AS breweries FROM staged_rows GROUP BY country"), "breweries_by_country")
    return store.table("breweries_by_country")


def run_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A published table read back whole."""
    store = TableStore.scratch(spark, "scan")
    store.create(_raw(spark, data_dir), "raw_breweries")
    return store.table("raw_breweries")


# Reference SQL (DuckDB dialect) over the input tables as views.
_NUMBER = "[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_W = star_ctes()

TRIM_TEXT_SQL = "SELECT id, trim(name, ' ') AS name FROM raw_breweries"
NORMALIZE_CATEGORY_SQL = "SELECT id, lower(trim(brewery_type, ' ')) AS brewery_type FROM raw_breweries"
BLANK_TO_NULL_SQL = """SELECT id, nullif(trim(city, ' '), '') AS city, nullif(trim(state_province, ' '), '') AS state_province,
       nullif(trim(country, ' '), '') AS country FROM raw_breweries"""
PARSE_NUMBER_SQL = f"""SELECT id, latitude,
  CASE WHEN latitude IS NULL OR trim(latitude, ' ') IN ('', 'null') THEN NULL
       ELSE coalesce(TRY_CAST(regexp_extract(latitude, '^\\s*({_NUMBER})', 1) AS DOUBLE), 0.0) END AS lenient,
  CASE WHEN regexp_matches(latitude, '^\\s*({_NUMBER})\\s*$')
       THEN TRY_CAST(regexp_extract(latitude, '^\\s*({_NUMBER})\\s*$', 1) AS DOUBLE) END AS strict
FROM raw_breweries"""
EXTRACT_PREFIX_SQL = f"""WITH {_W}
SELECT brewery_id, phone, split_part(phone, '-', 1) AS area_code FROM staged WHERE phone IS NOT NULL"""
FORMAT_TIMESTAMP_SQL = """SELECT fetch_id, strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00') AS fetched_at_utc FROM api_pages"""
SANITIZE_NAME_SQL = """SELECT DISTINCT snapshot_name, replace(replace(replace(snapshot_name, '/', '_'), '\\', '_'), ' ', '_') AS file_name
FROM snapshot_lines"""
HIGHLIGHT_LABEL_SQL = f"""WITH {_W}
SELECT DISTINCT state_province, CASE WHEN state_province = 'Incheon' THEN 'orange' ELSE 'lightgray' END AS colour
FROM current_rows WHERE state_province IS NOT NULL"""
PROJECT_RENAME_SQL = """SELECT id AS brewery_id, name, brewery_type, address_1, address_2, address_3, city, state_province,
       postal_code, country, longitude, latitude, phone, website_url, ingested_at_utc FROM raw_breweries"""
FILTER_NOT_NULL_SQL = "SELECT id, ingested_at_utc FROM raw_breweries WHERE id IS NOT NULL"
FILTER_NOT_BLANK_SQL = f"""WITH {_W}
SELECT brewery_id, brewery_type FROM staged WHERE brewery_type <> ''"""
FILTER_EQUALS_SQL = f"""WITH {_W}
SELECT brewery_id, state_province FROM wide WHERE country = 'United States' AND type = 'micro'"""
FILTER_IN_LIST_SQL = "SELECT id, latitude FROM raw_breweries WHERE trim(latitude, ' ') IN ('', 'null')"
FILTER_NOT_LIKE_SQL = "SELECT DISTINCT snapshot_name FROM snapshot_lines WHERE NOT (snapshot_name ILIKE '%\\_part.jsonl' ESCAPE '\\')"
LOOKUP_KEY_SQL = f"""WITH {_W}
SELECT c.brewery_id, c.brewery_type, t.type_id FROM current_rows c LEFT JOIN dim_type t ON t.type = c.brewery_type"""
LOOKUP_COMPOSITE_KEY_SQL = f"""WITH {_W}
SELECT c.brewery_id, c.country, c.state_province, c.city, g.geo_id FROM current_rows c
LEFT JOIN dim_geo g ON g.country = c.country AND g.state_province = c.state_province AND g.city = c.city"""
ATTACH_SCALAR_SQL = f"""WITH {_W}
SELECT DISTINCT brewery_type, (SELECT max(ingested_at_utc) FROM current_rows) AS ingested_at_utc FROM current_rows"""
DISTINCT_VALUES_SQL = f"WITH {_W}\nSELECT DISTINCT brewery_type FROM current_rows"
DISTINCT_TUPLES_SQL = f"WITH {_W}\nSELECT DISTINCT country, state_province, city FROM current_rows"
GLOBAL_MAX_SQL = f"WITH {_W}\nSELECT max(ingested_at_utc) AS ingested_at_utc FROM staged"
COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS cnt FROM raw_breweries"
CONDITIONAL_SUM_SQL = f"""WITH {_W}
SELECT CAST(sum(CASE WHEN latitude IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_latitude,
       CAST(sum(CASE WHEN longitude IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_longitude FROM staged"""
GROUP_COUNT_SQL = f"""WITH {_W}
SELECT state_province, CAST(count(*) AS BIGINT) AS count FROM current_rows WHERE state_province IS NOT NULL GROUP BY 1"""
GROUP_COUNT_MULTI_SQL = f"""WITH {_W}
SELECT country, brewery_type, CAST(count(*) AS BIGINT) AS count FROM current_rows
WHERE country IS NOT NULL AND brewery_type IS NOT NULL GROUP BY 1, 2"""
FILTERED_COUNT_SQL = f"WITH {_W}\nSELECT CAST(count(*) AS BIGINT) AS count FROM current_rows WHERE brewery_type = 'brewpub'"
SURROGATE_KEY_SQL = f"""WITH {_W}
SELECT CAST(row_number() OVER (ORDER BY brewery_type) AS BIGINT) AS key, brewery_type
FROM (SELECT DISTINCT brewery_type FROM current_rows WHERE brewery_type IS NOT NULL)"""
SURROGATE_KEY_COMPOSITE_SQL = f"""WITH {_W}
SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, state_province NULLS FIRST, city NULLS FIRST) AS BIGINT) AS key,
       country, state_province, city
FROM (SELECT DISTINCT country, state_province, city FROM current_rows)"""
SORT_DESC_SQL = f"""WITH {_W}
SELECT country, CAST(count(*) AS BIGINT) AS count FROM current_rows WHERE country IS NOT NULL GROUP BY 1 ORDER BY count DESC, country"""
SORT_ASC_SQL = f"""WITH {_W}
SELECT country, CAST(count(*) AS BIGINT) AS count FROM current_rows WHERE country IS NOT NULL GROUP BY 1 ORDER BY country"""
TOP_K_SQL = SORT_DESC_SQL + " LIMIT 5"
LIMIT_ROWS_SQL = "SELECT id, name, ingested_at_utc FROM raw_breweries WHERE id IS NOT NULL ORDER BY id, ingested_at_utc LIMIT 10"
UNION_ALL_SQL = """SELECT 'raw_breweries' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM raw_breweries
UNION ALL SELECT 'api_pages', CAST(count(*) AS BIGINT) FROM api_pages
UNION ALL SELECT 'snapshot_lines', CAST(count(*) AS BIGINT) FROM snapshot_lines
UNION ALL SELECT 'brewery_registry', CAST(count(*) AS BIGINT) FROM brewery_registry"""
MATERIALIZE_QUERY_SQL = f"""WITH {_W}
SELECT country, CAST(count(*) AS BIGINT) AS breweries FROM staged GROUP BY country"""
TABLE_SCAN_SQL = "SELECT * FROM raw_breweries"
