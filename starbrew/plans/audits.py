"""Quality checks and profiles of the raw loads and the modelled tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbrew.functions.numbers import number_outcome
from starbrew.functions.text import blank_to_null, normalize_category
from starbrew.operators.aggregates import distinct_with_copies
from starbrew.operators.quality import duplicate_key_rows, duplicate_keys, missing_keys, row_counts
from starbrew.operators.sizing import broadcast_if_small
from starbrew.operators.sketches import approx_distinct_by, approx_top_items
from starbrew.plans.layout import GEO_TABLE, PLACE_COLUMNS, STAGING_COLUMNS, STAGING_TABLE, TYPE_TABLE, FACT_TABLE, read_table
from starbrew.plans.staging import STAGE_RECORDS_SQL, stage_records
from starbrew.plans.star import StarSchema, current_rows, model_star, star_ctes, star_from_dir


def row_count_report(star: StarSchema) -> DataFrame:
    """Row counts of staging and the three star tables; fact against staging shows repeats."""
    return row_counts(
        [(STAGING_TABLE, star.staging), (TYPE_TABLE, star.dim_type), (GEO_TABLE, star.dim_geo), (FACT_TABLE, star.fact)]
    )


def missing_key_audit(fact: DataFrame) -> DataFrame:
    """How many fact rows failed the category lookup and how many the place lookup."""
    return missing_keys(fact, {"missing_type": "type_id", "missing_geo": "geo_id"})


def missing_key_rows(keyed: DataFrame) -> DataFrame:
    """Each row without a category or place key, with the reason the place lookup failed."""
    failed = keyed.where(F.col("type_id").isNull() | F.col("geo_id").isNull())
    reason = (
        F.when(F.col("geo_id").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("country").isNull(), F.lit("no country"))
        .otherwise(F.lit("partial place"))
    )
    return failed.select(
        "brewery_id",
        F.col("type_id").isNull().alias("missing_type"),
        F.col("geo_id").isNull().alias("missing_geo"),
        reason.alias("geo_reason"),
    )


def unreferenced_places(dim_geo: DataFrame, fact: DataFrame) -> DataFrame:
    """Place rows no fact row points at.

    The fact side is first reduced to its distinct keys (at most one row per place), so
    the anti join never moves the fact rows themselves.
    """
    used = fact.where(F.col("geo_id").isNotNull()).select("geo_id").distinct()
    return dim_geo.join(used, "geo_id", "left_anti").select("geo_id", "city", "state_province", "country")


def category_variants(raw: DataFrame) -> DataFrame:
    """Raw spellings of a category that fold into the same cleaned category."""
    spelled = raw.where(F.col("id").isNotNull() & F.col("brewery_type").isNotNull())
    counts = spelled.groupBy(F.col("brewery_type").alias("raw_type")).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("type", normalize_category("raw_type"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("type"))
    return counts.withColumn("spellings", spellings).where("spellings >= 2").select("type", "raw_type", "rows")


def coordinate_audit(raw: DataFrame) -> DataFrame:
    """How each raw coordinate text parses, counted per cleaned country and coordinate."""
    rows = raw.where(F.col("id").isNotNull()).select(
        blank_to_null("country").alias("country"),
        F.explode(
            F.array(
                F.struct(F.lit("latitude").alias("coordinate"), F.col("latitude").cast("string").alias("value")),
                F.struct(F.lit("longitude").alias("coordinate"), F.col("longitude").cast("string").alias("value")),
            )
        ).alias("c"),
    )
    outcomes = rows.select("country", F.col("c.coordinate").alias("coordinate"), number_outcome("c.value").alias("outcome"))
    return outcomes.groupBy("country", "coordinate", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def batch_row_counts(raw: DataFrame) -> DataFrame:
    """Per load batch: rows, distinct ids, NULL ids and rows that repeat another row whole.

    Whole repeats are folded by one aggregation over all columns (map-side first, so a
    batch loaded twice collapses before the shuffle), then summed per batch.
    """
    distinct = distinct_with_copies(raw, "copies")
    return distinct.groupBy("ingested_at_utc", "source").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("copies"))), F.lit(0)).cast("long").alias("null_ids"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
    )


def batch_changes(staged: DataFrame) -> DataFrame:
    """Members added, removed or changed between consecutive batches.

    A member's value in a batch is the set of its staged rows without the stamp. Sets
    are compared row by row with a full outer join of each batch against the one before
    on (batch, id, row), so no member's rows are ever gathered into one list.
    """
    payload = [c for c in STAGING_COLUMNS if c not in ("brewery_id", "ingested_at_utc")]
    rows = staged.select("ingested_at_utc", "brewery_id", F.struct(*payload).alias("row")).distinct()
    batches = staged.select("ingested_at_utc").distinct()
    # One row per batch; numbering them in order is a window over a small table.
    batches = batches.withColumn("seq", F.row_number().over(Window.orderBy("ingested_at_utc")))
    batches = broadcast_if_small(batches)
    numbered = rows.join(batches, "ingested_at_utc").select("seq", "brewery_id", "row")
    later = numbered.select("seq", "brewery_id", "row", F.lit(True).alias("in_later"))
    earlier = numbered.select((F.col("seq") + 1).alias("seq"), "brewery_id", "row", F.lit(True).alias("in_earlier"))
    paired = later.join(earlier, ["seq", "brewery_id", "row"], "full_outer")
    per_member = paired.groupBy("seq", "brewery_id").agg(
        F.max(F.coalesce("in_later", F.lit(False))).alias("later"),
        F.max(F.coalesce("in_earlier", F.lit(False))).alias("earlier"),
        F.max(F.col("in_later").isNull() | F.col("in_earlier").isNull()).alias("differs"),
    )
    change = (
        F.when(F.col("later") & ~F.col("earlier"), F.lit("added"))
        .when(~F.col("later") & F.col("earlier"), F.lit("removed"))
        .when(F.col("differs"), F.lit("changed"))
    )
    out = per_member.where(F.col("seq") > 1).withColumn("change", change).where(F.col("change").isNotNull())
    # seq beyond the last batch carries only the last batch's rows shifted forward.
    out = out.join(batches.select("seq", "ingested_at_utc"), "seq")
    return out.select("ingested_at_utc", "brewery_id", "change")


def conflicting_latest_rows(staged: DataFrame) -> DataFrame:
    """Ids whose latest batch holds different rows, with the columns that differ.

    The drill-down behind a failed current-rows build. Per (id, batch): the number of
    distinct rows and, per column, whether its smallest and largest value differ (NULL
    counts as a value); then per id only its latest batch is kept. Aggregations only, so
    a key holding many rows is folded map-side.
    """
    compared = [c for c in STAGING_COLUMNS if c not in ("brewery_id", "ingested_at_utc")]
    valid = staged.where(F.trim("brewery_id") != "")
    per_batch = valid.groupBy("brewery_id", "ingested_at_utc").agg(
        F.count_distinct(F.struct(*compared)).alias("variants"),
        *[(F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"d_{c}") for c in compared],
    )
    differing = F.array_compact(F.array(*[F.when(F.col(f"d_{c}"), F.lit(c)) for c in compared]))
    latest = per_batch.groupBy("brewery_id").agg(
        F.max_by(F.struct("ingested_at_utc", "variants", differing.alias("cols")), F.col("ingested_at_utc")).alias("l")
    )
    return latest.where(F.col("l.variants") > 1).select(
        "brewery_id",
        F.col("l.ingested_at_utc").alias("ingested_at_utc"),
        F.col("l.variants").alias("variants"),
        F.col("l.cols").alias("differing_columns"),
    )


def coordinate_outliers(current: DataFrame) -> DataFrame:
    """Current rows whose parsed coordinates fall outside the valid ranges."""
    bad_lat = F.coalesce(F.abs("latitude") > 90, F.lit(False))
    bad_lon = F.coalesce(F.abs("longitude") > 180, F.lit(False))
    return current.where(bad_lat | bad_lon).select(
        "brewery_id", "latitude", "longitude", bad_lat.alias("bad_latitude"), bad_lon.alias("bad_longitude")
    )


def run_conflicting_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_latest_rows(stage_records(read_table(spark, data_dir, "raw_breweries")))


def run_coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinate_outliers(_current(spark, data_dir))


def run_row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_count_report(star_from_dir(spark, data_dir))


def run_missing_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_key_audit(star_from_dir(spark, data_dir).fact)


def run_missing_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_key_rows(star_from_dir(spark, data_dir).keyed)


def run_unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_records(read_table(spark, data_dir, "raw_breweries"))
    return duplicate_keys(staged, ["brewery_id"], "n")


def run_unreferenced_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    star = star_from_dir(spark, data_dir)
    return unreferenced_places(star.dim_geo, star.fact)


def run_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_variants(read_table(spark, data_dir, "raw_breweries"))


def run_coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinate_audit(read_table(spark, data_dir, "raw_breweries"))


def run_batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_row_counts(read_table(spark, data_dir, "raw_breweries"))


def run_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_changes(stage_records(read_table(spark, data_dir, "raw_breweries")))


def run_distinct_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_with_copies(read_table(spark, data_dir, "raw_breweries"), "copies")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(stage_records(read_table(spark, data_dir, "raw_breweries"))).rows


def _placed(current: DataFrame) -> DataFrame:
    return current.where(
        F.col("country").isNotNull() & F.col("state_province").isNotNull() & F.col("city").isNotNull()
    )


def run_approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_by(_placed(_current(spark, data_dir)), ["country"], ["state_province", "city"], "places")


def run_approx_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_items(_placed(_current(spark, data_dir)), ["country", "state_province", "city"], 10, "breweries")


def run_approx_distinct_ids_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_breweries").where(F.col("id").isNotNull())
    return approx_distinct_by(raw, ["ingested_at_utc"], ["id"], "ids", lg_entries=16)


# Reference SQL (DuckDB dialect) over a view named raw_breweries.
_W = star_ctes()

ROW_COUNT_REPORT_SQL = f"""WITH {_W}
SELECT 'stg_breweries' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM staged
UNION ALL SELECT 'dim_type', CAST(count(*) AS BIGINT) FROM dim_type
UNION ALL SELECT 'dim_geo', CAST(count(*) AS BIGINT) FROM dim_geo
UNION ALL SELECT 'dim_brewery', CAST(count(*) AS BIGINT) FROM dim_brewery"""

MISSING_KEY_AUDIT_SQL = f"""WITH {_W}
SELECT CAST(sum(CASE WHEN type_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_type,
       CAST(sum(CASE WHEN geo_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_geo
FROM dim_brewery"""

MISSING_KEY_ROWS_SQL = f"""WITH {_W}
SELECT f.brewery_id, f.type_id IS NULL AS missing_type, f.geo_id IS NULL AS missing_geo,
       CASE WHEN f.geo_id IS NOT NULL THEN NULL WHEN c.country IS NULL THEN 'no country' ELSE 'partial place' END AS geo_reason
FROM dim_brewery f JOIN current_rows c ON c.brewery_id = f.brewery_id
WHERE f.type_id IS NULL OR f.geo_id IS NULL"""

UNIQUE_KEY_CHECK_SQL = f"""WITH staged AS ({STAGE_RECORDS_SQL})
SELECT brewery_id, CAST(count(*) AS BIGINT) AS n FROM staged WHERE brewery_id IS NOT NULL
GROUP BY brewery_id HAVING count(*) > 1"""

UNREFERENCED_GEO_SQL = f"""WITH {_W}
SELECT geo_id, city, state_province, country FROM dim_geo
WHERE geo_id NOT IN (SELECT geo_id FROM dim_brewery WHERE geo_id IS NOT NULL)"""

CATEGORY_VARIANTS_SQL = """WITH counts AS (
  SELECT brewery_type AS raw_type, lower(trim(brewery_type, ' ')) AS type, CAST(count(*) AS BIGINT) AS rows
  FROM raw_breweries WHERE id IS NOT NULL AND brewery_type IS NOT NULL GROUP BY brewery_type
)
SELECT type, raw_type, rows FROM counts QUALIFY count(*) OVER (PARTITION BY type) >= 2"""

_NUMBER = "[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
COORDINATE_AUDIT_SQL = f"""WITH v AS (
  SELECT nullif(trim(country, ' '), '') AS country, 'latitude' AS coordinate, latitude AS value FROM raw_breweries WHERE id IS NOT NULL
  UNION ALL
  SELECT nullif(trim(country, ' '), ''), 'longitude', longitude FROM raw_breweries WHERE id IS NOT NULL
)
SELECT country, coordinate,
       CASE WHEN value IS NULL OR trim(value, ' ') IN ('', 'null') THEN 'missing'
            WHEN regexp_matches(value, '^\\s*({_NUMBER})\\s*$') THEN 'number'
            WHEN regexp_extract(value, '^\\s*({_NUMBER})', 1) <> '' THEN 'prefix'
            ELSE 'zero' END AS outcome,
       CAST(count(*) AS BIGINT) AS rows
FROM v GROUP BY ALL"""

BATCH_ROW_COUNTS_SQL = """WITH d AS (SELECT *, count(*) AS copies FROM raw_breweries GROUP BY ALL)
SELECT ingested_at_utc, source, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS ids,
       CAST(coalesce(sum(CASE WHEN id IS NULL THEN copies END), 0) AS BIGINT) AS null_ids,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY ingested_at_utc, source"""

DISTINCT_RAW_ROWS_SQL = """SELECT *, CAST(count(*) AS BIGINT) AS copies FROM raw_breweries GROUP BY ALL"""

BATCH_CHANGES_SQL = f"""WITH staged AS ({STAGE_RECORDS_SQL}),
rows AS (
  SELECT DISTINCT ingested_at_utc, brewery_id,
         struct_pack(name, brewery_type, city, state_province, country, postal_code, latitude, longitude,
                     address_1, address_2, address_3, phone, website_url) AS row
  FROM staged
),
batches AS (SELECT ingested_at_utc, row_number() OVER (ORDER BY ingested_at_utc) AS seq FROM (SELECT DISTINCT ingested_at_utc FROM staged)),
numbered AS (SELECT b.seq, r.brewery_id, r.row FROM rows r JOIN batches b USING (ingested_at_utc)),
paired AS (
  SELECT coalesce(l.seq, e.seq + 1) AS seq, coalesce(l.brewery_id, e.brewery_id) AS brewery_id,
         l.seq IS NOT NULL AS in_later, e.seq IS NOT NULL AS in_earlier
  FROM numbered l FULL OUTER JOIN numbered e
    ON l.seq = e.seq + 1 AND l.brewery_id = e.brewery_id AND l.row IS NOT DISTINCT FROM e.row
),
per_member AS (
  SELECT seq, brewery_id, bool_or(in_later) AS later, bool_or(in_earlier) AS earlier,
         bool_or(NOT in_later OR NOT in_earlier) AS differs
  FROM paired GROUP BY seq, brewery_id
)
SELECT b.ingested_at_utc, p.brewery_id,
       CASE WHEN later AND NOT earlier THEN 'added' WHEN earlier AND NOT later THEN 'removed' ELSE 'changed' END AS change
FROM per_member p JOIN batches b ON b.seq = p.seq
WHERE p.seq > 1 AND (NOT later OR NOT earlier OR differs)"""

_COMPARED = [c for c in STAGING_COLUMNS if c not in ("brewery_id", "ingested_at_utc")]
CONFLICTING_LATEST_ROWS_SQL = f"""WITH staged AS ({STAGE_RECORDS_SQL}),
valid AS (SELECT * FROM staged WHERE trim(brewery_id, ' ') <> ''),
latest AS (SELECT brewery_id, max(ingested_at_utc) AS ingested_at_utc FROM valid GROUP BY brewery_id),
rows AS (SELECT DISTINCT v.* FROM valid v JOIN latest l USING (brewery_id, ingested_at_utc)),
per_id AS (
  SELECT brewery_id, ingested_at_utc, CAST(count(*) AS BIGINT) AS variants,
         list_filter([{", ".join(f"CASE WHEN count(DISTINCT struct_pack(v := {c})) > 1 THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS differing_columns
  FROM rows GROUP BY brewery_id, ingested_at_utc
)
SELECT * FROM per_id WHERE variants > 1"""

COORDINATE_OUTLIERS_SQL = f"""WITH {_W}
SELECT brewery_id, latitude, longitude, coalesce(abs(latitude) > 90, false) AS bad_latitude,
       coalesce(abs(longitude) > 180, false) AS bad_longitude
FROM current_rows WHERE coalesce(abs(latitude) > 90, false) OR coalesce(abs(longitude) > 180, false)"""


def run_duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row whose brewery_id is held by two or more rows."""
    return duplicate_key_rows(stage_records(read_table(spark, data_dir, "raw_breweries")), ["brewery_id"])


def key_drift(raw: DataFrame, cut_off: str | None = None) -> DataFrame:
    """Categories and places whose key changed since an earlier build, or that are gone.

    The earlier build is over the loads stamped before ``cut_off``, by default all but the
    latest load. Dashboards that store keys need to know these; new values nobody has stored.
    """
    cut_off = cut_off if cut_off is not None else raw.agg(F.max("ingested_at_utc")).first()[0]
    old, new = model_star(raw.where(F.col("ingested_at_utc") < F.lit(cut_off))), model_star(raw)
    parts = []
    for dimension, key, before, after in (("type", "type_id", old.dim_type, new.dim_type), ("geo", "geo_id", old.dim_geo, new.dim_geo)):
        values = ["type"] if dimension == "type" else PLACE_COLUMNS
        now = after.select(F.col(key).alias("new_key"), *(F.col(c).alias(f"new_{c}") for c in values))
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in values))
        changed = before.join(now, same, "left").where(~F.col(key).eqNullSafe(F.col("new_key")))
        names = [(F.col(c) if c in values else F.lit(None).cast("string")).alias(c) for c in ["type", *PLACE_COLUMNS]]
        parts.append(changed.select(F.lit(dimension).alias("dimension"), *names, F.col(key).alias("old_key"), "new_key"))
    return parts[0].unionAll(parts[1])


def run_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_drift(read_table(spark, data_dir, "raw_breweries"))
