"""Star schema: current rows, category and place dimensions, the fact table and the wide view.

Data flow and where data crosses the network:

* current rows: two partial aggregations on the key (hot keys folded map-side), then one
  checkpoint, because three tables read them;
* dimensions: a distinct on the category or place columns, then a range partitioning for
  the dense keys (see :mod:`starbrew.operators.keys`);
* fact: two left lookups; a dimension is broadcast only after measuring it, otherwise a
  shuffle join where adaptive execution splits the hot place's partition.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbrew.operators.aggregates import LatestRows, latest_per_key
from starbrew.operators.keys import dense_key
from starbrew.operators.lookup import attach_by_key, lookup_key
from starbrew.operators.quality import assert_unique
from starbrew.operators.sizing import Size
from starbrew.plans.layout import FACT_COLUMNS, FACT_TABLE, GEO_TABLE, PLACE_COLUMNS, TYPE_TABLE, read_table
from starbrew.plans.staging import STAGE_RECORDS_SQL, stage_records
from starbrew.sources.tables import TableStore


def current_rows(staged: DataFrame) -> LatestRows:
    """The latest staged row per brewery id (blank ids quarantined, conflicts fail)."""
    return latest_per_key(staged, "brewery_id", "ingested_at_utc")


def _batch_stamp(current: DataFrame) -> str | None:
    # Uncorrelated scalar: the greatest stamp over all input rows, evaluated once.
    return current.agg(F.max("ingested_at_utc")).first()[0]


def _with_stamp_size(size: Size, stamp: str | None) -> Size:
    return Size(size.rows, size.bytes + size.rows * len((stamp or "").encode("utf-8")))


def type_dimension(current: DataFrame, stamp: str | None = None) -> tuple[DataFrame, Size]:
    """Distinct non-blank categories with dense keys in binary order and the batch stamp."""
    stamp = _batch_stamp(current) if stamp is None else stamp
    types = (
        current.where(F.col("brewery_type").isNotNull() & (F.col("brewery_type") != ""))
        .select(F.col("brewery_type").alias("type"))
        .distinct()
    )
    keyed, size = dense_key(types, ["type"], "type_id", unique_check="unique type")
    dim = keyed.select("type_id", "type", F.lit(stamp).cast("string").alias("ingested_at_utc"))
    return dim, _with_stamp_size(size, stamp)


def geo_dimension(current: DataFrame, stamp: str | None = None) -> tuple[DataFrame, Size]:
    """Distinct places with a known country, keyed in country, state, city order (NULLs first)."""
    stamp = _batch_stamp(current) if stamp is None else stamp
    places = current.where(F.col("country").isNotNull()).select(*PLACE_COLUMNS).distinct()
    keyed, size = dense_key(places, PLACE_COLUMNS, "geo_id", unique_check="unique place")
    dim = keyed.select(
        "geo_id", "city", "state_province", "country", F.lit(stamp).cast("string").alias("ingested_at_utc")
    )
    return dim, _with_stamp_size(size, stamp)


def build_type_dimension(current: DataFrame, stamp: str | None = None) -> DataFrame:
    return type_dimension(current, stamp)[0]


def build_geo_dimension(current: DataFrame, stamp: str | None = None) -> DataFrame:
    return geo_dimension(current, stamp)[0]


def build_entity_table(
    current: DataFrame,
    dim_type: DataFrame,
    dim_geo: DataFrame,
    null_safe: bool = False,
    type_size: Size | None = None,
    geo_size: Size | None = None,
    check_unique: bool = True,
) -> DataFrame:
    """Fact rows: category and place replaced by their keys, failed lookups left NULL.

    The place lookup is not NULL-safe unless ``null_safe``: a row with any NULL part gets
    a NULL ``geo_id`` even though its place has a dimension row.
    """
    if check_unique:
        assert_unique(current, ["brewery_id"], "unique brewery_id")
    return with_keys(current, dim_type, dim_geo, null_safe, type_size, geo_size).select(*FACT_COLUMNS)


def with_keys(
    current: DataFrame,
    dim_type: DataFrame,
    dim_geo: DataFrame,
    null_safe: bool = False,
    type_size: Size | None = None,
    geo_size: Size | None = None,
) -> DataFrame:
    """Current rows with ``type_id`` and ``geo_id`` appended, all other columns kept."""
    with_type = lookup_key(current, dim_type, {"brewery_type": "type"}, "type_id", dim_size=type_size)
    return lookup_key(
        with_type,
        dim_geo,
        {c: c for c in PLACE_COLUMNS},
        "geo_id",
        null_safe=null_safe,
        dim_size=geo_size,
    )


def denormalize(
    fact: DataFrame,
    dim_type: DataFrame,
    dim_geo: DataFrame,
    type_size: Size | None = None,
    geo_size: Size | None = None,
) -> DataFrame:
    """Wide view: one row per fact row with the place and category columns appended."""
    with_geo = attach_by_key(
        fact,
        dim_geo,
        "geo_id",
        {"city": "city", "state_province": "state_province", "country": "country", "ingested_at_utc": "geo_ingested_at_utc"},
        dim_size=geo_size,
    )
    return attach_by_key(
        with_geo, dim_type, "type_id", {"type": "type", "ingested_at_utc": "type_ingested_at_utc"}, dim_size=type_size
    )


@dataclass
class StarSchema:
    """The modelled tables of one build, all lazily readable."""

    staging: DataFrame
    current: DataFrame
    quarantine: DataFrame
    dim_type: DataFrame
    dim_geo: DataFrame
    fact: DataFrame
    sizes: dict[str, Size] = field(default_factory=dict)
    keyed: DataFrame | None = None
    stamp: str | None = None

    def wide(self) -> DataFrame:
        """The wide view of this build, without joining the dimensions back by key.

        A row whose lookup found a place (or category) carries exactly that dimension
        row's values, and every dimension row carries this build's stamp, so the place
        and category columns come from the row itself wherever its key is set. This
        gives the same rows as :func:`denormalize` over the published tables with two
        lookups per row instead of four.
        """
        if self.keyed is None:
            return denormalize(
                self.fact, self.dim_type, self.dim_geo, self.sizes.get("dim_type"), self.sizes.get("dim_geo")
            )
        has_geo, has_type = F.col("geo_id").isNotNull(), F.col("type_id").isNotNull()
        stamp = F.lit(self.stamp).cast("string")
        return self.keyed.select(
            *FACT_COLUMNS,
            *[F.when(has_geo, F.col(c)).alias(c) for c in ("city", "state_province", "country")],
            F.when(has_geo, stamp).alias("geo_ingested_at_utc"),
            F.when(has_type, F.col("brewery_type")).alias("type"),
            F.when(has_type, stamp).alias("type_ingested_at_utc"),
        )


def model_star(raw: DataFrame, null_safe: bool = False, strict: bool = False) -> StarSchema:
    """Stage, reduce to current rows, build and check both dimensions and the fact.

    All uniqueness checks run here, before any caller can publish a table.
    """
    staged = stage_records(raw, strict=strict)
    return model_rows(staged, current_rows(staged), null_safe)


def model_rows(staged: DataFrame, latest: LatestRows, null_safe: bool = False) -> StarSchema:
    """The star schema of current rows that are stored already."""
    current, stamp = latest.rows, latest.greatest_order
    # The two dimensions are independent jobs over the same stored rows, so they run at once.
    with ThreadPoolExecutor(max_workers=2) as pool:
        types = pool.submit(type_dimension, current, stamp)
        places = pool.submit(geo_dimension, current, stamp)
        (dim_type, type_size), (dim_geo, geo_size) = types.result(), places.result()
    sizes = {"dim_type": type_size, "dim_geo": geo_size}
    # brewery_id is unique here by construction: latest_per_key groups by it.
    keyed = with_keys(current, dim_type, dim_geo, null_safe, sizes["dim_type"], sizes["dim_geo"])
    return StarSchema(
        staged, current, latest.quarantine, dim_type, dim_geo, keyed.select(*FACT_COLUMNS), sizes, keyed, stamp
    )


def star_from_dir(spark: SparkSession, data_dir: str, null_safe: bool = False) -> StarSchema:
    return model_star(read_table(spark, data_dir, "raw_breweries"), null_safe=null_safe)


def fill_places(current: DataFrame) -> DataFrame:
    """Current rows with a missing state or country taken from other breweries of the same city.

    Only a place that lacks just this one part is filled, and only where all complete places of its
    city agree on it; filled places fill no others. ``filled`` names the column, or is NULL.
    """
    known = current.select(*PLACE_COLUMNS).where(" and ".join(f"{c} is not null" for c in PLACE_COLUMNS)).distinct()
    rows, filled = current, F.lit(None).cast("string")
    for part, other in (("state_province", "country"), ("country", "state_province")):
        one = known.groupBy(other, "city").agg(F.min(part).alias(f"only_{part}"), F.max(part).alias("last")).where(F.col(f"only_{part}") == F.col("last"))
        rows = rows.join(one.drop("last"), [other, "city"], "left")
        filled = F.when(F.col(part).isNull() & F.col(f"only_{part}").isNotNull(), part).otherwise(filled)
    parts = [F.coalesce(c, f"only_{c}").alias(c) if c != "city" else F.col(c) for c in PLACE_COLUMNS]
    return rows.select(*[c for c in current.columns if c not in PLACE_COLUMNS], *parts, filled.alias("filled"))


def run_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows; staged rows with a blank id are written to the table blank_id_quarantine."""
    latest = current_rows(stage_records(read_table(spark, data_dir, "raw_breweries")))
    TableStore.scratch(spark, "latest-per-key").create(latest.quarantine, "blank_id_quarantine")
    return latest.rows


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """A table of the model written to a catalog database of its own and read back."""
    store = TableStore.scratch(spark, "model-table")
    store.create(df, name)
    return store.table(name)


def run_build_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, star_from_dir(spark, data_dir).dim_type, TYPE_TABLE)


def run_build_geo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, star_from_dir(spark, data_dir).dim_geo, GEO_TABLE)


def run_build_entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, star_from_dir(spark, data_dir).fact, FACT_TABLE)


def run_build_entity_table_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, star_from_dir(spark, data_dir, null_safe=True).fact, FACT_TABLE)


def run_denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_from_dir(spark, data_dir).wide()


# Reference SQL (DuckDB dialect) of the model over a view named raw_breweries. Each
# constant is a list of WITH-clause entries; later ones read earlier ones.
CURRENT_ROWS_CTES = f"""staged AS (
{STAGE_RECORDS_SQL}
),
latest_stamp AS (
  SELECT brewery_id, max(ingested_at_utc) AS ingested_at_utc
  FROM staged WHERE trim(brewery_id, ' ') <> '' GROUP BY brewery_id
),
current_rows AS (
  SELECT DISTINCT s.* FROM staged s
  JOIN latest_stamp m ON s.brewery_id = m.brewery_id AND s.ingested_at_utc = m.ingested_at_utc
)"""

STAR_CTES = CURRENT_ROWS_CTES + """,
batch_stamp AS (SELECT max(ingested_at_utc) AS stamp FROM current_rows),
dim_type AS (
  SELECT CAST(row_number() OVER (ORDER BY type) AS BIGINT) AS type_id, type,
         (SELECT stamp FROM batch_stamp) AS ingested_at_utc
  FROM (SELECT DISTINCT brewery_type AS type FROM current_rows WHERE brewery_type IS NOT NULL AND brewery_type <> '')
),
dim_geo AS (
  SELECT CAST(row_number() OVER (ORDER BY country NULLS FIRST, state_province NULLS FIRST, city NULLS FIRST) AS BIGINT) AS geo_id,
         city, state_province, country, (SELECT stamp FROM batch_stamp) AS ingested_at_utc
  FROM (SELECT DISTINCT city, state_province, country FROM current_rows WHERE country IS NOT NULL)
),
{fact_name} AS (
  SELECT s.brewery_id, s.name, t.type_id, g.geo_id, s.postal_code, s.latitude, s.longitude,
         s.address_1, s.address_2, s.address_3, s.phone, s.website_url, s.ingested_at_utc
  FROM current_rows s
  LEFT JOIN dim_type t ON t.type = s.brewery_type
  LEFT JOIN dim_geo g ON g.country = s.country AND {geo_match}
),
wide AS (
  SELECT f.*, g.city, g.state_province, g.country, g.ingested_at_utc AS geo_ingested_at_utc,
         t.type, t.ingested_at_utc AS type_ingested_at_utc
  FROM {fact_name} f
  LEFT JOIN dim_geo g ON g.geo_id = f.geo_id
  LEFT JOIN dim_type t ON t.type_id = f.type_id
)"""


def star_ctes(null_safe: bool = False) -> str:
    match = (
        "g.state_province IS NOT DISTINCT FROM s.state_province AND g.city IS NOT DISTINCT FROM s.city"
        if null_safe
        else "g.state_province = s.state_province AND g.city = s.city"
    )
    return STAR_CTES.replace("{fact_name}", "dim_brewery").replace("{geo_match}", match)


LATEST_PER_KEY_SQL = f"WITH {CURRENT_ROWS_CTES}\nSELECT * FROM current_rows"
BUILD_TYPE_DIMENSION_SQL = f"WITH {star_ctes()}\nSELECT * FROM dim_type"
BUILD_GEO_DIMENSION_SQL = f"WITH {star_ctes()}\nSELECT * FROM dim_geo"
BUILD_ENTITY_TABLE_SQL = f"WITH {star_ctes()}\nSELECT * FROM dim_brewery"
BUILD_ENTITY_TABLE_NULL_SAFE_SQL = f"WITH {star_ctes(null_safe=True)}\nSELECT * FROM dim_brewery"
DENORMALIZE_STAR_SQL = f"WITH {star_ctes()}\nSELECT * FROM wide"
