"""Column layouts of the brewery directory tables.

The generic operators know no column names; the jobs in this package use these lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Record keys the directory API returns, in the raw table's column order.
KNOWN_RECORD_KEYS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
]

# Raw table: known keys, the two batch stamp columns, then the extra payload keys.
RAW_COLUMNS = KNOWN_RECORD_KEYS + ["ingested_at_utc", "source", "tags", "social_handle"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KNOWN_RECORD_KEYS + ["ingested_at_utc", "source"]]
    + [T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("social_handle", T.StringType())]
)

STAGING_COLUMNS = [
    "brewery_id", "name", "brewery_type", "city", "state_province", "country", "postal_code",
    "latitude", "longitude", "address_1", "address_2", "address_3", "phone", "website_url",
    "ingested_at_utc",
]

FACT_COLUMNS = [
    "brewery_id", "name", "type_id", "geo_id", "postal_code", "latitude", "longitude",
    "address_1", "address_2", "address_3", "phone", "website_url", "ingested_at_utc",
]

WIDE_COLUMNS = FACT_COLUMNS + [
    "city", "state_province", "country", "geo_ingested_at_utc", "type", "type_ingested_at_utc",
]

PLACE_COLUMNS = ["country", "state_province", "city"]

# Names of the published tables.
STAGING_TABLE = "stg_breweries"
TYPE_TABLE = "dim_type"
GEO_TABLE = "dim_geo"
FACT_TABLE = "dim_brewery"
STAR_TABLES = [FACT_TABLE, GEO_TABLE, TYPE_TABLE]


# Declared layouts of the input tables, so reading them needs no schema inference.
DECLARED_SCHEMAS = {
    "raw_breweries": RAW_SCHEMA,
    "api_pages": T.StructType([
        T.StructField("fetch_id", T.LongType()), T.StructField("run_id", T.LongType()),
        T.StructField("page", T.IntegerType()), T.StructField("per_page", T.IntegerType()),
        T.StructField("max_pages", T.IntegerType()), T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    ]),
    "snapshot_lines": T.StructType([
        T.StructField("snapshot_name", T.StringType()), T.StructField("run_id", T.LongType()),
        T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    "raw_resends": RAW_SCHEMA,
    "id_listings": T.StructType([
        T.StructField("response_id", T.LongType()), T.StructField("listed_at_utc", T.StringType()),
        T.StructField("outcome", T.StringType()), T.StructField("page", T.IntegerType()),
        T.StructField("ids", T.ArrayType(T.StringType())), T.StructField("stored_at", T.TimestampType()),
    ]),
    **dict.fromkeys(("brewery_registry", "partner_registry"), T.StructType(
        [T.StructField(c, T.DoubleType() if c in ("latitude", "longitude") else T.StringType()) for c in STAGING_COLUMNS]
    )),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` with its declared layout."""
    reader = spark.read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

