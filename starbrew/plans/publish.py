"""Transform and export jobs that publish tables to a catalog database.

``build_star_schema`` models the raw loads (every uniqueness check runs while modelling)
and only then publishes staging, both dimensions and the fact table together, as one new
build: a failure leaves the previously published tables readable and unchanged, and fact
keys are never mixed with older dimension keys.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbrew.plans.ingest import RUN, ingest_raw
from starbrew.plans.layout import FACT_TABLE, GEO_TABLE, STAGING_TABLE, STAR_TABLES, TYPE_TABLE, read_table
from starbrew.plans.staging import STAGE_RECORDS_SQL, stage_records
from starbrew.plans.star import BUILD_ENTITY_TABLE_SQL, StarSchema, current_rows, fill_places, model_rows, model_star, star_ctes
from starbrew.session import materialize, new_work_folder
from starbrew.sources.commits import new_attempt
from starbrew.sources.export import export_tables, read_csv, write_csv
from starbrew.sources.tables import TableStore

MODEL_TABLES = [STAGING_TABLE, TYPE_TABLE, GEO_TABLE, FACT_TABLE]
PLACES_TABLE = "brewery_places"


@dataclass
class Published:
    store: TableStore
    counts: DataFrame

    def fact(self) -> DataFrame:
        return self.store.table(FACT_TABLE)


def _tables(star: StarSchema) -> dict[str, DataFrame]:
    return {STAGING_TABLE: star.staging, TYPE_TABLE: star.dim_type, GEO_TABLE: star.dim_geo, FACT_TABLE: star.fact}


def build_star_schema(raw: DataFrame, store: TableStore, null_safe: bool = False) -> Published:
    """Stage, reduce, key and check; then publish the four tables and report row counts."""
    written = store.publish(_tables(model_star(raw, null_safe=null_safe)))
    counts = store.spark.createDataFrame(
        [(name, written[name]) for name in MODEL_TABLES], "table_name string, cnt bigint"
    )
    return Published(store, counts)


def build_with_filled_places(raw: DataFrame, store: TableStore) -> DataFrame:
    """The star schema with missing states and countries filled in, and a table of all places.

    Returns that table: each brewery's place and the column that was filled in, if any.
    """
    staged = stage_records(raw)
    latest = current_rows(staged)
    rows, _ = materialize(fill_places(latest.rows), "filled-places")
    star = model_rows(staged, replace(latest, rows=rows.drop("filled")))
    places = rows.select("brewery_id", "city", "state_province", "country", "filled")
    store.publish({**_tables(star), PLACES_TABLE: places})
    return store.table(PLACES_TABLE)


def run_fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_with_filled_places(read_table(spark, data_dir, "raw_breweries"), TableStore.scratch(spark, "filled-star"))


def _published(spark: SparkSession, data_dir: str) -> Published:
    return build_star_schema(read_table(spark, data_dir, "raw_breweries"), TableStore.scratch(spark, "star"))


def run_build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir).fact()


def run_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir).store.summary(MODEL_TABLES)


def run_list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of a freshly published model, with the shipped BI views."""
    store = _published(spark, data_dir).store
    store.run_sql_files(shipped_scripts())
    return store.list_tables(include_views=True)


def run_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table written as CSV and read back with its own column types."""
    fact = _published(spark, data_dir).fact()
    path = f"{new_work_folder(spark, 'csv-export')}/{FACT_TABLE}.csv"
    write_csv(fact, path)
    return read_csv(spark, path, fact.schema)


def run_export_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _published(spark, data_dir).store
    return export_tables(store, new_work_folder(spark, "export"), default=STAR_TABLES)


def run_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _published(spark, data_dir).store
    return export_tables(store, new_work_folder(spark, "parquet-export"), names=STAR_TABLES, fmt="parquet")


def run_create_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows written to a new table of a fresh database, read back."""
    from starbrew.plans.staging import stage_records

    store = TableStore.scratch(spark, "create-load")
    store.create(stage_records(read_table(spark, data_dir, "raw_breweries")), STAGING_TABLE)
    return store.table(STAGING_TABLE)


def shipped_scripts() -> list[str]:
    """The SQL scripts shipped with the library, in the order they run."""
    folder = resources.files("starbrew.plans") / "sql"
    return [str(folder / name) for name in sorted(p.name for p in folder.iterdir() if p.name.endswith(".sql"))]


def run_sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped scripts run over a freshly published model; one status row per file."""
    store = _published(spark, data_dir).store
    return store.run_sql_files(shipped_scripts())


def run_sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ad hoc question over the published tables: breweries per country and category."""
    store = _published(spark, data_dir).store
    return spark.sql(
        f"""SELECT g.country, t.type, count(*) AS breweries
        FROM {store.qualified(FACT_TABLE)} f
        JOIN {store.qualified(GEO_TABLE)} g ON g.geo_id = f.geo_id
        JOIN {store.qualified(TYPE_TABLE)} t ON t.type_id = f.type_id
        GROUP BY g.country, t.type"""
    )


def end_to_end_refresh(
    store: TableStore, pages: DataFrame, work_folder: str, raw_table: str = "raw_breweries"
) -> DataFrame:
    """Extract stored pages, append them to the raw table once, rebuild the model, export.

    Every step can be rerun after a failure, with the same work folder: the extract
    resumes from its progress table, and each fetch run is appended once. Returns the
    export manifest.
    """
    append_runs(store, ingest_raw(pages, f"{work_folder}/extract").by_run, raw_table)
    build_star_schema(store.table(raw_table), store)
    return export_tables(store, f"{work_folder}/export-{new_attempt()}", default=STAR_TABLES)


def append_runs(store: TableStore, rows: DataFrame, raw_table: str) -> None:
    """Append the rows of those fetch runs that the raw table does not hold yet.

    ``rows`` is the extract's ``by_run``. Appended rows keep their run in the column
    :data:`RUN`, so the table itself tells which runs have arrived, whatever was stopped or
    loaded in between. A raw table without that column gets it, empty for its old rows.
    """
    if RUN not in store.table(raw_table).columns:
        store.add_column(raw_table, RUN, "bigint")
    arrived = store.table(raw_table).select(RUN).distinct()
    missing = rows.join(arrived, RUN, "left_anti")
    if not missing.isEmpty():
        store.append(missing, raw_table)


# Reference SQL (DuckDB dialect) over a view named raw_breweries.
BUILD_STAR_SCHEMA_SQL = BUILD_ENTITY_TABLE_SQL

TABLE_SUMMARY_SQL = f"""WITH {star_ctes()}
SELECT 'stg_breweries' AS table_name, CAST(count(*) AS BIGINT) AS cnt FROM staged
UNION ALL SELECT 'dim_type', CAST(count(*) AS BIGINT) FROM dim_type
UNION ALL SELECT 'dim_geo', CAST(count(*) AS BIGINT) FROM dim_geo
UNION ALL SELECT 'dim_brewery', CAST(count(*) AS BIGINT) FROM dim_brewery"""


def _manifest_sql(suffix: str) -> str:
    return f"""WITH {star_ctes()}
SELECT 'dim_brewery' AS table_name, 'dim_brewery{suffix}' AS file_name, CAST(count(*) AS BIGINT) AS rows FROM dim_brewery
UNION ALL SELECT 'dim_geo', 'dim_geo{suffix}', CAST(count(*) AS BIGINT) FROM dim_geo
UNION ALL SELECT 'dim_type', 'dim_type{suffix}', CAST(count(*) AS BIGINT) FROM dim_type"""


EXPORT_TABLES_SQL = _manifest_sql(".csv")
PARQUET_EXPORT_SQL = _manifest_sql(".parquet")

# The fact read back from CSV: an empty string and NULL are the same empty field.
CSV_EXPORT_SQL = f"""WITH {star_ctes()}
SELECT nullif(brewery_id, '') AS brewery_id, nullif(name, '') AS name, type_id, geo_id,
       nullif(postal_code, '') AS postal_code, latitude, longitude, nullif(address_1, '') AS address_1,
       nullif(address_2, '') AS address_2, nullif(address_3, '') AS address_3, nullif(phone, '') AS phone,
       nullif(website_url, '') AS website_url, nullif(ingested_at_utc, '') AS ingested_at_utc
FROM dim_brewery"""

CREATE_LOAD_SQL = STAGE_RECORDS_SQL
