"""The published registry: merging rows into it, retiring members and reconciling it with the loads.

Each job is one full outer join on ``brewery_id`` (unique on each side, so no key is hot)
followed by row-wise choices; rows are taken whole, never mixed column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbrew.plans.ingest import raw_rows, run_stamps
from starbrew.plans.layout import STAGING_COLUMNS, read_table
from starbrew.plans.staging import stage_records
from starbrew.plans.star import CURRENT_ROWS_CTES, current_rows
from starbrew.sources.pages import paginated_scan, run_page_audit
from starbrew.sources.tables import TableStore

KEY = "brewery_id"
STAMP = "ingested_at_utc"
RETIRED = "retired_at_utc"


def _paired(current: DataFrame, registry: DataFrame) -> DataFrame:
    src = current.select(F.col(KEY), F.struct(*[F.col(c) for c in STAGING_COLUMNS]).alias("src"))
    tgt = registry.select(F.col(KEY), F.struct(*[F.col(c) for c in STAGING_COLUMNS]).alias("tgt"))
    return src.join(tgt, KEY, "full_outer")


def upsert(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry after merging: new members inserted, older rows updated, the rest kept.

    A member in both takes the current row when its stamp is greater than or equal to
    the registry's (text comparison), so a later manual correction survives an older
    load. Running the merge again with the same current rows changes nothing.
    """
    take_src = F.col("tgt").isNull() | (
        F.col("src").isNotNull() & (F.col(f"src.{STAMP}") >= F.col(f"tgt.{STAMP}"))
    )
    chosen = F.when(take_src, F.col("src")).otherwise(F.col("tgt"))
    return _paired(current, registry).select(chosen.alias("r")).select("r.*")


def reconcile(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Every member of either side as new, missing, changed or same, with changed columns."""
    compared = [c for c in STAGING_COLUMNS if c not in (KEY, STAMP)]
    differs = F.array_compact(
        F.array(*[F.when(~F.col(f"src.{c}").eqNullSafe(F.col(f"tgt.{c}")), F.lit(c)) for c in compared])
    )
    paired = _paired(current, registry)
    status = (
        F.when(F.col("tgt").isNull(), F.lit("new"))
        .when(F.col("src").isNull(), F.lit("missing"))
        .when(F.size(differs) > 0, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    changed = F.when(status == "changed", differs).otherwise(F.array().cast("array<string>"))
    return paired.select(KEY, status.alias("status"), changed.alias("changed_columns"))


def upsert_registry(store: TableStore, current: DataFrame, name: str = "brewery_registry") -> DataFrame:
    """Merge ``current`` into the registry table ``name`` and publish the result whole.

    The merged rows are written to a new folder before the table moves to it, so the
    registry is replaced all or nothing and stays readable if the job fails.
    """
    merged = upsert(current, store.table(name))
    store.replace(merged, name)
    return store.table(name)


def newest_full_fetch(pages: DataFrame) -> tuple[DataFrame, str | None]:
    """One staged row per member of the newest complete fetch, and its stamp (None without one).

    Capped and failed runs never count. If a member repeats, its last record does.
    """
    complete = run_page_audit(pages).where("outcome = 'complete'").select("run_id").join(run_stamps(pages), "run_id")
    stamp = complete.agg(F.max(STAMP)).first()[0]
    runs = complete.where(F.col(STAMP) == F.lit(stamp)).select("run_id", STAMP)
    place = ["run_id", "page", "position"]
    lines = paginated_scan(pages)[0].join(runs, "run_id").withColumnRenamed("record", "line")
    staged = stage_records(raw_rows(lines, keep=place), keep=place).where(F.trim(KEY) != "")
    last = staged.groupBy(F.col(KEY).alias("member")).agg(F.max_by(F.struct(*STAGING_COLUMNS), F.struct(*place)).alias("r"))
    return last.select("r.*"), stamp


def full_sync(load: DataFrame, stamp: str | None, registry: DataFrame) -> DataFrame:
    """Registry after a complete fetch: its members merged in, members it no longer lists retired.

    Where both know a member, the load's row counts unless the registry's is newer. A member missing
    from the load keeps its row and is retired as of ``stamp``, unless its row is newer; a member
    retired before keeps that time. Without a complete fetch (no stamp) nothing changes.
    """
    retired = F.col(RETIRED) if RETIRED in registry.columns else F.lit(None).cast("string")
    registry = registry.select(*STAGING_COLUMNS, retired.alias(RETIRED))
    if stamp is None:
        return registry
    both = _paired(load, registry).join(registry.select(KEY, RETIRED), KEY, "left")
    listed, newer = F.col("src").isNotNull(), F.col(f"tgt.{STAMP}") > F.coalesce(F.col(f"src.{STAMP}"), F.lit(stamp))
    row = F.when(listed & ~F.coalesce(newer, F.lit(False)), F.col("src")).otherwise(F.col("tgt"))
    since = F.when(~listed, F.coalesce(F.col(RETIRED), F.when(~newer, F.lit(stamp))))
    return both.select(row.alias("r"), since.alias(RETIRED)).select("r.*", RETIRED)


def sync_registry(store: TableStore, pages: DataFrame, name: str = "brewery_registry") -> DataFrame:
    """Bring the registry table ``name`` in line with the newest complete fetch, all or nothing."""
    store.replace(full_sync(*newest_full_fetch(pages), store.table(name)), name)
    return store.table(name)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(stage_records(read_table(spark, data_dir, "raw_breweries"))).rows


def run_registry_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(_current(spark, data_dir), read_table(spark, data_dir, "brewery_registry"))


# Reference SQL (DuckDB dialect) over views raw_breweries and brewery_registry.
_COMPARED = [c for c in STAGING_COLUMNS if c not in (KEY, STAMP)]
REGISTRY_RECONCILE_SQL = f"""WITH {CURRENT_ROWS_CTES},
paired AS (
  SELECT coalesce(s.brewery_id, t.brewery_id) AS brewery_id, s.brewery_id IS NOT NULL AS in_src,
         t.brewery_id IS NOT NULL AS in_tgt,
         list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS diff
  FROM current_rows s FULL OUTER JOIN brewery_registry t ON s.brewery_id = t.brewery_id
)
SELECT brewery_id,
       CASE WHEN NOT in_tgt THEN 'new' WHEN NOT in_src THEN 'missing' WHEN len(diff) > 0 THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN in_src AND in_tgt AND len(diff) > 0 THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM paired"""

UPSERT_CURRENT_SQL = f"""WITH {CURRENT_ROWS_CTES}
SELECT s.* FROM current_rows s LEFT JOIN brewery_registry t ON s.brewery_id = t.brewery_id
WHERE t.brewery_id IS NULL OR s.ingested_at_utc >= t.ingested_at_utc
UNION ALL
SELECT t.* FROM brewery_registry t LEFT JOIN current_rows s ON s.brewery_id = t.brewery_id
WHERE s.brewery_id IS NULL OR s.ingested_at_utc < t.ingested_at_utc"""
