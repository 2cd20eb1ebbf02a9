"""The directory over time: versions of each member, views as of a past date, members per span of loads.

Loads are told apart by their stamp and ordered by it as text, so neither the order in which they
arrived nor loading one twice matters. All windows run over one row per member and load, never over
raw rows, so a member that is repeated often in a load is folded before anything is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbrew.operators.sketches import DEFAULT_LG_ENTRIES
from starbrew.plans.layout import STAGING_COLUMNS, read_table
from starbrew.plans.staging import stage_records
from starbrew.session import materialize
from starbrew.sources.tables import TableStore

KEY, STAMP = "brewery_id", "ingested_at_utc"
STATE_COLUMNS = [c for c in STAGING_COLUMNS if c != STAMP]
HISTORY_TABLE, CONFLICT_TABLE, SUMMARY_TABLE = "member_history", "member_conflicts", "load_summaries"


def _named(key: str = KEY) -> Column:
    return F.trim(F.col(key)) != ""


def member_versions(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every version of each member with the span in which it held, and the conflicting rows.

    A member's state is its staged row without the stamp. Neighbouring equal states form one
    version, from its first load until the first load of the next; absence ends nothing. A load with
    different rows for a member tells nothing about this member: these rows are returned apart.
    Rows without a member are left out.
    """
    state = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    rows = staged.where(_named()).select(KEY, STAMP, state.alias("state"))
    loads = rows.groupBy(KEY, STAMP).agg(F.min("state").alias("state"), F.max("state").alias("other"))
    single = F.col("state").eqNullSafe(F.col("other"))
    along = Window.partitionBy(KEY).orderBy(STAMP)
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(along))
    starts = loads.where(single).withColumn("changed", changed).where("changed")
    versions = starts.select("state", F.col(STAMP).alias("valid_from"), F.lead(STAMP).over(along).alias("valid_to"))
    conflicts = staged.join(loads.where(~single).select(KEY, STAMP), [KEY, STAMP], "left_semi").select(*STAGING_COLUMNS)
    return versions.select("state.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")), conflicts


def write_history(staged: DataFrame, store: TableStore) -> DataFrame:
    """Write the versions and the conflicting rows as tables of ``store``, together."""
    versions, conflicts = member_versions(staged)
    store.publish({HISTORY_TABLE: versions, CONFLICT_TABLE: conflicts})
    return store.table(HISTORY_TABLE)


def complete_listings(pages: DataFrame) -> DataFrame:
    """``(listed_at_utc, brewery_id)`` of the listings that ended as complete on every page."""
    broken = pages.where(~F.col("outcome").eqNullSafe(F.lit("complete"))).select("listed_at_utc").distinct()
    members = pages.join(broken, "listed_at_utc", "left_anti").select("listed_at_utc", F.explode("ids").alias(KEY))
    return members.where(_named()).distinct()


def members_as_of(listed: DataFrame, versions: DataFrame) -> DataFrame:
    """Each listed member with the version that held at that time, or NULLs if there is none.

    Versions and listings of a member are merged by time, and each listing takes the last version
    before it, so no version is compared with more than one listing.
    """
    columns = [c for c in STATE_COLUMNS if c != KEY] + ["valid_from"]
    begun = versions.select(KEY, F.col("valid_from").alias("at"), F.lit(0).alias("kind"), F.struct(*columns).alias("version"))
    asked = listed.select(KEY, F.col("listed_at_utc").alias("at"), F.lit(1).alias("kind"))
    # A version that begins at the very time of a listing already holds.
    along = Window.partitionBy(KEY).orderBy("at", "kind")
    merged = begun.unionByName(asked, allowMissingColumns=True).withColumn("version", F.last("version", ignorenulls=True).over(along))
    return merged.where("kind = 1").select(F.col("at").alias("listed_at_utc"), KEY, "version.*")


def directory_trend(views: DataFrame) -> DataFrame:
    """Members per type in each listing, with those gained and lost since the listing before.

    ``views`` are rows of :func:`members_as_of`. Each member is compared with its own last listing;
    after that only counts per listing and type remain. A type without members still has a row in
    the listing where it lost its last ones. The first listing has nothing to compare with: NULLs.
    """
    along, kind = Window.partitionBy(KEY).orderBy("listed_at_utc"), F.nullif(F.col("brewery_type"), F.lit(""))
    typed = views.select(KEY, "listed_at_utc", kind.alias("type"))
    stayed = F.col("type").eqNullSafe(F.lag("type").over(along))
    steps = typed.withColumns({"seen_at": F.lag("listed_at_utc").over(along), "stayed": stayed})
    counts, _ = materialize(steps.groupBy("listed_at_utc", "type", "seen_at", "stayed").agg(F.count(F.lit(1)).alias("n")), "trend-counts")
    # One row per listing, so this window sorts a handful of rows.
    listings = counts.select("listed_at_utc").distinct().withColumn("previous", F.lag("listed_at_utc").over(Window.orderBy("listed_at_utc")))
    kept = F.when(F.col("stayed") & (F.col("seen_at") == F.col("previous")), F.col("n")).otherwise(0)
    now = counts.join(listings, "listed_at_utc").select("listed_at_utc", "previous", "type", F.col("n").alias("now"), kept.alias("kept"), F.lit(0).alias("before"))
    earlier = counts.select(F.col("listed_at_utc").alias("previous"), "type", F.lit(0).alias("now"), F.lit(0).alias("kept"), F.col("n").alias("before"))
    both = now.unionByName(earlier.join(listings, "previous"))
    sums = both.groupBy("listed_at_utc", "previous", "type").agg(*[F.sum(c).alias(c) for c in ("now", "kept", "before")])
    compared, lost = F.col("previous").isNotNull(), F.col("before") - F.col("kept")
    return sums.where((F.col("now") > 0) | (lost > 0)).select(
        "listed_at_utc", "type", F.col("now").alias("breweries"),
        F.when(compared, F.col("now") - F.col("kept")).alias("gained"), F.when(compared, lost).alias("lost"),
    )


def summarize_loads(staged: DataFrame, lg_entries: int = DEFAULT_LG_ENTRIES) -> DataFrame:
    """One small sketch of the distinct members for each load."""
    members = staged.where(_named())
    return members.groupBy(F.col(STAMP).alias("load")).agg(F.theta_sketch_agg(KEY, lg_entries).alias("members"))


def members_over_loads(summaries: DataFrame, lg_entries: int = DEFAULT_LG_ENTRIES) -> DataFrame:
    """The estimated number of distinct members for every span of loads.

    For each first load, the sketches are merged one after the other, so a span costs one merge.
    Counts are exact below 2^``lg_entries``, with a standard error of 1 / sqrt(2^``lg_entries``) above.
    """
    later = summaries.select(F.col("load").alias("last_load"), "members")
    spans = summaries.select(F.col("load").alias("first_load")).join(later, F.col("first_load") <= F.col("last_load"))
    so_far = Window.partitionBy("first_load").orderBy("last_load").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.theta_union_agg("members", lg_entries).over(so_far)
    return spans.select("first_load", "last_load", F.theta_sketch_estimate(merged).cast("long").alias("members"))


def _all_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, resent = (read_table(spark, data_dir, t) for t in ("raw_breweries", "raw_resends"))
    return stage_records(raw.unionByName(resent))


def run_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of all loads and later corrections, written as tables and read back."""
    return write_history(_all_loads(spark, data_dir), TableStore.scratch(spark, "history"))


def run_members_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    listed = complete_listings(read_table(spark, data_dir, "id_listings"))
    return members_as_of(listed, member_versions(_all_loads(spark, data_dir))[0])


def run_directory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory_trend(run_members_as_of(spark, data_dir))


def run_distinct_over_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of all spans of loads, answered from the stored summaries alone."""
    store = TableStore.scratch(spark, "load-summaries")
    store.create(summarize_loads(stage_records(read_table(spark, data_dir, "raw_breweries"))), SUMMARY_TABLE)
    return members_over_loads(store.table(SUMMARY_TABLE))
