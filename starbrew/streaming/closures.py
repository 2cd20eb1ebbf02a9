"""Closed members, from listings of the directory's members as they land.

A single listing misses some open members, so a member counts as closed only once several complete
listings in a row lack it. The stream stores who is in which listing, once each; Spark's file sink
keeps this exact over restarts. The report is derived from the stored listings by their own time.
A listing that lands late thus takes its place, even if that changes what was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbrew.plans.history import KEY, complete_listings
from starbrew.streaming.landing import landed

LISTING_SCHEMA = "response_id bigint, listed_at_utc string, outcome string, page int, ids array<string>, stored_at timestamp"


def store_listings(spark: SparkSession, landing: str, out_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Store the listing pages that have landed since the last call; returns all stored pages."""
    pages = landed(spark, landing, LISTING_SCHEMA, files_per_batch)
    writer = pages.writeStream.format("parquet").option("checkpointLocation", f"{out_folder}/_checkpoint")
    writer.trigger(availableNow=True).start(f"{out_folder}/listings").awaitTermination()
    return spark.read.schema(LISTING_SCHEMA).parquet(f"{out_folder}/listings")


def closed_members(pages: DataFrame, absences: int = 3) -> DataFrame:
    """Each time that a member is in a complete listing and in none of the next ``absences``.

    Returns the member, the last listing that has it and the one that closes it. Members that
    return can close again. One row for each listing and member is sorted, member by member.
    """
    outcomes = pages.groupBy("listed_at_utc").agg(F.count_if(~F.col("outcome").eqNullSafe(F.lit("complete"))).alias("broken"))
    # One row per listing: small whatever the number of members.
    calendar = Window.orderBy("listed_at_utc")
    listings = outcomes.where("broken = 0").select(
        "listed_at_utc", F.row_number().over(calendar).alias("place"), F.lead("listed_at_utc", absences).over(calendar).alias("closed_at_utc")
    )
    along = Window.partitionBy(KEY).orderBy("place")
    seen = complete_listings(pages).join(listings, "listed_at_utc").withColumn("next", F.lead("place").over(along))
    gone = F.col("closed_at_utc").isNotNull() & (F.col("next").isNull() | (F.col("next") > F.col("place") + absences))
    return seen.where(gone).select(KEY, F.col("listed_at_utc").alias("last_listed_at_utc"), "closed_at_utc")


def closure_stream(spark: SparkSession, landing: str, out_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in what has landed and report all closures known so far."""
    return closed_members(store_listings(spark, landing, out_folder, files_per_batch))
