"""Streaming extract: API responses as they arrive, each run emitted once it is settled.

Every micro-batch stores its responses, and apart from them a short row of facts for each.
From the facts it re-decides only the runs it touched, with the same reassembly the batch
job uses; stored bodies are read once, when their run is settled. A run whose outcome is settled as a success (an
empty page reached with all earlier pages good, or its page cap reached) has its records
written and is listed as emitted in the same micro-batch; failed or unfinished runs emit
nothing. Each output is committed per micro-batch, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbrew.operators.sizing import broadcast_if_small, size_from, size_metrics
from starbrew.session import materialize
from starbrew.sources.pages import final_responses, pages_to_read, response_facts, settle_runs
from starbrew.sources.records import array_elements
from starbrew.streaming.landing import API_PAGE_SCHEMA, landed, read_batches, run_available, write_batch


RECORD_SCHEMA = "run_id bigint, page int, position int, record string"
FACT_SCHEMA = "run_id bigint, page int, fetch_id bigint, fetched_at timestamp, http_status int, max_pages int, elements int"
STATUS_SCHEMA = "run_id bigint, succeeded boolean, first_bad_page int, last_page int"
STATUS_COLUMNS = ["succeeded", "first_bad_page", "last_page"]


def page_stream(spark: SparkSession, landing: str, out_folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the streaming extract over landed response files; returns records emitted so far."""
    responses, facts, records, emitted = (f"{out_folder}/{n}" for n in ("responses", "facts", "records", "emitted"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, responses, batch_id)
        write_batch(response_facts(batch), facts, batch_id)
        known = read_batches(spark, facts, FACT_SCHEMA, keep_batch=True)
        touched = known.where(F.col("batch_id") == batch_id).select("run_id").distinct()
        known = known.join(touched, "run_id", "left_semi")
        runs = settle_runs(final_responses(known))
        done = read_batches(spark, emitted, "run_id bigint")
        verdict, _ = materialize(runs.select("run_id", *STATUS_COLUMNS), "verdict")
        settled = verdict.where("succeeded").join(done, "run_id", "left_anti")
        chosen = pages_to_read(final_responses(known), settled).select("fetch_id")
        chosen, seen = materialize(known.select("fetch_id", "batch_id").join(chosen, "fetch_id", "left_semi"), "chosen", size_metrics(chosen.schema))
        # Bodies are read only where the settled runs have some: one number for each such micro-batch.
        holding = [r.batch_id for r in chosen.select("batch_id").distinct().collect()]
        bodies = read_batches(spark, responses, API_PAGE_SCHEMA, keep_batch=True).where(F.col("batch_id").isin(holding))
        read = bodies.join(broadcast_if_small(chosen.select("fetch_id"), size_from(seen)), "fetch_id", "left_semi")
        out = read.select("run_id", "page", F.posexplode(array_elements(F.col("body"))).alias("position", "record"))
        write_batch(out.select("run_id", "page", F.col("position").cast("int"), "record"), records, batch_id)
        write_batch(settled.select("run_id"), emitted, batch_id)
        write_batch(verdict, f"{out_folder}/status", batch_id)

    run_available(landed(spark, landing, API_PAGE_SCHEMA, files_per_batch), f"{out_folder}/_checkpoint", handle)
    return read_batches(spark, records, RECORD_SCHEMA)


def run_status(spark: SparkSession, out_folder: str) -> DataFrame:
    """Latest verdict per run seen by the stream; failed runs have their first bad page.

    A run not yet settled shows as not succeeded until its remaining pages arrive.
    """
    rows = read_batches(spark, f"{out_folder}/status", STATUS_SCHEMA, keep_batch=True)
    latest = rows.groupBy("run_id").agg(F.max_by(F.struct(*STATUS_COLUMNS), F.col("batch_id")).alias("s"))
    return latest.select("run_id", *[F.col(f"s.{c}").alias(c) for c in STATUS_COLUMNS])
