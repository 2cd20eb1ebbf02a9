"""Stored API responses: decoding, run reassembly and paging audits.

A fetch run pages through the API; every HTTP response is stored as one row (``run_id``,
``page``, ``http_status``, ``body``, ``fetched_at``). Retried pages appear twice, pages
past the end of the data may have been fetched, and bodies can be error objects, HTML or
NULL. Everything here is a set of joins and aggregations over those rows: no run is read
page by page on the driver and no run's records are gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbrew.sources.records import array_elements


def body_length(body: Column) -> Column:
    """Number of elements when ``body`` is one JSON array; NULL for anything else.

    Spark's parser ignores text after the first value; as an element of another array
    such a body is no valid JSON, or makes several elements.
    """
    whole = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.when(whole, F.json_array_length(body))


def is_good_response(status: Column, body: Column) -> Column:
    return (status == F.lit(200)) & body_length(body).isNotNull()


def _reason(status: Column, body: Column) -> Column:
    return (
        F.when(status != F.lit(200), F.concat(F.lit("http status "), status.cast("string")))
        .when(body.isNull(), F.lit("no body"))
        .when(body_length(body).isNull(), F.lit("body is not a JSON array"))
    )


@dataclass
class Decoded:
    records: DataFrame
    quarantine: DataFrame


def decode_pages(pages: DataFrame) -> Decoded:
    """One row per element of every successful JSON-array response.

    Bad responses (non-200 status, NULL body, objects, HTML, unparsable text) yield no
    records and go to ``quarantine`` with their ``fetch_id`` and a reason.
    """
    good = is_good_response(F.col("http_status"), F.col("body"))
    records = pages.where(good).select(
        "fetch_id", "run_id", "page", F.posexplode(array_elements(F.col("body"))).alias("position", "record")
    )
    quarantine = pages.where(~good).select(
        "fetch_id", "run_id", "page", _reason(F.col("http_status"), F.col("body")).alias("reason")
    )
    return Decoded(records.select("fetch_id", "run_id", "page", F.col("position").cast("int"), "record"), quarantine)


def response_facts(pages: DataFrame) -> DataFrame:
    """What decides a run, for each response: all but the body, of which only the element count stays."""
    return pages.select(
        "run_id", "page", "fetch_id", "fetched_at", "http_status", "max_pages",
        body_length(F.col("body")).alias("elements"),
    )


def final_responses(facts: DataFrame) -> DataFrame:
    """The last response per (run, page), by ``fetched_at``, from :func:`response_facts`.

    Bodies are parsed once, map-side, for their element count; only ids, statuses and
    counts are shuffled. Bodies are joined back by ``fetch_id`` for the pages a run reads.
    """
    last = facts.groupBy("run_id", "page").agg(
        F.max_by(F.struct("http_status", "elements", "fetch_id", "max_pages"), F.col("fetched_at")).alias("f")
    )
    return last.select(
        "run_id", "page",
        F.col("f.http_status").alias("http_status"),
        F.col("f.fetch_id").alias("fetch_id"),
        F.col("f.max_pages").alias("max_pages"),
        F.col("f.elements").alias("elements"),
        ((F.col("f.http_status") == 200) & F.col("f.elements").isNotNull()).alias("good"),
    )


def pages_to_read(finals: DataFrame, runs: DataFrame) -> DataFrame:
    """Final responses of the pages that the successful ones of ``runs`` read, 1..last_page."""
    ok = runs.where("succeeded").select("run_id", "last_page")
    return finals.join(ok, "run_id").where(F.col("page").between(1, F.col("last_page")))


@dataclass
class Runs:
    """Outcome of reassembling every run: the pages to read and the verdict."""

    pages: DataFrame
    finals: DataFrame
    runs: DataFrame

    def read_pages(self) -> DataFrame:
        """Final responses (with bodies) of the pages successful runs read, 1..last_page."""
        chosen = pages_to_read(self.finals, self.runs)
        return self.pages.join(chosen.select("fetch_id", "elements"), "fetch_id").select("run_id", "page", "fetch_id", "elements", "body")

    def failed(self) -> DataFrame:
        return self.runs.where(~F.col("succeeded")).select("run_id", "first_bad_page")


def reassemble_runs(pages: DataFrame) -> Runs:
    """The final responses of all runs and what :func:`settle_runs` decides from them."""
    finals = final_responses(response_facts(pages))
    return Runs(pages, finals, settle_runs(finals))


def settle_runs(finals: DataFrame) -> DataFrame:
    """Decide, per run, which pages are read and whether the run succeeded.

    Reading starts at page 1 and stops before the first page whose final response is a 200
    with the empty array, or after page ``max_pages`` when set. A short page does not stop
    it, and an empty array with another status is a failed page.
    The run succeeds when every read page exists and its final response is a 200 with a
    JSON array, and (uncapped) an empty page was reached.
    """
    bounds = finals.groupBy("run_id").agg(
        F.min(F.when(F.col("elements") == 0, F.col("page"))).alias("first_empty_page"),
        F.min(F.when(F.col("good") & (F.col("elements") == 0), F.col("page"))).alias("end_page"),
        F.max("max_pages").alias("cap"),
    )
    last_page = (
        F.when(F.col("cap").isNull(), F.col("end_page") - 1)
        .otherwise(F.least(F.col("cap"), F.coalesce(F.col("end_page") - 1, F.col("cap"))))
    )
    bounds = bounds.withColumn("last_page", last_page)
    # Pages within reach: 1..last_page, or every page when the run never ends.
    within = finals.join(bounds, "run_id").where(
        (F.col("page") >= 1) & (F.col("last_page").isNull() | (F.col("page") <= F.col("last_page")))
    )
    # The first missing page is the smallest p+1 (or 1) that is absent; candidates and
    # absences are found with an anti join instead of walking pages in order.
    present = within.select("run_id", "page")
    candidates = present.select("run_id", (F.col("page") + 1).alias("page")).unionByName(
        bounds.select("run_id", F.lit(1).alias("page"))
    ).distinct()
    missing = candidates.join(present, ["run_id", "page"], "left_anti").groupBy("run_id").agg(
        F.min("page").alias("first_missing")
    )
    verdict = within.groupBy("run_id").agg(
        F.sum(F.col("good").cast("long")).alias("good_pages"),
        F.min(F.when(~F.col("good"), F.col("page"))).alias("first_bad"),
    )
    runs = bounds.join(verdict, "run_id", "left").join(missing, "run_id", "left")
    runs = runs.withColumn(
        "first_missing",
        F.when(
            F.col("last_page").isNull() | (F.col("first_missing") <= F.col("last_page")), F.col("first_missing")
        ),
    )
    succeeded = (
        F.col("last_page").isNotNull()
        & (F.coalesce(F.col("good_pages"), F.lit(0)) == F.greatest(F.col("last_page"), F.lit(0)))
    )
    return runs.select(
        "run_id", "first_empty_page", "cap", "last_page",
        succeeded.alias("succeeded"),
        F.when(~succeeded, F.least("first_bad", "first_missing")).alias("first_bad_page"),
        (
            F.col("cap").isNotNull()
            & (F.col("end_page").isNull() | (F.col("end_page") > F.col("cap")))
        ).alias("capped"),
    )


def paginated_scan(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of every successful run, and the failed runs with their first bad page."""
    runs = reassemble_runs(pages)
    read = runs.read_pages()
    records = read.select("run_id", "page", F.posexplode(array_elements(F.col("body"))).alias("position", "record"))
    records = records.select("run_id", "page", F.col("position").cast("int"), "record")
    return records, runs.failed()


def run_page_audit(pages: DataFrame) -> DataFrame:
    """One line per run: responses, failed attempts, end of data, pages past it, records, outcome."""
    runs = reassemble_runs(pages)
    per_run = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum((~is_good_response(F.col("http_status"), F.col("body"))).cast("long")).alias("failed_attempts"),
        F.count_distinct("page").alias("pages"),
    )
    past_end = (
        runs.finals.join(runs.runs.select("run_id", "first_empty_page"), "run_id")
        .where(F.col("page") > F.col("first_empty_page"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("pages_past_end"))
    )
    records = runs.read_pages().groupBy("run_id").agg(F.sum("elements").cast("long").alias("records"))
    outcome = F.when(~F.col("succeeded"), F.lit("failed")).when(F.col("capped"), F.lit("capped")).otherwise(F.lit("complete"))
    out = (
        per_run.join(runs.runs, "run_id", "left")
        .join(past_end, "run_id", "left")
        .join(records, "run_id", "left")
    )
    return out.select(
        "run_id",
        "responses",
        F.coalesce("failed_attempts", F.lit(0)).cast("long").alias("failed_attempts"),
        "pages",
        F.col("first_empty_page").cast("int").alias("first_empty_page"),
        F.coalesce("pages_past_end", F.lit(0)).cast("long").alias("pages_past_end"),
        F.when(F.col("succeeded"), F.coalesce("records", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("records"),
        outcome.alias("outcome"),
    )


def canonical_json(record: Column) -> Column:
    """Record text in a form where equal parsed JSON gives equal text.

    A variant value keeps object keys sorted at every level, so rendering the parsed
    record again normalises key order, spacing and escapes throughout.
    """
    return F.to_json(F.try_parse_json(record))


def page_drift_duplicates(records: DataFrame) -> DataFrame:
    """Ids a run returned at two or more (page, position) places, with the pages involved."""
    with_id = records.select(
        "run_id", "page", "position", F.get_json_object("record", "$.id").alias("id"),
        canonical_json(F.col("record")).alias("canon"),
    ).where(F.col("id").isNotNull())
    grouped = with_id.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_set("page")).alias("pages"),
        (F.min("canon") == F.max("canon")).alias("identical"),
    )
    return grouped.where(F.col("occurrences") >= 2).select(
        "run_id", "id", "occurrences", F.col("pages").cast("array<int>"), "identical"
    )
