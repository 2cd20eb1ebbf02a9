"""Stored responses as a source, and closures, on rows built here."""

from __future__ import annotations

from starbrew.session import new_work_folder
from starbrew.sources import responses
from starbrew.streaming.closures import closed_members

PAGES = "fetch_id long, run_id long, page int, per_page int, max_pages int, http_status int, body string"


def test_chosen_runs_and_pages_alone(spark):
    rows = [(run * 10 + page, run, page, 50, None, 200, ["", None, " Ü\n"][page % 3]) for run in (1, 2, 3) for page in range(5)]
    stored = spark.createDataFrame(rows, PAGES).selectExpr("*", "timestamp'2024-05-01 06:00:00.123456' AS fetched_at")
    folder = new_work_folder(spark, "responses-test")
    responses.register(spark)
    assert spark.read.format(responses.FORMAT).load(folder).count() == 0
    responses.store_responses(stored.where("run_id < 3"), folder)
    responses.store_responses(stored.where("run_id = 3"), folder)
    read = lambda **options: sorted(map(tuple, spark.read.format(responses.FORMAT).options(**options).load(folder).collect()))
    chosen = lambda condition: sorted(map(tuple, stored.where(condition).collect()))
    assert read() == chosen("true")
    assert read(runs="1, 3") == chosen("run_id in (1, 3)")
    assert read(runs="2", first_page="1", last_page="3") == chosen("run_id = 2 and page between 1 and 3")


def test_closures_return_and_late_listings(spark):
    listings = {"1": "ab", "2": "b", "3": "b", "4": "", "5": "a", "6": "a", "7": "", "8": "", "9": ""}
    pages = [(day, "complete", list(members) or None) for day, members in listings.items()] + [("35", "capped", ["a"])]
    frame = lambda rows: spark.createDataFrame(rows, "listed_at_utc string, outcome string, ids array<string>")
    closures = lambda rows: sorted(map(tuple, closed_members(frame(rows)).collect()))
    assert closures(pages) == [("a", "1", "4"), ("a", "6", "9"), ("b", "3", "6")]
    # A listing that lands late and has the member after all takes the closure back.
    assert ("a", "1", "4") not in closures([*pages, ("25", "complete", ["a"])])
    assert closures(pages[:3]) == []
