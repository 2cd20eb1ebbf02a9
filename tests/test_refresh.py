"""Refreshes that stop half-way, builds that fail, and paging and JSON corner cases."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starbrew.operators.quality import duplicate_key_rows
from starbrew.plans import ingest, publish
from starbrew.plans.audits import key_drift
from starbrew.plans.layout import RAW_SCHEMA, read_table
from starbrew.sources.pages import decode_pages, paginated_scan, run_page_audit
from starbrew.sources.records import flatten_records
from starbrew.sources.tables import TableStore
from support import sf_dir

PAGES = "fetch_id long, run_id long, page int, per_page int, max_pages int, http_status int, body string, fetched_at timestamp"


def _pages(spark, *rows):
    """Made-up responses: (run, page, body), all received in the same second."""
    full = [(i, run, page, 50, None, 200, body) for i, (run, page, body) in enumerate(rows)]
    return spark.createDataFrame(full, PAGES.rsplit(",", 1)[0]).selectExpr("*", "timestamp'2024-05-01 06:00:00' AS fetched_at")


def _run(run, *ids):
    records = ",".join(f'{{"id":"{i}","name":"n","brewery_type":"micro","country":"c","city":"x"}}' for i in ids)
    return [(run, 1, f"[{records}]"), (run, 2, "[]")]


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/store-{uuid.uuid4().hex}")


def test_refresh_appends_each_run_once(spark, store, scratch_dir, monkeypatch):
    store.create(spark.createDataFrame([], RAW_SCHEMA), "raw_breweries")
    work = f"{scratch_dir}/refresh-{uuid.uuid4().hex}"
    first, both = _pages(spark, *_run(1, "a")), _pages(spark, *_run(1, "a"), *_run(2, "b", "c"))
    ids = lambda: sorted(r.id for r in store.table("raw_breweries").collect())
    publish.end_to_end_refresh(store, first, work)
    assert ids() == ["a"]
    real = publish.build_star_schema

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(publish, "build_star_schema", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        publish.end_to_end_refresh(store, both, work)
    monkeypatch.setattr(publish, "build_star_schema", real)
    manifest = publish.end_to_end_refresh(store, both, work)
    assert ids() == ["a", "b", "c"]
    assert {r.table_name: r.rows for r in manifest.collect()}["dim_brewery"] == 3


@pytest.mark.parametrize("arrived", [False, True])
def test_append_stopped_before_its_confirmation(spark, store, scratch_dir, monkeypatch, arrived):
    store.create(spark.createDataFrame([], RAW_SCHEMA), "raw_breweries")
    rows = ingest.ingest_raw(_pages(spark, *_run(1, "a", "b")), f"{scratch_dir}/extract-{uuid.uuid4().hex}").by_run
    real = store.append

    def stop(df, name):
        if arrived:
            real(df, name)
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "append", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        publish.append_runs(store, rows, "raw_breweries")
    monkeypatch.setattr(store, "append", real)
    publish.append_runs(store, rows, "raw_breweries")
    assert sorted(r.id for r in store.table("raw_breweries").collect()) == ["a", "b"]


def test_another_load_between_a_stopped_append_and_its_restart(spark, store, scratch_dir, monkeypatch):
    store.create(spark.createDataFrame([], RAW_SCHEMA), "raw_breweries")
    rows = ingest.ingest_raw(_pages(spark, *_run(1, "a", "b")), f"{scratch_dir}/extract-{uuid.uuid4().hex}").by_run

    def stop(df, name):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "append", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            publish.append_runs(store, rows, "raw_breweries")
    store.append(spark.createDataFrame([("z",)], "id string"), "raw_breweries")
    for _ in range(2):
        publish.append_runs(store, rows, "raw_breweries")
        assert sorted(r.id for r in store.table("raw_breweries").collect()) == ["a", "b", "z"]


@pytest.mark.parametrize("failing", ["write", "catalog"])
def test_publish_is_whole_when_it_fails(spark, store, monkeypatch, failing):
    frame = lambda v: spark.createDataFrame([(v,)], "v int")
    store.publish({"x": frame(1), "y": frame(1)})
    store.create(frame(7), "other")
    changed = spark.createDataFrame([("new", 2)], "w string, v int")
    with monkeypatch.context() as patched:
        if failing == "write":
            broken = changed.selectExpr("w", "if(v > 0, raise_error('no disk'), v) AS v")
        else:
            broken = changed

            def stop(build):
                raise RuntimeError("no catalog")

            patched.setattr(store, "_make_current", stop)
        with pytest.raises(Exception, match="no disk|no catalog"):
            store.publish({"x": frame(2), "y": broken})
    again = TableStore(spark, store.name, store.location)
    assert [again.table(t).first().v for t in ("x", "y", "other")] == [1, 1, 7]
    store.publish({"x": frame(2), "y": changed})
    assert [spark.table(again.qualified(t)).first().v for t in ("x", "y", "other")] == [2, 2, 7]
    assert again.table("y").columns == ["w", "v"]


def test_a_new_column_is_kept_by_later_builds(spark, store):
    store.create(spark.createDataFrame([(1,)], "a int"), "t")
    store.add_column("t", "b", "bigint")
    store.append(spark.createDataFrame([(2, 5)], "a int, b long"), "t")
    store.create(spark.createDataFrame([(1,)], "a int"), "other")
    store.append(spark.createDataFrame([(3, 6)], "a int, b long"), "t")
    assert sorted(map(tuple, store.table("t").collect())) == [(1, None), (2, 5), (3, 6)]


def test_runs_of_the_same_second_and_empty_runs(spark, scratch_dir):
    pages = _pages(spark, *_run(1, "a"), *_run(2, "b"), (3, 1, "[]"))
    folder = f"{scratch_dir}/extract-{uuid.uuid4().hex}"
    found = ingest.ingest_raw(pages, folder)
    assert sorted((r.run_id, r.line_no) for r in found.snapshots.collect()) == [(1, 1), (2, 1)]
    steps = []
    ingest.ingest_raw(pages, folder, after_step=steps.append)
    assert steps == []


def test_text_after_a_body_and_page_zero(spark):
    pages = _pages(spark, (1, 0, '[{"id":"z"}]'), (1, 1, '[{"id":"a"}]'), (1, 2, "[]"), (2, 1, '[{"id":"b"}] tail'), (2, 2, "[]"))
    assert [r.record for r in paginated_scan(pages)[0].collect()] == ['{"id":"a"}']
    assert [r.fetch_id for r in decode_pages(pages).quarantine.collect()] == [3]


def test_an_empty_page_with_an_error_status_fails_its_run(spark):
    pages = _pages(spark, *_run(1, "a"), *_run(2, "b")).withColumn("http_status", F.expr("if(run_id = 2 and page = 2, 503, 200)"))
    records, failed = paginated_scan(pages)
    assert [r.run_id for r in records.collect()] == [1]
    assert [tuple(r) for r in failed.collect()] == [(2, 2)]
    audit = {r.run_id: (r.first_empty_page, r.outcome, r.records) for r in run_page_audit(pages).collect()}
    assert audit == {1: (2, "complete", 1), 2: (2, "failed", 0)}


def test_numbers_keep_their_spelling(spark):
    record = '{"a": 12.50, "b": [1e1, "2-3", {"c": -0.10}], "d": {"e": 7}, "f": "say \\"5\\" 12.50"}'
    got = flatten_records(spark.createDataFrame([(1, record)], "k int, record string"), ["k"]).first().asDict()
    assert got == {"k": 1, "a": "12.50", "b": ["1e1", "2-3", '{"c":-0.10}'], "d_e": "7", "f": 'say "5" 12.50'}


def test_duplicate_key_rows_keeps_whole_rows(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3), ("", 4), ("", 5)], "k string, v int")
    assert sorted(map(tuple, duplicate_key_rows(df, ["k"]).collect())) == [("", 4), ("", 5), ("a", 1), ("a", 1)]


def test_key_drift_lists_moved_and_lost_values(spark):
    raw = read_table(spark, sf_dir("sf0.001"), "raw_breweries").limit(0)
    row = lambda i, kind, stamp: {"id": i, "brewery_type": kind, "country": "c", "city": kind, "state_province": "s", "ingested_at_utc": stamp}
    rows = [row("1", "b", "1"), row("2", "d", "1"), row("1", "a", "2"), row("3", "b", "2")]
    made = raw.unionByName(spark.createDataFrame(rows, "id string, brewery_type string, country string, city string, state_province string, ingested_at_utc string"), allowMissingColumns=True)
    got = sorted((r.dimension, r.type or r.city, r.old_key, r.new_key) for r in key_drift(made).collect())
    assert got == [("geo", "b", 1, 2), ("geo", "d", 2, 3), ("type", "b", 1, 2), ("type", "d", 2, 3)]
