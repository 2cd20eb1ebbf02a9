"""Ingest jobs compared with plain-Python versions over the stored pages and snapshot lines."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

import brute
from support import sf_dir
from starbrew.plans import ingest
from starbrew.sources.pages import decode_pages

SCALES = ["sf0.001", "sf0.01"]


def _parsed(s):
    return json.dumps(json.loads(s), sort_keys=True)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_pages(spark, scale):
    data = sf_dir(scale)
    got = sorted((r.fetch_id, r.run_id, r.page, r.position, _parsed(r.record)) for r in ingest.run_decode_pages(spark, data).collect())
    want = sorted((f, run, p, i, json.dumps(rec, sort_keys=True)) for f, run, p, i, rec in brute.decode(brute.load(data, "api_pages")))
    assert got == want


def test_decode_pages_quarantines_bad_responses(spark):
    rows = [
        (1, 7, 1, 500, "[]"),
        (2, 7, 1, 200, '{"message": "x"}'),  # made-up error body for the test
        (3, 7, 2, 200, "<html>"),
        (4, 7, 3, 200, None),
        (5, 7, 4, 200, '[{"id": "a"}, {"id": "b"}]'),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, run_id long, page int, http_status int, body string")
    decoded = decode_pages(df)
    assert sorted(r.fetch_id for r in decoded.quarantine.collect()) == [1, 2, 3, 4]
    assert [(r.fetch_id, r.position) for r in decoded.records.orderBy("position").collect()] == [(5, 0), (5, 1)]


@pytest.mark.parametrize("scale", SCALES)
def test_paginated_scan(spark, scale):
    data = sf_dir(scale)
    got = sorted((r.run_id, r.page, r.position, _parsed(r.record)) for r in ingest.run_paginated_scan(spark, data).collect())
    want = sorted((run, p, i, json.dumps(rec, sort_keys=True)) for run, p, i, rec in brute.scan(brute.load(data, "api_pages")))
    assert got == want


def _pages(spark, spec):
    """Pages from (page, status, n_records or body) triples, one run, fetched in order."""
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for i, (page, status, body) in enumerate(spec):
        if isinstance(body, int):
            body = json.dumps([{"id": f"r{page}-{k}"} for k in range(body)])
        rows.append((i + 1, 1, page, 200, None, status, body, t0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(
        rows,
        "fetch_id long, run_id long, page int, per_page int, max_pages int, http_status int, body string, fetched_at timestamp",
    )


def test_scan_stops_at_first_empty_page_not_short_page(spark):
    from starbrew.sources.pages import paginated_scan

    pages = _pages(spark, [(1, 200, 2), (2, 200, 1), (3, 200, 2), (4, 200, 0), (5, 200, 2)])
    records, failed = paginated_scan(pages)
    assert records.count() == 5 and failed.count() == 0


def test_scan_fails_run_with_error_page(spark):
    from starbrew.sources.pages import paginated_scan

    pages = _pages(spark, [(1, 200, 2), (2, 500, '{"message": "x"}'), (3, 200, 0)])
    records, failed = paginated_scan(pages)
    assert records.count() == 0
    assert [(r.run_id, r.first_bad_page) for r in failed.collect()] == [(1, 2)]


def test_retried_page_uses_latest_response(spark):
    from starbrew.sources.pages import paginated_scan

    pages = _pages(spark, [(1, 200, 2), (2, 503, '{"message": "busy"}'), (2, 200, 3), (3, 200, 0)])
    records, failed = paginated_scan(pages)
    assert records.count() == 5 and failed.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_run_page_audit(spark, scale):
    data = sf_dir(scale)
    pages = brute.load(data, "api_pages")
    walked = brute.walk_runs(pages)
    want = []
    for run, (ok, capped, first_empty, read) in walked.items():
        rows = [p for p in pages if p["run_id"] == run]
        failed = sum(1 for p in rows if p["http_status"] != 200 or brute.as_array(p["body"]) is None)
        distinct_pages = {p["page"] for p in rows}
        past = len([p for p in distinct_pages if first_empty is not None and p > first_empty])
        records = sum(len(brute.as_array(r["body"])) for r in read.values()) if ok else 0
        outcome = "failed" if not ok else ("capped" if capped else "complete")
        want.append((run, len(rows), failed, len(distinct_pages), first_empty, past, records, outcome))
    got = [tuple(r) for r in ingest.run_run_page_audit(spark, data).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_page_drift_duplicates(spark, scale):
    data = sf_dir(scale)
    seen = {}
    for run, page, pos, rec in brute.scan(brute.load(data, "api_pages")):
        if rec.get("id") is None:
            continue
        seen.setdefault((run, brute.text(rec["id"])), []).append((page, json.dumps(rec, sort_keys=True)))
    want = sorted(
        (run, i, len(v), sorted({p for p, _ in v}), len({r for _, r in v}) == 1)
        for (run, i), v in seen.items() if len(v) >= 2
    )
    got = sorted((r.run_id, r.id, r.occurrences, list(r.pages), r.identical) for r in ingest.run_page_drift_duplicates(spark, data).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_json(spark, scale):
    data = sf_dir(scale)
    df = ingest.run_flatten_json(spark, data)
    recs = brute.decode(brute.load(data, "api_pages"))
    keys = sorted({k for *_, rec in recs for k in brute.flatten(rec)})
    assert sorted(c for c in df.columns if c not in ("fetch_id", "position")) == keys
    got = {(r.fetch_id, r.position): r.asDict() for r in df.collect()}
    assert len(got) == len(recs)
    for f, _, _, i, rec in recs:
        flat = brute.flatten(rec)
        row = got[(f, i)]
        for k in keys:
            v = flat.get(k)
            want = [brute.text(x) for x in v] if isinstance(v, list) else brute.text(v)
            assert row[k] == want, (f, i, k)


@pytest.mark.parametrize("scale", SCALES)
def test_record_key_profile(spark, scale):
    data = sf_dir(scale)
    kinds = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}
    acc = {}
    for _, run, _, _, rec in brute.decode(brute.load(data, "api_pages")):
        for k, v in rec.items():
            present, nulls, ks = acc.get((run, k), (0, 0, set()))
            if v is None:
                nulls += 1
            else:
                ks = ks | {next(name for kind, name in kinds.items() if isinstance(v, kind))}
            acc[(run, k)] = (present + 1, nulls, ks)
    want = sorted((run, k, p, n, sorted(ks)) for (run, k), (p, n, ks) in acc.items())
    got = sorted((r.run_id, r.key, r.present, r.null_values, list(r.kinds)) for r in ingest.run_record_key_profile(spark, data).collect())
    assert got == want


def _expected_raw(data):
    pages = brute.load(data, "api_pages")
    started = {}
    for p in pages:
        t = p["fetched_at"]
        started[p["run_id"]] = min(started.get(p["run_id"], t), t)
    out = []
    for run, page, pos, rec in brute.scan(pages):
        flat = brute.flatten(rec)
        row = tuple(brute.text(flat.get(k)) for k in brute.KNOWN)
        stamp = started[run].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        tags = flat.get("tags")
        out.append(row + (stamp, "brewery_api", tuple(tags) if tags is not None else None, brute.text(flat.get("social_handle"))))
    return out


def _raw_tuples(df):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_raw(spark, scale):
    data = sf_dir(scale)
    df = ingest.run_ingest_raw(spark, data)
    assert df.columns == brute.KNOWN + ["ingested_at_utc", "source", "tags", "social_handle"]
    assert sorted(_raw_tuples(df), key=repr) == sorted(_expected_raw(data), key=repr)


@pytest.mark.parametrize("stop_after", ["snapshots", "raw", "commit"])
def test_resume_after_stop_gives_uninterrupted_rows(spark, scratch_dir, stop_after):
    data = sf_dir("sf0.001")
    pages = spark.read.parquet(f"{data}/api_pages.parquet")
    folder = f"{scratch_dir}/resume-{uuid.uuid4().hex}"

    class Stop(Exception):
        pass

    def stop(step):
        if step == stop_after:
            raise Stop(step)

    with pytest.raises(Stop):
        ingest.ingest_raw(pages, folder, after_step=stop)
    result = ingest.ingest_raw(pages, folder)
    assert sorted(_raw_tuples(result.raw), key=repr) == sorted(_expected_raw(data), key=repr)
    # Only committed snapshots are visible: one line per record, none doubled.
    assert result.snapshots.count() == len(brute.scan(brute.load(data, "api_pages")))
    # Starting once more after completion changes nothing.
    assert sorted(_raw_tuples(ingest.ingest_raw(pages, folder).raw), key=repr) == sorted(_expected_raw(data), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_jsonl_snapshot_round_trip(spark, scale):
    data = sf_dir(scale)
    df = ingest.run_jsonl_snapshot(spark, data)
    pages = brute.load(data, "api_pages")
    want = {}
    for run, page, pos, rec in brute.scan(pages):
        want.setdefault(run, []).append(json.dumps(rec, sort_keys=True))
    got = {}
    started = {run: min(p["fetched_at"] for p in pages if p["run_id"] == run) for run in want}
    names = {run: f"directory_{at.astimezone(dt.timezone.utc):%Y%m%d_%H%M%S}_{run}.jsonl" for run, at in started.items()}
    for r in df.orderBy("run_id", "line_no").collect():
        assert r.snapshot_name == names[r.run_id]
        assert "\\u" not in r.line
        got.setdefault(r.run_id, []).append((r.line_no, _parsed(r.line)))
    assert set(got) == set(want)
    for run, lines in got.items():
        assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
        assert [t for _, t in lines] == want[run]


def _lines(data):
    return brute.load(data, "snapshot_lines")


def _is_record(line):
    try:
        v = json.loads(line)
    except ValueError:
        return False
    return isinstance(v, dict) and "id" in v


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_snapshot_files(spark, scale):
    data = sf_dir(scale)
    want = []
    for l in _lines(data):
        if not _is_record(l["line"]):
            continue
        rec = brute.parse(l["line"])
        stamp = l["written_at"].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        tags = rec.get("tags")
        social = rec.get("social") or {}
        want.append(
            (l["snapshot_name"], l["run_id"], l["line_no"])
            + tuple(brute.text(rec.get(k)) for k in brute.KNOWN)
            + (tuple(tags) if tags is not None else None, brute.text(social.get("handle")), stamp)
        )
    got = _raw_tuples(ingest.run_ingest_snapshot_files(spark, data))
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_late_file_report(spark, scale):
    data = sf_dir(scale)
    files = {}
    for l in _lines(data):
        f = files.setdefault(l["snapshot_name"], {"run": l["run_id"], "at": l["written_at"], "lines": 0, "rec": 0})
        f["lines"] += 1
        f["rec"] += _is_record(l["line"])
    import re

    def event(name):
        return re.search(r"_(\d{8}_\d{6})", name).group(1)

    want = []
    for name, f in files.items():
        late = any(event(o) > event(name) and g["at"] < f["at"] for o, g in files.items())
        want.append((name, f["run"], f["lines"], f["rec"], f["lines"] - f["rec"], late))
    got = [(r.snapshot_name, r.run_id, r.lines, r.record_lines, r.bad_lines, r.late) for r in ingest.run_late_file_report(spark, data).collect()]
    assert sorted(got) == sorted(want)


def test_stamps_do_not_depend_on_session_time_zone(spark):
    data = sf_dir("sf0.001")
    pages = spark.read.parquet(f"{data}/api_pages.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ("UTC", "Asia/Seoul", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append(sorted(tuple(r) for r in ingest.run_stamps(pages).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seen[0] == seen[1] == seen[2]
    assert all(s.endswith("+00:00") for _, s, _ in seen[0])


def test_drift_duplicates_compare_records_as_parsed_json(spark):
    from starbrew.sources.pages import page_drift_duplicates

    # Made-up records: "a" repeats with nested keys reordered and spaced differently,
    # "b" repeats with a changed value, "c" occurs once.
    rows = [
        (1, 1, 0, '{"id": "a", "geo": {"lat": 1, "lon": 2}}'),
        (1, 2, 0, '{"geo":{"lon":2,"lat":1},"id":"a"}'),
        (1, 1, 1, '{"id": "b", "name": "x"}'),
        (1, 3, 0, '{"id": "b", "name": "y"}'),
        (1, 3, 1, '{"id": "c"}'),
    ]
    records = spark.createDataFrame(rows, "run_id long, page int, position int, record string")
    got = sorted((r.id, r.occurrences, list(r.pages), r.identical) for r in page_drift_duplicates(records).collect())
    assert got == [("a", 2, [1, 2], True), ("b", 2, [1, 3], False)]
