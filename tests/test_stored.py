"""Jobs that refresh, read or restore stored tables, against full builds and plain Python."""

from __future__ import annotations

import datetime as dt

import brute
import pytest
from support import sf_dir
from starbrew.plans.layout import  RAW_SCHEMA, STAGING_COLUMNS, read_table
from starbrew.plans.publish import build_star_schema
from starbrew.plans.registry import RETIRED, full_sync, newest_full_fetch, sync_registry
from starbrew.plans.staging import stage_records
from starbrew.sources.tables import TableStore

PARTS = ["sf0.001", "sf0.01"]


def _set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _raw(spark, *rows):
    """Made-up raw rows of (id, type, city, stamp); an empty city has no state."""
    names = [f.name for f in RAW_SCHEMA]
    full = [{"id": i, "brewery_type": t, "city": c, "state_province": c and "S", "country": "X", "ingested_at_utc": s} for i, t, c, s in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], RAW_SCHEMA)


def _full_fetch(part):
    """Last record of each member in the newest complete run, and its stamp."""
    pages = brute.load(sf_dir(part), "api_pages")
    runs = {run for run, (ok, capped, _, _) in brute.walk_runs(pages).items() if ok and not capped}
    stamps = {run: min(p["fetched_at"] for p in pages if p["run_id"] == run).astimezone(dt.timezone.utc) for run in runs}
    stamps = {run: f"{at:%Y-%m-%dT%H:%M:%S}+00:00" for run, at in stamps.items()}
    newest = max(stamps.values())
    members = {r[3]["id"]: r[3] for r in sorted(brute.scan(pages), key=lambda r: r[:3]) if stamps.get(r[0]) == newest and (r[3].get("id") or "").strip(" ")}
    return members, newest


@pytest.mark.parametrize("part", PARTS)
def test_full_sync_of_the_registry(spark, part):
    members, stamp = _full_fetch(part)
    store = TableStore.scratch(spark, "sync-test")
    registry = read_table(spark, sf_dir(part), "brewery_registry")
    store.create(registry, "brewery_registry")
    old = {r.brewery_id: tuple(r[c] for c in STAGING_COLUMNS) for r in registry.collect()}
    rows = [tuple(brute.text(m.get(f.name)) if f.name in brute.KNOWN else stamp if f.name == "ingested_at_utc" else None for f in RAW_SCHEMA) for m in members.values()]
    staged = {r.brewery_id: tuple(r[c] for c in STAGING_COLUMNS) for r in stage_records(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    want = {}
    for member in old.keys() | staged.keys():
        newer = member in old and old[member][-1] > stamp
        want[member] = (*(old[member] if member not in staged or newer else staged[member]), None if member in staged or newer else stamp)
    pages = read_table(spark, sf_dir(part), "api_pages")
    for _ in range(2):
        assert _set(sync_registry(store, pages)) == sorted(want.values(), key=repr)


def test_retired_members_keep_their_time(spark):
    row = lambda i, stamp, *more: (i, "n", *[None] * 5, 1.0, 1.0, *[None] * 5, stamp, *more)
    kinds = ", ".join(f"{c} {'double' if c.endswith('itude') else 'string'}" for c in STAGING_COLUMNS)
    load = spark.createDataFrame([row("back", "5"), row("new", "5")], kinds)
    registry = spark.createDataFrame([row("back", "1", "3"), row("gone", "1", "3"), row("left", "2", None), row("fixed", "7", None)], f"{kinds}, {RETIRED} string")
    got = {r.brewery_id: r[RETIRED] for r in full_sync(load, "5", registry).collect()}
    assert got == {"back": None, "new": None, "gone": "3", "left": "5", "fixed": None}
    assert _set(full_sync(load.limit(0), None, registry)) == _set(registry)
    pages = read_table(spark, sf_dir("sf0.001"), "api_pages").limit(0)
    assert newest_full_fetch(pages)[1] is None
