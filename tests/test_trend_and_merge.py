"""Trend of the directory, merged directories and filled places against plain Python."""

from __future__ import annotations

from collections import defaultdict

from starbrew.plans.history import directory_trend, run_directory_trend, run_members_as_of
from starbrew.plans.layout import FACT_TABLE, GEO_TABLE, STAGING_COLUMNS, read_table
from starbrew.plans.matching import REPLACED_TABLE, merge_partner, probable_duplicates
from starbrew.plans.publish import build_with_filled_places
from starbrew.plans.staging import stage_records
from starbrew.plans.star import current_rows, fill_places
from starbrew.sources.tables import TableStore
from support import sf_dir

DATA = "sf0.01"


def _trend(rows):
    views = defaultdict(dict)
    for at, member, kind in rows:
        views[at][member] = kind or None
    want, before = set(), None
    for at in sorted(views):
        now = views[at]
        for kind in {*now.values(), *(before or {}).values()}:
            here = {m for m, k in now.items() if k == kind}
            there = {m for m, k in (before or {}).items() if k == kind}
            want.add((at, kind, len(here), *((None, None) if before is None else (len(here - there), len(there - here)))))
        before = now
    return {r for r in want if r[2] or r[4]}


def test_trend_between_listings(spark):
    # "a" leaves for one listing and returns with its old type: lost once, gained once.
    rows = [("1", "a", "x"), ("1", "b", ""), ("1", "c", "y"), ("2", "b", None), ("2", "c", "x"), ("3", "a", "x"), ("3", "c", "x")]
    frame = lambda r: spark.createDataFrame(r, "listed_at_utc string, brewery_id string, brewery_type string")
    assert set(map(tuple, directory_trend(frame(rows)).collect())) == _trend(rows)
    assert directory_trend(frame([])).count() == 0


def test_trend_of_all_listings(spark):
    rows = [(r.listed_at_utc, r.brewery_id, r.brewery_type) for r in run_members_as_of(spark, sf_dir(DATA)).collect()]
    got = [tuple(r) for r in run_directory_trend(spark, sf_dir(DATA)).collect()]
    assert len(got) == len(set(got)) and set(got) == _trend(rows)


def test_partner_merge_keeps_every_id_once(spark):
    own, partner = (read_table(spark, sf_dir(DATA), t) for t in ("brewery_registry", "partner_registry"))
    store = TableStore.scratch(spark, "merge-test")
    store.create(own, "brewery_registry")
    got = {r.brewery_id: r.asDict() for r in merge_partner(store, partner).collect()}
    mine = {r.brewery_id: (0, r.asDict()) for r in own.collect()}
    records = {**{r.brewery_id: (1, r.asDict()) for r in partner.collect()}, **mine}
    everything = spark.createDataFrame([tuple(r[c] for c in STAGING_COLUMNS) for _, r in records.values()], own.schema)
    group = {r.brewery_id: r.group_id for r in probable_duplicates(everything).collect()}
    groups = defaultdict(list)
    for i, (origin, r) in records.items():
        groups[group.get(i, i)].append((origin, r))
    want = {}
    for members in groups.values():
        members.sort(key=lambda m: m[1]["brewery_id"])
        members.sort(key=lambda m: m[1]["ingested_at_utc"], reverse=True)
        ranked = [r for _, r in sorted(members, key=lambda m: m[0])]
        best = dict(ranked[0])
        for c in STAGING_COLUMNS:
            if c not in ("brewery_id", "name", "ingested_at_utc", "latitude", "longitude"):
                best[c] = next((r[c] for r in ranked if r[c]), best[c])
        site = next((r for r in ranked if r["latitude"] is not None and r["longitude"] is not None), best)
        best |= {c: site[c] for c in ("latitude", "longitude")}
        want[best["brewery_id"]] = best | {"merged_ids": sorted(r["brewery_id"] for r in ranked[1:])}
    assert any(r["merged_ids"] for r in want.values())
    assert {i: repr(sorted(r.items())) for i, r in got.items()} == {i: repr(sorted(r.items())) for i, r in want.items()}
    replaced = {(r.brewery_id, r.replaced_by) for r in store.table(REPLACED_TABLE).collect()}
    assert replaced == {(old, i) for i, r in want.items() for old in r["merged_ids"]}
    assert store.table("brewery_registry").columns == STAGING_COLUMNS


def _filled(rows):
    known = {r for r in rows.values() if None not in r}
    out = {}
    for i, (country, state, city) in rows.items():
        states = {s for c, s, t in known if (c, t) == (country, city)}
        countries = {c for c, s, t in known if (s, t) == (state, city)}
        if state is None and None not in (country, city) and len(states) == 1:
            out[i] = (country, *states, city, "state_province")
        elif country is None and None not in (state, city) and len(countries) == 1:
            out[i] = (*countries, state, city, "country")
        else:
            out[i] = (country, state, city, None)
    return out


def test_places_fill_only_where_others_agree(spark):
    places = [("K", "S", "a"), ("K", None, "a"), (None, "S", "a"), (None, None, "a"), ("K", "S", None), ("K", "T", "b"), ("K", "U", "b"), ("K", None, "b"), ("L", "T", "b"), (None, "T", "b"), (None, "U", "b"), ("k", None, "a")]
    rows = {str(i): p for i, p in enumerate(places)}
    frame = spark.createDataFrame([(i, *p) for i, p in rows.items()], "brewery_id string, country string, state_province string, city string")
    assert {r.brewery_id: (r.country, r.state_province, r.city, r.filled) for r in fill_places(frame).collect()} == _filled(rows)


def test_model_is_built_from_filled_places(spark):
    raw, store = read_table(spark, sf_dir(DATA), "raw_breweries"), TableStore.scratch(spark, "filled-test")
    got = {r.brewery_id: (r.country, r.state_province, r.city, r.filled) for r in build_with_filled_places(raw, store).collect()}
    current = current_rows(stage_records(raw)).rows.collect()
    assert got == _filled({r.brewery_id: (r.country, r.state_province, r.city) for r in current})
    known = {r.geo_id: (r.country, r.state_province, r.city) for r in store.table(GEO_TABLE).collect()}
    assert set(known.values()) == {p[:3] for p in got.values() if p[0] is not None}
    assert all(known[r.geo_id] == got[r.brewery_id][:3] for r in store.table(FACT_TABLE).collect() if r.geo_id is not None)
