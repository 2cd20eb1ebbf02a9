"""Versions, past views and spans of loads against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from starbrew.plans.history import (
    CONFLICT_TABLE, KEY, STAMP, STATE_COLUMNS, complete_listings, member_versions, members_as_of,
    run_distinct_over_loads, run_member_history, run_members_as_of, write_history,
)
from starbrew.plans.layout import STAGING_COLUMNS, read_table
from starbrew.plans.staging import stage_records
from starbrew.sources.tables import TableStore
from support import sf_dir

PARTS = ["sf0.001", "sf0.01"]


def _plain(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _versions(rows):
    """Spans of equal states, walked load by load; ``rows`` are staged rows."""
    states = defaultdict(set)
    for r in rows:
        if r[KEY] and r[KEY].strip(" "):
            states[r[KEY], r[STAMP]].add(_plain(r[c] for c in STATE_COLUMNS))
    by_member = defaultdict(list)
    for (member, stamp), found in sorted(states.items()):
        if len(found) == 1 and (not by_member[member] or by_member[member][-1][0] != min(found, key=repr)):
            by_member[member].append((min(found, key=repr), stamp))
    out = []
    for versions in by_member.values():
        ends = [stamp for _, stamp in versions[1:]] + [None]
        out += [(*state, start, end, end is None) for (state, start), end in zip(versions, ends)]
    return out, {k for k, found in states.items() if len(found) > 1}


def _staged(spark, part):
    raw, resent = (read_table(spark, sf_dir(part), t) for t in ("raw_breweries", "raw_resends"))
    return stage_records(raw.unionByName(resent)).collect()


@pytest.mark.parametrize("part", PARTS)
def test_history_of_all_loads(spark, part):
    want, _ = _versions(_staged(spark, part))
    got = [_plain(r) for r in run_member_history(spark, sf_dir(part)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _rows(spark, *rows):
    """Staged rows of (id, name, stamp), the other columns NULL."""
    fields = [(i, n, *[None] * (len(STAGING_COLUMNS) - 3), s) for i, n, s in rows]
    kinds = ", ".join(f"{c} {'double' if c.endswith('itude') else 'string'}" for c in STAGING_COLUMNS)
    return spark.createDataFrame(fields, kinds)


def test_versions_merge_return_and_skip_conflicts(spark):
    staged = _rows(
        spark, ("a", "x", "1"), ("a", "x", "1"), ("a", "x", "3"), ("a", "y", "5"), ("a", "y", "4"), ("a", "x", "6"),
        ("b", "p", "2"), ("b", "q", "2"), ("c", None, "1"), ("c", None, "2"), ("c", "z", "3"), ("c", "w", "3"), (" ", "n", "1"), (None, "n", "1"),
    )
    store = TableStore.scratch(spark, "history-test")
    got = [(r[KEY], r["name"], r.valid_from, r.valid_to, r.is_current) for r in write_history(staged, store).collect()]
    assert sorted(got, key=repr) == [
        ("a", "x", "1", "4", False), ("a", "x", "6", None, True), ("a", "y", "4", "6", False), ("c", None, "1", None, True),
    ]
    assert sorted((r[KEY], r["name"]) for r in store.table(CONFLICT_TABLE).collect()) == [("b", "p"), ("b", "q"), ("c", "w"), ("c", "z")]


def test_past_view_takes_the_version_of_that_time(spark):
    versions, _ = member_versions(_rows(spark, ("a", "x", "10"), ("a", "y", "30"), ("b", "p", "20")))
    pages = [("10", "complete", ["a", "a", " ", None]), ("10", "complete", ["b"]), ("20", "failed", ["a"]), ("20", "complete", ["b"]), ("30", "complete", ["a", "b"])]
    listed = complete_listings(spark.createDataFrame(pages, "listed_at_utc string, outcome string, ids array<string>"))
    got = [(r.listed_at_utc, r[KEY], r["name"], r.valid_from) for r in members_as_of(listed, versions).collect()]
    assert sorted(got) == [("10", "a", "x", "10"), ("10", "b", None, None), ("30", "a", "y", "30"), ("30", "b", "p", "20")]


@pytest.mark.parametrize("part", PARTS)
def test_past_views_of_all_listings(spark, part):
    versions = defaultdict(list)
    for v in _versions(_staged(spark, part))[0]:
        versions[v[0]].append(v)
    pages = read_table(spark, sf_dir(part), "id_listings").collect()
    broken = {p.listed_at_utc for p in pages if p.outcome != "complete"}
    want = set()
    for stamp, member in {(p.listed_at_utc, i) for p in pages for i in p.ids or [] if p.listed_at_utc not in broken and i and i.strip(" ")}:
        held = [v for v in versions[member] if v[-3] <= stamp and (v[-2] is None or v[-2] > stamp)]
        want.add((stamp, *(held[0][:-2] if held else (member, *[None] * len(STATE_COLUMNS)))))
    assert {_plain(r) for r in run_members_as_of(spark, sf_dir(part)).collect()} == want


@pytest.mark.parametrize("part", PARTS)
def test_members_over_spans_of_loads(spark, part):
    loads = defaultdict(set)
    for r in read_table(spark, sf_dir(part), "raw_breweries").collect():
        if r.id and r.id.strip(" "):
            loads[r.ingested_at_utc].add(r.id)
    got = {(r.first_load, r.last_load): r.members for r in run_distinct_over_loads(spark, sf_dir(part)).collect()}
    assert got.keys() == {(a, b) for a in loads for b in loads if a <= b}
    for (a, b), n in got.items():
        exact = len(set().union(*(ids for load, ids in loads.items() if a <= load <= b)))
        assert n == exact if exact < 100 else abs(n - exact) <= exact * 0.05
