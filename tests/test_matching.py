"""Duplicates and neighbours against comparing all pairs."""

from __future__ import annotations

import math
import random
import unicodedata

import pytest
from support import sf_dir

from starbrew.plans.layout import read_table
from starbrew.plans.matching import near_pairs, nearest_breweries, probable_duplicates, run_nearest_breweries, run_probable_duplicates
from starbrew.plans.star import current_rows
from starbrew.plans.staging import stage_records


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _groups(rows):
    """Groups of (id, name, country, postal code), every two rows of a place compared."""
    places = {}
    for i, name, country, code in rows:
        core = "".join(c for c in (name or "").lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
        if country and code and core:
            places.setdefault((country.lower(), code.lower()), []).append((i, core))
    root = {i: i for own in places.values() for i, _ in own}
    for own in places.values():
        for i, a in own:
            for j, b in own:
                n = max(len(a), len(b)) // 5
                if i < j and abs(len(a) - len(b)) <= n and _edits(a, b) <= n:
                    low, high = sorted((root[i], root[j]))
                    root = {k: low if r == high else r for k, r in root.items()}
    sizes = {r: list(root.values()).count(r) for r in root.values()}
    return sorted((i, r, sizes[r]) for i, r in root.items() if sizes[r] > 1)


@pytest.mark.parametrize("part", ["sf0.001", "sf0.01"])
def test_duplicates_of_both_registries(spark, part):
    rows = {}
    for table in ("partner_registry", "brewery_registry"):
        rows |= {r.brewery_id: (r.brewery_id, r.name, r.country, r.postal_code) for r in read_table(spark, sf_dir(part), table).collect()}
    want = _groups(rows.values())
    assert want and sorted(map(tuple, run_probable_duplicates(spark, sf_dir(part)).collect())) == want


def test_duplicates_in_one_crowded_place(spark):
    rng, rows = random.Random(7), [("n1", None, "X", "1"), ("n2", "Solo", None, "1"), ("n3", "!!", "X", "1"), ("n4", "ab", "X", ""), ("n5", "a", "x", "1"), ("n6", "A.", "X", "1")]
    for base in range(60):
        name = "".join(rng.choice("abcé 1") for _ in range(rng.choice([3, 5, 9, 10, 14, 20, 41])))
        for copy in range(4):
            letters = list(name)
            for _ in range(rng.randrange(1 + len(name) // 4)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.randrange(2)] = rng.choice(["", "b", "xy"])
            rows.append((f"{base:02d}-{copy}", "".join(letters).title(), rng.choice("Xx"), "1"))
    found = probable_duplicates(spark.createDataFrame(rows, "brewery_id string, name string, country string, postal_code string"))
    assert sorted(map(tuple, found.collect())) == _groups(rows)


def _km(a, b):
    (la, lo), (la2, lo2) = ([math.radians(v) for v in p] for p in (a, b))
    part = math.sin((la2 - la) / 2) ** 2 + math.cos(la) * math.cos(la2) * math.sin((lo2 - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(part, 1)))


def _same_neighbours(found, places):
    got = {}
    for r in found.collect():
        got.setdefault(r.brewery_id, []).append((r.rank, r.neighbour_id, r.distance_km))
    assert got.keys() == (places.keys() if len(places) > 1 else set())
    for i, own in got.items():
        # A micrometre decides no tie: equal places give equal distances.
        want = sorted((round(_km(places[i], p), 9), j) for j, p in places.items() if j != i)[:3]
        assert [(rank, j, pytest.approx(km, abs=1e-6)) for rank, (km, j) in enumerate(want, 1)] == sorted(own)


def test_neighbours_everywhere_on_the_sphere(spark):
    rng = random.Random(8)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(37 + rng.gauss(0, 0.01), 127 + rng.gauss(0, 0.01)) for _ in range(200)]
    points += [(90.0, 5.0), (89.9, -170.0), (-16.5, 179.99), (-16.5, -179.99), (-16.6, 180.0), (-16.6, -180.0)]
    points += [(48.1, 11.5)] * 9 + [(12.5, 41.0)] * 2
    places = {f"b{rng.randrange(10**6):06d}-{i}": p for i, p in enumerate(points)}
    rows = [(i, *p) for i, p in places.items()] + [("x1", None, 1.0), ("x2", 0.0, 5.0), ("x3", 91.0, 5.0), ("x4", float("nan"), 5.0), ("x5", 5.0, float("inf"))]
    frame = lambda rows: spark.createDataFrame(rows, "brewery_id string, latitude double, longitude double")
    _same_neighbours(nearest_breweries(frame(rows)), places)
    for few in (0, 1, 3):
        _same_neighbours(nearest_breweries(frame(rows[:few])), dict(list(places.items())[:few]))


def test_neighbours_of_current_breweries(spark):
    data = sf_dir("sf0.01")
    rows = current_rows(stage_records(read_table(spark, data, "raw_breweries"))).rows.collect()
    usable = {r.brewery_id: (r.latitude, r.longitude) for r in rows if r.latitude and r.longitude and abs(r.latitude) <= 90 and abs(r.longitude) <= 180}
    _same_neighbours(run_nearest_breweries(spark, data), usable)


def test_crowded_neighbourhoods_compare_few_places(spark):
    rng = random.Random(9)
    # Dense towns, with a lone place beside each: the search must not take in whole towns.
    towns = [(rng.uniform(-60, 60), rng.uniform(-170, 170)) for _ in range(5)]
    points = {(a + rng.gauss(0, 0.01), b + rng.gauss(0, 0.01)) for a, b in towns for _ in range(600)} | {(a + 0.2, b) for a, b in towns}
    rows = [(*p, [f"b{i}"]) for i, p in enumerate(sorted(points))]
    pairs = near_pairs(spark.createDataFrame(rows, "latitude double, longitude double, ids array<string>"), 3)
    assert 3 * len(rows) <= pairs.count() < 8 * len(rows)
