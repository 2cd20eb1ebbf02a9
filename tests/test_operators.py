"""Operators and jobs on small rows built here, including the awkward ones."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starbrew.operators.aggregates import ConflictingRowsError, latest_per_key
from starbrew.operators.keys import dense_key
from starbrew.operators.quality import DuplicateKeyError, assert_unique, duplicate_keys
from starbrew.plans import questions
from starbrew.plans.audits import missing_key_audit, row_count_report
from starbrew.plans.layout import RAW_SCHEMA
from starbrew.plans.staging import stage_records
from starbrew.plans.star import model_star

STAMP = "2024-01-01T00:00:00+00:00"

# Made-up directory records covering padding, blanks, NULLs, odd coordinates and phones.
EDGE_RECORDS = [
    {"id": "b01", "name": "  Alpha  ", "brewery_type": " MICRO ", "city": "San Diego", "state_province": "California", "country": "United States", "latitude": "32.7", "phone": "6195550101"},
    {"id": "b02", "name": "Beta", "brewery_type": "micro", "city": " San Diego ", "state_province": "California", "country": "United States", "latitude": ""},
    {"id": "b03", "name": "Gamma", "brewery_type": "micro", "city": "Denver", "state_province": "Colorado", "country": "United States", "latitude": "null", "phone": ""},
    {"id": "b04", "name": 'Delta, "D"', "brewery_type": "micro", "city": "Portland", "state_province": "Oregon", "country": "United States", "latitude": " 45.5 "},
    {"id": "b05", "name": "Blank city", "brewery_type": "micro", "city": "", "state_province": "Oregon", "country": "United States"},
    {"id": "b06", "name": "Null city", "brewery_type": "micro", "city": None, "state_province": "Oregon", "country": "United States"},
    {"id": "b07", "name": " ", "brewery_type": "", "city": "Denver", "state_province": "Colorado", "country": "United States", "latitude": "abc"},
    {"id": "b08", "name": "No country", "brewery_type": None, "city": "Dublin", "state_province": "Leinster", "country": " ", "latitude": "12.5N"},
    {"id": "b09", "name": "인천 양조장", "brewery_type": "brewpub", "city": "Jung-gu", "state_province": "Incheon", "country": "South Korea", "latitude": "37.47", "phone": "032-555-0101"},
    {"id": "b10", "name": "Kappa", "brewery_type": "Brewpub", "city": "Yeonsu-gu", "state_province": "Incheon", "country": "South Korea", "phone": "070-5555-0102"},
    {"id": "b11", "name": "Lambda", "brewery_type": "brewpub", "city": "Jung-gu", "state_province": "Seoul", "country": "South Korea", "phone": "02-555-0103"},
    {"id": "b12", "name": "Mu", "brewery_type": "micro", "city": "Jung-gu", "state_province": "Seoul", "country": "South Korea", "phone": "070-5555-0104"},
    {"id": "b13", "name": "Nu", "brewery_type": "micro", "city": "Jung-gu", "state_province": "Incheon", "country": "South Korea", "phone": "070-5555-0105"},
    {"id": "b14", "name": "No dash", "brewery_type": "micro", "city": "Mapo-gu", "state_province": "Seoul", "country": "South Korea", "latitude": "NULL", "phone": "025550106"},
    {"id": "b15", "name": "Country code", "brewery_type": "large", "city": "Mapo-gu", "state_province": "Seoul", "country": "South Korea", "phone": "+82-2-555-0107"},
    {"id": "b16", "name": "Blank phone", "brewery_type": "brewpub", "city": "Mapo-gu", "state_province": "Seoul", "country": "South Korea", "phone": " "},
    {"id": None, "name": "No key", "brewery_type": "nano", "city": "Austin", "state_province": "Texas", "country": "United States"},
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    rows = [tuple(r.get(f.name) for f in RAW_SCHEMA.fields[:-4]) + (STAMP, "test", None, None) for r in EDGE_RECORDS]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def edge_star(edge_raw):
    return model_star(edge_raw)


def test_staging_cleans_each_column(edge_raw):
    staged = {r.brewery_id: r for r in stage_records(edge_raw).collect()}
    assert len(staged) == 16
    assert staged["b01"].name == "Alpha" and staged["b07"].name == ""
    assert staged["b01"].brewery_type == "micro" and staged["b07"].brewery_type == ""
    assert staged["b05"].city is None and staged["b02"].city == "San Diego"
    assert staged["b16"].phone is None and staged["b08"].country is None
    lat = {k: v.latitude for k, v in staged.items()}
    assert lat == {
        "b01": 32.7, "b02": None, "b03": None, "b04": 45.5, "b05": None, "b06": None, "b07": 0.0,
        "b08": 12.5, "b09": 37.47, "b10": None, "b11": None, "b12": None, "b13": None, "b14": 0.0,
        "b15": None, "b16": None,
    }


def test_strict_staging_refuses_partial_numbers(edge_raw):
    lat = {r.brewery_id: r.latitude for r in stage_records(edge_raw, strict=True).collect()}
    assert lat["b07"] is None and lat["b08"] is None and lat["b14"] is None
    assert lat["b04"] == 45.5 and lat["b01"] == 32.7


def test_staging_twice_changes_nothing(spark, edge_raw):
    once = stage_records(edge_raw)
    again = stage_records(
        once.select(F.col("brewery_id").alias("id"), *[c for c in once.columns if c != "brewery_id"]).withColumn(
            "latitude", F.col("latitude").cast("string")
        ).withColumn("longitude", F.col("longitude").cast("string"))
    )
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_dimensions_and_counts(edge_star):
    assert [(r.type_id, r.type) for r in edge_star.dim_type.orderBy("type_id").collect()] == [
        (1, "brewpub"), (2, "large"), (3, "micro"),
    ]
    geo = [(r.geo_id, r.country, r.state_province, r.city) for r in edge_star.dim_geo.orderBy("geo_id").collect()]
    assert geo == [
        (1, "South Korea", "Incheon", "Jung-gu"), (2, "South Korea", "Incheon", "Yeonsu-gu"),
        (3, "South Korea", "Seoul", "Jung-gu"), (4, "South Korea", "Seoul", "Mapo-gu"),
        (5, "United States", "California", "San Diego"), (6, "United States", "Colorado", "Denver"),
        (7, "United States", "Oregon", None), (8, "United States", "Oregon", "Portland"),
    ]
    counts = {r.table_name: r.cnt for r in row_count_report(edge_star).collect()}
    assert counts == {"stg_breweries": 16, "dim_type": 3, "dim_geo": 8, "dim_brewery": 16}
    assert tuple(missing_key_audit(edge_star.fact).first()) == (2, 3)


def test_questions_on_edge_rows(edge_raw, edge_star):
    wide = edge_star.wide()
    assert [tuple(r) for r in questions.top_regions(wide, k=1).collect()] == [("California", 2)]
    assert [tuple(r) for r in questions.top_regions(wide).collect()] == [("California", 2), ("Colorado", 1), ("Oregon", 1)]
    assert questions.segment_count(wide).first()[0] == 2
    assert [tuple(r) for r in questions.region_distribution(wide).collect()] == [("Incheon", 2), ("Seoul", 2)]
    by_city = {(r.city, r.area_code): r["count"] for r in questions.prefix_by(wide, "city").collect()}
    assert by_city[("Jung-gu", "070")] == 2 and by_city[("Mapo-gu", "+82")] == 1
    null_safe = model_star(edge_raw, null_safe=True).wide()
    assert questions.top_regions(null_safe, k=1).first()[0] == "Oregon"


def test_missing_fact_counts_on_empty_input(spark):
    empty = spark.createDataFrame([], "type_id bigint, geo_id bigint")
    assert tuple(missing_key_audit(empty).first()) == (None, None)


@pytest.mark.parametrize("parts", [None, 4])
def test_dense_keys_equal_plain_row_number(spark, parts):
    rows = [(c, s, t) for c in ("A", "B", None) for s in ("x", None, "y") for t in ("1", None)]
    df = spark.createDataFrame(rows, "c string, s string, t string").repartition(5)
    keyed, size = dense_key(df, ["c", "s", "t"], "k", partitions=parts)
    got = [(r.k, r.c, r.s, r.t) for r in keyed.orderBy("k").collect()]
    want = sorted(rows, key=lambda r: tuple((v is not None, v or "") for v in r))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == want
    assert size.rows == len(rows)


@pytest.mark.parametrize("parts", [None, 3])
def test_dense_key_gate_rejects_repeated_keys(spark, parts):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    with pytest.raises(DuplicateKeyError):
        dense_key(df, ["v"], "k", partitions=parts, unique_check="unique v")


def test_duplicate_keys_exempt_null_parts(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("a", None), ("a", None), ("A", "1")], "k string, j string")
    assert [tuple(r) for r in duplicate_keys(df, ["k", "j"]).collect()] == [("a", "1", 2)]
    with pytest.raises(DuplicateKeyError):
        assert_unique(df, ["k", "j"], "unique k, j")


def test_latest_per_key(spark):
    cols = "brewery_id string, name string, ingested_at_utc string"
    rows = [
        ("a", "old", "2024-01-01"), ("a", "new", "2024-02-01"), ("a", "new", "2024-02-01"),
        ("b", "only", "2024-01-01"), ("  ", "blank", "2024-01-01"), ("", "empty", "2024-01-01"),
        ("c ", "padded", "2024-01-01"), ("c", "plain", "2024-01-01"),
    ]
    latest = latest_per_key(spark.createDataFrame(rows, cols), "brewery_id", "ingested_at_utc")
    assert sorted(map(tuple, latest.rows.collect())) == [
        ("a", "new", "2024-02-01"), ("b", "only", "2024-01-01"), ("c", "plain", "2024-01-01"), ("c ", "padded", "2024-01-01"),
    ]
    assert latest.quarantine.count() == 2 and latest.greatest_order == "2024-02-01"


def test_latest_per_key_fails_on_conflicting_rows(spark):
    rows = [("a", "x", "2024-02-01"), ("a", "y", "2024-02-01"), ("b", "z", "2024-01-01")]
    df = spark.createDataFrame(rows, "brewery_id string, name string, ingested_at_utc string")
    with pytest.raises(ConflictingRowsError) as err:
        latest_per_key(df, "brewery_id", "ingested_at_utc")
    assert err.value.examples == ["a"] and err.value.total == 1


def test_odd_tables_fail_the_model_build(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(f"{odd}/raw_breweries.parquet")
    with pytest.raises(ConflictingRowsError):
        model_star(raw)


def test_approx_counts_within_bounds(spark):
    import os

    from starbrew.plans import audits

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw = spark.read.parquet(f"{data}/raw_breweries.parquet").where("id IS NOT NULL")
    exact = {r.ingested_at_utc: r.n for r in raw.groupBy("ingested_at_utc").agg(F.count_distinct("id").alias("n")).collect()}
    approx = {r.ingested_at_utc: r.ids for r in audits.run_approx_distinct_ids_per_batch(spark, data).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.02 * n
    current = model_star(spark.read.parquet(f"{data}/raw_breweries.parquet")).current
    placed = current.where("country IS NOT NULL AND state_province IS NOT NULL AND city IS NOT NULL")
    counts = {tuple(r[:3]): r[3] for r in placed.groupBy("country", "state_province", "city").count().collect()}
    n_rows = sum(counts.values())
    top = audits.run_approx_top_places(spark, data).collect()
    ranked = sorted(counts.values(), reverse=True)
    c10 = ranked[min(9, len(ranked) - 1)]
    assert len(top) == min(10, len(counts))
    for r in top:
        assert abs(r.breweries - counts[tuple(r[:3])]) <= 0.001 * n_rows
        assert counts[tuple(r[:3])] >= c10 - 0.002 * n_rows
    returned = {tuple(r[:3]) for r in top}
    assert all(p in returned for p, c in counts.items() if c > c10 + 0.002 * n_rows)
    places = {r.country: r.places for r in audits.run_approx_distinct_places(spark, data).collect()}
    exact_places = {}
    for (c, s, t) in counts:
        exact_places.setdefault(c, set()).add((s, t))
    for c, ps in exact_places.items():
        assert places[c] == len(ps) if len(ps) < 100 else abs(places[c] - len(ps)) <= 0.05 * len(ps)


def test_page_body_records_keep_unicode(spark):
    from starbrew.sources.pages import decode_pages

    body = json.dumps([{"id": "k", "name": "인천 Brauerei Müller"}])  # made-up record for the test
    df = spark.createDataFrame([(1, 1, 1, 200, body)], "fetch_id long, run_id long, page int, http_status int, body string")
    rec = decode_pages(df).records.first().record
    assert "인천 Brauerei Müller" in rec


def test_wide_view_from_keys_equals_join_by_key(edge_star, edge_raw):
    from starbrew.plans.star import denormalize

    for star in (edge_star, model_star(edge_raw, null_safe=True)):
        joined = denormalize(star.fact, star.dim_type, star.dim_geo)
        assert joined.columns == star.wide().columns
        assert sorted(map(repr, joined.collect())) == sorted(map(repr, star.wide().collect()))


def test_coordinate_outliers_and_conflict_drill_down(spark):
    from starbrew.plans.audits import conflicting_latest_rows, coordinate_outliers

    rows = spark.createDataFrame(
        [("a", 91.0, 0.0), ("b", -90.0, 180.0), ("c", None, -180.5), ("d", None, None)],
        "brewery_id string, latitude double, longitude double",
    )
    got = sorted(tuple(r) for r in coordinate_outliers(rows).collect())
    assert got == [("a", 91.0, 0.0, True, False), ("c", None, -180.5, False, True)]
    cols = "brewery_id string, name string, brewery_type string, city string, state_province string, country string, postal_code string, latitude double, longitude double, address_1 string, address_2 string, address_3 string, phone string, website_url string, ingested_at_utc string"
    base = ["micro", "X", None, "US", None, 1.0, None, None, None, None, None, None]
    staged = spark.createDataFrame(
        [("a", "n1", *base, "2"), ("a", "n2", *base, "2"), ("a", "n3", *base, "1"), ("b", "m", *base, "1"), ("b", "m", *base, "1")],
        cols,
    )
    assert [tuple(r) for r in conflicting_latest_rows(staged).collect()] == [("a", "2", 2, ["name"])]


def test_running_total_per_group(spark):
    from starbrew.operators.keys import running_total

    rows = [(g, b, (g * 7 + b) % 5) for g in (1, 2, 3) for b in range(1, 40)] + [(None, 1, 3), (None, 2, 4)]
    df = spark.createDataFrame(rows, "g int, b int, n int").repartition(3)
    got = {(r.g, r.b): r.before for r in running_total(df, ["g"], ["b"], "n", "before").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        total = 0
        for _, b, n in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            want[(g, b)] = total
            total += n
    assert got == want
