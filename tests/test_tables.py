"""Catalog loads, exports and registry merges on rows built here."""

from __future__ import annotations

import glob
import os
import uuid

import pytest

from starbrew.plans.registry import reconcile, upsert
from starbrew.sources.export import NameCollisionError, export_tables, read_csv, write_csv
from starbrew.sources.tables import TableExistsError, TableStore, UnknownColumnsError, UnknownTablesError


@pytest.fixture()
def store(spark, scratch_dir):
    return TableStore(spark, f"t_{uuid.uuid4().hex[:8]}", f"{scratch_dir}/store-{uuid.uuid4().hex}")


def test_replace_changes_rows_and_schema(spark, store):
    store.create(spark.createDataFrame([(1, "x")], "a int, b string"), "t")
    store.replace(spark.createDataFrame([("p", 1.5), ("p", 1.5)], "c string, d double"), "t")
    t = store.table("t")
    assert t.columns == ["c", "d"] and sorted(map(tuple, t.collect())) == [("p", 1.5), ("p", 1.5)]


def test_create_refuses_existing_table(spark, store):
    store.create(spark.createDataFrame([(1,)], "a int"), "t")
    with pytest.raises(TableExistsError, match="t"):
        store.create(spark.createDataFrame([(2,)], "a int"), "t")
    assert [r.a for r in store.table("t").collect()] == [1]


def test_append_by_name(spark, store):
    store.create(spark.createDataFrame([(1, "x", "m")], "a int, b string, c string"), "t")
    store.append(spark.createDataFrame([("y", 2)], "b string, a int"), "t")
    assert sorted(map(tuple, store.table("t").collect())) == [(1, "x", "m"), (2, "y", None)]
    with pytest.raises(UnknownColumnsError, match="z"):
        store.append(spark.createDataFrame([(3, "q")], "a int, z string"), "t")
    assert store.table("t").count() == 2


def test_summary_and_listing(spark, store):
    store.create(spark.createDataFrame([(1,), (2,)], "a int"), "b_table")
    store.create(spark.createDataFrame([(1,)], "a int"), "a_table")
    spark.sql(f"CREATE VIEW {store.qualified('a_view')} AS SELECT 1 AS x")
    assert [tuple(r) for r in store.summary(["b_table", "nope", "a_table"]).collect()] == [
        ("b_table", 2), ("nope", -1), ("a_table", 1),
    ]
    assert [tuple(r) for r in store.list_tables().collect()] == [("a_table", "table"), ("b_table", "table")]
    assert [tuple(r) for r in store.list_tables(include_views=True).collect()] == [
        ("a_table", "table"), ("b_table", "table"), ("a_view", "view"),
    ]


def test_sql_files_checked_before_running(spark, store, scratch_dir):
    first = f"{scratch_dir}/s-{uuid.uuid4().hex}.sql"
    with open(first, "w") as f:
        f.write("CREATE TABLE made_by_script AS SELECT 1 AS x;")
    with pytest.raises(FileNotFoundError):
        store.run_sql_files([first, f"{scratch_dir}/missing.sql"])
    assert not store.exists("made_by_script")
    before = spark.catalog.currentDatabase()
    store.run_sql_files([first])
    assert store.exists("made_by_script")
    assert spark.catalog.currentDatabase() == before


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up rows: separators, quotes, line breaks, Hangul, umlauts, padding, blanks.
    rows = [("b04", 'Delta, "D"', 45.5, None), ("b09", "인천 양조장\nline two", 0.0001, " pad "), ("b10", "", None, "Müller")]
    df = spark.createDataFrame(rows, "id string, name string, lat double, note string")
    path = f"{scratch_dir}/csv-{uuid.uuid4().hex}"
    assert write_csv(df, path) == 3
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{path}/part-*.csv"))
    assert '"Delta, ""D"""' in text and "인천 양조장" in text and " pad " in text
    back = sorted(map(tuple, read_csv(spark, path, df.schema).collect()))
    assert back == [("b04", 'Delta, "D"', 45.5, None), ("b09", "인천 양조장\nline two", 0.0001, " pad "), ("b10", None, None, "Müller")]


def test_export_validates_names_first(spark, store, scratch_dir):
    store.create(spark.createDataFrame([(1,)], "a int"), "dim_geo")
    out = f"{scratch_dir}/export-{uuid.uuid4().hex}"
    with pytest.raises(UnknownTablesError, match="nope"):
        export_tables(store, out, names=["dim_geo", "nope"])
    assert not os.path.exists(out)
    spark.sql(f"CREATE VIEW {store.qualified('v')} AS SELECT 1 AS x")
    with pytest.raises(UnknownTablesError, match="v"):
        export_tables(store, out, names=["v"])
    manifest = export_tables(store, out, names=["v"], include_views=True)
    assert [tuple(r) for r in manifest.collect()] == [("v", "v.csv", 1)]


def test_export_file_names_are_sanitised_and_unique(spark):
    from starbrew.sources.export import file_names

    assert file_names(spark, ["a/b\\c d"], ".csv") == {"a/b\\c d": "a_b_c_d.csv"}
    with pytest.raises(NameCollisionError):
        file_names(spark, ["a b", "a_b"], ".csv")


REG = "brewery_id string, name string, brewery_type string, city string, state_province string, country string, postal_code string, latitude double, longitude double, address_1 string, address_2 string, address_3 string, phone string, website_url string, ingested_at_utc string"


def _row(i, name, stamp, lat=1.0):
    return (i, name, "micro", None, None, "X", None, lat, None, None, None, None, None, None, stamp)


def test_upsert_and_reconcile(spark):
    current = spark.createDataFrame(
        [_row("new", "n", "2024-02"), _row("upd", "u2", "2024-02"), _row("old", "o1", "2024-01"), _row("same", "s", "2024-02")], REG
    )
    registry = spark.createDataFrame(
        [_row("upd", "u1", "2024-01"), _row("old", "fixed", "2024-03"), _row("gone", "g", "2024-01"), _row("same", "s", "2024-01")], REG
    )
    merged = {r.brewery_id: (r.name, r.ingested_at_utc) for r in upsert(current, registry).collect()}
    assert merged == {
        "new": ("n", "2024-02"), "upd": ("u2", "2024-02"), "old": ("fixed", "2024-03"),
        "gone": ("g", "2024-01"), "same": ("s", "2024-02"),
    }
    again = upsert(current, upsert(current, registry))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, upsert(current, registry).collect()))
    status = {r.brewery_id: (r.status, list(r.changed_columns)) for r in reconcile(current, registry).collect()}
    assert status == {
        "new": ("new", []), "upd": ("changed", ["name"]), "old": ("changed", ["name"]),
        "gone": ("missing", []), "same": ("same", []),
    }


def test_parquet_export_round_trip_keeps_blanks_and_nulls(spark, store, scratch_dir):
    rows = [("a", "", None, 1.5), ("b", None, "x", None)]
    df = spark.createDataFrame(rows, "k string, e string, n string, d double")
    store.create(df, "dim_geo")
    out = f"{scratch_dir}/pq-{uuid.uuid4().hex}"
    manifest = export_tables(store, out, names=["dim_geo"], fmt="parquet")
    assert [tuple(r) for r in manifest.collect()] == [("dim_geo", "dim_geo.parquet", 2)]
    back = spark.read.parquet(f"{out}/dim_geo.parquet")
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == rows


def test_publish_is_all_or_nothing(spark, store):
    from pyspark.sql import functions as F

    store.create(spark.createDataFrame([(1,)], "a int"), "one")
    store.create(spark.createDataFrame([(2,)], "a int"), "two")
    good = spark.createDataFrame([(10,)], "a int")
    failing = spark.createDataFrame([(20,)], "a int").select(F.raise_error(F.lit("stop")).cast("int").alias("a"))
    with pytest.raises(Exception, match="stop"):
        store.publish({"one": good, "two": failing})
    assert [r.a for r in store.table("one").collect()] == [1]
    assert [r.a for r in store.table("two").collect()] == [2]


def test_failed_model_build_keeps_published_tables(spark, store):
    from support import data_root

    from starbrew.operators.aggregates import ConflictingRowsError
    from starbrew.plans.publish import build_star_schema

    good = spark.read.parquet(f"{data_root()}/sf0.001/raw_breweries.parquet")
    build_star_schema(good, store)
    before = {t: sorted(map(tuple, store.table(t).collect())) for t in ("dim_type", "dim_geo", "dim_brewery")}
    odd = spark.read.parquet(f"{data_root()}/odd/raw_breweries.parquet")
    with pytest.raises(ConflictingRowsError):
        build_star_schema(odd, store)
    after = {t: sorted(map(tuple, store.table(t).collect())) for t in ("dim_type", "dim_geo", "dim_brewery")}
    assert after == before
