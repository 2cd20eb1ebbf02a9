"""Property tests: number parsing against a plain-Python version, dense keys under any partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starbrew.functions.numbers import parse_number
from starbrew.operators.keys import dense_key

NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def lenient(text):
    if text is None or text.strip(" ") in ("", "null"):
        return None
    m = re.match(r"\s*(" + NUMBER + ")", text, re.ASCII)
    return float(m.group(1)) if m else 0.0


def strict(text):
    if text is None:
        return None
    m = re.fullmatch(r"\s*(" + NUMBER + r")\s*", text, re.ASCII)
    return float(m.group(1)) if m else None


number_like = st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ A-Za-z]{0,3}\Z")
texts = st.one_of(st.none(), number_like, st.sampled_from(["", " ", "null", "NULL", "NaN", "Infinity", "n/a", "12.5N", " 45.5 "]),
                  st.text(alphabet="0123456789.eE+- abcN\t", max_size=8))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_number_matches_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.l, r.s) for r in df.select("i", parse_number("v").alias("l"), parse_number("v", strict=True).alias("s")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (lenient(v), strict(v)), v


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["a", "B", "b", "ä", None]), st.one_of(st.none(), st.integers(0, 5).map(str))), min_size=1, max_size=30, unique=True),
    st.integers(1, 6),
    st.booleans(),
)
def test_dense_keys_are_one_to_n_in_order(spark, rows, parts, single):
    df = spark.createDataFrame(rows, "x string, y string").repartition(parts)
    keyed, _ = dense_key(df, ["x", "y"], "k", partitions=None if single else parts)
    got = [(r.k, r.x, r.y) for r in keyed.orderBy("k").collect()]
    order = sorted(rows, key=lambda r: tuple((v is not None, v.encode("utf-8") if v else b"") for v in r))
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == order


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "B", "", "  ", "c "]),
            st.sampled_from(["2024-01", "2024-02", "2024-03"]),
            st.sampled_from(["x", "y", None]),
            st.sampled_from([1.0, -0.5, None]),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_latest_per_key_matches_plain_python(spark, rows):
    import pytest

    from starbrew.operators.aggregates import ConflictingRowsError, latest_per_key

    df = spark.createDataFrame(rows, "brewery_id string, ingested_at_utc string, name string, lat double")
    valid = [r for r in rows if r[0].strip(" ") != ""]
    latest = {}
    for r in valid:
        latest[r[0]] = max(latest.get(r[0], r[1]), r[1])
    current = {}
    for r in valid:
        if r[1] == latest[r[0]]:
            current.setdefault(r[0], set()).add(r)
    conflicts = sorted(k for k, v in current.items() if len(v) > 1)
    if conflicts:
        with pytest.raises(ConflictingRowsError) as err:
            latest_per_key(df, "brewery_id", "ingested_at_utc")
        assert err.value.examples == conflicts
        return
    got = latest_per_key(df, "brewery_id", "ingested_at_utc")
    assert sorted(map(tuple, got.rows.collect()), key=repr) == sorted((next(iter(v)) for v in current.values()), key=repr)
    assert got.quarantine.count() == len(rows) - len(valid)
