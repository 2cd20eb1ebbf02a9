"""The vector index against brute force: no wrong link, and nearly all true ones."""

from __future__ import annotations

import numpy as np

from starbrew.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def _brute(rows, least=0.98):
    """Links and smallest reachable id of every row."""
    usable = [i for i, r in enumerate(rows) if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    width = max(len(rows[i][1]) for i in usable)
    units = np.array([np.pad(np.array(rows[i][1], np.float32).astype(float), (0, width - len(rows[i][1]))) for i in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in usable])
    linked = (units @ units.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    low = np.array([rows[i][0] for i in usable])
    for _ in usable:
        low = np.minimum(low, np.where(linked, low, low[:, None]).min(1))
    out = {r[0]: (0, r[0]) for r in rows}
    return out | {rows[i][0]: (int(n), int(m)) for i, n, m in zip(usable, linked.sum(1), low)}


def _got(spark, rows):
    found = near_vectors.groups(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    return {r.vec_id: (r.n_links, r.component_id) for r in found}


def test_groups_and_pairs(spark):
    rng, rows = np.random.default_rng(1), []

    def add(vector, label):
        rows.append((len(rows), [float(x) for x in np.float32(vector)], int(label), "n"))

    for size, times in ((1, 1500), (2, 400), (40, 3), (300, 1)):
        for _ in range(times):
            base, label = rng.normal(size=48), rng.integers(3)
            for _ in range(size):
                add((base + rng.normal(size=48) * 0.1) * rng.uniform(0.5, 2), label)
    for _ in range(200):  # a group of exact copies, one of them scaled
        add(np.arange(1, 49), 1)
    add(2 * np.arange(1, 49), 1)
    add(2 * np.arange(1, 49), 2)
    want, got = _brute(rows), _got(spark, rows)
    assert all(got[i][0] <= want[i][0] for i in want)
    found, there = (sum(links for links, _ in x.values()) for x in (got, want))
    assert found >= 0.995 * there
    pairs = [i for i, (links, _) in want.items() if links == 1]
    assert len(pairs) > 700 and np.mean([got[i] == want[i] for i in pairs]) >= 0.97


def test_large_groups_are_dealt_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "PART", 40)
    rng, base = np.random.default_rng(3), np.ones(16)
    rows = [(i, (base + rng.normal(size=16) * rng.choice([0.02, 0.16])).tolist(), 1, "n") for i in range(300)]
    assert _got(spark, rows) == _brute(rows)


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, None, 1, "n"), (2, [], 1, "n"), (3, [0.0, 0.0], 1, "n"), (4, [nan, 1.0], 1, "n"), (5, [None, 1.0], 1, "n"), (6, [1.0, 1.0], None, "n")]
    rows += [(7, [1.0], 1, "n"), (8, [3.0, 0.0], 1, "n"), (9, [3.0, 0.1], 1, "n"), (10, [-1.0, 0.0], 1, "n"), (11, [1.0, 1.0], 2, "n"), (12, [1.0, 1.0], 2, "n")]
    assert _got(spark, rows) == _brute(rows)
    found = near_vectors.groups(spark.createDataFrame([(None, [1.0], 1, "n"), (1, [1.0], 1, "n"), (1, [1.0], 1, "n")], SCHEMA))
    assert sorted((r.vec_id or 0, r.n_links, r.kept) for r in found.collect()) == [(0, 0, True), (1, 1, True), (1, 1, True)]
    assert near_vectors.groups(spark.createDataFrame([], SCHEMA)).count() == 0
