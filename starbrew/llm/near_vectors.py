"""Groups of nearly equal vectors, found through a pivot-permutation index.

Some hundred reference points are chosen from a sample of the vectors, no two of them alike. A
vector is described by its nearest reference points in order. Nearly equal vectors have nearly the
same description, so each vector is entered into inverted lists, one for every two of its four
nearest points. Within a list, vectors that share enough points become candidates; a matrix product
counts the shared points. Only vectors joined by candidates are then compared, by their cosine in
double precision, so no link below the threshold is reported. The index can miss a link between two
vectors that no third one joins; the tests measure how many it finds.

Only vectors with equal labels are compared. Vectors without a label, null or zero ones and those
with null or non-finite components are linked with nothing; shorter vectors count as padded with
zeros. Equal vectors are indexed once, as one node known by a 64-bit hash, and counted as often as
they occur, repeated rows too. Long lists and groups are dealt in parts, each pair of parts to a
task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbrew.llm import samples
from starbrew.operators.graphs import components
from starbrew.session import materialize

#: Reference points at most, and the vectors they are chosen from. A point takes ten bits.
PIVOTS, SAMPLE, BITS = 1 << 10, 1 << 13, 10
#: Points that describe a vector, those among them that candidates share, and those that name its lists.
NEAREST, SHARED, LISTED = 12, 7, 4
#: Rows of a list or group that one task compares with each other or with as many more.
PART = 1 << 13
_ROWS = 1 << 10


def _usable() -> Column:
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()


def _units(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column with length 1."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def choose_pivots(vectors: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Up to `most` of the vectors, in their order, of which no two are alike."""
    chosen = np.empty((min(most, len(vectors)), vectors.shape[1]), np.float32)
    n = 0
    for v in vectors.astype(np.float32):
        if n < len(chosen) and (chosen[:n] @ v < 0.9).all():
            chosen[n] = v
            n += 1
    return chosen[:n]


def _described(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The nearest reference points of each vector, nearest first, packed into two numbers."""
    nearest = min(NEAREST, len(pivots))
    half = NEAREST // 2
    weights = 1 << (BITS * np.arange(half, dtype=np.int64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pivots @ _units(batch.column("embedding"), pivots.shape[1]).astype(np.float32).T
            # With too few reference points, all vectors share made-up ones.
            points = np.tile(np.arange(NEAREST), (len(batch), 1))
            points[:, :nearest] = np.argsort(-near, 0, kind="stable")[:nearest].T
            packed = [points[:, :half] @ weights, points[:, half:] @ weights]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["embedding"]).columns, *map(pa.array, packed)], [*batch.schema.names[:-1], "near", "far"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "embedding")
    return rows.mapInArrow(describe, f"{kinds}, near long, far long")


def _dealt(rows: DataFrame, group: list[str], every: int = 1) -> DataFrame:
    """Rows with the column `run`, sorted by it: rows of a group that are to be compared have the same.

    A large group is cut into parts, and each pair of parts is a run. `second` tells the rows of the
    later part. Sizes are exact, or estimated from one of `every` rows.
    """
    sizes = rows.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).groupBy(*group).agg((F.count(F.lit(1)) * every).alias("n"))
    large, seen = materialize(sizes.where(F.col("n") > PART).withColumn("parts", F.ceil(F.col("n") / PART)), "large-groups", [F.count(F.lit(1)).alias("groups")])
    if seen["groups"]:
        part = F.pmod(F.xxhash64("node", F.lit(1)), F.coalesce("parts", F.lit(1)))
        rows = rows.join(large.drop("n"), group, "left").withColumn("part", part)
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
        pair, second = [F.least("part", "other"), F.greatest("part", "other")], F.when(F.col("part") != F.col("other"), F.col("part") > F.col("other"))
    else:
        pair, second = [F.lit(0), F.lit(0)], F.lit(None).cast("boolean")
    rows = rows.withColumns({"run": F.xxhash64(*group, *pair), "second": second})
    return rows.repartition("run").sortWithinPartitions("run")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each run that has two or more."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        run = held.column("run").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(run[1:] != run[:-1]) + 1])
        for at in np.flatnonzero(np.diff(cuts) > 1):
            yield held.slice(cuts[at], cuts[at + 1] - cuts[at])
        held = held.slice(cuts[-1])
    if held is not None and len(held) > 1:
        yield held


def _lowest(linked: Callable[[slice], np.ndarray], ids: np.ndarray) -> np.ndarray:
    """For each row the smallest id reachable by links; `linked` gives some rows of the link matrix."""
    low, before = ids.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        for at in range(0, len(ids), _ROWS):
            rows = slice(at, at + _ROWS)
            low[rows] = np.where(linked(rows), low, low[rows, None]).min(1)
    return low


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all vectors of a list which share enough reference points."""
    a, b = [], []
    shifts = BITS * np.arange(NEAREST // 2)
    for run in _runs(batches):
        ids = run.column("node").to_numpy()
        points = np.concatenate([run.column(c).to_numpy()[:, None] >> shifts & (1 << BITS) - 1 for c in ("near", "far")], 1)
        values, column = np.unique(points, return_inverse=True)
        has = np.zeros((len(ids), len(values)), np.float32)
        np.put_along_axis(has, column.reshape(points.shape), 1, 1)
        low = _lowest(lambda rows: has[rows] @ has.T >= SHARED, ids)
        a.append(ids[low != ids])
        b.append(low[low != ids])
        if len(a) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
            a, b = [], []
    if a:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _compared(rows: DataFrame, width: int, least: float) -> DataFrame:
    """For each run: its vectors, the number of rows linked with each, and the smallest node reachable."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            _, once = np.unique(run.column("node").to_numpy(), return_index=True)
            run = run.take(once).combine_chunks()
            ids, copies = run.column("node").to_numpy(), run.column("copies").to_numpy()
            units = _units(run.column("embedding").chunk(0), width)
            second = run.column("second").to_numpy(zero_copy_only=False)
            apart = second[0] is not None

            def linked(rows: slice) -> np.ndarray:
                near = units[rows] @ units.T >= least
                near[np.arange(len(near)), np.arange(len(ids))[rows]] = False
                return near & (second[rows, None] != second) if apart else near

            links = np.concatenate([linked(slice(at, at + _ROWS)) @ copies for at in range(0, len(ids), _ROWS)])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(_lowest(linked, ids))], ["node", "links", "low"])

    return rows.select("run", "node", "copies", "second", "embedding").mapInArrow(compare, "node long, links long, low long")


def groups(table: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vec_id, embedding and label.

    Rows are linked if their cosine is `least` or more. `component_id` is the smallest vec_id
    reachable by links; the row that has it is kept. A row without vec_id is linked with nothing
    and kept.
    """
    usable = _usable() & F.col("vec_id").isNotNull()
    table = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.xxhash64("label", "embedding")).alias("node"), "label", "embedding")
    vectors = table.where("node is not null")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = samples.uniform(vectors, "node", SAMPLE).select("node", "embedding").orderBy("node").toArrow().combine_chunks()
    pivots = choose_pivots(_units(sample.column("embedding").chunk(0), width)) if len(sample) else np.zeros((0, width), np.float32)

    described = _described(vectors, pivots)
    classes, _ = materialize(
        described.groupBy("node", "label").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.max("near").alias("near"), F.max("far").alias("far")),
        "vector-classes",
    )
    point = [F.shiftright("near", BITS * i).bitwiseAND((1 << BITS) - 1) for i in range(LISTED)]
    lists = F.array(*[F.least(a, b) * PIVOTS + F.greatest(a, b) for a, b in combinations(point, 2)])
    entries = _dealt(classes.select("label", F.explode(lists).alias("list"), "node", "near", "far"), ["label", "list"], every=64)
    joined = components(entries.select("run", "node", "near", "far").mapInArrow(_candidates, "a long, b long"))

    members = joined.join(classes.select("node", "vec_id", "copies"), "node")
    members = vectors.select("node", "vec_id", "embedding").join(members, ["node", "vec_id"])
    compared, _ = materialize(_compared(_dealt(members, ["root"]), width, least), "vector-links")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(compared.select(F.col("node").alias("a"), F.col("low").alias("b")))
    found = classes.select("node", "vec_id", "copies").join(links, "node", "left").join(roots, "node", "left")
    found = found.where("copies > 1 or links > 0").withColumn("root", F.coalesce("root", "node"))
    least_ids = found.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    found = found.join(least_ids, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found, _ = materialize(found, "vector-groups")
    component = F.coalesce("component_id", "vec_id")
    return table.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
