"""Similarity join of texts on their word n-grams, with the n-grams cut into fragments.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles reaches a
threshold. All shingles have one global order: rare ones first, then by hash. The order of hashes
is cut into fragments, and every step counts within fragments and sums over them:

1. Each fragment counts in how many texts its shingles occur. A text that shares too few of its
   shingles with any other text has no link; mostly few texts are left. Their numbers of shared
   shingles per fragment also bound how similar any two of them can be.
2. Two similar texts share one of the first shingles of their order. For each such shingle, every
   text is compared with one text, the one with most shared shingles. That joins nearly all copies.
3. Texts that share such a shingle but are not yet in one component are compared too, unless their
   fragments rule a link out. So no link between components is missed, and no group of copies is
   expanded into all of its pairs.

A comparison counts the common shingles of each fragment separately and adds them up.

Only A to Z are lower-cased. A text with fewer words than a shingle is one shingle of its own. A null or blank
text has no shingles and no links. Equal texts form one component, whatever their ids; a component
has the smallest id that is not null. Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starbrew.operators.graphs import components
from starbrew.llm.texts import blocks, free_name, mix, windows, words
from starbrew.session import materialize

#: Fragments that bound the similarity of two texts, and those that comparisons are split into.
BOUNDS, PARTS = 64, 8


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of a text's words, in order."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def _fragments(spark_partitions: int) -> int:
    """A power of two, so that leading bits name the fragment; more for larger inputs."""
    return max(BOUNDS, 1 << (spark_partitions - 1).bit_length())


def _cut(docs: DataFrame, size: int, fragments: int) -> DataFrame:
    """For each block of texts, one row per fragment with the shingles of its distinct sets."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"fragment int, block long, counts binary, shingles binary, texts array<struct<doc_id:{kind},place:int,n_shingles:long,set_id:long>>"
    shift = np.uint64(64 - (fragments.bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch, data, offsets in blocks(batches, "text"):
            _, _, hashes, first = words(data, offsets, fold=True)
            places: dict[int, int] = {}
            sets, texts = [], []
            for doc_id, i, j in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:]):
                own = shingles(hashes[i:j], size)
                set_id = int(mix(own).sum().view(np.int64)) if len(own) else None
                place = places.setdefault(set_id, len(sets))
                if place == len(sets):
                    sets.append(own)
                texts.append({"doc_id": doc_id, "place": place, "n_shingles": len(own), "set_id": set_id})
            flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            fragment = (flat >> shift).astype(np.int64)
            order = np.argsort(fragment, kind="stable")
            ends = np.searchsorted(fragment[order], np.arange(fragments + 1))
            flat, owner = flat[order], owner[order]
            rows = [
                (f, block, np.bincount(owner[a:b], minlength=len(sets)).astype("<u4").tobytes(), flat[a:b].astype("<u8").tobytes(), None)
                for f, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist()))
            ]
            own = block % fragments  # one of the rows also carries the texts
            rows[own] = (*rows[own][:-1], texts)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            block += 1

    names = [c.split()[0] for c in schema.split(", ")]
    texts = pa.list_(pa.struct([("doc_id", _arrow(docs)), ("place", pa.int32()), ("n_shingles", pa.int64()), ("set_id", pa.int64())]))
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), texts]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _arrow(docs: DataFrame) -> pa.DataType:
    """The type of the ids; any part of them may be null."""
    return to_arrow_type(DataType.fromDDL(docs.schema["doc_id"].dataType.simpleString()))


def _shared(fragment: pa.Table) -> pa.Table:
    """The shingles of one fragment that occur in two sets or more, and the magnitude of how many."""
    fragment = fragment.combine_chunks()
    lists = [np.frombuffer(x.as_buffer(), "<u8") for x in fragment.column("shingles")]
    _, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    level, at, rows = np.log2(count).astype(np.uint8)[place], 0, []
    for own, counts in zip(lists, fragment.column("counts")):
        levels = level[at : at + len(own)]
        at += len(own)
        counts = np.frombuffer(counts.as_buffer(), "<u4")
        kept = np.bincount(np.repeat(np.arange(len(counts)), counts)[levels > 0], minlength=len(counts))
        rows.append((kept.astype("<u4").tobytes(), own[levels > 0].tobytes(), levels[levels > 0].tobytes()))
    columns = [pa.array(c, pa.binary()) for c in zip(*rows)]
    return pa.table([fragment.column("fragment"), fragment.column("block"), *columns, fragment.column("texts")], names=["fragment", "block", "counts", "shingles", "levels", "texts"])


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per text; the first of each set that may have links carries the set's shared shingles."""
    fragments = _fragments(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cut = _cut(docs, size, fragments)
    texts = cut.schema["texts"].dataType.simpleString()
    shared = cut.groupBy("fragment").applyInArrow(_shared, f"fragment int, block long, counts binary, shingles binary, levels binary, texts {texts}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_id long, shared long, first array<bigint>, bounds array<int>, parts array<array<bigint>>"

    def gather(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        texts = next(x for x in block.column("texts").to_pylist() if x is not None)
        number = max(x["place"] for x in texts) + 1
        counts = np.array([np.frombuffer(x.as_buffer(), "<u4") for x in block.column("counts")], np.int64).reshape(-1, number)
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in block.column(name)])
        values, levels = read("shingles", "<u8"), read("levels", np.uint8)
        owner = np.concatenate([np.repeat(np.arange(number), c) for c in counts])
        order = np.lexsort((values, levels, owner))
        values, total = values[order], counts.sum(0)
        begin = np.cumsum(total) - total
        bounds = np.zeros((number, BOUNDS), np.int64)
        np.add.at(bounds.T, np.asarray(block.column("fragment")) % BOUNDS, counts)
        rows, seen = [], set()
        for x in texts:
            k, n = x["place"], x["n_shingles"]
            row = (x["doc_id"], n, x["set_id"])
            if k in seen or not n or 100 * total[k] < percent * n:
                rows.append((*row, None, None, None, None))
                continue
            seen.add(k)
            own = values[begin[k] : begin[k] + total[k]]
            # The first shingles in the global order; those that occur nowhere else come before all others.
            first = own[: max(0, n - -(-percent * n // 100) + 1 - (n - int(total[k])))]
            part = own >> np.uint64(61)
            rows.append((*row, int(total[k]), first.view(np.int64), bounds[k], [own[part == p].view(np.int64) for p in range(PARTS)]))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    names = [c.split()[0] for c in schema.split(", ")]
    longs = pa.list_(pa.int64())
    kinds = [_arrow(docs), pa.int64(), pa.int64(), pa.int64(), longs, pa.list_(pa.int32()), pa.list_(longs)]
    return materialize(shared.groupBy("block").applyInArrow(gather, schema), "shingle-sets")[0]


def _enough(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether so many common shingles reach the threshold, given the sizes of both sets."""
    return common * (100 + percent) >= (a + b) * percent


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that are linked: common shingles are counted by fragment and summed."""
    parts = sets.select("set_id", "n_shingles", F.posexplode("parts").alias("part", "own"))
    left = parts.select(F.col("set_id").alias("a"), F.col("n_shingles").alias("size_a"), "part", F.col("own").alias("own_a"))
    right = parts.select(F.col("set_id").alias("b"), F.col("n_shingles").alias("size_b"), "part", F.col("own").alias("own_b"))
    common = pairs.join(left, "a").join(right, ["b", "part"]).select("a", "b", "size_a", "size_b", F.size(F.array_intersect("own_a", "own_b")).alias("common"))
    summed = common.groupBy("a", "b", "size_a", "size_b").agg(F.sum("common").alias("common"))
    return summed.where(_enough(F.col("common"), F.col("size_a"), F.col("size_b"), percent)).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """node and root of all sets that are linked with another one."""
    entry = ["set_id", "n_shingles", "shared", "bounds"]
    entries = sets.select(*entry, F.explode("first").alias("shingle"))
    # Most shared shingles in relation to the size; equal ones are told apart by their number.
    rank = F.floor(F.col("shared") * (1 << 20) / F.col("n_shingles")) * (1 << 42) + F.shiftrightunsigned("set_id", 22)
    chosen = entries.groupBy("shingle").agg(F.max_by("set_id", rank).alias("centre"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    centres, _ = materialize(chosen.select("shingle", "centre"), "centres")
    pairs = entries.join(centres, "shingle").where("set_id <> centre").select(F.col("set_id").alias("a"), F.col("centre").alias("b")).distinct()
    links, seen = materialize(_compared(pairs, sets, percent), "links", [F.count(F.lit(1)).alias("links")])
    roots = components(links) if seen["links"] else links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    # What shares a shingle with the centre's component, or with others, but is not in it yet.
    inside = entries.join(roots, F.col("set_id") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set_id")).drop("node")
    around = centres.join(roots, F.col("centre") == F.col("node"), "left").select("shingle", F.coalesce("root", "centre").alias("main"))
    inside = inside.join(around, "shingle")
    outside = inside.where("root <> main").select("shingle", *(F.col(c).alias(f"own_{c}") for c in [*entry, "root"]))
    most = F.aggregate(F.zip_with("bounds", "own_bounds", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    open_pairs = (
        (F.col("root") != F.col("own_root"))
        & ((F.col("root") == F.col("main")) | (F.col("set_id") < F.col("own_set_id")))
        & _enough(F.least("shared", "own_shared"), F.col("n_shingles"), F.col("own_n_shingles"), percent)
        & _enough(most, F.col("n_shingles"), F.col("own_n_shingles"), percent)
    )
    same = F.col("shingle") == F.col("at")
    pairs = inside.join(outside.withColumnRenamed("shingle", "at"), same & open_pairs).select(F.col("set_id").alias("a"), F.col("own_set_id").alias("b")).distinct()
    more, seen = materialize(_compared(pairs, sets, percent), "links", [F.count(F.lit(1)).alias("links")])
    if not seen["links"]:
        return roots
    return components(more.unionAll(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def join(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every document; needs the columns doc_id and text.

    `percent` is the least Jaccard similarity of linked texts, from 1 to 100.
    """
    texts = _sets(docs, size, percent)
    sets = materialize(texts.where(F.size("first") > 0).dropDuplicates(["set_id"]).drop("doc_id"), "linked-sets")[0]
    roots = _links(sets, percent)
    placed = texts.select("doc_id", "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("node"), "left")
    placed = placed.select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Texts without words are no copies of each other, but of repeated rows only one stays. Rows
    that share an id but not their text are documents of their own.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = join(docs.select(key.alias("doc_id"), "text"), size, percent)
    name = free_name(docs, "row_key")
    first = found.where("doc_id <=> component_id").select(F.to_json("doc_id").alias(name)).distinct()
    return docs.withColumn(name, F.to_json(key)).join(first, name, "left_semi").dropDuplicates([name]).drop(name)
