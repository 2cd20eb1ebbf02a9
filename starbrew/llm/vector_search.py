"""Exact nearest vectors by inner product, with a uniform threshold in three phases.

A score is the sum of partial scores over blocks of dimensions. First, every part of the table
lists its highest partial scores per block; the full scores of these entries give, for each
query, a value that its k-th best score cannot lie below. This cutoff is shared with all parts.
An entry can only reach it if some block's partial score reaches an equal share of it, so only
such entries are collected and their remaining blocks resolved exactly.

Components are quantised to floor(scale * x) and all scores are exact integers. Vectors that are
null, or hold null or non-finite components, take no part; shorter vectors count as padded with
zeros. A row is not a candidate for a query with its own vec_id; equal scores go to the smaller
vec_id. Repeated rows are candidates of their own; a query repeated with the same vector is
answered once. An empty table, or one without queries, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starbrew.session import materialize

#: Queries answered in one pass over the table, and rows of one matrix product.
QUERIES = 1 << 14
ROWS = 1 << 9
BLOCKS = 4


def quantised(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the components as integers, for the vectors that take part."""
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(usable & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, in floating point where every inner product is exact in it."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _kind(largest: int, width: int) -> type:
    return np.float64 if largest * largest * width < 1 << 52 else np.int64


def nearest(table: DataFrame, asked: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best rows for every row of the table that meets the condition `asked`.

    Returns query_id, rank, vec_id and score. Queries are answered in passes of a fixed number,
    so what the tasks share stays small.
    """
    size = F.max(F.size("vector")).alias("width")
    greatest = F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))).alias("largest")
    vectors, seen = materialize(quantised(table, scale), "vectors", [size, greatest])
    width, kind = max(seen["width"] or 1, 1), _kind(int(seen["largest"] or 0), seen["width"] or 1)
    queries = vectors.where(asked).distinct()
    total = queries.count()
    # Each pass takes the queries of one hash value; their number stays near the bound.
    passes = -(-total // QUERIES)
    answers = []
    for i in range(passes):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == i).toArrow().combine_chunks()
        if len(own):
            ids, wanted = own.column("vec_id").to_numpy(), _matrix(own.column("vector").chunk(0), width).astype(kind)
            # Written at once, so the driver holds the query vectors of one pass only.
            answers.append(materialize(_answer(vectors, ids, wanted, k), "nearest")[0])
    if not answers:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    best = answers[0]
    for more in answers[1:]:
        best = best.unionAll(more)
    order = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """For slices of the table: vec_ids and the partial scores, by block, query and row."""
    cuts = np.array_split(np.arange(queries.shape[1]), min(BLOCKS, queries.shape[1]))
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            own = part.column("vec_id").to_numpy()
            rows = _matrix(part.column("vector"), queries.shape[1]).astype(queries.dtype)
            yield own, rows, cuts, ids[:, None] == own


def _answer(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    least = np.iinfo(np.int64).min if queries.dtype == np.int64 else -np.inf

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best full scores among each slice's highest partial scores."""
        found = np.full((len(ids), k), least, queries.dtype)
        for own, rows, cuts, self in _scores(batches, ids, queries):
            top = min(k, len(own))
            listed = np.zeros(self.shape, bool)
            for cut in cuts:
                partial = np.where(self, least, queries[:, cut] @ rows[:, cut].T)
                np.put_along_axis(listed, np.argpartition(partial, len(own) - top, 1)[:, len(own) - top :], True, 1)
            full = np.where(listed & ~self, queries @ rows.T, least)
            found = np.partition(np.concatenate([found, full], 1), full.shape[1], 1)[:, full.shape[1] :]
        query, _ = np.nonzero(found > least)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found[found > least].astype(np.int64))], ["query", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    best = vectors.mapInArrow(lists, "query long, score long").withColumn("rank", F.row_number().over(order))
    known = best.where(F.col("rank") == k).toArrow()
    cutoff = np.full(len(ids), least, queries.dtype)
    cutoff[known.column("query").to_numpy()] = known.column("score").to_numpy()

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, rows, cuts, self in _scores(batches, ids, queries):
            enough = np.zeros(self.shape, bool)
            for cut in cuts:
                enough |= queries[:, cut] @ rows[:, cut].T >= cutoff[:, None] / len(cuts)
            query, row = np.nonzero(enough & ~self)
            full = np.einsum("ij,ij->i", queries[query], rows[row]) if len(query) < enough.size // 8 else (queries @ rows.T)[query, row]
            kept = full >= cutoff[query]
            columns = [query[kept], ids[query[kept]], own[row[kept]], full[kept].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "query_id", "vec_id", "score"])

    return vectors.mapInArrow(resolve, "query long, query_id long, vec_id long, score long")
