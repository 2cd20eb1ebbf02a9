"""Packing of tokenised documents into sequences of equal length with little padding.

A document longer than a sequence fills whole sequences; what remains is one shorter piece.
How the pieces combine is a cutting-stock problem over the histogram of their lengths, rounded up
to a small step: a linear program chooses how often to use each pattern of lengths, and a knapsack
search adds patterns for as long as one improves it. Rounded down, the patterns cover nearly all
pieces; the few left over are fitted largest first. Pieces are then ranked by their length. A rank
alone says which sequence a piece gets, and the histogram which pieces stand before it there, so
no group is gathered anywhere.

A null or empty text is a document of one token, its end. Null ids and repeated rows are packed
like all others. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbrew.llm.texts import blocks
from starbrew.llm.tokens import encoder
from starbrew.session import materialize

LENGTH = 1024
#: Patterns combine lengths rounded up to multiples of this.
STEP = 8
#: The linear program stops when its bound is this close, as a share.
GAP = 0.002


def best_pattern(lengths: np.ndarray, values: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """The most valuable combination of lengths that fits, and how often it uses each."""
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(size + 1), "right")
    for room in range(1, size + 1):
        n = fitting[room]
        if n:
            total = values[:n] + best[room - lengths[:n]]
            k = int(total.argmax())
            if total[k] > best[room - 1]:
                best[room], choice[room] = total[k], k
                continue
        best[room] = best[room - 1]
    pattern, room = np.zeros(len(lengths)), size
    while room > 0:
        k = choice[room]
        if k < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= lengths[k]
    return float(best[size]), pattern


def patterns(lengths: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each so that every length is covered `counts` times."""
    m = len(lengths)
    copies = size // lengths
    used, amount, inverse = np.diag(copies).astype(float), counts / copies, np.diag(1.0 / copies)
    for _ in range(20 * m):
        worth, pattern = best_pattern(lengths, inverse.sum(0), size)
        if worth <= 1 + GAP:  # the optimum is at least amount.sum() / worth
            break
        change = inverse @ pattern
        steps = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        step = steps[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out], used[out] = step, pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    times = np.floor(amount + 1e-6).astype(np.int64)
    rows, times = used[times > 0].astype(np.int64), times[times > 0]
    left = counts - times @ rows if len(rows) else counts.copy()
    extra = []
    while left.any():
        room, row = size, np.zeros(m, np.int64)
        for k in range(m - 1, -1, -1):
            n = min(int(left[k]), room // int(lengths[k]))
            row[k], room = n, room - n * int(lengths[k])
        left = left - row
        extra.append(row)
    if extra:
        rows, times = np.concatenate([rows.reshape(-1, m), np.array(extra)]), np.concatenate([times, np.ones(len(extra), np.int64)])
    return rows, times


@dataclass(frozen=True)
class Plan:
    """Patterns of rounded lengths, and which ranks each of them takes.

    Pattern p makes the sequences from `begins[p]` on. For a rounded length k it uses `rows[p, k]`
    pieces in each, with ranks from `first[p, k]` on. `ends` counts the pieces up to each length.
    """

    lengths: np.ndarray
    ends: np.ndarray
    group: np.ndarray  # rounded length of each length
    rows: np.ndarray
    begins: np.ndarray
    first: np.ndarray

    def place(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks, counted over all pieces from the shortest."""
        sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        group = self.group[np.searchsorted(self.ends, rank, "right")]
        for k in np.unique(group).tolist():
            using = np.flatnonzero(self.rows[:, k])
            own = np.flatnonzero(group == k)
            p = using[np.searchsorted(self.first[using, k], rank[own], "right") - 1]
            nth, copy = np.divmod(rank[own] - self.first[p, k], self.rows[p, k])
            sequence[own] = self.begins[p] + nth
            # Before it stand all pieces of smaller groups and earlier ones of its own.
            for other in range(k + 1):
                before = copy if other == k else self.rows[p, other]
                for c in range(int(before.max(initial=0))):
                    some = before > c
                    there = self.first[p[some], other] + nth[some] * self.rows[p[some], other] + c
                    offset[own[some]] += self.lengths[np.searchsorted(self.ends, there, "right")]
        return sequence, offset


def plan(lengths: np.ndarray, counts: np.ndarray, size: int) -> Plan:
    """The plan for so many pieces of each length; lengths are in order."""
    step = STEP if size % STEP == 0 else 1
    rounded, group = np.unique(-(-lengths // step), return_inverse=True)
    total = np.bincount(group, counts).astype(np.int64)
    rows, times = patterns(rounded, total, size // step)
    used = rows * times[:, None]
    return Plan(lengths, np.cumsum(counts), group, rows, np.cumsum(times) - times, np.cumsum(used, 0) - used + np.cumsum(total) - total)


def pieces(docs: DataFrame, tokenizer: str, size: int, end: int) -> DataFrame:
    """Token ids of all documents in pieces of at most `size`, ranked within task and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = encoder(tokenizer).encode, np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch, _, _ in blocks(batches, "text", 1 << 19):
            found = encode(pc.fill_null(batch.column("text"), "").to_pylist(), end)
            tokens = np.array([len(x) for x in found])
            number = -(-tokens // size)
            owner = np.repeat(np.arange(len(batch)), number)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)) * size
            length = np.minimum(tokens[owner] - start, size)
            rank = np.zeros(len(owner), np.int64)
            for value in np.unique(length).tolist():
                same = np.flatnonzero(length == value)
                rank[same] = seen[value] + np.arange(len(same))
                seen[value] += len(same)
            ids = [found[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(owner.tolist(), start.tolist(), length.tolist())]
            columns = [batch.column("doc_id").take(pa.array(owner)), *map(pa.array, (start, length, tokens[owner])), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(owner), part)), pa.array(rank)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, part long, rank long"
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, size: int = LENGTH, end: int = 0) -> DataFrame:
    """Every piece with its place: doc_id, start, length, doc_tokens, ids, sequence_id and offset.

    `tokenizer` is the path of a byte-level BPE file on every machine. `ids` holds the token ids as
    little-endian unsigned 32-bit numbers; each document ends with the id `end`.
    """
    # Written once: a task that runs again would otherwise rank its pieces anew.
    table, _ = materialize(pieces(docs, tokenizer, size, end), "pieces")
    parts = table.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets, _ = materialize(parts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-ranks")
    histogram = sorted(map(tuple, offsets.groupBy("length").agg(F.sum("count")).collect()))
    lengths, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    places, shorter = plan(lengths, counts, size) if histogram else None, np.zeros(size + 1, np.int64)
    shorter[lengths] = np.cumsum(counts) - counts

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.place(shorter[length.to_numpy()] + rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    # One row for each task: its first rank for every length.
    starts = offsets.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("first"))
    ranked = table.join(starts, "part").withColumn("at", placed("length", F.col("rank") + F.col("first")[F.col("length")]))
    return ranked.select("doc_id", "start", "length", "doc_tokens", "ids", "at.sequence_id", "at.offset")
