"""Byte language model: context-tree weighting over the last five bytes.

Each byte is a path of eight binary choices. For every context of zero to five preceding bytes
and every choice, the Krichevsky-Trofimov estimate predicts the next bit from counts;
context-tree weighting mixes the estimates of all depths by how well each would have coded the
training texts. Where a context was never seen, the next shorter one predicts in its place.

The model is a table with the count of every run of six bytes, so it grows with the training
texts. To score texts, they are taken in blocks of some MB. The distinct runs of all blocks are
put into the tree, which is weighted in parts: contexts with the same last three bytes lie in
one part, and the driver holds only the contexts of up to two bytes, at most 65,793. Each block
then gets the probabilities of its own runs by a join and adds them up for its texts.

A text's probability includes its end, coded as a zero byte, so a null or empty text scores
the probability of ending at once. A to Z count as a to z. Without training texts all bytes
are equally likely. Null ids and repeated rows are scored like all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbrew.llm.texts import CHUNK, FOLD, buffers
from starbrew.session import materialize

DEPTH = 5
#: Runs of bytes in one part of the tree, on average.
PART = 1 << 18


def _runs(text: np.ndarray) -> Iterator[np.ndarray]:
    """Each byte of the text and its end as a number: the byte before it, the one before that, ..., itself."""
    whole = len(text) + 1
    for at in range(0, whole, CHUNK):
        to = min(at + CHUNK, whole)
        piece = np.zeros(to - at + DEPTH, np.int64)
        lo = max(at - DEPTH, 0)
        own = FOLD[text[lo : min(to, len(text))]]
        piece[lo - at + DEPTH : lo - at + DEPTH + len(own)] = own
        run = piece[DEPTH:].copy()
        for back in range(1, DEPTH + 1):
            run |= piece[DEPTH - back : len(piece) - back] << (8 * (DEPTH + 1 - back))
        yield run


def _block_runs(docs: DataFrame) -> DataFrame:
    """The distinct runs of each block, with their counts: block, run, n."""

    def folded(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        run, at = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
        return run, np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_block, found, fresh, size = None, [], [], 0

        def close() -> pa.RecordBatch:
            run, n = folded([*found, np.unique(np.concatenate(fresh), return_counts=True)] if fresh else found)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(run), open_block)), pa.array(run), pa.array(n)], ["block", "run", "n"])

        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            for block, a, b in zip(batch.column("block").to_pylist(), offsets[:-1], offsets[1:]):
                if block != open_block and open_block is not None:
                    yield close()
                    found, fresh, size = [], [], 0
                open_block = block
                for run in _runs(data[a:b]):
                    fresh.append(run)
                    size += len(run)
                    if size >= 1 << 22:
                        found.append(np.unique(np.concatenate(fresh), return_counts=True))
                        fresh, size = [], 0
        if open_block is not None:
            yield close()

    return docs.select("block", "text").mapInArrow(count, "block long, run long, n long")


def fit(docs: DataFrame) -> DataFrame:
    """Count every run of six bytes in texts that `texts.in_blocks` has stored: run, n."""
    return materialize(_block_runs(docs).groupBy("run").agg(F.sum("n").alias("n")), "byte-runs", compression="zstd")[0]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after raising the argument by 6."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


@dataclass(frozen=True)
class _Choice:
    """One of the eight choices of a byte, in all contexts of one length."""

    node: np.ndarray  # context and the bits already chosen, in order
    of: np.ndarray  # position of each run's node
    parent: np.ndarray  # position of the node without its earliest byte
    own: np.ndarray  # estimate that the bit is 1
    coded: np.ndarray  # log probability that the estimates gave to the training bits
    seen: np.ndarray


def _shortened(run: np.ndarray, n: np.ndarray, times: int) -> list[tuple]:
    """The runs, then with one context byte less each time: runs, counts, position in the next."""
    out = []
    for _ in range(times):
        shorter, up = np.unique((run >> 16 << 8) | (run & 255), return_inverse=True)
        out.append((run, n, up))
        run, n = shorter, np.bincount(up, n, len(shorter))
    return [*out, (run, n, None)]


def _choices(runs: list[tuple], level: int) -> list[_Choice]:
    """The choice of bit `level` in every context length, longest first."""
    found: list[_Choice] = []
    for run, n, up in reversed(runs):
        key = run >> (8 - level)
        new = np.diff(key, prepend=-1) != 0
        of, first = np.cumsum(new) - 1, np.flatnonzero(new)
        total = np.bincount(of, n, len(first))
        one = np.bincount(of, n * (run >> (7 - level) & 1), len(first))
        coded = _log_gamma(total - one + 0.5) + _log_gamma(one + 0.5) - _log_gamma(total + 1) - np.log(np.pi)
        parent = np.zeros(len(first), np.int64) if up is None else found[-1].of[up[first]]
        found.append(_Choice(key[first], of, parent, (one + 0.5) / (total + 1), np.where(total > 0, coded, 0.0), total > 0))
    return found[::-1]


def _weights(choices: list[_Choice], below: np.ndarray | None, parents: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Weight of each node's own estimate against its longer contexts, and the sums for the parents."""
    weights = []
    for i, c in enumerate(choices):
        if below is None:  # the longest contexts have only their own estimate
            weights.append(np.ones(len(c.node)))
            coded = c.coded
        else:
            weights.append(1 / (1 + np.exp(np.clip(below - c.coded, -700, 700))))
            coded = np.logaddexp(c.coded, below) - np.log(2)
        below = np.bincount(c.parent, coded, len(choices[i + 1].node) if i + 1 < len(choices) else parents)
    return weights, below


def _descend(choices: list[_Choice], weights: list[np.ndarray], state: tuple) -> tuple:
    """From short to long contexts: what is mixed so far, the share still open, and the chance if all longer ones are new."""
    for c, weight in zip(reversed(choices), reversed(weights)):
        mixed, share, chance = (s[c.parent] for s in state)
        mixed, share = np.where(c.seen, mixed, chance), np.where(c.seen, share, 0.0)
        state = mixed + share * weight * c.own, share * (1 - weight), mixed + share * c.own
    return state


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(name).to_numpy() for name in names]


def _probabilities(tree: DataFrame, part: Column) -> DataFrame:
    """The base-10 logarithm of each run's last byte after the others: run, log10."""

    def ordered(table: pa.Table) -> list[tuple]:
        run, n = _columns(table, "run", "n")
        order = np.argsort(run)
        return _shortened(run[order], n[order].astype(float), DEPTH - 2)

    def up(table: pa.Table) -> pa.Table:
        runs, found = ordered(table), []
        for level in range(8):
            *inner, pair = _choices(runs, level)
            _, coded = _weights(inner, None, len(pair.node))
            found.append(pa.table({"level": np.full(len(coded), level), "node": pair.node, "coded": coded}))
        return pa.concat_tables(found)

    parts = tree.groupBy(part)
    short = F.shiftright("run", 32) * 256 + F.col("run").bitwiseAND(255)
    run, n = _columns(tree.groupBy(short.alias("run")).agg(F.sum("n").alias("n")).orderBy("run").toArrow(), "run", "n")
    sums = parts.applyInArrow(up, "level long, node long, coded double").groupBy("level", "node").agg(F.sum("coded").alias("coded"))
    at, _, coded = _columns(sums.orderBy("level", "node").toArrow(), "level", "node", "coded")
    runs, tops = _shortened(run, n.astype(float), 2), []
    for level in range(8):
        choices = _choices(runs, level)
        weights, _ = _weights(choices, coded[at == level], 1)
        tops.append((choices[0].node, _descend(choices, weights, (np.zeros(1), np.ones(1), np.full(1, 0.5)))))

    def down(table: pa.Table) -> pa.Table:
        runs = ordered(table)
        total = np.zeros(len(runs[0][0]))
        for level, (node, state) in enumerate(tops):
            *inner, pair = _choices(runs, level)
            weights, _ = _weights(inner, None, len(pair.node))
            here = np.searchsorted(node, pair.node)
            chance = _descend(inner, weights, tuple(s[here] for s in state))[2][inner[0].of]
            total += np.log10(np.where(runs[0][0] >> (7 - level) & 1, chance, 1 - chance))
        return pa.table({"run": runs[0][0], "log10": total.astype(np.float32)})

    return parts.applyInArrow(down, "run long, log10 float")


def _finder(run: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Positions in ordered runs: by a table of hashes, and by search where two runs share a hash."""
    size = max(len(run) * 4, 2).bit_length()
    slot = lambda r: (r.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - size)
    table = np.zeros(1 << size, np.int32)
    table[slot(run)] = np.arange(len(run))

    def find(wanted: np.ndarray) -> np.ndarray:
        at = table[slot(wanted)]
        other = np.flatnonzero(run[at] != wanted)
        at[other] = np.searchsorted(run, wanted[other])
        return at

    return find


def score(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """The base-10 logarithm of each text's probability: row, score.

    `docs` are texts that `texts.in_blocks` has stored, `counts` is what `fit` returned.
    """
    asked, _ = materialize(_block_runs(docs).select("block", "run"), "block-runs", compression="zstd")
    both = counts.unionByName(asked.select("run", F.lit(0).cast("long").alias("n")))
    tree, seen = materialize(both.groupBy("run").agg(F.sum("n").alias("n")), "context-tree", [F.count(F.lit(1)).alias("runs")], "zstd")
    part = F.pmod(F.xxhash64(F.shiftright("run", 24)), F.lit(seen["runs"] // PART + 1)).alias("part")

    def add(texts: pa.Table, known: pa.Table) -> pa.Table:
        run, log10 = _columns(known, "run", "log10")
        order = np.argsort(run)
        run, log10 = run[order], log10[order]
        find, rows, scores = _finder(run), [], []
        for batch in texts.to_batches():
            data, offsets = buffers(batch.column("text"))
            rows.append(batch.column("row").to_numpy())
            scores += [sum(float(log10[find(r)].sum(dtype=np.float64)) for r in _runs(data[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.table({"row": np.concatenate(rows), "score": pa.array(scores, pa.float64())})

    known = asked.join(_probabilities(tree, part), "run").groupBy("block")
    return docs.select("block", "row", "text").groupBy("block").cogroup(known).applyInArrow(add, "row long, score double")
