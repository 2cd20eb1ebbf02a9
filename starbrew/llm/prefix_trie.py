"""Trie of conversation beginnings: which turns conversations share, and what storing them once saves.

Conversations are sorted by their turns, so each shard of neighbours holds a connected part of the
trie in depth-first order. A shard writes its part as balanced parentheses. Blocks of these with
the least nesting depth in each, and a tree of minima above them, find the parenthesis that closes
a node: that is where its subtree ends. Leaves in a subtree are counted by ranking the pairs `()`,
members and savings by differences of cumulative arrays.

Nodes on the path to a shard's first or last conversation, its spines, may go on in other shards.
They are merged by their key; what hangs below them adds up. The root is on every spine.

A turn is known by a 64-bit hash of role and text, and a node by a hash of its turns and its depth.
Turns are read in the order of `turn`, nulls first; rows of one turn follow by role and text. A null
role or text counts as empty, and rows without `conv_id` take no part. Without conversations there
are no nodes. A task holds 16 bytes for each turn of a conversation, never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starbrew.llm.texts import mix, small_batches
from starbrew.session import materialize

#: Turns of a shard, if no single conversation has more.
SHARD = 1 << 18
BLOCK = 32
_BASE = 0x9E3779B97F4A7C15


class Parentheses:
    """A tree in depth-first order as balanced parentheses; nodes are numbered in this order."""

    def __init__(self, opened: np.ndarray, closed: np.ndarray):
        """Alternating runs: opened[0] opening ones, closed[0] closing ones, opened[1] and so on."""
        runs = np.stack([opened, closed], 1).ravel()
        self.bits = np.repeat(np.arange(len(runs)) % 2 == 0, runs)
        self.opens = np.flatnonzero(self.bits)
        blocks = 1 << max(0, int(-(-len(self.bits) // BLOCK) - 1).bit_length())
        self.excess = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
        self.excess[: len(self.bits)] = np.cumsum(np.where(self.bits, 1, -1))
        # Least excess of each block, and above them of each pair: node k has children 2k and 2k + 1.
        self.least = np.empty(2 * blocks, np.int64)
        self.least[blocks:] = self.excess.reshape(blocks, BLOCK).min(1)
        while blocks > 1:
            blocks //= 2
            self.least[blocks : 2 * blocks] = self.least[2 * blocks : 4 * blocks].reshape(blocks, 2).min(1)

    def _in_block(self, block: np.ndarray, after: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first position of the block that is behind `after` and has less excess, or -1."""
        at = block[:, None] * BLOCK + np.arange(BLOCK)
        fits = (self.excess[at] < below[:, None]) & (at > after[:, None])
        return np.where(fits.any(1), at[:, 0] + fits.argmax(1), -1)

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        below, half = self.excess[opens], len(self.least) // 2
        found = self._in_block(opens // BLOCK, opens, below)
        far = np.flatnonzero(found < 0)
        node, limit = opens[far] // BLOCK + half, below[far]
        # Up until a right neighbour holds a lower value, then down to the first block that does.
        while (up := (node % 2 == 1) | (self.least[node ^ 1] >= limit)).any():
            node = np.where(up, node // 2, node)
        node = node + 1
        while (node < half).any():
            down = node < half
            left = np.where(down, 2 * node, node)
            node = np.where(down & (self.least[left] >= limit), left + 1, left)
        found[far] = self._in_block(node - half, opens[far], limit)
        return found

    def sizes(self) -> np.ndarray:
        """The number of nodes in each subtree."""
        out = np.empty(len(self.opens), np.int64)
        for at in range(0, len(out), 1 << 14):
            part = self.opens[at : at + (1 << 14)]
            out[at : at + len(part)] = (self.find_close(part) - part + 1) // 2
        return out

    def leaves(self) -> np.ndarray:
        return ~self.bits[self.opens + 1]


def _below(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over all subtrees."""
    total = np.concatenate([[0], np.cumsum(values)])
    at = np.arange(len(sizes))
    return total[at + sizes] - total[at]


@dataclass
class _Shard:
    """Sorted conversations: ids, and the codes and lengths of their turns one after the other."""

    ids: np.ndarray
    codes: np.ndarray
    chars: np.ndarray
    turns: np.ndarray

    def nodes(self, path: int) -> pa.RecordBatch:
        """Rows for the nodes, twice for those on both spines, and for the end of each conversation."""
        n, start = self.turns, np.cumsum(self.turns) - self.turns
        own = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(own)) - start[own]
        # Turns that a conversation has in common with the one before it.
        before = np.where(own > 0, start[own - 1] + at, 0)
        equal = (own > 0) & (at < n[own - 1])
        equal[equal] = self.codes[equal] == self.codes[before[equal]]
        shared = n.copy()
        np.minimum.at(shared, own[~equal], at[~equal])
        new = at >= shared[own]
        # A node's key: the sum of its turns' codes, each times a power for its place.
        powers = np.full(int(n.max(initial=0)) + 1, _BASE, np.uint64)
        powers[0] = 1
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * np.cumprod(powers, dtype=np.uint64)[at], dtype=np.uint64)])
        keys = mix(total[1:] - total[start[own]]).view(np.int64)

        depth = np.concatenate([[0], at[new] + 1])
        key, chars = np.concatenate([[0], keys[new]]), np.concatenate([[0], self.chars[new]])
        last = np.cumsum(n - shared)  # the node where each conversation ends
        opened, closed = n - shared, n - np.append(shared[1:], 0)
        opened[0] += 1
        closed[-1] += 1
        tree = Parentheses(opened, closed)
        sizes = tree.sizes()
        members = _below(np.bincount(last, minlength=len(depth)), sizes)

        first = np.full(len(depth), np.iinfo(np.int64).max)
        np.minimum.at(first, last, self.ids)
        parent = np.zeros(len(depth), np.int64)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        for upper, lower in zip(levels, levels[1:]):
            parent[lower] = upper[np.searchsorted(upper, lower) - 1]
        for lower in levels[:0:-1]:
            np.minimum.at(first, parent[lower], first[lower])

        place = np.arange(len(depth))
        left, right = place <= n[0], (place <= last[-1]) & (place + sizes > last[-1])
        inner = ~left & ~right
        leaves = _below(tree.leaves() & inner, sizes)
        saved = _below(np.where(inner, (members - 1) * chars, 0), sizes)
        children = np.bincount(parent[inner], minlength=len(depth))

        columns: dict[str, list] = {}
        for side, chosen in ((None, inner), (0, left), (1, right)):
            # What a spine node holds in this shard counts once, on its first path.
            once = np.ones(chosen.sum(), np.int64) if side != 1 else (~left[chosen]).astype(np.int64)
            known = chosen & inner & inner[parent] & (depth > 0)
            rows = {
                "path": pa.array(np.full(len(once), path + (side or 0)), pa.int64(), mask=np.full(len(once), side is None)),
                "ends": pa.array(np.zeros(len(once), bool)),
                "conv_id": pa.array(first[chosen]), "depth": pa.array(depth[chosen].astype(np.int64)), "key": pa.array(key[chosen]),
                "parent_key": pa.array(key[parent[chosen]], mask=depth[chosen] == 0),
                "parent_conv_id": pa.array(first[parent[chosen]], mask=~known[chosen]), "chars": pa.array(chars[chosen].astype(np.int64)),
            }
            rows |= {c: pa.array(v[chosen] * once) for c, v in (("n_convs", members), ("n_children", children), ("n_leaves", leaves), ("saved_tokens", saved))}
            for c, v in rows.items():
                columns.setdefault(c, []).append(v)
        ends = {"ends": pa.array(np.ones(len(n), bool)), "conv_id": pa.array(self.ids), "depth": pa.array(n), "key": pa.array(key[last])}
        for c, v in columns.items():
            v.append(ends.get(c, pa.nulls(len(n), v[0].type)))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(v) for v in columns.values()], list(columns))


_SCHEMA = "path long, ends boolean, conv_id long, depth long, key long, parent_key long, parent_conv_id long, chars long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[_Shard] = []
    path = TaskContext.get().partitionId() << 32

    def joined() -> pa.RecordBatch:
        return _Shard(*(np.concatenate([getattr(s, c) for s in waiting]) for c in ("ids", "codes", "chars", "turns"))).nodes(path)

    for batch in batches:
        codes, chars = batch.column("codes"), batch.column("chars")
        waiting.append(_Shard(
            batch.column("conv_id").to_numpy(), codes.flatten().to_numpy().view(np.uint64), chars.flatten().to_numpy(),
            np.diff(codes.offsets.to_numpy()).astype(np.int64),
        ))
        if sum(len(s.codes) + len(s.ids) for s in waiting) >= SHARD:
            yield joined()
            waiting, path = [], path + 2
    if waiting and sum(len(s.ids) for s in waiting):
        yield joined()


def _merged(spines: DataFrame) -> DataFrame:
    """Each spine node once, with what all its shards hold."""
    node, sums = ["depth", "key"], ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = spines.groupBy(*node).agg(
        F.min("conv_id").alias("conv_id"), F.min("path").alias("first_path"), F.max("chars").alias("chars"), F.max("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in sums],
    )
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(below, node, "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # Along each path, a node's own leaf and saving count for all nodes above, on its first path only.
    own = nodes.select(*node, "first_path", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saving"))
    upward = Window.partitionBy("path").orderBy(F.desc("depth"))
    here = F.col("path") == F.col("first_path")
    along = spines.select("path", *node).join(own, node).select(
        *node, *[F.sum(F.when(here, F.col(c)).otherwise(0)).over(upward).alias(c) for c in ("leaf", "saving")]
    )
    nodes = nodes.join(along.groupBy(*node).agg(F.sum("leaf").alias("leaf"), F.sum("saving").alias("saving")), node)
    return nodes.select(
        "conv_id", *node, "parent_key", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved_tokens") + F.col("saving")).alias("saved_tokens"),
    )


def build(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node where each conversation ends.

    `turns` has conv_id (a number), turn, role and text. `ids`, with a column conv_id, adds
    conversations without turns, which end at the root. A node has its depth and key, its smallest
    member and its parent's, the numbers of members, children and leaves below it, and
    `saved_tokens`: the characters of turns below it that need not be stored again. The ends have
    conv_id, depth and key.
    """
    small_batches(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"), F.xxhash64(role, text).alias("code"), F.char_length(text).alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    paths = whole.select("conv_id", F.col("t.code").alias("codes"), F.col("t.chars").alias("chars"))
    paths = paths.repartitionByRange("codes", "conv_id").sortWithinPartitions("codes", "conv_id")
    stored, _ = materialize(paths.mapInArrow(_shards, _SCHEMA), "prefix-trie")
    spines, _ = materialize(_merged(stored.where("not ends and path is not null")), "prefix-trie-spines")
    columns = ["conv_id", "depth", "key", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    inner = stored.where("not ends and path is null")
    known = inner.where("parent_conv_id is not null").select(*columns)
    above = spines.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = inner.where("parent_conv_id is null").drop("parent_conv_id").unionByName(spines, allowMissingColumns=True)
    below = below.join(above, ["depth", "parent_key"], "left").withColumnRenamed("above", "parent_conv_id")
    return known.unionByName(below.select(*columns)), stored.where("ends").select("conv_id", "depth", "key")
