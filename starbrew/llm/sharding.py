"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The shards
take turns, each claiming its next free slot, until the table is full. Shards so own equally
many slots, give or take one, and adding or removing a shard moves few of them. A document is
placed by hashing its key to a slot and reading the slot's owner from a shared table.

A document without an id is placed by its text, and one without either goes to the slot of the
empty text. Repeated rows go to the same shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime, and large against the number of shards, so that shards own nearly equal shares.
SLOTS = 65_537


def fill(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The position of the owning shard, for each slot."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and no more than there are slots")
    starts = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    steps = [zlib.crc32(f"step {s}".encode()) % (slots - 1) + 1 for s in shards]
    # Any step visits all slots, as their number is prime.
    wishes = [((start + step * np.arange(slots, dtype=np.int64)) % slots).tolist() for start, step in zip(starts, steps)]
    owners, asked, left = [-1] * slots, [0] * len(shards), slots
    while left:
        for shard, wish in enumerate(wishes):
            while owners[wish[asked[shard]]] >= 0:
                asked[shard] += 1
            owners[wish[asked[shard]]] = shard
            left -= 1
            if not left:
                break
    return np.array(owners, np.int32)


def place(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The documents with their slot and shard, which replace columns of these names; needs doc_id and text."""
    owners = fill(shards, slots)
    table = docs.sparkSession.createDataFrame(list(enumerate(shards[i] for i in owners)), "slot int, shard string")
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(F.coalesce("text", F.lit(""))))
    kept = docs.drop("slot", "shard")
    rows = kept.withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*kept.columns, "slot", "shard")  # one row per slot: a fixed size
