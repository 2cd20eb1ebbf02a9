"""Raw text of Arrow batches as numpy arrays: UTF-8 bytes, words and their 64-bit hashes.

Words are the runs of bytes between ASCII white space (space and 0x09 to 0x0D). A hash
stands for its word everywhere in this subpackage; two different words collide with
probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbrew.session import materialize

SPACES = b" \t\n\x0b\x0c\r"
#: Texts are hashed in chunks of this many bytes, so one very long text needs little memory.
CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
#: Lower case for A to Z; every other byte stays.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    p = np.full(CHUNK + 1, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def small_batches(spark: SparkSession) -> None:
    """Let the session send at most a thousand rows at a time to Python.

    Spark's default of ten thousand is meant for rows of numbers; with texts it takes some
    hundred MB for each task, on both sides. A smaller setting stays as it is.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= 1000:
        spark.conf.set(name, "1000")


def free_name(frame: DataFrame, name: str) -> str:
    """The name, or a longer one if the frame has such a column already, in any case of letters."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null text counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), at


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> tuple[np.ndarray, ...]:
    """Start, end and hash of each word, and the position of each text's first word.

    The last array has one entry more than there are texts, so text i owns words
    `first[i]` to `first[i + 1]`. With `fold`, A to Z hash like a to z.
    """
    codes = _CODE[FOLD] if fold else _CODE
    starts, ends, before, after = [], [], [], []
    # Arrays of one value: unlike scalars, they wrap around without a warning.
    carry, scale, unscale = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    space = True
    for at in range(int(offsets[0]), int(offsets[-1]), CHUNK):
        chunk = data[at : min(at + CHUNK, int(offsets[-1]))]
        n = len(chunk)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[chunk] * _POWER[:n], out=total[1:])
        blank = np.empty(n + 1, bool)
        blank[0], blank[1:] = space, _IS_SPACE[chunk]
        cut = np.zeros(n, bool)
        lo, hi = np.searchsorted(offsets, (at, at + n))
        cut[offsets[lo:hi] - at] = True
        s = np.flatnonzero(~blank[1:] & (blank[:-1] | cut))
        e = np.flatnonzero(~blank[:-1] & (blank[1:] | cut))
        starts.append(s + at)
        ends.append(e + at)
        # Sums up to a word's start are taken back to the power 0, whatever the chunk.
        before.append((total[s] * scale + carry, _INVERSE[s] * unscale))
        after.append(total[e] * scale + carry)
        carry, space = total[n:] * scale + carry, blank[n]
        scale, unscale = scale * _POWER[CHUNK:], unscale * _INVERSE[CHUNK:]
    if not space:
        ends.append(offsets[-1:])
        after.append(carry)
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    start = np.concatenate(starts)
    hashes = np.concatenate(after) - np.concatenate([b for b, _ in before])
    hashes = mix(hashes * np.concatenate([i for _, i in before]))
    return start, np.concatenate(ends), hashes, np.searchsorted(start, offsets)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n successive words."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    total = hashes[: len(hashes) - n + 1].copy()
    for k in range(1, n):
        total *= np.uint64(_BASE)
        total += hashes[k : len(hashes) - n + 1 + k]
    return mix(total)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[tuple]:
    """Slices of the batches with about `size` bytes of text each: batch, bytes and offsets.

    One text is never cut, so a slice holds more only if a single text does.
    """
    for batch in batches:
        data, offsets = buffers(batch.column(column))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at), data, offsets[at : to + 1]
            at = to


def in_blocks(docs: DataFrame, size: int = 1 << 25) -> DataFrame:
    """Store doc_id and text with a number for each row and one for each `size` bytes of text or so.

    A block holds successive rows, and more bytes than `size` only for its last text. Row and
    block numbers are written with the texts, so they stay the same whenever a task runs again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, done = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            _, offsets = buffers(batch.column("text"))
            block = first + (done + offsets[:-1] - offsets[0]) // size
            done += int(offsets[-1] - offsets[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block)], [*batch.schema.names, "block"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(rows.mapInArrow(run, f"row long, doc_id {kind}, text string, block long"), "text-blocks", compression="zstd")[0]
