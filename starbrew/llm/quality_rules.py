"""Quality rules on repetition: how much of a text lies inside n-grams and lines that it repeats.

Word n-grams of several lengths are compared by rolling hashes; characters inside an n-gram
(or a line) that occurred earlier in the same text count as repeated. A text with a larger
repeated share than its limit allows is rejected, as are very short texts and texts made of
recurring three-word windows.

A null or blank text has no words: all its counts are 0 and it is rejected as too short.
Rows are judged one by one, so repeated rows and null ids get the same result as any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starbrew.llm.texts import SPACES, blocks, windows, words

MIN_WORDS = 50
#: Greatest share of words inside three-word windows that occur twice or more.
MAX_REPEATED_WORDS = 0.5
#: Greatest share of characters inside repeated n-grams, by the n-gram's number of words.
#: A header that comes again as a footer fills up to a quarter of a short text, so the
#: limits lie above that.
MAX_REPEATED_CHARS = {5: 0.35, 6: 0.34, 7: 0.33, 8: 0.32, 9: 0.31, 10: 0.30}
#: Greatest share of the text's characters inside lines that repeat an earlier one.
MAX_REPEATED_LINE_CHARS = 0.30

_SYMBOLS = b"#*$%&|<>"
_NOT_FIRST = bytes(range(0x80, 0xC0))  # the bytes of a UTF-8 character after its first
_NOT_COUNTED = SPACES + _NOT_FIRST

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeated_chars double, repeated_line_chars double, base_failed boolean, kept boolean"
)


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which entries have an equal one."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
    return twice[at] == hashes


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Positions below size that lie in a run of n from one of the starts."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0


def _later(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Those positions whose hash occurred at an earlier one."""
    order = np.argsort(hashes[at], kind="stable")
    same = hashes[at][order]
    again = np.zeros(len(at), bool)
    again[order[1:]] = same[1:] == same[:-1]
    return at[again]


def judge(text: bytes, lengths: np.ndarray, hashes: np.ndarray) -> tuple:
    """The rule values of one text, given the characters in and the hash of each of its words."""
    n = len(hashes)
    chars = len(text.translate(None, _NOT_COUNTED))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = Counter(x for x in text.split(b"\n") if x.strip(SPACES))
    repeated_lines = lines.total() - len(lines)
    line_chars = sum(len(x.translate(None, _NOT_FIRST)) * (c - 1) for x, c in lines.items()) if repeated_lines else 0

    again = _repeats(windows(hashes, 3))
    repeat_words = int(_covered(np.flatnonzero(again), 3, n).sum()) if again.any() else 0
    over, worst = False, 0.0
    if repeat_words:
        total = int(lengths.sum())
        for size, limit in MAX_REPEATED_CHARS.items():
            # A longer n-gram can only repeat where each three-word window in it does.
            runs = np.convolve(again, np.ones(size - 2, np.int64), "valid") if n >= size else np.empty(0)
            at = np.flatnonzero(runs == size - 2)
            if not len(at):
                break
            at = _later(windows(hashes, size), at)
            share = int(lengths[_covered(at, size, n)].sum()) / total if len(at) else 0.0
            over, worst = over or share > limit, max(worst, share)
    failed = n < MIN_WORDS or repeat_words > MAX_REPEATED_WORDS * n
    line_share = line_chars / len(text.translate(None, _NOT_FIRST)) if line_chars else 0.0
    over = over or line_share > MAX_REPEATED_LINE_CHARS
    return n, chars, symbols, repeated_lines, repeat_words, worst, line_share, failed, not failed and not over


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    for batch, data, offsets in blocks(batches, "text"):
        starts, ends, hashes, first = words(data, offsets)
        # Characters, not bytes: those that begin one.
        chars = np.concatenate([[0], np.cumsum(data[offsets[0] : offsets[-1]] & 0xC0 != 0x80)])
        sizes = chars[ends - offsets[0]] - chars[starts - offsets[0]]
        yield batch, [
            judge(data[a:b].tobytes(), sizes[i:j], hashes[i:j])
            for a, b, i, j in zip(offsets[:-1], offsets[1:], first[:-1], first[1:])
        ]


def measure(docs: DataFrame) -> DataFrame:
    """Every document's rule values and verdict; needs the columns doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _judged(batches):
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {SCHEMA}")


def keep(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _judged(batches):
            yield batch.filter(pa.array([r[-1] for r in rows], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
