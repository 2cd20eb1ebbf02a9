"""Quality scores from a factorisation machine.

Features of a text are its hashed words, a few statistics of its structure and metadata
columns of its row. The machine adds, to a linear term, an interaction for every pair of
features as the product of two short vectors. All pairs are summed in time linear in the
number of features: half of the squared sum less the sum of squares, per vector component.

A null or empty text has no words and the statistics of an empty text; missing or non-finite
metadata count as 0. Where the labels hold fewer than two classes, every score is the share of
label 1 (0 without labels). Null ids and repeated rows are scored like all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbrew.llm import samples
from starbrew.llm.texts import SPACES, blocks, words

BITS = 15
RANK = 8
_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?", b"#*$%&|<>", b"\n", SPACES)
STATISTICS = len(_CLASSES) + 4


@dataclass(frozen=True)
class QualityModel:
    """Places 0 to 2**BITS - 1 hold words; statistics and metadata follow."""

    intercept: float
    linear: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, places: np.ndarray, values: np.ndarray) -> float:
        v = self.vectors[places] * values[:, None]
        pairs = 0.5 * float((v.sum(0) ** 2).sum() - (v * v).sum())
        return float(self.linear[places] @ values) + pairs + self.intercept

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.mean) / self.spread, -4, 4) / 4


def word_features(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the text's words, each once, and their frequencies scaled to length 1."""
    places, counts = np.unique(hashes >> np.uint64(64 - BITS), return_counts=True)
    values = np.sqrt(counts.astype(np.float32))
    return places.astype(np.int64), values / max(float(np.sqrt(counts.sum())), 1.0)


def statistics(text: bytes, sizes: np.ndarray, distinct: int) -> list[float]:
    """Shares of character classes, then the number, length and variety of the words."""
    n = max(len(text), 1)
    shares = [(len(text) - len(text.translate(None, c))) / n for c in _CLASSES]
    length = float(sizes.mean()) if len(sizes) else 0.0
    return [*shares, np.log1p(len(sizes)), length, float(sizes.std()) if len(sizes) else 0.0, distinct / max(len(sizes), 1)]


def _rows(docs: DataFrame, metadata: Sequence[str], *others: str) -> DataFrame:
    """Only the columns that are read, the metadata as one array of numbers."""
    numbers = [F.coalesce(F.when(F.abs(F.col(c)) < float("inf"), F.col(c).cast("double")), F.lit(0.0)) for c in metadata]
    return docs.select("doc_id", "text", F.array(*numbers).cast("array<double>").alias("metadata"), *others)


def _features(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    starts, ends, hashes, first = words(data, offsets, fold=True)
    sizes = ends - starts
    for a, b, i, j, extra in zip(offsets[:-1], offsets[1:], first[:-1], first[1:], batch.column("metadata").to_pylist()):
        places, values = word_features(hashes[i:j])
        stats = statistics(data[a:b].tobytes(), sizes[i:j], len(places)) + [np.log1p(abs(x)) for x in extra]
        yield places, values, np.array(stats)


def fit(rows: DataFrame, label: str, metadata: Sequence[str] = (), size: int = 4000, epochs: int = 10) -> QualityModel:
    """Learn from about `size` of the rows; the driver gets their word places and statistics."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text", 1 << 20):
            found = list(_features(batch, data, offsets))
            columns = [[p.astype(np.uint16).tobytes() for p, _, _ in found], [v.tobytes() for _, v, _ in found], [s.tobytes() for _, _, s in found]]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(c, pa.binary()) for c in columns)], names)

    names = ["label", "places", "amounts", "stats"]
    rows = _rows(rows.where(F.col(label).isNotNull()), metadata, F.col(label).cast("int").alias("label"))
    got = samples.uniform(rows, "doc_id", size).mapInArrow(run, "label int, places binary, amounts binary, stats binary").toArrow()
    # The steps depend on the order of the texts, which must not depend on how rows were partitioned.
    texts = list(zip(*(got.column(n).to_pylist() for n in names)))
    got = got.take(pa.array(sorted(range(len(texts)), key=texts.__getitem__), pa.int64()))
    labels = got.column("label").to_numpy()
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in got.column(name)]
    width = STATISTICS + len(metadata)
    stats = np.array(read("stats", np.float64)).reshape(-1, width)
    total = (1 << BITS) + width
    vectors = np.random.default_rng(11).normal(0, 0.02, (total, RANK))
    if len(set(labels.tolist())) < 2:
        share = float(np.mean(labels)) if len(labels) else 0.0
        level = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
        return QualityModel(level, np.zeros(total), vectors * 0, np.zeros(width), np.ones(width))
    model = QualityModel(0.0, np.zeros(total), vectors, stats.mean(0), stats.std(0) + 1e-6)
    own = np.arange(1 << BITS, total)
    texts = [
        (np.concatenate([p, own]), np.concatenate([v, model.scaled(s)]))
        for p, v, s in zip(read("places", np.uint16), read("amounts", np.float32), stats)
    ]
    return QualityModel(_descend(model, texts, labels, epochs), model.linear, model.vectors, model.mean, model.spread)


def _descend(model: QualityModel, texts: list, labels: np.ndarray, epochs: int, rate: float = 0.1, penalty: float = 1e-4) -> float:
    """Fit the linear terms and vectors in place by adaptive gradient steps; return the intercept."""
    linear, vectors, level = model.linear, model.vectors, 0.0
    seen, seen_pairs, seen_level = np.full(len(linear), 1e-3), np.full(vectors.shape, 1e-3), 1e-3
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            places, x = texts[i]
            v = vectors[places]
            scaled = v * x[:, None]
            total = scaled.sum(0)
            value = level + linear[places] @ x + 0.5 * ((total**2).sum() - (scaled**2).sum())
            error = 1 / (1 + np.exp(-np.clip(value, -30, 30))) - labels[i]
            slope = error * x + penalty * linear[places]
            slope_pairs = error * x[:, None] * (total - scaled) + penalty * v
            seen[places] += slope**2
            seen_pairs[places] += slope_pairs**2
            seen_level += error**2
            linear[places] -= rate * slope / np.sqrt(seen[places])
            vectors[places] -= rate * slope_pairs / np.sqrt(seen_pairs[places])
            level -= rate * error / np.sqrt(seen_level)
    return float(level)


def score(docs: DataFrame, model: QualityModel, metadata: Sequence[str] = ()) -> DataFrame:
    """doc_id and score, from 0 to 1, of every document, with the metadata columns of the fit."""
    own = np.arange(1 << BITS, len(model.linear))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            values = [
                model.score(np.concatenate([p, own]), np.concatenate([v, model.scaled(s)]))
                for p, v, s in _features(batch, data, offsets)
            ]
            scores = 1 / (1 + np.exp(-np.clip(np.array(values), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return _rows(docs, metadata).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
