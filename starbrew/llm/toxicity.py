"""Toxicity scores: a linear classifier on byte n-grams weighted by naive Bayes ratios.

Each n-gram of a text counts as one feature, and as a second one, by the logarithm of how often
it occurs, if it is repeated: a stem that is harmless once can mark a toxic text when it comes
back in several words. Features are scaled by the logarithm of how much more of them toxic
texts have than others. Logistic regression on these scaled features gives the weights;
scoring adds up the weights of a text's n-grams.

A null or empty text has no n-grams and gets the score of the intercept. Where the labels
hold fewer than two classes, every score is the share of toxic labels (0 without labels).
Null ids and repeated rows are scored like all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbrew.llm import samples
from starbrew.llm.texts import CHUNK, FOLD, blocks
from starbrew.session import materialize

BITS = 20
LENGTHS = (4, 5, 7)
#: Places of features: those of the n-grams, then those of the repeated ones.
PLACES = 2 << BITS
#: Only features in so many sampled texts, and so much stronger in one class, count.
LEAST_TEXTS, LEAST_RATIO = 8, 1.5


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    intercept: float


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    place, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return place, np.bincount(at, np.concatenate([n for _, n in parts]), len(place))


def features(data: np.ndarray, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The places of the features of one text, each once, and their values.

    `used` tells for each place whether it is wanted; without it, all are.
    """
    grams = None if used is None else used[: 1 << BITS] | used[1 << BITS :]
    parts = [(np.empty(0, np.int64), np.empty(0))]
    for at in range(0, len(data), CHUNK):
        letters = FOLD[data[at : at + CHUNK + max(LENGTHS) - 1]].astype(np.uint64)
        found = [np.empty(0, np.int64)]
        for n in LENGTHS:
            # The bytes after the chunk only complete n-grams that begin in it.
            starts = min(len(letters) - n + 1, CHUNK)
            if starts < 1:
                continue
            gram = np.full(starts, n, np.uint64)
            for k in range(n):
                gram = (gram << np.uint64(8)) | letters[k : starts + k]
            place = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)
            found.append(place if grams is None else place[grams[place]])
        parts.append(np.unique(np.concatenate(found), return_counts=True))
        if len(parts) > 64:
            parts = [_counted(parts)]
    place, times = _counted(parts) if len(parts) > 2 else parts[-1]
    again = times > 1
    # Multiples of 2**-16 add up to the same sum in any order.
    values = np.concatenate([np.ones(len(place)), np.round(np.log2(times[again]) * 65536) / 65536])
    place = np.concatenate([place, place[again] + (1 << BITS)])
    return (place, values) if used is None else (place[used[place]], values[used[place]])


def fit(rows: DataFrame, label: str, per_label: int = 2500, epochs: int = 12, smoothing: float = 1.0, penalty: float = 1e-5) -> ToxicityModel:
    """Learn from about `per_label` texts of label 0 and of label 1.

    The driver gets the totals of the features in enough texts, and the sampled texts' useful features.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros((2, PLACES)), np.zeros(PLACES, np.int64)
        for batch, data, offsets in blocks(batches, "text", 1 << 20):
            for y, a, b in zip(batch.column("label").to_pylist(), offsets[:-1], offsets[1:]):
                place, values = features(data[a:b])
                total[y, place] += values
                texts[place] += 1
        found = np.flatnonzero(texts)
        for at in range(0, len(found), 1 << 16):
            place = found[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, total[0, place], total[1, place], texts[place])], ["place", "other", "toxic", "texts"])

    rows = rows.select("doc_id", "text", F.col(label).cast("int").alias("label"))
    sizes = [F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")]
    sample, seen = materialize(samples.per_label(rows, "label", "doc_id", per_label).select("text", "label"), "toxicity-sample", sizes)
    toxic, other = int(seen["toxic"]), int(seen["all"]) - int(seen["toxic"])
    if not toxic or not other:
        share = float(toxic > 0)
        return ToxicityModel(np.zeros(PLACES, np.float32), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    sums = sample.mapInArrow(totals, "place long, other double, toxic double, texts long").groupBy("place")
    sums = sums.agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    got = sums.where(F.col("texts") >= LEAST_TEXTS).select("place", "other", "toxic").toArrow()
    place, in_other, in_toxic = (got.column(c).to_numpy() for c in ("place", "other", "toxic"))
    ratio = np.zeros(PLACES)
    ratio[place] = np.log((in_toxic + smoothing) / (toxic + 2 * smoothing)) - np.log((in_other + smoothing) / (other + 2 * smoothing))
    used = np.abs(ratio) >= LEAST_RATIO

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text", 1 << 20):
            found = [features(data[a:b], used) for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [pa.array([x.tobytes() for x in part], pa.binary()) for part in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *columns], ["label", "place", "value"])

    texts = sorted(map(tuple, sample.mapInArrow(run, "label int, place binary, value binary").collect()))
    labels = np.array([y for y, _, _ in texts])
    places = [np.frombuffer(p, np.int64) for _, p, _ in texts]
    scaled = [ratio[p] * np.frombuffer(v, np.float64) for p, (_, _, v) in zip(places, texts)]
    weights, intercept = _regression(places, scaled, labels, epochs, penalty)
    return ToxicityModel((weights * ratio).astype(np.float32), intercept)


def _regression(texts: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, epochs: int, penalty: float) -> tuple[np.ndarray, float]:
    """Logistic regression by stochastic gradients whose steps shrink feature by feature."""
    weights, seen, intercept, seen_all = np.zeros(PLACES), np.full(PLACES, 1e-6), 0.0, 1e-6
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            places, x = texts[i], values[i]
            error = 1 / (1 + np.exp(-np.clip(weights[places] @ x + intercept, -30, 30))) - labels[i]
            slope = error * x + penalty * weights[places]
            seen[places] += slope * slope
            weights[places] -= 0.02 * slope / np.sqrt(seen[places])
            seen_all += error * error
            intercept -= 0.1 * error / seen_all**0.5
    return weights, float(intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, of every document; needs the columns doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = model.weights != 0
        for batch, data, offsets in blocks(batches, "text"):
            found = [features(data[a:b], used) for a, b in zip(offsets[:-1], offsets[1:])]
            sums = np.array([model.weights[place] @ values for place, values in found], np.float64)
            scores = 1 / (1 + np.exp(-np.clip(sums + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
