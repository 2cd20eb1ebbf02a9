"""Mixing documents so that each domain gets its target share of all tokens.

A classifier trained on a labelled table gives every document a probability for each domain, so a
document may belong to several in part. Every document then gets a rate, the number of times it
should appear. Rates start at 1 and follow the gradient of the squared distance between the
expected tokens per domain and their targets; a rate that would become negative is 0. Each step sums
one number per domain over all documents, and a rate depends only on these sums, the document's
probabilities and the steps so far, so nothing but the sums ever leaves the tasks.

A rate becomes a whole number of copies by rounding up or down at random, with the fraction as the
chance; a hash of the row decides, so each run gives the same copies.

A null or empty text has one token, its end, and the probabilities of a text without words.
Repeated rows get equal rates. Domains without a target keep none of their tokens, as far as others
can make up for them; a target without labelled rows is ignored. Without any labelled row all rates
are 1.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starbrew.llm import samples
from starbrew.llm.texts import blocks, free_name, words
from starbrew.session import materialize

#: Words are hashed to so many places.
BITS = 15


@dataclass(frozen=True)
class DomainModel:
    domains: list[str]
    weights: np.ndarray  # word places x domains
    offset: np.ndarray

    def probabilities(self, places: np.ndarray) -> np.ndarray:
        values = self.offset + (self.weights[places].sum(0) / max(len(places), 1) ** 0.5 if len(places) else 0)
        likely = np.exp(values - values.max())
        return likely / likely.sum()


def _places(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes >> np.uint64(64 - BITS)).astype(np.int64)


def fit(rows: DataFrame, label: str, per_domain: int = 2000, epochs: int = 12, rate: float = 0.3, penalty: float = 1e-4) -> DomainModel:
    """Softmax regression on the words of about `per_domain` texts of each value of the label column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text", 1 << 20):
            _, _, hashes, first = words(data, offsets, fold=True)
            found = [_places(hashes[i:j]).astype("<u2").tobytes() for i, j in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], ["label", "found"])

    chosen = samples.per_label(rows.select("doc_id", "text", F.col(label).cast("string").alias("label")), "label", "doc_id", per_domain)
    got = sorted(map(tuple, chosen.mapInArrow(run, "label string, found binary").collect()))
    domains = sorted({x for x, _ in got}) or [""]  # one domain for all if nothing is labelled
    weights, offset = np.zeros((1 << BITS, len(domains))), np.zeros(len(domains))
    seen, order = np.full(weights.shape, 1e-3), np.random.default_rng(5)
    labels, texts = [domains.index(x) for x, _ in got], [np.frombuffer(f, "<u2").astype(np.int64) for _, f in got]
    shares = np.bincount(labels, minlength=len(domains)) / max(len(labels), 1)
    model = DomainModel(domains, weights, np.log(shares + 1e-9))
    for _ in range(epochs if len(domains) > 1 else 0):
        for i in order.permutation(len(texts)):
            places = texts[i]
            error = model.probabilities(places)
            error[labels[i]] -= 1
            slope = error / max(len(places), 1) ** 0.5 + penalty * weights[places]
            seen[places] += slope * slope
            weights[places] -= rate * slope / np.sqrt(seen[places])
    return model


def _rates(domains: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The rates after all steps; each lowers a rate by its domains' part of the excess, to 0 at least."""
    rates = np.ones(len(domains))
    for step in steps:
        rates = np.maximum(rates - domains @ step, 0)
    return rates


def _copies(rates: np.ndarray, draw: pa.Array) -> np.ndarray:
    return np.floor(rates + (draw.to_numpy() & 0x3FFFFFFF) / (1 << 30)).astype(np.int32)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _draw() -> Column:
    return F.xxhash64("doc_id", "text").alias("draw")


def memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """doc_id, draw, n_tokens and the probability of each domain for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            _, _, hashes, first = words(data, offsets, fold=True)
            found = [model.probabilities(_places(hashes[i:j])) for i, j in zip(first[:-1], first[1:])]
            columns = [pa.array(np.diff(first) + 1), pa.array(found, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("draw"), *columns], ["doc_id", "draw", "n_tokens", "domains"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _draw(), "text").mapInArrow(run, f"doc_id {kind}, draw long, n_tokens long, domains array<double>")


def _sums(members: DataFrame, width: int, steps: np.ndarray) -> np.ndarray:
    """Row 0: each domain's expected tokens at the current rates. Below: how the domains overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            own, tokens = _matrix(batch.column("domains"), width), batch.column("n_tokens").to_numpy()
            total[0] += (_rates(own, steps) * tokens) @ own
            total[1:] += (own * tokens[:, None]).T @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "tokens"])

    parts = members.select("domains", "n_tokens").mapInArrow(run, "place long, tokens double")
    out = np.zeros((width + 1, width))
    for place, tokens in parts.groupBy("place").agg(F.sum("tokens")).collect():
        out.flat[place] = tokens
    return out


def descend(members: DataFrame, targets: np.ndarray, most: int = 40, tolerance: float = 1e-3) -> np.ndarray:
    """The gradient steps after which expected tokens match the target shares, given in the order of the domains.

    `members` is read once for each step, so it should be a written table. The steps end when no
    domain is off by more than `tolerance` of all tokens, or no longer get closer. If the targets are
    missed, for want of documents in a domain, a warning says by how much.
    """
    steps, off, whole = np.zeros((0, len(targets))), np.inf, None
    for _ in range(most):
        now, *overlap = _sums(members, len(targets), steps)
        whole = now.sum() if whole is None else whole
        excess = now - targets * whole
        if not whole or np.abs(excess).max() <= tolerance * whole or np.abs(excess).max() > 0.999 * off:
            break
        off = np.abs(excess).max()
        # Scaled by the overlap of the domains, one step would do if no rate reached 0.
        steps = np.concatenate([steps, [np.linalg.solve(np.array(overlap) + 1e-4 * whole * np.eye(len(targets)), excess)]])
    if whole and np.abs(excess).max() > tolerance * whole:
        warnings.warn(f"a domain misses its share of the tokens by {np.abs(excess).max() / whole:.2%}", stacklevel=2)
    return steps


def mix(docs: DataFrame, model: DomainModel, targets: dict[str, float]) -> tuple[DataFrame, np.ndarray]:
    """doc_id, n_tokens, domains, rate and copies of every document, and the steps for `apply`.

    `targets` gives each domain's wanted share of all tokens; they are scaled to add up to 1.
    """
    wanted = np.array([targets.get(d, 0.0) for d in model.domains], float)
    members = materialize(memberships(docs, model), "memberships")[0]
    steps = descend(members, wanted / wanted.sum()) if wanted.sum() else np.zeros((0, len(wanted)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rates = _rates(_matrix(batch.column("domains"), len(wanted)), steps)
            columns = [batch.column(c) for c in ("doc_id", "n_tokens", "domains")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rates), pa.array(_copies(rates, batch.column("draw")))], names)

    names = ["doc_id", "n_tokens", "domains", "rate", "copies"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return members.mapInArrow(run, f"doc_id {kind}, n_tokens long, domains array<double>, rate double, copies int"), steps


def apply(docs: DataFrame, model: DomainModel, steps: np.ndarray) -> DataFrame:
    """The documents, each as often as its copies say, with all their columns and without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            _, _, hashes, first = words(data, offsets, fold=True)
            domains = np.array([model.probabilities(_places(hashes[i:j])) for i, j in zip(first[:-1], first[1:])])
            copies = _copies(_rates(domains, steps), batch.column(batch.num_columns - 1))
            taken = np.repeat(np.arange(len(batch)), copies)
            yield pa.RecordBatch.from_arrays([c.take(pa.array(taken)) for c in batch.columns[:-1]], batch.schema.names[:-1])

    return docs.select("*", _draw().alias(free_name(docs, "draw"))).mapInArrow(run, docs.schema)
