"""Language identification with a string kernel.

Two texts are as similar as the byte n-grams of one to three bytes that both contain
(a blended-spectrum presence kernel, normalised by the number each contains). Some texts of
each language serve as landmarks: the Nyström method maps a text to its similarities with
them, and one ridge regression per language, against the rest, learns from these. Because
the kernel is linear in the presence of n-grams, landmarks and regressions fold into one
weight matrix, and whole blocks of texts are scored by one matrix product.

The regression values only rank the known languages against each other. Whether a text is in
one of them at all shows in how many of its n-grams the labelled texts of that language hold.

Texts that are null or hold no letter get the language `und` and the score 0, as does every
text when there was nothing to learn from. Equal scores go to the language first in
alphabetical order. Null ids and repeated rows are scored like all others.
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

UNKNOWN = "und"
#: N-grams are hashed to so many places.
BITS = 14
LENGTHS = (1, 2, 3)
ROWS = 256  # texts in one matrix product
#: A text may fall so far below what all labelled texts but this share of them reach.
ODD_SHARE, LEAST_PART = 0.005, 0.75


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram places x languages
    offset: np.ndarray
    held: np.ndarray  # n-gram places x languages: 1 where a labelled text holds the n-gram
    least: float  # share of its n-grams that must be held for a text to be in a language


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with 1 where it contains an n-gram of that place, scaled to length 1."""
    found = np.zeros((len(offsets) - 1, 1 << BITS), np.float32)
    for row, a, b in zip(found, offsets[:-1], offsets[1:]):
        for at in range(a, b, CHUNK):
            letters = FOLD[data[at : min(at + CHUNK + max(LENGTHS) - 1, b)]].astype(np.uint32)
            for n in (n for n in LENGTHS if n <= len(letters)):
                gram = np.full(len(letters) - n + 1, n, np.uint32)
                for k in range(n):
                    gram = (gram << np.uint32(8)) | letters[k : len(letters) - n + 1 + k]
                row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = 1
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def fit(rows: DataFrame, label: str, per_language: int = 400, landmarks: int = 48, ridge: float = 1e-3) -> LanguageModel:
    """Learn from about `per_language` texts of each value of the label column.

    The driver gets 2 KB for each of them, whatever its length.
    """
    schema = "label string, found binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text", 1 << 20):
            bits = np.packbits(presence(data, offsets) > 0, axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([x.tobytes() for x in bits])], ["label", "found"])

    chosen = samples.per_label(rows.select("doc_id", "text", F.col(label).alias("label")), "label", "doc_id", per_language)
    got = sorted(map(tuple, chosen.where(F.col("text").rlike(r"\p{L}")).mapInArrow(run, schema).collect()))
    languages = sorted({x for x, _ in got})
    if not got:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32), np.zeros((1 << BITS, 0), np.float32), 0.0)
    labels = np.array([languages.index(x) for x, _ in got])
    x = np.unpackbits(np.frombuffer(b"".join(f for _, f in got), np.uint8).reshape(len(got), -1), axis=1).astype(np.float32)
    texts = np.stack([x[labels == k].sum(0) for k in range(len(languages))], axis=1)
    # A labelled text is measured against the others of its language.
    shares = np.concatenate([x[labels == k] @ (texts[:, k] > 1) / np.maximum(x[labels == k].sum(1), 1) for k in range(len(languages))])
    least = LEAST_PART * float(np.quantile(shares, ODD_SHARE))
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    marks = x[np.concatenate([np.flatnonzero(labels == k)[:landmarks] for k in range(len(languages))])]
    # Nyström: K_nm K_mm^(-1/2) are coordinates whose inner products approximate the kernel.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    mapped = (x @ marks.T) @ root
    target = (labels[:, None] == np.arange(len(languages))).astype(np.float64)
    middle, level = mapped.mean(0), target.mean(0)
    gram = (mapped - middle).T @ (mapped - middle) / len(x) + ridge * np.eye(mapped.shape[1])
    solved = np.linalg.solve(gram, (mapped - middle).T @ (target - level) / len(x))
    weights, offset = (marks.T @ (root @ solved)).astype(np.float32), (level - middle @ solved).astype(np.float32)
    return LanguageModel(languages, weights, offset, (texts > 0).astype(np.float32), least)


def _scored(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: best language, its regression value, cut to 0 to 1, and the share of n-grams it holds."""
    parts = []
    for i in range(0, len(offsets) - 1, ROWS):
        found = presence(data, offsets[i : i + ROWS + 1])
        values = found @ model.weights + model.offset
        best = values.argmax(1)
        held = (found @ model.held)[np.arange(len(best)), best] / np.maximum(found.sum(1), 1)
        # Two n-grams more, as a single unusual ending weighs too much in a text of one word.
        held += 2 / np.maximum(found.sum(1), 1) ** 2
        parts.append((best, np.clip(values.max(1), 0, 1), held))
    best, score, held = map(np.concatenate, zip(*parts))
    return best, score, held


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document; needs the columns doc_id and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch, data, offsets in blocks(batches, "text"):
            known = batch.column("known").to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            if model.languages:
                best, score, _ = _scored(model, data, offsets)
            columns = [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, score, 0.0), pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known")
    rows = docs.select("doc_id", "text", known)
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def keep(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in a language the model knows, with all their columns.

    Texts without a letter go, and those with too few n-grams of their best language. Without
    any known language, every text with a letter stays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            yield batch.filter(pa.array(_scored(model, data, offsets)[2] >= model.least))

    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    return lettered.mapInArrow(run, docs.schema) if model.languages else lettered
