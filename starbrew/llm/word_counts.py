"""Word counts of a corpus, looked up for every text.

Frequent words, a bounded number, travel to the tasks as one table. Only rarer words are
shuffled and joined with their counts, so no key of that join can be hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbrew.llm.texts import blocks, words
from starbrew.session import materialize

#: The greatest number of frequent words.
FREQUENT = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    rare: DataFrame  # word, n
    words: np.ndarray  # frequent ones in order, with their counts
    counts: np.ndarray
    tokens: int  # words and one end for each text
    distinct: int
    texts: int


def count(docs: DataFrame) -> Vocabulary:
    """Count the words of all texts, A to Z as a to z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in blocks(batches, "text", 1 << 25):
            word, n = np.unique(words(data, offsets, fold=True)[2].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    table, seen = materialize(found, "word-counts", [F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")])
    # Powers of two keep the list of counts short; the first ones that fit make the frequent words.
    level = F.floor(F.log2("n"))
    sizes = sorted(((r[0], r[1]) for r in table.groupBy(level).count().collect()), reverse=True)
    room, least = FREQUENT, None
    for power, size in sizes:
        room -= size
        if room < 0:
            break
        least = 1 << power
    many = table.where(F.col("n") >= least).toArrow() if least else pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    word, n = many.column("word").to_numpy(), many.column("n").to_numpy()
    order = np.argsort(word)
    texts = docs.count()
    rare = table.where(F.col("n") < least) if least else table
    return Vocabulary(rare, word[order], n[order], int(seen["total"]) + texts, int(seen["distinct"]) + (texts > 0), texts)


def score(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add-one unigram scores of texts that `texts.in_blocks` has stored.

    One row per document: row, doc_id, n_tokens, n_known and base_score. A text's tokens are
    its words and one end; every training text had one end as well.
    """
    frequent, counts = vocabulary.words, vocabulary.counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in blocks(batches, "text"):
            ids = batch.column("row").to_numpy()
            word, first = words(data, offsets, fold=True)[2:]
            word = word.view(np.int64)
            at = np.minimum(np.searchsorted(frequent, word), max(len(frequent) - 1, 0))
            hit = frequent[at] == word if len(frequent) else np.zeros(len(word), bool)
            logs = np.zeros(len(word) + 1)
            np.cumsum(np.where(hit, np.log10(counts[at] + 1) if len(frequent) else 0.0, 0.0), out=logs[1:])
            known = np.concatenate([[0], np.cumsum(hit)])
            owner = np.repeat(np.arange(len(batch)), np.diff(first))
            # A text's own row comes first; the odd number as its word spreads these rows over the join.
            own = pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(ids * 2 + 1), pa.array(np.zeros(len(batch), np.int32)), batch.column("doc_id"),
                 pa.array(np.diff(first)), pa.array(known[first[1:]] - known[first[:-1]]), pa.array(logs[first[1:]] - logs[first[:-1]])],
                names,
            )
            yield own
            rest = int((~hit).sum())
            empty = [pa.nulls(rest, kind) for kind in (batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(ids[owner[~hit]]), pa.array(word[~hit]), pa.array(np.ones(rest, np.int32)), *empty], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, word long, times int, doc_id {kind}, n_words long, known long, logs double"
    names = [c.split()[0] for c in schema.split(", ")]
    parts = docs.select("row", "doc_id", "text").mapInArrow(run, schema)
    seen = parts.join(vocabulary.rare, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)) * F.col("times"))
    summed = seen.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_words").alias("n_words"),
        (F.sum("known") + F.sum(F.when(F.col("n") > 0, 1).otherwise(0))).alias("n_known"),
        (F.sum("logs") + F.sum(F.log10(F.col("n") + 1))).alias("logs"),
    )
    tokens = F.col("n_words") + 1
    return summed.select(
        "row",
        "doc_id",
        tokens.alias("n_tokens"),
        (F.col("n_known") + F.lit(int(vocabulary.texts > 0))).alias("n_known"),
        (F.col("logs") + F.lit(log10(vocabulary.texts + 1)) - tokens * F.lit(log10(vocabulary.tokens + vocabulary.distinct + 1))).alias("base_score"),
    )
