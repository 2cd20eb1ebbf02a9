"""The operators applied to the tables `documents`, `labels` and `embeddings` of one folder.

Each function reads `<data_dir>/<table>.parquet` and returns one result for the whole table.
Models learn from a fixed share of the documents, chosen by a checksum of the id; the column
`held_out` marks the others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbrew.llm import (
    context_tree,
    language,
    mixing,
    near_vectors,
    ngram_join,
    packing,
    quality_model,
    quality_rules,
    sharding,
    toxicity,
    vector_search,
    word_counts,
)
from starbrew.llm.texts import in_blocks, small_batches


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(n: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def _labelled(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Documents with their label; an id labelled both ways is left out."""
    labels = _table(spark, data_dir, "labels").where(F.col(label).isin(0, 1)).groupBy("doc_id")
    clear = labels.agg(F.min(label).alias("label"), F.max(label).alias("other")).where("label = other").drop("other")
    return _table(spark, data_dir, "documents").select("doc_id", "text", "n_chars").join(clear, "doc_id")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.where(_fold(4) != 2), "lang")
    return language.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ngram_join.join(_table(spark, data_dir, "documents"))


#: Wanted shares of all tokens, by the domains that the table `labels` defines.
DOMAIN_SHARES = {"clean": 0.9, "rough": 0.09, "toxic": 0.01}


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text and domain of the labelled documents."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "rough").when(F.col("quality") == 1, "clean")
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    return _table(spark, data_dir, "documents").select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id")


def mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.fit(domain_labels(spark, data_dir), "domain"), DOMAIN_SHARES)[0]


def repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.measure(_table(spark, data_dir, "documents"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    model = quality_model.fit(_labelled(spark, data_dir, "quality").where(_fold(4) != 2), "label", ["n_chars"])
    scored = quality_model.score(_table(spark, data_dir, "documents"), model, ["n_chars"])
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxic(spark: SparkSession, data_dir: str) -> DataFrame:
    model = toxicity.fit(_labelled(spark, data_dir, "toxic").where(_fold(5) != 0), "label")
    scored = toxicity.score(_table(spark, data_dir, "documents"), model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_vectors.groups(_table(spark, data_dir, "embeddings"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = in_blocks(_table(spark, data_dir, "documents"))
    training = docs.where(_fold(7) != 2)
    vocabulary = word_counts.count(training)
    scored = word_counts.score(docs, vocabulary).join(context_tree.score(docs, context_tree.fit(training)), "row")
    return scored.select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).alias("train_tokens"), "base_score", "score"
    )


def sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    return sharding.place(_table(spark, data_dir, "documents"), [f"shard-{i:03d}" for i in range(64)]).select("doc_id", "slot", "shard")


def packed(spark: SparkSession, data_dir: str) -> DataFrame:
    pieces = packing.pack(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
