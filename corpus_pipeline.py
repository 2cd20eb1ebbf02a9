"""From raw documents to packed training sequences: the corpus pipeline, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is written as Parquet
and read again as the next stage's documents. All stages but the last keep the columns of the
documents. Models learn from the tables of `data_dir`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starbrew.llm import language, mixing, ngram_join, packing, quality_rules, queries
from starbrew.llm.texts import small_batches
from starbrew.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are in."""
    small_batches(spark)
    return language.keep(docs, language.fit(docs, "lang"))


def check_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents long enough and without too much repetition."""
    small_batches(spark)
    return quality_rules.keep(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    small_batches(spark)
    return ngram_join.keep(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that each domain gets its share of the tokens."""
    small_batches(spark)
    model = mixing.fit(queries.domain_labels(spark, data_dir), "domain")
    _, steps = mixing.mix(docs, model, queries.DOMAIN_SHARES)
    return mixing.apply(docs, model, steps)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of equal length."""
    small_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", check_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table `documents` of the folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
