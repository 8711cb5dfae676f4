"""A text corpus made ready for training, stage by stage.

Unrecognised languages go, one document of each near-duplicate group stays, documents
with benchmark passages go, sources are mixed to their target weights in training order,
and the mix is dealt out to even shards that keep this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm.decontamination import drop_leaks
from clickpulse.llm.language_id import fit_languages, keep_known_languages
from clickpulse.llm.near_dedup import drop_near_duplicates
from clickpulse.llm.sharding import assign_shards_in_order
from clickpulse.llm.source_mix import training_order
from clickpulse.llm.tables import read_benchmark, read_documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_known_languages(docs, fit_languages(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaks(docs, read_benchmark(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return training_order(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return assign_shards_in_order(docs)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet and read by the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
