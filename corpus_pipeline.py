"""From raw documents to training shards: language, near copies, benchmark passages, mixture, shards.

Each stage takes the documents that the one before it left. Results between stages are written to the
shared work folder, so a stage starts from files and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordsnap.llm.decontamination import decontaminate
from wordsnap.llm.languages import with_known_language
from wordsnap.llm.mixture import mix_documents
from wordsnap.llm.near_duplicates import deduplicate
from wordsnap.llm.shards import shard_documents
from wordsnap.llm.steps import staged


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language of the labelled ones: null texts, those without letters, and foreign ones."""
    return with_known_language(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, at a similarity of 0.8 or more."""
    return deduplicate(docs, percent=80)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of each source as often as its weight asks for, up to three times."""
    return mix_documents(docs)


def into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mixture", mixed_to_weights),
    ("sharding", into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded training documents made from the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
