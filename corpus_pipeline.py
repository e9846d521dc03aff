"""Prepares a corpus for training: quality rules, exact and near duplicates, source mix,
and packing into sequences.

Each stage takes the documents that the stage before it kept. ``run`` stores each stage's
result as Parquet in a new folder of the session's checkpoint folder, so a lost executor
costs no more than the stage it was working on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.llm.exact_dedup import without_duplicates
from contrail.llm.jobs import word_tokenizer
from contrail.llm.mixing import mix
from contrail.llm.near_dedup import NearParams, without_near_duplicates
from contrail.llm.packing import PackParams, packed
from contrail.llm.quality_rules import without_rejected
from contrail.llm.storage import checkpoint_folder, read_table


def rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return without_rejected(docs)


def exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. By shingles of two words, of which one
    changed word touches no more than two."""
    return without_near_duplicates(docs, NearParams(width=2))


def weigh(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the source weights ask for."""
    return mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return packed(docs, word_tokenizer(), PackParams(keep_words=False))


STAGES = [
    ("quality rules", rules),
    ("exact dedup", exact),
    ("near dedup", near),
    ("source mix", weigh),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
