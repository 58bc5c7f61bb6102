"""From raw documents to training shards: the corpus pipeline.

Every stage is ``stage(spark, docs, data_dir)`` and works on all that the one before
kept.  ``run`` writes each stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.llm.decontamination import drop_contaminated
from ledgermatch.llm.mixing import mixed_documents
from ledgermatch.llm.sharding import shard_documents
from ledgermatch.llm.simhash_dedup import drop_near_duplicates
from ledgermatch.llm.texts import read_table
from ledgermatch.llm.toxicity import drop_toxic, train_toxicity
from ledgermatch.operators.numbering import require_checkpoint_dir

SHARDS = 40


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, by a classifier trained on all labels."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the source weights 3, 1, 2 ask for."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in shards along a Hilbert curve."""
    return shard_documents(docs, SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; results lie in a new folder beside the checkpoints."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
