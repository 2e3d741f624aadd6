"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go on
to the next one; the last writes them as shards and returns them with their shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventloom.llm.common import read_corpus, stored, work_dir
from eventloom.llm.decontamination import decontaminated
from eventloom.llm.mixing import mixed
from eventloom.llm.near_duplicates import without_near_duplicates
from eventloom.llm.quality_rules import keep_good_documents
from eventloom.llm.sharding import shuffled_shards


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return decontaminated(docs, read_corpus(spark, base_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixed(docs)


def sharding(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return shuffled_shards(docs, folder=work_dir(spark, "training_shards") + "/shards")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is stored before the next one starts."""
    docs, folder = read_corpus(spark, base_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, base_dir), folder, f"stage-{k}")
    return docs
