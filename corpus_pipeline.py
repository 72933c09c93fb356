"""From raw documents to training shards: clean, de-duplicate, decontaminate, mix, shard.

Each stage takes the Spark session, the documents that its predecessor kept
and the folder of the source tables. Its result is written as Parquet in the
shared folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.llm.decontamination import drop_contaminated
from paylens.llm.near_duplicates import drop_near_duplicates
from paylens.llm.quality_rules import clean_documents
from paylens.llm.sharding import shard_documents
from paylens.llm.source_mixing import mix_sources
from paylens.llm.texts import read_table, staged


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes failing lines and rejects documents of low quality."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are at most two bits apart."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that hold ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"), window=10)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mixes the sources to their weights; a document that the mix takes twice has two rows."""
    return mix_sources(docs)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's shard and its place there."""
    return shard_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The sharded training documents of one table folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
