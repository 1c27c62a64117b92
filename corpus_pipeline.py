"""From raw documents to shards of a training mixture, stage by stage.

Every stage takes what its predecessor kept and returns documents; its result
is written before the next stage starts, so a lost executor never sends the
work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.common import stored
from accesslens.llm.decontamination import without_leaks
from accesslens.llm.mixing import mix
from accesslens.llm.sharding import assign_shards
from accesslens.llm.simhash import keep_one_each
from accesslens.llm.site_quality import keep_good
from accesslens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose three-word SimHash fingerprints
    are linked by steps of at most two bits."""
    return keep_one_each(docs, words=3, distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources by weight; documents may repeat or stay out."""
    return mix(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
