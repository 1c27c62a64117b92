"""Stable assignment of documents to shards by jump consistent hashing.

A shard follows from the document's key and the number of shards alone: no
ring or lookup table exists, and when shards are appended a document either
stays or moves into a new shard (Lamping and Veach, "A Fast, Minimal Memory,
Consistent Hash Algorithm"). The jumps are driven by Spark's ``xxhash64`` of
the key and the step number, so everything stays in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.common import stored, utf8_size
from accesslens.sources.tables import read_table

SHARDS = 8
# Jumps tried in the first pass. About ln(shards) are needed; a key that needs
# more goes on in a second pass that has as many steps as there are shards.
FIRST_STEPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of ``key``. A null key has a shard too."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def step(state: Column, i: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, i), 33) + F.lit(1)
        jump = F.floor((state["next"] + 1) * F.lit(2.0 ** 31) / draw).cast("long")
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("at"), jump.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    first = min(shards, FIRST_STEPS)
    state = F.aggregate(F.sequence(F.lit(1), F.lit(first)), start, step)
    if shards > first:
        rest = F.when(state["next"] < shards, F.sequence(F.lit(first + 1), F.lit(shards)))
        state = F.aggregate(F.coalesce(rest, F.array().cast("array<int>")), state, step)
    return state["at"].cast("int")


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with an int column ``shard`` (one that is there is replaced)."""
    return docs.withColumn("shard", jump_shard(F.col(key), shards))


def number_within_shards(rows: DataFrame) -> DataFrame:
    """Replace ``row`` by ``slot``: 0, 1, 2, ... without gaps within each shard.

    ``row`` must come from ``monotonically_increasing_id``: its upper bits name
    the input partition. Rows are ranked within (shard, partition), a group no
    larger than one input split, and each group starts where the shard's
    earlier partitions end, so no task ever holds a whole shard.
    """
    rows = rows.withColumn("part", F.shiftright("row", 33))
    before = (Window.partitionBy("shard").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy("shard", "part").count()
              .select("shard", "part",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (rows.withColumn("rank", rank).join(starts, ["shard", "part"])
            .withColumn("slot", F.col("start") + F.col("rank") - 1)
            .drop("row", "part", "rank", "start"))


def shard_manifest(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: where it is stored, and where it would be with
    one more shard.

    Columns: doc_id, size (UTF-8 bytes and one for the separator), text_crc32,
    law ('key': the document id and the number of shards decide), shard, slot
    (position in the shard), grown_shard. A null text counts as empty; rows
    that share a doc_id, null included, share a shard; an empty table gives an
    empty manifest. The text is read once; only the narrow manifest is
    shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (utf8_size(F.col("text")) + 1).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"))
    numbered = number_within_shards(stored(rows, "shard-manifest"))
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def run_shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents over eight shards."""
    return shard_manifest(read_table(spark, folder, "documents"))
