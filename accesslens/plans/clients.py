"""Reports about clients: a log that can be shared, and distinct clients over
any range of days."""

from __future__ import annotations

import hashlib
import os
import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.timecols import utc_day
from accesslens.plans.campaigns import BURST_CLIENTS_SQL, burst_clients
from accesslens.schema import SITE_SNAPSHOT_COLUMNS
from accesslens.session import scratch_dir, setting
from accesslens.sources.tables import read_log_snapshot, read_table

KEY_VARIABLE = "ACCESSLENS_PSEUDONYM_KEY"
NOT_A_CLIENT = ("-", "unknown")
BLOCK_BYTES = 64  # of SHA-256
MOST_OPEN_FILES = "16"


def keyed_hash(value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text, in hex digits."""
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def pseudonym(value: Column, key: bytes) -> Column:
    """What stands for an address or a name. NULL, ``-`` and ``unknown`` stay."""
    return F.when(value.isNull() | value.isin(*NOT_A_CLIENT), value).otherwise(
        F.concat(F.lit("p"), keyed_hash(value, key)))


def pseudonymous(log: DataFrame, key: bytes) -> DataFrame:
    """The log with pseudonyms for client addresses and user names.

    The same key gives the same value the same pseudonym everywhere, also among
    the forwarded addresses. Without the key, trying all addresses finds
    nothing. The key isn't in the result, but it is in Spark's query plan: keep
    the event log of this job as secret as the key.
    """
    if len(key) < 16:
        raise ValueError("the key must have 16 bytes or more")
    forwarded = F.transform(F.split("http_x_forwarded_for", ",", -1), lambda x: pseudonym(F.trim(x), key))
    return log.select(*SITE_SNAPSHOT_COLUMNS).withColumns({
        "remote_addr": pseudonym(F.col("remote_addr"), key), "remote_user": pseudonym(F.col("remote_user"), key),
        "http_x_forwarded_for": F.when(F.col("http_x_forwarded_for").isNotNull(), F.array_join(forwarded, ", "))})


def export_pseudonymous(log: DataFrame, target: str, key: bytes) -> DataFrame:
    """Write the log with pseudonyms to ``target``, which must not exist yet."""
    # With a file open for each of a few sites, a task needn't sort its rows by site first.
    with setting(log.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", MOST_OPEN_FILES):
        pseudonymous(log, key).write.partitionBy("site").parquet(target)
    written = log.sparkSession.read.schema(log.select(*SITE_SNAPSHOT_COLUMNS).schema).parquet(target)
    return written.select(*SITE_SNAPSHOT_COLUMNS)


def run_pseudonymous_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export with the key in ``ACCESSLENS_PSEUDONYM_KEY``; without one, with a
    new key that nobody keeps, so that exports can't be matched."""
    key = os.environ.get(KEY_VARIABLE, "").encode() or secrets.token_bytes(32)
    return export_pseudonymous(read_log_snapshot(spark, folder), f"{scratch_dir(spark, 'export')}/log", key)


# --------------------------------------------------------------------------
# What a few clients did earlier

MOST_LITERALS = 500  # addresses that are looked up by a filter; more are joined


def store_by_address(log: DataFrame, target: str) -> DataFrame:
    """Write the log to ``target`` so that a few addresses are found quickly.

    Rows lie in order of their address, an address with very many rows in
    several files. Each row group knows its smallest and largest address and
    has a Bloom filter, so a look-up skips those without a wanted one.
    """
    (log.select(*SITE_SNAPSHOT_COLUMNS).repartitionByRange("remote_addr", "time")
     .sortWithinPartitions("remote_addr", "time").write
     .option("parquet.bloom.filter.enabled#remote_addr", "true").parquet(target))
    return log.sparkSession.read.schema(log.select(*SITE_SNAPSHOT_COLUMNS).schema).parquet(target)


def requests_of(stored: DataFrame, addresses: DataFrame) -> DataFrame:
    """All rows of the given ``remote_addr`` values, each row once."""
    wanted = addresses.select("remote_addr").where("remote_addr IS NOT NULL").distinct()
    few = [r[0] for r in wanted.limit(MOST_LITERALS + 1).collect()]
    if len(few) > MOST_LITERALS:
        # Of a written table Spark knows the size: unless it is large, the log isn't shuffled for it.
        target = scratch_dir(stored.sparkSession, "addresses")
        wanted.write.parquet(target)
        wanted = stored.sparkSession.read.schema(wanted.schema).parquet(target)
        return stored.join(wanted, "remote_addr", "left_semi").select(*SITE_SNAPSHOT_COLUMNS)
    # Of a long IN list only the smallest and largest value reach the files, so each has its own test.
    tests = [F.col("remote_addr") == a for a in sorted(few)] or [F.lit(False)]
    while len(tests) > 1:
        tests = [reduce(or_, tests[i:i + 2]) for i in range(0, len(tests), 2)]
    return stored.where(tests[0])


ADDRESS_HISTORY_SQL = f"""
WITH wanted AS (SELECT DISTINCT remote_addr FROM ({BURST_CLIENTS_SQL}))
SELECT l.* FROM log_snapshot l WHERE l.remote_addr IN (SELECT remote_addr FROM wanted)
"""


def run_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """What the clients that broke the rate limit did before, on all sites."""
    stored = store_by_address(read_log_snapshot(spark, folder), scratch_dir(spark, "by-address"))
    return requests_of(stored, burst_clients(read_table(spark, folder, "campaign_log")))


# --------------------------------------------------------------------------
# Distinct clients over ranges of days

SKETCH_BITS = 13  # 8 KB a day at most, for a standard error near 1 %
RANGES = {"clients_7d": 7, "clients_90d": 90}


def client_sketches(log: DataFrame) -> DataFrame:
    """``site, day, clients``: a sketch of each day's client addresses. Sketches
    of several days can be merged without counting anyone twice."""
    seen = log.where(F.col("time").isNotNull() & F.col("remote_addr").isNotNull())
    return seen.groupBy("site", utc_day("time").alias("day")).agg(
        F.hll_sketch_agg("remote_addr", SKETCH_BITS).alias("clients"))


def unique_clients(sketches: DataFrame) -> DataFrame:
    """Per site and calendar day, about how many different clients came in the
    month so far and in the last 7 and 90 days, from the stored sketches alone."""
    span = sketches.groupBy("site").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    longest = max(RANGES.values())
    later = F.sequence("day", F.least("last", F.date_add("day", longest - 1)))
    reach = sketches.join(span, "site").select("site", F.explode(later).alias("to"), "day", "clients")
    within = {name: F.date_add("day", days) > F.col("to") for name, days in RANGES.items()}
    within = {"clients_month": F.col("day") >= F.trunc("to", "month")} | within
    merged = reach.groupBy("site", "to").agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(inside, F.col("clients")))).alias(name)
        for name, inside in within.items()))
    days = span.select("site", F.explode(F.sequence("first", "last")).alias("to"))
    return days.join(merged, ["site", "to"], "left").select("site", F.col("to").alias("day"), *(
        F.coalesce(name, F.lit(0)).cast("double").alias(name) for name in within))


UNIQUE_CLIENTS_SQL = """
WITH seen AS (SELECT DISTINCT site, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, remote_addr FROM log_snapshot
              WHERE time IS NOT NULL AND remote_addr IS NOT NULL),
days AS (SELECT site, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM seen GROUP BY site)
SELECT d.site, d.day,
       count(DISTINCT s.remote_addr) FILTER (WHERE s.day >= date_trunc('month', d.day)) AS clients_month,
       count(DISTINCT s.remote_addr) FILTER (WHERE s.day > d.day - 7) AS clients_7d,
       count(DISTINCT s.remote_addr) AS clients_90d
FROM days d LEFT JOIN seen s ON s.site = d.site AND s.day <= d.day AND s.day > d.day - 90
GROUP BY d.site, d.day
"""


def run_unique_clients_range(spark: SparkSession, folder: str) -> DataFrame:
    stored = scratch_dir(spark, "client-sketches")
    client_sketches(read_log_snapshot(spark, folder)).write.parquet(stored)
    return unique_clients(spark.read.parquet(stored))
