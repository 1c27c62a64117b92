"""Approximate reports with bounded memory per task, for years of history.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) at 1 % relative
  standard deviation; small sets are counted exactly by its sparse mode;
* quantiles: Greenwald-Khanna (``percentile_approx``) with rank error
  ``1 / accuracy`` of the row count;
* heavy paths: a frequent-items sketch (``approx_top_k``) picks candidates,
  then only those candidates are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.timecols import utc_day
from accesslens.operators.topk import top_k_per_group
from accesslens.plans.common import count_rows
from accesslens.sources.tables import read_log_snapshot

# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error <= rows / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_unique_addresses_daily(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (log.filter(F.col("time").isNotNull())
            .groupBy("site", utc_day("time").alias("day"))
            .agg(F.approx_count_distinct("remote_addr", rsd).cast("double")
                 .alias("addresses_estimate"), count_rows("requests")))


def approx_distinct_paths(log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return log.groupBy("site").agg(
        F.approx_count_distinct("path", rsd).cast("double").alias("paths_estimate"))


def approx_body_bytes_quantiles(log: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("body_bytes_sent", [0.5, 0.9, 0.99], accuracy)
    return (log.filter(F.col("body_bytes_sent").isNotNull()).groupBy("site")
            .agg(count_rows("rows"), q.alias("q"))
            .select("site", "rows", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def approx_top_pages(log: DataFrame, k: int = 50, candidates: int = 200,
                     tracked: int = 10_000, min_share: float = 0.01) -> DataFrame:
    """Up to ``k`` most requested paths per site ('' and NULL left out),
    each holding at least ``min_share`` of the site's rows.

    A frequent-items sketch per site (memory bounded by ``tracked``) keeps
    every path above ``rows / tracked`` and proposes ``candidates`` paths;
    a second pass counts only those paths exactly, against a candidate list
    bounded by ``sites * candidates`` rows.
    """
    paths = log.filter(F.col("path").isNotNull() & (F.col("path") != ""))
    sketch = (paths.groupBy("site")
              .agg(F.expr(f"approx_top_k(path, {candidates}, {tracked})").alias("top"))
              .select("site", F.explode("top").alias("t"))
              .select("site", F.col("t.item").alias("path")))
    site_rows = log.groupBy("site").agg(count_rows("_rows"))
    counted = (paths.join(F.broadcast(sketch), ["site", "path"], "left_semi")
               .groupBy("site", "path").agg(count_rows("n"))
               .join(F.broadcast(site_rows), "site")
               .filter(F.col("n") >= F.col("_rows") * min_share).drop("_rows"))
    order = [F.col("n").desc(), F.col("path").asc()]
    return (top_k_per_group(counted, ["site"], order, k)
            .select("site", "path", F.col("n").cast("double").alias("count_estimate")))


def run_approx_unique_addresses_daily(spark: SparkSession, folder: str) -> DataFrame:
    return approx_unique_addresses_daily(read_log_snapshot(spark, folder))


def run_approx_distinct_paths(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_paths(read_log_snapshot(spark, folder))


def run_approx_body_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_body_bytes_quantiles(read_log_snapshot(spark, folder))


def run_approx_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_pages(read_log_snapshot(spark, folder))
