"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import scratch_dir, setting

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Removes a query's shuffle files when it ends, not at a later garbage collection of the driver.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often
    ``use`` mentions it (also inside lambdas, where a plain column would be
    computed anew for every element)."""
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it
    back: later steps neither recompute it nor depend on a single executor."""
    path = scratch_dir(df.sparkSession, purpose)
    with setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_size(text: Column) -> Column:
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long")
