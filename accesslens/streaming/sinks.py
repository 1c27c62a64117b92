"""Sinks for streaming results that stay readable while a query runs.

Aggregating live reports run in ``complete`` mode (late lines must still
count, so state is kept per key - per window, path or address - not per
line). Each micro-batch's full result is written by ``foreachBatch`` to
``<sink>/epoch=<batch id>``; rewriting a retried batch replaces only its own
folder, and readers take the newest folder whose write finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def latest_epoch(spark: SparkSession, sink: str) -> str | None:
    fs, root = _fs(spark, sink)
    if not fs.exists(root):
        return None
    best = None
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not name.startswith("epoch="):
            continue
        done = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if fs.exists(done):
            n = int(name[len("epoch="):])
            best = n if best is None or n > best else best
    return None if best is None else f"{sink.rstrip('/')}/epoch={best}"


def read_latest(spark: SparkSession, sink: str, schema) -> DataFrame:
    path = latest_epoch(spark, sink)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_complete_stream(stream: DataFrame, sink: str, checkpoint: str,
                 finish: Callable[[DataFrame], DataFrame] | None = None,
                 available_now: bool = True, query_name: str | None = None):
    """Run an aggregating stream in complete mode into ``sink``.

    ``finish`` post-processes each batch's full result (a batch DataFrame,
    so ranking and other batch-only operations are allowed). With
    ``available_now`` the query processes what has arrived and stops.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/epoch={batch_id}")

    writer = (stream.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
