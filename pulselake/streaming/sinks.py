"""Idempotent micro-batch sinks.

``foreachBatch`` runs a micro-batch at least once: after a failure Spark runs
the same batch id again over the same input. Writing each batch's output to
``<root>/<sink>/batch=<id>`` with overwrite makes the replay replace its own
earlier, possibly partial, output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pulselake.sources.warehouse import has_data_files

CHECKPOINT = "_checkpoint"

# De-duplication state grows with the number of distinct event ids, so it is
# kept in RocksDB (on local disk, spilled beyond memory) rather than in JVM
# heap maps, with changelog checkpoints so each commit uploads only the delta.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def batch_folder(root: str, sink: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{sink}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, sink: str, batch_id: int) -> str:
    """Write (or on replay, rewrite) one micro-batch's rows of a sink."""
    path = batch_folder(root, sink, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def read_sink(spark: SparkSession, root: str, sink: str, schema: T.StructType) -> DataFrame:
    """Every row a sink has received, in the given columns."""
    path = f"{root.rstrip('/')}/{sink}"
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None,
               query_name: str | None = None) -> StreamingQuery:
    """Run ``handle`` on every micro-batch of ``stream`` with progress kept at
    ``checkpoint``. By default the query processes what is available and
    stops (a scheduled incremental run); with ``processing_time`` it keeps
    running and the caller owns the returned query."""
    spark = stream.sparkSession
    for key, value in STATE_STORE_CONF.items():
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now and not processing_time:
        query.awaitTermination()
    return query
