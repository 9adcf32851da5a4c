"""Stream of form posts into the accepted and quarantine tables.

A post repeated under the same submission id is dropped by checkpointed
de-duplication state however late it comes, so each id is ingested once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import ingest
from pulselake.sources.submissions import stream_submissions
from pulselake.streaming.sinks import CHECKPOINT, run_stream, write_batch

ACCEPTED, REJECTED = "accepted", "rejected"


def run_ingest_stream(spark: SparkSession, base_dir: str, root: str,
                      max_files_per_trigger: int | None = None,
                      processing_time: str | None = None):
    posts = stream_submissions(spark, base_dir, max_files_per_trigger)
    posts = posts.dropDuplicates(["submission_id"])

    def handle(df: DataFrame, batch_id: int) -> None:
        checked = ingest.with_reasons(df).persist()
        try:
            write_batch(ingest.accepted_records(checked), root, ACCEPTED, batch_id)
            write_batch(ingest.rejected_submissions(checked), root, REJECTED, batch_id)
        finally:
            checked.unpersist()

    return run_stream(posts, handle, f"{root}/{CHECKPOINT}", processing_time=processing_time)


def _read(spark: SparkSession, root: str, sink: str, like: DataFrame) -> DataFrame:
    from pulselake.streaming.sinks import read_sink
    return read_sink(spark, root, sink, like.schema)


def streamed_accepted(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """Accepted records, in the columns of ``like`` (the batch table's plan)."""
    return _read(spark, root, ACCEPTED, like)


def streamed_rejected(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    return _read(spark, root, REJECTED, like)
