"""Change events as the feed hands them over: JSON documents with a list of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.sources.change_feed import CHANGE_BATCH_SCHEMA

EVENT_SCHEMA = T.StructType([T.StructField("Records", CHANGE_BATCH_SCHEMA["records"].dataType)])


def read_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every file ``<batch_id>.json`` in a folder.

    The schema is given, so values stay text as written, also where JSON has
    true or false, change times stay exact decimals and images keep the order
    of their entries. ``position`` is the record's place in its document.
    """
    events = spark.read.schema(EVENT_SCHEMA).option("multiLine", "true").json(folder)
    name = F.regexp_extract("_metadata.file_name", r"^([0-9]+)\.json$", 1)
    rows = events.select(name.try_cast("bigint").alias("batch_id"), F.posexplode("Records").alias("position", "r"))
    change = F.col("r.dynamodb")
    return rows.select(
        "batch_id", "position", F.col("r.eventID").alias("event_id"), F.col("r.eventName").alias("event_name"),
        F.col("r.eventSourceARN").alias("event_source"),
        change["ApproximateCreationDateTime"].alias("created_epoch"),
        change["SequenceNumber"].alias("sequence_number"),
        change["NewImage"].alias("new_image"), change["OldImage"].alias("old_image"))
