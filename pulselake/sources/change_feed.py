"""The change feed: deliveries (batches) of change records.

A delivery row holds ``records``, an array of change records in feed order.
Each record names its event, its source table (inside ``eventSourceARN``) and
carries row images that map an attribute to ``{type tag: value}``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.sources.tables import read_table, stream_table

IMAGE = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))

IMAGES = ("NewImage", "OldImage")

# The only image that records of an event use; an edit has both.
IMAGE_OF_EVENT = {"INSERT": "NewImage", "REMOVE": "OldImage"}


def batch_schema(images: Sequence[str] = IMAGES) -> T.StructType:
    """Schema of the deliveries, with some or all of the row images."""
    record = T.StructType([
        T.StructField("eventID", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("eventSourceARN", T.StringType()),
        T.StructField("dynamodb", T.StructType([
            T.StructField("ApproximateCreationDateTime", T.DecimalType(20, 6)),
            T.StructField("SequenceNumber", T.StringType()),
            *[T.StructField(image, IMAGE) for image in images],
        ])),
    ])
    return T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("records", T.ArrayType(record)),
    ])


CHANGE_BATCH_SCHEMA = batch_schema()

FEED_TABLE = "change_batches"


def load_batches(spark: SparkSession, base_dir: str, only: str | None = None) -> DataFrame:
    """The deliveries. A reader of just INSERT or just REMOVE records names
    that event in ``only``: the image these never use is then not read. Records
    of other events are still there, without that image."""
    schema = batch_schema([IMAGE_OF_EVENT[only]]) if only else CHANGE_BATCH_SCHEMA
    return read_table(spark, base_dir, FEED_TABLE, schema)


def stream_batches(spark: SparkSession, base_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, base_dir, FEED_TABLE, CHANGE_BATCH_SCHEMA, max_files_per_trigger)


def explode_records(batches: DataFrame, drop_repeated_batches: bool = True) -> DataFrame:
    """One row per record of every delivery, with its 0-based position.

    A delivery repeated whole (same ``batch_id``) counts once when
    ``drop_repeated_batches``; records re-sent under a new ``batch_id`` stay.
    Nothing is dropped for its event name or shape. An image that was not
    read is null.
    """
    read = batches.schema["records"].dataType.elementType["dynamodb"].dataType.names
    new_image, old_image = (F.col(f"r.dynamodb.{image}") if image in read else F.lit(None).cast(IMAGE)
                            for image in IMAGES)
    if drop_repeated_batches:
        batches = batches.dropDuplicates(["batch_id"])
    r = batches.select(
        "batch_id", "delivered_at", F.posexplode("records").alias("position", "r"))
    return r.select(
        "batch_id",
        F.col("position").cast("int").alias("position"),
        "delivered_at",
        F.col("r.eventID").alias("event_id"),
        F.col("r.eventName").alias("event_name"),
        F.col("r.eventSourceARN").alias("event_source"),
        F.col("r.dynamodb.ApproximateCreationDateTime").alias("created_epoch"),
        F.col("r.dynamodb.SequenceNumber").alias("sequence_number"),
        new_image.alias("new_image"),
        old_image.alias("old_image"),
    )


def read_change_feed(batches: DataFrame) -> DataFrame:
    """Every record of every distinct delivery, in feed order."""
    return explode_records(batches, drop_repeated_batches=True)
