"""Raw workout form posts, read with an all-text schema for the form fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulselake.sources.tables import read_table, stream_table

FORM_FIELDS = ("user_id", "username", "activity_type", "acticity_type",
               "duration", "calories", "heart_rate")

SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("submission_id", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in FORM_FIELDS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)

SUBMISSIONS_TABLE = "workout_submissions"


def read_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post as received, repeats kept, values untouched."""
    return read_table(spark, base_dir, SUBMISSIONS_TABLE, SUBMISSION_SCHEMA)


def stream_submissions(spark: SparkSession, base_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, base_dir, SUBMISSIONS_TABLE, SUBMISSION_SCHEMA,
                        max_files_per_trigger)


def read_submission_files(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Posts landed as JSON or headed CSV files; every form field stays text."""
    reader = spark.read.schema(SUBMISSION_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return reader.json(path)
