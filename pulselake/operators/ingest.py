"""Clean-up of raw workout form posts.

A post is checked against the form's rules; accepted posts become typed
workout records and refused ones go to a quarantine table with every reason.
Repeated posts (same ``submission_id``) are copies and count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.ids import generated_user_id
from pulselake.functions.text import form_int, iso_text

RAW_COLUMNS = ["submission_id", "user_id", "username", "activity_type", "acticity_type",
               "duration", "calories", "heart_rate", "received_at"]


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per submission id."""
    return posts.dropDuplicates(["submission_id"])


def _blank(c) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def fill_user_id(posts: DataFrame, width: int = config.USER_ID_HEX_DIGITS) -> DataFrame:
    """Adds ``generated`` and fills a null or empty ``user_id`` with an id
    derived from the submission id alone."""
    gen = _blank("user_id")
    return (posts.withColumn("generated", gen)
            .withColumn("user_id", F.when(gen, generated_user_id("submission_id", width=width))
                        .otherwise(F.col("user_id"))))


def activity_of() -> F.Column:
    """The correct field spelling wins; the form's misspelt field otherwise."""
    return F.coalesce(F.nullif(F.col("activity_type"), F.lit("")),
                      F.nullif(F.col("acticity_type"), F.lit("")))


def project_workout(posts: DataFrame) -> DataFrame:
    return posts.select("submission_id", "user_id", "username", activity_of().alias("activity"),
                        "duration", "calories", "heart_rate",
                        F.col("received_at").alias("timestamp"))


def cast_metrics(posts: DataFrame) -> DataFrame:
    return posts.select("submission_id",
                        form_int("duration").alias("duration"),
                        form_int("calories").alias("calories"),
                        form_int("heart_rate").alias("heart_rate"))


def reasons(activities=config.ACTIVITIES) -> F.Column:
    """Every rule a post breaks, in a fixed order."""
    activity = activity_of()
    return F.array_compact(F.array(
        F.when(_blank("username"), F.lit("missing_username")),
        F.when(form_int("duration").isNull(), F.lit("bad_duration")),
        F.when(form_int("calories").isNull(), F.lit("bad_calories")),
        F.when(~_blank("heart_rate") & form_int("heart_rate").isNull(), F.lit("bad_heart_rate")),
        F.when(activity.isNotNull() & ~activity.isin(*activities), F.lit("bad_activity")),
    ))


def validate_submissions(posts: DataFrame, activities=config.ACTIVITIES) -> DataFrame:
    return (posts.select("submission_id", reasons(activities).alias("reasons"))
            .select("submission_id", (F.size("reasons") == 0).alias("accepted"), "reasons"))


def with_reasons(posts: DataFrame, activities=config.ACTIVITIES) -> DataFrame:
    return posts.withColumn("reasons", reasons(activities))


def rejected_submissions(checked: DataFrame) -> DataFrame:
    return checked.filter(F.size("reasons") > 0).select(*RAW_COLUMNS, "reasons")


def accepted_records(checked: DataFrame, width: int = config.USER_ID_HEX_DIGITS,
                     extra: Sequence[Column] = ()) -> DataFrame:
    """Typed workout records of accepted posts, plus ``extra`` columns."""
    ok = fill_user_id(checked.filter(F.size("reasons") == 0), width)
    return ok.select(
        "submission_id", "user_id", "username", activity_of().alias("activity"),
        form_int("duration").alias("duration"), form_int("calories").alias("calories"),
        form_int("heart_rate").alias("heart_rate"),
        F.col("received_at").alias("timestamp"), *extra)


def stamp_ingest_time(posts: DataFrame) -> DataFrame:
    """Receipt time as a timestamp (processing time when missing) and as ISO text."""
    ts = F.coalesce(F.col("received_at"), F.localtimestamp())
    return (posts.select("submission_id", ts.alias("timestamp"))
            .withColumn("timestamp_text", iso_text("timestamp")))


def duplicate_submissions(posts: DataFrame) -> DataFrame:
    """Submission ids seen in more than one row, and whether the rows are equal.
    Equal rows have the same least and greatest whole-row value."""
    row = F.struct(*[F.col(c) for c in posts.columns])
    return (posts.groupBy("submission_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .filter(F.col("copies") > 1)
            .select("submission_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def submission_quality_daily(checked: DataFrame) -> DataFrame:
    """Per day: posts, and failures per rule plus 'all' for any rule.

    Each post contributes one 'all' entry (failed or not) and one entry per
    broken rule; a single grouped count gives every row, and the day's post
    count is then spread over that day's few aggregated rows.
    """
    entries = F.concat(
        F.array(F.struct(F.lit("all").alias("reason"),
                         (F.size("reasons") > 0).cast("int").alias("failed"))),
        F.transform("reasons", lambda r: F.struct(r.alias("reason"), F.lit(1).alias("failed"))))
    counted = (checked.select(F.to_date("received_at").alias("day"), F.inline(entries))
               .groupBy("day", "reason")
               .agg(F.count(F.lit(1)).alias("entries"), F.sum("failed").alias("failures")))
    posts = F.max(F.when(F.col("reason") == "all", F.col("entries"))).over(Window.partitionBy("day"))
    return counted.select("day", "reason", posts.cast("long").alias("posts"),
                          F.col("failures").cast("long").alias("failures"),
                          (F.col("failures") / posts).alias("failure_share"))
