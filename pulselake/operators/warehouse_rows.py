"""Warehouse rows built from change rows of the staging area and the feed.

Two load modes exist:

- *current*: replay every change per item key (legacy staged rows first, in
  the order of the time in their file names, then feed rows by sequence
  number; within a file or record REMOVE before INSERT), keep live items
  only, and join live workouts to live user profiles;
- *history*: join every staged workout change row to every staged user change
  row and keep all versions, as the original load did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.text import iso_local_time, strict_int
from pulselake.operators.state import keyed, replay_live
from pulselake.session import checkpoint_root
from pulselake.sources.staging import file_name_time, read_staging


def _rank(event_type: F.Column) -> F.Column:
    return F.when(event_type == "REMOVE", 0).otherwise(1)


def legacy_change_rows(staged_files: DataFrame,
                       null_values=config.LEGACY_NULL_TOKENS) -> DataFrame:
    """Change rows of the legacy staged files, legacy null tokens as nulls."""
    rows = read_staging(staged_files, table=None, null_values=null_values)
    event_type = F.col("attrs")["EventType"]
    order = F.struct(
        F.lit(0).alias("source_rank"), file_name_time("path").alias("file_time"),
        F.lit(None).cast("decimal(38,0)").alias("seq_num"), F.col("path").alias("path"),
        _rank(event_type).alias("event_rank"),
        F.lpad(F.col("row_number").cast("string"), 10, "0").alias("tiebreak"))
    return rows.select("table_name", "attrs", event_type.alias("event_type"),
                       F.col("attrs")["ai_summary"].alias("ai_summary"), order.alias("order"))


def feed_change_rows(rows: DataFrame, *extra: F.Column) -> DataFrame:
    """The feed's change rows in the same shape, plus ``extra``; they carry no advice."""
    order = F.struct(
        F.lit(1).alias("source_rank"), F.lit(None).cast("timestamp_ntz").alias("file_time"),
        F.col("seq_num").alias("seq_num"), F.lit(None).cast("string").alias("path"),
        F.col("event_rank").alias("event_rank"), F.col("change_id").alias("tiebreak"))
    return rows.select("table_name", "attrs", "event_type",
                       F.lit(None).cast("string").alias("ai_summary"), order.alias("order"), *extra)


def live_items(change_rows: DataFrame, keys=config.DEFAULT_KEYS) -> DataFrame:
    rows = keyed(change_rows, keys)
    return replay_live(rows, ["order"], ["attrs", "ai_summary"])


def live_workout_rows(live: DataFrame) -> DataFrame:
    a = F.col("attrs")
    return (live.filter(F.col("table_name") == "workout_log")
            .select(F.get("key", 0).alias("user_id"),
                    iso_local_time(F.get("key", 1)).alias("timestamp"),
                    a["username"].alias("username"), a["activity"].alias("activity"),
                    strict_int(a["duration"]).alias("duration"),
                    strict_int(a["calories"]).alias("calories"),
                    strict_int(a["heart_rate"]).alias("heart_rate"),
                    "ai_summary"))


def live_user_rows(live: DataFrame) -> DataFrame:
    a = F.col("attrs")
    return (live.filter(F.col("table_name") == "users")
            .select(F.get("key", 0).alias("user_id"),
                    a["username"].alias("user_username"),
                    iso_local_time(a["joined_at"]).alias("joined_at"),
                    a["home_gym"].alias("home_gym")))


def join_live(workouts: DataFrame, users: DataFrame) -> DataFrame:
    """Live workouts of users with a live profile. Users are one row per id;
    adaptive execution broadcasts them when small and splits a hot user."""
    return workouts.join(users, "user_id", "inner").select(
        "user_id", "timestamp", "username", "activity", "duration", "calories", "heart_rate",
        "ai_summary", "user_username", "joined_at", "home_gym")


def live_tables(staged_files: DataFrame, feed_rows: DataFrame,
                keys=config.DEFAULT_KEYS) -> tuple[DataFrame, DataFrame]:
    """Live workouts and live profiles, from staging and the feed.

    Both come from one replay, which is written once as a
    reliable checkpoint in the shared checkpoint folder; without it Spark
    would read, de-duplicate and replay the inputs once for each.
    """
    rows = legacy_change_rows(staged_files).unionByName(feed_change_rows(feed_rows))
    checkpoint_root(rows.sparkSession)
    live = live_items(rows, keys).checkpoint(eager=True)
    return live_workout_rows(live), live_user_rows(live)


def current_warehouse(staged_files: DataFrame, feed_rows: DataFrame,
                      keys=config.DEFAULT_KEYS) -> DataFrame:
    """Live workouts joined to live profiles, from staging and the feed."""
    return join_live(*live_tables(staged_files, feed_rows, keys))


WORKOUT_VALUES = ("username", "activity", "duration", "calories", "heart_rate", "ai_summary")


def backfilled_workouts(snapshot: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Every live workout since the first load, with the ``source`` of its last row.

    ``snapshot`` holds typed rows of the old warehouse, which come before all
    change rows of staging and feed. A workout is a user and a time, however the
    time is written; rows without either are left out.
    """
    a = F.col("attrs")
    newer = change_rows.where("table_name = 'workout_log'").select(
        a["user_id"].alias("user_id"), iso_local_time(a["timestamp"]).alias("timestamp"),
        a["username"].alias("username"), a["activity"].alias("activity"),
        *[strict_int(a[name]).alias(name) for name in ("duration", "calories", "heart_rate")],
        "ai_summary", "event_type", "order",
        F.when(F.col("order.source_rank") == 0, "staging").otherwise("feed").alias("source"))
    is_insert = F.coalesce(F.col("event_type") == "INSERT", F.lit(False))
    older = snapshot.select(
        "user_id", "timestamp", *WORKOUT_VALUES, "event_type",
        F.lit(None).cast(newer.schema["order"].dataType).alias("order"), F.lit("snapshot").alias("source"),
        F.struct("created_at", is_insert.alias("is_insert"), *WORKOUT_VALUES).alias("old_order"))
    rows = older.unionByName(newer, allowMissingColumns=True).where(
        "user_id IS NOT NULL AND timestamp IS NOT NULL")
    # Only snapshot rows lack the order of changes, and nulls come first.
    last = rows.groupBy("user_id", "timestamp").agg(
        F.max_by(F.struct("event_type", *WORKOUT_VALUES, "source"), F.struct("order", "old_order")).alias("last"))
    return last.where("last.event_type = 'INSERT'").select(
        "user_id", "timestamp", *[f"last.{name}" for name in (*WORKOUT_VALUES, "source")])


# Text columns of history-mode workout and user rows.
WORKOUT_TEXT_COLUMNS = ("user_id", "timestamp", "username", "activity", "duration", "calories",
                        "heart_rate", "ai_summary", "verified", "EventType", "created_at", "EventId")
USER_TEXT_COLUMNS = ("user_id", "username", "joined_at", "home_gym", "EventType", "created_at",
                     "EventId")


def staged_text_rows(staged_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """All change rows as text, the way the staging area holds them: legacy
    files as written, feed rows with their event type, change time and (for
    removes) change id added."""
    legacy = read_staging(staged_files, table=None).select("table_name", "attrs")
    extra = F.create_map(
        F.lit("EventType"), F.col("event_type"),
        F.lit("created_at"), F.col("created_epoch").cast("string"),
        F.lit("EventId"), F.when(F.col("event_name") == "REMOVE", F.col("change_id")))
    feed = feed_rows.select("table_name", F.map_concat("attrs", extra).alias("attrs"))
    return legacy.unionByName(feed)


def history_join(text_rows: DataFrame) -> DataFrame:
    """Every workout change row paired with every user change row of the same
    user id. One ``user_id`` column; other user columns get a ``user_`` prefix.

    Both sides come from the same change rows, which are written once as a
    reliable checkpoint so the staging area and the feed are read once.
    """
    checkpoint_root(text_rows.sparkSession)
    text_rows = text_rows.checkpoint(eager=True)
    a = F.col("attrs")
    workouts = text_rows.filter(F.col("table_name") == "workout_log").select(
        *[a[c].alias(c) for c in WORKOUT_TEXT_COLUMNS])
    users = text_rows.filter(F.col("table_name") == "users").select(
        a["user_id"].alias("user_id"),
        *[a[c].alias(f"user_{c}") for c in USER_TEXT_COLUMNS if c != "user_id"])
    return workouts.filter(F.col("user_id").isNotNull()).join(users, "user_id", "inner")
