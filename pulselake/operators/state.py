"""Replay of change rows into live tables and histories.

Replay keeps, per item key, the last change row in change order and drops the
key when that row is a REMOVE. Rows are ranked within their key, and each task
passes on only the last row it has of a key, so a key with very many changes
never has to fit one task. Only columns that a later step reads are shuffled;
replaying a change twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.text import iso_local_time, strict_int
from pulselake.operators.changes import kept_record_key


#: Attributes that live tables and profile histories are made of.
TYPED_ATTRIBUTES = ("user_id", "timestamp", "username", "activity", "duration", "calories",
                    "heart_rate", "verified", "joined_at", "home_gym")


def typed_attributes(rows: DataFrame) -> DataFrame:
    """Change rows with ``attrs`` as a struct of :data:`TYPED_ATTRIBUTES`.

    Live tables and histories are made from these rows as from a map. Of a
    struct, Spark shuffles only the fields that are read after the replay.
    """
    return rows.withColumn("attrs", F.struct(*[F.col("attrs")[name].alias(name) for name in TYPED_ATTRIBUTES]))


def key_array(keys: Mapping[str, Sequence[str]]) -> Column:
    """Per row, the array of its table's key attribute values."""
    expr = None
    for table, names in keys.items():
        arr = F.array(*[F.col("attrs").getItem(n) for n in names])
        cond = F.col("table_name") == F.lit(table)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def keyed(rows: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows of the keyed tables whose key values are all present, with ``key``."""
    rows = rows.filter(F.col("table_name").isin(*keys.keys()))
    rows = rows.withColumn("key", key_array(keys))
    return rows.filter(~F.exists("key", lambda v: v.isNull()))


#: Feed order: sequence number as a number, then REMOVE before INSERT.
CHANGE_ORDER = ("seq_num", "event_rank", "change_id")


def change_order() -> Column:
    """:data:`CHANGE_ORDER` as one value."""
    return F.struct(*CHANGE_ORDER)


def replay_live(rows: DataFrame, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """The last row per (table_name, key) by the columns ``order``, kept when it is an INSERT."""
    latest_first = Window.partitionBy("table_name", "key").orderBy(*[F.desc(name) for name in order])
    return (rows.withColumn("_nth", F.row_number().over(latest_first))
            .where("_nth = 1 AND event_type = 'INSERT'").select("table_name", "key", *payload))


def replay_twice(rows: DataFrame, keys: Sequence[str], order: Column, payload: Sequence[str],
                 early: Column) -> DataFrame:
    """Each key's live row over all rows (``now``) and over the ``early`` ones (``before``).

    Both come from one aggregation. A struct is null where the key was not live;
    keys that were live in neither state are left out.
    """
    row = F.struct("event_type", *payload)
    last = rows.groupBy(*keys).agg(F.max_by(row, order).alias("now"),
                                   F.max_by(row, F.when(early, order)).alias("before"))
    live = [F.when(F.col(f"{name}.event_type") == "INSERT", F.col(name)).alias(name)
            for name in ("now", "before")]
    return last.select(*keys, *live).where("now IS NOT NULL OR before IS NOT NULL")


def current_state(rows: DataFrame,
                  keys: Mapping[str, Sequence[str]] = config.DEFAULT_KEYS) -> DataFrame:
    """Each live key's latest change row."""
    live = replay_live(keyed(rows, keys), CHANGE_ORDER,
                       ["change_id", "sequence_number", "attrs"])
    return live.select(
        "table_name",
        F.get("key", 0).alias("user_id"),
        F.get("key", 1).alias("item_timestamp"),
        "change_id", "sequence_number", "attrs")


def _bool_text(c: Column) -> Column:
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def workout_values() -> list[Column]:
    """Typed values of a workout from its attributes, without its key."""
    a = F.col("attrs")
    return [a["username"].alias("username"), a["activity"].alias("activity"),
            strict_int(a["duration"]).alias("duration"),
            strict_int(a["calories"]).alias("calories"),
            strict_int(a["heart_rate"]).alias("heart_rate"),
            _bool_text(a["verified"]).alias("verified")]


def current_workouts(state: DataFrame) -> DataFrame:
    """Typed live workouts from the replayed state."""
    return (state.filter(F.col("table_name") == "workout_log")
            .select("user_id", iso_local_time("item_timestamp").alias("timestamp"),
                    *workout_values(), "change_id"))


def current_users(state: DataFrame) -> DataFrame:
    """Typed live user profiles from the replayed state."""
    a = F.col("attrs")
    return (state.filter(F.col("table_name") == "users")
            .select("user_id",
                    a["username"].alias("username"),
                    iso_local_time(a["joined_at"]).alias("joined_at"),
                    a["home_gym"].alias("home_gym"),
                    "change_id"))


def orphan_workouts(state: DataFrame) -> DataFrame:
    """Owners of live workouts without a live profile.

    One aggregation per user id over the replayed state of both tables, so
    the replay is not repeated for a join of workouts to profiles.
    """
    is_workout = F.col("table_name") == "workout_log"
    ts = F.when(is_workout, iso_local_time("item_timestamp"))
    per_user = (state.groupBy("user_id")
                .agg(F.count(F.when(is_workout, 1)).alias("workouts"),
                     F.count(F.when(F.col("table_name") == "users", 1)).alias("profiles"),
                     F.min(ts).alias("first_timestamp"),
                     F.max(ts).alias("last_timestamp")))
    return (per_user.filter((F.col("workouts") > 0) & (F.col("profiles") == 0))
            .select("user_id", "workouts", "first_timestamp", "last_timestamp"))


def user_profile_history(rows: DataFrame) -> DataFrame:
    """Every version of each profile with the interval it was valid.

    Rows are ordered per user as replay orders them. An INSERT row starts a
    version, valid until the time of the user's next row (which always belongs
    to another record, since a record's INSERT row is its last).
    """
    users = keyed(rows, {"users": ("user_id",)}).withColumn("user_id", F.get("key", 0))
    w = Window.partitionBy("user_id").orderBy("seq_num", "event_rank", "change_id")
    users = (users
             .withColumn("version", F.sum(F.when(F.col("event_type") == "INSERT", 1).otherwise(0))
                         .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("next_created_at", F.lead("created_at").over(w))
             .withColumn("is_last", F.lead(F.lit(1)).over(w).isNull()))
    return (users.filter(F.col("event_type") == "INSERT")
            .select("user_id",
                    F.col("version").cast("int").alias("version"),
                    F.col("attrs")["username"].alias("username"),
                    F.col("attrs")["home_gym"].alias("home_gym"),
                    F.col("created_at").alias("valid_from"),
                    F.col("next_created_at").alias("valid_to"),
                    F.col("is_last").alias("is_current")))


def workout_change_summary(rows: DataFrame) -> DataFrame:
    """Per workout key found in any image: counts of inserts, edits and
    removes, whether it is live, and its first and last change time.

    Rows are first reduced per (key, record), keeping the record's last row
    in replay order, then per key; the key is live when its last row is an
    INSERT, exactly as replay decides.
    """
    w = keyed(rows, {"workout_log": ("user_id", "timestamp")})
    per_record = (w.groupBy(F.get("key", 0).alias("user_id"), F.get("key", 1).alias("item_timestamp"),
                            kept_record_key())
                  .agg(F.first("event_name").alias("event_name"),
                       F.min("created_at").alias("created_at"),
                       F.max_by("event_type", change_order()).alias("last_type"),
                       F.max(change_order()).alias("order")))
    return (per_record.groupBy("user_id", "item_timestamp")
            .agg(F.count(F.when(F.col("event_name") == "INSERT", 1)).alias("inserts"),
                 F.count(F.when(F.col("event_name") == "MODIFY", 1)).alias("edits"),
                 F.count(F.when(F.col("event_name") == "REMOVE", 1)).alias("removes"),
                 (F.max_by("last_type", "order") == "INSERT").alias("live"),
                 F.min("created_at").alias("first_change"),
                 F.max("created_at").alias("last_change")))
