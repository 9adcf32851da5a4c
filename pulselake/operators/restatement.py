"""What later changes did to results that were already reported.

Both comparisons replay the feed once for both states: the earlier state is that
of the changes delivered by then. A record delivered more than once counts from
its first delivery on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.text import iso_local_time, strict_int
from pulselake.operators.state import change_order, keyed, replay_twice, workout_values
from pulselake.operators.warehouse_rows import WORKOUT_VALUES

DAY_MICROS = 86_400_000_000

WORKOUT_COLUMNS = ("username", "activity", "duration", "calories", "heart_rate", "verified")


def _differing(names: list[str] | tuple[str, ...], one: str, other: str) -> Column:
    """Names of the columns in which two structs differ, ascending; nulls are equal."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{one}.{name}").eqNullSafe(F.col(f"{other}.{name}")), name) for name in sorted(names)]))


def restated_daily_totals(rows: DataFrame, delay: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Workouts and calories per day, as first reported and as known now.

    A day is first reported from what was delivered before its end in UTC plus
    ``delay``. A workout's day is part of its key, so each key has one deadline.
    """
    at = iso_local_time(F.get("key", 1))
    own = keyed(rows, {"workout_log": config.DEFAULT_KEYS["workout_log"]}).withColumn("day", at.cast("date"))
    deadline = (F.unix_date("day").cast("long") + 1) * DAY_MICROS + delay // dt.timedelta(microseconds=1)
    typed = own.where("day IS NOT NULL").select(
        "key", "day", "event_type", "seq_num", "event_rank", "change_id", *workout_values(),
        (F.unix_micros("delivered_at") < deadline).alias("early"))
    states = replay_twice(typed, ["key", "day"], change_order(), WORKOUT_COLUMNS, F.col("early"))
    first, final = F.col("before").isNotNull(), F.col("now").isNotNull()

    def calories(state):
        return F.coalesce(F.sum(f"{state}.calories"), F.lit(0))

    return states.groupBy("day").agg(
        F.count_if(first).alias("first_workouts"), F.count_if(final).alias("final_workouts"),
        calories("before").alias("first_calories"), calories("now").alias("final_calories"),
        F.count_if(final & ~first).alias("added"), F.count_if(first & ~final).alias("removed"),
        F.count_if(first & final & (F.size(_differing(WORKOUT_COLUMNS, "now", "before")) > 0)).alias("edited"))


def warehouse_changes(change_rows: DataFrame) -> DataFrame:
    """Rows of the warehouse that were added, removed or changed since an earlier refresh.

    ``change_rows`` are those of staging and feed, with ``early`` true for what the
    earlier refresh knew. Live workouts of both states meet live profiles of both
    states in one join. Values are the new ones, or the earlier ones of removed rows.
    """
    a = F.col("attrs")
    typed = keyed(change_rows, config.DEFAULT_KEYS).select(
        "table_name", "key", "event_type", "order", "early", "ai_summary", a["username"].alias("username"),
        a["activity"].alias("activity"), a["home_gym"].alias("home_gym"),
        iso_local_time(a["joined_at"]).alias("joined_at"),
        *[strict_int(a[name]).alias(name) for name in ("duration", "calories", "heart_rate")])
    states = replay_twice(typed, ["table_name", "key"], F.col("order"),
                          [*WORKOUT_VALUES, "joined_at", "home_gym"], F.col("early")).checkpoint()
    workouts = states.where("table_name = 'workout_log'").select(
        F.get("key", 0).alias("user_id"), iso_local_time(F.get("key", 1)).alias("timestamp"), "now", "before")
    profiles = states.where("table_name = 'users'").select(
        F.get("key", 0).alias("user_id"), F.col("now").alias("profile_now"), F.col("before").alias("profile_before"))

    def joined(state):
        own, profile = F.col(state), F.col(f"profile_{state}")
        return F.when(own.isNotNull() & profile.isNotNull(), F.struct(
            *[own[name].alias(name) for name in WORKOUT_VALUES], profile["username"].alias("user_username"),
            profile["joined_at"].alias("joined_at"), profile["home_gym"].alias("home_gym"))).alias(state)

    both = workouts.join(profiles, "user_id").select("user_id", "timestamp", joined("now"), joined("before"))
    names = both.schema["now"].dataType.names
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(F.size(_differing(names, "now", "before")) > 0, "changed"))
    columns = F.when(change == "changed", _differing(names, "now", "before")).otherwise(F.array())
    return (both.where("now IS NOT NULL OR before IS NOT NULL")
            .select("user_id", "timestamp", change.alias("change"), columns.cast("array<string>").alias("changed_columns"),
                    F.coalesce("now", "before").alias("row"))
            .where("change IS NOT NULL").select("user_id", "timestamp", "change", "changed_columns", "row.*"))
