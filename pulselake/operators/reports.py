"""Reports over live workouts, some of them only for users with a live profile.

Every report is a grouped aggregation, combined map-side before the shuffle,
so a user or activity holding a large share of the rows never has to fit one
task. Profiles (one row per user id) are joined to the aggregated rows, not to
the workouts, and windows run only over aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.text import utc_micros
from pulselake.operators.running import Total, running_totals


def with_profile(per_user: DataFrame, profiles: DataFrame) -> DataFrame:
    """The rows of users who have a profile, with its ``username``."""
    names = profiles.select("user_id", F.col("user_username").alias("username"))
    return per_user.join(names, "user_id")


def calories_per_user(workouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Total calories per user; null when every value is null."""
    totals = workouts.groupBy("user_id").agg(F.sum("calories").cast("long").alias("total_calories"))
    return with_profile(totals, profiles).select("user_id", "username", "total_calories")


def activity_preferences(workouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Workouts per user and activity, their share of the user's workouts
    with an activity, and a dense rank (1 = most chosen)."""
    counts = (workouts.filter(F.col("activity").isNotNull())
              .groupBy("user_id", "activity").agg(F.count(F.lit(1)).alias("workouts")))
    counts = with_profile(counts, profiles).drop("username")
    per_user = Window.partitionBy("user_id")
    ranked = Window.partitionBy("user_id").orderBy(F.col("workouts").desc())
    return (counts
            .withColumn("share", F.col("workouts") / F.sum("workouts").over(per_user))
            .withColumn("preference_rank", F.dense_rank().over(ranked).cast("int")))


def max_durations(workouts: DataFrame, profiles: DataFrame,
                  keys: Sequence[str] = ("user_id", "activity")) -> DataFrame:
    """Longest duration and number of workouts per group."""
    per_user = (workouts.groupBy(*dict.fromkeys(["user_id", *keys]))
                .agg(F.max("duration").alias("max_duration"), F.count(F.lit(1)).alias("workouts")))
    return (with_profile(per_user, profiles).groupBy(*keys)
            .agg(F.max("max_duration").alias("max_duration"), F.sum("workouts").alias("workouts")))


def heart_rate_trend(workouts: DataFrame, profiles: DataFrame, period: str = "day") -> DataFrame:
    """Mean heart rate per user and period, and the change from the user's
    latest earlier period with readings. A period is a day, week, month,
    quarter or year, whatever the session's time zone."""
    day = F.to_date("timestamp")
    start = (day if period == "day" else F.trunc(day, period)).cast("timestamp_ntz")
    per = (workouts.filter(F.col("heart_rate").isNotNull())
           .groupBy("user_id", start.alias("period"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.avg("heart_rate").alias("avg_heart_rate")))
    per = with_profile(per, profiles).drop("username")
    w = Window.partitionBy("user_id").orderBy("period")
    return per.withColumn("delta", F.col("avg_heart_rate") - F.lag("avg_heart_rate").over(w))


def favourite_activities(preferences: DataFrame) -> DataFrame:
    """Per user, the least activity (by code point) among those ranked first."""
    return (preferences.filter(F.col("preference_rank") == 1)
            .groupBy("user_id").agg(F.min("activity").alias("favourite_activity")))


def user_activity_summary(workouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """One profile line per user combining the four reports.

    One pass: rows are first reduced per (user, activity), then per user.
    The favourite is the activity with the most workouts, the least name on
    ties; rows without an activity count everywhere except there.
    """
    per_activity = (workouts.groupBy("user_id", "activity")
                    .agg(F.count(F.lit(1)).alias("workouts"),
                         F.sum("calories").alias("calories"),
                         F.sum("duration").alias("minutes"),
                         F.max("duration").alias("max_duration"),
                         F.sum("heart_rate").alias("hr_sum"),
                         F.count("heart_rate").alias("hr_count")))
    rank = F.when(F.col("activity").isNotNull(),
                  F.struct((-F.col("workouts")).alias("w"), F.col("activity").alias("a")))
    per_user = (per_activity.groupBy("user_id")
                .agg(F.sum("workouts").cast("long").alias("workouts"),
                     F.sum("calories").cast("long").alias("total_calories"),
                     F.sum("minutes").cast("long").alias("total_minutes"),
                     F.min_by("activity", rank).alias("favourite_activity"),
                     F.max("max_duration").alias("max_duration"),
                     (F.sum("hr_sum") / F.sum("hr_count")).alias("avg_heart_rate")))
    return with_profile(per_user, profiles).select("user_id", "username", *per_user.columns[1:])


def top_users_by_calories(per_user: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most calories; ties by user id. Spark keeps a
    running top-k per partition, so only k rows per task are exchanged."""
    order = [F.col("total_calories").desc(), F.col("user_id").asc()]
    top = per_user.filter(F.col("total_calories").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user_id", "username", "total_calories")


def daily_platform_usage(workouts: DataFrame,
                         threshold: int = config.HIGH_HEART_RATE) -> DataFrame:
    """Per calendar day: workouts, distinct users, calories, minutes, readings."""
    return (workouts.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("workouts"),
                 F.count_distinct("user_id").alias("active_users"),
                 F.sum("calories").cast("long").alias("total_calories"),
                 F.sum("duration").cast("long").alias("total_minutes"),
                 F.count("heart_rate").alias("readings"),
                 F.count(F.when(F.col("heart_rate") >= threshold, 1)).alias("high_readings")))


def high_heart_rate_share_by_activity(workouts: DataFrame,
                                      threshold: int = config.HIGH_HEART_RATE) -> DataFrame:
    return (workouts.filter(F.col("heart_rate").isNotNull())
            .groupBy("activity")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("heart_rate") >= threshold, 1)).alias("high"),
                 F.avg("heart_rate").alias("avg_heart_rate"))
            .select("activity", "readings", "high",
                    (F.col("high") / F.col("readings")).alias("high_share"), "avg_heart_rate"))


def approx_active_users_per_day(workouts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day, exact workout count."""
    return (workouts.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd=relative_error).cast("double")
                 .alias("active_users_estimate"),
                 F.count(F.lit(1)).alias("workouts")))


def heart_rate_quantiles_by_activity(workouts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per activity, with a
    rank error of at most 1/accuracy of the group's readings."""
    q = F.percentile_approx("heart_rate", [0.5, 0.9, 0.99], accuracy)
    return (workouts.filter(F.col("heart_rate").isNotNull())
            .groupBy("activity")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("activity", "readings",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def weekly_activity_mix(workouts: DataFrame) -> DataFrame:
    """Share of each activity among the week's workouts (weeks start Monday)."""
    week = F.to_date(F.date_trunc("week", F.col("timestamp")))
    counts = workouts.groupBy(week.alias("week"), "activity").agg(F.count(F.lit(1)).alias("workouts"))
    return counts.withColumn(
        "share", F.col("workouts") / F.sum("workouts").over(Window.partitionBy("week")))


def workout_streaks(workouts: DataFrame) -> DataFrame:
    """Per user: days with a workout, and the longest run of consecutive
    calendar days with one (the latest such run on ties).

    Rows are first reduced to distinct (user, day) pairs, so the per-user
    window sees at most one row per calendar day however many workouts a
    shared account logs. A run is the set of days whose difference from
    their rank within the user is constant.
    """
    days = (workouts.filter(F.col("timestamp").isNotNull())
            .select("user_id", F.to_date("timestamp").alias("day"))
            .distinct())
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    runs = (days.withColumn("run", F.date_sub("day", rank))
            .groupBy("user_id", "run")
            .agg(F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
                 F.count(F.lit(1)).alias("streak_days")))
    best = F.max_by(F.struct("streak_days", "streak_start", "streak_end"),
                    F.struct("streak_days", "streak_start"))
    return (runs.groupBy("user_id")
            .agg(F.sum("streak_days").alias("active_days"), best.alias("b"))
            .select("user_id", F.col("active_days").cast("long").alias("active_days"),
                    F.col("b.streak_days").cast("long").alias("longest_streak"),
                    F.col("b.streak_start").alias("streak_start"),
                    F.col("b.streak_end").alias("streak_end")))


#: Time that a task looks at together when it adds up the readings of one account.
READING_DAYS = 7


def unusual_heart_rates(workouts: DataFrame, min_readings: int = 10, factor: float = 3.0) -> DataFrame:
    """Workouts whose heart rate is far above the user's earlier ones in the same activity.

    Far is more than ``factor`` standard deviations above the mean. Counts, sums
    and sums of squares of earlier readings are whole numbers, so no precision is
    lost, and are carried from one part of time to the next: an account may have
    any number of readings. Workouts at the very same time don't count as earlier.
    """
    readings = workouts.where("heart_rate IS NOT NULL AND timestamp IS NOT NULL").select(
        "user_id", "timestamp", "activity", "heart_rate", utc_micros("timestamp").alias("at")).checkpoint()
    rate = F.col("heart_rate").cast("decimal(10,0)")
    found = running_totals(
        readings, ["user_id", "activity"], "at", F.floor(F.col("at") / (READING_DAYS * 86_400_000_000)),
        {"earlier_readings": Total(F.lit(1)), "sum": Total(rate), "squares": Total(rate * rate)}, before=True)
    n, total = F.col("earlier_readings"), F.col("sum").cast("decimal(38,0)")
    spread = F.sqrt((n.cast("decimal(19,0)") * F.col("squares") - total * total).cast("double")) / n
    return (found.where(n >= max(min_readings, 1))
            .withColumns({"usual": total.cast("double") / n, "spread": spread})
            .where(F.col("heart_rate") > F.col("usual") + factor * F.col("spread"))
            .select("user_id", "timestamp", "activity", "heart_rate", n.cast("long").alias("earlier_readings"),
                    "usual", "spread"))


def retention_cohorts(workouts: DataFrame) -> DataFrame:
    """How many users of each starting week still work out in the weeks after.

    Rows are first reduced to one per user and week, so windows stay small.
    """
    week = F.trunc(F.col("timestamp").cast("date"), "week")
    weeks = workouts.where("timestamp IS NOT NULL").select("user_id", week.alias("week")).distinct()
    start = F.min("week").over(Window.partitionBy("user_id"))
    active = (weeks.withColumn("cohort", start)
              .groupBy("cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return (active.withColumn("cohort_size", size)
            .select("cohort", "week_number", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def shared_account_share(workouts: DataFrame, posts: DataFrame) -> DataFrame:
    """Each account's share of all workouts and of all posts, to spot shared accounts.

    Posts without a user id belong to no account but count among all posts.
    """
    count = lambda name: F.count(F.when(F.col("source") == name, 1))
    rows = workouts.select("user_id", F.lit("workout").alias("source")).unionByName(
        posts.select(F.nullif("user_id", F.lit("")).alias("user_id"), F.lit("post").alias("source")))
    accounts = (rows.groupBy("user_id").agg(count("workout").alias("workouts"), count("post").alias("posts"))
                .checkpoint())
    every = accounts.agg(F.sum("workouts").alias("workouts"), F.sum("posts").alias("posts")).first()
    share = lambda name: (F.col(name) / F.lit(every[name] or None).cast("double"))
    return accounts.where("user_id IS NOT NULL").select(
        "user_id", "workouts", share("workouts").alias("workout_share"), "posts", share("posts").alias("post_share"))
