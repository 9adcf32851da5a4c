"""Report jobs over the warehouse and the live workouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import reports
from pulselake.plans import inputs
from pulselake.plans.feed_jobs import CURRENT_WORKOUTS_SQL

# Reference SQL (DuckDB, raw tables as views under their names): platform use
# per calendar day over the live workouts replayed from the feed.
DAILY_PLATFORM_USAGE_SQL = "WITH current_workouts AS (" + CURRENT_WORKOUTS_SQL + """)
SELECT CAST(timestamp AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS workouts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(sum(calories) AS BIGINT) AS total_calories,
       CAST(sum(duration) AS BIGINT) AS total_minutes,
       CAST(count(heart_rate) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE heart_rate >= 180) AS BIGINT) AS high_readings
FROM current_workouts
GROUP BY CAST(timestamp AS DATE)
"""

# Reference SQL: per activity, readings, high readings (180 or more), their
# share and the mean heart rate over live workouts with a reading.
HIGH_HEART_RATE_SHARE_SQL = "WITH current_workouts AS (" + CURRENT_WORKOUTS_SQL + """)
SELECT activity, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE heart_rate >= 180) AS BIGINT) AS high,
       count(*) FILTER (WHERE heart_rate >= 180) / count(*) AS high_share,
       avg(heart_rate) AS avg_heart_rate
FROM current_workouts
WHERE heart_rate IS NOT NULL
GROUP BY activity
"""

# Reference SQL: each activity's share of the live workouts of its week
# (weeks start on Monday).
WEEKLY_ACTIVITY_MIX_SQL = "WITH current_workouts AS (" + CURRENT_WORKOUTS_SQL + """),
counted AS (
    SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week, activity, count(*) AS workouts
    FROM current_workouts GROUP BY 1, 2)
SELECT week, activity, CAST(workouts AS BIGINT) AS workouts,
       workouts / sum(workouts) OVER (PARTITION BY week) AS share
FROM counted
"""

# Reference SQL: per user, active days and the longest run of consecutive
# days with a live workout (latest run on ties).
WORKOUT_STREAKS_SQL = "WITH current_workouts AS (" + CURRENT_WORKOUTS_SQL + """),
days AS (
    SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS day
    FROM current_workouts WHERE timestamp IS NOT NULL),
runs AS (
    SELECT user_id, min(day) AS streak_start, max(day) AS streak_end, count(*) AS streak_days
    FROM (SELECT user_id, day,
                 day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run
          FROM days)
    GROUP BY user_id, run)
SELECT user_id, CAST(sum(streak_days) OVER (PARTITION BY user_id) AS BIGINT) AS active_days,
       CAST(streak_days AS BIGINT) AS longest_streak, streak_start, streak_end
FROM runs
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY streak_days DESC, streak_start DESC) = 1
"""



def calories_per_user_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.calories_per_user(*inputs.workouts_and_profiles(spark, base_dir))


def activity_preferences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.activity_preferences(*inputs.workouts_and_profiles(spark, base_dir))


def max_durations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.max_durations(*inputs.workouts_and_profiles(spark, base_dir))


def heart_rate_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.heart_rate_trend(*inputs.workouts_and_profiles(spark, base_dir))


def user_activity_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.user_activity_summary(*inputs.workouts_and_profiles(spark, base_dir))


def top_users_by_calories_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return reports.top_users_by_calories(
        reports.calories_per_user(*inputs.workouts_and_profiles(spark, base_dir)), k)


def daily_platform_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_platform_usage(inputs.workouts(spark, base_dir))


def high_heart_rate_share_by_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.high_heart_rate_share_by_activity(inputs.workouts(spark, base_dir))


def approx_active_users_per_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_active_users_per_day(inputs.workouts(spark, base_dir))


def heart_rate_quantiles_by_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.heart_rate_quantiles_by_activity(inputs.workouts(spark, base_dir))


def weekly_activity_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekly_activity_mix(inputs.workouts(spark, base_dir))


def workout_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.workout_streaks(inputs.workouts(spark, base_dir))
