"""Reports and audits over the history of workouts and profiles in the change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import audit, profiles, reports, restatement, state
from pulselake.operators.ingest import distinct_posts
from pulselake.plans import inputs
from pulselake.session import checkpoint_root


def _workouts_with_gym(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live workouts with the home gym valid then. Workouts and profiles come from
    one reading of the feed, kept as a checkpoint."""
    checkpoint_root(spark)
    rows = state.typed_attributes(inputs.change_rows(spark, base_dir)).checkpoint()
    workouts = state.current_workouts(state.current_state(rows.where("table_name = 'workout_log'")))
    return profiles.with_valid_profile(workouts, state.user_profile_history(rows))


def gym_usage_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Use of each home gym per month, by the profile valid at each workout."""
    return profiles.gym_usage_monthly(_workouts_with_gym(spark, base_dir))


def gym_peak_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The busiest moment of each home gym per day, by the profile valid at each workout."""
    return profiles.gym_peak_load(_workouts_with_gym(spark, base_dir))


def restated_daily_totals_job(spark: SparkSession, base_dir: str,
                              delay: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    return restatement.restated_daily_totals(inputs.change_rows(spark, base_dir), delay)


def unusual_heart_rates_job(spark: SparkSession, base_dir: str, min_readings: int = 10,
                            factor: float = 3.0) -> DataFrame:
    checkpoint_root(spark)
    return reports.unusual_heart_rates(inputs.workouts(spark, base_dir), min_readings, factor)


def retention_cohorts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.retention_cohorts(inputs.workouts(spark, base_dir))


def shared_account_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return reports.shared_account_share(inputs.workouts(spark, base_dir),
                                        distinct_posts(inputs.posts(spark, base_dir)))


def lost_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.lost_changes(inputs.change_rows(spark, base_dir))
