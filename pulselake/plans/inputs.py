"""The shared front half of the jobs: raw tables to change rows, live tables,
readings and the warehouse plan. Each function only builds a plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake import config
from pulselake.operators import changes, enrich, ingest, state
from pulselake.operators.warehouse_rows import current_warehouse, live_tables
from pulselake.sources.change_feed import load_batches
from pulselake.sources.staging import STAGED_FILES_TABLE
from pulselake.sources.submissions import read_submissions
from pulselake.sources.tables import read_table

REPLIES_TABLE = "model_replies"
WAREHOUSE_ROWS_TABLE = "warehouse_rows"


def prepared(spark: SparkSession, base_dir: str, only: str | None = None) -> DataFrame:
    return changes.prepared_records(load_batches(spark, base_dir, only))


def change_rows(spark: SparkSession, base_dir: str, only: str | None = None) -> DataFrame:
    return changes.change_rows(changes.valid_records(prepared(spark, base_dir, only)))


def live_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.current_state(change_rows(spark, base_dir))


def workouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.current_workouts(live_state(spark, base_dir))


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.current_users(live_state(spark, base_dir))


def staged_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STAGED_FILES_TABLE)


def warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live workouts joined to live profiles, as a plan (nothing written)."""
    return current_warehouse(staged_files(spark, base_dir), change_rows(spark, base_dir))


def workouts_and_profiles(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two sides of the warehouse, for reports that join them after aggregating."""
    return live_tables(staged_files(spark, base_dir), change_rows(spark, base_dir))


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.heart_rate_readings(prepared(spark, base_dir, only="INSERT"))


def classified(spark: SparkSession, base_dir: str,
               threshold: int = config.HIGH_HEART_RATE) -> DataFrame:
    return enrich.classify_heart_rate(readings(spark, base_dir), threshold)


def replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REPLIES_TABLE)


def parsed_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.parse_advice(replies(spark, base_dir))


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_submissions(spark, base_dir)


def checked_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct posts with the reasons each is refused."""
    return ingest.with_reasons(ingest.distinct_posts(posts(spark, base_dir)))


def legacy_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(
        f"{base_dir.rstrip('/')}/{WAREHOUSE_ROWS_TABLE}.parquet")
