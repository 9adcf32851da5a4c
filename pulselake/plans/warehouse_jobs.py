"""Jobs that stage, load, swap and catalog the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake import config
from pulselake.functions.text import epoch_text_to_time, iso_local_time, null_tokens, strict_int
from pulselake.operators import unions
from pulselake.operators.column_types import entries_of, infer_types, typed_select
from pulselake.operators.erasure import erase_removed_users, removed_users
from pulselake.operators.restatement import warehouse_changes
from pulselake.operators.warehouse_rows import (backfilled_workouts, feed_change_rows, history_join,
                                                legacy_change_rows, staged_text_rows)
from pulselake.plans import inputs
from pulselake.session import workspace
from pulselake.sources import warehouse as wh
from pulselake.sources.staging import read_staged, read_staging, write_staging
from pulselake.sources.tables import table_path


# Reference SQL (DuckDB, raw tables as views under their names): the legacy
# all-text snapshot typed ('nan', 'None' and '' as null), each distinct row once.
CLEAN_SNAPSHOT_SQL = r"""
WITH nulled AS (
    SELECT CASE WHEN user_id IN ('nan', 'None', '') THEN NULL ELSE user_id END AS user_id,
           CASE WHEN timestamp IN ('nan', 'None', '') THEN NULL ELSE timestamp END AS ts,
           CASE WHEN username IN ('nan', 'None', '') THEN NULL ELSE username END AS username,
           CASE WHEN activity IN ('nan', 'None', '') THEN NULL ELSE activity END AS activity,
           CASE WHEN duration IN ('nan', 'None', '') THEN NULL ELSE duration END AS duration,
           CASE WHEN calories IN ('nan', 'None', '') THEN NULL ELSE calories END AS calories,
           CASE WHEN heart_rate IN ('nan', 'None', '') THEN NULL ELSE heart_rate END AS heart_rate,
           CASE WHEN ai_summary IN ('nan', 'None', '') THEN NULL ELSE ai_summary END AS ai_summary,
           CASE WHEN EventType IN ('nan', 'None', '') THEN NULL ELSE EventType END AS event_type,
           CASE WHEN created_at IN ('nan', 'None', '') THEN NULL ELSE created_at END AS created_at,
           CASE WHEN EventId IN ('nan', 'None', '') THEN NULL ELSE EventId END AS event_id
    FROM warehouse_rows)
SELECT DISTINCT user_id,
       CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN TRY_CAST(ts AS TIMESTAMP) END AS timestamp,
       username, activity,
       CASE WHEN regexp_full_match(duration, '-?[0-9]+') THEN TRY_CAST(duration AS INTEGER) END
           AS duration,
       CASE WHEN regexp_full_match(calories, '-?[0-9]+') THEN TRY_CAST(calories AS INTEGER) END
           AS calories,
       CASE WHEN regexp_full_match(heart_rate, '-?[0-9]+') THEN TRY_CAST(heart_rate AS INTEGER) END
           AS heart_rate,
       ai_summary, event_type,
       CASE WHEN regexp_full_match(created_at, '-?[0-9]+(\.[0-9]+)?')
            THEN make_timestamp(CAST(TRY_CAST(created_at AS DECIMAL(20, 6)) * 1000000 AS BIGINT)) END
           AS created_at,
       event_id
FROM nulled
"""


def read_staging_job(spark: SparkSession, base_dir: str, table: str = "workout_log") -> DataFrame:
    rows = read_staging(inputs.staged_files(spark, base_dir), table=table)
    return rows.select("path", "row_number", "event_folder", "attrs")


def write_staging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stages the feed's change rows, then stages the same load again (as a
    retry would), and reads the staging area back."""
    root = workspace(spark, "staging")
    rows = inputs.change_rows(spark, base_dir).checkpoint()
    write_staging(rows, root, load_id="feed")
    write_staging(rows, root, load_id="feed")
    return read_staged(spark, root).select(
        "table_name", "event_folder", "change_id", "event_type", "created_at", "attrs")


def read_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{base_dir.rstrip('/')}/{inputs.WAREHOUSE_ROWS_TABLE}.parquet"
    return wh.read_warehouse(spark, path).select(*wh.LEGACY_COLUMNS)


def write_warehouse_job(spark: SparkSession, base_dir: str,
                        partition_by: list[str] | None = None) -> DataFrame:
    path = f"{workspace(spark, 'warehouse')}/data"
    wh.write_warehouse(inputs.warehouse(spark, base_dir), path, partition_by)
    return wh.read_written(spark, path, wh.CURRENT_SCHEMA)


def compact_warehouse_job(spark: SparkSession, base_dir: str,
                          target_bytes: int = wh.FILE_BYTES) -> DataFrame:
    path = f"{workspace(spark, 'compact')}/data"
    size = wh.folder_bytes(spark, table_path(base_dir, inputs.WAREHOUSE_ROWS_TABLE))
    wh.compact_warehouse(inputs.legacy_snapshot(spark, base_dir), path, -(-size // target_bytes) or 1)
    return spark.read.parquet(path).select(*wh.LEGACY_COLUMNS)


def typed_snapshot(snapshot: DataFrame,
                   tokens=config.LEGACY_NULL_TOKENS) -> DataFrame:
    """Typed rows of the legacy all-text snapshot, repeated ones included."""
    c = {name: null_tokens(F.col(name), tokens) for name in wh.LEGACY_COLUMNS}
    return snapshot.select(
        c["user_id"].alias("user_id"),
        iso_local_time(c["timestamp"]).alias("timestamp"),
        c["username"].alias("username"), c["activity"].alias("activity"),
        strict_int(c["duration"]).alias("duration"),
        strict_int(c["calories"]).alias("calories"),
        strict_int(c["heart_rate"]).alias("heart_rate"),
        c["ai_summary"].alias("ai_summary"),
        c["EventType"].alias("event_type"),
        epoch_text_to_time(c["created_at"]).alias("created_at"),
        c["EventId"].alias("event_id"))


def clean_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct typed row of the legacy snapshot once."""
    return typed_snapshot(inputs.legacy_snapshot(spark, base_dir)).distinct()


def staged_workout_columns(spark: SparkSession, base_dir: str,
                           names: tuple[str, ...] = config.STAGED_WORKOUT_COLUMNS) -> DataFrame:
    """Workout rows of the staging area with each attribute as a text column.
    The column set is fixed, so the plan never depends on the data."""
    rows = read_staging(inputs.staged_files(spark, base_dir), table="workout_log")
    return rows.select(*[F.col("attrs")[n].alias(n) for n in names])


def union_by_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unions.union_by_name(inputs.legacy_snapshot(spark, base_dir),
                                staged_workout_columns(spark, base_dir))


def union_distinct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unions.union_distinct(inputs.legacy_snapshot(spark, base_dir),
                                 staged_workout_columns(spark, base_dir))


def union_with_empty_job(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshot = inputs.legacy_snapshot(spark, base_dir)
    empty = spark.createDataFrame([], snapshot.schema)
    return unions.union_with_empty(snapshot, empty, staged_workout_columns(spark, base_dir))


def refresh_warehouse_current(spark: SparkSession, base_dir: str, root: str,
                              name: str = config.WAREHOUSE_TABLE) -> DataFrame:
    """Rebuild live workouts joined to live profiles into a new snapshot
    under ``root`` and point the catalog name at it."""
    wh.replace_warehouse(inputs.warehouse(spark, base_dir), root, name)
    return spark.table(name)


def refresh_warehouse_current_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_warehouse_current(spark, base_dir, workspace(spark, "warehouse"))


def register_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    name = config.WAREHOUSE_TABLE
    refresh_warehouse_current(spark, base_dir, workspace(spark, "warehouse"), name)
    return spark.sql(f"SELECT * FROM {name}")


def replace_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse name first reads the legacy snapshot where it lies; the
    refresh writes the new snapshot elsewhere and only then moves the name,
    so the legacy files are never read and written in the same step."""
    root = workspace(spark, "warehouse")
    name = config.WAREHOUSE_TABLE
    wh.register_table(spark, table_path(base_dir, inputs.WAREHOUSE_ROWS_TABLE), name)
    wh.replace_warehouse(inputs.warehouse(spark, base_dir), root, name)
    return spark.table(name)


def refresh_warehouse_history(spark: SparkSession, base_dir: str, root: str,
                              previous: DataFrame | None = None,
                              name: str = config.HISTORY_TABLE) -> DataFrame:
    """History-mode load: every staged workout change row joined to every
    staged user change row, united with the previous snapshot, each distinct
    row once, written as a new snapshot."""
    joined = history_join(staged_text_rows(inputs.staged_files(spark, base_dir),
                                           inputs.change_rows(spark, base_dir)))
    if previous is None:
        previous = inputs.legacy_snapshot(spark, base_dir)
    merged = unions.union_distinct(joined, previous)
    wh.replace_warehouse(merged, root, name)
    return spark.table(name)


def refresh_warehouse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh_warehouse_history(spark, base_dir, workspace(spark, "history"))


def erase_removed_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write posts, staging area and old snapshot anew without users who removed
    their profile, and report what was erased."""
    root, staged = workspace(spark, "erasure"), inputs.staged_files(spark, base_dir)
    changes = legacy_change_rows(staged).unionByName(feed_change_rows(inputs.change_rows(spark, base_dir)))
    return erase_removed_users(removed_users(changes), inputs.posts(spark, base_dir), staged,
                               inputs.legacy_snapshot(spark, base_dir), root)


def backfill_workouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every live workout since the first load, written as one table."""
    path = f"{workspace(spark, 'backfill')}/data"
    changes = legacy_change_rows(inputs.staged_files(spark, base_dir)).unionByName(
        feed_change_rows(inputs.change_rows(spark, base_dir)))
    wh.write_warehouse(backfilled_workouts(typed_snapshot(inputs.legacy_snapshot(spark, base_dir)), changes), path)
    return spark.read.parquet(path)


def warehouse_changes_job(spark: SparkSession, base_dir: str,
                          since: dt.datetime = dt.datetime(2024, 5, 1, tzinfo=dt.UTC)) -> DataFrame:
    """What changed in the warehouse against a refresh at ``since``, written for downstream copies."""
    path = f"{workspace(spark, 'warehouse-changes')}/data"
    cut = int(since.timestamp()) * 1_000_000
    staged, written = inputs.staged_files(spark, base_dir), F.unix_micros("written_at")
    changes = feed_change_rows(inputs.change_rows(spark, base_dir), (F.unix_micros("delivered_at") < cut).alias("early"))
    for files, early in ((staged.where(written < cut), True), (staged.where(written >= cut), False)):
        changes = changes.unionByName(legacy_change_rows(files).withColumn("early", F.lit(early)))
    wh.write_warehouse(warehouse_changes(changes), path)
    return spark.read.parquet(path)


def infer_schema_job(spark: SparkSession, base_dir: str, name: str = config.TYPED_SNAPSHOT_TABLE) -> DataFrame:
    """Types of the old snapshot's and the staged files' columns. The snapshot is
    cataloged under ``name`` with them; only its column names and types come to the driver."""
    workspace(spark, "types")
    snapshot = inputs.legacy_snapshot(spark, base_dir)
    staged = read_staging(inputs.staged_files(spark, base_dir), table=None).where(
        F.col("table_name").isin(*config.DEFAULT_KEYS))
    rows = entries_of("warehouse", snapshot).unionByName(
        staged.select("table_name", F.map_entries("attrs").alias("entries")))
    declared = spark.createDataFrame([("warehouse", column) for column in snapshot.columns],
                                     "table_name string, column_name string")
    found = infer_types(rows, declared).checkpoint()
    types = {r.column_name: r.type for r in found.where("table_name = 'warehouse'").collect()}
    path = table_path(base_dir, inputs.WAREHOUSE_ROWS_TABLE).replace("`", "``")
    select = typed_select({column: types[column] for column in snapshot.columns}, f"parquet.`{path}`")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select}")
    return found
