"""Jobs over raw form posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.operators import identity, ingest, recovery
from pulselake.plans import inputs
from pulselake.session import checkpoint_root, workspace

# Reference SQL (DuckDB, raw tables as views under their names) stating what
# some of these jobs return; tests compare the jobs with it. Form numbers are
# an optional sign and ASCII digits after trimming ASCII white space.

# Every post as received.
READ_SUBMISSIONS_SQL = """
SELECT submission_id, user_id, username, activity_type, acticity_type, duration, calories,
       heart_rate, received_at
FROM workout_submissions
"""

# Receipt time of each distinct post, and as ISO text (fraction only when
# not zero).
STAMP_INGEST_TIME_SQL = """
WITH posts AS (SELECT DISTINCT ON (submission_id) * FROM workout_submissions)
SELECT submission_id, received_at AS timestamp,
       strftime(received_at, '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN microsecond(received_at) % 1000000 <> 0
                   THEN '.' || lpad(CAST(microsecond(received_at) % 1000000 AS VARCHAR), 6, '0')
                   ELSE '' END AS timestamp_text
FROM posts
"""

# Submission ids seen in more than one row, and whether all those rows match.
DUPLICATE_SUBMISSIONS_SQL = """
WITH copies AS (
    SELECT submission_id, count(*) AS copies FROM workout_submissions
    GROUP BY submission_id HAVING count(*) > 1),
variants AS (
    SELECT submission_id, count(*) AS variants
    FROM (SELECT DISTINCT * FROM workout_submissions) GROUP BY submission_id)
SELECT c.submission_id, CAST(c.copies AS BIGINT) AS copies, v.variants = 1 AS identical
FROM copies c JOIN variants v USING (submission_id)
"""

_TYPED_POSTS_SQL = """
posts AS (SELECT DISTINCT ON (submission_id) * FROM workout_submissions),
trimmed AS (
    SELECT *,
           trim(duration, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS duration_t,
           trim(calories, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS calories_t,
           trim(heart_rate, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS heart_rate_t
    FROM posts),
typed AS (
    SELECT submission_id, username, received_at, heart_rate AS heart_rate_text,
           coalesce(nullif(activity_type, ''), nullif(acticity_type, '')) AS activity,
           CASE WHEN regexp_full_match(duration_t, '[+-]?[0-9]+')
                THEN TRY_CAST(duration_t AS INTEGER) END AS duration,
           CASE WHEN regexp_full_match(calories_t, '[+-]?[0-9]+')
                THEN TRY_CAST(calories_t AS INTEGER) END AS calories,
           CASE WHEN regexp_full_match(heart_rate_t, '[+-]?[0-9]+')
                THEN TRY_CAST(heart_rate_t AS INTEGER) END AS heart_rate
    FROM trimmed),
checked AS (
    SELECT submission_id, received_at, list_filter([
        CASE WHEN username IS NULL OR username = '' THEN 'missing_username' END,
        CASE WHEN duration IS NULL THEN 'bad_duration' END,
        CASE WHEN calories IS NULL THEN 'bad_calories' END,
        CASE WHEN heart_rate_text IS NOT NULL AND heart_rate_text <> '' AND heart_rate IS NULL
             THEN 'bad_heart_rate' END,
        CASE WHEN activity IS NOT NULL AND activity NOT IN ('Running', 'Cycling', 'Swimming', 'Yoga')
             THEN 'bad_activity' END], lambda r: r IS NOT NULL) AS reasons
    FROM typed)
"""

# Duration, calories and heart rate of each distinct post as integers.
CAST_METRICS_SQL = "WITH " + _TYPED_POSTS_SQL + """
SELECT submission_id, duration, calories, heart_rate FROM typed
"""

# Every rule each distinct post breaks, in the fixed rule order.
VALIDATE_SUBMISSIONS_SQL = "WITH " + _TYPED_POSTS_SQL + """
SELECT submission_id, len(reasons) = 0 AS accepted, reasons FROM checked
"""

# A generated id for each distinct post left without one.
FILL_USER_ID_SQL = """
WITH posts AS (SELECT DISTINCT ON (submission_id) * FROM workout_submissions)
SELECT submission_id,
       CASE WHEN user_id IS NULL OR user_id = ''
            THEN 'USER-' || substr(sha256(CAST(submission_id AS VARCHAR)), 1, 8)
            ELSE user_id END AS user_id,
       user_id IS NULL OR user_id = '' AS generated
FROM posts
"""

# Known form fields of each distinct post, the activity from either spelling.
PROJECT_WORKOUT_SQL = """
WITH posts AS (SELECT DISTINCT ON (submission_id) * FROM workout_submissions)
SELECT submission_id, user_id, username,
       coalesce(nullif(activity_type, ''), nullif(acticity_type, '')) AS activity,
       duration, calories, heart_rate, received_at AS timestamp
FROM posts
"""

# Typed records of accepted posts, and refused posts with their reasons.
INGEST_SUBMISSIONS_SQL = "WITH " + _TYPED_POSTS_SQL + """
SELECT t.submission_id,
       CASE WHEN p.user_id IS NULL OR p.user_id = ''
            THEN 'USER-' || substr(sha256(CAST(t.submission_id AS VARCHAR)), 1, 8)
            ELSE p.user_id END AS user_id,
       t.username, t.activity, t.duration, t.calories, t.heart_rate, t.received_at AS timestamp
FROM typed t JOIN checked c USING (submission_id) JOIN posts p USING (submission_id)
WHERE len(c.reasons) = 0
"""
REJECTED_SUBMISSIONS_SQL = "WITH " + _TYPED_POSTS_SQL + """
SELECT p.submission_id, p.user_id, p.username, p.activity_type, p.acticity_type, p.duration,
       p.calories, p.heart_rate, p.received_at, c.reasons
FROM posts p JOIN checked c USING (submission_id)
WHERE len(c.reasons) > 0
"""

# Per day: posts, and how many fail each rule, plus 'all' for any rule.
SUBMISSION_QUALITY_DAILY_SQL = "WITH " + _TYPED_POSTS_SQL + """,
per_post AS (SELECT CAST(received_at AS DATE) AS day, reasons FROM checked),
days AS (
    SELECT day, count(*) AS posts, count(*) FILTER (WHERE len(reasons) > 0) AS failures
    FROM per_post GROUP BY day),
by_reason AS (
    SELECT day, reason, count(*) AS failures
    FROM (SELECT day, unnest(reasons) AS reason FROM per_post) GROUP BY day, reason)
SELECT b.day, b.reason, CAST(d.posts AS BIGINT) AS posts, CAST(b.failures AS BIGINT) AS failures,
       b.failures / d.posts AS failure_share
FROM by_reason b JOIN days d USING (day)
UNION ALL
SELECT day, 'all' AS reason, CAST(posts AS BIGINT), CAST(failures AS BIGINT), failures / posts
FROM days
"""



def read_submissions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.posts(spark, base_dir)


def fill_user_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = ingest.distinct_posts(inputs.posts(spark, base_dir))
    return ingest.fill_user_id(posts).select("submission_id", "user_id", "generated")


def project_workout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.project_workout(ingest.distinct_posts(inputs.posts(spark, base_dir)))


def cast_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.cast_metrics(ingest.distinct_posts(inputs.posts(spark, base_dir)))


def validate_submissions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.validate_submissions(ingest.distinct_posts(inputs.posts(spark, base_dir)))


def stamp_ingest_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.stamp_ingest_time(ingest.distinct_posts(inputs.posts(spark, base_dir)))


def duplicate_submissions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.duplicate_submissions(inputs.posts(spark, base_dir))


def submission_quality_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.submission_quality_daily(inputs.checked_posts(spark, base_dir))


def write_ingest_tables(checked: DataFrame, root: str) -> tuple[str, str]:
    """Write accepted records and the quarantine table under ``root``.

    The checked posts feed two writes, so they are checkpointed once in the
    shared checkpoint folder rather than read and de-duplicated twice.
    """
    accepted, rejected = f"{root}/accepted", f"{root}/rejected"
    checkpoint_root(checked.sparkSession)
    checked = checked.checkpoint(eager=True)
    ingest.accepted_records(checked).write.mode("overwrite").parquet(accepted)
    ingest.rejected_submissions(checked).write.mode("overwrite").parquet(rejected)
    return accepted, rejected


def ingest_submissions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted posts as a typed table; refused posts go to quarantine."""
    accepted, _ = write_ingest_tables(inputs.checked_posts(spark, base_dir),
                                      workspace(spark, "ingest"))
    return spark.read.parquet(accepted)


def rejected_submissions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, rejected = write_ingest_tables(inputs.checked_posts(spark, base_dir),
                                      workspace(spark, "ingest"))
    return spark.read.parquet(rejected)


def merge_generated_user_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted = ingest.accepted_records(inputs.checked_posts(spark, base_dir))
    return identity.merge_generated_user_ids(accepted)


def recover_rejected_posts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused posts whose values are clear, as a typed table; the others go to quarantine."""
    root = workspace(spark, "recovery")
    refused = inputs.checked_posts(spark, base_dir).where(F.size("reasons") > 0)
    repaired = recovery.repair_posts(refused, inputs.users(spark, base_dir)).checkpoint()
    recovery.recovered_records(repaired).write.parquet(f"{root}/recovered")
    recovery.still_refused(repaired).write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/recovered")
