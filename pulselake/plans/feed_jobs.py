"""Jobs over the change feed: flattening, replay, live tables, histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.operators import changes, state
from pulselake.plans import inputs
from pulselake.session import checkpoint_root, workspace
from pulselake.sources.change_feed import load_batches, read_change_feed

# Reference SQL (DuckDB, raw tables as views under their names) stating what
# some of these jobs return; tests compare the jobs with it.

# Records per distinct delivery, split into handled and skipped event names.
BATCH_RECORD_COUNTS_SQL = """
WITH deliveries AS (SELECT DISTINCT ON (batch_id) batch_id, records FROM change_batches),
counted AS (
    SELECT batch_id, len(records) AS records,
           len(list_filter(records, lambda r: r.eventName IN ('INSERT', 'MODIFY', 'REMOVE'))) AS handled
    FROM deliveries)
SELECT batch_id, CAST(records AS BIGINT) AS records, CAST(handled AS BIGINT) AS handled,
       CAST(records - handled AS BIGINT) AS skipped
FROM counted
"""

# Event ids found in two or more distinct deliveries.
REDELIVERED_CHANGES_SQL = """
WITH deliveries AS (SELECT DISTINCT ON (batch_id) batch_id, delivered_at, records FROM change_batches),
ids AS (SELECT batch_id, delivered_at, unnest(records).eventID AS event_id FROM deliveries)
SELECT event_id, CAST(count(DISTINCT batch_id) AS BIGINT) AS deliveries,
       timezone('UTC', min(delivered_at)) AS first_delivered_at,
       timezone('UTC', max(delivered_at)) AS last_delivered_at
FROM ids
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(DISTINCT batch_id) >= 2
"""

# Every record of every distinct delivery with its position, as read from
# the feed, and what the table name and the branch of each record are.
_FEED_RECORDS_SQL = """
WITH deliveries AS (SELECT DISTINCT ON (batch_id) * FROM change_batches),
feed_records AS (
    SELECT batch_id, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS position,
           unnest(records) AS rec
    FROM deliveries)
"""
SOURCE_TABLE_SQL = _FEED_RECORDS_SQL + """
SELECT batch_id, position, rec.eventID AS event_id,
       CASE WHEN contains(rec.eventSourceARN, '/') THEN split_part(rec.eventSourceARN, '/', 2) END
           AS table_name
FROM feed_records
"""
ROUTE_CHANGES_SQL = _FEED_RECORDS_SQL + """
SELECT batch_id, position, rec.eventID AS event_id,
       CASE WHEN rec.eventName IN ('INSERT', 'MODIFY', 'REMOVE') THEN rec.eventName ELSE 'SKIP' END
           AS branch
FROM feed_records
"""

# Every record of every distinct delivery, fields as given.
READ_CHANGE_FEED_SQL = """
WITH deliveries AS (SELECT DISTINCT ON (batch_id) * FROM change_batches),
feed_records AS (
    SELECT batch_id, delivered_at, CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS position,
           unnest(records) AS r
    FROM deliveries)
SELECT batch_id, position, timezone('UTC', delivered_at) AS delivered_at, r.eventID AS event_id,
       r.eventName AS event_name, r.eventSourceARN AS event_source,
       r.dynamodb.ApproximateCreationDateTime AS created_epoch,
       r.dynamodb.SequenceNumber AS sequence_number,
       r.dynamodb.NewImage AS new_image, r.dynamodb.OldImage AS old_image
FROM feed_records
"""

# Change rows of the feed: the first delivery of each event id, valid records
# only, each image as a row of plain attribute values.
FEED_CHANGE_ROWS_SQL = r"""
WITH delivered AS (
    SELECT batch_id, delivered_at, generate_subscripts(records, 1) - 1 AS position,
           unnest(records) AS rec
    FROM change_batches),
firsts AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(rec.eventID, '~#' || batch_id || '#' || position)
        ORDER BY delivered_at, batch_id, position) = 1),
valid AS (
    SELECT rec.eventID AS change_id, rec.eventName AS event_name,
           split_part(rec.eventSourceARN, '/', 2) AS table_name,
           make_timestamp(CAST(rec.dynamodb.ApproximateCreationDateTime * 1000000 AS BIGINT))
               AS created_at,
           rec.dynamodb.ApproximateCreationDateTime AS created_epoch,
           rec.dynamodb.SequenceNumber AS sequence_number,
           TRY_CAST(rec.dynamodb.SequenceNumber AS DECIMAL(38, 0)) AS seq_num,
           rec.dynamodb.NewImage AS new_image, rec.dynamodb.OldImage AS old_image
    FROM firsts
    WHERE rec.eventName IN ('INSERT', 'MODIFY', 'REMOVE')
      AND contains(rec.eventSourceARN, '/')
      AND NOT (rec.eventName IN ('INSERT', 'MODIFY') AND rec.dynamodb.NewImage IS NULL)
      AND NOT (rec.eventName IN ('MODIFY', 'REMOVE') AND rec.dynamodb.OldImage IS NULL)
      AND NOT (rec.eventName = 'INSERT'
               AND coalesce(map_contains(rec.dynamodb.NewImage, 'heart_rate'), false)
               AND NOT coalesce(
                   map_keys(rec.dynamodb.NewImage['heart_rate'])[-1] = 'N'
                   AND regexp_full_match(map_values(rec.dynamodb.NewImage['heart_rate'])[-1], '-?[0-9]+')
                   AND TRY_CAST(map_values(rec.dynamodb.NewImage['heart_rate'])[-1] AS INTEGER) IS NOT NULL,
                   false))),
change_rows AS (
    SELECT change_id, table_name, event_name, created_at, created_epoch, sequence_number, seq_num,
           1 AS event_rank, 'INSERT' AS event_type,
           new_image AS image
    FROM valid WHERE event_name IN ('INSERT', 'MODIFY')
    UNION ALL
    SELECT change_id, table_name, event_name, created_at, created_epoch, sequence_number, seq_num,
           0 AS event_rank, 'REMOVE' AS event_type,
           old_image AS image
    FROM valid WHERE event_name IN ('MODIFY', 'REMOVE')),
unwrapped AS (
    SELECT change_id, table_name, event_name, created_at, created_epoch, sequence_number, seq_num,
           event_rank, event_type,
           map_from_entries(list_transform(map_entries(image), lambda e: struct_pack(
               k := e.key,
               v := CASE WHEN map_keys(e.value)[-1] = 'NULL' THEN NULL
                         ELSE map_values(e.value)[-1] END))) AS attrs
    FROM change_rows)
"""

# One row per record (first delivery of each event id), image side and
# attribute, with the attribute's last tag and its value.
UNWRAP_IMAGE_SQL = FEED_CHANGE_ROWS_SQL + """,
sides AS (
    SELECT rec.eventID AS event_id, 'new' AS image, rec.dynamodb.NewImage AS m
    FROM firsts WHERE rec.dynamodb.NewImage IS NOT NULL
    UNION ALL
    SELECT rec.eventID AS event_id, 'old' AS image, rec.dynamodb.OldImage AS m
    FROM firsts WHERE rec.dynamodb.OldImage IS NOT NULL),
entries AS (SELECT event_id, image, unnest(map_entries(m)) AS e FROM sides)
SELECT event_id, image, e.key AS attribute, map_keys(e.value)[-1] AS tag,
       CASE WHEN map_keys(e.value)[-1] = 'NULL' THEN NULL ELSE map_values(e.value)[-1] END AS value
FROM entries
"""

# Change rows as text for staging: the change time as decimal text and the
# attributes as a JSON object.
STRINGIFY_ROWS_SQL = FEED_CHANGE_ROWS_SQL + """
SELECT change_id, table_name, event_type, CAST(created_epoch AS VARCHAR) AS created_text,
       CAST(to_json(attrs) AS VARCHAR) AS attrs_json
FROM unwrapped
"""

# Every workout change row paired with every user change row of the same
# user id, as the history-mode load pairs them.
JOIN_WORKOUTS_USERS_SQL = FEED_CHANGE_ROWS_SQL + """
SELECT w.attrs['user_id'] AS user_id,
       w.change_id AS workout_change_id, w.event_type AS workout_event_type, w.attrs AS workout_attrs,
       u.change_id AS user_change_id, u.event_type AS user_event_type, u.attrs AS user_attrs
FROM unwrapped w JOIN unwrapped u ON w.attrs['user_id'] = u.attrs['user_id']
WHERE w.table_name = 'workout_log' AND u.table_name = 'users'
"""

# Flat change rows of the whole feed, and the insert, modify and remove
# branches and change times taken from them.
FLATTEN_CHANGES_SQL = FEED_CHANGE_ROWS_SQL + """
SELECT change_id, table_name, event_name, event_type, created_at, sequence_number, attrs
FROM unwrapped
"""
INSERT_ROWS_SQL = FEED_CHANGE_ROWS_SQL + """
SELECT change_id, table_name, event_type, created_at, attrs FROM unwrapped WHERE event_name = 'INSERT'
"""
MODIFY_ROWS_SQL = FEED_CHANGE_ROWS_SQL + """
SELECT change_id, table_name, event_type, created_at, attrs FROM unwrapped WHERE event_name = 'MODIFY'
"""
REMOVE_ROWS_SQL = FEED_CHANGE_ROWS_SQL + """
SELECT change_id, change_id AS event_id, table_name, event_type, created_at, attrs
FROM unwrapped WHERE event_name = 'REMOVE'
"""
STAMP_CHANGE_TIME_SQL = FEED_CHANGE_ROWS_SQL + """
SELECT change_id, event_type, created_at FROM unwrapped
"""

# Live workouts: each workout key keeps its last change row in sequence order
# (REMOVE before INSERT within a record); keys whose last row is a REMOVE drop out.
CURRENT_WORKOUTS_SQL = FEED_CHANGE_ROWS_SQL + r""",
keyed AS (
    SELECT *, attrs['user_id'] AS user_id, attrs['timestamp'] AS item_timestamp
    FROM unwrapped
    WHERE table_name = 'workout_log'
      AND attrs['user_id'] IS NOT NULL AND attrs['timestamp'] IS NOT NULL),
last_rows AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_timestamp
        ORDER BY seq_num DESC NULLS LAST, event_rank DESC, change_id DESC NULLS LAST) = 1)
SELECT user_id,
       CASE WHEN regexp_full_match(item_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN TRY_CAST(item_timestamp AS TIMESTAMP) END AS timestamp,
       attrs['username'] AS username,
       attrs['activity'] AS activity,
       CASE WHEN regexp_full_match(attrs['duration'], '-?[0-9]+')
            THEN TRY_CAST(attrs['duration'] AS INTEGER) END AS duration,
       CASE WHEN regexp_full_match(attrs['calories'], '-?[0-9]+')
            THEN TRY_CAST(attrs['calories'] AS INTEGER) END AS calories,
       CASE WHEN regexp_full_match(attrs['heart_rate'], '-?[0-9]+')
            THEN TRY_CAST(attrs['heart_rate'] AS INTEGER) END AS heart_rate,
       CASE attrs['verified'] WHEN 'true' THEN true WHEN 'false' THEN false END AS verified,
       change_id
FROM last_rows
WHERE event_type = 'INSERT'
"""

# Each live key's latest change row, for workouts by (user id, timestamp) and
# for users by user id.
CURRENT_STATE_SQL = FEED_CHANGE_ROWS_SQL + """,
keyed AS (
    SELECT *, attrs['user_id'] AS user_id,
           CASE WHEN table_name = 'workout_log' THEN attrs['timestamp'] END AS item_timestamp
    FROM unwrapped
    WHERE (table_name = 'workout_log' AND attrs['user_id'] IS NOT NULL
           AND attrs['timestamp'] IS NOT NULL)
       OR (table_name = 'users' AND attrs['user_id'] IS NOT NULL)),
last_rows AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY table_name, user_id, item_timestamp
        ORDER BY seq_num DESC NULLS LAST, event_rank DESC, change_id DESC NULLS LAST) = 1)
SELECT table_name, user_id, item_timestamp, change_id, sequence_number, attrs
FROM last_rows
WHERE event_type = 'INSERT'
"""

# Live user profiles, replayed the same way per user id.
CURRENT_USERS_SQL = FEED_CHANGE_ROWS_SQL + r""",
keyed AS (
    SELECT *, attrs['user_id'] AS user_id FROM unwrapped
    WHERE table_name = 'users' AND attrs['user_id'] IS NOT NULL),
last_rows AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY seq_num DESC NULLS LAST, event_rank DESC, change_id DESC NULLS LAST) = 1)
SELECT user_id,
       attrs['username'] AS username,
       CASE WHEN regexp_full_match(attrs['joined_at'],
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
            THEN TRY_CAST(attrs['joined_at'] AS TIMESTAMP) END AS joined_at,
       attrs['home_gym'] AS home_gym,
       change_id
FROM last_rows
WHERE event_type = 'INSERT'
"""

# Owners of live workouts without a live profile.
ORPHAN_WORKOUTS_SQL = ("WITH live_workouts AS (" + CURRENT_WORKOUTS_SQL + "), live_users AS ("
                       + CURRENT_USERS_SQL + """)
SELECT user_id, CAST(count(*) AS BIGINT) AS workouts,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM live_workouts w
WHERE NOT EXISTS (SELECT 1 FROM live_users u WHERE u.user_id = w.user_id)
GROUP BY user_id
""")

# Every version of each user profile with the interval it was valid: user
# change rows in replay order, each INSERT row opening a version that lasts
# until the user's next row.
USER_PROFILE_HISTORY_SQL = FEED_CHANGE_ROWS_SQL + r""",
users AS (
    SELECT *, attrs['user_id'] AS user_id FROM unwrapped
    WHERE table_name = 'users' AND attrs['user_id'] IS NOT NULL),
ordered AS (
    SELECT *,
           sum(CASE WHEN event_type = 'INSERT' THEN 1 ELSE 0 END) OVER (
               w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version,
           lead(created_at) OVER w AS next_created_at,
           lead(1) OVER w IS NULL AS is_last
    FROM users
    WINDOW w AS (PARTITION BY user_id
                 ORDER BY seq_num NULLS FIRST, event_rank, change_id NULLS FIRST))
SELECT user_id, CAST(version AS INTEGER) AS version,
       attrs['username'] AS username, attrs['home_gym'] AS home_gym,
       created_at AS valid_from, next_created_at AS valid_to, is_last AS is_current
FROM ordered
WHERE event_type = 'INSERT'
"""

# Handled records (first delivery of each event id) that cannot be flattened,
# with every reason in a fixed order.
CHANGE_REJECTS_SQL = r"""
WITH delivered AS (
    SELECT batch_id, delivered_at, generate_subscripts(records, 1) - 1 AS position,
           unnest(records) AS rec
    FROM change_batches),
firsts AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY coalesce(rec.eventID, '~#' || batch_id || '#' || position)
        ORDER BY delivered_at, batch_id, position) = 1),
checked AS (
    SELECT rec.eventID AS event_id, batch_id, CAST(position AS INTEGER) AS position,
           rec.eventName AS event_name,
           list_filter([
               CASE WHEN NOT coalesce(contains(rec.eventSourceARN, '/'), false) THEN 'no_table' END,
               CASE WHEN rec.eventName IN ('INSERT', 'MODIFY') AND rec.dynamodb.NewImage IS NULL
                    THEN 'no_new_image' END,
               CASE WHEN rec.eventName IN ('MODIFY', 'REMOVE') AND rec.dynamodb.OldImage IS NULL
                    THEN 'no_old_image' END,
               CASE WHEN rec.eventName = 'INSERT'
                         AND coalesce(map_contains(rec.dynamodb.NewImage, 'heart_rate'), false)
                         AND NOT coalesce(
                             map_keys(rec.dynamodb.NewImage['heart_rate'])[-1] = 'N'
                             AND regexp_full_match(map_values(rec.dynamodb.NewImage['heart_rate'])[-1],
                                                   '-?[0-9]+')
                             AND TRY_CAST(map_values(rec.dynamodb.NewImage['heart_rate'])[-1] AS INTEGER)
                                 IS NOT NULL,
                             false)
                    THEN 'bad_heart_rate' END], lambda r: r IS NOT NULL) AS reasons
    FROM firsts
    WHERE rec.eventName IN ('INSERT', 'MODIFY', 'REMOVE'))
SELECT event_id, batch_id, position, event_name, reasons FROM checked WHERE len(reasons) > 0
"""



def read_change_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every distinct delivery with its position."""
    return read_change_feed(load_batches(spark, base_dir))


def source_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = changes.source_table(read_change_feed(load_batches(spark, base_dir)))
    return recs.select("batch_id", "position", "event_id", "table_name")


def route_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = changes.route_changes(read_change_feed(load_batches(spark, base_dir)))
    return recs.select("batch_id", "position", "event_id", "branch")


def unwrap_image_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.unwrap_image(inputs.prepared(spark, base_dir))


def change_rejects_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejects to a table of their own and return what it holds."""
    path = workspace(spark, "change-rejects")
    changes.change_rejects(inputs.prepared(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def flatten_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.flatten_changes(inputs.change_rows(spark, base_dir))


def insert_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.insert_rows(inputs.change_rows(spark, base_dir, only="INSERT"))


def modify_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.modify_rows(inputs.change_rows(spark, base_dir))


def remove_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.remove_rows(inputs.change_rows(spark, base_dir, only="REMOVE"))


def stamp_change_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.stamp_change_time(inputs.change_rows(spark, base_dir))


def stringify_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.stringify_rows(inputs.change_rows(spark, base_dir))


def batch_record_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.batch_record_counts(load_batches(spark, base_dir))


def redelivered_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.redelivered_changes(load_batches(spark, base_dir))


def current_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.live_state(spark, base_dir)


def current_workouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.workouts(spark, base_dir)


def current_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.users(spark, base_dir)


def orphan_workouts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.orphan_workouts(inputs.live_state(spark, base_dir))


def user_profile_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.user_profile_history(inputs.change_rows(spark, base_dir))


def workout_change_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.workout_change_summary(inputs.change_rows(spark, base_dir))


def join_workouts_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workout change row paired with every user change row of the
    same user id (history mode). Both sides come from one checkpoint of the
    change rows, so the feed is read and de-duplicated once."""
    checkpoint_root(spark)
    rows = inputs.change_rows(spark, base_dir).checkpoint(eager=True)
    uid = F.col("attrs")["user_id"]
    w = rows.filter(F.col("table_name") == "workout_log").select(
        uid.alias("user_id"), F.col("change_id").alias("workout_change_id"),
        F.col("event_type").alias("workout_event_type"), F.col("attrs").alias("workout_attrs"))
    u = rows.filter(F.col("table_name") == "users").select(
        uid.alias("user_id"), F.col("change_id").alias("user_change_id"),
        F.col("event_type").alias("user_event_type"), F.col("attrs").alias("user_attrs"))
    return (w.filter(F.col("user_id").isNotNull()).join(u, "user_id", "inner")
            .select("user_id", "workout_change_id", "workout_event_type", "workout_attrs",
                    "user_change_id", "user_event_type", "user_attrs"))
